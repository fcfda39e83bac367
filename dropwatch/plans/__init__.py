"""Composite jobs: the feature build, training, scoring, reports and the
course dashboards, each a function of the input tables and parameters."""
