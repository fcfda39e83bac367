"""DataFrame operators: cleaning, activity, features, metrics, models,
reports, course analytics and audits."""
