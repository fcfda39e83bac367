"""Typed readers for the course exports and the table sinks the jobs write."""

from dropwatch.sources.exports import (
    COURSE_STAFF,
    COURSE_STRUCTURE,
    GRADEBOOK,
    RUN_CONFIGS,
    SUBMISSIONS,
    CourseTables,
    MissingColumnError,
    bind_columns,
    load_course_tables,
    read_export,
)

__all__ = [
    "COURSE_STAFF",
    "COURSE_STRUCTURE",
    "GRADEBOOK",
    "RUN_CONFIGS",
    "SUBMISSIONS",
    "CourseTables",
    "MissingColumnError",
    "bind_columns",
    "load_course_tables",
    "read_export",
]
