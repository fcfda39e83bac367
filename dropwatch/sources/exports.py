"""Readers for the course exports.

Each export has a declared schema.  Columns are bound *by name* (column
order and extra columns don't matter) and cast to the declared type; a
missing required column fails the read with an error naming it.  Parquet
and CSV inputs are both supported; CSV is read with header names and
standard double-quote escaping so quoted commas, `""` and newlines survive.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """An input lacks a column the job needs."""


@dataclass(frozen=True)
class ExportSchema:
    """Declared columns of an export: (name, Spark SQL type) in output order,
    and the names without which the export cannot be used."""

    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        """The declared columns as a DDL schema string."""
        return ", ".join(f"{c} {t}" for c, t in self.columns if t is not None)


SUBMISSIONS = ExportSchema(
    "submissions",
    (
        ("submission_id", "bigint"),
        ("step_id", "bigint"),
        ("user_id", "bigint"),
        ("submission_time", "double"),
        ("status", "string"),
        ("score", "double"),
        ("exported_at", "timestamp"),
    ),
    ("submission_id", "step_id", "user_id", "submission_time", "status", "score", "exported_at"),
)

# The whole export row, as the latest-version table keeps it.
SUBMISSIONS_FULL = ExportSchema(
    "submissions",
    (
        ("submission_id", "bigint"),
        ("step_id", "bigint"),
        ("user_id", "bigint"),
        ("attempt_time", "double"),
        ("submission_time", "double"),
        ("status", "string"),
        ("score", "double"),
        ("reply", "string"),
        ("exported_at", "timestamp"),
    ),
    ("submission_id", "step_id", "user_id", "submission_time", "status", "score", "exported_at"),
)

COURSE_STRUCTURE = ExportSchema(
    "course_structure",
    (
        ("step_id", "bigint"),
        ("module_position", "int"),
        ("lesson_id", "bigint"),
        ("lesson_position", "int"),
        ("step_position", "int"),
        ("step_type", "string"),
        ("step_cost", "double"),
    ),
    ("step_id", "step_cost"),
)

GRADEBOOK = ExportSchema(
    "gradebook",
    (
        ("user_id", "bigint"),
        ("last_name", "string"),
        ("first_name", "string"),
        ("total", "double"),
    ),
    ("user_id", "total"),
)

COURSE_STAFF = ExportSchema(
    "course_staff",
    (("user_id", "bigint"), ("role", "string"), ("added_at", "timestamp")),
    ("user_id",),
)

RUN_CONFIGS = ExportSchema(
    "run_configs",
    (
        ("config_id", "bigint"),
        ("model_name", "string"),
        ("first_course_day", "date"),
        ("checkpoint", "date"),
        ("features", "array<string>"),
        ("target", "string"),
        ("model_params", None),
        ("log_run", "boolean"),
    ),
    ("config_id", "model_name", "first_course_day", "checkpoint", "features", "target", "log_run"),
)

GRADEBOOK_EXPORTS = ExportSchema(
    "gradebook_exports",
    (("user_id", "bigint"), ("export_day", "date"), ("total", "double")),
    ("user_id", "export_day", "total"),
)

# Columns whose NaN values mean "missing": Spark treats NaN as equal to NaN,
# which would let a NaN score pass the solved test.
_NAN_AS_NULL = {"score", "step_cost", "total"}


def bind_columns(df: DataFrame, schema: ExportSchema) -> DataFrame:
    """Select the schema's columns from `df` by name and cast them.

    Required columns that are missing raise MissingColumnError naming them;
    optional ones that are missing become typed NULL columns.
    """
    present = set(df.columns)
    missing = [c for c in schema.required if c not in present]
    if missing:
        raise MissingColumnError(f"{schema.name}: missing required column(s): {', '.join(missing)}")
    cols = []
    for name, typ in schema.columns:
        if name not in present:
            cols.append(F.lit(None).cast(typ or "string").alias(name))
            continue
        c = F.col(name) if typ is None else F.col(name).cast(typ)
        if name in _NAN_AS_NULL:
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_export(spark: SparkSession, path: str, schema: ExportSchema, fmt: str = "parquet",
                multiline_csv: bool = True) -> DataFrame:
    """Read one export file or folder and bind it to `schema`.

    CSV: header names, double-quote escaping.  `multiline_csv` allows quoted
    newlines but makes each file unsplittable; turn it off for large files
    known to hold none.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline_csv)
        parts = [bind_columns(reader.csv(files), schema) for files in _files_by_header(spark, path)]
        return reduce(DataFrame.union, parts)
    else:
        raise ValueError(f"unsupported export format: {fmt}")
    return bind_columns(raw, schema)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files of an export, grouped by their header line.  Spark takes one
    header for all files that it reads at once, but parts of an export may have
    their columns in another order."""
    files = [unquote(file) for file in spark.read.text(path).inputFiles()]
    if len(files) == 1:
        return [files]
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = pool.map(lambda file: tuple(spark.read.option("header", True).csv(file).columns), files)
    groups: dict[tuple, list[str]] = {}
    for file, header in zip(files, headers):
        if header:  # an empty part has none
            groups.setdefault(header, []).append(file)
    return list(groups.values())


@dataclass(frozen=True)
class CourseTables:
    """The typed inputs of one course."""

    submissions: DataFrame
    course_structure: DataFrame
    course_staff: DataFrame
    gradebook: DataFrame | None = None
    run_configs: DataFrame | None = None


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def load_course_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> CourseTables:
    """Read the course exports stored as `<name>.parquet` or `<name>.csv`
    under `data_dir`.  Run configs hold lists, so they come as Parquet only."""
    return CourseTables(
        submissions=read_export(spark, table_path(data_dir, "submissions", fmt), SUBMISSIONS, fmt),
        course_structure=read_export(spark, table_path(data_dir, "course_structure", fmt), COURSE_STRUCTURE, fmt),
        course_staff=read_export(spark, table_path(data_dir, "course_staff", fmt), COURSE_STAFF, fmt),
        gradebook=_read_if_there(spark, table_path(data_dir, "gradebook", fmt), GRADEBOOK, fmt),
        run_configs=_read_if_there(spark, table_path(data_dir, "run_configs"), RUN_CONFIGS),
    )


def load_course_exports(spark: SparkSession, submissions: str, course_structure: str, staff: str | Iterable[int] = (),
                        fmt: str = "csv") -> CourseTables:
    """The inputs of the feature job from files of any name.  `staff` is a list of
    user ids, or the path of a staff export."""
    accounts = (read_export(spark, staff, COURSE_STAFF, fmt) if isinstance(staff, str)
                else spark.createDataFrame([(int(user),) for user in staff], "user_id bigint"))
    return CourseTables(read_export(spark, submissions, SUBMISSIONS, fmt),
                        read_export(spark, course_structure, COURSE_STRUCTURE, fmt), accounts)


def _read_if_there(spark: SparkSession, path: str, columns: ExportSchema, fmt: str = "parquet") -> DataFrame | None:
    """A table that not every job needs, or None where the course has none."""
    try:
        return read_export(spark, path, columns, fmt)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_raw_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine export columns of the submissions, typed."""
    return read_export(spark, table_path(data_dir, "submissions"), SUBMISSIONS_FULL)
