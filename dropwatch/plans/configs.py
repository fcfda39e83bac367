"""Batches of requested model runs (the run_configs table).

`validate_run_configs` gives each configuration the first reason it
cannot run.  `run_config_batch` runs the accepted ones as tracked training
runs; every finished configuration is appended to a results table, so a
restarted batch skips what is done and never logs a run twice.  The configuration table is a handful of rows that does not
grow with the data, so it is read on the driver; the features, fits and
metrics of each run are Spark jobs.
"""

from __future__ import annotations

import dataclasses
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwatch.params import DEFAULT_FEATURES, DEFAULT_TARGET, SUPPORTED_MODELS, CourseParams
from dropwatch.operators.sizing import cut_lineage, held
from dropwatch.plans import training
from dropwatch.plans.pipeline import CoursePipeline
from dropwatch.sources.exports import CourseTables
from dropwatch.sources.runs import read_if_there

RESULT_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType(), False),
    T.StructField("checkpoint", T.DateType(), False),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("features", T.ArrayType(T.StringType()), False),
    T.StructField("target", T.StringType(), False),
    *[f for f in training.RUN_LOG_SCHEMA.fields if f.name in training.METRIC_COLUMNS],
])


def _static_reason() -> F.Column:
    known = F.array(*[F.lit(f) for f in DEFAULT_FEATURES])
    bad_feature = (F.size("features") == 0) | F.exists("features", lambda f: ~F.array_contains(known, f))
    return (F.when(~F.col("model_name").isin(*SUPPORTED_MODELS), F.lit("unknown_model"))
            .when(bad_feature, F.lit("unknown_feature"))
            .when(F.col("target") != F.lit(DEFAULT_TARGET), F.lit("unknown_target")))


def _course_starts(tables: CourseTables, run_configs: DataFrame, base: CourseParams | None = None) -> dict:
    """One pipeline for each course start that the configurations name."""
    starts = [r[0] for r in run_configs.select("first_course_day").distinct().collect()]
    return {start: CoursePipeline(tables, dataclasses.replace(base or CourseParams(), first_course_day=start)) for start in starts}


def validate_run_configs(tables: CourseTables, run_configs: DataFrame, base: CourseParams | None = None) -> DataFrame:
    """config_id, accepted, reason: the first failing check among
    unknown_model, unknown_feature, unknown_target, checkpoint_not_observed
    (under the config's own course start) and degenerate_training (no rows
    before the checkpoint, or all with one label)."""
    return _verdicts(run_configs, _course_starts(tables, run_configs, base))


def _verdicts(run_configs: DataFrame, bases: dict) -> DataFrame:
    configs = run_configs.select("config_id", "model_name", "first_course_day", "checkpoint", "features", "target")
    if not bases:
        return configs.select("config_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    checks = []
    for start, pipe in bases.items():
        mine = configs.where(F.col("first_course_day") == F.lit(start)).select("config_id", "checkpoint")
        observed = mine.join(pipe.calendar.select(F.col("day").alias("checkpoint"), F.lit(True).alias("observed")),
                             "checkpoint", "left")
        # One row per observed day: the label counts the split needs.  The
        # range join pairs each configuration (a handful) with those days.
        per_day = pipe.kinds.groupBy("day").agg(F.sum("rows").alias("n"), F.sum(F.col("rows") * F.col("target_14d")).alias("pos"))
        before = (mine.join(F.broadcast(per_day), F.col("day") < F.col("checkpoint"))
                  .groupBy("config_id").agg(F.sum("n").alias("n_train"), F.sum("pos").alias("pos_train")))
        checks.append(observed.join(before, "config_id", "left").select(
            "config_id", F.coalesce("observed", F.lit(False)).alias("observed"),
            F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("pos_train", F.lit(0)).alias("pos_train")))
    facts = checks[0]
    for c in checks[1:]:
        facts = facts.unionByName(c)
    degenerate = (F.col("n_train") == 0) | (F.col("pos_train") == 0) | (F.col("pos_train") == F.col("n_train"))
    reason = F.coalesce(_static_reason(), F.when(~F.col("observed"), F.lit("checkpoint_not_observed")),
                        F.when(degenerate, F.lit("degenerate_training")))
    out = configs.join(facts, "config_id", "left").select("config_id", reason.alias("reason"))
    return out.select("config_id", F.col("reason").isNull().alias("accepted"), "reason")


def _model_params(row) -> dict:
    raw = row["model_params"]
    if raw is None:
        return {}
    d = raw.asDict() if hasattr(raw, "asDict") else dict(raw)
    return {k: v for k, v in d.items() if v is not None}


def run_config_batch(spark: SparkSession, tables: CourseTables, run_configs: DataFrame, results_path: str,
                     run_log_path: str, parallelism: int = 4) -> DataFrame:
    """Run every accepted configuration and return one metrics row per
    config.  Configs with log_run append a run-log record.  Both tables are
    Parquet folders that only grow.  A rerun after a stop skips the configs with
    a result; a run's id follows from the results table and its config, so one that
    was logged just before the stop is not logged again."""
    bases = _course_starts(tables, run_configs)
    with ExitStack() as stack:
        # The checks and all runs read the same counted rows.
        for base in bases.values():
            stack.enter_context(held(base.kinds))
        verdicts = cut_lineage(_verdicts(run_configs, bases))
        _run_accepted(spark, run_configs, verdicts, bases, results_path, run_log_path, parallelism)
    results = read_if_there(spark, results_path)
    if results is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return results.join(verdicts.where("accepted").select("config_id"), "config_id", "left_semi")


def _run_accepted(spark: SparkSession, run_configs: DataFrame, verdicts: DataFrame, bases: dict, results_path: str,
                  run_log_path: str, parallelism: int) -> None:
    accepted = (run_configs.join(verdicts.where("accepted").select("config_id"), "config_id", "left_semi")
                .orderBy("config_id").collect())
    results, run_log = read_if_there(spark, results_path), read_if_there(spark, run_log_path)
    done = {r.config_id for r in results.select("config_id").collect()} if results else set()
    run_ids = {r["config_id"]: uuid.uuid5(uuid.NAMESPACE_URL, f"{results_path}#{r['config_id']}").hex for r in accepted}
    logged = ({r.run_id for r in run_log.where(F.col("run_id").isin(*run_ids.values())).select("run_id").collect()}
              if run_log else set())
    writing = Lock()  # appends to one folder must not overlap

    def one(row) -> None:
        run_id, params = run_ids[row["config_id"]], _model_params(row)
        pipe = bases[row["first_course_day"]].with_params(
            checkpoint=row["checkpoint"], features=tuple(row["features"]), target=row["target"],
            model_name=row["model_name"], model_params=params)
        _, m = training.train_and_evaluate(pipe)
        values = m.first().asDict()
        if row["log_run"] and run_id not in logged:
            record = training.run_record(spark, values, row["checkpoint"], row["model_name"],
                                         list(row["features"]), row["target"], params, run_id)
            with writing:
                record.write.mode("append").parquet(run_log_path)
        out = spark.createDataFrame([(row["config_id"], row["checkpoint"], row["model_name"], list(row["features"]),
                                      row["target"], *[values[c] for c in training.METRIC_COLUMNS])], RESULT_SCHEMA)
        with writing:
            out.write.mode("append").parquet(results_path)

    todo = [r for r in accepted if r["config_id"] not in done]
    # Independent fits run as concurrent Spark jobs from driver threads.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for f in [pool.submit(one, r) for r in todo]:
            f.result()
