"""Training, scoring, evaluation and the run log.

Models train on feature rows before the checkpoint and score the
checkpoint day.  Labels are computed on all data before the split, so the
last training rows see activity on or after the checkpoint (back-test
metrics can be optimistic); the split never precedes the windows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwatch.operators import metrics, models
from dropwatch.operators.features import SplitError, require_observed_day
from dropwatch.operators.sizing import cut_lineage, held
from dropwatch.plans.pipeline import CoursePipeline
METRIC_COLUMNS = ["roc_auc", "true_positive", "true_negative", "false_positive", "false_negative"]

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("checkpoint", T.DateType(), False),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("features", T.ArrayType(T.StringType()), False),
    T.StructField("target", T.StringType(), False),
    T.StructField("model_params", T.MapType(T.StringType(), T.StringType()), False),
    T.StructField("roc_auc", T.DoubleType(), True),
    T.StructField("true_positive", T.LongType(), False),
    T.StructField("true_negative", T.LongType(), False),
    T.StructField("false_positive", T.LongType(), False),
    T.StructField("false_negative", T.LongType(), False),
])


def _split(pipeline: CoursePipeline, feats: DataFrame) -> tuple[DataFrame, DataFrame]:
    p = pipeline.params
    require_observed_day(pipeline.calendar, p.checkpoint)
    test = feats.where(F.col("day") == F.lit(p.checkpoint))
    if test.limit(1).count() == 0:
        raise SplitError(f"no feature rows on the checkpoint {p.checkpoint.isoformat()}")
    return feats.where(F.col("day") < F.lit(p.checkpoint)), test


def fit_and_score(pipeline: CoursePipeline, model_name: str | None = None,
                  model_params: dict | None = None) -> tuple[models.ChurnModel, DataFrame]:
    """Fit the model on the training rows and score the checkpoint rows.
    Returns the model and the scored rows (user_id, label, pred_proba,
    prediction).  Raises on an unknown model, a checkpoint that is not an
    observed day, an empty split or one-class training rows."""
    with held(pipeline.features) as feats:
        return _fit_and_score(pipeline, feats, ["user_id", pipeline.params.target], model_name, model_params)


def _fit_and_score(pipeline: CoursePipeline, rows: DataFrame, keep: list[str], model_name: str | None,
                   model_params: dict | None, weight: str | None = None) -> tuple[models.ChurnModel, DataFrame]:
    """The model and its scores from feature rows, or from `kinds` with their `weight`."""
    p = pipeline.params
    name = model_name or p.model_name
    models.check_model_name(name)
    params = p.model_params if model_params is None else model_params
    models.translate_params(name, params)
    train, test = _split(pipeline, rows)
    model = models.fit_churn_model(train, list(p.features), p.target, name, params, weight)
    return model, cut_lineage(models.score_rows(model, test, keep))


def train_and_evaluate(pipeline: CoursePipeline, model_name: str | None = None,
                       model_params: dict | None = None) -> tuple[models.ChurnModel, DataFrame]:
    """Fit on days before the checkpoint, score the checkpoint day, and
    return the model with a one-row metrics DataFrame: roc_auc (exact, ties
    half, NULL for one-class test rows) and the four confusion counts.

    Neither step asks whose a row is, so identical rows are read as one."""
    target = pipeline.params.target
    with held(pipeline.kinds) as kinds:
        model, scored = _fit_and_score(pipeline, kinds, [target, "rows"], model_name, model_params, "rows")
    return model, metrics.evaluate(scored, target, weight="rows")


def predict_churn(pipeline: CoursePipeline, model_name: str | None = None,
                  model_params: dict | None = None) -> DataFrame:
    """Retrain and score the checkpoint day: user_id, pred_proba,
    prediction (pred_proba > 0.5)."""
    _, scored = fit_and_score(pipeline, model_name, model_params)
    return scored.select("user_id", "pred_proba", "prediction")


def logged_param_text(value) -> str:
    """Parameter values as text, the way Python prints them."""
    return str(value)


def run_record(spark: SparkSession, metrics_row: dict, checkpoint: dt.date, model_name: str,
               features: list[str], target: str, model_params: dict, run_id: str | None = None) -> DataFrame:
    """One run-log row from computed metrics and the run's parameters."""
    params = {k: logged_param_text(v) for k, v in (model_params or {}).items() if v is not None}
    row = (run_id or uuid.uuid4().hex, checkpoint, model_name, list(features), target, params,
           *[metrics_row[c] for c in METRIC_COLUMNS])
    return spark.createDataFrame([row], RUN_LOG_SCHEMA)


def train_and_log_run(pipeline: CoursePipeline, run_log_path: str, model_name: str | None = None,
                      model_params: dict | None = None) -> DataFrame:
    """Train and evaluate, then append one record to the run log at
    `run_log_path`, a Parquet folder, and return it.  The metrics are computed before anything
    is written, so a failed run leaves no record.  The model is not kept."""
    p = pipeline.params
    name = model_name or p.model_name
    params = p.model_params if model_params is None else model_params
    _, m = train_and_evaluate(pipeline, name, params)
    values = m.first().asDict()
    record = run_record(pipeline.tables.submissions.sparkSession, values, p.checkpoint, name,
                        list(p.features), p.target, params)
    record.write.mode("append").parquet(run_log_path)
    return record


def model_comparison(pipeline: CoursePipeline, model_params: dict | None = None) -> DataFrame:
    """The five metrics of each supported model family on one split."""
    spark = pipeline.tables.submissions.sparkSession
    seed = {"random_state": 2023} if model_params is None else model_params

    def one(name: str) -> tuple:
        _, m = train_and_evaluate(pipeline, name, seed)
        return (name, *[m.first()[c] for c in METRIC_COLUMNS])

    # The three fits are independent Spark jobs; submitting them from
    # separate driver threads lets their small stages share the executors.
    with held(pipeline.kinds), ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(one, ("CatBoost", "LogisticRegression", "RandomForest")))
    schema = T.StructType([T.StructField("model_name", T.StringType(), False),
                           *[f for f in RUN_LOG_SCHEMA.fields if f.name in METRIC_COLUMNS]])
    return spark.createDataFrame(rows, schema)
