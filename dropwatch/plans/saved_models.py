"""Models that are fitted once, kept as a table, and scored with later."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.operators.models import TreeModel
from dropwatch.sources.runs import read_table, write_table


def save_model(model: TreeModel, path: str, checkpoint: dt.date, params: dict) -> None:
    """Write a tree model, with its inputs, parameters and checkpoint on every row."""
    write_table(model.trees.select("*", F.array(*map(F.lit, model.inputs)).alias("model_inputs"), F.lit(model.steps).alias("steps"),
                                   F.lit(checkpoint).alias("checkpoint"), F.lit(json.dumps(params, default=str)).alias("params")), path)


def load_model(spark: SparkSession, path: str) -> TreeModel:
    """The newest model at `path`.  Only its table is read."""
    trees = read_table(spark, path)
    row = trees.select("model_name", "model_inputs", "steps").first()
    return TreeModel(row.model_name, list(row.model_inputs), row.steps, trees.drop("model_inputs", "steps", "checkpoint", "params"))
