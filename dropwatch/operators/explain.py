"""Why a learner's predicted risk is high or low."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.operators.models import LogisticModel


def explain_risk(model: LogisticModel, rows: DataFrame) -> DataFrame:
    """`user_id`, `pred_proba`, and for each input its effect on the log-odds,
    compared with a learner of mean inputs; a positive one raises the risk.
    `main_reason` names the greatest effect, the first of equal ones, and is null
    when none is positive.  Effects of all rows average 0."""
    means = rows.agg(*(F.avg(x).alias(x) for x in model.inputs)).first()
    effects = {x: F.lit(w) * (F.col(x) - F.lit(means[x])) for x, w in zip(model.inputs, model.coefficients)}
    greatest = F.greatest(*effects.values())
    reason = F.coalesce(*(F.when((effect == greatest) & (effect > 0), F.lit(x)) for x, effect in effects.items()))
    return model.score(rows).select("user_id", "pred_proba", *(effect.alias(f"{x}_effect") for x, effect in effects.items()),
                                    reason.alias("main_reason"))
