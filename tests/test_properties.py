"""Property tests on generated scores: the distributed AUC and ROC curve
agree with brute-force pair counting, including heavy ties and one-class
inputs."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dropwatch.operators import metrics

rows = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 12).map(lambda v: v / 4.0)), min_size=1, max_size=60)


def brute_auc(data):
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_auc_equals_pair_counting(spark, data):
    df = spark.createDataFrame(data, "label int, score double")
    got = metrics.roc_auc(df).first()
    want = brute_auc(data)
    assert got.n_pos == sum(y for y, _ in data) and got.n_neg == len(data) - got.n_pos
    if want is None:
        assert got.roc_auc is None
    else:
        assert got.roc_auc == pytest.approx(want, abs=1e-12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_roc_curve_equals_threshold_counts(spark, data):
    df = spark.createDataFrame(data, "label int, score double")
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    for r in metrics.roc_curve(df).collect():
        tpr = sum(s >= r.threshold for s in pos) / len(pos) if pos else None
        fpr = sum(s >= r.threshold for s in neg) / len(neg) if neg else None
        assert r.tpr == (pytest.approx(tpr) if tpr is not None else None)
        assert r.fpr == (pytest.approx(fpr) if fpr is not None else None)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 2000).map(lambda v: v / 2000.0)), min_size=50,
                max_size=400))
def test_approx_auc_within_one_percent(spark, data):
    df = spark.createDataFrame(data, "label int, score double")
    want = brute_auc(data)
    got = metrics.approx_roc_auc(df).first()
    if want is None:
        assert got.roc_auc is None
    elif want > 0:
        assert got.roc_auc == pytest.approx(want, rel=0.01)
