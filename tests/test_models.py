"""Model invariants: probabilities, reloads, batch independence, outliers."""

import datetime as dt
import sys
import types

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from povista.models import delay as D
from povista.models.codes import CodeTable
from povista.sources.tables import read_table


def test_cross_validation_scores_every_row_once(spark):
    scored = spark.sparkContext.accumulator(0)

    class Counted:
        def probability(self):
            @F.pandas_udf("double")
            def score(x: pd.Series) -> pd.Series:
                scored.add(len(x))
                return x
            return score("s")

    rows = [(0, 0, 0.1), (0, 0, 0.5), (0, 1, 0.5), (0, 1, 0.9), (1, 0, 0.2), (1, 1, 0.3), (2, 1, 0.7)]
    metrics = dict(D.cv_metrics(spark.createDataFrame(rows, "fold int, label int, s double"), [Counted()] * 3))
    assert metrics == {"cv_auc_mean": 0.9375, "cv_auc_std": 0.0625}
    assert scored.value == len(rows)


def planted(spark, n=3000):
    """Made-up rows whose label follows a and b."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 3))
    y = rng.random(n) < 1 / (1 + np.exp(-2 * np.where(x[:, 0] > 0.3, x[:, 1], -1)))
    return spark.createDataFrame([(i, int(b), *map(float, r)) for i, (b, r) in enumerate(zip(y, x))], "k long, y int, a double, b double, c double")


def test_codes_follow_binary_order(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("é", None), ("B", "y"), ("a", "")], "u string, v string")
    codes = CodeTable.fit(df, ("u", "v"))
    more = spark.createDataFrame([("a", "y"), ("é", "z"), ("zz", "")], "u string, v string")
    assert {r.u: (r.u_code, r.v_code) for r in codes.encode(more).collect()} == {"a": (1, 2), "é": (3, 3), "zz": (4, 0)}


@pytest.fixture(scope="module")
def delay_model(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    return D.train(lines, D.DelayParams(trees=8, folds=2)), lines


def test_drift_is_zero_on_unchanged_data(spark, sf001):
    from povista.plans import delay as plans
    quick = D.DelayParams(trees=5, folds=2, seed=7)
    rows = {r["metric"]: r for r in plans.delay_model_drift(spark, sf001, quick).collect()}
    assert set(rows) == {"auc", "log_loss", "accuracy", "rows"}
    for m in ("auc", "log_loss", "accuracy", "rows"):
        assert abs(rows[m]["change"]) < 1e-9, m
