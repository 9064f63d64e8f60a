"""Jobs that read saved models: counts, laws and details over the current order lines."""

import os

import pytest
from pyspark.sql import functions as F

from povista.models.delay import DelayParams
from povista.plans import delay, scan

QUICK = DelayParams(trees=5, folds=2, seed=11)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_thresholds_count_pending_and_holdout_lines(spark, small):
    rows = delay.delay_threshold_choice(spark, small, QUICK).collect()
    assert [r["threshold_pct"] for r in rows] == list(range(10, 100, 5))
    for a, b in zip(rows, rows[1:]):
        assert all(a[c] >= b[c] for c in ("pending_flagged", "holdout_flagged", "late_flagged", "recall"))
    model = delay.load_model(spark, small, QUICK)
    flagged = delay.score_pending(spark, small, model).where("delay_probability >= 0.3").count()
    assert rows[4]["pending_flagged"] == flagged
    cells = {(r[0], r[1]): r[2] for r in delay.delay_confusion_matrix(spark, small, QUICK).collect()}
    half = rows[8]
    assert half["late_flagged"] == cells[1, 1] and half["holdout_flagged"] == cells[0, 1] + cells[1, 1]
    report = {r["class"]: r for r in delay.delay_model_report(spark, small, QUICK).collect()}
    assert report["1"]["recall"] == pytest.approx(half["recall"])


def test_scan_scores_each_pending_line_once(spark, small):
    rows = scan.scan_pending_orders(spark, small, QUICK)
    r = rows.agg(F.count("*").alias("n"), F.count_distinct("line_id").alias("lines"),
                 F.count_if((F.col("is_ghost") == 1) != (F.col("anomaly_score") < 0)).alias("wrong"),
                 F.count_if(~F.col("delay_probability").between(0, 1)).alias("outside")).first()
    assert r["n"] == r["lines"] > 0 and r["wrong"] == r["outside"] == 0
