"""One worklist of all pending lines: delay risk, ghost flag and best alternative vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from povista.functions import cleaning as C
from povista.functions.formatting import risk_level
from povista.models import ghost as G
from povista.models.delay import DelayModel, DelayParams
from povista.operators import vendors as V
from povista.operators.orders import distinct_lines
from povista.operators.status import merge_status_events
from povista.plans import delay, ghost
from povista.plans.common import output, tables, write_and_read


def scan_pending_orders(spark: SparkSession, source: str, params: DelayParams = DelayParams()) -> DataFrame:
    """Every line pending by its newest status event, scored with both saved models.

    The pending lines are written once, since both models read them. A model
    is fitted only if none is saved.
    """
    t = tables(spark, source)
    status = merge_status_events(t.order_lines, t.status_events).where(C.is_pending("order_status"))
    lines = distinct_lines(t.order_lines).drop("order_status").join(status.select("line_id", "order_status"), "line_id")
    lines = write_and_read(lines, output(spark, source, "scan/pending"))
    risk = DelayModel.load(spark, delay.saved_model_path(spark, source, params)).score(lines)
    ghosts = ghost.saved_model(spark, source)
    abnormal = ghosts.score_features(G.ghost_features(lines, ghosts.cat_means, ghosts.as_of))
    scored = (lines.select("line_id", "order_id", "product_name", "order_status", "order_city", "order_country")
              .join(risk.select("line_id", "delay_probability", risk_level("delay_probability").alias("risk_level")), "line_id")
              .join(abnormal.select("line_id", F.col("days_since_order").cast("int").alias("days_since_order"),
                                    "anomaly_score", "is_ghost"), "line_id"))
    best = V.rank_vendors(V.quotes_in_force(t.vendor_offers, t.vendor_pool), 1)
    return V.attach_vendors(scored, best, ["vendor_name", "lead_time_days", "base_price_inr"]).select(
        "line_id", "order_id", "product_name", "order_status", "order_city", "order_country", "days_since_order",
        "delay_probability", "risk_level", "anomaly_score", "is_ghost", "vendor_name", "lead_time_days", "base_price_inr")
