"""Line awards: the vendor each order line was bought from, against its quote and the alternatives.

A line can be awarded more than once; its latest award holds, ties going to
the larger ``award_id``. The accepted quote may be unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from povista.functions import cleaning as C
from povista.operators.joins import sized_broadcast
from povista.operators.orders import distinct_lines, pending_lines
from povista.operators.vendors import attach_vendors, quotes_in_force, rank_vendors


def latest_awards(line_awards: DataFrame) -> DataFrame:
    """The award in force of each line: ``line_id``, ``vendor_id`` and ``offer_id``."""
    latest = Window.partitionBy("line_id").orderBy(F.col("awarded_at").desc(), F.col("award_id").desc())
    return (line_awards.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
            .select("line_id", "vendor_id", "offer_id"))


def awarded_lines(lines: DataFrame, line_awards: DataFrame, vendor_offers: DataFrame,
                  vendor_pool: DataFrame) -> DataFrame:
    """Lines that have an award, with ``awarded_vendor`` (its pool name) and the quoted terms."""
    quotes = vendor_offers.select(F.col("offer_id").alias("_offer"), F.col("lead_time_days").alias("quoted_days"),
                                  F.col("base_price_inr").alias("quoted_price"))
    names = vendor_pool.select("vendor_id", F.col("vendor_name").alias("awarded_vendor"))
    # Lines bought without a quote get a key of their own that no quote has, so a
    # shuffle join does not send them all to one task.
    offer = F.coalesce("offer_id", -F.abs(F.xxhash64("line_id")) - 1)
    placed = lines.join(latest_awards(line_awards), "line_id").withColumn("_offer", offer)
    return (placed.join(sized_broadcast(quotes), "_offer", "left").drop("_offer")
            .join(sized_broadcast(names), "vendor_id", "left"))


def vendor_lead_time_reliability(order_lines: DataFrame, line_awards: DataFrame, vendor_offers: DataFrame,
                                 vendor_pool: DataFrame) -> DataFrame:
    """Per vendor, quoted lead time against real shipping days of the lines it supplied.

    Lines whose product ranks the vendor first are counted apart. Lines
    without real days or a quoted lead time are left out.
    """
    lines = distinct_lines(order_lines)
    lines = lines.select("line_id", "product_name", C.real_days_value(lines).alias("actual_days"))
    placed = awarded_lines(lines.where(F.col("actual_days").isNotNull()), line_awards, vendor_offers, vendor_pool)
    first = rank_vendors(quotes_in_force(vendor_offers, vendor_pool), 1)
    placed = attach_vendors(placed.where(F.col("quoted_days").isNotNull()), first, ["vendor_key"])
    ranked_first = F.coalesce(F.col("vendor_key") == C.vendor_key("awarded_vendor"), F.lit(False))
    return placed.groupBy("vendor_id", ranked_first.alias("ranked_first")).agg(
        F.max("awarded_vendor").alias("vendor_name"), F.count("*").alias("lines"),
        F.avg("quoted_days").alias("avg_quoted_days"), F.avg("actual_days").alias("avg_actual_days"),
        F.avg((F.col("actual_days") <= F.col("quoted_days")).cast("int")).alias("kept_share"))


def vendor_switch_plan(order_lines: DataFrame, line_awards: DataFrame, vendor_offers: DataFrame,
                       vendor_pool: DataFrame) -> DataFrame:
    """Per awarded pending line, the best other vendor and what switching would save.

    A product ranks each vendor once, so its best two always hold the best
    one that is not the current vendor.
    """
    lines = pending_lines(order_lines).select("line_id", "product_name")
    placed = awarded_lines(lines, line_awards, vendor_offers, vendor_pool)
    best = rank_vendors(quotes_in_force(vendor_offers, vendor_pool), 2)
    best = best.groupBy("product_name").agg(F.sort_array(F.collect_list(F.struct(
        "vendor_rank", "vendor_key", "vendor_name", "lead_time_days", "base_price_inr"))).alias("best"))
    current = C.vendor_key("awarded_vendor")
    other = F.filter("best", lambda v: F.coalesce(v["vendor_key"] != current, F.lit(True)))
    plan = attach_vendors(placed, best, ["best"]).withColumn("new", F.get(other, F.lit(0)))
    return plan.select(
        "line_id", "product_name", F.col("awarded_vendor").alias("current_vendor"),
        F.col("new.vendor_name").alias("new_vendor"), F.col("new.lead_time_days").alias("new_lead_time_days"),
        F.col("new.base_price_inr").alias("new_price_inr"),
        (F.col("quoted_days") - F.col("new.lead_time_days")).alias("days_saved"),
        (F.col("quoted_price") - F.col("new.base_price_inr")).alias("price_saved_inr"))
