"""Keeping the buyers' worklist current: what changed for pending lines since the last run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from povista.functions import cleaning as C
from povista.operators import vendors as V
from povista.plans.common import output, tables
from povista.sources.merging import MergedTable
from povista.sources.tables import VENDOR_OFFERS_SCHEMA

LINES_SCHEMA = ("line_id long, first struct<loaded_at: timestamp_ntz, product_name: string, own_status: string>, "
                "last struct<event_time: timestamp_ntz, event_id: long, status: string>")
LINES_PER_PART = 1_000_000
OFFER_PARTS = 64


def stored_lines(path: str) -> MergedTable:
    """Per line its first delivery and its newest valid status event; either may arrive before the other."""
    return MergedTable(path, LINES_SCHEMA, F.floor(F.col("line_id") / LINES_PER_PART),
                       lambda rows: rows.groupBy("line_id").agg(F.min("first").alias("first"), F.max("last").alias("last")))


def stored_offers(path: str) -> MergedTable:
    """The quotes in force: the latest of each product and vendor."""
    newest = F.max_by(F.struct(*[c.split()[0] for c in VENDOR_OFFERS_SCHEMA.split(", ")]), F.struct("quoted_at", "offer_id"))
    return MergedTable(path, VENDOR_OFFERS_SCHEMA, F.pmod(F.xxhash64("product_name"), F.lit(OFFER_PARTS)),
                       lambda rows: rows.groupBy("product_name", C.vendor_key("vendor_name").alias("_vendor")).agg(newest.alias("q")).select("q.*"))


def line_changes(order_lines: DataFrame, status_events: DataFrame) -> DataFrame:
    """Deliveries and valid status events as rows of the stored lines."""
    first, last = (f.strip() for f in LINES_SCHEMA.split(", first ")[1].split(", last "))
    lines = order_lines.select("line_id", F.struct("loaded_at", "product_name", C.clean_status("order_status").alias("own_status")).alias("first"),
                               F.lit(None).cast(last).alias("last"))
    status = C.clean_status("new_status")
    events = status_events.where(C.is_known_status(status)).select(
        "line_id", F.lit(None).cast(first).alias("first"), F.struct("event_time", "event_id", status.alias("status")).alias("last"))
    return lines.unionByName(events)


def worklist_state(lines: DataFrame, offers: DataFrame, vendor_pool: DataFrame, name: str) -> DataFrame:
    """Per arrived line its status, whether it is pending, and the best vendor for its product."""
    best = V.rank_vendors(V.quotes_in_force(offers, vendor_pool), 1).select("product_name", "vendor_name")
    arrived = lines.where("first IS NOT NULL").select("line_id", F.col("first.product_name").alias("product_name"),
                                                      F.coalesce("last.status", "first.own_status").alias("status"))
    return V.attach_vendors(arrived, best, ["vendor_name"]).select(
        "line_id", F.col("status").alias(f"{name}_status"), F.coalesce(C.is_pending("status"), F.lit(False)).alias(f"{name}_pending"),
        F.col("vendor_name").alias(f"{name}_vendor"))


def refresh_worklist(spark: SparkSession, source: str, since: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """Lines that became pending, stopped being pending or have another best vendor since ``since``.

    The state before then is stored; what arrived later is merged into it, and
    both versions are compared. A rerun after a stop builds the same versions.
    """
    t = tables(spark, source)
    at = C.ntz_literal(since)
    lines, offers = stored_lines(output(spark, source, "worklist/lines")), stored_offers(output(spark, source, "worklist/offers"))
    states = []
    before = None
    for name, arrived in (("old", lambda c: F.col(c) < at), ("new", lambda c: F.col(c) >= at)):
        changed = line_changes(t.order_lines.where(arrived("loaded_at")), t.status_events.where(arrived("received_at")))
        versions = (lines.merge(changed, before and before[0], replace=before is None),
                    offers.merge(t.vendor_offers.where(arrived("quoted_at")), before and before[1], replace=before is None))
        states.append(worklist_state(lines.read(spark, versions[0]), offers.read(spark, versions[1]), t.vendor_pool, name))
        before = versions
    both = states[0].join(states[1], "line_id", "full")
    was, now = (F.coalesce(c, F.lit(False)) for c in ("old_pending", "new_pending"))
    other = ~F.lower("old_vendor").eqNullSafe(F.lower("new_vendor"))
    change = F.when(now & ~was, "opened").when(was & ~now, "closed").when(was & now & other, "vendor")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "line_id", "change", "old_status", "new_status", "old_vendor", "new_vendor")
