"""Vendor jobs: ranking, re-sourcing, coverage, exposure and quote hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from povista.operators import awards as A
from povista.operators import vendors as V
from povista.plans.common import output, report_counts, tables, write_and_read
from povista.sources import storage

# The product a buyer looks up when none is named.
DEFAULT_PRODUCT = "Corrugated Shipping Carton 40x30x30 (KT-000001)"


def alternate_vendor_ranking(spark: SparkSession, source: str, top_n: int = 3) -> DataFrame:
    t = tables(spark, source)
    return V.alternate_vendor_ranking(t.vendor_offers, t.vendor_pool, top_n)


def vendors_for_product(spark: SparkSession, source: str,
                        product_name: str = DEFAULT_PRODUCT) -> DataFrame:
    return V.vendors_for_product(tables(spark, source).vendor_offers, product_name)


def vendor_score_bands(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return V.vendor_score_bands(t.vendor_offers, t.vendor_pool)


def resource_pending_orders(spark: SparkSession, source: str, top_n: int = 3) -> DataFrame:
    t = tables(spark, source)
    return V.resource_pending_orders(t.order_lines, t.vendor_offers, t.vendor_pool, top_n)


def vendor_coverage_gaps(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return V.vendor_coverage_gaps(t.order_lines, t.vendor_offers)


def close_vendor_gaps(spark: SparkSession, source: str, top_n: int = 3) -> DataFrame:
    t = tables(spark, source)
    return V.close_vendor_gaps(t.order_lines, t.vendor_offers, t.vendor_pool, top_n)


def vendor_quote_history(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return V.vendor_quote_history(t.vendor_offers, t.vendor_pool)


def vendor_exposure(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return V.vendor_exposure(t.order_lines, t.vendor_offers, t.vendor_pool)


def vendor_profile(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return V.vendor_profile(t.vendor_offers, t.vendor_pool)


def validate_vendor_offers(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    q = V.validate_vendor_offers(t.vendor_offers, t.vendor_pool)
    out = write_and_read(q, output(spark, source, "vendor_quarantine"))
    report_counts(out, "rule", "vendor quarantine per rule")
    return out


def vendor_preview(spark: SparkSession, source: str, n: int = 100) -> DataFrame:
    """The ``n`` quotes with the smallest ``offer_id``, as stored."""
    return tables(spark, source).vendor_offers.drop("quoted_at").orderBy("offer_id").limit(n)


def vendor_lead_time_reliability(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return A.vendor_lead_time_reliability(t.order_lines, t.line_awards, t.vendor_offers, t.vendor_pool)


def vendor_switch_plan(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return A.vendor_switch_plan(t.order_lines, t.line_awards, t.vendor_offers, t.vendor_pool)


def build_alternate_vendors(spark: SparkSession, source: str, seed: int = 42,
                            lines: DataFrame | None = None) -> DataFrame:
    """Draw the alternate-vendor table from the order catalogue and replace it whole."""
    t = tables(spark, source)
    built = V.build_alternate_vendors(t.order_lines if lines is None else lines,
                                      t.vendor_pool, t.place_pool, seed)
    return write_and_read(built, output(spark, source, "alternate_vendors"))


def upsert_vendor_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Merge the landed quotes into the table of quotes in force.

    The quote log (each offer once) and the table derived from it are
    committed as new versions; replaying quotes changes neither.
    """
    t = tables(spark, source)
    log_path = output(spark, source, "vendor_quotes/log")
    current_log = storage.read_latest(spark, log_path)
    merged = write_and_read(V.merge_quotes(current_log, t.vendor_offers), log_path)
    in_force = V.quotes_in_force(merged, t.vendor_pool).select(*V.QUOTE_TABLE_COLUMNS)
    return write_and_read(in_force, output(spark, source, "vendor_quotes/in_force"))
