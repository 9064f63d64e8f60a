"""Reporting jobs: KPIs, late-delivery breakdowns and ledger checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from povista.operators import reports as R
from povista.plans.common import tables


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return R.kpi_summary(t.order_lines, t.vendor_offers)


def status_distribution(spark: SparkSession, source: str) -> DataFrame:
    return R.status_distribution(tables(spark, source).order_lines)


def late_by_state(spark: SparkSession, source: str) -> DataFrame:
    return R.late_by_state(tables(spark, source).order_lines)


def late_by_shipping_mode(spark: SparkSession, source: str) -> DataFrame:
    return R.late_by_shipping_mode(tables(spark, source).order_lines)


def monthly_late_trend(spark: SparkSession, source: str) -> DataFrame:
    return R.monthly_late_trend(tables(spark, source).order_lines)


def product_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return R.product_delay_profile(t.order_lines, t.vendor_offers)


def late_flag_audit(spark: SparkSession, source: str) -> DataFrame:
    return R.late_flag_audit(tables(spark, source).order_lines)


def line_economics_check(spark: SparkSession, source: str) -> DataFrame:
    return R.line_economics_check(tables(spark, source).order_lines)


def pending_backlog_by_age(spark: SparkSession, source: str) -> DataFrame:
    return R.pending_backlog_by_age(tables(spark, source).order_lines)
