"""Approximate statistics jobs: value quantiles, distinct products, hot products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from povista.operators import sketches as K
from povista.plans.common import tables


def approx_value_quantiles_by_category(spark: SparkSession, source: str) -> DataFrame:
    return K.value_quantiles_by_category(tables(spark, source).order_lines)


def approx_distinct_products_by_region(spark: SparkSession, source: str) -> DataFrame:
    return K.distinct_products_by_region(tables(spark, source).order_lines)


def approx_top_products(spark: SparkSession, source: str, min_share: float = 0.01) -> DataFrame:
    return K.top_products(tables(spark, source).order_lines, min_share)
