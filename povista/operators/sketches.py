"""Approximate statistics at scale: quantiles, distinct counts, hot keys.

Each runs as one partial aggregation with a mergeable sketch, so cost and
memory per task stay bounded however large a group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from povista.functions import cleaning as C
from povista.operators.orders import distinct_lines
from povista.sources.storage import workspace

# Quantile sketch accuracy: rank error at most count / accuracy, so groups
# smaller than the accuracy get exact ranks.
QUANTILE_ACCURACY = 10_000


def value_quantiles_by_category(order_lines: DataFrame,
                                quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per category: exact value count and sketch estimates of the quantiles.

    A quantile q is the value at rank ceil(q x count), within a rank error
    of count / 10,000.
    """
    lines = distinct_lines(order_lines).select("category_name", C.nan_to_null("sales").alias("v"))
    g = lines.where(F.col("v").isNotNull()).groupBy("category_name").agg(
        F.count("*").alias("lines"),
        F.percentile_approx("v", list(quantiles), QUANTILE_ACCURACY).alias("qs"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return g.select("category_name", "lines", *[F.col("qs")[i].alias(n) for i, n in enumerate(names)])


def distinct_products_by_region(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region: exact line count and a HyperLogLog++ distinct-product estimate."""
    lines = distinct_lines(order_lines)
    return lines.groupBy("order_country").agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("product_name", rsd).alias("approx_products"))


def top_products(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all lines.

    Counting per product combines map-side, so even a product holding a
    third of all lines costs one small partial count per task; the counts
    are exact, which keeps the share test exact too. The total is the sum
    of the per-product counts (null product included), read off the grouped
    table, which is checkpointed once (one row per product) rather than
    recomputed for a second pass over the lines.
    """
    workspace(order_lines.sparkSession)
    counts = (distinct_lines(order_lines).select("product_name")
              .groupBy("product_name").agg(F.count("*").alias("approx_lines"))).checkpoint()
    total = counts.agg(F.sum("approx_lines")).first()[0] or 0
    return (counts.where(F.col("product_name").isNotNull())
            .withColumn("approx_share", F.col("approx_lines") / F.lit(max(total, 1)))
            .where(F.col("approx_share") >= min_share))


def approx_cutoff(scored: DataFrame, score: str, rate: float = 0.08) -> DataFrame:
    """One row: population size, sketch cut-off at ``rate``, and lines below it.

    The cut-off is a population value at rank ceil(rate x n) within a rank
    error of n / 10,000 (exact for fewer than 10,000 rows); the count below
    it is exact. The score column is checkpointed once; the cut-off is a
    scalar subquery over it.
    """
    workspace(scored.sparkSession)
    s = scored.select(F.col(score).alias("s")).where(F.col("s").isNotNull()).checkpoint()
    cutoff = s.agg(F.percentile_approx("s", rate, QUANTILE_ACCURACY)).scalar()
    return s.agg(F.count("*").alias("pending_lines"),
                 F.first(cutoff).alias("cutoff"),
                 F.count_if(F.col("s") < cutoff).alias("flagged")).select(
        "pending_lines", F.col("cutoff").cast("double").alias("cutoff"), "flagged")
