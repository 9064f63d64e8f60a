"""Exact running sums and ranks without a single-task window.

A window ordered over a whole table runs in one task. Here rows are first
cut into buckets of about ``rows_per_bucket`` by quantile boundaries of the
leading order column (from a distributed sketch), totals per bucket are
summed over the small bucket table, and each bucket finishes its own
running sum in parallel. Buckets are balanced by construction, so no task
holds more than a bucket.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F

from povista.operators.joins import sized_broadcast

ROWS_PER_BUCKET = 1_000_000


def _bucketed(df: DataFrame, column: str, n: int, rows_per_bucket: int) -> DataFrame:
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(column, probs, 1.0 / (4 * buckets))))
    splits = [-float("inf")] + cuts + [float("inf")]
    tmp = df.withColumn("_bucket_in", F.col(column).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_bucket_in", outputCol="_bucket").transform(tmp)
    return out.drop("_bucket_in")


def running_sum_before(df: DataFrame, order_cols: list[str], value_col: str,
                       group_cols: list[str] | tuple = (), out_col: str = "before",
                       rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over earlier rows of the group.

    Rows are ordered by ``order_cols``, which must be unique within a group
    and whose first column is numeric.
    """
    group_cols = list(group_cols)
    n = df.count()
    b = _bucketed(df, order_cols[0], n, rows_per_bucket)
    totals = b.groupBy(*group_cols, "_bucket").agg(F.sum(value_col).alias("_bucket_total"))
    wb = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(wb), F.lit(0)))
    b = b.join(sized_broadcast(offsets.drop("_bucket_total")), [*group_cols, "_bucket"], "left")
    wr = (Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
          .rowsBetween(Window.unboundedPreceding, -1))
    within = F.coalesce(F.sum(value_col).over(wr), F.lit(0))
    return b.withColumn(out_col, F.col("_offset") + within).drop("_bucket", "_offset")


def rank_within(df: DataFrame, group_col: str, order_cols: list[str],
                out_col: str = "rank") -> DataFrame:
    """Add a 0-based rank within ``group_col`` (order columns must be unique)
    and the group size as ``<out_col>_of``."""
    sizes = df.groupBy(group_col).agg(F.count("*").alias(f"{out_col}_of"))
    ranked = running_sum_before(df.withColumn("_one", F.lit(1)), order_cols, "_one",
                                [group_col], out_col).drop("_one")
    return ranked.join(sized_broadcast(sizes), group_col, "left")
