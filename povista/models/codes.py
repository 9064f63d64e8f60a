"""Number codes for text categories, from a sorted dictionary that Spark builds and keeps as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from povista.operators.joins import DEFAULT_BROADCAST_ROWS
from povista.sources.storage import workspace


class CodeTable:
    """Codes 0..k-1 per category column, in ascending binary order of its values; other values have code k.

    ``table`` holds (feature, value, code). Values are sorted and numbered by
    range partitions, so a column may have any number of them.
    """

    def __init__(self, table: DataFrame, columns: tuple[str, ...]):
        self.table, self.columns = table, columns
        sizes = {r.feature: r["count"] for r in table.groupBy("feature").count().collect()}
        self.sizes = {c: sizes.get(c, 0) for c in columns}

    @classmethod
    def fit(cls, rows: DataFrame, columns: tuple[str, ...]) -> "CodeTable":
        spark = rows.sparkSession
        workspace(spark)
        pairs = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])))
        placed = pairs.where("value IS NOT NULL").distinct().orderBy("feature", "value").rdd.zipWithIndex()
        table = spark.createDataFrame(placed.map(lambda p: (*p[0], p[1])), "feature string, value string, place long").checkpoint()
        first = table.groupBy("feature").agg(F.min("place").alias("first"))
        return cls(table.join(F.broadcast(first), "feature").select("feature", "value", (F.col("place") - F.col("first")).cast("int").alias("code")), columns)

    def encode(self, rows: DataFrame) -> DataFrame:
        """``rows`` with an int column ``<name>_code`` per category column."""
        for c in self.columns:
            own = self.table.where(F.col("feature") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
            own = F.broadcast(own) if self.sizes[c] <= DEFAULT_BROADCAST_ROWS else own
            rows = rows.join(own, c, "left").withColumn(f"{c}_code", F.coalesce(f"{c}_code", F.lit(self.sizes[c])))
        return rows

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: tuple[str, ...]) -> "CodeTable":
        return cls(spark.read.parquet(path), columns)
