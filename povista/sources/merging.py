"""Stored tables that a batch of changes is merged into, at the cost of what the batch touches.

Rows lie in parts, chosen by an expression over their key. A merge reads and
rewrites only the parts its changes fall into, and then commits a list of all
parts as a new version: a stop before that leaves the old version in force,
and repeating a merge changes nothing as long as combining rows does not.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from povista.sources import storage


class MergedTable:
    """A table at ``path`` whose rows of one key are merged by ``combine``.

    ``combine`` takes stored and changed rows together and returns one row per
    key. ``part`` gives the whole number of the part a row belongs to; rows of
    one key must share it.
    """

    def __init__(self, path: str, schema: str, part: Column, combine: Callable[[DataFrame], DataFrame]):
        self.path, self.schema, self.part, self.combine = path, schema, part, combine

    def parts(self, spark: SparkSession, version: str | None = None) -> dict[str, str]:
        """The folder of every part of a version, by default the newest."""
        version = version or storage.latest_version(spark, self.path)
        return json.loads(storage.read_text(spark, os.path.join(version, "parts.json"))) if version else {}

    def read(self, spark: SparkSession, version: str | None = None, only: list[str] | None = None) -> DataFrame:
        parts = self.parts(spark, version)
        folders = [folder for part, folder in parts.items() if only is None or part in only]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def merge(self, changes: DataFrame, onto: str | None = None, replace: bool = False) -> str:
        """Merge rows into the newest version, or the version ``onto``, and return the new version.

        With ``replace`` the table starts over from the changes alone.
        """
        spark = changes.sparkSession
        changes = storage.kept(changes)
        parts = {} if replace else self.parts(spark, onto)
        touched = [str(r[0]) for r in changes.select(self.part.alias("part")).distinct().collect()]
        rows = changes if replace else self.read(spark, onto, touched).unionByName(changes)
        version = storage.new_version(self.path)
        merged = self.combine(rows).withColumn("_part", self.part)
        merged.repartition("_part").write.partitionBy("_part").parquet(os.path.join(version, "rows"))
        parts |= {part: os.path.join(version, "rows", f"_part={part}") for part in touched}
        storage.write_text(spark, os.path.join(version, "parts.json"), json.dumps(parts))
        storage.mark_committed(spark, version)
        return version
