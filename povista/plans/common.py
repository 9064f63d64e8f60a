"""Helpers shared by the jobs."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from povista.sources import storage
from povista.sources.tables import Tables

log = logging.getLogger("povista")


def tables(spark: SparkSession, source: str) -> Tables:
    return Tables(spark, source)


def output(spark: SparkSession, source: str, name: str) -> str:
    """Folder of the named output for jobs over ``source``."""
    return os.path.join(storage.data_root(spark, source), name)


def write_and_read(df: DataFrame, path: str, **kw) -> DataFrame:
    """Commit ``df`` as a new version of ``path`` and return it read back."""
    version = storage.write_version(df, path, **kw)
    return df.sparkSession.read.parquet(version)


def report_counts(df: DataFrame, key: str, what: str) -> dict:
    """Log and return the row count per value of ``key`` (a small aggregate)."""
    counts = {r[0]: r[1] for r in df.groupBy(key).count().collect()}
    log.info("%s: %s", what, counts)
    return counts
