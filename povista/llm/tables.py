"""Intermediate tables that several passes read, kept in the shared folder."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from povista.sources.storage import workspace

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder named by ``spark.checkpoint.dir``."""
    return os.path.join(workspace(spark), "povista", "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh, existing folder in the shared storage, as a URI that tasks can write to."""
    path = scratch_path(spark, name)
    if ":/" not in path:
        path = f"file://{os.path.abspath(path)}"
    files, where = fs.FileSystem.from_uri(path)
    files.create_dir(where, recursive=True)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Cuts the lineage, so losing an executor never repeats the work before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pass_in_small_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand rows to Python tasks about ``size`` bytes at a time, for the rest of the session.

    Spark counts rows by default, and ten thousand whole texts can be hundreds
    of megabytes. A limit that the session already has stays.
    """
    if _BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES, size)


def one_task_each(files: DataFrame) -> DataFrame:
    """The rows of a written table of files, each in a task of its own."""
    return files.repartition(max(1, files.count()))
