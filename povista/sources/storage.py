"""Where jobs keep their outputs, and how they commit them atomically.

Outputs live under the shared folder the cluster names in
``spark.checkpoint.dir``. Each output is a folder of versions; a version
counts only once its commit marker exists, so a stop mid-write never leaves
a half-written output that looks present. Replacing an output writes a new
version; readers always take the newest committed one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def workspace(spark: SparkSession) -> str:
    """The shared folder for job outputs, from ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh folder of its
    own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = sc.getCheckpointDir()
        if current:
            path = os.path.dirname(current.rstrip("/"))
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="povista-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, for several passes to read."""
    workspace(df.sparkSession)
    return df.checkpoint()


def data_root(spark: SparkSession, source: str) -> str:
    """Output folder for jobs over the data folder ``source``."""
    # A path with a scheme names the same folder from every working directory.
    place = source.rstrip("/") if ":/" in source else os.path.abspath(source)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(workspace(spark), "povista", digest)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def mark_committed(spark: SparkSession, path: str) -> None:
    fs, p = filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(p, COMMIT_MARKER), True).close()


def new_version(output: str) -> str:
    """A fresh, never-used version folder inside ``output``."""
    return os.path.join(output, f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")


def committed_versions(spark: SparkSession, output: str) -> list[str]:
    """Committed version folders of ``output``, oldest first."""
    fs, p = filesystem(spark, output)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return [os.path.join(output, n) for n in names
            if fs.exists(jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(p, n), COMMIT_MARKER))]


def latest_version(spark: SparkSession, output: str) -> str | None:
    """The newest committed version of ``output``, or None."""
    versions = committed_versions(spark, output)
    return versions[-1] if versions else None


def write_version(df: DataFrame, output: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, options: dict | None = None) -> str:
    """Write ``df`` as a new committed version of ``output`` and return its path."""
    spark = df.sparkSession
    path = new_version(output)
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(path)
    mark_committed(spark, path)
    return path


def read_latest(spark: SparkSession, output: str, fmt: str = "parquet",
                schema: str | None = None, options: dict | None = None) -> DataFrame | None:
    path = latest_version(spark, output)
    if path is None:
        return None
    r = spark.read.format(fmt)
    if schema:
        r = r.schema(schema)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 document (model metadata) straight to the file system."""
    fs, p = filesystem(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a document written by :func:`write_text`."""
    fs, p = filesystem(spark, path)
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
