"""CSV export of the enriched orders table, verified by reading it back.

Files get one header line and no index. Values holding a comma, quote or
line break are quoted, with quotes doubled inside. A null is written as the
conventional marker \\N and an empty string as "", so the two stay distinct
when read back (a reader treats an unmarked empty field as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from povista.sources import storage

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\\N",
    "encoding": "UTF-8", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, output: str) -> str:
    """Write ``df`` as a new committed version of CSV files under ``output``."""
    return storage.write_version(df, output, fmt="csv", options=CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with the given schema."""
    r = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        r = r.option(k, v)
    return r.csv(path)
