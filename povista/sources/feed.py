"""Raw order CSV files, on disk or landed one text line per row, into canonical rows.

Headers differ by file in spelling, case, spacing and order. A header name
is normalised (trimmed; every character outside A-Z, a-z, 0-9 and _ becomes
_; runs of _ collapse; outer _ are dropped) and matched, ignoring case, to
the canonical columns and their accepted alternatives. Data lines are split
by a regular expression that honours double quotes, entirely inside the
JVM; lines that are empty or have a different number of fields than their
header are quarantined.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from povista.functions import cleaning as C
from povista.operators.joins import sized_broadcast
from povista.sources import storage

# Canonical output columns: (output name, type, accepted header names in
# order of preference).
FEED_COLUMNS = (
    ("order_id", "bigint", ("Order_Id",)),
    ("order_date", "timestamp_ntz", ("order_date_DateOrders", "Order_Date")),
    ("order_status", "string", ("Order_Status",)),
    ("shipping_mode", "string", ("Shipping_Mode", "Shipment_mode")),
    ("days_for_shipping_real", "int", ("Days_for_shipping_real",)),
    ("days_for_shipment_scheduled", "int", ("Days_for_shipment_scheduled",)),
    ("late_delivery_risk", "int", ("Late_delivery_risk",)),
    ("category_name", "string", ("Category_Name", "Product_Category_Name")),
    ("product_name", "string", ("Product_Name",)),
    ("order_item_quantity", "int", ("Order_Item_Quantity",)),
    ("product_price", "double", ("Product_Price",)),
    ("sales", "double", ("Sales", "Order_Item_Total")),
    ("benefit_per_order", "double", ("Benefit_per_order",)),
    ("customer_segment", "string", ("Customer_Segment",)),
    ("order_city", "string", ("Order_City",)),
    ("order_country", "string", ("Order_Country",)),
)

# One CSV field after its comma: a double-quoted run ("" inside is a quote) or
# plain text. The runs are possessive, so a long field needs no backtracking.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
# Values read as missing.
MISSING_VALUES = ("", "NA")


class HeaderCollision(ValueError):
    """Two headers of one file normalise to the same name."""


def normalise_name(c) -> F.Column:
    n = F.regexp_replace(F.trim(c), r"[^A-Za-z0-9_]", "_")
    n = F.regexp_replace(n, r"_+", "_")
    return F.regexp_replace(n, r"^_+|_+$", "")


def _unquote_sql() -> str:
    return ("transform(regexp_extract_all(concat(',', line_text), '{p}', 1), f -> "
            "CASE WHEN length(f) >= 2 AND startswith(f, '\"') AND endswith(f, '\"') "
            "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)").format(
        p=FIELD_PATTERN.replace("\\", "\\\\"))


def file_headers(feed: DataFrame) -> DataFrame:
    """Per file: normalised header names, in the file's column order."""
    return named_headers(feed.where(F.col("line_no") == 1))


def named_headers(first_lines: DataFrame) -> DataFrame:
    heads = first_lines.select("file_name", F.expr(_unquote_sql()).alias("names"))
    return heads.select("file_name", F.transform("names", lambda n: normalise_name(n)).alias("names"))


def header_collisions(headers: DataFrame) -> DataFrame:
    """Files in which two header names normalise to the same name (ignoring case)."""
    names = headers.select("file_name", F.explode(F.transform("names", lambda n: F.lower(n))).alias("n"))
    return names.groupBy("file_name", "n").count().where(F.col("count") > 1)


def _typed(value: F.Column, to: str) -> F.Column:
    if to == "string":
        return value
    if to == "timestamp_ntz":
        return C.parse_order_date(value)
    if to == "double":
        return C.parse_decimal(value, "double")
    number = C.parse_decimal(value, "decimal(38,10)")
    return F.when(number == F.floor(number), number.try_cast(to))


def header_positions(headers: DataFrame) -> DataFrame:
    """Per file: field count and the 1-based field position of each output column.

    The first accepted header present in a file names the column; a column
    no header names has no position. Resolved once per file, not per line.
    """
    lowered = F.transform("names", lambda n: F.lower(n))
    cols = []
    for out, _, accepted in FEED_COLUMNS:
        pos = F.coalesce(*[F.nullif(F.array_position(lowered, a.lower()), F.lit(0)) for a in accepted])
        cols.append(pos.cast("int").alias(f"_pos_{out}"))
    return headers.select("file_name", F.size("names").alias("_fields_expected"), *cols)


class ParsedFeed(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame
    lines: DataFrame


def parse_feed(feed: DataFrame, check_collisions: bool = True, cache: bool = False) -> ParsedFeed:
    """Split raw feed lines (file name, line number, text) into canonical rows and quarantined lines."""
    return parse_lines(feed.where(F.col("line_no") > 1), file_headers(feed), ["file_name", "line_no"], check_collisions, cache)


def parse_lines(lines: DataFrame, headers: DataFrame, keys: list[str], check_collisions: bool = True,
                cache: bool = False) -> ParsedFeed:
    """Parse data lines (``file_name``, ``line_text``) by the header of their file; ``keys`` stay beside the values.

    The per-file header positions (one short row per file) are joined to data lines after
    a size check. Each stage below is its own projection, so the field
    split runs once per line and each raw value is parsed once. With
    ``cache`` the split lines (returned as ``lines``) are persisted, so
    writing both outputs parses the feed once; unpersist them afterwards.
    """
    if check_collisions:
        clash = header_collisions(headers).limit(1).collect()
        if clash:
            raise HeaderCollision(f"{clash[0]['file_name']}: two headers normalise to '{clash[0]['n']}'")
    data = lines.withColumn("fields", F.expr(_unquote_sql()))
    data = data.join(sized_broadcast(header_positions(headers)), "file_name", "left")
    empty = F.trim("line_text") == ""
    wrong = F.col("_fields_expected").isNull() | (F.size("fields") != F.col("_fields_expected"))
    data = data.withColumn("_bad", F.when(empty, "empty_line").when(wrong, "wrong_field_count"))
    if cache:
        data = data.persist()
    quarantine = data.where(F.col("_bad").isNotNull()).select(
        *keys, F.col("_bad").alias("reason"), "line_text")
    good = data.where(F.col("_bad").isNull())
    names = [out for out, _, _ in FEED_COLUMNS]
    raw = good.select(*keys, *[
        F.trim(F.when(F.col(f"_pos_{o}").isNotNull(), F.element_at("fields", F.col(f"_pos_{o}")))).alias(o)
        for o in names])
    values = raw.select(*keys, *[
        F.when(~F.col(o).isin(*MISSING_VALUES), F.col(o)).alias(o) for o in names])
    rows = values.select(*keys, *[
        _typed(F.col(o), typ).cast(typ).alias(o) for o, typ, _ in FEED_COLUMNS])
    return ParsedFeed(rows, quarantine, data)


def read_order_files(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> ParsedFeed:
    """Read all order CSV files below ``folder``, each by its own header, one record per line.

    ``file_name`` is the path below the folder. Lines are read as bytes and
    decoded, and large files are split between tasks: the header is the first
    line of the task that holds the start of the file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    if not lines.inputFiles():
        raise FileNotFoundError(f"no order files in {folder}")
    fs, path = storage.filesystem(spark, folder)
    root = fs.makeQualified(path).toUri().getRawPath().rstrip("/") + "/"
    below = F.substring_index(F.col("_metadata.file_path"), root, -1)
    # Numbered in reading order: both uses below read the same splits, so a line has the same number in both.
    lines = lines.select(F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))).alias("file_name"),
                         F.decode(F.col("value").cast("binary"), encoding).alias("line_text"),
                         (F.col("_metadata.file_block_start") == 0).alias("at_start"), F.monotonically_increasing_id().alias("place"))
    first = lines.where("at_start").groupBy("file_name").agg(F.min(F.struct("place", "line_text")).alias("head"))
    first = storage.kept(first.select("file_name", F.col("head.line_text").alias("line_text"), F.col("head.place").alias("head_place")))
    data = lines.join(sized_broadcast(first.select("file_name", "head_place")), "file_name").where("place <> head_place")
    return parse_lines(data, named_headers(first), ["file_name"])
