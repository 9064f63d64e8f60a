"""Raw feed parsing and the CSV export round trip."""

import datetime as dt
import tempfile

import pytest

from povista.sources.csv_export import read_csv, write_csv
from povista.sources.feed import HeaderCollision, parse_feed, read_order_files
from povista.sources.tables import ORDER_FEED_SCHEMA


def feed(spark, lines):
    """Made-up raw feed lines for the tests."""
    return spark.createDataFrame(lines, ORDER_FEED_SCHEMA)


def test_headers_are_normalised_and_matched(spark):
    rows, quarantine, _ = parse_feed(feed(spark, [
        ("f1", 1, ' ORDER ID ,order date (DateOrders),Shipment mode,Product Category Name,"Product Name",Order Item Total'),
        ("f1", 2, '7,1/5/2023,Same Day,Tools,"Hex ""Key"", 5mm",NA'),
        ("f1", 3, '8,TBD, First Class ,?,Plain,"1,000"'),
        ("f1", 4, '9,1/5/2023'),
        ("f1", 5, ''),
        ("f2", 1, 'product_name,sales,Order_Id'),
        ("f2", 2, 'Bolt,12.5,10'),
    ]))
    got = {r["line_no"] if r["file_name"] == "f1" else -r["line_no"]: r for r in rows.collect()}
    assert got[2]["order_id"] == 7 and got[2]["order_date"] == dt.datetime(2023, 1, 5)
    assert got[2]["product_name"] == 'Hex "Key", 5mm' and got[2]["sales"] is None
    assert got[2]["shipping_mode"] == "Same Day" and got[2]["category_name"] == "Tools"
    assert got[3]["order_date"] is None and got[3]["shipping_mode"] == "First Class" and got[3]["sales"] is None
    assert got[-2]["sales"] == 12.5 and got[-2]["order_id"] == 10 and got[-2]["order_status"] is None
    bad = sorted((r["line_no"], r["reason"]) for r in quarantine.collect())
    assert bad == [(4, "wrong_field_count"), (5, "empty_line")]


def test_colliding_headers_fail(spark):
    with pytest.raises(HeaderCollision):
        parse_feed(feed(spark, [("f", 1, "a b,A-b"), ("f", 2, "1,2")]))


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up text values chosen to stress quoting, not real orders.
    rows = [(1, "a,b", "say \"hi\"", dt.datetime(2024, 2, 29, 13, 5)), (2, "", None, None),
            (3, "line\nbreak", " padded ", dt.datetime(2023, 1, 1)), (4, "é µ ünïcode", "x" * 5000, None)]
    schema = "id long, a string, b string, t timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = write_csv(df, tempfile.mkdtemp(prefix="run-"))
    back = read_csv(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_large_order_files_are_split_between_tasks(spark, tmp_path):
    # Made-up lines, in a file larger than one split.
    (tmp_path / "big.csv").write_text("Order Id,Sales\n" + "".join(f"{i},{i}.5\n" for i in range(30_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = read_order_files(spark, str(tmp_path)).rows
        assert rows.rdd.getNumPartitions() > 1
        assert rows.selectExpr("count(*)", "sum(order_id)", "sum(sales)").first() == (30_000, 449_985_000, 450_000_000.0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_folder_without_order_files_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_order_files(spark, str(tmp_path))
