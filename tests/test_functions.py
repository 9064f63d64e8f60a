"""Hand-worked cases for the parsing, banding and formatting expressions."""

import datetime as dt

from pyspark.sql import functions as F

from povista.functions import cleaning as C
from povista.operators.orders import order_age_days


def one_col(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_whole_number_parsing(spark):
    vals = [" 12 ", "5.0", "5.5", "1e3", "x", "1,000", "NaN", "1d", "", None, "-3"]
    out = [r[0] for r in one_col(spark, vals, "string").select(C.parse_whole_number("x")).collect()]
    assert out == [12, 5, None, None, None, None, None, None, None, None, -3]


def test_order_date_parsing(spark):
    vals = [" 1/5/2023 ", "01/05/2023 7:05", "13/45/2024", "00/00/0000", "2024-01-05", "TBD", "", None,
            "12/31/2024 23:59", "1/1/2023 20:09:33"]
    out = [r[0] for r in one_col(spark, vals, "string").select(C.parse_order_date("x")).collect()]
    assert out == [dt.datetime(2023, 1, 5), dt.datetime(2023, 1, 5, 7, 5), None, None, None, None, None,
                   None, dt.datetime(2024, 12, 31, 23, 59), None]


def test_order_age_truncates_whole_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 23),), (dt.datetime(2020, 1, 2, 1),), (dt.datetime(2019, 12, 30, 1),), (None,)],
        "d timestamp_ntz")
    as_of = F.lit(dt.datetime(2020, 1, 2, 1)).cast("timestamp_ntz")
    assert [r[0] for r in df.select(order_age_days("d", as_of)).collect()] == [0, 0, 3, 0]


def test_nan_is_missing(spark):
    df = one_col(spark, [float("nan"), None, 2.5], "double")
    assert [r[0] for r in df.select(C.number_or("x", 0.0)).collect()] == [0.0, 0.0, 2.5]


def test_order_dates_ignore_the_session_time_zone(spark):
    # 2:30 on a daylight-saving change day does not exist in New York local time.
    df = one_col(spark, ["3/12/2023 2:30", "2/30/2024", "2/29/2024 24:00"], "string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        out = [r[0] for r in df.select(C.parse_order_date("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out == [dt.datetime(2023, 3, 12, 2, 30), None, None]
