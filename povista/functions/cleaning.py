"""Parsing and normalising raw order, event and quote columns.

All functions return Spark Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Order statuses, as the order system writes them once trimmed and upper-cased.
RESOLVED_STATUSES = ("COMPLETE", "CLOSED", "SUSPECTED_FRAUD", "CANCELED")
PENDING_STATUSES = ("PENDING", "PROCESSING", "PENDING_PAYMENT")
KNOWN_STATUSES = ("COMPLETE", "CLOSED", "PENDING", "PROCESSING", "PENDING_PAYMENT",
                  "CANCELED", "SUSPECTED_FRAUD")

# Order dates are month/day/year, optionally with a 24-hour time.
ORDER_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2})?$"

WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_status(c) -> Column:
    """Status trimmed and upper-cased; null stays null, unknown values stay."""
    return F.upper(F.trim(col(c)))


def is_pending(status) -> Column:
    return col(status).isin(*PENDING_STATUSES)


def is_resolved(status) -> Column:
    return col(status).isin(*RESOLVED_STATUSES)


def is_known_status(status) -> Column:
    return col(status).isin(*KNOWN_STATUSES)


def parse_order_date(c) -> Column:
    """Raw order date text to a zone-free timestamp, unreadable text to null.

    Text of the right shape (M/d/yyyy, optionally H:mm; leading zeros
    optional) is split into its numbers and assembled directly as a
    zone-free timestamp, so the session time zone never shifts a wall-clock
    time (no daylight-saving gaps), and impossible dates such as 2/30/2024
    or 13/45/2024 give null.
    """
    t = F.trim(col(c))
    date = F.substring_index(t, " ", 1)
    clock = F.substring_index(t, " ", -1)
    has_time = F.instr(t, " ") > 0
    stamp = F.try_make_timestamp_ntz(
        years=F.substring_index(date, "/", -1).cast("int"),
        months=F.substring_index(date, "/", 1).cast("int"),
        days=F.substring_index(F.substring_index(date, "/", 2), "/", -1).cast("int"),
        hours=F.when(has_time, F.substring_index(clock, ":", 1).cast("int")).otherwise(F.lit(0)),
        mins=F.when(has_time, F.substring_index(clock, ":", -1).cast("int")).otherwise(F.lit(0)),
        secs=F.lit(0))
    return F.when(t.rlike(ORDER_DATE_SHAPE), stamp)


def parse_whole_number(c) -> Column:
    """Text such as '5' or ' 5.0 ' to an int; 'NaN', 'n/a', '5.5', '' to null."""
    t = F.trim(col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN),
                  F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("int"))


def parse_decimal(c, to: str = "double") -> Column:
    """Plain decimal text ('12', '-3.5') to a number; anything else to null."""
    t = F.trim(col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(to))


def nan_to_null(c) -> Column:
    """NaN becomes null, so NaN and null mean the same missing value."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def number_or(c, default: float) -> Column:
    """A numeric column as double with NaN and null replaced by ``default``."""
    return F.coalesce(nan_to_null(col(c).cast("double")), F.lit(float(default)))


def vendor_key(c) -> Column:
    """Vendor match key: trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def whole_days_between(start, end) -> Column:
    """Whole elapsed days from ``start`` to ``end``, truncated."""
    return F.timestamp_diff("DAY", col(start), col(end))


def order_date_value(df) -> Column:
    """The order date of ``df`` as a timestamp, whether raw text or already parsed."""
    kind = dict(df.dtypes).get("order_date", "string")
    if kind.startswith("timestamp") or kind == "date":
        return F.col("order_date").cast("timestamp_ntz")
    return parse_order_date("order_date")


def real_days_value(df) -> Column:
    """Real shipping days of ``df`` as an int, whether raw text or already parsed."""
    kind = dict(df.dtypes).get("days_for_shipping_real", "string")
    if kind in ("int", "bigint", "smallint"):
        return F.col("days_for_shipping_real").cast("int")
    return parse_whole_number("days_for_shipping_real")


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a naive datetime (or null).

    Built from ISO text, so neither the session nor the Python process time
    zone can shift it.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
