"""Explicit schemas of the landed procurement tables and their readers.

Reading with a declared schema (never inference) keeps types stable across
files and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES_SCHEMA = (
    "line_id bigint, order_id bigint, order_status string, order_date string, "
    "shipping_mode string, days_for_shipping_real string, days_for_shipment_scheduled int, "
    "late_delivery_risk int, category_name string, product_name string, "
    "order_item_quantity int, product_price double, order_item_discount_rate double, "
    "order_item_profit_ratio double, order_item_total double, sales double, "
    "order_profit_per_order double, benefit_per_order double, sales_per_customer double, "
    "customer_segment string, order_country string, order_city string, loaded_at timestamp_ntz"
)

STATUS_EVENTS_SCHEMA = (
    "event_id bigint, line_id bigint, order_id bigint, new_status string, "
    "event_time timestamp_ntz, received_at timestamp_ntz, source string, note string"
)

VENDOR_OFFERS_SCHEMA = (
    "offer_id bigint, product_name string, category string, vendor_name string, "
    "vendor_state string, vendor_city string, base_price_inr double, lead_time_days int, "
    "on_time_rate_pct double, preference_rank int, quoted_at timestamp_ntz"
)

LINE_AWARDS_SCHEMA = (
    "award_id bigint, line_id bigint, vendor_id bigint, offer_id bigint, awarded_at timestamp_ntz"
)

ORDER_FEED_SCHEMA = "file_name string, line_no int, line_text string"

VENDOR_POOL_SCHEMA = "vendor_id bigint, vendor_name string, home_state string"

PLACE_POOL_SCHEMA = "city string, state string"

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "status_events": STATUS_EVENTS_SCHEMA,
    "vendor_offers": VENDOR_OFFERS_SCHEMA,
    "line_awards": LINE_AWARDS_SCHEMA,
    "order_feed": ORDER_FEED_SCHEMA,
    "vendor_pool": VENDOR_POOL_SCHEMA,
    "place_pool": PLACE_POOL_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The landed tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def stream_path(self, name: str) -> str:
        """A glob naming exactly this table's files, usable as a stream source.

        File stream sources need a folder or a glob; a glob on the final
        character matches the single landed file without touching its siblings.
        """
        path = table_path(self.root, name)
        return path[:-1] + "[" + path[-1] + "]"
