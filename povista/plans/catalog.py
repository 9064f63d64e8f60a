"""The project's tables and its product lookup, by name, for SQL users of a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from povista.plans import orders, vendors
from povista.plans.common import tables

# The body reads the quotes through a view, so its filter reaches their files.
PRODUCT_LOOKUP = """CREATE OR REPLACE TEMPORARY FUNCTION vendors_for_product(product STRING)
RETURNS TABLE (offer_id BIGINT, vendor_name STRING, vendor_city STRING, vendor_state STRING, lead_time_days INT,
               base_price_inr DOUBLE, on_time_rate_pct DOUBLE, quoted_at TIMESTAMP_NTZ)
RETURN SELECT offer_id, vendor_name, vendor_city, vendor_state, lead_time_days, base_price_inr, on_time_rate_pct, quoted_at
       FROM vendor_offers WHERE product_name = vendors_for_product.product"""


def sql_tables(spark: SparkSession, source: str, product: str = vendors.DEFAULT_PRODUCT) -> DataFrame:
    """Name the tables ``orders`` and ``alternate_vendors`` and the function ``vendors_for_product``; count what each gives.

    Afterwards ``spark.sql("SELECT * FROM vendors_for_product(:p)", {"p": name})``
    looks a product up; the name is bound as a value and never read as SQL.
    """
    orders.ingest_order_lines(spark, source).createOrReplaceTempView("orders")
    vendors.upsert_vendor_quotes(spark, source).createOrReplaceTempView("alternate_vendors")
    tables(spark, source).vendor_offers.createOrReplaceTempView("vendor_offers")
    spark.sql(PRODUCT_LOOKUP)
    return spark.sql("""SELECT 'orders' AS name, count(*) AS row_count FROM orders
                        UNION ALL SELECT 'alternate_vendors', count(*) FROM alternate_vendors
                        UNION ALL SELECT 'vendors_for_product', count(*) FROM vendors_for_product(:product)""", {"product": product})
