"""povista: procurement analytics on Spark.

Cleans and enriches purchase-order lines, trains a late-delivery classifier,
ranks alternative vendors by lead time and price, flags abnormal pending
orders with a distributed isolation forest, and reports delivery KPIs. Every
job is a DataFrame or Spark ML plan over whole tables.
"""

__version__ = "0.1.0"
