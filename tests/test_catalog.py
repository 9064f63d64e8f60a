"""Tables and the product lookup are there by name for SQL statements."""

from povista.plans import catalog
from povista.sources.tables import read_table


def test_lookup_filters_where_files_are_read(spark, sf001):
    catalog.sql_tables(spark, sf001)
    plan = spark.sql("SELECT * FROM vendors_for_product(:p)", {"p": "Bolt"})._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(product_name,Bolt)" in plan


def test_lookup_is_exact_for_odd_names(spark, tmp_path, sf001):
    # Made-up product names that hold quotes and SQL.
    odd = ["it's", 'a "b"', "100%; --", "50% é\\n"]
    quotes = read_table(spark, sf001, "vendor_offers").limit(4).collect()
    schema = read_table(spark, sf001, "vendor_offers").schema
    catalog.sql_tables(spark, sf001)
    spark.createDataFrame([(*q[:1], name, *q[2:]) for q, name in zip(quotes, odd)], schema).createOrReplaceTempView("vendor_offers")
    for q, name in zip(quotes, odd):
        assert [r.offer_id for r in spark.sql("SELECT * FROM vendors_for_product(?)", [name]).collect()] == [q.offer_id]
