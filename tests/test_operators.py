"""Operators on small hand-built tables, including odd rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from povista.functions.draws import uniform
from povista.operators import orders as O
from povista.operators import vendors as V
from povista.operators.ranking import rank_within, running_sum_before
from povista.sources.tables import ORDER_LINES_SCHEMA, VENDOR_OFFERS_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def offers(spark, rows):
    """Made-up vendor quotes for the tests."""
    full = [(i, p, "cat", v, "S", "C", price, lead, 90.0, 1, T0 + dt.timedelta(days=d))
            for i, (p, v, lead, price, d) in enumerate(rows)]
    return spark.createDataFrame(full, VENDOR_OFFERS_SCHEMA)


def test_vendor_score_worked_example(spark):
    df = offers(spark, [("P", "A", 3, 900.0, 0), ("P", "B", 10, 500.0, 0), ("P", "C", 21, 700.0, 0)])
    got = {r["vendor_name"]: (r["vendor_rank"], round(r["vendor_score"], 6))
           for r in V.rank_vendors(V.quotes_in_force(df), None).collect()}
    assert got == {"B": (1, 0.727778), "A": (2, 0.7), "C": (3, 0.15)}


def test_lone_and_identical_vendors(spark):
    df = offers(spark, [("P", "Solo", 5, 100.0, 0), ("Q", "Zed", 5, 100.0, 0), ("Q", "Abe", 5, 100.0, 0)])
    got = sorted((r["product_name"], r["vendor_rank"], r["vendor_name"], round(r["vendor_score"], 9))
                 for r in V.rank_vendors(V.quotes_in_force(df), 3).collect())
    assert got == [("P", 1, "Solo", 1.0), ("Q", 1, "Abe", 1.0), ("Q", 2, "Zed", 1.0)]


def test_latest_quote_wins_and_vendor_names_fold(spark):
    pool = spark.createDataFrame([(1, "Acme Tools", "S")], "vendor_id long, vendor_name string, home_state string")
    df = offers(spark, [("P", "acme tools ", 9, 100.0, 0), ("P", "ACME TOOLS", 4, 300.0, 5),
                        ("P", "Other Co", 6, 200.0, 1)])
    rows = {r["vendor_name"]: r for r in V.quotes_in_force(df, pool).collect()}
    assert set(rows) == {"Acme Tools", "Other Co"}
    assert rows["Acme Tools"]["lead_time_days"] == 4 and rows["Acme Tools"]["quotes"] == 2


def test_merge_quotes_is_idempotent(spark):
    df = offers(spark, [("P", "A", 3, 900.0, 0), ("P", "A", 5, 800.0, 3)])
    once = V.merge_quotes(None, df)
    twice = V.merge_quotes(once, df)
    assert sorted(once.collect()) == sorted(twice.collect())


def lines(spark, rows):
    """Made-up order lines for the tests, from
    (line_id, status, order_date, real, scheduled, late, product, sales, loaded day)."""
    full = []
    for (lid, status, date, real, sched, late, product, sales, day) in rows:
        full.append((lid, lid // 10, status, date, "Standard Class", real, sched, late, "Cat", product, 1, 10.0,
                     0.0, 0.1, sales, sales, 1.0, 0.0, sales, "Consumer", "R", "T", T0 + dt.timedelta(days=day)))
    return spark.createDataFrame(full, ORDER_LINES_SCHEMA)


def test_first_delivery_wins_and_copies_count_once(spark):
    df = lines(spark, [(1, "pending", "1/2/2024", "3", 2, 1, "X", 5.0, 0),
                       (1, "COMPLETE", "1/2/2024", "3", 2, 1, "X", 5.0, 9),
                       (2, None, "TBD", "NaN", 2, None, None, float("nan"), 0)])
    got = {r["line_id"]: r["order_status"] for r in O.enrich_orders(df).collect()}
    assert got == {1: "PENDING", 2: None}
    red = O.redelivered_lines(df).collect()
    assert [(r["line_id"], r["deliveries"], r["differing"]) for r in red] == [(1, 2, True)]


def test_pending_or_fallback_switches_when_nothing_pending(spark):
    rows = [(i, "COMPLETE", "1/2/2024", "3", 2, 0, "X", 1.0, 0) for i in range(5)]
    out = O.pending_or_fallback(lines(spark, rows), n=3).collect()
    assert sorted(r["line_id"] for r in out) == [0, 1, 2] and all(r["is_fallback"] for r in out)


def test_hash_draws_ignore_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "line_id")
    a = O.sample_lines(df.withColumn("loaded_at", F.lit(T0).cast("timestamp_ntz")), 50, 7)
    b = O.sample_lines(df.repartition(13).withColumn("loaded_at", F.lit(T0).cast("timestamp_ntz")), 50, 7)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    u = df.select(uniform(F.lit(1), "line_id").alias("u")).agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= u[0] and u[1] < 1 and abs(u[2] - 0.5) < 0.05


def test_geo_overlay_keeps_town_in_region(spark):
    places = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b1", "B"), ("c1", "C"), ("c2", "C"), ("c3", "C")],
                                   "city string, state string")
    df = spark.range(3000).select(F.col("id").alias("line_id"), F.lit(T0).cast("timestamp_ntz").alias("loaded_at"))
    out = O.geo_overlay_mask(df, places, 42)
    pairs = {(r["order_country"], r["order_city"]) for r in out.collect()}
    assert pairs <= {("A", "a1"), ("A", "a2"), ("B", "b1"), ("C", "c1"), ("C", "c2"), ("C", "c3")}
    share = out.groupBy("order_country").count().collect()
    assert all(abs(r["count"] / 3000 - 1 / 3) < 0.05 for r in share)
    other = O.geo_overlay_mask(df.repartition(7), places, 42)
    assert sorted(out.collect()) == sorted(other.collect())


def test_running_sums_and_ranks_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), int(rng.integers(0, 3)), float(rng.random())) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, g int, u double")
    ranked = rank_within(df, "g", ["u", "id"], "r").collect()
    for g in range(3):
        mine = sorted((r["u"], r["id"], r["r"]) for r in ranked if r["g"] == g)
        assert [x[2] for x in mine] == list(range(len(mine)))
    small = running_sum_before(df.withColumn("one", F.lit(1)), ["u", "id"], "one", rows_per_bucket=700)
    got = sorted((r["u"], r["before"]) for r in small.collect())
    assert [b for _, b in got] == list(range(5000))


def test_alternate_vendors_are_distinct_in_range_and_repeatable(spark):
    pool = spark.createDataFrame([(i, f"Vendor {i}", "S") for i in range(38)],
                                 "vendor_id long, vendor_name string, home_state string")
    places = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b1", "B")], "city string, state string")
    rows = [(i, "COMPLETE", "1/2/2024", "3", 2, 0, f"P{i % 300}", 1.0, 0) for i in range(900)]
    rows.append((5000, "COMPLETE", "1/2/2024", "3", 2, 0, "Only Null Category", 1.0, 0))
    df = lines(spark, rows).withColumn(
        "category_name", F.when(F.col("product_name") == "Only Null Category", None).otherwise(F.col("category_name")))
    built = V.build_alternate_vendors(df, pool, places, 42)
    got = built.collect()
    per = {}
    for r in got:
        per.setdefault(r["product_name"], []).append(r)
    assert len(per) == 301
    for product, rs in per.items():
        assert len(rs) in (2, 3) and sorted(r["preference_rank"] for r in rs) == list(range(1, len(rs) + 1))
        assert len({r["vendor_name"] for r in rs}) == len(rs)
        for r in rs:
            assert 500 <= r["base_price_inr"] <= 50_000 and 3 <= r["lead_time_days"] <= 21
            assert 70 <= r["on_time_rate_pct"] <= 99 and (r["vendor_state"], r["vendor_city"]) in {
                ("A", "a1"), ("A", "a2"), ("B", "b1")}
    assert {r["category"] for r in per["Only Null Category"]} == {""}
    assert 0.3 < sum(len(rs) == 3 for rs in per.values()) / len(per) < 0.7
    again = V.build_alternate_vendors(df.repartition(5), pool, places, 42).collect()
    assert sorted(again) == sorted(got)
    other = V.build_alternate_vendors(df, pool, places, 7).collect()
    assert sorted(other) != sorted(got)


def test_geo_overlay_depends_on_seed(spark):
    places = spark.createDataFrame([("a1", "A"), ("b1", "B"), ("c1", "C")], "city string, state string")
    df = spark.range(200).select(F.col("id").alias("line_id"), F.lit(T0).cast("timestamp_ntz").alias("loaded_at"))
    a = O.geo_overlay_mask(df, places, 1).collect()
    b = O.geo_overlay_mask(df, places, 2).collect()
    assert sorted(a) != sorted(b)


def test_worklist_fallback_rule(spark):
    from povista.plans.delay import worklist
    below = [(i, 0.01 * i) for i in range(25)]
    out = worklist(spark.createDataFrame(below, "line_id long, delay_probability double")).collect()
    assert len(out) == 20 and all(r["is_fallback"] for r in out)
    assert sorted(r["line_id"] for r in out) == list(range(5, 25))
    one = [(i, 0.30 if i == 7 else 0.1) for i in range(25)]
    out = worklist(spark.createDataFrame(one, "line_id long, delay_probability double")).collect()
    assert [(r["line_id"], r["is_fallback"]) for r in out] == [(7, False)]


def test_salted_join_matches_broadcast_join(spark, sf001):
    from povista.sources.tables import Tables
    t = Tables(spark, sf001)
    pending = O.distinct_lines(t.order_lines).select("line_id", "product_name")
    ranked = V.rank_vendors(V.quotes_in_force(t.vendor_offers, t.vendor_pool), 3)
    cols = ["vendor_rank", "vendor_name", "vendor_score"]
    broadcast = V.attach_vendors(pending, ranked, cols)
    salted = V.attach_vendors(pending, ranked, cols, max_broadcast_rows=0, salts=8)
    assert sorted(map(repr, broadcast.collect())) == sorted(map(repr, salted.select(*broadcast.columns).collect()))
    assert V.hot_keys(pending, "product_name", 0.05).count() >= 1


def test_lowest_lines_equal_a_full_sort(spark):
    # Made-up lines, some delivered many times.
    rows = [(i % 50, 1, "CLOSED", None, None, None, None, None, None, f"p{i % 50}", *[None] * 12, T0 + dt.timedelta(days=i)) for i in range(900)]
    df = spark.createDataFrame(rows + [(99, *rows[0][1:])] * 200, ORDER_LINES_SCHEMA)
    for n in (0, 1, 7, 50, 51, 1000):
        assert [r.line_id for r in O.order_preview(df, n).collect()] == [*range(50), 99][:n]
    drawn = sorted((r.u, r.line_id) for r in df.select(uniform(F.lit(3), "line_id").alias("u"), "line_id").distinct().collect())
    assert {r.line_id for r in O.sample_lines(df, 20, 3).collect()} == {line for _, line in drawn[:20]}


def test_a_line_first_delivered_closed_is_not_pending(spark):
    # Made-up lines: 1 is delivered closed, then pending; 2 the other way round.
    row = lambda line, status, day: (line, 1, status, *[None] * 19, T0 + dt.timedelta(days=day))
    df = spark.createDataFrame([row(1, "CLOSED", 0), row(1, "PENDING", 1), row(2, " pending", 0), row(2, "CLOSED", 1), row(2, " pending", 0)], ORDER_LINES_SCHEMA)
    pending = O.pending_lines(df)
    assert [r.line_id for r in pending.collect()] == [2]
