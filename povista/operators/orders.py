"""Order-line operators: deduplication, enrichment, audits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from povista.functions import cleaning as C
from povista.sources import storage
from povista.functions.draws import draw_index, uniform
from povista.operators.joins import sized_broadcast

DOUBLE_COLUMNS = ("product_price", "order_item_discount_rate", "order_item_profit_ratio",
                  "order_item_total", "sales", "order_profit_per_order",
                  "benefit_per_order", "sales_per_customer")

ENRICHED_COLUMNS = (
    "line_id", "order_id", "order_status", "order_date", "shipping_mode",
    "days_for_shipping_real", "days_for_shipment_scheduled", "late_delivery_risk",
    "category_name", "product_name", "order_item_quantity", "product_price",
    "order_item_discount_rate", "order_item_profit_ratio", "order_item_total", "sales",
    "order_profit_per_order", "benefit_per_order", "sales_per_customer",
    "customer_segment", "order_country", "order_city", "shipping_delay_days",
    "days_since_order")


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: its first delivery (earliest ``loaded_at``).

    A row number per line, ordered by load time, keeps the first copy.
    Spark applies the ``= 1`` limit inside each task before the shuffle (a
    window group limit), so repeated deliveries are dropped map-side, and
    column pruning keeps the shuffle to the columns a caller goes on to
    use. Copies loaded at the same instant are exact copies, so ties are
    harmless.

    A table without ``loaded_at`` is taken to hold one row per line already,
    as the enriched orders table does, and passes through unchanged: report
    operators run on it without any shuffle for deduplication.
    """
    if "loaded_at" not in order_lines.columns:
        return order_lines
    first = Window.partitionBy("line_id").orderBy("loaded_at")
    return (order_lines.withColumn("_delivery", F.row_number().over(first))
            .where(F.col("_delivery") == 1).drop("_delivery", "loaded_at"))


def pending_lines(order_lines: DataFrame) -> DataFrame:
    """One row per line whose first delivery is pending.

    The status filter reaches the scan. A later delivery may state another
    status, so what it keeps is then held against each line's earliest load
    time, which takes two numbers per line.
    """
    pending = order_lines.where(C.is_pending(C.clean_status("order_status")))
    if "loaded_at" not in order_lines.columns:
        return pending
    first = order_lines.groupBy("line_id").agg(F.min("loaded_at").alias("_first"))
    earliest = pending.join(first.withColumnRenamed("line_id", "_line"), (F.col("line_id") == F.col("_line")) & (F.col("loaded_at") <= F.col("_first")), "left_semi")
    return distinct_lines(earliest)


def write_orders(orders: DataFrame, output: str) -> str:
    """Write a version of the orders table, partitioned by a copy of the status.

    The status itself stays in the files: folder names would turn an empty one
    into null and a numeric one into a number.
    """
    named = orders.withColumn("status_part", F.concat(F.lit("status="), "order_status"))
    return storage.write_version(named, output, partition_by=["status_part"])


def latest_order_date(lines: DataFrame):
    """Scalar subquery: the latest readable order date over all lines."""
    return lines.agg(F.max(C.order_date_value(lines))).scalar()


def order_age_days(order_date, as_of) -> F.Column:
    """Whole days from the order date to ``as_of``; 0 when the date is unknown."""
    return F.coalesce(C.whole_days_between(order_date, as_of), F.lit(0))


def with_clean_fields(lines: DataFrame) -> DataFrame:
    """Canonical status, parsed date and real days; NaN turned into null."""
    out = lines.withColumns({
        "order_status": C.clean_status("order_status"),
        "order_date": C.parse_order_date("order_date"),
        "days_for_shipping_real": C.parse_whole_number("days_for_shipping_real"),
    })
    out = out.withColumns({c: C.nan_to_null(c) for c in DOUBLE_COLUMNS if c in lines.columns})
    return out.withColumn(
        "shipping_delay_days",
        (F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")).cast("int"))


def enrich_orders(order_lines: DataFrame) -> DataFrame:
    """The cleaned, enriched orders table: one row per line.

    Order age counts whole days to the latest readable order date in the
    table (a scalar subquery), not to today, so reruns are repeatable.
    """
    lines = distinct_lines(order_lines)
    as_of = latest_order_date(order_lines)
    out = with_clean_fields(lines)
    out = out.withColumn("days_since_order", order_age_days("order_date", as_of).cast("int"))
    return out.select(*ENRICHED_COLUMNS)


def ingest_counts(order_lines: DataFrame) -> DataFrame:
    """One row: lines, unreadable (non-null) order dates and real days."""
    lines = distinct_lines(order_lines)
    return lines.agg(
        F.count("*").alias("lines"),
        F.count_if(C.parse_order_date("order_date").isNull()).alias("unreadable_dates"),
        F.count_if(F.col("days_for_shipping_real").isNotNull()
                   & C.parse_whole_number("days_for_shipping_real").isNull()).alias("unreadable_real_days"))


# Data rules of the order ingest, in report order.
ORDER_RULES = ("no_product", "bad_status", "bad_date", "bad_real_days", "bad_sales")


def validate_order_lines(order_lines: DataFrame) -> DataFrame:
    """One row per line and broken rule, with the offending raw value.

    All five rules are checked in one pass: each line yields an array of
    (rule, raw value, broken) structs that is filtered and exploded.
    """
    lines = distinct_lines(order_lines)
    status = C.clean_status("order_status")
    checks = {
        "no_product": (F.col("product_name"),
                       F.col("product_name").isNull() | (F.trim("product_name") == "")),
        "bad_status": (F.col("order_status"), status.isNull() | ~C.is_known_status(status)),
        "bad_date": (F.col("order_date"), C.parse_order_date("order_date").isNull()),
        "bad_real_days": (F.col("days_for_shipping_real"),
                          F.col("days_for_shipping_real").isNotNull()
                          & C.parse_whole_number("days_for_shipping_real").isNull()),
        "bad_sales": (F.col("sales").cast("string"),
                      F.col("sales").isNull() | F.isnan("sales")),
    }
    items = F.array(*[
        F.struct(F.lit(rule).alias("rule"), raw.cast("string").alias("raw_value"),
                 broken.alias("broken"))
        for rule, (raw, broken) in ((r, checks[r]) for r in ORDER_RULES)])
    return (lines.select("line_id", F.inline(F.filter(items, lambda x: x["broken"])))
            .select("line_id", "rule", "raw_value"))


def row_fingerprint(cols: list[str]) -> F.Column:
    """A 64-bit hash of the values of ``cols``, nulls included by position.

    The hash skips nulls, so a mask of which columns are null is hashed too;
    NaN hashes as one value.
    """
    mask = F.array(*[F.col(c).isNull() for c in cols])
    return F.xxhash64(*[F.col(c) for c in cols], mask)


def redelivered_lines(order_lines: DataFrame) -> DataFrame:
    """Lines delivered more than once, with counts, load times and a change flag.

    Copies are compared through the minimum and maximum of a fingerprint of
    all other columns: equal exactly when every copy is equal (up to a
    2^-64 collision). Everything aggregated is a number, so the aggregate
    is hash-based and combines map-side, and the shuffle carries a line id
    and four numbers per row instead of every column.
    """
    others = [c for c in order_lines.columns if c not in ("line_id", "loaded_at")]
    g = order_lines.withColumn("_h", row_fingerprint(others)).groupBy("line_id").agg(
        F.count("*").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min("_h").alias("lo"), F.max("_h").alias("hi"))
    return (g.where(F.col("deliveries") > 1)
            .select("line_id", "deliveries", "first_loaded_at", "last_loaded_at",
                    (F.col("lo") != F.col("hi")).alias("differing")))


def order_totals(order_lines: DataFrame) -> DataFrame:
    """Roll lines up to orders: line count, quantity, value, statuses, products."""
    lines = distinct_lines(order_lines)
    return lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("order_item_quantity").cast("bigint")).alias("quantity"),
        F.sum(C.nan_to_null("sales")).alias("order_value"),
        F.count_distinct(C.clean_status("order_status")).alias("statuses"),
        F.count_distinct("product_name").alias("products"))


def lowest_lines(order_lines: DataFrame, key: F.Column, n: int) -> DataFrame:
    """One row for each of the ``n`` lines with the lowest ``key`` (ties by line id).

    A bound is sought first, among the lowest keys of all deliveries, so that
    only about ``n`` rows are deduplicated instead of the table. Deliveries of
    a line share its key.
    """
    keyed = order_lines.withColumn("_key", key)
    looked_at = 2 * n
    while n > 0:
        low = keyed.select("_key", "line_id").orderBy("_key", "line_id").limit(looked_at)
        found = low.distinct().orderBy("_key", "line_id").limit(n).agg(F.count("*"), F.max("_key")).first()
        if found[0] == n:
            keyed = keyed.where(F.col("_key") <= found[1])
            break
        if low.count() < looked_at:
            break
        looked_at *= 4
    return distinct_lines(keyed).orderBy("_key", "line_id").limit(n).drop("_key")


def order_preview(order_lines: DataFrame, n: int = 2000) -> DataFrame:
    """The ``n`` lines with the smallest line_id, cleaned for display."""
    lines = lowest_lines(order_lines, F.col("line_id"), n)
    return lines.select(
        "line_id", "order_id", C.clean_status("order_status").alias("order_status"),
        C.order_date_value(lines).alias("order_date"), "product_name",
        C.nan_to_null("sales").alias("sales")).orderBy("line_id")


def sample_lines(order_lines: DataFrame, n: int = 3000, seed: int = 42) -> DataFrame:
    """Exactly min(n, lines) distinct lines, uniformly without replacement.

    Each line gets a hash of (seed, line_id) as its sort key and the n
    smallest keys win: the choice depends only on line_id and seed.
    """
    return lowest_lines(order_lines, uniform(F.lit(seed), "line_id"), n)


def sample_orders(order_lines: DataFrame, n: int = 3000, seed: int = 42) -> DataFrame:
    return sample_lines(order_lines, n, seed).select(
        "line_id", "product_name", C.clean_status("order_status").alias("order_status"),
        C.nan_to_null("sales").alias("sales"))


def pending_or_fallback(order_lines: DataFrame, n: int = 50_000) -> DataFrame:
    """Pending lines; or, when none is pending, the n lines with the smallest id.

    Both branches sit in one lazy plan; the fallback branch is gated by a
    scalar count of pending lines, so no driver round trip is needed.
    """
    shown = ("line_id", C.clean_status("order_status").alias("status"))
    pending = pending_lines(order_lines).select(*shown)
    pending_count = order_lines.agg(F.count_if(C.is_pending(C.clean_status("order_status")))).scalar()
    fallback = (distinct_lines(order_lines).select(*shown).where(pending_count == 0).orderBy("line_id").limit(n)
                .withColumn("is_fallback", F.lit(True)))
    return pending.withColumn("is_fallback", F.lit(False)).unionByName(fallback)


def indexed_places(place_pool: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Regions numbered 0..k-1 and, within each region, towns numbered 0..m-1.

    The pool holds a few dozen places; windows here run over the pool only.
    """
    places = place_pool.select("state", "city").dropDuplicates()
    states = places.select("state").distinct().withColumn(
        "state_idx", F.row_number().over(Window.orderBy("state")) - 1)
    states = states.withColumn("n_states", F.count("*").over(Window.partitionBy(F.lit(1))))
    cities = places.withColumns({
        "city_idx": F.row_number().over(Window.partitionBy("state").orderBy("city")) - 1,
        "n_cities": F.count("*").over(Window.partitionBy("state")),
    })
    return states, cities


def draw_places(df: DataFrame, place_pool: DataFrame, key_cols: list, seed: int,
                state_col: str = "drawn_state", city_col: str = "drawn_city") -> DataFrame:
    """Give each row a region drawn uniformly from the pool, then a town in it.

    Draws hash (seed, key columns), so they are repeatable under any
    partitioning. The indexed pool is broadcast after a size check.
    """
    states, cities = indexed_places(place_pool)
    states = sized_broadcast(states)
    cities = sized_broadcast(cities)
    n_states = states.agg(F.max("n_states")).scalar()
    keyed = df.withColumn("_state_idx", draw_index(n_states, F.lit(seed), F.lit("state"), *key_cols))
    keyed = keyed.join(states.select(F.col("state_idx").alias("_state_idx"),
                                     F.col("state").alias(state_col)), "_state_idx", "left")
    keyed = keyed.join(cities.select(F.col("state").alias(state_col), F.col("n_cities").alias("_n_cities"))
                       .dropDuplicates([state_col]), state_col, "left")
    keyed = keyed.withColumn("_city_idx", draw_index("_n_cities", F.lit(seed), F.lit("city"), *key_cols))
    keyed = keyed.join(cities.select(F.col("state").alias(state_col), F.col("city_idx").alias("_city_idx"),
                                     F.col("city").alias(city_col)), [state_col, "_city_idx"], "left")
    return keyed.drop("_state_idx", "_city_idx", "_n_cities")


def geo_overlay_mask(order_lines: DataFrame, place_pool: DataFrame, seed: int = 42) -> DataFrame:
    """Replace each line's region and town with a repeatable draw from the pool."""
    lines = distinct_lines(order_lines).select("line_id")
    drawn = draw_places(lines, place_pool, ["line_id"], seed, "order_country", "order_city")
    return drawn.select("line_id", "order_country", "order_city",
                        F.col("order_country").alias("derived_state"),
                        F.col("order_city").alias("derived_city"))


def product_name_variants(order_lines: DataFrame, vendor_offers: DataFrame) -> DataFrame:
    """Spellings of product names that collide once trimmed and lower-cased."""
    lines = (distinct_lines(order_lines).where(F.col("product_name").isNotNull())
             .groupBy("product_name").agg(F.count("*").alias("order_lines")))
    offers = (vendor_offers.where(F.col("product_name").isNotNull())
              .groupBy("product_name").agg(F.count("*").alias("offers")))
    names = (lines.join(offers, "product_name", "full")
             .withColumn("match_key", F.lower(F.trim("product_name"))))
    names = names.withColumn("_spellings", F.count("*").over(Window.partitionBy("match_key")))
    return names.where(F.col("_spellings") > 1).select(
        "match_key", "product_name",
        F.coalesce("order_lines", F.lit(0)).alias("order_lines"),
        F.coalesce("offers", F.lit(0)).alias("offers"))
