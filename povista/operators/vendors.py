"""Vendor quote operators: quotes in force, weighted ranking and exposure.

Quotes are grouped by exact product name and by vendor name trimmed and
compared ignoring case. A vendor is shown in the vendor pool's spelling when
a pool name matches, else as trimmed. Among a vendor's quotes for a product
the latest ``quoted_at`` is in force, ties going to the larger ``offer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from povista.functions import cleaning as C
from povista.functions.draws import draw_index, uniform
from povista.functions.formatting import score_tier
from povista.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, sized_broadcast
from povista.operators.orders import distinct_lines, draw_places, pending_lines
from povista.sources.storage import workspace

# Weights of the vendor score: lead time counts 70%, price 30%.
WEIGHT_LEAD_TIME = 0.7
WEIGHT_PRICE = 0.3
# Keeps the min-max normalisation defined when all values are equal.
NORM_EPSILON = 1e-9

QUOTE_FIELDS = ("offer_id", "category", "vendor_state", "vendor_city", "base_price_inr",
                "lead_time_days", "on_time_rate_pct", "preference_rank", "quoted_at")


def pool_names(vendor_pool: DataFrame) -> DataFrame:
    """Vendor keys of the pool, with the pool's spelling where a key has only one."""
    g = vendor_pool.groupBy(C.vendor_key("vendor_name").alias("vendor_key")).agg(
        F.when(F.count("*") == 1, F.min("vendor_name")).alias("pool_name"))
    return g.withColumn("in_pool", F.lit(True))


def with_vendor_names(offers: DataFrame, vendor_pool: DataFrame | None) -> DataFrame:
    """Add ``vendor_key``, ``pool_name`` and the display ``vendor_name``."""
    keyed = offers.withColumn("vendor_key", C.vendor_key("vendor_name"))
    if vendor_pool is None:
        keyed = keyed.withColumns({"pool_name": F.lit(None).cast("string"), "in_pool": F.lit(False)})
    else:
        keyed = keyed.join(sized_broadcast(pool_names(vendor_pool)), "vendor_key", "left")
    return keyed.withColumn("vendor_name", F.coalesce("pool_name", F.trim("vendor_name")))


def quotes_in_force(vendor_offers: DataFrame, vendor_pool: DataFrame | None = None) -> DataFrame:
    """One row per product and vendor: the latest quote, plus how many were merged.

    The winner is the maximum of a struct led by (quoted_at, offer_id), an
    aggregate that combines map-side, so many re-quotes cost no extra shuffle.
    """
    winner = F.struct("quoted_at", "offer_id", "vendor_name", "in_pool",
                      *[c for c in QUOTE_FIELDS if c not in ("quoted_at", "offer_id")])
    g = (with_vendor_names(vendor_offers, vendor_pool)
         .groupBy("product_name", "vendor_key")
         .agg(F.max(winner).alias("w"), F.count("*").alias("quotes")))
    return g.select("product_name", "vendor_key", F.col("w.vendor_name").alias("vendor_name"),
                    F.coalesce("w.in_pool", F.lit(False)).alias("in_pool"),
                    *[F.col(f"w.{c}").alias(c) for c in QUOTE_FIELDS], "quotes")


def score_vendors(in_force: DataFrame) -> DataFrame:
    """Weighted lead-time and price score within each product.

    Quotes without a lead time or price are left out. The min-max window is
    partitioned by product and has no ordering, so its frame is the product.
    """
    q = in_force.where(F.col("lead_time_days").isNotNull() & F.col("base_price_inr").isNotNull())
    w = Window.partitionBy("product_name")
    lead, price = F.col("lead_time_days"), F.col("base_price_inr")
    nl = (lead - F.min(lead).over(w)) / (F.max(lead).over(w) - F.min(lead).over(w) + NORM_EPSILON)
    np_ = (price - F.min(price).over(w)) / (F.max(price).over(w) - F.min(price).over(w) + NORM_EPSILON)
    return q.withColumn("vendor_score",
                        WEIGHT_LEAD_TIME * (1 - nl) + WEIGHT_PRICE * (1 - np_))


def rank_vendors(in_force: DataFrame, top_n: int | None = 3) -> DataFrame:
    """Number vendors per product by score desc, lead time asc, name asc."""
    return number_vendors(score_vendors(in_force), top_n)


def number_vendors(scored: DataFrame, top_n: int | None) -> DataFrame:
    w = Window.partitionBy("product_name").orderBy(
        F.col("vendor_score").desc(), F.col("lead_time_days").asc(), F.col("vendor_name").asc())
    ranked = scored.withColumn("vendor_rank", F.row_number().over(w))
    return ranked if top_n is None else ranked.where(F.col("vendor_rank") <= top_n)


RANKING_COLUMNS = ("product_name", "vendor_rank", "vendor_name", "vendor_city", "vendor_state",
                   "lead_time_days", "base_price_inr", "on_time_rate_pct", "vendor_score")


def alternate_vendor_ranking(vendor_offers: DataFrame, vendor_pool: DataFrame,
                             top_n: int = 3) -> DataFrame:
    """The best ``top_n`` vendors in force for every product."""
    return rank_vendors(quotes_in_force(vendor_offers, vendor_pool), top_n).select(*RANKING_COLUMNS)


def vendors_for_product(vendor_offers: DataFrame, product_name: str) -> DataFrame:
    """Every quote for one exactly named product, superseded ones included."""
    return vendor_offers.where(F.col("product_name") == F.lit(product_name)).select(
        "offer_id", "vendor_name", "vendor_city", "vendor_state", "lead_time_days",
        "base_price_inr", "on_time_rate_pct", "quoted_at")


def vendor_score_bands(vendor_offers: DataFrame, vendor_pool: DataFrame) -> DataFrame:
    """Every vendor in force per product with its score and good/fair/poor tier."""
    scored = score_vendors(quotes_in_force(vendor_offers, vendor_pool))
    return scored.select("product_name", "vendor_name", "vendor_score",
                         score_tier("vendor_score").alias("tier"))


def hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows: at most 1 / min_share keys."""
    counts = df.groupBy(key).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("_n") >= total * min_share)).select(key)


def attach_vendors(lines: DataFrame, ranked: DataFrame, vendor_cols: list[str],
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, salts: int = 32,
                   hot_share: float = 0.01) -> DataFrame:
    """Left-join each line to its product's ranked vendors, one row per vendor.

    The ranked side holds at most a few rows per product and is broadcast
    when its size check passes. Otherwise the join shuffles on product, and
    products holding at least ``hot_share`` of the lines (so at most
    1 / hot_share of them, a bounded table that is safe to broadcast) and
    lines without a product are salted: their lines spread over ``salts`` partitions by a hash of the
    line, and their few vendor rows are copied once per salt.
    """
    right = ranked.select("product_name", *vendor_cols)
    workspace(lines.sparkSession)
    right = right.checkpoint()
    if fits_broadcast(right, max_broadcast_rows):
        return lines.join(F.broadcast(right), "product_name", "left")
    hot = F.broadcast(hot_keys(lines, "product_name", hot_share).withColumn("_hot", F.lit(True)))
    salted_lines = lines.join(hot, "product_name", "left").withColumn(
        "_salt", F.when(F.col("_hot") | F.col("product_name").isNull(), F.pmod(F.xxhash64("line_id"), F.lit(salts))).otherwise(F.lit(0)))
    salted_right = right.join(hot, "product_name", "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                           .otherwise(F.array(F.lit(0))))).drop("_hot")
    return (salted_lines.join(salted_right, ["product_name", "_salt"], "left")
            .drop("_salt", "_hot"))


def resource_pending_orders(order_lines: DataFrame, vendor_offers: DataFrame,
                            vendor_pool: DataFrame, top_n: int = 3) -> DataFrame:
    """Each pending line with the best alternative vendors for its product."""
    pending = (pending_lines(order_lines)
               .select("line_id", "product_name"))
    ranked = rank_vendors(quotes_in_force(vendor_offers, vendor_pool), top_n)
    return attach_vendors(pending, ranked, ["vendor_rank", "vendor_name", "lead_time_days",
                                            "base_price_inr", "vendor_score"]).select(
        "line_id", "product_name", "vendor_rank", "vendor_name", "lead_time_days",
        "base_price_inr", "vendor_score")


def covered_products(vendor_offers: DataFrame) -> DataFrame:
    """Products with at least one quote in force that has a lead time and price."""
    q = quotes_in_force(vendor_offers, None)
    return (q.where(F.col("lead_time_days").isNotNull() & F.col("base_price_inr").isNotNull())
            .select("product_name").distinct())


def vendor_coverage_gaps(order_lines: DataFrame, vendor_offers: DataFrame) -> DataFrame:
    """Products with pending lines and no usable quote, with the value waiting."""
    pending = (pending_lines(order_lines).where(F.col("product_name").isNotNull())
               .groupBy("product_name").agg(F.count("*").alias("pending_lines"),
                                            F.sum(C.nan_to_null("sales")).alias("pending_value")))
    return pending.join(covered_products(vendor_offers), "product_name", "left_anti")


def close_vendor_gaps(order_lines: DataFrame, vendor_offers: DataFrame, vendor_pool: DataFrame, top_n: int = 3) -> DataFrame:
    """Vendors to ask for products with pending lines but no usable quote.

    They come from another spelling of the product, else from the products of
    its category, by their mean score there; a product with neither keeps one
    row without a vendor.
    """
    workspace(order_lines.sparkSession)
    gaps = vendor_coverage_gaps(order_lines, vendor_offers).select("product_name", C.vendor_key("product_name").alias("spelling")).checkpoint()
    scored = score_vendors(quotes_in_force(vendor_offers, vendor_pool)).checkpoint()
    spellings = scored.groupBy(C.vendor_key("product_name").alias("spelling")).agg(F.min("product_name").alias("matched_product"))
    named = gaps.join(spellings, "spelling")
    ranked = number_vendors(scored, top_n).select(F.col("product_name").alias("matched_product"), "vendor_rank", "vendor_name", "vendor_score")
    shown = ["product_name", "match", "matched_product", "vendor_rank", "vendor_name", "vendor_score"]
    by_spelling = named.join(ranked, "matched_product").withColumn("match", F.lit("spelling")).select(shown)

    # The category of a product is that of its first line which names one.
    others = gaps.join(named.select("product_name"), "product_name", "left_anti")
    lines = distinct_lines(order_lines).where("category_name IS NOT NULL").join(others.select("product_name"), "product_name", "left_semi")
    category = lines.groupBy("product_name").agg(F.min(F.struct("line_id", "category_name")).alias("first"))
    means = scored.where("category IS NOT NULL").groupBy("category", "vendor_name").agg(F.avg("vendor_score").alias("vendor_score"))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("vendor_score"), "vendor_name"))
    best = means.withColumn("vendor_rank", place).where(F.col("vendor_rank") <= top_n)
    by_category = (others.join(category.select("product_name", F.col("first.category_name").alias("category")), "product_name", "left")
                   .join(best, "category", "left")
                   .withColumns({"match": F.when(F.col("vendor_rank").isNotNull(), "category"), "matched_product": F.lit(None).cast("string")}))
    return by_spelling.unionByName(by_category.select(shown))


def vendor_quote_history(vendor_offers: DataFrame, vendor_pool: DataFrame) -> DataFrame:
    """How each vendor's quote for a product moved from its first to its last."""
    keyed = with_vendor_names(vendor_offers, vendor_pool)
    point = F.struct("quoted_at", "offer_id", "base_price_inr", "lead_time_days", "vendor_name")
    g = keyed.groupBy("product_name", "vendor_key").agg(
        F.count("*").alias("quotes"), F.min(point).alias("f"), F.max(point).alias("l"))
    first_price, last_price = F.col("f.base_price_inr"), F.col("l.base_price_inr")
    return g.select(
        "product_name", F.col("l.vendor_name").alias("vendor_name"), "quotes",
        F.col("f.quoted_at").alias("first_quoted_at"), F.col("l.quoted_at").alias("last_quoted_at"),
        first_price.alias("first_price"), last_price.alias("last_price"),
        F.when(first_price != 0, (last_price - first_price) / first_price * 100).alias("price_change_pct"),
        (F.col("l.lead_time_days") - F.col("f.lead_time_days")).alias("lead_time_change"))


def vendor_exposure(order_lines: DataFrame, vendor_offers: DataFrame,
                    vendor_pool: DataFrame) -> DataFrame:
    """Per vendor: products ranking it first or top three, and first-choice load."""
    ranked = rank_vendors(quotes_in_force(vendor_offers, vendor_pool), 3)
    pending = (pending_lines(order_lines).where(F.col("product_name").isNotNull())
               .groupBy("product_name").agg(F.count("*").alias("pl"),
                                            F.sum(C.nan_to_null("sales")).alias("pv")))
    firsts = ranked.where(F.col("vendor_rank") == 1).join(pending, "product_name", "left")
    load = firsts.groupBy("vendor_key").agg(
        F.coalesce(F.sum("pl"), F.lit(0)).alias("top1_pending_lines"),
        F.coalesce(F.sum("pv"), F.lit(0.0)).alias("top1_pending_value"))
    counts = ranked.groupBy("vendor_key").agg(
        F.max("vendor_name").alias("vendor_name"),
        F.count_if(F.col("vendor_rank") == 1).alias("top1_products"),
        F.count("*").alias("top3_products"))
    out = counts.join(load, "vendor_key", "left")
    return out.select(
        "vendor_name", "top1_products", "top3_products",
        F.coalesce("top1_pending_lines", F.lit(0)).cast("bigint").alias("top1_pending_lines"),
        F.coalesce("top1_pending_value", F.lit(0.0)).alias("top1_pending_value"))


def vendor_profile(vendor_offers: DataFrame, vendor_pool: DataFrame) -> DataFrame:
    """Per vendor: quotes in force, mean lead time, price and on-time rate, regions."""
    q = quotes_in_force(vendor_offers, vendor_pool)
    return q.groupBy("vendor_key").agg(
        F.max("vendor_name").alias("vendor_name"), F.count("*").alias("products"),
        F.avg("lead_time_days").alias("avg_lead_time_days"),
        F.avg("base_price_inr").alias("avg_price"),
        F.avg("on_time_rate_pct").alias("avg_on_time_rate"),
        F.count_distinct("vendor_state").alias("regions"),
        F.max("in_pool").alias("in_pool")).drop("vendor_key")


# Data rules of the vendor quote table, in report order.
VENDOR_RULES = ("no_price", "no_lead_time", "no_category", "unknown_vendor", "vendor_spelling")


def validate_vendor_offers(vendor_offers: DataFrame, vendor_pool: DataFrame) -> DataFrame:
    """One row per quote and broken rule, with the offending value."""
    keyed = vendor_offers.withColumn("vendor_key", C.vendor_key("vendor_name")).join(
        sized_broadcast(pool_names(vendor_pool)), "vendor_key", "left")
    checks = {
        "no_price": (F.col("base_price_inr"), F.col("base_price_inr").isNull()),
        "no_lead_time": (F.col("lead_time_days"), F.col("lead_time_days").isNull()),
        "no_category": (F.col("category"),
                        F.col("category").isNull() | (F.trim("category") == "")),
        "unknown_vendor": (F.col("vendor_name"), F.col("in_pool").isNull()),
        "vendor_spelling": (F.col("vendor_name"),
                            F.col("pool_name").isNotNull() & (F.col("vendor_name") != F.col("pool_name"))),
    }
    items = F.array(*[
        F.struct(F.lit(rule).alias("rule"), checks[rule][0].cast("string").alias("raw_value"),
                 checks[rule][1].alias("broken"))
        for rule in VENDOR_RULES])
    return (keyed.select("offer_id", F.inline(F.filter(items, lambda x: x["broken"])))
            .select("offer_id", "rule", "raw_value"))


def product_catalogue(lines: DataFrame) -> DataFrame:
    """Distinct non-null products with the category of their smallest-id line
    that has one (empty string if none). One partial aggregation."""
    first = F.min(F.when(F.col("category_name").isNotNull(), F.struct("line_id", "category_name")))
    return (lines.where(F.col("product_name").isNotNull()).groupBy("product_name")
            .agg(first.alias("_f"))
            .select("product_name", F.coalesce(F.col("_f.category_name"), F.lit("")).alias("category")))


def _pick_distinct(m, seed, key) -> list:
    """Three distinct indices in [0, m), uniform without replacement.

    Each later draw is taken among the indices not yet used and shifted
    past them, so no candidate list is ever materialised.
    """
    i0 = draw_index(m, F.lit(seed), F.lit("vendor-0"), key)
    j1 = draw_index(m - 1, F.lit(seed), F.lit("vendor-1"), key)
    i1 = j1 + (j1 >= i0).cast("int")
    lo, hi = F.least(i0, i1), F.greatest(i0, i1)
    j2 = draw_index(m - 2, F.lit(seed), F.lit("vendor-2"), key)
    t = j2 + (j2 >= lo).cast("int")
    i2 = t + (t >= hi).cast("int")
    return [i0, i1, i2]


def build_alternate_vendors(lines: DataFrame, vendor_pool: DataFrame, place_pool: DataFrame,
                            seed: int = 42) -> DataFrame:
    """Two or three distinct pool vendors per product with drawn terms.

    Every draw hashes (seed, product name, rank), so reruns under any
    partitioning give the same table. Ranges: price 500-50,000 (2 places),
    lead time 3-21 days, on-time rate 70-99% (1 place).
    """
    pool = vendor_pool.select("vendor_id", "vendor_name").withColumn(
        "_idx", F.row_number().over(Window.orderBy("vendor_id")) - 1)
    pool = sized_broadcast(pool)
    m = vendor_pool.agg(F.count("*")).scalar()
    products = product_catalogue(lines)
    key = F.col("product_name")
    k = F.least(F.lit(2) + (uniform(F.lit(seed), F.lit("k"), key) < 0.5).cast("int"), m.cast("int"))
    picks = _pick_distinct(m, seed, key)
    chosen = F.slice(F.array(*[F.struct(F.lit(r + 1).alias("preference_rank"), p.alias("_idx"))
                               for r, p in enumerate(picks)]), 1, k)
    rows = products.select("product_name", "category", F.inline(chosen))
    rows = rows.join(pool.select("_idx", "vendor_name"), "_idx", "inner")
    rows = draw_places(rows, place_pool, ["product_name", "preference_rank"], seed,
                       "vendor_state", "vendor_city")

    def u(tag):
        return uniform(F.lit(seed), F.lit(tag), "product_name", "preference_rank")

    return rows.select(
        "product_name", "category", "vendor_name", "vendor_state", "vendor_city",
        F.round(F.lit(500.0) + u("price") * 49_500.0, 2).alias("base_price_inr"),
        (F.lit(3) + draw_index(19, F.lit(seed), F.lit("lead"), "product_name", "preference_rank"))
        .cast("int").alias("lead_time_days"),
        F.round(F.lit(70.0) + u("on-time") * 29.0, 1).alias("on_time_rate_pct"),
        F.col("preference_rank").cast("int").alias("preference_rank"))


QUOTE_TABLE_COLUMNS = ("product_name", "vendor_name", "offer_id", "category", "vendor_state",
                       "vendor_city", "base_price_inr", "lead_time_days", "on_time_rate_pct",
                       "preference_rank", "quoted_at", "quotes")


def merge_quotes(log: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The quote log with incoming quotes added; each ``offer_id`` once.

    Keeping the log (not only the winners) makes the upsert idempotent and
    order-free: replaying quotes, or applying them in another order, yields
    the same log and so the same quotes in force.
    """
    cols = incoming.columns
    merged = incoming if log is None else log.select(*cols).unionByName(incoming)
    return merged.dropDuplicates(["offer_id"])
