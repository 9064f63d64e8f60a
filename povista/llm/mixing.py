"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Of
all rates that meet the word targets, entropy balancing takes those nearest to
"every document once": ``exp`` of a sum of one dual value per level of each
margin (here: per source). Newton steps on the convex dual find them, run as
joins and aggregates over one row per combination of levels.

Rates become whole copies, a document's rate rounded down or up. Sizes of a
source are settled from the largest to the smallest, each making up for what
the larger ones left over, so a source's words end within about its smallest
document of the target (unless one document outweighs all others). Which documents of equal size get the extra copy is
drawn by a hash of the key, so reruns agree.

Defined results: a null or empty text has size 0 and is never repeated; a
null level is a level of its own; repeated rows count and are drawn one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from povista.llm.tables import written

#: Rows of one size and level ranked in one group when extra copies are dealt out.
GROUP = 4096


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def level(value: Column) -> Column:
    """A never-null name of a margin's level."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def capped_targets(levels: DataFrame, share: float, most: float) -> DataFrame:
    """``levels`` (size, weight) with each one's ``target`` number of words.

    Together the targets are ``share`` of all sizes, by weight; none exceeds
    ``most`` times its own size, and what is cut off goes to the others by weight.
    """
    everything = Window.orderBy("full_at", "level").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("size") * F.lit(most)
    ranked = levels.withColumn("full_at", limit / F.col("weight")).withColumns({
        "cut": F.coalesce(F.sum(limit).over(everything), F.lit(0.0)), "passed": F.coalesce(F.sum("weight").over(everything), F.lit(0.0))})
    goal, weights = levels.agg(F.sum("size") * F.lit(share), F.sum("weight")).first()
    # The price of a unit of weight once the levels before this one are full; the first that can pay it sets it for all.
    price = (F.lit(goal) - F.col("cut")) / (F.lit(weights) - F.col("passed"))
    price = ranked.withColumn("price", price).where(F.col("price") <= F.col("full_at")).agg(F.min_by("price", F.struct("full_at", "level"))).first()[0]
    return ranked.withColumn("target", F.least(limit, F.lit(price) * F.col("weight")) if price is not None else limit).select(*levels.columns, "target")


def balanced_rates(cells: DataFrame, margins: list[str], tolerance: float = 1e-9, rounds: int = 60) -> DataFrame:
    """``cells`` with the entropy-balanced ``rate`` of each.

    A cell has its number of words (``size``), its level in each margin and
    that level's word target (``<margin>_target``). Each Newton step moves a
    level's dual value by its missing words over its present ones, which are
    gradient and curvature of the dual, at most by 1.
    """
    cells = written(cells.withColumn("rate", F.lit(1.0)), "rates")
    total = cells.agg(F.sum("size")).first()[0] or 0
    for _ in range(rounds):
        gaps = []
        for m in margins:
            present = F.sum(F.col("size") * F.col("rate")).over(Window.partitionBy(m))
            cells = cells.withColumn(f"{m}_gap", F.col(f"{m}_target") - present).withColumn("present", present)
            step = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"{m}_gap") / F.nullif("present", F.lit(0.0))))
            cells = cells.withColumn("rate", F.col("rate") * F.exp(F.coalesce(step, F.lit(0.0)))).drop("present")
            gaps.append(F.max(F.abs(f"{m}_gap")))
        cells = written(cells, "rates")
        worst = cells.agg(F.greatest(*gaps) if len(gaps) > 1 else gaps[0]).first()[0] or 0.0
        cells = cells.drop(*[f"{m}_gap" for m in margins])
        if worst <= tolerance * total:
            break
    return cells


def _extra_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size get one copy more than the rate rounded down."""
    sizes = sizes.sort_values("size", ascending=False)
    part = float(sizes["part"].iloc[0])
    left, out = 0.0, []
    for size, n in zip(sizes["size"], sizes["n"]):
        left += part * n * size
        extra = min(n, max(0, int(np.floor(left / size + 0.5)))) if size and part > 0 else 0
        left -= extra * size
        out.append(extra)
    return pd.DataFrame({"cell": sizes["cell"], "size": sizes["size"], "n": sizes["n"], "extra": out})


def copies(rows: DataFrame, rates: DataFrame, most: int = 2) -> DataFrame:
    """``rows`` (id, cell, size) with whole ``copies`` from the ``rate`` of each cell."""
    rates = rates.select("cell", F.least(F.col("rate"), F.lit(float(most))).alias("rate"))
    rates = rates.withColumn("least", F.floor(F.col("rate") + 1e-7)).withColumn("part", F.greatest(F.lit(0.0), F.col("rate") - F.col("least")))
    counts = rows.groupBy("cell", "size").agg(F.count("*").alias("n"))
    plan = written(counts.join(rates, "cell").groupBy("cell").applyInPandas(_extra_copies, "cell string, size long, n long, extra long"), "extra-copies")
    draw = F.xxhash64("id", F.lit(5))
    rows = rows.join(plan, ["cell", "size"]).withColumn("draw", draw).withColumn("group", F.pmod("draw", F.ceil(F.col("n") / GROUP)))
    # Every group of equal sizes gets its part of the extra copies, exactly.
    groups = rows.groupBy("cell", "size", "group").agg(F.count("*").alias("own"), F.first("n").alias("n"), F.first("extra").alias("extra"))
    upto = F.sum("own").over(Window.partitionBy("cell", "size").orderBy("group"))
    dealt = lambda x: F.floor(x * F.col("extra") / F.col("n"))
    groups = groups.withColumn("upto", upto).select("cell", "size", "group", (dealt(F.col("upto")) - dealt(F.col("upto") - F.col("own"))).alias("here"))
    rank = F.row_number().over(Window.partitionBy("cell", "size", "group").orderBy("draw", "id"))
    rows = rows.withColumn("rank", rank).join(groups, ["cell", "size", "group"]).join(rates.select("cell", "least"), "cell")
    return rows.select("id", "cell", "size", (F.col("least") + (F.col("rank") <= F.col("here")).cast("long")).alias("copies"))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, key: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """(id, size, source, source_size, target, copies, taken) for every row of ``docs``.

    Sources, ordered by name with null last, weigh ``weights``, repeating. The
    mix has ``share`` times the words of ``docs``; no source and no document is
    taken more than ``most`` times.
    """
    rows = written(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), level(F.col(source)).alias("cell"),
                               word_count(F.col(text)).alias("size")), "sizes")
    sources = rows.groupBy("source", F.col("cell").alias("level")).agg(F.sum("size").alias("size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    named = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    sources = written(capped_targets(sources.withColumn("weight", named), share, float(most)), "targets")
    cells = sources.select(F.col("level").alias("cell"), F.col("size").cast("double").alias("size"), F.col("target").alias("cell_target"))
    dealt = copies(rows.drop("source"), balanced_rates(cells, ["cell"]), most)
    out = dealt.join(sources.select(F.col("level").alias("cell"), "source", F.col("size").alias("source_size"), "target"), "cell")
    return out.select(F.col("id").alias(key), "size", F.col("source").alias(source), "source_size", "target", "copies",
                      (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as its copies say.

    Rows are told apart by 128 bits of hashes of all their columns and of which
    are null, so ids may be null or repeated.
    """
    empty = F.array(*[F.col(c).isNull() for c in docs.columns])
    row = F.struct(F.xxhash64(empty, *docs.columns).alias("a"), F.xxhash64(F.lit(7), empty, *docs.columns).alias("b")).alias("row")
    counts = mix(docs.select(row, F.col(text).alias("text"), F.col(source).alias("source")), weights, share, most, "row", "text", "source")
    counts = counts.groupBy("row").agg(F.sum("copies").alias("copies")).where("copies > 0")
    whole = docs.select(row, F.struct(*docs.columns).alias("whole")).dropDuplicates(["row"])
    again = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return whole.join(counts, "row").select("whole", again).select("whole.*")
