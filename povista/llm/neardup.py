"""Near-duplicate documents by SetSketch registers, joint likelihood and exact checks.

A document is the set of its distinct word shingles. Its sketch is a row of
registers, each the smallest of random exponential draws over the set, cut to
an exponent: ``1 - log_b(min)``. Sketches of parts merge by maximum, and equal
registers are the likelier the more two sets overlap.

1. Documents with equal sets collapse to one representative each.
2. Bands of registers put representatives into buckets. Each bucket's hub (the
   member with the most copies) is compared with its other members.
3. Links found so far join members into components. Only members outside the
   component of their bucket's hub can still hold unseen links, so only they
   are compared with the bucket, block by block, against other components.
   A block holds the sets of its members, so it settles its pairs itself and
   gives only links that join two components.
4. A pair is compared by the likelihood estimate of its similarity from both
   sketches; those that may reach the threshold are settled on full sets.

So a group of copies costs about as many comparisons as it has members, no step
makes more rows than the buckets have members, however many pairs of a group
come close to the threshold, and no bucket is ever cut short. The bands follow from the threshold: two sets that
reach it share none with a probability of about :data:`MISSED`, or less.

Defined results: without words or text the set is empty and links to nothing;
a document of fewer words than a shingle has its whole sequence as its one
shingle; rows that repeat an id share their links; rows with a null id take no
part and are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from povista.llm.components import connected_components
from povista.llm.tables import pass_in_small_batches, written
from povista.llm.words import keys, mix, shingles, span_hashes, text_slices, word_spans
from povista.operators.joins import sized_broadcast

#: Registers of a sketch; the first ones make the bands, all estimate similarity.
REGISTERS = 256
MISSED = 3e-5
BASE, RATE, TOP = 1.1, 20.0, 255
#: Standard errors of the estimate that a pair may lie under the threshold and still be checked.
MARGIN = 4.0
#: Members of a block, and shingles of all of them, on average.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 21


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (first row, sorted distinct shingle hashes of each row) for slices of a text column."""
    for first, _, data, offsets in text_slices(column):
        starts, ends, rows = word_spans(data, offsets)
        hashes, bounds = shingles(span_hashes(data, starts, ends), rows, width)
        sets = []
        for i, j in zip(bounds[:-1], bounds[1:]):
            own = np.sort(hashes[i:j])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own)
        yield first, sets


def sketch(members: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers (one byte each) of the non-empty sets that begin at ``starts`` in ``members``."""
    least = np.empty((len(starts), REGISTERS), np.uint64)
    for k, key in enumerate(keys(REGISTERS, 3)):
        least[:, k] = np.minimum.reduceat(members * key, starts)
    draw = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(draw, 1e-300)) / np.log(BASE)), 0, TOP).astype(np.uint8)


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, sets in shingle_sets(b.column("text"), width):
                size = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(size)
                registers = [None] * len(sets)
                marks = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    members = np.concatenate([sets[i] for i in full])
                    starts = np.cumsum(size[full]) - size[full]
                    for i, row in zip(full, sketch(members, starts)):
                        registers[i] = row.tobytes()
                    marks[0, full] = np.add.reduceat(members, starts)
                    marks[1, full] = np.add.reduceat(mix(members), starts)
                yield pa.RecordBatch.from_arrays(
                    [b.column("id").slice(first, len(sets)), pa.array(size), pa.array(marks[0].view(np.int64)),
                     pa.array(marks[1].view(np.int64)), pa.array(registers, pa.binary())],
                    ["id", "n_shingles", "mark_a", "mark_b", "sketch"])
    return run


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of set pairs from their registers and sizes.

    ``a`` and ``b`` hold registers in the last axis. The likelihood of the
    counts of larger, smaller and equal registers has one maximum, found by
    narrowing.
    """
    more, less = (a > b).sum(-1), (a < b).sum(-1)
    return _likeliest(more, less, a.shape[-1] - more - less, n_a, n_b)


def _likeliest(more, less, same, n_a, n_b) -> np.ndarray:
    u = n_a / (n_a + n_b)
    v = 1 - u

    def likelihood(j):
        p, q = (-np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * j, v - u * j))
        return more * np.log(p) + less * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros_like(u), np.minimum(u / v, v / u)
    for _ in range(24):
        third = (high - low) / 3
        up = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(up, low + third, low), np.where(up, high, high - third)
    return (low + high) / 2


def _floor(threshold: float) -> float:
    return threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5


def banding(threshold: float) -> tuple[int, int]:
    """Bands, and registers in each: the longest bands, up to six registers, of which a sketch holds enough."""
    for rows in range(6, 0, -1):
        bands = round(np.log(MISSED) / np.log1p(-min(threshold, 1 - 1e-9) ** rows))
        if bands * rows <= REGISTERS:
            return max(bands, 1), rows
    return REGISTERS, 1


def _buckets(registers: np.ndarray, threshold: float) -> np.ndarray:
    """The bucket of each band of each row of registers."""
    bands, rows = banding(threshold)
    banded = registers[:, :bands * rows].reshape(len(registers), bands, rows)
    return mix((banded.astype(np.uint64) * keys(rows, 4)).sum(-1, dtype=np.uint64) + keys(bands, 5)).view(np.int64)


def _bands(threshold: float):
    """Each representative once per band, with the hash of its registers there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            registers = np.frombuffer(b"".join(b.column("sketch").to_pylist()), np.uint8).reshape(len(b), REGISTERS)
            buckets = _buckets(registers, threshold)
            again = pa.array(np.repeat(np.arange(len(b)), buckets.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(buckets.ravel()), *[b.column(c).take(again) for c in ("rep", "n_shingles", "copies")]],
                                             ["bucket", "rep", "n_shingles", "copies"])
    return run


def _may_link(threshold: float):
    """Keep pairs whose estimated similarity may reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            x, y = (np.frombuffer(b"".join(b.column(c).to_pylist()), np.uint8).reshape(len(b), -1) for c in ("sketch_a", "sketch_b"))
            n, m = (b.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            yield b.select(["a", "b"]).filter(pa.array(similarity(x, y, n, m) >= _floor(threshold)))
    return run


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two full shingle sets reach the threshold."""
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _members(width: int):
    """The full shingle set of each text, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, sets in shingle_sets(b.column("text"), width):
                yield pa.RecordBatch.from_arrays([b.column("id").slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], ["rep", "n_shingles", "members"])
    return run


def _link_block(percent: int):
    """Links between one block of outsiders and one block of their bucket that join two components.

    Components that a link has joined are one from then on, so a block gives
    fewer links than it has members. A pair that shares several buckets is
    compared in the first band it shares.
    """
    threshold = percent / 100

    def run(block: pd.DataFrame) -> pd.DataFrame:
        band, length = None, banding(threshold)[1]
        outside, inside = block[block.outside], block[~block.outside]
        found = []
        if len(outside) and len(inside):
            y = np.frombuffer(b"".join(inside.sketch), np.uint8).reshape(len(inside), -1)
            m, comp, rep = inside.n_shingles.to_numpy(float), inside.component.to_numpy(copy=True), inside.rep.to_numpy()
            own, sets = outside.component.to_numpy(copy=True), inside.members.to_numpy()
            for i, (x, n, me, bucket, members) in enumerate(zip(outside.sketch, outside.n_shingles, outside.rep, outside.bucket, outside.members)):
                x, members = np.frombuffer(x, np.uint8), np.frombuffer(members, np.uint64)
                if band is None:
                    band = int(np.flatnonzero(_buckets(x[None], threshold)[0] == bucket)[0])
                some = np.flatnonzero((comp != own[i]) & (np.minimum(m, n) >= threshold * np.maximum(m, n)))
                z = y[some]
                equal = z == x
                near = equal.sum(1) >= (_floor(threshold) - 0.02) * len(x)
                some, z, equal = some[near], z[near], equal[near]
                fresh = ~equal[:, :band * length].reshape(len(some), band, length).all(2).any(1)
                some, z = some[fresh], z[fresh]
                if not len(some):
                    continue
                for k in some[similarity(z, x, m[some], np.full(len(some), float(n))) >= _floor(threshold)]:
                    other = comp[k]
                    if other != own[i] and linked(members, np.frombuffer(sets[k], np.uint64), percent):
                        found.append((me, rep[k]))
                        comp[comp == other] = own[i]
                        own[own == other] = own[i]
        return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])
    return run


def _settle(percent: int, width: int):
    """Keep the pairs whose full shingle sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [[s for _, part in shingle_sets(b.column(c), width) for s in part] for c in ("text_a", "text_b")]
            yield b.select(["a", "b"]).filter(pa.array([linked(x, y, percent) for x, y in zip(*sets)], pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85,
                    width: int = 5) -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs``.

    Two documents are linked when 100 * |intersection| >= ``percent`` *
    |union| of their sets of ``width``-word shingles. A component is named by
    its smallest id, which is the one row of it to keep.
    """
    spark, threshold = docs.sparkSession, percent / 100
    pass_in_small_batches(spark)
    base = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = written(base.mapInArrow(_profiles(width), "id long, n_shingles long, mark_a long, mark_b long, sketch binary"), "sketches")
    marks = ["n_shingles", "mark_a", "mark_b"]
    known = rows.where("id IS NOT NULL AND n_shingles > 0")
    reps = written(known.groupBy(*marks).agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "representatives")
    sketches = written(known.join(reps.select(F.col("rep").alias("id"), *marks, "copies"), ["id", *marks])
                       .select(F.col("id").alias("rep"), "n_shingles", "copies", "sketch").distinct(), "representative-sketches")

    members = sketches.mapInArrow(_bands(threshold), "bucket long, rep long, n_shingles long, copies long")
    hubs = members.groupBy("bucket").agg(F.max(F.struct("copies", (-F.col("rep")).alias("least"))).alias("hub"), F.count("*").alias("size"))
    buckets = written(members.join(hubs.where("size > 1"), "bucket").select("bucket", "rep", "n_shingles", (-F.col("hub.least")).alias("hub")), "buckets")

    def texts_of(ids: DataFrame) -> DataFrame:
        """The rows of ``docs`` with one of the ids. Only their texts are moved, once the ids are few enough to send to every task."""
        return base.join(sized_broadcast(written(ids.toDF("id").distinct(), "candidate-ids")), "id")

    side = sketches.select("rep", "n_shingles", "sketch")
    first = buckets.where("rep <> hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
    first = first.join(side.toDF("a", "n_a", "sketch_a"), "a").join(side.toDF("b", "n_b", "sketch_b"), "b")
    pairs = written(first.mapInArrow(_may_link(threshold), "a long, b long"), "candidates")
    bodies = written(texts_of(pairs.select("a").union(pairs.select("b"))).groupBy("id").agg(F.min("text").alias("text")), "candidate-texts")
    both = pairs.join(bodies.toDF("a", "text_a"), "a").join(bodies.toDF("b", "text_b"), "b")
    links = written(both.mapInArrow(_settle(percent, width), "a long, b long"), "links")

    joined = written(connected_components(links, "a", "b"), "components")
    named = buckets.join(joined.toDF("rep", "component"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    named = named.join(joined.toDF("hub", "hub_component"), "hub", "left").withColumn("outside", F.col("component") != F.coalesce("hub_component", "hub"))
    named = written(named.select("bucket", "rep", "n_shingles", "component", "outside"), "bucket-members")
    # A bucket with one outsider and its hub alone has been compared already.
    weight = lambda of: F.ceil(F.greatest(F.count_if(of) / BLOCK, F.sum(F.when(of, F.col("n_shingles"))) / BLOCK_SHINGLES))
    split = named.groupBy("bucket").agg(F.count("*").alias("size"), F.count_if("outside").alias("out"), weight(F.col("outside")).alias("rows"),
                                        weight(F.lit(True)).alias("columns")).where("out > 0 AND size > 2")
    cells = written(named.join(split.select("bucket", "rows", "columns"), "bucket"), "split-buckets")
    sets = texts_of(cells.select("rep")).mapInArrow(_members(width), "rep long, n_shingles long, members binary")
    sets = sets.groupBy("rep", "n_shingles").agg(F.min("members").alias("members"))
    cells = cells.join(written(side.toDF("rep", "n_shingles", "sketch").join(sets, ["rep", "n_shingles"]), "split-sets"), ["rep", "n_shingles"])
    spread = lambda n: F.pmod(F.xxhash64("rep"), F.col(n))
    left = cells.where("outside").withColumn("row", spread("rows")).withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)))
    right = cells.withColumn("column", spread("columns")).withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)))
    cells = left.unionByName(right.withColumn("outside", F.lit(False)))
    late = written(cells.groupBy("bucket", "row", "column").applyInPandas(_link_block(percent), "a long, b long"), "late-links")

    final = connected_components(links.union(late), "a", "b") if not late.isEmpty() else joined
    classes = reps.join(final.toDF("rep", "component"), "rep", "left").select(*marks, F.coalesce("component", "rep").alias("component"))
    out = rows.drop("sketch").join(classes, marks, "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with one document of each near-duplicate class; rows with a null id all stay."""
    classes = near_duplicates(docs, key, text, percent, width)
    kept = classes.where(F.col("kept") & F.col(key).isNotNull()).select(key).distinct()
    single = docs.join(kept, key).dropDuplicates([key]).select(docs.columns)
    return single.union(docs.where(F.col(key).isNull()))
