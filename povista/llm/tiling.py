"""Benchmark decontamination by greedy string tiling.

A benchmark item leaks into a document when tiles of it, each a run of at
least ``width`` equal words, cover enough of the item. Tiles may stand in any
order, so reordered passages are caught too.

1. The benchmark is taken in blocks of a bounded number of words. Each block's
   word seeds (fingerprints of ``width`` words) go to every task, whatever the
   benchmark's size, and each document is read whole.
2. Seeds shared by a document and an item are extended along their diagonal to
   maximal matches. The longest free match is marked, again and again, until
   none of ``width`` words is left (running Karp-Rabin matching).
3. A pair counts if its tiles cover at least ``coverage`` of the item's words.

Defined results: words are compared with A-Z read as a-z; null or empty texts
match nothing, and neither do items of fewer than ``width`` words; repeated
documents and repeated items each give rows of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from povista.llm.mixing import word_count
from povista.llm.tables import pass_in_small_batches
from povista.llm.words import shingles, span_hashes, text_slices, word_spans

BLOCK_WORDS = 1_000_000
_FILTER_BITS = 24


class Seeds:
    """The ``width``-word fingerprints of benchmark items, with where they stand."""

    def __init__(self, ids: list, texts: list[str], width: int):
        self.ids, self.width = ids, width
        found, items, places, self.sizes = [], [], [], np.zeros(len(ids), np.int64)
        for first, _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
            starts, ends, rows = word_spans(data, offsets)
            hashes, bounds = shingles(span_hashes(data, starts, ends), rows, width)
            n = np.diff(rows)
            self.sizes[first:first + len(n)] = n
            row = np.repeat(np.arange(len(n)), np.diff(bounds))
            long = n[row] >= width
            found.append(hashes[long])
            items.append(row[long] + first)
            places.append((np.arange(len(hashes)) - bounds[row])[long])
        found, items, places = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found, items, places))
        order = np.argsort(found, kind="stable")
        self.seeds, self.items, self.places = found[order].astype(np.uint64), items[order], places[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Indexes of ``hashes`` that are seeds."""
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.searchsorted(self.seeds, hashes[maybe])
        return maybe[(at < len(self.seeds)) & (self.seeds[np.minimum(at, len(self.seeds) - 1)] == hashes[maybe])]

    def pairs(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For hashes that are seeds: (index, item, place in the item) of every occurrence."""
        low = np.searchsorted(self.seeds, hashes, "left")
        count = np.searchsorted(self.seeds, hashes, "right") - low
        index = np.repeat(np.arange(len(hashes)), count)
        at = np.arange(len(index)) - np.repeat(np.cumsum(count) - count, count) + low[index]
        return index, self.items[at], self.places[at]


def tiles(doc_at: np.ndarray, item_at: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in document, place in item, words) from shared seeds.

    Matches are marked longest first, ties by place; what an earlier tile has
    taken is cut off, and the free rest competes again with its own length.
    """
    order = np.lexsort((doc_at, doc_at - item_at))
    d, i = doc_at[order], item_at[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(d) != 1) | (np.diff(d - i) != 0)]))
    runs = np.diff(np.concatenate([new, [len(d)]])) + width - 1
    queue = [(-int(n), int(a), int(b)) for n, a, b in zip(runs, d[new], i[new])]
    heapq.heapify(queue)
    base = int(doc_at.min())
    used_doc = np.zeros(int(doc_at.max()) - base + width, bool)
    used_item = np.zeros(int(item_at.max()) + width, bool)
    out = []
    while queue:
        n, a, b = heapq.heappop(queue)
        n = -n
        taken = used_doc[a - base:a - base + n] | used_item[b:b + n]
        if not taken.any():
            used_doc[a - base:a - base + n] = used_item[b:b + n] = True
            out.append((a, b, n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for s, e in zip(edges[::2], edges[1::2]):
            if e - s >= width:
                heapq.heappush(queue, (-int(e - s), a + int(s), b + int(s)))
    return sorted(out)


def _leaks(seeds: Seeds, coverage: float):
    """A function from a text column to (row, item, shared words, tiles) of every leak."""
    width = seeds.width

    def leaks(doc_at, hashes):
        index, item, place = seeds.pairs(hashes)
        order = np.argsort(item, kind="stable")
        index, item, place = index[order], item[order], place[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(item)) + 1, [len(item)]])
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            which = int(item[lo])
            need = coverage * seeds.sizes[which]
            spots = np.unique(place[lo:hi])
            if np.minimum(np.diff(np.append(spots, spots[-1] + width)), width).sum() < need:
                continue
            found = tiles(doc_at[index[lo:hi]], place[lo:hi], width)
            words = sum(n for _, _, n in found)
            if words >= need:
                yield which, words, found

    def find(column: pa.Array) -> Iterator[tuple[int, int, int, list]]:
        for first, _, data, offsets in text_slices(column):
            starts, ends, words = word_spans(data, offsets)
            hashes, bounds = shingles(span_hashes(data, starts, ends), words, width)
            hit = seeds.hits(hashes)
            row = np.searchsorted(bounds, hit, "right") - 1
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(row)) + 1, [len(row)]]) if len(row) else [0]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                own = int(row[lo])
                for leak in leaks(hit[lo:hi] - bounds[own], hashes[hit[lo:hi]]):
                    yield first + own, *leak
    return find


def _benchmark_blocks(benchmark: DataFrame, item_key: str, item_text: str, width: int, block_words: int) -> Iterator[Seeds]:
    """The benchmark's seeds, about ``block_words`` words at a time."""
    items = benchmark.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("text"), word_count(F.col(item_text)).alias("n"))
    blocks = max(1, -(-(items.agg(F.sum("n")).first()[0] or 0) // block_words))
    for k in range(blocks):
        own = items.where((F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k) & (F.col("n") >= width)).collect()
        yield Seeds([r.item for r in own], [r.text for r in own], width)


def leaked_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                 item_text: str = "text", width: int = 5, coverage: float = 0.8, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document and benchmark item that it holds, with the tiles that show it."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    schema = ("id long, item long, item_words long, shared_words long, coverage double, "
              "tiles array<struct<doc_word: long, item_word: long, words: long>>")

    def listed(seeds: Seeds):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = [(b.column("id")[row].as_py(), seeds.ids[item], int(seeds.sizes[item]), shared, shared / int(seeds.sizes[item]),
                         [dict(zip(("doc_word", "item_word", "words"), t)) for t in found])
                        for row, item, shared, found in _leaks(seeds, coverage)(b.column("text"))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["id", "item", "item_words", "shared_words", "coverage", "tiles"])
        return run

    blocks = _benchmark_blocks(benchmark, item_key, item_text, width, block_words)
    out = reduce(DataFrame.union, [texts.mapInArrow(listed(seeds), schema) for seeds in blocks])
    return out.withColumnsRenamed({"id": key, "item": item_key})


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
                  width: int = 5, coverage: float = 0.8, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, filtered where they are read."""
    def clean(seeds: Seeds):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                keep = np.ones(len(b), bool)
                keep[[row for row, *_ in _leaks(seeds, coverage)(b.column(text))]] = False
                yield b.filter(pa.array(keep))
        return run

    pass_in_small_batches(docs.sparkSession)
    for seeds in _benchmark_blocks(benchmark, item_key, item_text, width, block_words):
        docs = docs.mapInArrow(clean(seeds), docs.schema)
    return docs
