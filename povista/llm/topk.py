"""Exact top-k inner products with an impact-ordered, score-at-a-time index.

Vectors are integers. The index of a block of vectors keeps postings (vector,
component) in segments by falling size of the component, the impact that it
can have. A search adds up one segment after another for all its queries.
After each, a vector's score can still change by at most the query's length
times that of the vector's remaining components. Work on a block stops only
once this bound proves that few vectors can be among the best; those are
scored exactly. Otherwise the segments are read to the end, which is exact too.

Queries are taken in blocks of a bounded size, each against all rows.

Defined results: null vectors, and those with null or non-finite components,
take no part; vectors of different lengths are never compared; ties go to the
smaller id; a query is not compared with rows of its own id; of rows that
repeat a query's id one is the query; rows with a null id take no part;
components so large that a score could pass 53 bits raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

QUERY_BLOCK = 1 << 14
_AT_ONCE = 128
#: Lower limits of the segments' absolute components, as parts of the block's largest.
_SEGMENTS = (0.5, 0.25, 0.1, 0.0)


class ImpactIndex:
    """Segments of integer vectors (rows of ``vectors``), largest components first.

    ``asked`` is the largest absolute component of the queries to come.
    """

    def __init__(self, vectors: np.ndarray, asked: float):
        size = np.abs(vectors)
        top = float(size.max(initial=0))
        # Sums stay exact in the narrowest float type that can hold them.
        most = top * max(asked, 1.0) * vectors.shape[1]
        if most >= 2 ** 53:
            raise OverflowError("scores of these vectors may pass 53 bits and would not be exact; use a smaller scale")
        exact = np.float32 if max(most, asked) < 2 ** 24 else np.float64
        self.vectors = vectors.astype(exact)
        self.segments, below = [], np.inf
        for part in _SEGMENTS:
            rest = np.where(size < part * top, self.vectors, 0)
            self.segments.append((np.where((size >= part * top) & (size < below), self.vectors, 0).T.copy(), np.sqrt((rest * rest).sum(1))))
            below = part * top

    def search(self, queries: np.ndarray, k: int, at_least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (query, rows, scores) holding each query's best ``k`` rows with all ties, if they reach ``at_least``."""
        queries = queries.astype(self.vectors.dtype)
        length = np.sqrt((queries * queries).sum(1))
        scores = np.zeros((len(queries), len(self.vectors)), self.vectors.dtype)
        for postings, rest in self.segments:
            scores += queries @ postings
            slack = length[:, None] * rest * (1 + 1e-5)
            if rest.any():
                sure = at_least if len(rest) <= k else np.maximum(at_least, np.partition(scores - slack, -k, 1)[:, -k])
                possible = scores + slack >= sure[:, None]
                if possible.mean() < 0.02:
                    for q in range(len(queries)):
                        rows = np.flatnonzero(possible[q])
                        yield q, rows, self.vectors[rows] @ queries[q]
                    return
        sure = at_least if scores.shape[1] <= k else np.maximum(at_least, np.partition(scores, -k, 1)[:, -k])
        which, rows = np.nonzero(scores >= sure[:, None])
        cuts = np.searchsorted(which, np.arange(len(queries) + 1))
        for q in range(len(queries)):
            own = rows[cuts[q]:cuts[q + 1]]
            yield q, own, scores[q, own]


def _search(ids: np.ndarray, queries: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        at_least, asked = np.full(len(ids), -np.inf), float(np.abs(queries).max(initial=0))
        for b in batches:
            own, column = b.column("id").to_numpy(), b.column("vector")
            vectors = column.flatten().to_numpy().reshape(len(b), -1)
            same_width = vectors.shape[1] == queries.shape[1]
            for k0 in range(0, len(b) if same_width else 0, 8192):
                index, names = ImpactIndex(vectors[k0:k0 + 8192], asked), own[k0:k0 + 8192]
                for q0 in range(0, len(ids), _AT_ONCE):
                    # One more than k, as the query's own row may be among them.
                    for q, rows, scores in index.search(queries[q0:q0 + _AT_ONCE], k + 1, at_least[q0:q0 + _AT_ONCE]):
                        q += q0
                        other = names[rows] != ids[q]
                        found = np.concatenate([best[q][0], names[rows][other]])
                        score = np.concatenate([best[q][1], scores[other].astype(np.int64)])
                        order = np.lexsort((found, -score))[:k]
                        best[q] = found[order], score[order]
                        if len(order) == k:
                            at_least[q] = best[q][1][-1]
        counts = [len(x) for x, _ in best]
        if sum(counts):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, counts)), *(pa.array(np.concatenate([x[c] for x in best])) for c in (0, 1))],
                                             ["query_id", "id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: str, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: float = 64,
            query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` highest integer inner products over all rows.

    Components become ``floor(scale * x)``. Queries are the rows for which the
    SQL condition ``is_query`` holds.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col(key).isNotNull() & sound & (F.size(vector) > 0))
    asked = rows.where(is_query).select(F.col(key).cast("long").alias("id"), whole.alias("vector")).dropDuplicates(["id"])
    rows = rows.select(F.col(key).cast("long").alias("id"), whole.alias("vector"))
    sizes = asked.groupBy(F.size("vector").alias("width")).count().collect()
    parts = []
    for width, count in sizes:
        some, blocks = rows.where(F.size("vector") == width), -(-count // query_block)
        for block in range(blocks):
            mine = asked.where((F.size("vector") == width) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toArrow().combine_chunks()
            if len(mine):
                ids, queries = mine.column("id").to_numpy(), mine.column("vector").combine_chunks().flatten().to_numpy().reshape(len(mine), -1)
                parts.append(some.mapInArrow(_search(ids, queries, k), "query_id long, id long, score long"))
    found = reduce(DataFrame.union, parts) if parts else rows.select(F.col("id").alias("query_id"), "id", F.lit(0).cast("long").alias("score")).limit(0)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
