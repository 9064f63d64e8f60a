"""Groups of spelling variants in the vocabulary of a corpus.

Words are counted over all texts. Two words are near if one inserted, deleted
or replaced letter turns one into the other; a word's form is its commonest
near word, if that is common enough, and its root is where its forms end.

Near words are looked up in FM-indexes (:mod:`povista.llm.fmindex`), one per
word length and block of the vocabulary, so no task holds more than a block.

Defined results: a null or empty text has no words; letters are those of
ASCII and Latin-1, of which only A-Z are lower-cased; of equally common near
words the smallest in code-point order is the form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from povista.llm.fmindex import near_words
from povista.llm.tables import written

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Characters of an index and words looked up in it by one task.
INDEX_CHARACTERS, LOOKED_UP = 2_000_000, 50_000


def count_words(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of every run of letters with at least ``min_length`` letters and ``min_count`` uses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = Counter()
            for value in b.column(0):
                if value.is_valid:
                    # Bytes are lower-cased in ASCII only.
                    found.update(w for w in RUN.findall(value.as_py().encode().lower().decode()) if len(w) >= min_length)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return (docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all near words of a written table (word, n), in both directions."""
    words = words.withColumn("length", F.length("word"))
    sizes = words.groupBy("length").agg(F.count("*").alias("own"))
    shorter = sizes.select((F.col("length") + 1).alias("length"), F.col("own").alias("shorter"))
    parts = sizes.join(shorter, "length", "left").select(
        F.col("length").alias("target"), F.ceil(F.col("own") * (F.col("length") + 1) / INDEX_CHARACTERS).alias("blocks"),
        F.ceil((F.col("own") + F.coalesce("shorter", F.lit(0))) / LOOKED_UP).alias("chunks"))
    parts = written(parts, "word-lengths")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    spot = lambda n, seed: F.pmod(F.xxhash64("word", F.lit(seed)), F.col(n))
    indexed = (words.join(parts, words["length"] == parts["target"]).withColumn("block", spot("blocks", 1))
               .withColumn("chunk", each("chunks")).withColumn("asks", F.lit(False)))
    asking = (words.withColumn("target", F.explode(F.array("length", F.col("length") + 1))).join(parts, "target")
              .withColumn("chunk", spot("chunks", 2)).withColumn("block", each("blocks")).withColumn("asks", F.lit(True)))
    columns = ["target", "block", "chunk", "asks", "word", "n"]

    def look_up(group: pa.Table) -> pa.Table:
        target = group.column("target")[0].as_py()
        word = np.array(group.column("word").to_pylist(), object)
        n, asks = group.column("n").to_numpy(), group.column("asks").to_numpy()
        length = np.array([len(w) for w in word])
        letters = lambda rows: np.frombuffer("".join(word[rows]).encode("latin-1"), np.uint8).reshape(len(rows), -1)
        held = np.flatnonzero(~asks)
        a, b = [], []
        for size in (target, target - 1):
            own = np.flatnonzero(asks & (length == size))
            if len(own) and len(held):
                pairs = near_words(letters(held), letters(own))
                ask, near = own[pairs[:, 0]], held[pairs[:, 1]]
                a += [ask] if size == target else [ask, near]
                b += [near] if size == target else [near, ask]
        a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (a, b))
        return pa.table({"word": pa.array(word[a], pa.string()), "near": pa.array(word[b], pa.string()), "near_n": n[b]})

    return (indexed.select(columns).union(asking.select(columns)).groupBy("target", "block", "chunk")
            .applyInArrow(look_up, "word string, near string, near_n long"))


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of a table (word, n) of distinct words.

    A near word is the form only if it is used at least ``times`` as often.
    """
    words = written(words, "vocabulary")
    best = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best"))
    common = -F.col("best.least") >= times * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.least")).alias("form_n")), "word-forms")
    # Every round follows twice as many forms, and each form is at least ``times`` as common as the last.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            return found.join(roots.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
