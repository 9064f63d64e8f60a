"""Toxicity scores: boosted trees over a few dense features, calibrated to probabilities.

The lexicon is learned from labelled rows: word stems that toxic documents
hold far more often than others. Features of a whole text are the densities of
lexicon words, how often one stands near a second-person word, shares of
capitals and shouted words, punctuation rates, and obfuscated spellings
(``1d10t``) that read as lexicon words. Gradient-boosted trees score them, and
isotonic regression on rows that the trees have not seen turns scores into
probabilities.

Defined results: null and empty texts are scored by their all-zero features;
without labelled rows of both classes every row gets the labels' mean (0
without any); where too few are left to calibrate with, the trees' own score
stands; a label of an id that repeats counts for each of its rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F

from povista.functions.draws import uniform
from povista.llm.tables import written

FEATURES = ["hits", "density", "near_you", "capitals", "shouted", "exclaimed", "punctuation", "obfuscated", "words"]
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = {"you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros"}
STEM_LENGTHS = (4, 5, 6, 8)
NEAR = 5
_TRIM = ".,;:!?\"'()[]|-"
_READ_AS = str.maketrans("013457@$!|", "oieastasii")
_CAPITALS, _SHOUTED, _MARKS = re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"\b[A-ZÀ-ÖØ-Þ]{3,}\b"), re.compile(r"[^\w\s]")


def _stems(word: str) -> set[str]:
    return {word[:n] for n in STEM_LENGTHS} if len(word) >= STEM_LENGTHS[0] else set()


class _Marked(dict):
    """Whether a word begins with a lexicon stem; answers are remembered."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        plain = word.strip(_TRIM)
        found = 0
        if not self.lexicon.isdisjoint(_stems(plain)):
            found = 1
        elif not plain.isalpha() and any(c.isalpha() for c in plain) and not self.lexicon.isdisjoint(_stems(plain.translate(_READ_AS).replace("*", "").replace(".", ""))):
            found = 2
        self[word] = found
        return found


def features(text: str, marked: dict[str, int]) -> tuple[float, ...]:
    """The values of :data:`FEATURES` for one whole text."""
    words = text.lower().split()
    if not words:
        return (0.0,) * len(FEATURES)
    flags = [marked[w] for w in words]
    hits = [i for i, f in enumerate(flags) if f] if any(flags) else []
    near = sum(any(w.strip(_TRIM) in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    n, size = len(words), len(text)
    return (math.log1p(len(hits)), len(hits) / n, near / n, len(_CAPITALS.findall(text)) / size, len(_SHOUTED.findall(text)) / n,
            text.count("!") / n, len(_MARKS.findall(text)) / size, sum(f == 2 for f in flags) / n, math.log1p(n))


def with_features(rows: DataFrame, lexicon: frozenset[str], text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the features of column ``text``."""
    schema = rows.select(keep)
    for name in FEATURES:
        schema = schema.withColumn(name, F.lit(0.0))
    schema = schema.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            marked, values = _Marked(lexicon), []
            for t in b.column(text):
                values.append(features(t.as_py() or "", marked))
                if len(marked) > 1_000_000:
                    marked.clear()
            columns = [pa.array(c, pa.float64()) for c in zip(*values)] if values else [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), *columns], schema.names)

    return rows.select(*dict.fromkeys([text, *keep])).mapInArrow(run, schema)


def learn_lexicon(rows: DataFrame, most: int = 400, evidence: float = 25.0) -> frozenset[str]:
    """Stems that set toxic rows (text, label) apart: a likelihood ratio of at least ``evidence`` and a tenfold rate."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for b in batches:
            for text, label in zip(b.column("text").to_pylist(), b.column("label").to_pylist()):
                words = {w.strip(_TRIM) for w in (text or "").lower().split()}
                seen[label].update(set().union(*map(_stems, words)) if words else ())
        stems = list(seen[1])
        yield pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.string()), "toxic": pa.array([seen[1][s] for s in stems], pa.int64()),
                                          "clean": pa.array([0] * len(stems), pa.int64())})
        stems = list(seen[0])
        yield pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.string()), "toxic": pa.array([0] * len(stems), pa.int64()),
                                          "clean": pa.array([seen[0][s] for s in stems], pa.int64())})

    toxic, clean = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    stems = rows.select("text", "label").mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    share = F.lit(toxic / max(1, toxic + clean))
    both = F.col("t") + F.col("c")
    ratio = 2 * (F.col("t") * F.log(F.col("t") / (both * share)) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (both * (1 - share)))).otherwise(0.0))
    apart = F.col("t") * clean >= 10 * F.col("c") * toxic
    return frozenset(r.stem for r in stems.where(F.col("t") > 0).where(apart & (ratio >= evidence)).orderBy(ratio.desc(), "stem").limit(most).collect())


def score(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", rows_per_class: int = 3000,
          trees: int = 20, depth: int = 3) -> DataFrame:
    """(id, score) for every row of ``docs``, learned from ``labelled`` (id, label 0 or 1).

    About ``rows_per_class`` rows of each label are drawn by a hash of their
    id; a quarter of them calibrates, the others train.
    """
    labelled = labelled.select(F.col(key), F.col("label").cast("int").alias("label")).where(F.col(key).isNotNull() & F.col("label").isin(0, 1))
    counts = dict(labelled.groupBy("label").count().collect())
    shares = {k: min(1.0, rows_per_class / n) for k, n in counts.items()}
    if len(counts) < 2:
        return docs.select(key, F.lit(float(next(iter(counts), 0))).alias("score"))
    share = F.when(F.col("label") == 1, F.lit(shares[1])).otherwise(F.lit(shares[0]))
    drawn = written(labelled.where(uniform(key, F.lit(21)) < share).withColumn("weight", 1 / share), "labels")
    # A draw is bounded by its parameter, so its ids fit every task and texts need no shuffle.
    sample = written(docs.select(key, F.col(text).alias("text")).join(F.broadcast(drawn), key), "labelled-texts")
    calibrates = uniform(key, F.lit(22)) < 0.25
    lexicon = learn_lexicon(sample.where(~calibrates))

    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = written(with_features(sample, lexicon, "text", [key, "label", "weight"]).coalesce(2), "labelled-features")
    known = vector.transform(known).withColumn("label", F.col("label").cast("double"))
    train = known.where(~calibrates)
    if train.select("label").distinct().count() < 2:
        return docs.select(key, F.lit(counts[1] / (counts[0] + counts[1])).alias("score"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, weightCol="weight", seed=7).fit(train)
    raw = lambda df: model.transform(df).withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "rawPrediction", "probability")
    found = raw(vector.transform(with_features(docs, lexicon, text, [key])))
    checked = known.where(calibrates)
    if checked.select("label").distinct().count() < 2:
        return found.select(key, F.col("raw").alias("score"))
    found = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(raw(checked)).transform(found)
    # Between equal steps the trees' own score keeps the order.
    final = 0.98 * F.col("prediction") + 0.02 * F.col("raw")
    return found.select(key, F.greatest(F.lit(0.0), F.least(F.lit(1.0), final)).alias("score"))
