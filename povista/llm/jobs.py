"""Corpus jobs: each applies one operator to a whole table of the folder ``source``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from povista.llm import langid, linerules, mixing, neardup, secretscan, tiling, tokenfile, topk, toxicity, urlrules, warc, whitening


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate class of every document, linked at 85% shared five-word shingles."""
    return neardup.near_duplicates(_table(spark, source, "documents"), percent=85)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document; a fifth of the labels is held out of training."""
    found = langid.identify(_table(spark, source, "documents"), folds=5, keep=["doc_id"])
    return found.select("doc_id", langid.held_out(F.col("doc_id"), 5).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold benchmark items, as pairs with the item's covered share."""
    return tiling.leaked_items(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Words the training mix takes of each document: sources weigh 5, 2, 1 in turn, 150% of all words."""
    return mixing.mix(_table(spark, source, "documents"), weights=[5, 2, 1], share=1.5, most=2)


def token_files(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to searchable shards and list them as read back.

    ``tokenizer`` is a ``tokenizers`` file; by default ``word_bpe_49k.json`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenfile.read_tokens(tokenfile.write_tokens(_table(spark, source, "documents"), tokenizer, end_id=2))


def page_archives(spark: SparkSession, source: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and list the records read back."""
    records = warc.read_archives(warc.write_archives(_table(spark, source, "pages"))).where("record_type IS NOT NULL")
    return records.select(F.expr("try_cast(key AS long)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


#: (host, path, verdict) of the crawl's URL rules.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlrules.judge(_table(spark, source, "pages"), rules)


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return topk.nearest(_table(spark, source, "embeddings"), "vec_id % 20 = 0", k=20)


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, and all spans as text."""
    found = secretscan.scan(_table(spark, source, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    known = F.filter("spans", lambda s: s["kind"].isin(*secretscan.KNOWN))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secretscan.KNOWN), F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = _table(spark, source, "labels").where(~kept_out).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.score(_table(spark, source, "documents"), labels)
    return found.select("doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Whether the quality rules keep each document, with the counts behind them."""
    found = linerules.clean(_table(spark, source, "documents"), keep=["doc_id"], cleaned=None)
    return found.select("doc_id", *linerules.COUNTS, "base_failed", "kept")


def whitened_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 32 main components of every vector, rounded to 64ths and standardised; one row per component."""
    vectors = _table(spark, source, "embeddings")
    value = lambda c: F.floor(c.cast("double") * 64) + 1_000_000
    finite = ~F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = vectors.select("vec_id", F.col("embedding").alias("vector")).where(F.col("vector").isNotNull() & finite)
    found = whitening.whiten(whole.select("vec_id", F.transform("vector", value).alias("vector")), "vec_id", "vector")
    return found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
