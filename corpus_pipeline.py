"""From raw documents to training tokens: five stages, each written before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from povista.llm import langid, mixing, neardup, tiling, tokenfile
from povista.llm.tables import written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go."""
    return langid.identify(docs).where(f"lang_pred <> '{langid.UNKNOWN}'").select(docs.columns)


def single_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.one_of_each(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return tiling.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    return mixing.mixed(docs, weights=[5, 2, 1])


def token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in the token shards written from the mix."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenfile.read_tokens(tokenfile.write_tokens(docs, tokenizer, end_id=2))


STAGES = [
    ("language ID", known_language),
    ("near-duplicate removal", single_copies),
    ("benchmark decontamination", free_of_benchmarks),
    ("source mixing", weighted_sources),
    ("token output", token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
