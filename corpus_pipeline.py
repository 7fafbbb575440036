"""Prepare a corpus for training a language model, from raw documents to token ids.

Each stage takes (spark, docs, sf_dir) and returns what the next stage works on.
``run`` writes every stage's result as Parquet in the shared checkpoint folder
and reads it again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.llm import bpe, language, mixing, pii, simhash
from kauri.session import checkpoint_root, new_run_id
from kauri.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.known_language_only(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's texts as often as its target weight asks."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids and check that they decode again."""
    return bpe.encode_documents(docs, bpe.default_ranks_path())


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", remove_near_duplicates),
    ("PII", redact_personal_data),
    ("mixing", mix_sources),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
