"""A training corpus from raw documents: language, near-duplicates, personal data, source mix, tokens.

Each stage takes the documents that the one before kept. ``run`` writes every stage
to the shared folder and reads it again, so a lost executor never costs more than the
stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm import language, mixing, pieces, pseudonyms, queries, simhash
from channelscope.llm.common import ready_for_python, words_of
from channelscope.session import stage


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have a letter. ``lang`` becomes the language found; without any labels to learn from it stays."""
    found = language.identify(docs, language.learn(docs))
    told = F.col("language.lang_pred") != language.UNKNOWN
    kept = found.where(told | F.col("text").rlike(r"\p{L}"))
    return kept.withColumn("lang", F.when(told, F.col("language.lang_pred")).otherwise(F.col("lang"))).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in two bits or fewer."""
    return simhash.one_of_each(docs, shingle=3, max_distance=2)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data replaced by pseudonyms; ``n_chars`` follows the text."""
    replaced = pseudonyms.pseudonymise(docs, queries.pseudonym_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mixing.mixed_rows(docs, F.size(words_of(F.col("text"))))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the piece ids of their text."""
    # Workers share their memory with what earlier stages left on the executors.
    ready_for_python(spark, megabytes=2)
    return docs.withColumn("ids", pieces.encoder(queries.tokenizer_model(), units_kept=100_000)(F.col("text")))


STAGES = [
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("pseudonyms", with_pseudonyms),
    ("mix", mixed_sources),
    ("pieces", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"corpus-{name}")
    return docs
