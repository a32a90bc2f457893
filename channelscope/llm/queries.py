"""Jobs over the tables ``documents``, ``embeddings`` and ``pages``.

Each takes the session and the folder that holds the tables, applies one operator to
a whole table and returns one row per document, page or hit.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm import (
    language,
    license_scan,
    line_quality,
    mixing,
    pieces,
    pseudonyms,
    ranked_search,
    repeats,
    secret_scan,
    simhash,
    token_alignment,
    vector_search,
    warc,
)
from channelscope.llm.common import ready_for_python, words_of

#: Pseudonyms are linked as long as this secret of the environment stays the same.
PSEUDONYM_KEY = "PSEUDONYM_KEY"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


@cache
def random_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The secret of the environment variable ``PSEUDONYM_KEY``; without it, a random one that ends with the application."""
    return os.environ.get(PSEUDONYM_KEY) or random_key()


def tokenizer_model() -> bytes:
    """The merge vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def tokenizer_pair() -> tuple[str, bytes]:
    """The byte-level tokenizer and the merge vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read(), tokenizer_model()


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept after its lines were cleaned."""
    return line_quality.clean_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_clean_words"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences every document names or carries."""
    found = license_scan.scan_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "license.*")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, pseudonym_key())


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that occurred earlier."""
    left = repeats.remove_repeats(table(spark, tables_dir, "documents"), length=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of 1.5 times all words takes each document, sources weighing 3, 1, 2 in turn."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"), F.size(words_of(F.col("text"))))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from a web archive of all pages, through the archive's index."""
    pages = table(spark, tables_dir, "pages")
    return warc.lookup(pages, warc.archive(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of every document's piece ids and of the text decoded from them."""
    ready_for_python(spark)
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_and_decode(documents, tokenizer_model())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(pieces.ids_text(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(key: str = "doc_id") -> Column:
    """True for the third of documents that are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = table(spark, tables_dir, "documents")
    model = language.learn(documents.where(~held_out()))
    return language.identify(documents.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "language.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda f: f["kind"] != "literal")
    count = lambda kind: F.size(F.filter("secrets", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secret_scan.KINDS), F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual that is in the corpus."""
    aligned = token_alignment.align(table(spark, tables_dir, "documents"), *tokenizer_pair(), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.rank(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)
