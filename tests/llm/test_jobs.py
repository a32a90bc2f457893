"""What the jobs over whole tables return: columns, hex text and digests, row by row against plain versions."""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict

import brute
import pytest
import sentencepiece

from channelscope.llm import queries


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of(df, *columns) -> dict:
    """First column -> the other named columns, for every row."""
    rows = df.select(*columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def texts(spark, small_tables):
    return {d: t for d, (t,) in rows_of(queries.table(spark, small_tables, "documents"), "doc_id", "text").items()}


def test_document_quality(spark, small_tables, texts):
    job = queries.document_quality(spark, small_tables)
    found = rows_of(job, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert found == {d: brute.quality(t) for d, t in texts.items()}
    assert job.where("kept and base_failed").count() == 0


def test_document_licenses(spark, small_tables, texts):
    found = rows_of(queries.document_licenses(spark, small_tables), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert found == {d: brute.license_phrases(t) for d, t in texts.items()}


def test_documents_without_repeats(spark, small_tables, texts):
    kept = brute.without_repeats(list(texts.items()), 20)
    size = {d: len(brute.words(t)) for d, t in texts.items()}
    found = rows_of(queries.documents_without_repeats(spark, small_tables), "doc_id", "n_words", "n_removed", "kept_sha256")
    assert found == {d: (size[d], size[d] - len(k), sha256(" ".join(k))) for d, k in kept.items()}


def test_document_pieces(spark, small_tables, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=queries.tokenizer_model())
    ids = {d: library.encode(t or "") for d, t in texts.items()}
    found = rows_of(queries.document_pieces(spark, small_tables), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert found == {d: (len(i), sha256(",".join(map(str, i))), sha256(library.decode(i))) for d, i in ids.items()}


def test_similar_documents(spark, small_tables, texts):
    prints = {d: brute.fingerprint(t) for d, t in texts.items()}
    groups = brute.components(prints, 2)
    found = rows_of(queries.similar_documents(spark, small_tables), "doc_id", "fingerprint", "component_id")
    assert found == {d: (f"{p:016x}", groups[d]) for d, p in prints.items()}


def test_archived_pages(spark, small_tables):
    pages = {i: (h or "").encode() for i, (h,) in rows_of(queries.table(spark, small_tables, "pages"), "page_id", "html").items()}
    equal = defaultdict(list)
    for i, html in pages.items():
        equal[html].append(i)
    digest = lambda html: base64.b32encode(hashlib.sha1(html).digest()).decode()
    stored = lambda i, html: ("response", None) if i == max(equal[html]) else ("revisit", max(equal[html]))
    found = rows_of(queries.archived_pages(spark, small_tables), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert found == {i: (len(html), digest(html), *stored(i, html)) for i, html in pages.items()}


def test_source_mix(spark, small_tables, texts):
    found = rows_of(queries.source_mix(spark, small_tables), "doc_id", "size", "taken", "copies")
    assert {d: size for d, (size, _, _) in found.items()} == {d: len(brute.words(t)) for d, t in texts.items()}
    assert all(taken == copies * size and copies in (0, 1, 2) for size, taken, copies in found.values())


def test_pseudonymised_documents(spark, small_tables, texts):
    found = rows_of(queries.pseudonymised_documents(spark, small_tables), "doc_id", "text", "n_pseudonyms")
    assert found.keys() == texts.keys()
    assert all((text == texts[d]) for d, (text, n) in found.items() if n == 0) and any(n for _, n in found.values())
