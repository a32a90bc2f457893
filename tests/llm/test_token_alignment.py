"""Alignment of two tokenizers against a plain version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from channelscope.llm import queries, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def coders():
    a = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))


def spelled(ids, token_bytes):
    """(start, end, id) of each token, and all bytes."""
    out, data = [], b""
    for i in ids:
        out.append((len(data), len(data) + len(token_bytes(i)), i))
        data += token_bytes(i)
    return out, data


def plain(texts: list, coders) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every text."""
    a, b = coders
    shown = {c: i for i, c in enumerate(tokenizers.pre_tokenizers.ByteLevel.alphabet())}
    assert len(shown) == 256
    letters = {}
    for byte in range(256):  # the letter of a byte, as the library itself writes it
        text = bytes([byte]) if byte < 128 else None
        if text:
            letters[tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text.decode())[0][0]] = byte
    for point in range(128, 2048):
        for letter, byte in zip(tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(point))[0][0], chr(point).encode()):
            letters[letter] = byte
    for lead in range(0xE0, 0xF5):
        for point in ({0xE0: 0x800, 0xED: 0xD000}.get(lead, (lead & 15) << 12 or 0x800),) if lead < 0xF0 else (max(0x10000, (lead & 7) << 18),):
            for letter, byte in zip(tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(point))[0][0], chr(point).encode()):
                letters[letter] = byte
    bytes_a = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    documents = []
    for text in texts:
        (left, data_a), (right, data_b) = ([], b""), ([], b"")
        if text:
            left, data_a = spelled(a.encode(" " + text, add_special_tokens=False).ids, bytes_a)
            right, data_b = spelled(b.encode(text), bytes_b)
        if not text or {data_a, data_b} != {(" " + text).encode()}:
            documents.append(None)
            continue
        cuts = sorted({e for _, e, _ in left} & {e for _, e, _ in right})
        documents.append([([i for s, e, i in left if low <= s < high], [i for s, e, i in right if low <= s < high]) for low, high in zip([0, *cuts], cuts)])
    links = [Counter((x, y) for xs, ys in groups or () for x in xs for y in ys) for groups in documents]
    count = Counter(pair for held in links for pair in held)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    rows = []
    for groups, held in zip(documents, links):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups or ())
        rows.append((
            sum(len(g[0]) for g in groups or ()), sum(len(g[1]) for g in groups or ()), len(groups or ()), sum(held.values()),
            sum(n for p, n in held.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in held.items()), text,
        ))
    return rows


#: Made up: other scripts, emoji, control characters, special strings, white space, and texts whose bytes one side changes.
TEXTS = [
    "Hello, world! Hello tokens.", "Grüße aus Österreich\n\n  und\tTabs", "漢字かな交じり文 😀👩‍👩‍👧", "<|endoftext|> is text, <s> and <unk> and <0x41> too", "a▁b",
    "x" * 300 + "=" * 301, "", None, " ", "\u0000\u0001", "Hello, world! Hello tokens.", "हिन्दी की किताब", " " * 400 + "a" * 500 + "-" * 700,
]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_comparing_all_pairs(spark, coders, monkeypatch, small):
    if small:  # several runs, merges and copies of the counts, and every group counted by distinct ids
        for name, value in {"RUN_BYTES": 40, "FAN_IN": 2, "RUNS_PER_COPY": 3, "LARGE_GROUP": 0}.items():
            monkeypatch.setattr(token_alignment, name, value)
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    rows = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align(df, *queries.tokenizer_pair()).collect()}
    assert [rows[i] for i in range(len(TEXTS))] == plain(TEXTS, coders)


def test_odd_rows_and_none(spark, odd_documents, no_documents):
    rows = token_alignment.align(odd_documents, *queries.tokenizer_pair()).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r["doc_id"]) for r in odd_documents.collect())
    assert token_alignment.align(no_documents, *queries.tokenizer_pair()).count() == 0


def test_digests_of_all_documents(spark, small_tables, coders):
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, small_tables, "documents").collect() if len(r["text"] or "") < 4000}
    found = {r["doc_id"]: r for r in queries.document_alignment(spark, small_tables).collect()}
    for (doc_id, _), row in zip(texts.items(), plain(list(texts.values()), coders)):
        groups = row[-1] and hashlib.sha256(row[-1].encode()).hexdigest()
        assert tuple(found[doc_id][c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")) == (*row[:4], groups)


def test_tokens_that_go_on_after_a_word(spark, coders):
    """A tokenizer with a token of several words gets its texts whole."""
    changed = tokenizers.Tokenizer.from_str(coders[0].to_str())
    changed.add_tokens(["lo tok"])
    model = queries.tokenizer_pair()[1]
    found = token_alignment.Tokenizers(changed.to_str(), model)
    (ids, text), _ = found.encode_texts(pa.array(["Hello tokens", None, "Hello"]))
    assert changed.token_to_id("lo tok") in ids[text == 0]
    assert ids[text == 0].tolist() == changed.encode(" Hello tokens", add_special_tokens=False).ids
