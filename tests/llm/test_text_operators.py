"""Line quality, licences, repeats, fingerprints, pieces and languages against plain versions."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import brute
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from channelscope.llm import language, license_scan, license_templates, line_quality, pieces, queries, repeats, simhash


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.select("doc_id", *columns).collect()}


def test_quality_measures(documents, odd_documents):
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for df in (documents, odd_documents.where("doc_id <> 3")):
        texts = by_id(df, "text")
        found = by_id(line_quality.clean_lines(df), *measures)
        assert found == {d: brute.quality(t) for d, (t,) in texts.items()}


def test_lines_that_are_not_prose_go(spark):
    prose = "This sentence has enough words to count as prose and ends as it should, twenty words are what a text needs here."
    menu, notice = "Home | About | Contact | Login", "We use things. All rights reserved."
    rows = [(1, f"{prose}\n{menu}\n{notice}"), (2, "\n".join([f"{menu} number {i}" for i in range(9)]))]
    found = by_id(line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")), "clean_text", "kept")
    assert found == {1: (prose, True), 2: ("", False)}


def test_lines_of_many_places_are_boilerplate(spark):
    """A notice in any language goes where it stands among other lines; a text copied as often stays whole."""
    notices = ["Alle Angaben ohne Gewähr.", "सभी अधिकार सुरक्षित हैं।", "版权归原作者所有。"]
    body = lambda i: "\n".join(" ".join(f"word{i}{x}{k}" for x in "abcdefgh") + "." for k in range(3))
    copied = body("übernommen")
    rows = [(i, f"{body(i)}\n {notices[i % 3]}\r\n{body(i + 1000)}") for i in range(90)]
    rows += [(1000 + i, copied) for i in range(90)] + [(2000, None), (2001, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = by_id(line_quality.clean_lines(df), "clean_text", "kept")
    assert found == {
        i: (f"{body(i)}\n{body(i + 1000)}" if i < 90 else copied if i < 2000 else "", i < 2000) for i, _ in rows
    }
    few = by_id(line_quality.clean_lines(df, min_places=31), "clean_text")
    assert few[0] == (rows[0][1],)


def test_common_lines_equal_a_plain_count(spark, documents):
    places = defaultdict(set)
    texts = [t for (t,) in by_id(documents, "text").values() if t is not None]
    for text in texts:
        lines = [x.strip(" \t\r\x0b\x0c") for x in text.split("\n") if brute.words(x)]
        for before, line, after in zip([None, *lines], lines, [*lines[1:], None]):
            places[line].add((before, after))
    expected = [line for line, found in places.items() if len(found) >= max(3, 0.001 * len(texts))]
    keys = spark.createDataFrame([(x,) for x in expected], "line string").select(line_quality.line_key(F.col("line")))
    (common,) = line_quality.common_lines(documents, min_places=3).first()
    assert expected and sorted(k for bucket in common for k in bucket) == sorted(r[0] for r in keys.collect())
    (none,) = line_quality.common_lines(documents.where("false")).first()
    assert none == [[]] * line_quality.BUCKETS


def test_license_phrases(documents, odd_documents, spark):
    made = spark.createDataFrame([(1, "MIT-License, the mit license; GNU General Public License. É mit licenses")], "doc_id long, text string")
    for df in (documents, odd_documents.where("doc_id <> 3"), made):
        found = by_id(license_scan.scan_licenses(df), "license")
        for d, (text,) in by_id(df, "text").items():
            assert tuple(found[d][0])[:5] == brute.license_phrases(text)
            assert 0 <= found[d][0]["score"] <= 1


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("Licensed under the Apache License, Version 2.0.", "apache"),
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice and this permission notice appear in all copies.", "isc"),
        ("Permission to use, copy, modify, and sell this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice and this permission notice appear in all copies.", ""),
    ],
)
def test_templates_accept_their_wording_only(text, label):
    scanner = license_scan.Scanner(license_scan.PHRASES, [*license_scan.NOTICES, *license_scan.TEXTS])
    assert scanner.scan(f"Before. {text} After.")[5] == label


def test_template_markup():
    found = license_scan.Automaton('one <<beginOptional>>two <<endOptional>>three <<var;name="n";match=".{1,2}">> four')
    accepts = lambda text: found.matches(license_scan.words(text), 0)
    assert accepts("one two three x four") and accepts("One three x y four")
    assert not accepts("one three four") and not accepts("one three x y z four") and not accepts("one two two three x four")


def test_regions_take_what_their_pattern_allows():
    def accepts(match: str, text: str) -> bool:
        found = license_scan.Automaton(f'copy of <<var;name="n";original="x";match="{match}">> to deal')
        return found.matches(license_scan.words(f"copy of {text} to deal"), 0)

    assert accepts(".{0,5000}", "w " * 4999) and not accepts(".{0,5000}", "w " * 5001)
    assert accepts(".{2,}", "a b") and not accepts(".{2,}", "a") and accepts(".*", "") and accepts(".+", "w " * 30) and not accepts(".+", "")
    assert accepts("(the|this) software", "The Software") and not accepts("(the|this) software", "that software")
    with pytest.raises(ValueError, match="not understood"):
        license_scan.Automaton("text <<var;name=unquoted>> more")


def test_a_changed_disclaimer_is_not_the_whole_licence():
    scanner = license_scan.Scanner([], license_scan.TEXTS)
    for label, grant in license_templates.GRANTS.items():
        filled = re.sub("<<var.*?>>", "the holders", re.sub("<<(begin|end)Optional>>", "", f"{grant} {license_templates.DISCLAIMERS[label]}"))
        assert scanner.scan(filled)[5:] == (label, 1.0)
        assert scanner.scan(filled.replace("OF THE USE", "").replace("OR THE USE", "").replace("WITH THE USE", ""))[5:] == (label, 0.8)


def test_words_keep_their_vowel_signs():
    for text, count in (("हिन्दी की किताब", 3), ("தமிழ் மொழி", 2), ("cafe\u0301 noir", 2)):
        codes = language.spelled(text).tolist()
        assert codes.count(32) == count + 1 and len(codes) == len(text) + 2


def test_repeats_against_all_windows(documents, odd_documents):
    for df, length in ((documents, 20), (documents, 12), (odd_documents.where("doc_id is not null and text <> 'key of another text'").dropDuplicates(["doc_id"]), 20)):
        texts = by_id(df, "text")
        expected = brute.without_repeats([(d, t) for d, (t,) in texts.items()], length)
        found = by_id(repeats.remove_repeats(df, length=length), "kept", "n_words", "n_removed")
        assert found == {d: (" ".join(k), len(brute.words(texts[d][0])), len(brute.words(texts[d][0])) - len(k)) for d, k in expected.items()}


def test_partial_matches_of_an_anchor(spark):
    """Passages cut out of one text at many places, alone and after other words, leave exactly the new words."""
    base = [f"w{i * i % 997}" for i in range(200)]
    rows = [(0, " ".join(base))]
    for n in range(1, 60):
        start, size = 3 * n, 18 + n % 9
        rows.append((n, " ".join([f"a{n}", *base[start : start + size], f"b{n % 4}", *base[n : n + 21]])))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    expected = brute.without_repeats(rows, 20)
    assert {d: k.split() for d, (k,) in by_id(repeats.remove_repeats(df), "kept").items()} == expected


def test_repeated_rows_lose_nothing_to_each_other(spark):
    text = " ".join(f"w{i}" for i in range(30))
    found = repeats.remove_repeats(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string"))
    assert sorted((r["doc_id"], r["n_removed"]) for r in found.collect()) == [(1, 0), (1, 0), (2, 30)]


def test_fingerprints_and_components(documents):
    texts = by_id(documents, "text")
    prints = {d: brute.fingerprint(t) for d, (t,) in texts.items()}
    groups = brute.components(prints, 2)
    found = by_id(simhash.near_duplicates(documents), "fingerprint", "component_id")
    assert found == {d: (p - (p >> 63 << 64), groups[d]) for d, p in prints.items()}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_is_close(spark, distance):
    values = [0, 1, 3, 7, 15, 1 << 40, (1 << 40) | 7, (1 << 40) | 63, -1, -2, 255 << 20]
    prints = {i: v % (1 << 64) for i, v in enumerate(values)}
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    roots = {r["node"]: r["root"] for r in simhash.connected(simhash.links(df, distance)).collect()}
    found = [roots.get(v, v) for v in values]
    expected = brute.components(prints, distance)
    assert all((found[i] == found[j]) == (expected[i] == expected[j]) for i in prints for j in prints)


def test_one_of_each_group_stays(odd_documents):
    kept = simhash.one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    texts = [r["text"] for r in kept.collect()]
    assert texts.count("same text here.") == 1 and "no key" in texts and "key of another text" in texts
    assert sum(not (t or "").strip() for t in texts) == 1


def test_pieces_equal_the_library(documents, odd_documents):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    strange = odd_documents.sparkSession.createDataFrame(
        [(i, t) for i, t in enumerate(["▁▁ a▁b  ", "\n\nx\n y", "日本語 🎉\u0000 <s> <0x41>", " ", "  lead", "é   ", "a\n▁"])], "doc_id long, text string"
    )
    for df in (documents, odd_documents.where("doc_id <> 3"), strange):
        found = by_id(pieces.encode_and_decode(df, queries.tokenizer_model()), "ids", "decoded")
        for d, (text,) in by_id(df, "text").items():
            ids = library.encode(text or "")
            assert found[d] == (ids, library.decode(ids))


def test_decoding_any_ids_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [[0, 300, 1, 400], [230, 300, 198, 131], [230, 154, 155], [3 + 0xE4, 3 + 0xBD, 3 + 0xA0, 3 + 0xE4], [], [28705, 28705, 300]]
    df = spark.createDataFrame([(r,) for r in rows], "ids array<int>")
    assert [r[0] for r in df.select(pieces.decoder(queries.tokenizer_model())("ids")).collect()] == [library.decode(r) for r in rows]


def test_languages_held_out(spark, tables_dir):
    found = queries.document_languages(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    right = found.join(labels, "doc_id").where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_languages_of_odd_texts(documents, odd_documents, no_documents):
    model = language.learn(documents)
    found = {r["text"]: r["language"] for r in language.identify(odd_documents, model).select("text", "language").collect()}
    assert all(tuple(found[t]) == ("und", 0.0) for t in (None, "", " \t\n"))
    assert language.learn(no_documents).classify("some text") == ("und", 0.0)


def test_one_letter_is_enough(spark):
    texts = {"en": "this is a house and we go to it", "zh": "你好 我们 去 学校", "de": "das ist ein haus und wir gehen"}
    rows = [(f"{t} {i}", lang) for lang, t in texts.items() for i in range(9 if lang == "en" else 5)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    short = {"你好": "zh", "校": "zh", "A.": "en", "It": "en", "wir": "de", "Ж": "en"}
    assert {t: model.classify(t)[0] for t in short} == short
    assert all(model.classify(t) == ("und", 0.0) for t in ("12.", "", None, "?!"))


def test_more_than_64_languages(spark):
    # Made-up languages, each with three words of its own.
    words = {f"l{i:03}": " ".join(chr(97 + i // 26) + chr(97 + i % 26) + end for end in ("kato", "mire", "supo")) for i in range(150)}
    model = language.learn(spark.createDataFrame([(t, lang) for lang, t in words.items()], "text string, lang string"))
    assert {lang: model.classify(t)[0] for lang, t in words.items()} == {lang: lang for lang in words}


def test_copies_count_once_in_learning(spark):
    # Made up: a notice copied so often that the words of the other texts are rare among all rows.
    rows = [("zzyx qqwv", "en")] * 3000 + [(f"house number {i}", "en") for i in range(20)] + [(f"haus nummer {i} {'x' * i}", "de") for i in range(20)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), sample_per_language=4000)
    assert model.classify("house") == ("en", 1.0) and model.classify("haus")[0] == "de"


@pytest.mark.parametrize("lang", ["en", None])
def test_corpus_keeps_all_documents_with_letters(spark, lang):
    rows = [(1, "Re.", lang), (2, "A.", lang), (3, "some longer text", lang), (4, "12 + 3", lang), (5, None, lang), (6, "你好", lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.STAGES[0][1](spark, docs, "")
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(i, lang) for i in (1, 2, 3, 6)}


def test_units_merged_side_by_side_equal_the_agenda():
    vocabulary = pieces.Vocabulary(queries.tokenizer_model())
    # Made-up words: short, repeated letters, longer than the side-by-side limit, and characters without a piece.
    units = ["▁the", "aaaaaaa", "▁", "\n", "▁▁▁", "▁" + "abcan" * 50, "🫠x", "▁überraschung", "x", "▁ññño,.;"]
    ids, sizes = vocabulary.merge_all(units)
    assert sizes.tolist() == [len(vocabulary.merge(u)) for u in units]
    assert ids.tolist() == [i for u in units for i in vocabulary.merge(u)]
