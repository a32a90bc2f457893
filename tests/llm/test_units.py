"""Cutting texts into units, and which units are kept."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from channelscope.llm import pieces, queries, token_alignment
from channelscope.llm.units import Units, cut

# Made up: white space of all widths, marks, contractions, other scripts and plain words in random order.
PARTS = [
    " ", " ", "  ", "\n", "\n\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\u202f", "\u3000", "\u200b", "the", "it's", "É",
    "été", "漢字", "😀", "12", "--", "'", "\0", "a", "हिन्दी",
]


def counting(seen: list):
    """An encoder that notes its units; each has its length as its only id."""

    def encode(units: list[str]):
        seen.append(units)
        return [(np.array(list(map(len, units))), np.ones(len(units), np.int64))]

    return encode


def test_units_are_encoded_as_in_their_texts():
    drawn = random.Random(5)
    texts = [None, "", *("".join(drawn.choices(PARTS, k=drawn.randint(1, 12))) for _ in range(4000))]
    sizes, which, distinct = cut(pa.array(["left out", *texts]).slice(1))
    assert b"".join(distinct[i] for i in which).decode() == "".join(" " + t for t in texts if t)
    assert len(distinct) < len(which) == sizes.sum()
    coders = token_alignment.tokenizers_of(*queries.tokenizer_pair())
    assert not coders.units.whole
    found = coders.encode_texts(pa.array(texts))
    whole_a = [e.ids if t else [] for t, e in zip(texts, coders.a.encode_batch_fast([" " + (t or "") for t in texts], add_special_tokens=False))]
    whole_b = [coders.b.encode(t) if t else [] for t in texts]
    _, units = pieces.units_of(queries.tokenizer_model())
    sizes, numbers = units.of(pa.array(texts))
    ids, n = units.ids_of(numbers)
    for (ids, text), whole in zip([*found, (ids, np.repeat(np.repeat(np.arange(len(texts)), sizes), n))], (whole_a, whole_b, whole_b)):
        assert [ids[text == i].tolist() for i in range(len(texts))] == whole


def test_known_units_are_not_encoded_again():
    seen: list = []
    units = Units(counting(seen))
    for text in ("one two three", "two one", "two four"):
        sizes, numbers = units.of(pa.array([text, None]))
        assert sizes.tolist() == [len(text.split()), 0]
        assert units.ids_of(numbers)[0].tolist() == [len(w) + 1 for w in text.split()]
    assert seen == [[" one", " two", " three"], [" four"]]


def test_units_of_several_batches_outlast_the_others():
    seen: list = []
    units = Units(counting(seen))
    for text in ("one two three four", "two one", "one five two"):
        _, numbers = units.of(pa.array([text]), kept=4)
    _, numbers = units.of(pa.array(["two three one"]), kept=4)
    assert seen == [[" one", " two", " three", " four"], [" five"], [" three"]]
    assert units.ids_of(numbers)[0].tolist() == [4, 6, 4]
