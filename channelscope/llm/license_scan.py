"""Finding licence notices and texts by template markup.

A template is compiled into a token automaton. Mandatory wording is a chain of
words, an optional region can be stepped over, and a replaceable one takes whatever
its pattern allows. A text carries a licence if the automaton reaches its end on
consecutive words, so every mandatory word is there, in order, and nothing else.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import ready_for_python
from channelscope.llm.license_templates import NOTICES, PHRASES, TEXTS

# Letters, digits and everything beyond ASCII are words; A-Z are read as a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
MARKUP = re.compile(r"<<(?:(beginOptional|endOptional)(?:;[^>]*)?|var;(?:[^>]*?;)?match=\"(.*?)\"[^>]*?)>>", re.S)
COUNTED = re.compile(r"\.(?:\{(\d+),(\d*)\}|([*+]))")
NOWHERE = -1

Result = tuple[int, int, int | None, int | None, str, str, float]


def words(text: str) -> list[bytes]:
    """The words of a text in lower case, as UTF-8."""
    return text.encode().translate(WORD_BYTES).split()


class Region(NamedTuple):
    """What may stand in a replaceable region: a number of any words, or words that together fit a pattern."""

    least: int
    most: float
    pattern: re.Pattern | None

    @classmethod
    def of(cls, match: str) -> Region:
        if counted := COUNTED.fullmatch(match):
            return cls(int(counted[1] or counted[3] == "+"), float(counted[2] or "inf"), None)
        return cls(0, float("inf"), re.compile(match.encode(), re.I))

    def takes(self, found: list[bytes]) -> bool:
        return bool(self.pattern.fullmatch(b" ".join(found))) if self.pattern else self.least <= len(found) <= self.most


class Automaton:
    """States are numbered; ``moves[s]`` has the next state for each word.

    A state in ``regions`` stays for any word and leads on once its region takes the words since it was
    entered. So a region costs one state, however many words it may hold.
    """

    def __init__(self, template: str) -> None:
        self.moves: list[dict[bytes, int]] = [{}]
        self.skips: dict[int, set[int]] = defaultdict(set)
        self.regions: dict[int, Region] = {}
        opened: list[int] = []
        at = 0
        for mark in [*MARKUP.finditer(template), None]:
            wording = template[at : mark.start() if mark else len(template)]
            if "<<" in wording:
                raise ValueError(f"markup that is not understood: {wording[wording.index('<<') :][:60]}")
            for word in words(wording):
                self.moves[-1][word] = len(self.moves)
                self.moves.append({})
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(self.end)
                self.moves.append({})
                self.skips[self.end - 1].add(self.end)
            elif mark[1] == "endOptional":
                self.skips[opened.pop()].add(self.end)
            else:
                self.moves.append({})  # of its own, so that a way around the region does not enter it
                self.skips[self.end - 1].add(self.end)
                self.regions[self.end] = Region.of(mark[2])
                self.moves.append({})
        start = self.closed({(0, NOWHERE)}, [], 0)
        self.first_words = {w for s, _ in start for w in self.moves[s]}
        if opened or any(s == self.end or s in self.regions for s, _ in start):
            raise ValueError("a template must begin with wording of its own, and optional regions must end")

    @property
    def end(self) -> int:
        return len(self.moves) - 1

    def closed(self, states: Iterable[tuple[int, int]], text: list[bytes], at: int) -> set[tuple[int, int]]:
        """The states, each with the place where its region was entered, and all that they lead on to without a word."""
        found, queue = set(), list(states)
        while queue:
            if (here := queue.pop()) not in found:
                found.add(here)
                state, since = here
                after = set(self.skips.get(state, ()))
                if state in self.regions and self.regions[state].takes(text[since:at]):
                    after.add(state + 1)
                queue += [(s, at if s in self.regions else NOWHERE) for s in after]
        return found

    def matches(self, text: list[bytes], start: int) -> bool:
        """True if the wording stands at ``start``."""
        states = self.closed({(0, NOWHERE)}, text, start)
        for at in range(start, len(text)):
            word, after = text[at], set()
            for state, since in states:
                if state in self.regions:
                    if at - since < self.regions[state].most:
                        after.add((state, since))
                elif word in self.moves[state]:
                    after.add((self.moves[state][word], NOWHERE))
            states = self.closed(after, text, at + 1)
            if (self.end, NOWHERE) in states:
                return True
            if not states:
                return False
        return False


class Scanner:
    """All templates, found by the words that they can begin with. ``phrases`` are counted one by one."""

    def __init__(self, phrases: list[tuple[str, float, str]], others: list[tuple[str, float, str]]) -> None:
        self.by_word: dict[bytes, list[tuple[str, float, Automaton, bool]]] = defaultdict(list)
        for counted, templates in ((True, phrases), (False, others)):
            for label, weight, template in templates:
                automaton = Automaton(template)
                for word in automaton.first_words:
                    self.by_word[word].append((label, weight, automaton, counted))

    def scan(self, text: str | None) -> Result:
        found = words(text or "")
        places: list[int] = []
        base, labels, score = set(), set(), 0.0
        for start in [i for i, w in enumerate(found) if w in self.by_word]:
            for label, weight, automaton, counted in self.by_word[found[start]]:
                if automaton.matches(found, start):
                    labels.add(label)
                    score = max(score, weight)
                    if counted:
                        places.append(start)
                        base.add(label)
        first, last = (places[0], places[-1]) if places else (None, None)
        return len(found), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


FIELDS = [
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
]


def scan_licenses(df: DataFrame, text: str = "text", *, phrases=PHRASES, templates=(*NOTICES, *TEXTS)) -> DataFrame:
    """Add ``license``, a struct that says which licences a text names or carries.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of the
    places where ``phrases`` stand; ``labels`` of these and all other templates; and
    ``score``, the weight of the strongest match. NULL and empty texts have no words,
    NULL places and empty labels. A column named ``license`` is replaced.
    """
    ready_for_python(df.sparkSession)
    scanner = Scanner(list(phrases), list(templates))

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def scan(texts: pa.Array) -> pa.Array:
        columns = zip(*[scanner.scan(t.as_py()) for t in texts])
        return pa.StructArray.from_arrays(
            [pa.array(c, kind) for c, (_, kind) in zip(columns, FIELDS)], [name for name, _ in FIELDS]
        )

    return df.withColumn("license", scan(F.col(text)))
