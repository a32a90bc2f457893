"""Secrets in source code, configuration files and plain text.

Known forms are found by pattern. All else is judged by what it is assigned to: a text is read
as source or configuration syntax, into pairs of a name and the literals given to it. Constants
are followed to where they are used, so a harmless name does not hide a literal that ends up in
a password. A literal counts by the most sensitive name it reaches and by how much it looks like
a secret rather than a word or a placeholder.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import ready_for_python

#: Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: How surely a name with this word holds a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "pass": 0.9, "secret": 1.0, "secrets": 1.0,
    "token": 1.0, "credential": 1.0, "credentials": 1.0, "apikey": 1.0, "bearer": 0.9, "authorization": 0.9, "auth": 0.8, "dsn": 0.6, "salt": 0.6,
}
#: A key is secret if the name says what for.
KEY_OF = {"api", "access", "private", "encryption", "signing", "auth", "client", "master", "service", "account", "license", "app"}
#: Names with these words describe a secret instead of holding it.
ABOUT = {
    "name", "id", "file", "path", "url", "uri", "type", "length", "size", "count", "policy", "hint", "field", "label", "header", "prefix",
    "expiry", "expires", "ttl", "public", "pattern", "min", "max", "enabled", "required", "env", "var",
}
PLACEHOLDER = re.compile(
    r"(?i)(.)\1*|<.*>|\W*\$?[{(%].*[})%]\W*|.*(?:your|change|example|dummy|placeholder|redacted|insert|sample).*|none|null|undefined|true|false|todo|password|secret|token"
)
LEAST_SCORE, LEAST_LENGTH = 0.5, 6

NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
MARK = re.compile("[:=]")
#: A sign that assigns, perhaps after the type of what it assigns to.
ASSIGNS = re.compile(r"(?<!:):[ \t]*+[^\W\d][\w.]*+(?:\[[\w, .]*+\])?[ \t]*+=(?![=~>])[ \t]*+|(?::=|=>|(?<![=!<>~])=(?![=~>])|(?<!:):(?![:/=]))[ \t]*+")
#: The name before it, perhaps quoted or with a subscript.
NAME = re.compile(r"""(?<![\w$.@-])(?<!::)(?<!->)-{0,2}[$@]?([^\W\d]\w*+(?:(?:[.-]|->|::)\w++)*+)(?:\[["'](\w++)["']\])?["'`]?\]?[ \t]*+\Z""")
#: A string, a name or number that is not the start of a call, or a bare word of a configuration file.
PART = re.compile(
    r"""[rbufRBUF]{0,2}(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`((?:[^`\\\n]|\\.)*+)`)|[$@]?([^\W\d]\w*+(?:(?:\.|->|::)\w++)*+)(?![^\s,;)}\]+#])|([^\s"'`,;(){}\[\]<>#]++)(?![(\[])"""
)
PLUS = re.compile(r"[ \t]*+(?:[+.](?=[\s\"'`$])\s*+|\\?\n?[ \t]*+(?=[\"'`]))")
#: A name inside a string that is filled in from a constant.
FILLED_IN = re.compile(r"[$#%]?[{(]([^\W\d]\w*)[})]|\$([^\W\d]\w*)")


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float


@lru_cache(100_000)
def name_score(name: str) -> float:
    """0 to 1: how surely something assigned to ``name`` is secret."""
    words = [w.lower() for w in NAME_WORDS.findall(name)]
    if ABOUT & set(words):
        return 0.0
    of_key = 1.0 if {"key", "keys"} & set(words) and KEY_OF & set(words) else 0.0
    return max([of_key, *(SENSITIVE.get(w, 0.0) for w in words)])


def literal_score(value: str, quoted: bool) -> float:
    """0 to 1: how much a literal looks like a secret."""
    if len(value) < LEAST_LENGTH or PLACEHOLDER.fullmatch(value):
        return 0.0
    if re.search(r"\s", value):
        return 0.4
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]|_"))
    return 1.0 if classes > 1 and len(set(value)) > 4 else 0.5 if quoted else 0.3


def assigned_literals(text: str) -> list[Finding]:
    """The literals of a text that reach a sensitive name, with the score of the most sensitive one."""
    names, literals, sources, latest = [], [], [], {}
    end = before = 0
    for mark in MARK.finditer(text):
        if mark.start() < before or not (sign := ASSIGNS.match(text, mark.start())):
            continue
        # The name stands in the last run of other characters than white space before the sign.
        low, before = max(end, before), sign.end()
        if sign.start() < low:  # inside the value before
            continue
        word = text[low : sign.start()].rstrip(" \t").split()[-1:]
        target = word and NAME.search(text, text.rindex(word[0], low, sign.start()), sign.start())
        if not target:
            continue
        at, found, used = sign.end(), [], []
        while part := PART.match(text, at):
            known, bare = part[4], part[5]
            if known in latest:
                used.append(latest[known])
            elif known is not None or bare is not None:
                found.append((part.start(4 if bare is None else 5), part.end(), False))
            else:
                group = part.lastindex
                found.append((*part.span(group), True))
                inner = [a or b for a, b in FILLED_IN.findall(part[group])] if "$" in part[group] or "{" in part[group] or "%" in part[group] else []
                used += [latest[n] for n in inner if n in latest]
            at = part.end()
            if not (plus := PLUS.match(text, at)):
                break
            at = plus.end()
        if found or used:
            end = at
            name = target[2] or target[1]
            latest[name] = len(names)
            names.append(name)
            literals.append(found)
            sources.append(used)
    # What a constant is used for later counts for it as well, so the last assignment is judged first.
    reached = [(name_score(n), n) for n in names]
    result = []
    for i in range(len(names) - 1, -1, -1):
        for source in sources[i]:
            reached[source] = max(reached[source], reached[i])
        score, name = reached[i]
        for start, stop, quoted in literals[i] if score else ():
            total = score * literal_score(text[start:stop], quoted)
            if total >= LEAST_SCORE:
                result.append(Finding("literal", start, stop, name, total))
    return result


def secrets_in(text: str | None) -> list[Finding]:
    """All findings of a text by place; literals only where no known form was found. NULL has none."""
    if not text:
        return []
    known = [Finding("assign", *m.span(), m[1], 1.0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    known += [Finding("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text)]
    known += [Finding("hex", *m.span(), None, 1.0) for m in HEX.finditer(text)]
    known.sort(key=lambda f: (f.start, KINDS.index(f.kind)))
    # Known findings can lie inside each other; what matters is how far any before a place reaches.
    starts, reach = [f.start for f in known], [0]
    for f in known:
        reach.append(max(reach[-1], f.end))
    others = [f for f in assigned_literals(text) if reach[bisect_right(starts, f.end - 1)] <= f.start]
    return sorted(known + others, key=lambda f: (f.start, KINDS.index(f.kind), f.end)) if others else known


FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())]))


def secrets(text: Column) -> Column:
    """Findings of a text: array of ``kind``, ``start``, ``end`` (code points, end exclusive), ``name`` assigned to and ``score``."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, name: string, score: double>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[f._asdict() for f in secrets_in(t.as_py())] for t in texts], FOUND)

    return find(text)


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the column ``secrets``, replacing one of that name.

    Whole texts are read; NULL and empty ones have no secrets. Repeated rows have equal findings.
    """
    ready_for_python(df.sparkSession)
    return df.withColumn("secrets", secrets(F.col(text)))


def listed(found: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
