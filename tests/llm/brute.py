"""Plain versions of the operators, for comparison on small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def quality(text: str | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    w, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    count = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if count[x] > 1 for k in range(8)}
    return (
        len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        len(w) < 20 or 100 * len(covered) > 30 * len(w),
    )


def license_phrases(text: str | None) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels)."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    hits = sorted((i, label) for p, label in phrases.items() for i in range(len(w)) if tuple(w[i : i + len(p)]) == p)
    places = [i for i, _ in hits]
    return len(w), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits}))


def without_repeats(documents: list[tuple], length: int) -> dict:
    """doc_id -> kept words, for distinct doc_ids."""
    seen, kept = set(), {}
    for doc_id, text in sorted(documents):
        w, gone = words(text), set()
        for i in range(len(w) - length + 1):
            window = tuple(w[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        kept[doc_id] = [x for i, x in enumerate(w) if i not in gone]
    return kept


def fingerprint(text: str | None, size: int = 3) -> int:
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i : i + size]) for i in range(max(1, len(w) - size + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict, distance: int) -> dict:
    """doc_id -> smallest doc_id reachable."""
    distinct = defaultdict(list)
    for doc_id, p in prints.items():
        distinct[p].append(doc_id)
    parent = {p: p for p in distinct}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    keys = list(distinct)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (a ^ b).bit_count() <= distance:
                parent[root(a)] = root(b)
    smallest = defaultdict(list)
    for p, ids in distinct.items():
        smallest[root(p)] += ids
    return {d: min(smallest[root(p)]) for d, p in prints.items()}
