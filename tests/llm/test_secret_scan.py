"""Secrets by pattern against a plain version, and by what they are assigned to. All secrets here are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from channelscope.llm import queries, secret_scan


def plain(text: str | None) -> list[tuple]:
    """Known forms, found as their patterns state them."""
    text, found = text or "", []
    names = "|".join("".join(f"[{c}{c.upper()}]" for c in n) for n in ("password", "passwd", "secret", "token", "apikey"))
    names += "|" + "".join(f"[{c}{c.upper()}]" if c != "_" else c for c in "api_key")
    for order, (kind, pattern, group, least) in enumerate([
        ("assign", f"(?:{names})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24),
    ]):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def texts_of(source: str) -> set[str]:
    return {source[f.start : f.end] for f in secret_scan.secrets_in(source) if f.kind == "literal"}


SOURCES = {
    'k = "q8#Zt5!pLw"\nretries = 3\ndb_password = k\n': {"q8#Zt5!pLw"},
    'A = "part1x"\nB = A + "-part2y"\nclient.connect(authToken=B)': {"part1x", "-part2y"},
    'URL = "h"\nlet pass: str = f"{URL}-9xK2m#"': {"{URL}-9xK2m#"},
    'salt_key = "Zx81kkQ"\nauth = "${salt_key}"': {"Zx81kkQ"},
    '{"clientSecret" : "ab12!cd34", "clientSecretName": "ab12!cd34", "title": "ab12!cd34"}': {"ab12!cd34"},
    "spring:\n  pwd: hunter2x # old\n  user: bob77bob\n": {"hunter2x"},
    'config["db_pass"] = \'s3cr3t!\'': {"s3cr3t!"},
    "$passphrase = 'one2' . 'three4';": {"three4"},
    "export SIGNING_KEY=AbC9-dEf8\nexport KEYBOARD=qwertz99": {"AbC9-dEf8"},
    'pwd = getpass()\nauth = os.environ["X_TOKEN1"]\npwd = "changeme"\npass = "******"\npasscode = "<insert 1>"': set(),
    "He gave a pass: someone left at 10:30, the key: hope2.": set(),
    'if passphrase == "abc123def": pass': set(),
    'private_key: "a\\"b1c2d3"': {'a\\"b1c2d3'},
}


@pytest.mark.parametrize("source", SOURCES)
def test_literals_count_by_the_names_they_reach(source):
    assert texts_of(source) == SOURCES[source]


def test_known_forms_equal_their_patterns(spark, documents, odd_documents, no_documents):
    tricky = ["token: token: abcdefgh", "TOKEN='a.b' paſsword=abcdef password =\n abcdef", "AKIAAKIA" + "A1" * 8, "0" * 24 + "g" + "f" * 23, "api_key\"= 'x=y=z=1'"]
    for df in (documents, odd_documents, spark.createDataFrame([(i, t) for i, t in enumerate(tricky)], "doc_id long, text string")):
        for r in secret_scan.find_secrets(df).collect():
            assert [tuple(f)[:3] for f in r["secrets"] if f["kind"] != "literal"] == plain(r["text"])
            assert [f["start"] for f in r["secrets"]] == sorted(f["start"] for f in r["secrets"])
    assert secret_scan.find_secrets(odd_documents).columns == [*odd_documents.columns, "secrets"]
    assert secret_scan.find_secrets(no_documents).count() == 0


def test_work_grows_with_the_text():
    """Deliberately awkward texts, each of which must end at once."""
    for piece in ("a-", "a.", 'password="', "x = y + ", "pass: `", "k=k+'s';", "token=", "a::", "\\"):
        secret_scan.secrets_in("token1 = 2; " + piece * 40_000)


def test_counts_and_digests_of_all_documents(spark, small_tables):
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, small_tables, "documents").collect()}
    rows = queries.document_secrets(spark, small_tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain(texts[r["doc_id"]])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(f[0] == kind for f in base) for kind in ("assign", "access", "hex")]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if not s.startswith("literal")] == listed.split(",")
