"""Line-first cleaning: drop lines that are not prose, then judge what is left of the document.

Every line is held against three kinds of rules: punctuation (a sentence ends in
terminal punctuation and does not shout), navigation (menus and link bars) and
boilerplate (notices found on every page of a site). Lines that fail are removed.
A document that loses too much of its text that way is rejected.

Boilerplate is mostly found by counting, in any language: a line is boilerplate if it
stands between many different pairs of lines in the corpus. Lines of a text that was copied
many times keep their neighbours, so copies do not make prose look like boilerplate.

All rules are built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import let, words_of

# What a sentence ends with; closing quotes and brackets may follow.
SENTENCE_ENDS = (".", "!", "?", ":", ";", "…", "。", "！", "？", "؟", "।")
CLOSING = " \t\r\x0b\x0c'\"”’»)]"
SHOUTING = r"(?:[!?]{2,}[^!?]+){2}[!?]{2}"
NAVIGATION = r"(?:[|»›•·][^|»›•·]*){3}|^\s*(?i:home|menu|next|previous|back to top|skip to content)\b.{0,40}$"
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "cookie settings",
    "uses cookies", "accept cookies", "enable javascript", "subscribe to our", "sign up for our", "click here to",
    "lorem ipsum",
)

REPEAT_WINDOW = 8
BUCKETS = 1024
SPACES = " \t\r\x0b\x0c"


def keeps_line(line: Column) -> Column:
    """True for a line that reads as prose: it passes the punctuation, navigation and boilerplate rules."""
    bare = F.rtrim(line, F.lit(CLOSING))
    any_of = lambda tests: reduce(or_, tests)
    boilerplate = let(F.lower(line), lambda low: any_of(low.contains(phrase) for phrase in BOILERPLATE))
    return (
        let(bare, lambda text: any_of(text.endswith(end) for end in SENTENCE_ENDS))
        & ~line.rlike(SHOUTING)
        & ~line.rlike(NAVIGATION)
        & ~boilerplate
    )


def line_key(line: Column) -> Column:
    """What lines are compared by: their hash without outer white space."""
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def has_word(line: Column) -> Column:
    return line.rlike(r"[^ \t\x0B\f\r]")


def common_lines(df: DataFrame, text: str = "text", *, min_places: int = 20, min_share: float = 0.001) -> DataFrame:
    """One row, ``common``: keys of the lines that stand in many places, dealt into ``BUCKETS`` arrays.

    A place is a pair of neighbouring lines, the start and end of a text included. Many are
    ``min_places`` and at least ``min_share`` of the number of texts. So there are at most
    (lines per text / ``min_share``) such lines, however large the corpus is.
    """
    lines = F.filter(F.split(F.col(text), "\n"), has_word)
    placed = let(
        F.transform(lines, line_key),
        lambda keys: F.transform(
            keys, lambda key, i: F.struct(key.alias("key"), F.xxhash64(F.when(i > 0, F.get(keys, i - 1)), F.lit("|"), F.get(keys, i + 1)).alias("place"))
        ),
    )
    places = df.select(F.explode(F.array_distinct(placed)).alias("line")).select("line.*").distinct()
    n_texts = df.agg(F.count(text).alias("n_texts"))
    many = places.groupBy("key").agg(F.count("*").alias("n")).join(F.broadcast(n_texts)).where(
        F.col("n") >= F.greatest(F.lit(min_places), F.col("n_texts") * min_share)
    )
    dealt = many.groupBy(F.pmod("key", F.lit(BUCKETS)).alias("id")).agg(F.collect_list("key").alias("keys"))
    all_buckets = df.sparkSession.range(BUCKETS).join(dealt, "id", "left").select("id", F.coalesce("keys", F.array().cast("array<bigint>")).alias("keys"))
    return all_buckets.agg(F.sort_array(F.collect_list(F.struct("id", "keys"))).alias("all")).select(F.col("all.keys").alias("common"))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the text holds twice or more."""

    def hashes(runs: Column, reach: int) -> Column:
        """Hashes of ``window`` words from each place on, by joining runs of ``reach`` words to longer ones."""
        if reach == window:
            return F.slice(runs, 1, F.size(runs) - window + 1)
        step = min(reach, window - reach)
        longer = F.transform(runs, lambda h, i: F.xxhash64(h, F.get(runs, i + step)))
        return let(longer, lambda found: hashes(found, reach + step))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(pairs: Column) -> Column:
            same = lambda p, other: F.coalesce(F.get(pairs, other)["h"] == p["h"], F.lit(False))
            return F.filter(pairs, lambda p, j: same(p, j - 1) | same(p, j + 1))

        starts = F.array_sort(F.transform(let(ordered, twice), lambda p: p["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
            lambda a, s: F.struct(
                (a["total"] + s + window - F.greatest(s, a["end"])).alias("total"),
                (s + window).alias("end"),
            ),
            lambda a: a["total"],
        )

    counted = let(
        let(words, lambda each: hashes(each, 1)),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)),
    )
    return F.when(F.size(words) < window, 0).otherwise(counted).cast("long")


def clean_lines(
    df: DataFrame,
    text: str = "text",
    *,
    min_words: int = 20,
    max_repeated_percent: int = 30,
    min_kept_share: float = 0.5,
    min_places: int = 20,
    min_share: float = 0.001,
) -> DataFrame:
    """Add the cleaned text, the measures and the verdict of every document.

    Columns added (a column of the same name is replaced):

    * ``clean_text``: the lines that passed, in order; empty if none did or the text is NULL
    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: measures of the whole text
    * ``n_clean_words``: words left after cleaning
    * ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated_percent`` percent of them repeated
    * ``kept``: not ``base_failed``, and at least ``min_kept_share`` of the words are left

    A NULL or empty text has no words, so it fails. Equal rows get equal results.
    ``min_places`` and ``min_share`` say which lines are common, as in ``common_lines``. To
    count them, ``df`` is read once more.
    """
    common = max(df.columns, key=len) + "_common"  # no column of the table has this name
    df = df.join(F.broadcast(common_lines(df, text, min_places=min_places, min_share=min_share).withColumnRenamed("common", common)))
    is_common = lambda line: let(line_key(line), lambda key: F.array_contains(F.get(F.col(common), F.pmod(key, F.lit(BUCKETS)).cast("int")), key))
    whole = F.coalesce(F.col(text), F.lit(""))
    measured = df.withColumns({"clean_text": whole, "n_words": words_of(whole)})
    words, whole = F.col("n_words"), F.col("clean_text")
    lines = F.split(whole, "\n")
    with_word = F.filter(lines, has_word)
    measured = measured.withColumns(
        {
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(words),
            "clean_text": F.array_join(F.filter(lines, lambda line: keeps_line(line) & ~is_common(line)), "\n"),
            "n_words": F.size(words).cast("long"),
        }
    ).drop(common)
    measured = measured.withColumn("n_clean_words", F.size(words_of(F.col("clean_text"))).cast("long"))
    n, left = F.col("n_words"), F.col("n_clean_words")
    failed = (n < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * n)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & (left >= min_kept_share * n)})
