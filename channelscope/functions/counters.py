"""Counters arrive as text; these expressions turn them into integers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_count(text: Column | str, type_name: str = "bigint") -> Column:
    """Counter text as an integer of ``type_name``.

    Signed decimal digits with surrounding white space convert; anything else
    (decimals such as ``12.7``, words, empty text), an overflow or a missing
    value gives NULL. 64-bit is the default because view counts exceed 2^31.
    """
    text = F.col(text) if isinstance(text, str) else text
    return text.try_cast(type_name)


def cast_by_keyword(df: DataFrame, keyword: str, type_name: str = "bigint") -> DataFrame:
    """Convert every column whose name contains ``keyword`` (case-sensitive).

    Other columns are kept unchanged and the column order is preserved.
    """
    targets = {c: to_count(F.col(f"`{c}`"), type_name) for c in df.columns if keyword in c}
    return df.withColumns(targets) if targets else df
