"""Video durations: ISO 8601 text such as ``PT1H2M3S`` to whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# P[nD][T[nH][nM][nS]] with whole numbers; at least one part, and a T needs a time part.
DURATION_PATTERN = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$"
_SHAPE_CHECKS = (r"^P.*[0-9]", r"T$")


def duration_seconds(text: Column) -> Column:
    """Seconds in a duration: 86400 d + 3600 h + 60 m + s; ``P0D`` is 0.

    NULL when the text is absent, not of the form above, or too large for a
    64-bit integer.
    """

    def part(index: int, unit: int) -> Column:
        digits = F.regexp_extract(text, DURATION_PATTERN, index)
        number = F.when(digits != F.lit(""), digits.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
        return F.try_multiply(number, F.lit(unit).cast("bigint"))

    total = F.try_add(
        F.try_add(part(1, 86400), part(2, 3600)), F.try_add(part(3, 60), part(4, 1))
    )
    well_formed = (
        text.rlike(DURATION_PATTERN) & text.rlike(_SHAPE_CHECKS[0]) & ~text.rlike(_SHAPE_CHECKS[1])
    )
    return F.when(well_formed, total)
