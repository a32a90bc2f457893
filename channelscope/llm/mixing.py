"""Mixing sources to target weights by Pareto order sampling.

A document's expected number of copies is split into whole copies, which are
certain, and a fraction, its inclusion probability. For the fractions, documents are
ranked by their random odds divided by their inclusion odds, and taken in that order
until the source has its words. The size of the sample is thereby fixed, while
documents keep unequal chances.

One source may hold most documents. What the mix knows of each source is therefore written
as a small table before documents are joined with it: Spark sees its size, sends it to all
tasks if it is small, and leaves the documents where they are. A table of very many sources is
joined by a shuffle instead, in which Spark splits what is too large for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.session import stage

BINS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``: words each source gives to the mix.

    Sources in code-point order, NULL last, have ``weights`` in turn and divide
    ``share`` times all words. None gives over ``cap`` times its size; what is over goes
    to the others by weight. A source is at its cap if the others could not even use up
    the total at that source's ratio of cap to weight, which running sums decide.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumns(
        {
            "weight": F.get(F.array(*[F.lit(float(w)) for w in weights]), turn),
            "total": F.sum("source_size").over(everything) * share,
            "most": F.col("source_size") * float(cap),
        }
    )
    ratio = F.col("most") / F.col("weight")
    upto = Window.orderBy(ratio, F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, 0)
    summed = weighed.withColumns(
        {"used": F.sum("most").over(upto), "rest": F.sum("weight").over(everything) - F.sum("weight").over(upto)}
    )
    summed = summed.withColumn("full", F.col("used") + ratio * F.col("rest") <= F.col("total"))
    free = lambda c, full: F.coalesce(F.sum(F.when(F.col("full") == full, F.col(c))).over(everything), F.lit(0.0))
    part = (F.col("total") - free("most", True)) * F.col("weight") / free("weight", False)
    return summed.select(*sizes.columns, F.when(F.col("full"), F.col("most")).otherwise(part).alias("target"))


def draw(*parts: Column, seed: int) -> Column:
    """A reproducible random number strictly between 0 and 1 for a row."""
    return (F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def mix(
    df: DataFrame,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
    *,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    cap: float = 2,
    importance: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """(key, source, size, source_size, target, copies, taken): how often the mix takes each document.

    ``importance`` (over 0; equal if not given) tilts expected copies towards better
    documents of a source. No document is taken more than ``cap`` times. A source's
    taken words differ from its target by no more than a fraction of one document's
    size. The draw depends on the row and ``seed`` only, so reruns agree. Documents of
    size 0 get no copies beyond whole ones. Repeated rows count as documents of their own.
    """
    weight = F.lit(1.0) if importance is None else importance.cast("double")
    docs = stage(
        df.select(F.col(key).alias("key"), F.col(source).alias("source"), size.cast("long").alias("size"), weight.alias("weight")),
        "sizes",
    )
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("weight")).alias("mass"))
    targets = source_targets(totals, weights, share, cap).withColumnRenamed("source", "s")
    targets = stage(targets, "targets")
    expected = F.least(F.lit(float(cap)), F.coalesce(F.col("target") * F.col("weight") / F.nullif("mass", F.lit(0.0)), F.lit(0.0)))
    luck = draw("key", "source", "size", seed=seed)
    planned = docs.join(targets, docs.source.eqNullSafe(F.col("s"))).drop("s").withColumns({"expected": expected, "luck": luck})
    chance = F.col("expected") - F.floor("expected")
    odds = F.col("luck") / (1 - F.col("luck")) * (1 - chance) / chance
    planned = stage(
        planned.withColumns({"whole": F.floor("expected"), "rank": F.when(chance > 0, odds / (1 + odds))}), "planned"
    )

    open_ = planned.where("rank is not null and size > 0")
    binned = open_.withColumn("bin", F.floor(F.col("rank") * BINS))
    missing = planned.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("missing")
    ).withColumnRenamed("source", "s")
    same = lambda: F.col("source").eqNullSafe(F.col("s"))
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(upto))
    # The bin in which each source's words run out is taken document by document.
    last = bins.join(missing, same()).where("upto > missing").groupBy("source", "missing").agg(
        F.min_by(F.struct("bin", (F.col("upto") - F.col("words")).alias("before")), "bin").alias("last")
    ).select(F.col("source").alias("s"), "missing", "last.*").withColumnRenamed("bin", "last_bin")
    last = stage(last, "last_bins")
    order = Window.partitionBy("source").orderBy("rank", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge = binned.join(last, same() & (F.col("bin") == F.col("last_bin"))).withColumn(
        "sum", F.col("before") + F.sum("size").over(order)
    )
    cut = edge.groupBy("source", "missing").agg(
        F.max(F.when(F.col("sum") <= F.col("missing"), F.struct("rank", "key", "size", "sum"))).alias("cut"), F.first("before").alias("before"),
        F.first("last_bin").alias("last_bin"),
    ).select(
        F.col("source").alias("s"), "cut", (F.col("missing") - F.coalesce("cut.sum", "before")).alias("gap"), "last_bin"
    )
    cut = stage(cut, "cuts")
    place = F.struct("rank", "key", "size")
    within = F.when(F.col("cut").isNull(), F.floor(F.col("rank") * BINS) < F.col("last_bin")).otherwise(
        place <= F.struct("cut.rank", "cut.key", "cut.size")
    )
    drawn = planned.join(cut, same(), "left").drop("s").withColumn(
        "extra", F.col("rank").isNotNull() & (F.col("size") > 0) & F.coalesce(within, F.lit(True))
    )
    # One more document fills what is left, if one comes closer to it than nothing.
    off = F.abs(F.col("size") - F.col("gap"))
    filler = drawn.where("rank is not null and size > 0 and not extra").where(off < F.col("gap")).groupBy("source").agg(
        F.min(F.struct(off.alias("off"), "rank", "key", "size")).alias("filler")
    ).withColumnRenamed("source", "s")
    filler = stage(filler, "fillers")
    drawn = drawn.join(filler, same(), "left")
    fills = F.coalesce(place == F.struct("filler.rank", "filler.key", "filler.size"), F.lit(False))
    copies = (F.col("whole") + (F.col("extra") | fills).cast("long")).alias("copies")
    return drawn.select("key", "source", "size", "source_size", "target", copies).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mixed_rows(df: DataFrame, size: Column, key: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The mix itself: every row of ``df`` as often as ``mix`` takes its document."""
    names = ["key_", "source_", "size_"]
    taken = mix(df, size, key, source, **options).where("copies > 0").select(
        *[F.col(c).alias(n) for c, n in zip((key, source, "size"), names)], "copies"
    )
    taken = taken.groupBy(*names).agg(F.max("copies").alias("copies"))
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(source).alias("source"), size.cast("long").alias("size"))
    same = rows.key.eqNullSafe(taken.key_) & rows.source.eqNullSafe(taken.source_) & (rows["size"] == taken.size_)
    return rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
