"""Scores by rank, from a few cut points instead of a global order of all rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .joins import small_side

# Wide enough for counts and for sums of money.
_VALUE = "decimal(38,2)"


def cut_points(df: DataFrame, measures: dict[str, Column], groups: int = 5) -> dict[str, list]:
    """For each measure the ``groups`` - 1 values at which the next better group begins.

    A row belongs to group 1 + floor(groups * w / n) if w of the n rows have a smaller value;
    NULL is smaller than any. Only counts of distinct values are sorted, in ranges; the
    running sum of a range starts from the total of the ranges before it.
    """
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), c.cast(_VALUE).alias("value")) for m, c in measures.items()]))
    counts = df.select(each.alias("e")).groupBy("e.measure", "e.value").agg(F.count(F.lit(1)).alias("n"))
    order = ["measure", F.col("value").asc_nulls_first()]
    ranged = checkpoint(counts.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    totals = ranged.groupBy("measure", "part").agg(F.sum("n").alias("n"))
    parts = Window.partitionBy("measure").orderBy("part")
    before = totals.select(
        "measure", "part", (F.sum("n").over(parts) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("measure")).alias("rows")
    )
    inside = Window.partitionBy("measure", "part").orderBy(F.col("value").asc_nulls_first())
    ranked = ranged.withColumn("smaller", F.sum("n").over(inside) - F.col("n")).join(small_side(before), ["measure", "part"])
    group = F.floor(F.lit(groups) * (F.col("smaller") + F.col("before")) / F.col("rows"))
    firsts = ranked.groupBy("measure", group.alias("g")).agg(F.min("value").alias("value")).where("g > 0").collect()
    found = {m: {r.g: r.value for r in firsts if r.measure == m} for m in measures}
    # A group that no value falls into begins where the next one does.
    return {m: [min((v for h, v in at.items() if h >= g), default=None) for g in range(1, groups)] for m, at in found.items()}


def group_of(value: Column, cuts: list) -> Column:
    """The group of ``value``, from 1, by the :func:`cut_points` of its measure."""
    reached = [F.coalesce((value.cast(_VALUE) >= F.lit(c).cast(_VALUE)).cast("int"), F.lit(0)) for c in cuts if c is not None]
    return reduce(lambda a, b: a + b, reached, F.lit(1))
