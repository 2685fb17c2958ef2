"""Reading a table in ranges of a numeric column, as parallel database readers do.

The bounds only say how rows are dealt out and never filter them: the first range
takes everything below and NULL, the last one everything above.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_conditions(column: str, lower: int, upper: int, ranges: int) -> list[Column]:
    """One condition for each range; every row, NULL included, meets exactly one of them."""
    if upper < lower or ranges < 1:
        raise ValueError("the upper bound lies below the lower one, or there is no range")
    ranges = min(ranges, upper - lower + 1)
    value = F.col(column)
    cuts = [lower + (upper - lower + 1) * k // ranges for k in range(1, ranges)]
    if not cuts:
        return [F.lit(True)]
    inner = [(value >= a) & (value < b) for a, b in zip(cuts, cuts[1:])]
    return [(value < cuts[0]) | value.isNull(), *inner, value >= cuts[-1]]


def scan_ranges(table: DataFrame, column: str, lower: int, upper: int, ranges: int) -> DataFrame:
    """All rows of a Parquet ``table``, read as up to ``ranges`` scans that run in parallel.

    A first look at the column alone finds the ranges that hold rows; the others are not read.
    Each condition reaches the scan, which skips row groups whose statistics exclude it. A
    range is itself read by as many tasks as its files need, so one that holds all rows is no
    single task.
    """
    conditions = range_conditions(column, lower, upper, ranges)
    place = reduce(lambda rest, k: F.when(conditions[k], k).otherwise(rest), range(len(conditions)), F.lit(None).cast("int"))
    used = sorted(r[0] for r in table.select(place.alias("range")).distinct().collect())
    return reduce(DataFrame.unionAll, [table.where(conditions[k]) for k in used], table.limit(0)) if len(used) != 1 else table.where(conditions[used[0]])
