"""Join helpers: broadcast a side only when its measured size allows it.

A side is broadcast only after an exact measurement of its rows and bytes,
so a dimension that grows with the data falls back to a shuffle join (with
adaptive skew splitting) instead of overloading every executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side, in bytes of column data, that is copied to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 20_000_000

_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
    T.LongType: 8, T.DoubleType: 8, T.FloatType: 4, T.TimestampType: 8, T.DecimalType: 16,
}


def _width(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(c)), F.lit(0)).cast("long")
    for kind, size in _FIXED_WIDTH.items():
        if isinstance(dtype, kind):
            return F.lit(size).cast("long")
    return F.lit(64).cast("long")


def measure(df: DataFrame) -> tuple[int, int]:
    """Exact row count and bytes of column data of ``df`` (one aggregate job)."""
    widths = [_width(f.name, f.dataType) for f in df.schema.fields]
    row_bytes = reduce(lambda a, b: a + b, widths, F.lit(0).cast("long")) + F.lit(16)
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    return int(rows), int(size)


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    rows, size = measure(df)
    return rows <= BROADCAST_LIMIT_ROWS and size <= limit_bytes


def small_side(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES, bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size is under the limit.

    ``bound`` is a frame at least as large as ``df`` in rows and bytes, such
    as the stored columns an aggregate of them comes from; measuring it (a
    plain scan) proves the limit without computing ``df`` twice. Without a
    bound, ``df`` itself is measured.
    """
    return F.broadcast(df) if fits_broadcast(df if bound is None else bound, limit_bytes) else df


def update_from(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``target`` with ``columns`` overwritten from the ``source`` row matching on ``keys``.

    Rows without a match keep their values; ``source`` must hold at most one
    row per key, as in an UPDATE ... FROM. Column order is unchanged.
    """
    renamed = source.select(
        *[F.col(k).alias(f"_src_{k}") for k in keys],
        *[F.col(c).alias(f"_src_{c}") for c in columns],
        F.lit(True).alias("_src_hit"),
    )
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_src_{k}") for k in keys])
    joined = target.join(small_side(renamed), cond, "left")
    return joined.select(*[
        F.when(F.col("_src_hit"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ])
