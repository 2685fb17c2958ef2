"""Surrogate keys and row positions, computed without a single-task window.

* ``dense_key`` numbers distinct rows 1..N in a total order. Rows are range
  partitioned and sorted, each partition numbers its own rows, and a
  per-partition count gives the offsets (one number per partition, inlined
  into the projection). The ranged rows are checkpointed first, so the
  counts and the numbering come from the same materialization.
* ``sparse_key`` gives unique 64-bit keys with gaps and no shuffle.
* ``load_position`` numbers rows 1..N in load order (files by name, then
  stored row order) from Parquet's own row index, without any shuffle of
  the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .joins import small_side

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _ordering(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def dense_key(df: DataFrame, key: str, order: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Prepend ``key`` numbering the rows 1..N in ascending ``order``, NULLs first.

    ``order`` must be a total order of the rows (for example all columns of
    distinct tuples), which makes the numbering repeatable across runs.
    """
    ordering = _ordering(order)
    # Without an explicit count, adaptive execution merges neighbouring ranges
    # to the data's size, which keeps the order.
    by_range = df.repartitionByRange(partitions, *ordering) if partitions else df.repartitionByRange(*ordering)
    ranged = (
        by_range
        .sortWithinPartitions(*ordering)
        .withColumn("_key_mid", F.monotonically_increasing_id())
    )
    ranged = checkpoint(ranged)
    part = F.shiftright(F.col("_key_mid"), _LOCAL_BITS)
    # One count per range partition: bounded by the partition count, not the data.
    counts = dict(ranged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return ranged.select(F.lit(None).cast("long").alias(key), *[F.col(c) for c in df.columns])
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (part + 1).cast("int"))
    local = F.col("_key_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    return ranged.select((offset + local + 1).cast("long").alias(key), *[F.col(c) for c in df.columns])


def sparse_key(df: DataFrame, key: str) -> DataFrame:
    """Prepend unique, non-negative 64-bit ``key`` values with gaps, computed in place.

    The values depend on the partitioning, so write the result before it is
    joined anywhere; every reader then sees the same ids.
    """
    return df.select(F.monotonically_increasing_id().alias(key), *df.columns)


def load_position(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in load order.

    Load order lists files by name, then each file's rows in stored order.
    ``df`` must be a Parquet scan, as read, so its file metadata is available.
    """
    meta = df.select(
        "*",
        F.col("_metadata.file_name").alias("_pos_name"),
        F.col("_metadata.file_path").alias("_pos_path"),
        F.col("_metadata.row_index").alias("_pos_row"),
    )
    files = meta.groupBy("_pos_name", "_pos_path").agg(F.count(F.lit(1)).alias("_pos_rows"))
    before = Window.orderBy("_pos_name", "_pos_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = checkpoint(
        files.select("_pos_path", F.coalesce(F.sum("_pos_rows").over(before), F.lit(0)).alias("_pos_offset"))
    )
    joined = meta.join(small_side(offsets), "_pos_path")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_pos_offset") + F.col("_pos_row") + 1).cast("long").alias(name),
    )
