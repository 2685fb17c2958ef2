"""Sinks: sorted columnar tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_sorted(df: DataFrame, path: str, sort_key: Sequence[str], partitions: int | None = None) -> None:
    """Replace the table at ``path`` with ``df`` stored in ascending ``sort_key`` order, NULLs first.

    Rows are range partitioned and sorted within each partition, so reading
    the files in name order, each in stored order, yields sorted rows, and
    Parquet min/max statistics on the key let readers skip files. Without
    ``partitions`` adaptive execution merges neighbouring ranges of a small
    table into fewer files, which keeps the order.
    """
    order = [F.col(c).asc_nulls_first() for c in sort_key]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
