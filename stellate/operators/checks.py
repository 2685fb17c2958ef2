"""Integrity checks that return their violations as rows.

Parquet has no primary, unique or foreign keys, so each constraint is a
query whose empty result means the data passes. ``raise_if_any`` turns a
non-empty result into an error, the strict mode of a database constraint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import small_side


class IntegrityError(RuntimeError):
    """A constraint check found violations."""


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """(key, n): key values held by more than one row, plus the NULL key if any row has it."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | F.col(key).isNull())


def unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(columns..., n): non-NULL value tuples held by more than one row. NULLs may repeat."""
    filled = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in columns)))
    counts = filled.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


def foreign_key_violations(
    fact: DataFrame,
    id_column: str,
    references: Sequence[tuple[str, DataFrame, str]],
) -> DataFrame:
    """(id, key_column, key_value) per fact row and key that points at no dimension row.

    ``references`` lists (fact column, dimension, dimension key). The fact is
    scanned once: each dimension's keys are attached as a match flag by a
    left join, and the missing ones are unpivoted into rows. A NULL key is
    no violation.
    """
    out = fact.select(id_column, *[c for c, _, _ in references])
    for column, dim, dim_key in references:
        keys = small_side(
            dim.select(F.col(dim_key).alias(f"_ref_{column}")).distinct(), bound=dim.select(dim_key)
        )
        # The second condition makes both sides exchange rows for the join, so that a frequent key can be split.
        same = (F.col(column) == F.col(f"_ref_{column}")) & (F.col(column) % 2 == F.col(f"_ref_{column}") % 2)
        out = out.join(keys, same, "left")
    misses = F.array(*[
        F.when(
            F.col(column).isNotNull() & F.col(f"_ref_{column}").isNull(),
            F.struct(F.lit(column).alias("key_column"), F.col(column).cast("long").alias("key_value")),
        )
        for column, _, _ in references
    ])
    flat = out.select(F.col(id_column), F.explode(F.filter(misses, lambda m: m.isNotNull())).alias("_m"))
    return flat.select(id_column, "_m.key_column", "_m.key_value")


def raise_if_any(violations: DataFrame, what: str) -> None:
    """Strict mode: fail when ``violations`` has any row."""
    found = violations.limit(5).collect()
    if found:
        raise IntegrityError(f"{what}: {len(found)}+ violations, e.g. {found[:3]}")
