"""Adding sales to a star that exists: known members keep their ids, new ones follow on.

Both steps read the stored dimension once and move none of it while the new sales are
few enough to be sent around; otherwise they fall back to shuffle joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import with_date_parts
from ..schemas import DATE, DimensionSpec
from ..session import checkpoint
from .dimensions import distinct_tuples
from .joins import small_side
from .keys import dense_key


def _same_tuple(left: DataFrame, right: DataFrame, columns: list[str]):
    """Whole tuples compared exactly, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"_new_{c}"]) for c in columns])


def new_members(stored: DataFrame, sales: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Dimension rows for the tuples of ``sales`` that ``stored`` lacks, numbered on from its highest id.

    They are numbered in attribute order, like the dimension itself.
    """
    columns = spec.output_columns
    found = checkpoint(distinct_tuples(sales, spec))
    renamed = found.select(*[F.col(c).alias(f"_new_{c}") for c in columns])
    known = checkpoint(stored.select(*columns).join(small_side(renamed), _same_tuple(stored, renamed, columns), "left_semi"))
    seen = known.select(*[F.col(c).alias(f"_new_{c}") for c in columns])
    fresh = found.join(small_side(seen), _same_tuple(found, seen, columns), "left_anti")
    highest = stored.agg(F.max(spec.key)).first()[0] or 0
    numbered = dense_key(fresh, spec.key, columns)
    numbered = numbered.withColumn(spec.key, F.col(spec.key) + F.lit(highest).cast("long"))
    return with_date_parts(numbered, "date") if spec.key == DATE.key else numbered


def members_of(dim: DataFrame, sales: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension rows that share a natural key with ``sales``: all that their lookup needs."""
    keys = checkpoint(sales.select(F.col(spec.natural_key).alias("_wanted")).distinct())
    return dim.join(small_side(keys), F.col(spec.dim_natural_key).eqNullSafe(F.col("_wanted")), "left_semi")


def _latest(sales: DataFrame, spec: DimensionSpec, details: dict[str, str], date: str, position: str) -> DataFrame:
    """The distinct tuples of ``sales``, each with the ``details`` of its latest sale; a NULL date is the earliest."""
    last = F.max_by(F.struct(*[F.col(src).alias(out) for out, src in details.items()]), F.struct(date, position))
    merged = sales.groupBy(*[F.col(src).alias(out) for out, src in spec.attributes]).agg(last.alias("_last"))
    return merged.select(*spec.output_columns, *[F.col(f"_last.{out}").alias(out) for out in details])


def merged_members(stored: DataFrame | None, sales: DataFrame, spec: DimensionSpec, details: dict[str, str], date: str, position: str) -> DataFrame:
    """``stored`` brought up to date with ``sales``: known members take over newer details, the others are added.

    ``details`` maps output columns to those of the sales; ``date`` is the one of them that tells which
    sale is later. Among sales of one date the highest ``position`` counts, and new sales come after
    stored ones. Added members are numbered on from the highest id, in attribute order. The same sales
    merged once more change nothing.
    """
    columns = spec.output_columns
    latest = checkpoint(_latest(sales, spec, details, details[date], position))
    if stored is None:
        return dense_key(latest, spec.key, columns)
    news = latest.select(*[F.col(c).alias(f"_new_{c}") for c in latest.columns], F.lit(True).alias("_found"))
    old, new = F.col(date), F.col(f"_new_{date}")
    newer = F.col("_found").isNotNull() & (old.isNull() | F.coalesce(new >= old, F.lit(False)))
    known = checkpoint(stored.join(small_side(news), _same_tuple(stored, news, columns), "left"))
    updated = known.select(spec.key, *columns, *[F.when(newer, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in details])
    seen = known.where("_found").select(*[F.col(f"_new_{c}") for c in columns])
    fresh = dense_key(latest.join(small_side(seen), _same_tuple(latest, seen, columns), "left_anti"), spec.key, columns)
    highest = stored.agg(F.max(spec.key)).first()[0] or 0
    return updated.unionByName(fresh.withColumn(spec.key, F.col(spec.key) + F.lit(highest).cast("long")))
