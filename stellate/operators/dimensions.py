"""Dimension extraction: distinct attribute tuples of the wide table, keyed 1..N.

Deduplication is on the whole attribute tuple with NULL equal to NULL and
text compared exactly, so one natural key (an email, a name) can hold
several rows. Keys follow the ascending order of the attributes, NULLs
first, which makes them repeatable from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import with_date_parts
from ..schemas import DATE, STAGING_TYPES, DimensionSpec
from .keys import dense_key, sparse_key


def distinct_tuples(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The distinct attribute tuples of ``spec`` in ``staging``, under the output names."""
    return staging.select(*[F.col(src).alias(out) for out, src in spec.attributes]).distinct()


def extract_dimension(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Key column first, then the attributes, keyed 1..N in attribute order."""
    if spec.key == DATE.key:
        return extract_date_dimension(staging)
    tuples = distinct_tuples(staging, spec)
    return dense_key(tuples, spec.key, spec.output_columns)


def extract_sparse_dimension(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """As ``extract_dimension`` but with unique gapped keys assigned in place."""
    return sparse_key(distinct_tuples(staging, spec), spec.key)


def extract_date_dimension(staging: DataFrame, date_column: str = "sale_date") -> DataFrame:
    """Sale dates that occur, NULL as its own row, with year, month and day; keyed by date."""
    dates = staging.select(F.col(date_column).alias("date")).distinct()
    return with_date_parts(dense_key(dates, DATE.key, ["date"]), "date")


def extract_dimensions(staging: DataFrame, specs: list[DimensionSpec]) -> list[DataFrame]:
    """Several dimensions of one staging table, deduplicated and keyed in one pass.

    Each dimension's tuples are tagged and laid out side by side (the other
    dimensions' columns NULL), so one ``distinct`` and one ``dense_key``
    ordered by (tag, every attribute) number them all: within a tag the
    foreign columns are constant and the order is that of the dimension's
    own attributes. A dimension's key is its rank minus the rows of earlier
    tags. Returns the keyed dimensions in ``specs`` order.
    """
    slots = [[f"_a{i}_{j}" for j in range(len(spec.attributes))] for i, spec in enumerate(specs)]
    all_slots = [(slot, STAGING_TYPES[src]) for spec, names in zip(specs, slots) for slot, (_, src) in zip(names, spec.attributes)]
    parts = []
    for i, (spec, names) in enumerate(zip(specs, slots)):
        own = {slot: F.col(src) for slot, (_, src) in zip(names, spec.attributes)}
        parts.append(staging.select(
            F.lit(i).alias("_dim"),
            *[(own[slot] if slot in own else F.lit(None)).cast(dtype).alias(slot) for slot, dtype in all_slots],
        ))
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    numbered = dense_key(tagged.distinct(), "_gid", ["_dim", *[slot for slot, _ in all_slots]])
    firsts = dict(numbered.groupBy("_dim").agg(F.min("_gid")).collect())
    dims = []
    for i, (spec, names) in enumerate(zip(specs, slots)):
        base = firsts.get(i, 1) - 1
        dim = numbered.where(F.col("_dim") == i).select(
            (F.col("_gid") - F.lit(base)).cast("long").alias(spec.key),
            *[F.col(slot).alias(out) for slot, (out, _) in zip(names, spec.attributes)],
        )
        dims.append(with_date_parts(dim, "date") if spec.key == DATE.key else dim)
    return dims
