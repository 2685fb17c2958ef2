"""Fact builders: three ways of turning sales into surrogate keys, plus enrichment.

* ``lookup_fact``: each natural key resolves to the highest id among the
  dimension rows holding it (NULL matches NULL); one fact row per sale.
* ``exact_lookup_fact``: each sale matches its dimension rows on the whole
  attribute tuple, so every key resolves and credits the sale's own member.
* ``join_fact``: six inner joins on natural keys; shared names multiply a
  sale and a NULL key drops it.
* ``enrich_fact``: attach dimension attributes to fact rows by surrogate key.

Every dimension side is resolved to one row per join key before it meets
the sales, and is broadcast only after its size is measured; larger sides
take a shuffle join whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import FACT_COLUMNS, FACT_KEYS, FACT_MEASURES, DimensionSpec
from .joins import small_side


def natural_key_lookup(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per natural key value (NULL included): the highest id holding it."""
    return dim.groupBy(F.col(spec.dim_natural_key).alias("_nk")).agg(F.max(spec.key).alias(spec.key))


def lookup_fact(
    sales: DataFrame,
    dims: Sequence[tuple[DimensionSpec, DataFrame]],
    sale_id: Column,
) -> DataFrame:
    """One fact row per sale, each key the highest id sharing the sale's natural key.

    ``dims`` pairs each dimension spec with its stored rows, in fact-key order.
    A natural key missing from the dimension gives a NULL key.
    """
    out = sales.select(
        sale_id.alias("sale_id"),
        *[F.col(spec.natural_key).alias(f"_nk_{spec.key}") for spec, _ in dims],
        *FACT_MEASURES,
    )
    for spec, dim in dims:
        lookup = small_side(
            natural_key_lookup(dim, spec).withColumnRenamed("_nk", f"_nk_{spec.key}_d"),
            bound=dim.select(spec.dim_natural_key, spec.key),
        )
        out = out.join(lookup, F.col(f"_nk_{spec.key}").eqNullSafe(F.col(f"_nk_{spec.key}_d")), "left")
    return out.select(*FACT_COLUMNS)


def exact_lookup_fact(
    sales: DataFrame,
    dims: Sequence[tuple[DimensionSpec, DataFrame]],
    sale_id: Column,
) -> DataFrame:
    """One fact row per sale, each key the dimension row equal to the sale's whole tuple."""
    out = sales.select(sale_id.alias("sale_id"), *sales.columns)
    for spec, dim in dims:
        side = dim.select(
            F.col(spec.key),
            *[F.col(o).alias(f"_d_{spec.key}_{i}") for i, (o, _) in enumerate(spec.attributes)],
        )
        cond = reduce(
            lambda a, b: a & b,
            [F.col(src).eqNullSafe(F.col(f"_d_{spec.key}_{i}")) for i, (_, src) in enumerate(spec.attributes)],
        )
        out = out.join(small_side(side), cond, "left")
    return out.select(*FACT_COLUMNS)


def join_fact(
    sales: DataFrame,
    dims: Sequence[tuple[DimensionSpec, DataFrame]],
    sale_id: Column | None = None,
) -> DataFrame:
    """Inner-join fact: one row per combination of matching dimension rows.

    Dimensions whose natural key is unique are joined first and the
    multiplying ones last, so the fan-out happens as late as possible.
    ``sale_id`` defaults to a unique gapped id; write the result before use.
    """
    out = sales.select(
        *[F.col(spec.natural_key).alias(f"_nk_{spec.key}") for spec, _ in dims],
        *FACT_MEASURES,
    )
    for spec, dim in sorted(dims, key=lambda d: _rows_per_key(*d)):
        side = small_side(dim.select(F.col(spec.key), F.col(spec.dim_natural_key).alias(f"_nk_{spec.key}_d")))
        out = out.join(side, F.col(f"_nk_{spec.key}") == F.col(f"_nk_{spec.key}_d"), "inner")
    sid = sale_id if sale_id is not None else F.monotonically_increasing_id()
    return out.select(sid.alias("sale_id"), *FACT_KEYS, *FACT_MEASURES)


def _rows_per_key(spec: DimensionSpec, dim: DataFrame) -> float:
    """Average dimension rows per non-NULL natural key: how much a join on it multiplies."""
    rows, keys = dim.where(F.col(spec.dim_natural_key).isNotNull()).agg(
        F.count(F.lit(1)), F.count_distinct(spec.dim_natural_key)
    ).first()
    return rows / keys if keys else 0.0


def natural_key_matches(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per natural key value (NULL excluded), the number of dimension rows holding it."""
    return (
        dim.where(F.col(spec.dim_natural_key).isNotNull())
        .groupBy(F.col(spec.dim_natural_key).alias("_nk"))
        .agg(F.count(F.lit(1)).alias("_matches"))
    )


def join_fanout(sales: DataFrame, dims: Sequence[tuple[DimensionSpec, DataFrame]]) -> DataFrame:
    """Add ``fact_rows``: how many inner-join fact rows each sale yields.

    A sale's join rows are the product of its match counts in the six
    dimensions (0 for a NULL or unmatched key), so the fan-out is counted
    without building it.
    """
    out = sales
    factors = []
    for spec, dim in dims:
        name = f"_m_{spec.key}"
        side = small_side(
            natural_key_matches(dim, spec).withColumnRenamed("_matches", name),
            bound=dim.select(spec.dim_natural_key, spec.key),
        )
        # The second condition makes both sides exchange rows for the join, so that a frequent name can be split.
        same = (F.col(spec.natural_key) == F.col("_nk")) & (F.length(spec.natural_key) == F.length("_nk"))
        out = out.join(side, same, "left").drop("_nk")
        factors.append(F.coalesce(F.col(name), F.lit(0)).cast("long"))
    fact_rows = reduce(lambda a, b: a * b, factors)
    return out.withColumn("fact_rows", fact_rows).drop(*[f"_m_{spec.key}" for spec, _ in dims])


# Attributes the marts read, per dimension: (stored table, key, attributes).
ENRICH_ATTRIBUTES: list[tuple[str, str, list[str]]] = [
    ("customer", "customer_id", ["customer_country"]),
    ("product", "product_id", ["product_name", "product_category", "product_rating", "product_reviews"]),
    ("store", "store_id", ["store_city", "store_country"]),
    ("supplier", "supplier_id", ["supplier_country"]),
    ("date", "date_id", ["year", "month"]),
]


def enrich_fact(fact: DataFrame, dims: dict[str, DataFrame], keep: Sequence[str] = ("sale_id",)) -> DataFrame:
    """Attach the mart attributes to every fact row by surrogate key.

    A NULL or unknown key gives NULL attributes. Dimension keys are unique,
    so no fact row is dropped or repeated.
    """
    out = fact
    attrs: list[str] = []
    for entity, key, columns in ENRICH_ATTRIBUTES:
        side = small_side(dims[entity].select(F.col(key).alias(f"_k_{key}"), *columns))
        out = out.join(side, F.col(key) == F.col(f"_k_{key}"), "left").drop(f"_k_{key}")
        attrs.extend(columns)
    return out.select(*keep, *attrs)
