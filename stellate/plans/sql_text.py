"""Builders of reference SQL text (DuckDB dialect) shared by several jobs.

The jobs test themselves against plain SQL over the same input tables,
registered as views under their table names. These helpers spell out the
recurring pieces: a keyed dimension, the load-order position of a sale, and
the lookup of a natural key's highest id.
"""

from __future__ import annotations

from ..schemas import DimensionSpec


def keyed_dimension_sql(spec: DimensionSpec, source: str = "mock_data") -> str:
    """Distinct attribute tuples of ``spec`` keyed 1..N in attribute order, NULLs first."""
    cols = ", ".join(f"{src} AS {out}" for out, src in spec.attributes)
    order = ", ".join(f"{out} NULLS FIRST" for out in spec.output_columns)
    outs = ", ".join(spec.output_columns)
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {spec.key}, {outs} "
        f"FROM (SELECT DISTINCT {cols} FROM {source}) AS t"
    )


def date_dimension_sql(source: str = "mock_data") -> str:
    return (
        "SELECT CAST(row_number() OVER (ORDER BY date NULLS FIRST) AS BIGINT) AS date_id, date, "
        "CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, "
        "CAST(day(date) AS INTEGER) AS day "
        f"FROM (SELECT DISTINCT sale_date AS date FROM {source}) AS t"
    )


def dimension_sql(spec: DimensionSpec, source: str = "mock_data") -> str:
    return date_dimension_sql(source) if spec.key == "date_id" else keyed_dimension_sql(spec, source)


# Sales with their 1-based position in load order.
POSITIONED_SALES_SQL = "SELECT row_number() OVER () AS sale_pos, * FROM mock_data"


def lookup_sql(spec: DimensionSpec, dim_view: str) -> str:
    """Highest id per natural key value of a dimension view."""
    return f"SELECT {spec.dim_natural_key} AS nk, max({spec.key}) AS id FROM {dim_view} GROUP BY {spec.dim_natural_key}"
