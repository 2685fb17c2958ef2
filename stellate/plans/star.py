"""Star jobs on the wide staging table: dimensions, facts and their reports.

Each job takes the session and the folder holding the input tables, writes
its tables under the warehouse root and returns the stored result. The SQL
constants state the same results in plain SQL over the input tables, as a
reference the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dimensions import extract_sparse_dimension
from ..operators.facts import exact_lookup_fact, join_fact, join_fanout, lookup_fact
from ..operators.marts import union_all
from ..schemas import (
    BATCH_DIMENSIONS,
    CUSTOMER,
    DATE,
    PRODUCT,
    PRODUCT_CATALOG,
    SELLER,
    SQL_DIMENSIONS,
    STORE,
    SUPPLIER,
    DimensionSpec,
)
from ..sources.tables import read_table, write_and_read
from .common import SALE_POSITION, output, persisted, staging_with_position, write_dimensions
from .sql_text import POSITIONED_SALES_SQL, dimension_sql, lookup_sql


def _dimension_job(spark: SparkSession, folder: str, job: str, spec: DimensionSpec) -> DataFrame:
    staging = read_table(spark, folder, "mock_data")
    [(_, dim)] = write_dimensions(spark, job, staging, [spec], [spec.name])
    return dim


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers (with their pet), keyed 1..N in attribute order."""
    return _dimension_job(spark, folder, "dim_customer", CUSTOMER)


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sellers, keyed 1..N in attribute order."""
    return _dimension_job(spark, folder, "dim_seller", SELLER)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products where a new price or stock count makes a new row."""
    return _dimension_job(spark, folder, "dim_product", PRODUCT)


def dim_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products ignoring price and stock count, prefix-free column names."""
    return _dimension_job(spark, folder, "dim_product_catalog", PRODUCT_CATALOG)


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stores, keyed 1..N in attribute order."""
    return _dimension_job(spark, folder, "dim_store", STORE)


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct suppliers, keyed 1..N in attribute order."""
    return _dimension_job(spark, folder, "dim_supplier", SUPPLIER)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sale dates that occur (NULL as one row) with year, month and day, keyed by date."""
    return _dimension_job(spark, folder, "dim_date", DATE)


def dim_sparse_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with unique gapped 64-bit keys assigned without a shuffle of keyed rows."""
    staging = read_table(spark, folder, "mock_data")
    return write_and_read(extract_sparse_dimension(staging, CUSTOMER), output(spark, "dim_sparse_keys", "dim_customer"))


DIM_CUSTOMER_SQL = dimension_sql(CUSTOMER)
DIM_SELLER_SQL = dimension_sql(SELLER)
DIM_PRODUCT_SQL = dimension_sql(PRODUCT)
DIM_PRODUCT_CATALOG_SQL = dimension_sql(PRODUCT_CATALOG)
DIM_STORE_SQL = dimension_sql(STORE)
DIM_SUPPLIER_SQL = dimension_sql(SUPPLIER)
DIM_DATE_SQL = dimension_sql(DATE)


def _dimension_views(specs: list[DimensionSpec]) -> str:
    return ",\n".join(f"d_{spec.key} AS ({dimension_sql(spec)})" for spec in specs)


def _lookup_views(specs: list[DimensionSpec]) -> str:
    return ",\n".join(f"l_{spec.key} AS ({lookup_sql(spec, 'd_' + spec.key)})" for spec in specs)


def _lookup_fact_sql(specs: list[DimensionSpec]) -> str:
    joins = "\n".join(
        f"LEFT JOIN l_{spec.key} ON s.{spec.natural_key} IS NOT DISTINCT FROM l_{spec.key}.nk" for spec in specs
    )
    keys = ", ".join(f"l_{spec.key}.id AS {spec.key}" for spec in specs)
    return (
        f"WITH s AS ({POSITIONED_SALES_SQL}),\n{_dimension_views(specs)},\n{_lookup_views(specs)}\n"
        f"SELECT CAST(s.sale_pos AS BIGINT) AS sale_id, {keys}, s.sale_quantity, s.product_price, "
        f"s.sale_total_price FROM s\n{joins}"
    )


# The lookup fact: one row per sale, each key the highest id of its natural key.
LOOKUP_FACT_SQL = _lookup_fact_sql(BATCH_DIMENSIONS)


def _exact_fact_sql(specs: list[DimensionSpec]) -> str:
    joins = "\n".join(
        f"LEFT JOIN d_{spec.key} ON "
        + " AND ".join(f"s.{src} IS NOT DISTINCT FROM d_{spec.key}.{out}" for out, src in spec.attributes)
        for spec in specs
    )
    keys = ", ".join(f"d_{spec.key}.{spec.key}" for spec in specs)
    return (
        f"WITH s AS ({POSITIONED_SALES_SQL}),\n{_dimension_views(specs)}\n"
        f"SELECT CAST(s.sale_pos AS BIGINT) AS sale_id, {keys}, s.sale_quantity, s.product_price, "
        f"s.sale_total_price FROM s\n{joins}"
    )


# The exact fact: each sale matched to the dimension rows equal to its whole tuples.
EXACT_LOOKUP_FACT_SQL = _exact_fact_sql(BATCH_DIMENSIONS)


def _inner_join_rows_sql(specs: list[DimensionSpec]) -> str:
    joins = "\n".join(
        f"JOIN d_{spec.key} ON s.{spec.natural_key} = d_{spec.key}.{spec.dim_natural_key}" for spec in specs
    )
    return f"SELECT s.sale_pos FROM s\n{joins}"


# Staging rows the inner-join fact drops or multiplies, counted by building the join.
JOIN_FANOUT_REPORT_SQL = (
    f"WITH s AS ({POSITIONED_SALES_SQL}),\n{_dimension_views(SQL_DIMENSIONS)},\n"
    f"j AS ({_inner_join_rows_sql(SQL_DIMENSIONS)}),\n"
    "c AS (SELECT sale_pos, count(*) AS n FROM j GROUP BY sale_pos)\n"
    "SELECT CAST(s.sale_pos AS BIGINT) AS sale_pos, CAST(coalesce(c.n, 0) AS BIGINT) AS fact_rows, "
    "s.sale_total_price FROM s LEFT JOIN c ON s.sale_pos = c.sale_pos WHERE coalesce(c.n, 0) <> 1"
)

# Rows and revenue of the inner-join and the lookup fact against the staging totals.
FACT_PROFILE_COMPARE_SQL = (
    f"WITH s AS ({POSITIONED_SALES_SQL}),\n{_dimension_views(SQL_DIMENSIONS)},\n"
    "j AS (SELECT s.sale_total_price FROM s\n"
    + "\n".join(
        f"JOIN d_{spec.key} ON s.{spec.natural_key} = d_{spec.key}.{spec.dim_natural_key}" for spec in SQL_DIMENSIONS
    )
    + "),\nst AS (SELECT count(*) AS n, CAST(sum(sale_total_price) AS DOUBLE) AS r FROM mock_data)\n"
    "SELECT 'join' AS variant, CAST((SELECT count(*) FROM j) AS BIGINT) AS fact_rows, "
    "(SELECT CAST(sum(sale_total_price) AS DOUBLE) FROM j) AS revenue, CAST(st.n AS BIGINT) AS staging_rows, "
    "st.r AS staging_revenue FROM st\n"
    "UNION ALL SELECT 'lookup', CAST(st.n AS BIGINT), st.r, CAST(st.n AS BIGINT), st.r FROM st"
)

_COLLISION_ENTITIES: list[tuple[str, DimensionSpec]] = [
    ("customer", CUSTOMER), ("seller", SELLER), ("product", PRODUCT), ("store", STORE), ("supplier", SUPPLIER),
]

# Natural keys held by several dimension rows, with the sales holding each.
NAME_COLLISION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, CAST(k AS VARCHAR) AS natural_key, CAST(members AS BIGINT) AS members, "
    f"CAST((SELECT count(*) FROM mock_data m WHERE m.{spec.natural_key} IS NOT DISTINCT FROM g.k) AS BIGINT) AS sales "
    f"FROM (SELECT {spec.natural_key} AS k, count(*) AS members FROM (SELECT DISTINCT "
    f"{', '.join(spec.staging_columns)} FROM mock_data) d GROUP BY {spec.natural_key} HAVING count(*) > 1) g"
    for entity, spec in _COLLISION_ENTITIES
)


def fact_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per sale; each key is the highest id sharing the sale's natural key."""
    job = "fact_lookup"
    staging = persisted(staging_with_position(spark, folder))
    dims = write_dimensions(spark, job, staging, BATCH_DIMENSIONS)
    fact = lookup_fact(staging, dims, F.col(SALE_POSITION))
    stored = write_and_read(fact, output(spark, job, "fact_sales"))
    staging.unpersist()
    return stored


def fact_lookup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per sale, matched on whole attribute tuples, so every key resolves."""
    job = "fact_lookup_exact"
    staging = persisted(staging_with_position(spark, folder))
    dims = write_dimensions(spark, job, staging, BATCH_DIMENSIONS)
    fact = exact_lookup_fact(staging, dims, F.col(SALE_POSITION))
    stored = write_and_read(fact, output(spark, job, "fact_sales"))
    staging.unpersist()
    return stored


def fact_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-join fact on natural keys: shared names multiply sales, NULL keys drop them."""
    job = "fact_join"
    staging = persisted(read_table(spark, folder, "mock_data"))
    dims = write_dimensions(spark, job, staging, SQL_DIMENSIONS)
    stored = write_and_read(join_fact(staging, dims), output(spark, job, "fact_sales"))
    staging.unpersist()
    return stored


def join_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Staging sales the inner-join fact drops (0 rows) or multiplies (2+ rows)."""
    job = "join_fanout_report"
    staging = persisted(staging_with_position(spark, folder))
    dims = write_dimensions(spark, job, staging, SQL_DIMENSIONS)
    counted = join_fanout(staging, dims)
    report = counted.where(F.col("fact_rows") != 1).select(
        F.col(SALE_POSITION).alias("sale_pos"), "fact_rows", "sale_total_price"
    )
    stored = write_and_read(report, output(spark, job, "join_fanout"))
    staging.unpersist()
    return stored


def fact_profile_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue of the inner-join and lookup facts next to the staging totals.

    The two profiles share five dimensions; only the product differs (the
    catalog for the join, the priced product for the lookup). The join
    fact's rows and revenue come from per-sale fan-out counts.
    """
    job = "fact_profile_compare"
    staging = persisted(staging_with_position(spark, folder))
    batch_dims = write_dimensions(spark, job, staging, BATCH_DIMENSIONS)
    [(_, catalog)] = write_dimensions(spark, job, staging, [PRODUCT_CATALOG], ["dim_product_catalog"])
    join_dims = [(PRODUCT_CATALOG, catalog) if spec is PRODUCT else (spec, dim) for spec, dim in batch_dims]
    lookup = write_and_read(lookup_fact(staging, batch_dims, F.col(SALE_POSITION)), output(spark, job, "fact_lookup"))
    counted = join_fanout(staging, join_dims)
    joined = counted.agg(
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.sum(F.col("sale_total_price") * F.col("fact_rows")).cast("double").alias("revenue"),
    ).select(F.lit("join").alias("variant"), "fact_rows", "revenue")
    looked = lookup.agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"), F.sum("sale_total_price").cast("double").alias("revenue")
    ).select(F.lit("lookup").alias("variant"), "fact_rows", "revenue")
    staged = staging.agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"), F.sum("sale_total_price").cast("double").alias("revenue")
    ).select(F.lit("staging").alias("variant"), "fact_rows", "revenue")
    summary = Window.partitionBy()
    result = joined.unionByName(looked).unionByName(staged).select(
        "variant",
        "fact_rows",
        "revenue",
        F.max(F.when(F.col("variant") == "staging", F.col("fact_rows"))).over(summary).alias("staging_rows"),
        F.max(F.when(F.col("variant") == "staging", F.col("revenue"))).over(summary).alias("staging_revenue"),
    ).where(F.col("variant") != "staging")
    stored = write_and_read(result, output(spark, job, "fact_profiles"))
    staging.unpersist()
    return stored


def name_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys shared by several dimension rows, with how many sales hold each."""
    job = "name_collision_report"
    staging = persisted(read_table(spark, folder, "mock_data"))
    dims = write_dimensions(spark, job, staging, [spec for _, spec in _COLLISION_ENTITIES])
    frames = []
    for (entity, spec), (_, dim) in zip(_COLLISION_ENTITIES, dims):
        members = dim.groupBy(F.col(spec.dim_natural_key).alias("natural_key")).agg(
            F.count(F.lit(1)).alias("members")
        ).where(F.col("members") > 1)
        sales = staging.groupBy(F.col(spec.natural_key).alias("_sk")).agg(F.count(F.lit(1)).alias("sales"))
        frames.append(
            members.join(sales, F.col("natural_key").eqNullSafe(F.col("_sk")), "left").select(
                F.lit(entity).alias("entity"),
                F.col("natural_key").cast("string"),
                F.col("members").cast("long"),
                F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales"),
            )
        )
    stored = write_and_read(union_all(frames), output(spark, job, "name_collisions"))
    staging.unpersist()
    return stored
