"""End-to-end batch warehouse jobs on the wide staging table.

* ``star_build_batch``: six dimensions with stable keys and the lookup fact.
* ``star_and_marts_batch``: the star, then the six marts on what it wrote.
* ``monthly_revenue_staging`` and the ``mart_*_staging`` jobs: one mart
  straight from staging. The lookup maps each natural key to one id, so the
  sales are first aggregated by natural key (partial aggregation absorbs
  the hot product) and only the small per-key totals meet the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import foreign_key_violations, raise_if_any
from ..operators.facts import lookup_fact, natural_key_lookup
from ..operators.joins import small_side
from ..operators.marts import MART_SORT_KEYS, build_mart, key_totals
from ..schemas import BATCH_DIMENSIONS, CUSTOMER, DATE, PRODUCT, STORE, SUPPLIER, DimensionSpec
from ..sources.sinks import write_sorted
from ..sources.tables import read_table, write_and_read
from .common import SALE_POSITION, output, persisted, row_counts, staging_with_position, write_dimensions
from .marts import build_all_marts
from .sql_text import dimension_sql, lookup_sql

_ENTITY_OF = {"customer_id": "customer", "seller_id": "seller", "product_id": "product", "store_id": "store",
              "supplier_id": "supplier", "date_id": "date"}


def build_star(spark: SparkSession, job: str, staging: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the batch star from positioned staging rows; return dimensions by entity and the fact.

    The fact's keys are looked up in the dimension rows as written, and a
    strict foreign-key check confirms it before the star is handed on.
    """
    dims = write_dimensions(spark, job, staging, BATCH_DIMENSIONS)
    fact = write_and_read(lookup_fact(staging, dims, F.col(SALE_POSITION)), output(spark, job, "fact_sales"))
    refs = [(spec.key, dim, spec.key) for spec, dim in dims]
    raise_if_any(foreign_key_violations(fact, "sale_id", refs), "fact keys against written dimensions")
    return {_ENTITY_OF[spec.key]: dim for spec, dim in dims}, fact


def _star_tables(dims: dict[str, DataFrame], fact: DataFrame) -> list[tuple[str, DataFrame]]:
    return [(f"dim_{entity}", dim) for entity, dim in dims.items()] + [("fact_sales", fact)]


def star_build_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Staging to six dimensions and the lookup fact; row count per written table."""
    job = "star_build_batch"
    staging = persisted(staging_with_position(spark, folder))
    dims, fact = build_star(spark, job, staging)
    staging.unpersist()
    return row_counts(_star_tables(dims, fact))


def star_and_marts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch warehouse: staging to star to six marts; row count per written table."""
    job = "star_and_marts_batch"
    staging = persisted(staging_with_position(spark, folder))
    dims, fact = build_star(spark, job, staging)
    staging.unpersist()
    marts = build_all_marts(spark, job, fact, dims)
    return row_counts(_star_tables(dims, fact) + list(marts.items()))


def natural_key_totals(staging: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per-id totals of the lookup fact, computed by natural key before meeting the dimension."""
    by_name = key_totals(staging.withColumnRenamed(spec.natural_key, "_sale_nk"), "_sale_nk")
    lookup = small_side(natural_key_lookup(dim, spec), bound=dim.select(spec.dim_natural_key, spec.key))
    resolved = by_name.join(lookup, F.col("_sale_nk").eqNullSafe(F.col("_nk")), "left")
    return resolved.drop("_sale_nk", "_nk")


def _staging_mart(spark: SparkSession, folder: str, job: str, mart: str, spec: DimensionSpec) -> DataFrame:
    staging = read_table(spark, folder, "mock_data")
    [(_, dim)] = write_dimensions(spark, job, staging, [spec])
    totals = natural_key_totals(staging, dim, spec)
    path = output(spark, job, mart)
    write_sorted(build_mart(mart, totals, {_ENTITY_OF[spec.key]: dim}), path, MART_SORT_KEYS[mart])
    return spark.read.parquet(path)


def monthly_revenue_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and average order value per month, through the date dimension and the lookup."""
    return _staging_mart(spark, folder, "monthly_revenue_staging", "mart_time", DATE)


def mart_product_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, rating and reviews per looked-up product, from staging."""
    return _staging_mart(spark, folder, "mart_product_staging", "mart_product", PRODUCT)


def mart_customer_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend and average check per looked-up customer, from staging."""
    return _staging_mart(spark, folder, "mart_customer_staging", "mart_customer", CUSTOMER)


def mart_store_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and average check per looked-up store, from staging."""
    return _staging_mart(spark, folder, "mart_store_staging", "mart_store", STORE)


def mart_supplier_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and average unit price per looked-up supplier, from staging."""
    return _staging_mart(spark, folder, "mart_supplier_staging", "mart_supplier", SUPPLIER)


def mart_quality_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Rating, reviews and number of sales per looked-up product, from staging."""
    return _staging_mart(spark, folder, "mart_quality_staging", "mart_quality", PRODUCT)


def _mean_sql(x: str) -> str:
    return f"CAST(sum({x}) AS DOUBLE) / nullif(count({x}), 0)"


def _looked_up_sql(spec: DimensionSpec, attrs: list[str]) -> str:
    """Staging measures with the id and attributes of the dimension row the natural key resolves to."""
    picked = "".join(f", d.{a} AS dim_{a}" for a in attrs)
    return (
        f"WITH d AS ({dimension_sql(spec)}), l AS ({lookup_sql(spec, 'd')}) "
        f"SELECT m.sale_total_price, m.sale_quantity, m.product_price, l.id{picked} FROM mock_data m "
        f"LEFT JOIN l ON m.{spec.natural_key} IS NOT DISTINCT FROM l.nk LEFT JOIN d ON d.{spec.key} = l.id"
    )


MONTHLY_REVENUE_STAGING_SQL = (
    "SELECT CAST(year(sale_date) AS BIGINT) AS year, CAST(month(sale_date) AS BIGINT) AS month, "
    f"CAST(sum(sale_total_price) AS DOUBLE) AS revenue, {_mean_sql('sale_total_price')} AS avg_order_value "
    "FROM mock_data GROUP BY 1, 2"
)

MART_PRODUCT_STAGING_SQL = (
    "SELECT id AS product_id, dim_product_name AS product_name, dim_product_category AS product_category, "
    "CAST(sum(sale_total_price) AS DOUBLE) AS revenue, CAST(sum(sale_quantity) AS BIGINT) AS total_sales, "
    f"{_mean_sql('dim_product_rating')} AS avg_rating, {_mean_sql('dim_product_reviews')} AS avg_reviews "
    f"FROM ({_looked_up_sql(PRODUCT, ['product_name', 'product_category', 'product_rating', 'product_reviews'])}) e "
    "GROUP BY 1, 2, 3"
)

MART_QUALITY_STAGING_SQL = (
    f"SELECT id AS product_id, dim_product_name AS product_name, {_mean_sql('dim_product_rating')} AS avg_rating, "
    f"CAST(count(*) AS BIGINT) AS sales_volume, {_mean_sql('dim_product_reviews')} AS avg_reviews "
    f"FROM ({_looked_up_sql(PRODUCT, ['product_name', 'product_rating', 'product_reviews'])}) e GROUP BY 1, 2"
)

MART_CUSTOMER_STAGING_SQL = (
    "SELECT id AS customer_id, dim_customer_country AS customer_country, "
    f"CAST(sum(sale_total_price) AS DOUBLE) AS total_spent, {_mean_sql('sale_total_price')} AS avg_check "
    f"FROM ({_looked_up_sql(CUSTOMER, ['customer_country'])}) e GROUP BY 1, 2"
)

MART_STORE_STAGING_SQL = (
    "SELECT id AS store_id, dim_store_city AS store_city, dim_store_country AS store_country, "
    f"CAST(sum(sale_total_price) AS DOUBLE) AS revenue, {_mean_sql('sale_total_price')} AS avg_check "
    f"FROM ({_looked_up_sql(STORE, ['store_city', 'store_country'])}) e GROUP BY 1, 2, 3"
)

MART_SUPPLIER_STAGING_SQL = (
    "SELECT id AS supplier_id, dim_supplier_country AS supplier_country, "
    f"CAST(sum(sale_total_price) AS DOUBLE) AS revenue, {_mean_sql('product_price')} AS avg_price "
    f"FROM ({_looked_up_sql(SUPPLIER, ['supplier_country'])}) e GROUP BY 1, 2"
)


def _star_counts_sql() -> str:
    parts = [
        f"SELECT '{spec.name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({dimension_sql(spec)}) d"
        for spec in BATCH_DIMENSIONS
    ]
    parts.append("SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM mock_data")
    return "\nUNION ALL\n".join(parts)


STAR_BUILD_BATCH_SQL = _star_counts_sql()

_STAGING_MART_SQL = {
    "mart_product": MART_PRODUCT_STAGING_SQL,
    "mart_customer": MART_CUSTOMER_STAGING_SQL,
    "mart_time": MONTHLY_REVENUE_STAGING_SQL,
    "mart_store": MART_STORE_STAGING_SQL,
    "mart_supplier": MART_SUPPLIER_STAGING_SQL,
    "mart_quality": MART_QUALITY_STAGING_SQL,
}

# Row counts of the star built from staging and of the six marts computed on it.
STAR_AND_MARTS_BATCH_SQL = STAR_BUILD_BATCH_SQL + "".join(
    f"\nUNION ALL\nSELECT '{name}', CAST(count(*) AS BIGINT) FROM ({sql}) m" for name, sql in _STAGING_MART_SQL.items()
)
