"""Mart jobs on the stored star (the wh_ tables the batch warehouse keeps).

A mart build reads the fact once: ``key_totals_all`` aggregates it by every
mart key in a single scan, the small per-key result is checkpointed, and
each mart attaches its dimension attributes to that result and is written
in the order of its sort key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.facts import enrich_fact
from ..operators.keys import load_position
from ..operators.marts import (
    MART_FACT_KEYS,
    MART_NAMES,
    MART_SORT_KEYS,
    MART_TOTAL_COLUMNS,
    PRODUCT_MART_SINK_SCHEMA,
    build_mart,
    conform_schema,
    key_totals,
    key_totals_all,
    mart_from_fact,
    totals_for,
    union_all,
)
from ..session import checkpoint
from ..sources.sinks import write_sorted
from ..sources.tables import read_table, write_and_read
from .common import output

STAR_DIMENSION_TABLES = {
    "customer": "wh_customer",
    "seller": "wh_seller",
    "product": "wh_product",
    "store": "wh_store",
    "supplier": "wh_supplier",
    "date": "wh_date",
}


def stored_star(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The stored fact and its dimensions by entity name."""
    fact = read_table(spark, folder, "wh_fact_sale")
    dims = {entity: read_table(spark, folder, table) for entity, table in STAR_DIMENSION_TABLES.items()}
    return fact, dims


def _write_mart(spark: SparkSession, job: str, name: str, mart: DataFrame) -> DataFrame:
    path = output(spark, job, name)
    write_sorted(mart, path, MART_SORT_KEYS[name])
    return spark.read.parquet(path)


def _mart_job(spark: SparkSession, folder: str, name: str) -> DataFrame:
    fact, dims = stored_star(spark, folder)
    return _write_mart(spark, name, name, mart_from_fact(name, fact, dims))


def mart_product(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units sold, rating and reviews per product."""
    return _mart_job(spark, folder, "mart_product")


def mart_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend and average check per customer."""
    return _mart_job(spark, folder, "mart_customer")


def mart_time(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and average order value per calendar month."""
    return _mart_job(spark, folder, "mart_time")


def mart_store(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and average check per store."""
    return _mart_job(spark, folder, "mart_store")


def mart_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and average unit price (unweighted by quantity) per supplier."""
    return _mart_job(spark, folder, "mart_supplier")


def mart_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rating, reviews and number of sales per product."""
    return _mart_job(spark, folder, "mart_quality")


def fact_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fact row with the dimension attributes the marts read."""
    fact, dims = stored_star(spark, folder)
    return write_and_read(enrich_fact(fact, dims), output(spark, "fact_enrich", "fact_enriched"))


def computed_marts(fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six marts by name, from one scan of ``fact``."""
    totals = checkpoint(key_totals_all(fact, sorted(set(MART_FACT_KEYS.values()))))
    return {name: build_mart(name, totals_for(totals, MART_FACT_KEYS[name]), dims) for name in MART_NAMES}


def build_all_marts(spark: SparkSession, job: str, fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the six marts from one scan of ``fact``; return them as stored."""
    return {name: _write_mart(spark, job, name, mart) for name, mart in computed_marts(fact, dims).items()}


def mart_summary(marts: dict[str, DataFrame]) -> DataFrame:
    """(mart_name, row_count, total) per mart, the total read from its revenue or volume column."""
    return union_all([
        mart.agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.sum(F.col(MART_TOTAL_COLUMNS[name]).cast("double")).alias("total"),
        ).select(F.lit(name).alias("mart_name"), "row_count", "total")
        for name, mart in marts.items()
    ])


def mart_build_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the six marts from the stored star, each sorted by its key."""
    fact, dims = stored_star(spark, folder)
    marts = build_all_marts(spark, "mart_build_batch", fact, dims)
    return mart_summary(marts)


def mart_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Each mart's total against the fact's: revenue, or the row count for mart_quality."""
    fact, dims = stored_star(spark, folder)
    marts = build_all_marts(spark, "mart_reconcile", fact, dims)
    totals = mart_summary(marts).select(F.col("mart_name").alias("mart"), F.col("total"))
    fact_rows = fact.agg(
        F.sum("sale_total_price").cast("double").alias("_revenue"), F.count(F.lit(1)).cast("double").alias("_rows")
    ).select(F.explode(F.array(
        F.struct(F.lit("_fact_revenue").alias("mart"), F.col("_revenue").alias("total")),
        F.struct(F.lit("_fact_rows").alias("mart"), F.col("_rows").alias("total")),
    )).alias("r")).select("r.mart", "r.total")
    everything = Window.partitionBy()
    fact_revenue = F.max(F.when(F.col("mart") == "_fact_revenue", F.col("total"))).over(everything)
    fact_count = F.max(F.when(F.col("mart") == "_fact_rows", F.col("total"))).over(everything)
    fact_total = F.when(F.col("mart") == "mart_quality", fact_count).otherwise(fact_revenue)
    rows = totals.unionByName(fact_rows).select("mart", F.col("total").alias("mart_total"), fact_total.alias("fact_total"))
    scale = F.greatest(F.abs(F.col("mart_total")), F.abs(F.col("fact_total")), F.lit(1e-300))
    balanced = F.coalesce(
        F.abs(F.col("mart_total") - F.col("fact_total")) <= F.lit(1e-9) * scale,
        F.col("mart_total").isNull() & F.col("fact_total").isNull(),
    )
    return rows.where(~F.col("mart").startswith("_fact")).select("mart", "mart_total", "fact_total", balanced.alias("balanced"))


def conform_mart_types(spark: SparkSession, folder: str) -> DataFrame:
    """The product mart cast to the sink's declared 32-bit float columns, from exact sums."""
    fact, dims = stored_star(spark, folder)
    totals = key_totals(fact, "product_id")
    product = dims["product"].select("product_id", "product_name", "product_category", "product_rating", "product_reviews")
    exact = totals.join(product, "product_id", "left").select(
        "product_id", "product_name", "product_category",
        F.col("revenue_sum").alias("revenue"),
        F.col("units").alias("total_sales"),
        F.col("product_rating").alias("avg_rating"),
        F.col("product_reviews").alias("avg_reviews"),
    )
    return write_and_read(conform_schema(exact, PRODUCT_MART_SINK_SCHEMA), output(spark, "conform_mart_types", "mart_product"))


def mart_write_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Write the month mart sorted and read it back in stored order, numbering the rows."""
    fact, dims = stored_star(spark, folder)
    path = output(spark, "mart_write_sorted", "mart_time")
    write_sorted(mart_from_fact("mart_time", fact, dims), path, MART_SORT_KEYS["mart_time"])
    stored = load_position(spark.read.parquet(path), "pos")
    return stored.select("pos", "year", "month", "revenue", "avg_order_value")


# Reference SQL: enrich every fact row, then group, as the marts are defined.
_ENRICHED = (
    "SELECT f.*, c.customer_country, p.product_name, p.product_category, p.product_rating, p.product_reviews, "
    "s.store_city, s.store_country, u.supplier_country, d.year, d.month FROM wh_fact_sale f "
    "LEFT JOIN wh_customer c ON f.customer_id = c.customer_id "
    "LEFT JOIN wh_product p ON f.product_id = p.product_id "
    "LEFT JOIN wh_store s ON f.store_id = s.store_id "
    "LEFT JOIN wh_supplier u ON f.supplier_id = u.supplier_id "
    "LEFT JOIN wh_date d ON f.date_id = d.date_id"
)


def _mean_sql(x: str) -> str:
    return f"CAST(sum({x}) AS DOUBLE) / nullif(count({x}), 0)"


FACT_ENRICH_SQL = (
    "SELECT sale_id, customer_country, product_name, product_category, product_rating, product_reviews, "
    f"store_city, store_country, supplier_country, year, month FROM ({_ENRICHED}) e"
)

MART_PRODUCT_SQL = (
    "SELECT product_id, product_name, product_category, CAST(sum(sale_total_price) AS DOUBLE) AS revenue, "
    f"CAST(sum(sale_quantity) AS BIGINT) AS total_sales, {_mean_sql('product_rating')} AS avg_rating, "
    f"{_mean_sql('product_reviews')} AS avg_reviews FROM ({_ENRICHED}) e "
    "GROUP BY product_id, product_name, product_category"
)

MART_CUSTOMER_SQL = (
    "SELECT customer_id, customer_country, CAST(sum(sale_total_price) AS DOUBLE) AS total_spent, "
    f"{_mean_sql('sale_total_price')} AS avg_check FROM ({_ENRICHED}) e GROUP BY customer_id, customer_country"
)

MART_TIME_SQL = (
    "SELECT CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, "
    f"CAST(sum(sale_total_price) AS DOUBLE) AS revenue, {_mean_sql('sale_total_price')} AS avg_order_value "
    f"FROM ({_ENRICHED}) e GROUP BY year, month"
)

MART_STORE_SQL = (
    "SELECT store_id, store_city, store_country, CAST(sum(sale_total_price) AS DOUBLE) AS revenue, "
    f"{_mean_sql('sale_total_price')} AS avg_check FROM ({_ENRICHED}) e GROUP BY store_id, store_city, store_country"
)

MART_SUPPLIER_SQL = (
    "SELECT supplier_id, supplier_country, CAST(sum(sale_total_price) AS DOUBLE) AS revenue, "
    f"{_mean_sql('product_price')} AS avg_price FROM ({_ENRICHED}) e GROUP BY supplier_id, supplier_country"
)

MART_QUALITY_SQL = (
    f"SELECT product_id, product_name, {_mean_sql('product_rating')} AS avg_rating, "
    f"CAST(count(*) AS BIGINT) AS sales_volume, {_mean_sql('product_reviews')} AS avg_reviews "
    f"FROM ({_ENRICHED}) e GROUP BY product_id, product_name"
)

CONFORM_MART_TYPES_SQL = (
    "SELECT product_id, product_name, product_category, CAST(sum(sale_total_price) AS FLOAT) AS revenue, "
    "CAST(sum(sale_quantity) AS BIGINT) AS total_sales, CAST(min(product_rating) AS FLOAT) AS avg_rating, "
    f"CAST(min(product_reviews) AS FLOAT) AS avg_reviews FROM ({_ENRICHED}) e "
    "GROUP BY product_id, product_name, product_category"
)

MART_WRITE_SORTED_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS BIGINT) AS pos, * "
    f"FROM ({MART_TIME_SQL}) m"
)

_MART_SQL = {
    "mart_product": MART_PRODUCT_SQL,
    "mart_customer": MART_CUSTOMER_SQL,
    "mart_time": MART_TIME_SQL,
    "mart_store": MART_STORE_SQL,
    "mart_supplier": MART_SUPPLIER_SQL,
    "mart_quality": MART_QUALITY_SQL,
}

MART_BUILD_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(sum({MART_TOTAL_COLUMNS[name]}) AS DOUBLE) AS total FROM ({sql}) m"
    for name, sql in _MART_SQL.items()
)

MART_RECONCILE_SQL = (
    f"WITH m AS ({MART_BUILD_BATCH_SQL}),\n"
    "f AS (SELECT CAST(sum(sale_total_price) AS DOUBLE) AS revenue, CAST(count(*) AS DOUBLE) AS n FROM wh_fact_sale)\n"
    "SELECT mart_name AS mart, total AS mart_total, "
    "CASE WHEN mart_name = 'mart_quality' THEN f.n ELSE f.revenue END AS fact_total, "
    "abs(total - CASE WHEN mart_name = 'mart_quality' THEN f.n ELSE f.revenue END) "
    "<= 1e-9 * greatest(abs(total), abs(CASE WHEN mart_name = 'mart_quality' THEN f.n ELSE f.revenue END), 1e-300) "
    "AS balanced FROM m, f"
)
