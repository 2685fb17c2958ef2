"""Analyses of the stored star: customers who return, whom to keep, what will sell, and a cube of all sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.behaviour import customer_fifths, demand, retention
from ..operators.joins import small_side
from ..sources.tables import read_table, write_and_read
from .common import output


def dated_sales(spark: SparkSession, folder: str, member: str) -> DataFrame:
    """Stored sales that have a ``member`` id and a date."""
    dates = read_table(spark, folder, "wh_date").where("date is not null").select("date_id", "date")
    return read_table(spark, folder, "wh_fact_sale").where(F.col(member).isNotNull()).join(small_side(dates), "date_id")


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers won in each month buy again in later months, and what they spend."""
    return write_and_read(retention(dated_sales(spark, folder, "customer_id")), output(spark, "customer_retention", "retention"))


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored from 1 to 5 by how recently, how often and for how much they bought."""
    return write_and_read(customer_fifths(dated_sales(spark, folder, "customer_id")), output(spark, "customer_scores", "scores"))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product expected to sell in each of the next three months."""
    return write_and_read(demand(dated_sales(spark, folder, "product_id")), output(spark, "demand_forecast", "forecast"))


CUBE = ["month", "product_category", "store_country", "customer_country"]


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, buyers, units and revenue for every combination of month, category and countries, with all subtotals."""
    table = lambda name, *columns: small_side(read_table(spark, folder, name).select(*columns))
    sales = (
        read_table(spark, folder, "wh_fact_sale")
        .join(table("wh_date", "date_id", F.trunc("date", "month").alias("month")), "date_id", "left")
        .join(table("wh_product", "product_id", "product_category"), "product_id", "left")
        .join(table("wh_store", "store_id", "store_country"), "store_id", "left")
        .join(table("wh_customer", "customer_id", "customer_country"), "customer_id", "left")
    )
    # Each buyer's sales are merged before every row goes into 16 groups.
    merged = sales.groupBy(*CUBE, "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("sale_quantity").cast("long")).alias("units"), F.sum("sale_total_price").alias("revenue")
    )
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    cube = merged.cube(*CUBE).agg(
        grouped_by.alias("grouped_by"), F.sum("n").alias("sales"), F.count_distinct("customer_id").alias("buyers"),
        F.sum("units").alias("units"), F.sum("revenue").cast("double").alias("revenue"),
    )
    # Without any sale there is no grand total either.
    result = cube.where("sales > 0").select("grouped_by", *CUBE, "sales", "buyers", "units", "revenue")
    return write_and_read(result, output(spark, "sales_cube", "cube"))


_DATED_CUSTOMERS = (
    "s AS (SELECT f.*, date, CAST(date_trunc('month', date) AS DATE) AS month FROM wh_fact_sale f JOIN wh_date USING (date_id) "
    "WHERE customer_id IS NOT NULL AND date IS NOT NULL)"
)

# Customers by the month of their first sale, in every month up to the last.
CUSTOMER_RETENTION_SQL = f"""
WITH {_DATED_CUSTOMERS},
c AS (SELECT customer_id, min(month) AS cohort_month FROM s GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY cohort_month),
m AS (SELECT *, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM s), INTERVAL 1 MONTH)) AS DATE) AS month FROM n),
a AS (SELECT cohort_month, month, count(DISTINCT customer_id) AS active, CAST(sum(sale_total_price) AS DOUBLE) AS revenue FROM s JOIN c USING (customer_id) GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_no, customers, coalesce(active, 0) AS active,
coalesce(active, 0) / customers AS retention, revenue FROM m LEFT JOIN a USING (cohort_month, month)
"""

# rank() - 1 customers are strictly worse.
CUSTOMER_SCORES_SQL = f"""
WITH {_DATED_CUSTOMERS},
c AS (SELECT customer_id, CAST((SELECT max(date) FROM s) - max(date) AS INTEGER) AS recency_days, count(*) AS sales, sum(sale_total_price) AS spent FROM s GROUP BY customer_id)
SELECT customer_id, recency_days, sales, CAST(spent AS DOUBLE) AS total_spent,
CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
CAST(1 + 5 * (rank() OVER (ORDER BY spent NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS spend_score FROM c
"""

SALES_CUBE_SQL = f"""
WITH s AS (SELECT f.*, CAST(date_trunc('month', date) AS DATE) AS month, product_category, store_country, customer_country FROM wh_fact_sale f
LEFT JOIN wh_date USING (date_id) LEFT JOIN wh_product USING (product_id) LEFT JOIN wh_store USING (store_id) LEFT JOIN wh_customer USING (customer_id))
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE)}) AS grouped_by, {", ".join(CUBE)},
count(*) AS sales, count(DISTINCT customer_id) AS buyers, CAST(sum(sale_quantity) AS BIGINT) AS units, CAST(sum(sale_total_price) AS DOUBLE) AS revenue
FROM s GROUP BY CUBE ({", ".join(CUBE)}) HAVING count(*) > 0
"""
