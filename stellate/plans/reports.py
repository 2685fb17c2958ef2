"""Reports for the business: merged customers, price periods and companions of products, revenue trends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.baskets import companions
from ..operators.joins import small_side
from ..schemas import CUSTOMER, PRODUCT_CATALOG
from ..session import checkpoint
from ..sources.tables import read_table, write_and_read
from .common import SALE_POSITION, output, staging_with_position, write_dimensions
from .sql_text import POSITIONED_SALES_SQL, dimension_sql

# White space of every kind at both ends of a text.
_WHITE = r"[\p{Z}\x{9}-\x{D}\x{85}]"
OUTER_SPACE = rf"^{_WHITE}+|{_WHITE}+\z"


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """One record per customer email, whatever its spelling: latest details, versions seen, sales and total spend."""
    sales = staging_with_position(spark, folder)
    details = [c for c in CUSTOMER.output_columns if c != "customer_email"]
    email = F.lower(F.regexp_replace("customer_email", OUTER_SPACE, ""))
    # Sales meet in their version first, so a frequent customer's rows are merged before the exchange.
    versions = sales.withColumn("_email", email).where("_email <> ''").groupBy("_email", *CUSTOMER.output_columns).agg(
        F.max(F.struct("sale_date", SALE_POSITION)).alias("latest"), F.count(F.lit(1)).alias("sales"), F.sum("sale_total_price").alias("spent")
    )
    merged = versions.groupBy(F.col("_email").alias("customer_email")).agg(
        F.max_by(F.struct(*details), "latest").alias("d"), F.count(F.lit(1)).alias("versions"),
        F.sum("sales").alias("sales"), F.sum("spent").cast("double").alias("total_spent"),
    )
    result = merged.select("customer_email", *[f"d.{c}" for c in details], "versions", "sales", "total_spent")
    return write_and_read(result, output(spark, "customer_master", "customers"))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each catalog product sold at one price.

    Price changes are found within each day of a product, and the days are then linked
    through one summary row each, so a product with very many sales is spread over its days.
    """
    job = "product_price_history"
    staging = staging_with_position(spark, folder)
    [(_, dim)] = write_dimensions(spark, job, staging, [PRODUCT_CATALOG])
    same = reduce(lambda a, b: a & b, [F.col(src).eqNullSafe(F.col(f"_d_{out}")) for out, src in PRODUCT_CATALOG.attributes])
    side = dim.select("product_id", *[F.col(c).alias(f"_d_{c}") for c in PRODUCT_CATALOG.output_columns])
    sales = staging.where("sale_date is not null and product_price is not null").join(small_side(side), same)
    day = Window.partitionBy("product_id", "sale_date").orderBy(SALE_POSITION)
    changed = F.coalesce(F.col("product_price") != F.lag("product_price").over(day), F.lit(False)).cast("int")
    runs = (
        sales.select("product_id", "sale_date", "product_price", SALE_POSITION, changed.alias("changed"))
        .withColumn("run", F.sum("changed").over(day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("product_id", "sale_date", "run", "product_price").agg(F.count(F.lit(1)).alias("sales"))
    )
    runs = checkpoint(runs)
    days = Window.partitionBy("product_id").orderBy("sale_date")
    linked = (
        runs.groupBy("product_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("n"), F.min_by("product_price", "run").alias("opens"), F.max_by("product_price", "run").alias("closes"))
        # 1 where the day goes on at the price of the day before.
        .withColumn("goes_on", F.coalesce(F.col("opens") == F.lag("closes").over(days), F.lit(False)).cast("int"))
        .withColumn("earlier", F.coalesce(F.sum(F.col("n") - F.col("goes_on")).over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("product_id", "sale_date", (F.col("earlier") - F.col("goes_on") + 1).alias("first_no"))
    )
    periods = runs.join(linked, ["product_id", "sale_date"]).groupBy("product_id", (F.col("first_no") + F.col("run")).alias("period_no"), "product_price")
    result = periods.agg(F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"), F.sum("sales").alias("sales"))
    return write_and_read(result, output(spark, job, "price_periods"))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of each product category, against the month before and the same month a year earlier."""
    totals = read_table(spark, folder, "wh_fact_sale").groupBy("product_id", "date_id").agg(F.sum("sale_total_price").alias("revenue"))
    dates = read_table(spark, folder, "wh_date").where("date is not null").select("date_id", F.year("date").alias("year"), F.month("date").alias("month"))
    categories = read_table(spark, folder, "wh_product").select("product_id", "product_category")
    monthly = (
        totals.join(small_side(dates), "date_id").join(small_side(categories), "product_id", "left")
        .groupBy("product_category", "year", "month").agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    months = Window.partitionBy("product_category").orderBy(F.col("year") * 12 + F.col("month"))
    # A range of one month holds no row where that month had no sales.
    ratio = lambda back: F.col("revenue") / F.nullif(F.max("revenue").over(months.rangeBetween(-back, -back)), F.lit(0.0))
    result = monthly.select("*", ratio(1).alias("month_ratio"), ratio(12).alias("year_ratio"))
    return write_and_read(result, output(spark, "revenue_trend", "revenue_trend"))


_DETAILS = ", ".join(c for c in CUSTOMER.output_columns if c != "customer_email")

# Customers merged by trimmed lower-case email; details come from the latest sale.
CUSTOMER_MASTER_SQL = (
    f"WITH s AS (SELECT *, lower(regexp_replace(customer_email, '{OUTER_SPACE}', '', 'g')) AS e FROM ({POSITIONED_SALES_SQL}) p), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY sale_date DESC NULLS LAST, sale_pos DESC) AS n FROM s WHERE e <> ''), "
    f"t AS (SELECT e, count(DISTINCT row(customer_email, {_DETAILS})) AS versions, count(*) AS sales, "
    "CAST(sum(sale_total_price) AS DOUBLE) AS total_spent FROM r GROUP BY e) "
    f"SELECT e AS customer_email, {_DETAILS}, versions, sales, total_spent FROM r JOIN t USING (e) WHERE n = 1"
)

# Longest runs of consecutive sales at one price.
PRODUCT_PRICE_HISTORY_SQL = (
    f"WITH s AS ({POSITIONED_SALES_SQL}), d AS ({dimension_sql(PRODUCT_CATALOG)}), "
    "k AS (SELECT d.product_id, s.sale_date, s.product_price, s.sale_pos FROM s JOIN d ON "
    + " AND ".join(f"s.{src} IS NOT DISTINCT FROM d.{out}" for out, src in PRODUCT_CATALOG.attributes)
    + " WHERE s.sale_date IS NOT NULL AND s.product_price IS NOT NULL), "
    "c AS (SELECT *, CASE WHEN product_price IS DISTINCT FROM lag(product_price) OVER w THEN 1 ELSE 0 END AS starts "
    "FROM k WINDOW w AS (PARTITION BY product_id ORDER BY sale_date, sale_pos)), "
    "n AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY product_id ORDER BY sale_date, sale_pos) AS BIGINT) AS period_no FROM c) "
    "SELECT product_id, period_no, product_price, min(sale_date) AS first_sale, max(sale_date) AS last_sale, count(*) AS sales "
    "FROM n GROUP BY product_id, period_no, product_price"
)

# Revenue per category and month, joined to the months 1 and 12 earlier.
REVENUE_TREND_SQL = (
    "WITH r AS (SELECT product_category, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, "
    "CAST(sum(sale_total_price) AS DOUBLE) AS revenue FROM wh_fact_sale f JOIN wh_date d ON f.date_id = d.date_id "
    "LEFT JOIN wh_product p ON f.product_id = p.product_id WHERE date IS NOT NULL GROUP BY ALL) "
    "SELECT r.*, r.revenue / nullif(m.revenue, 0) AS month_ratio, r.revenue / nullif(y.revenue, 0) AS year_ratio FROM r "
    + " ".join(
        f"LEFT JOIN r {t} ON r.product_category IS NOT DISTINCT FROM {t}.product_category "
        f"AND r.year * 12 + r.month = {t}.year * 12 + {t}.month + {back}"
        for t, back in (("m", 1), ("y", 12))
    )
)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every product the five others that share most of its buyers."""
    sales = read_table(spark, folder, "wh_fact_sale")
    return write_and_read(companions(sales, "customer_id", "product_id"), output(spark, "products_bought_together", "companions"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id AS c, product_id AS p FROM wh_fact_sale WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT p, count(*) AS buyers FROM b GROUP BY p),
t AS (SELECT x.p AS a, y.p AS b, count(*) AS common FROM b x JOIN b y ON x.c = y.c AND x.p <> y.p GROUP BY x.p, y.p),
s AS (SELECT a, b, common, common / (na.buyers + nb.buyers - common) AS similarity FROM t JOIN n na ON na.p = a JOIN n nb ON nb.p = b)
SELECT a AS product_id, CAST(rank AS INTEGER) AS rank, b AS companion_id, CAST(common AS BIGINT) AS common_buyers, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, common DESC, b) AS rank FROM s) WHERE rank <= 5
"""
