"""How customers buy over time, and how much of each product they will want.

All functions take dated sales: one row per sale with its ``date``. They merge the sales
of a member in one month, or of a member altogether, before anything else is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .joins import small_side
from .ranks import cut_points, group_of

# What a month counts for in a forecast, compared with the month after it.
FADING = 0.97


def _month():
    return F.trunc("date", "month").alias("month")


def retention(sales: DataFrame) -> DataFrame:
    """How many customers of each first month buy in every month since, and for how much."""
    monthly = sales.groupBy("customer_id", _month()).agg(F.sum("sale_total_price").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    active = checkpoint(
        monthly.select("month", "spent", first).groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active"), F.sum("spent").cast("double").alias("revenue"))
    )
    last = active.agg(F.max("month")).first()[0]
    months = F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("interval 1 month"))
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("active").alias("customers"), F.posexplode(months).alias("month_no", "month"))
    count = F.coalesce("active", F.lit(0))
    return cohorts.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month_no", "customers", count.alias("active"), (count / F.col("customers")).alias("retention"), "revenue"
    )


def customer_fifths(sales: DataFrame) -> DataFrame:
    """Days since the last sale, number of sales and money spent of each customer, each with its fifth (5 is best)."""
    each = checkpoint(sales.groupBy("customer_id").agg(F.max("date").alias("last"), F.count(F.lit(1)).alias("sales"), F.sum("sale_total_price").alias("spent")))
    today = each.agg(F.max("last")).first()[0]
    each = each.withColumn("recency_days", F.datediff(F.lit(today).cast("date"), "last"))
    measures = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("sales"), "spend_score": F.col("spent")}
    cuts = cut_points(each, measures)
    return each.select(
        "customer_id", "recency_days", "sales", F.col("spent").cast("double").alias("total_spent"),
        *[group_of(value, cuts[name]).alias(name) for name, value in measures.items()],
    )


def _seasons(monthly: DataFrame) -> DataFrame:
    """(of_year, season): demand of each month of the year compared with the months around it, over all products."""
    # One row per calendar month, so a single task orders them with ease.
    number = F.year("month") * 12 + F.month("month")
    totals = monthly.groupBy("month").agg(F.sum("units").alias("units"))
    around = F.avg("units").over(Window.orderBy(number).rangeBetween(-6, 6))
    return totals.select(F.month("month").alias("of_year"), (F.col("units") / F.nullif(around, F.lit(0.0))).alias("ratio")).groupBy("of_year").agg(
        F.avg("ratio").alias("season")
    )


def demand(sales: DataFrame, months: int = 3, fading: float = FADING) -> DataFrame:
    """Expected units of every product in each of the ``months`` after the last month with sales.

    A product's level is the mean of its monthly units without the season, in which older months
    fade. It starts with the product's first sale, and months without sales count as 0.
    """
    monthly = checkpoint(sales.groupBy("product_id", _month()).agg(F.coalesce(F.sum("sale_quantity"), F.lit(0)).alias("units")))
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    seasons = checkpoint(_seasons(monthly))
    season = F.coalesce(F.nullif("season", F.lit(0.0)), F.lit(1.0))
    age = F.months_between(last, "month")
    faded = F.sum(F.col("units") / season * F.pow(F.lit(fading), age))
    # The weights of all months since the first one, with or without sales.
    weights = (1 - F.pow(F.lit(fading), F.max(age) + 1)) / (1 - fading)
    levels = monthly.withColumn("of_year", F.month("month")).join(small_side(seasons), "of_year", "left").groupBy("product_id").agg((faded / weights).alias("level"))
    ahead = F.explode(F.sequence(F.add_months(last, 1), F.add_months(last, months), F.expr("interval 1 month")))
    wanted = levels.select("product_id", "level", ahead.alias("month")).withColumn("of_year", F.month("month"))
    return wanted.join(small_side(seasons), "of_year", "left").select("product_id", "month", F.greatest(F.col("level") * season, F.lit(0.0)).alias("units"))
