"""Analyses of the stored star beyond what their reference SQL covers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stellate.operators.behaviour import customer_fifths, demand, retention
from stellate.operators.ranks import cut_points, group_of
from stellate.plans.analysis import dated_sales

from .conftest import tables_folder


def test_groups_by_rank_with_ties_and_nulls(spark):
    rng = random.Random(3)
    for values in ([], [None], [7], [1] * 9 + [None] * 4, [rng.choice([None, *range(30)]) for _ in range(400)], [rng.randint(0, 10**6) for _ in range(300)]):
        low = [-1 if v is None else v for v in values]
        expected = [(v, 1 + 5 * sum(o < x for o in low) // len(low)) for v, x in zip(values, low)]
        rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
        cuts = cut_points(rows, {"v": F.col("v")})["v"]
        found = [tuple(r) for r in rows.select("v", group_of(F.col("v"), cuts)).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_forecast_beats_the_same_month_a_year_earlier(spark):
    sales = dated_sales(spark, tables_folder("sf0.1"), "product_id").select("product_id", "date", "sale_quantity").cache()
    last = sales.agg(F.trunc(F.max("date"), "month")).first()[0]
    start = F.add_months(F.lit(last), -2)
    expected = demand(sales.where(F.col("date") < start))
    assert expected.where("units is null or units < 0").isEmpty()
    monthly = sales.groupBy("product_id", F.trunc("date", "month").alias("month")).agg(F.sum("sale_quantity").alias("sold"))
    earlier = monthly.select("product_id", F.add_months("month", 12).alias("month"), F.col("sold").alias("a_year_ago"))
    both = expected.join(monthly, ["product_id", "month"], "left").join(earlier, ["product_id", "month"], "left").fillna(0)
    error = lambda guess: F.sum(F.pow(F.col(guess) - F.col("sold"), 2))
    rows, ours, naive = both.agg(F.count(F.lit(1)), error("units"), error("a_year_ago")).first()
    assert rows == 3 * sales.where(F.col("date") < start).select("product_id").distinct().count()
    assert ours <= 0.6 * naive


def test_demand_of_few_and_no_sales(spark):
    schema = "product_id long, customer_id long, date date, sale_quantity int, sale_total_price decimal(10,2)"
    sales = spark.createDataFrame([(1, 1, None, 3, None), (2, 1, None, None, None)], schema).withColumn("date", F.lit("2023-12-05").cast("date"))
    found = {(r.product_id, str(r.month)): r.units for r in demand(sales).collect()}
    assert found == {(p, m): u for p, u in ((1, 3), (2, 0)) for m in ("2024-01-01", "2024-02-01", "2024-03-01")}
    for of in (demand, retention, customer_fifths):
        assert of(sales.where("false")).collect() == []
