"""Marts: revenue and volume per product, customer, month, store and supplier.

Each mart groups fact rows by a dimension key and a few attributes that
depend on that key. The fact is therefore aggregated by the surrogate key
first (map-side partial aggregation absorbs hot keys), and the attributes
are attached to the small per-key result, never to every fact row.
``key_totals_all`` computes the totals for every key in one scan of the
fact, so a full mart build reads the fact once.

Sums are exact decimal sums turned into doubles at the end; a mean is that
sum divided by the count of non-NULL values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .joins import small_side

MART_NAMES = ["mart_product", "mart_customer", "mart_time", "mart_store", "mart_supplier", "mart_quality"]

# Sort key of each mart, which is also the order its files are written in.
MART_SORT_KEYS: dict[str, list[str]] = {
    "mart_product": ["product_id"],
    "mart_customer": ["customer_id"],
    "mart_time": ["year", "month"],
    "mart_store": ["store_id"],
    "mart_supplier": ["supplier_id"],
    "mart_quality": ["product_id"],
}

# The column each mart's total is read from when reconciling with the fact.
MART_TOTAL_COLUMNS: dict[str, str] = {
    "mart_product": "revenue",
    "mart_customer": "total_spent",
    "mart_time": "revenue",
    "mart_store": "revenue",
    "mart_supplier": "revenue",
    "mart_quality": "sales_volume",
}

# Which fact key each mart groups by.
MART_FACT_KEYS: dict[str, str] = {
    "mart_product": "product_id",
    "mart_customer": "customer_id",
    "mart_time": "date_id",
    "mart_store": "store_id",
    "mart_supplier": "supplier_id",
    "mart_quality": "product_id",
}

# The sink's declared types for the product mart: 32-bit floats for money and averages.
PRODUCT_MART_SINK_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("revenue", T.FloatType()),
    T.StructField("total_sales", T.LongType()),
    T.StructField("avg_rating", T.FloatType()),
    T.StructField("avg_reviews", T.FloatType()),
])


def _totals() -> list[Column]:
    return [
        F.sum("sale_total_price").alias("revenue_sum"),
        F.count("sale_total_price").alias("revenue_n"),
        F.sum(F.col("sale_quantity").cast("long")).alias("units"),
        F.sum("product_price").alias("price_sum"),
        F.count("product_price").alias("price_n"),
        F.count(F.lit(1)).alias("fact_rows"),
    ]


def key_totals(fact: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (NULL is its own group): exact sums and counts of the measures."""
    return fact.groupBy(key).agg(*_totals())


def key_totals_all(fact: DataFrame, keys: list[str]) -> DataFrame:
    """``key_totals`` for several keys in one scan: columns key_name, key_value and the totals."""
    tagged = F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_name"), F.col(k).cast("long").alias("key_value")) for k in keys
    ]))
    measures = ["sale_total_price", "sale_quantity", "product_price"]
    rows = fact.select(tagged.alias("_k"), *measures)
    return rows.groupBy(F.col("_k.key_name").alias("key_name"), F.col("_k.key_value").alias("key_value")).agg(*_totals())


def totals_for(all_totals: DataFrame, key: str) -> DataFrame:
    """Slice ``key_totals_all`` output back to the shape of ``key_totals(fact, key)``."""
    return all_totals.where(F.col("key_name") == key).drop("key_name").withColumnRenamed("key_value", key)


def _double(c: str) -> Column:
    return F.col(c).cast("double")


def _mean(sum_col: str, n_col: str) -> Column:
    return F.when(F.col(n_col) > 0, F.col(sum_col).cast("double") / F.col(n_col))


def _attach(totals: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    side = small_side(dim.select(F.col(key).alias("_dim_key"), *columns))
    return totals.join(side, F.col(key) == F.col("_dim_key"), "left").drop("_dim_key")


def product_mart(totals: DataFrame, product: DataFrame) -> DataFrame:
    t = _attach(totals, product, "product_id", ["product_name", "product_category", "product_rating", "product_reviews"])
    return t.select(
        F.col("product_id").cast("long").alias("product_id"),
        "product_name",
        "product_category",
        _double("revenue_sum").alias("revenue"),
        F.col("units").cast("long").alias("total_sales"),
        _double("product_rating").alias("avg_rating"),
        _double("product_reviews").alias("avg_reviews"),
    )


def customer_mart(totals: DataFrame, customer: DataFrame) -> DataFrame:
    t = _attach(totals, customer, "customer_id", ["customer_country"])
    return t.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        "customer_country",
        _double("revenue_sum").alias("total_spent"),
        _mean("revenue_sum", "revenue_n").alias("avg_check"),
    )


def time_mart(totals: DataFrame, date: DataFrame) -> DataFrame:
    """Per (year, month); unknown, NULL and NULL-date keys all land in (NULL, NULL)."""
    t = _attach(totals, date, "date_id", ["year", "month"])
    monthly = t.groupBy("year", "month").agg(
        F.sum("revenue_sum").alias("revenue_sum"), F.sum("revenue_n").alias("revenue_n")
    )
    return monthly.select(
        F.col("year").cast("long").alias("year"),
        F.col("month").cast("long").alias("month"),
        _double("revenue_sum").alias("revenue"),
        _mean("revenue_sum", "revenue_n").alias("avg_order_value"),
    )


def store_mart(totals: DataFrame, store: DataFrame) -> DataFrame:
    t = _attach(totals, store, "store_id", ["store_city", "store_country"])
    return t.select(
        F.col("store_id").cast("long").alias("store_id"),
        "store_city",
        "store_country",
        _double("revenue_sum").alias("revenue"),
        _mean("revenue_sum", "revenue_n").alias("avg_check"),
    )


def supplier_mart(totals: DataFrame, supplier: DataFrame) -> DataFrame:
    t = _attach(totals, supplier, "supplier_id", ["supplier_country"])
    return t.select(
        F.col("supplier_id").cast("long").alias("supplier_id"),
        "supplier_country",
        _double("revenue_sum").alias("revenue"),
        _mean("price_sum", "price_n").alias("avg_price"),
    )


def quality_mart(totals: DataFrame, product: DataFrame) -> DataFrame:
    t = _attach(totals, product, "product_id", ["product_name", "product_rating", "product_reviews"])
    return t.select(
        F.col("product_id").cast("long").alias("product_id"),
        "product_name",
        _double("product_rating").alias("avg_rating"),
        F.col("fact_rows").cast("long").alias("sales_volume"),
        _double("product_reviews").alias("avg_reviews"),
    )


_BUILDERS = {
    "mart_product": (product_mart, "product"),
    "mart_customer": (customer_mart, "customer"),
    "mart_time": (time_mart, "date"),
    "mart_store": (store_mart, "store"),
    "mart_supplier": (supplier_mart, "supplier"),
    "mart_quality": (quality_mart, "product"),
}


def build_mart(name: str, totals: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Mart ``name`` from per-key totals (``key_totals`` shape) and the stored dimensions."""
    builder, entity = _BUILDERS[name]
    return builder(totals, dims[entity])


def mart_from_fact(name: str, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Mart ``name`` straight from a fact table."""
    return build_mart(name, key_totals(fact, MART_FACT_KEYS[name]), dims)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast each column to the sink's declared type, in the sink's column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
