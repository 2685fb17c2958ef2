"""What is bought by the same people: similarity of products by their buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .joins import small_side

# Products of one buyer that a task pairs with each other or with as many others.
BASKET_PART = 500


def companions(purchases: DataFrame, buyer: str, product: str, most: int = 5, part: int = BASKET_PART) -> DataFrame:
    """(product, rank, companion_id, common_buyers, similarity): each product's ``most`` similar others.

    ``similarity`` is the share of common buyers among the buyers of either. Repeated
    purchases count once; rows without a buyer or a product are left out. A buyer of very many
    products is dealt out in parts, so that no task makes all of their pairs.
    """
    bought = purchases.select(F.col(buyer).alias("buyer"), F.col(product).alias("p")).dropna().distinct()
    bought = checkpoint(bought)
    buyers = checkpoint(bought.groupBy("p").agg(F.count(F.lit(1)).alias("buyers")))
    parts = F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts")
    baskets = bought.groupBy("buyer").agg(parts, F.count(F.lit(1)).alias("n")).where("n > 1").select("buyer", "parts")
    placed = bought.join(baskets, "buyer").withColumn("own", F.pmod(F.xxhash64("p"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = placed.select("buyer", F.col("own").alias("i"), other.alias("j"), F.col("p").alias("a"))
    right = placed.select("buyer", other.alias("i"), F.col("own").alias("j"), F.col("p").alias("b"))
    common = left.join(right, ["buyer", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_buyers"))
    common = checkpoint(common)
    both = common.unionByName(common.select(F.col("b").alias("a"), F.col("a").alias("b"), "common_buyers"))
    counts = lambda side: small_side(buyers.select(F.col("p").alias(side), F.col("buyers").alias(f"buyers_{side}")))
    similarity = F.col("common_buyers") / (F.col("buyers_a") + F.col("buyers_b") - F.col("common_buyers"))
    scored = both.join(counts("a"), "a").join(counts("b"), "b").withColumn("similarity", similarity)
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("common_buyers"), "b")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("a").alias(product), "rank", F.col("b").alias("companion_id"), "common_buyers", "similarity")
