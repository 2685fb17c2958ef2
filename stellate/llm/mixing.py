"""Mixing document sources to target weights, measured in words.

Every document gets a random key from a hash of its id. Within a source the
documents are taken in key order until the source's budget of words is met
exactly; a source whose budget exceeds its size starts over (an epoch). The
running sums that find the cut are computed in two steps, over ranges of keys
and inside each range, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..operators.keys import dense_key
from ..session import checkpoint
from ..sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text, split at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source: source_no, source, source_size, target.

    ``sizes`` has source and size for every document. Sources in code-point order, NULL
    last, weigh ``weights`` in turn and share ``share`` times all words. No target exceeds
    ``most`` times its source; what is cut off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = dense_key(totals, "source_no", [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = checkpoint(ranked.withColumn("weight", weight))
    room = F.col("source_size") * most
    level, before = 0.0, -1
    while True:
        # Words for each unit of weight, once the sources that are full at the last level are set aside.
        full = F.col("weight") * level >= room
        count, kept, free, total = ranked.agg(
            F.coalesce(F.sum(full.cast("int")), F.lit(0)), F.coalesce(F.sum(F.when(full, room)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)), F.coalesce(F.sum("source_size"), F.lit(0)),
        ).first()
        if count == before or not free:
            break
        level, before = (share * total - kept) / free, count
    return ranked.select("source_no", "source", "source_size", F.least(room.cast("double"), F.col("weight") * level).alias("target"))


def _key() -> Column:
    return F.xxhash64(F.lit("mix"), F.col("doc_id"))


def mix_sources(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Words that the mix takes of every document, repeats counted.

    ``sizes`` has doc_id, source and size; ``targets`` comes from :func:`source_targets`. Adds
    source_no, key, source_size, target, epochs (whole passes over the source) and taken. Rows
    that repeat a doc_id are taken one after the other.
    """
    rows = sizes.count()
    # As many ranges as a range has rows, so that neither grows beyond a task.
    bits = max(1, math.ceil(math.log2(rows + 1) / 2))
    side = small_side(targets)
    placed = sizes.join(side.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("key", _key()).withColumn("range", F.shiftright("key", 64 - bits))
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("source_no", "range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.select("source_no", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before_range"))
    inside = Window.partitionBy("source_no", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_range") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - F.col("epochs") * F.col("source_size")
    return (
        placed.join(ranges, ["source_no", "range"])
        .withColumn("epochs", epochs)
        .withColumn("taken", (F.col("epochs") * F.col("size") + F.least(F.greatest(rest - before, F.lit(0)), F.col("size"))).cast("long"))
        .drop("range", "before_range")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    sizes = checkpoint(read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size")))
    mixed = mix_sources(sizes, source_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in their mixed numbers: one row for each time the mix takes a document.

    The document at a source's cut is taken whole if the budget holds at least half of it.
    The cut is a key for each source, so the texts stay where they are. All columns are kept,
    whatever their names. Documents without words count nothing and come as often as their source does.
    """
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    sizes = checkpoint(sizes)
    targets = source_targets(sizes)
    extra = (F.col("taken") - F.col("epochs") * F.col("size")) * 2 >= F.col("size")
    cuts = mix_sources(sizes, targets).where("size > 0").groupBy("source_no").agg(
        F.max("epochs").alias("_epochs"), F.max(F.when(extra, F.col("key"))).alias("_cut")
    )
    cuts = cuts.join(targets.select("source_no", F.col("source").alias("_source")), "source_no").drop("source_no")
    times = F.col("_epochs") + F.coalesce((_key() <= F.col("_cut")).cast("int"), F.lit(0))
    rows = docs.select(F.struct("*").alias("doc"), "source", "doc_id")
    joined = rows.join(small_side(checkpoint(cuts)), F.col("source").eqNullSafe(F.col("_source")))
    return joined.where(times > 0).select("doc", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("doc.*")
