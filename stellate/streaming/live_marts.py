"""Marts kept current from the sale topic.

Messages are often sent again. The first state store remembers a digest of every
message and lets each through once; the second one holds the totals of every mart
member. A micro-batch hands on only the members it touched, with their new totals,
and these go into a folder of the batch's own. The current mart is the latest row
of each member, so the cost of a batch follows the batch and not the history.

A batch that is delivered again after a restart finds the state as it was before
and writes the same rows into the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.json_codec import REJECT_REASON, decode
from ..schemas import MESSAGE_FIELDS
from .fanout import topic_stream
from .state import state_on_disk

# Each mart and the message field that names its members; the month comes from the date's text.
MEMBERS = {"product": "product_name", "customer": "customer_email", "store": "store_email", "supplier": "supplier_email"}
MONTH_MART = "time"


def live_totals(messages: DataFrame) -> DataFrame:
    """(mart, member, sales, units, total) over all distinct messages (value), as a stream of changed rows."""
    once = messages.withColumn("_digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["_digest"])
    sales = decode(once, "value", MESSAGE_FIELDS, []).where(F.col(REJECT_REASON).isNull())
    month = F.date_format(parse_date(F.col("sale_date")), "yyyy-MM")
    members = [(name, F.col(field)) for name, field in MEMBERS.items()] + [(MONTH_MART, month)]
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("mart"), member.alias("member")) for name, member in members]))
    rows = sales.select(each.alias("m"), "sale_quantity", "sale_total_price")
    return rows.groupBy("m.mart", "m.member").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("sale_quantity").cast("long")).alias("units"),
        F.sum("sale_total_price").alias("total"),
    )


def update_marts(spark: SparkSession, topic: str, path: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Bring the marts at ``path`` up to date with everything now in ``topic``."""

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    with state_on_disk(spark):
        query = (
            live_totals(topic_stream(spark, topic, files_per_batch))
            .writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    query.awaitTermination()


def read_marts(spark: SparkSession, path: str) -> DataFrame:
    """The current rows: mart, member, sales, units and revenue."""
    latest = F.max_by(F.struct("sales", "units", "total"), "batch_id").alias("now")
    stored = spark.read.parquet(path).groupBy("mart", "member").agg(latest)
    return stored.select("mart", "member", "now.sales", "now.units", F.col("now.total").cast("double").alias("revenue"))
