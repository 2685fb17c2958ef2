"""Stores whose sales stop arriving, reported from the sale topic while the silence lasts.

Two sales within one clock hour are never more than an hour apart. So the first and
the last sale of every store and hour tell all silences, however many sales there are.

A message that is sent again counts at the earliest time it was published, and that
one may arrive last. The state store therefore keeps the first and last time of every
message. Whenever they change, the message is noted on all days between the two, so
that each day can tell by itself which of its sales belong to an earlier day. A
micro-batch computes anew only the days it touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json_codec import REJECT_REASON, decode
from ..schemas import MESSAGE_FIELDS
from ..sources.stored_tables import StoredTable
from .fanout import topic_stream
from .state import state_on_disk

_HOUR = 3_600_000_000  # microseconds


def _number(time: Column, hours: int) -> Column:
    """Which stretch of so many hours ``time`` falls into."""
    return F.floor(F.unix_micros(time) / (hours * _HOUR))


def sale_times(messages: DataFrame) -> DataFrame:
    """(digest, store_email, first, last): when each sale was published, however often it was sent."""
    digest = F.unhex(F.sha2("value", 256))
    sales = decode(messages.withColumn("digest", digest), "value", MESSAGE_FIELDS, ["digest", "published_at"])
    return sales.where(F.col(REJECT_REASON).isNull() & (F.col("store_email") != "")).groupBy("digest", "store_email").agg(
        F.min("published_at").alias("first"), F.max("published_at").alias("last")
    )


def silences(hours: DataFrame) -> DataFrame:
    """(store_email, silent_from, silent_until) from the first and last sale of each store and hour.

    A silence that lasts until the latest sale of all stores has no end yet.
    """
    latest = hours.agg(F.max(F.unix_micros("last"))).first()[0]
    following = F.lead("first").over(Window.partitionBy("store_email").orderBy("first"))
    each = hours.select("store_email", F.col("last").alias("silent_from"), following.alias("silent_until"))
    until = F.coalesce(F.unix_micros("silent_until"), F.lit(latest).cast("long"))
    return each.where(until - F.unix_micros("silent_from") > _HOUR)


class SilenceReport:
    """The report kept under ``root``; :meth:`update` follows the topic, :meth:`read` gives the current rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.report = StoredTable(spark, f"{self.root}/silences")

    def read(self) -> DataFrame:
        return self.report.read()

    def _write(self, rows: DataFrame, table: str, *parts: str) -> None:
        """Replace the folders that ``rows`` fall into and leave the others."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{self.root}/{table}")

    def _store(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        between = F.explode(F.sequence(_number(F.col("first"), 24), _number(F.col("last"), 24))).alias("day")
        noted = changed.select("digest", "store_email", "first", between, F.lit(batch_id).alias("batch_id"))
        self._write(noted, "sales", "day", "batch_id")
        days = [r.day for r in noted.select("day").distinct().collect()]
        changed.unpersist()
        if days:
            sales = self.spark.read.option("basePath", f"{self.root}/sales").parquet(*[f"{self.root}/sales/day={day}" for day in days])
            times = sales.groupBy("day", "digest", "store_email").agg(F.min("first").alias("time"))
            # A day that has lost all its sales to earlier ones keeps a row without times, which replaces its old rows.
            own = F.when(_number(F.col("time"), 24) == F.col("day"), F.col("time"))
            hours = times.withColumn("time", own).groupBy("day", "store_email", _number(F.col("time"), 1).alias("hour"))
            self._write(hours.agg(F.min("time").alias("first"), F.max("time").alias("last")), "hours", "day")
        if days or self.read() is None:
            hours = self.spark.read.schema("store_email string, first timestamp, last timestamp").parquet(f"{self.root}/hours") if days else changed
            self.report.replace(silences(hours.where("first is not null")), f"batch {batch_id}")

    def update(self, topic: str, checkpoint: str, files_per_batch: int | None = None) -> None:
        """Bring the report up to date with everything now in ``topic``."""
        with state_on_disk(self.spark):
            query = (
                sale_times(topic_stream(self.spark, topic, files_per_batch))
                .writeStream.outputMode("update").foreachBatch(self._store)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
            )
        query.awaitTermination()
