"""Stream jobs on the sale topic: decoding, the five dimension tables, the raw fact,
the email guard, the full fan-out and a restart from its checkpoint.

Each job run publishes the ``sale_messages`` table segment by segment into a
fresh file topic. A Structured Streaming query (``availableNow``) consumes every
segment whole, as one micro-batch, before the next is published. Tables, topic and
checkpoint live together in one run folder under the warehouse root.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from ..sources.tables import read_table, write_and_read
from ..sources.topic import publish, segment_ranges
from ..streaming.fanout import (
    DECODED,
    MESSAGE_REJECTS,
    STREAM_TABLES,
    UNIQUE_REJECTS,
    FanoutSink,
    read_sink,
    record_run,
    rows_by_run,
    run_fanout,
)
from ..streaming.live_marts import MEMBERS, MONTH_MART, read_marts, update_marts
from ..streaming.silences import SilenceReport
from .common import row_counts
from .exports import exported_messages, publish_exported
from .messages import JSON_DECODE_SQL

SEGMENTS = 4
FANOUT_TABLES = [t.name for t in STREAM_TABLES] + [MESSAGE_REJECTS, UNIQUE_REJECTS]


def _new_run(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's topic, checkpoint and tables."""
    return f"{job_folder(spark, job)}/run-{uuid.uuid4().hex}"


def consume_segments(spark: SparkSession, messages: DataFrame, run: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Publish ``messages`` to the run's topic in segments, each consumed before the next is published."""
    for part in segment_ranges(messages, SEGMENTS):
        publish(part, f"{run}/topic", "msg_offset")
        run_fanout(spark, f"{run}/topic", f"{run}/tables", f"{run}/checkpoint", sink)


def _consume(spark: SparkSession, folder: str, job: str, tables: list[str] | None, keep_decoded: bool = False) -> str:
    run = _new_run(spark, job)
    root = f"{run}/tables"
    consume_segments(spark, read_table(spark, folder, "sale_messages"), run, FanoutSink(root, tables, keep_decoded=keep_decoded))
    return root


def stream_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream and decoded; messages that fail are written to rejects."""
    root = _consume(spark, folder, "stream_decode", [], keep_decoded=True)
    return read_sink(spark, root, DECODED)


def _one_table(spark: SparkSession, folder: str, job: str, table: str) -> DataFrame:
    return read_sink(spark, _consume(spark, folder, job, [table]), table)


def stream_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """One customer row per decoded message with rising serial ids."""
    return _one_table(spark, folder, "stream_dim_customer", "dim_customer")


def stream_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """One seller row per decoded message unless its email is already stored."""
    return _one_table(spark, folder, "stream_dim_seller", "dim_seller")


def stream_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """One product row per decoded message, with price, without stock count, dates as text."""
    return _one_table(spark, folder, "stream_dim_product", "dim_product")


def stream_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """One store row per decoded message unless its email is already stored."""
    return _one_table(spark, folder, "stream_dim_store", "dim_store")


def stream_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """One supplier row per decoded message unless its email is already stored."""
    return _one_table(spark, folder, "stream_dim_supplier", "dim_supplier")


def stream_raw_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One natural-key fact row per decoded message."""
    return _one_table(spark, folder, "stream_raw_fact", "raw_fact_sales")


def stream_unique_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rows the seller, store and supplier tables reject for an already stored email."""
    root = _consume(spark, folder, "stream_unique_guard", ["dim_seller", "dim_store", "dim_supplier"])
    return read_sink(spark, root, UNIQUE_REJECTS)


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return row_counts([(name, read_sink(spark, root, name)) for name in FANOUT_TABLES])


def stream_star_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic once into the five dimensions, the raw fact and both rejects tables."""
    return _counts(spark, _consume(spark, folder, "stream_star_fanout", None))


def stream_build_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the CSV exports as messages, consume them into all stream tables, and count topic and tables."""
    run = _new_run(spark, "stream_build_exports")
    topic, root = f"{run}/topic", f"{run}/tables"
    publish_exported(write_and_read(exported_messages(read_table(spark, folder, "csv_exports")), f"{run}/messages"), topic)
    run_fanout(spark, topic, root, f"{run}/checkpoint")
    return _counts(spark, root).unionByName(row_counts([("topic", spark.read.parquet(topic))]))


def stream_second_run(spark: SparkSession, folder: str) -> DataFrame:
    """Start the stream job three times: on the topic, after the exports were added to it, and with nothing new."""
    run = _new_run(spark, "stream_second_run")
    topic, root = f"{run}/topic", f"{run}/tables"
    messages = read_table(spark, folder, "sale_messages")
    last = messages.agg(F.max("msg_offset")).first()[0] or 0
    publish(messages, topic, "msg_offset")
    for start in range(3):
        if start == 1:
            exported = write_and_read(exported_messages(read_table(spark, folder, "csv_exports")), f"{run}/messages")
            publish_exported(exported.withColumn("seq", F.col("seq") + F.lit(last).cast("long")), topic)
        run_fanout(spark, topic, root, f"{run}/checkpoint")
        record_run(spark, root)
    return rows_by_run(spark, root, FANOUT_TABLES)


def stream_live_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product, customer, store, supplier and month, kept current while the topic grows."""
    run = _new_run(spark, "stream_live_marts")
    for part in segment_ranges(read_table(spark, folder, "sale_messages"), SEGMENTS):
        publish(part, f"{run}/topic", "msg_offset")
        update_marts(spark, f"{run}/topic", f"{run}/marts", f"{run}/checkpoint")
    return read_marts(spark, f"{run}/marts")


def stream_silent_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores whose sales stopped arriving for over an hour; a silence that still lasts has no end."""
    run = _new_run(spark, "stream_silent_stores")
    report = SilenceReport(spark, f"{run}/report")
    for part in segment_ranges(read_table(spark, folder, "sale_messages"), SEGMENTS):
        publish(part, f"{run}/topic", "msg_offset")
        report.update(f"{run}/topic", f"{run}/checkpoint")
    return report.read()


_STOPPED = "stopped in the middle of micro-batch"


class _StopsMidBatch:
    """Runs the fan-out but stops at ``batch`` after writing only the first sinks, as a crash would."""

    def __init__(self, root: str, batch: int) -> None:
        self.full = FanoutSink(root)
        self.partial = FanoutSink(root, [t.name for t in STREAM_TABLES[:3]])
        self.batch = batch

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        if batch_id == self.batch:
            self.partial(df, batch_id)
            raise RuntimeError(f"{_STOPPED} {batch_id}")
        self.full(df, batch_id)


def stream_restart_resume(spark: SparkSession, folder: str, stop_at: int = 2) -> DataFrame:
    """Stop the fan-out inside a micro-batch, restart from the checkpoint, and count the tables.

    The stopped batch is delivered again on restart and replaces its own
    partial output, so the tables equal those of an uninterrupted run.
    """
    return _counts(spark, restarted_tables(spark, read_table(spark, folder, "sale_messages"), stop_at))


def restarted_tables(spark: SparkSession, messages: DataFrame, stop_at: int) -> str:
    """Folder of the tables that a run stopped inside micro-batch ``stop_at`` and restarted has filled."""
    run = _new_run(spark, "stream_restart_resume")
    root = f"{run}/tables"
    for part in segment_ranges(messages, SEGMENTS):
        publish(part, f"{run}/topic", "msg_offset")
        try:
            run_fanout(spark, f"{run}/topic", root, f"{run}/checkpoint", _StopsMidBatch(root, stop_at))
        except StreamingQueryException as error:
            if _STOPPED not in str(error):
                raise
            run_fanout(spark, f"{run}/topic", root, f"{run}/checkpoint", FanoutSink(root))
    return root


# Reference SQL over the whole topic: decode, then number and guard in offset order.
_DECODED = f"WITH d AS ({JSON_DECODE_SQL})"


def _guarded(email: str) -> str:
    return (
        f"SELECT *, {email} IS NULL OR msg_offset = min(msg_offset) OVER (PARTITION BY {email}) AS kept FROM d"
    )


def _table_sql(name: str) -> str:
    table = next(t for t in STREAM_TABLES if t.name == name)
    cols = ", ".join(f"{src} AS {out}" for out, src in table.columns)
    source = f"({_guarded(table.unique)}) g WHERE kept" if table.unique else "d"
    return (
        f"{_DECODED} SELECT CAST(row_number() OVER (ORDER BY msg_offset) AS BIGINT) AS {table.key}, {cols} "
        f"FROM {source}"
    )


STREAM_DECODE_SQL = JSON_DECODE_SQL
STREAM_DIM_CUSTOMER_SQL = _table_sql("dim_customer")
STREAM_DIM_SELLER_SQL = _table_sql("dim_seller")
STREAM_DIM_PRODUCT_SQL = _table_sql("dim_product")
STREAM_DIM_STORE_SQL = _table_sql("dim_store")
STREAM_DIM_SUPPLIER_SQL = _table_sql("dim_supplier")
STREAM_RAW_FACT_SQL = _table_sql("raw_fact_sales")

STREAM_UNIQUE_GUARD_SQL = f"{_DECODED} " + " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, msg_offset, {t.unique} AS email FROM ({_guarded(t.unique)}) g WHERE NOT kept"
    for t in STREAM_TABLES
    if t.unique
)

STREAM_STAR_FANOUT_SQL = " UNION ALL ".join(
    [f"SELECT '{t.name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({_table_sql(t.name)}) x"
     for t in STREAM_TABLES]
    + [f"SELECT '{MESSAGE_REJECTS}', CAST((SELECT count(*) FROM sale_messages) - count(*) AS BIGINT) "
       f"FROM ({JSON_DECODE_SQL}) x",
       f"SELECT '{UNIQUE_REJECTS}', CAST(count(*) AS BIGINT) FROM ({STREAM_UNIQUE_GUARD_SQL}) x"]
)

STREAM_RESTART_RESUME_SQL = STREAM_STAR_FANOUT_SQL

# Each message once, however often it was sent; the month of dates written month first or in ISO form.
_MONTH = (
    "strftime(CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(sale_date, '%m/%d/%Y') "
    "WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sale_date, '%Y-%m-%d') END, '%Y-%m')"
)
_MEMBER_COLUMNS = MEMBERS | {MONTH_MART: _MONTH}
STREAM_LIVE_MARTS_SQL = (
    f"{_DECODED}, o AS (SELECT min(msg_offset) AS msg_offset FROM sale_messages GROUP BY value), s AS (SELECT d.* FROM d JOIN o USING (msg_offset)) "
    + " UNION ALL ".join(
        f"SELECT '{mart}' AS mart, {member} AS member, CAST(count(*) AS BIGINT) AS sales, CAST(sum(sale_quantity) AS BIGINT) AS units, "
        f"CAST(sum(sale_total_price) AS DOUBLE) AS revenue FROM s GROUP BY 2"
        for mart, member in _MEMBER_COLUMNS.items()
    )
)

# Times between one sale of a store and its next, each sale at the time it was first sent.
STREAM_SILENT_STORES_SQL = (
    f"{_DECODED}, s AS (SELECT d.store_email, min(CAST(m.published_at AS TIMESTAMP)) AS t FROM d JOIN sale_messages m USING (msg_offset) "
    "WHERE d.store_email <> '' GROUP BY d.store_email, m.value), "
    "g AS (SELECT store_email, t AS silent_from, lead(t) OVER (PARTITION BY store_email ORDER BY t) AS silent_until FROM s) "
    "SELECT * FROM g WHERE coalesce(silent_until, (SELECT max(t) FROM s)) - silent_from > INTERVAL 1 HOUR"
)
