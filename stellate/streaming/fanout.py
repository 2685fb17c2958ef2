"""Streaming fan-out: one sale topic feeding five dimension tables and a natural-key fact.

Each micro-batch is decoded once, persisted, and written to every sink. The
sinks are append-only tables with serial ids and, for sellers, stores and
suppliers, a guard that rejects an email already stored.

Exactly-once results on restart come from these rules:

* every table is a folder partitioned by ``batch_id``; a micro-batch
  overwrites only its own ``batch_id=N`` folder, so a replayed batch
  replaces its earlier, possibly partial, output;
* serial ids go on from the row counts that the batch before noted, and never
  depend on the batch's own output;
* the email guard gets the first message of every email from the query's own
  state store, which a repeated batch finds as it was before. Only emails of
  the batch are looked up, however many are stored;
* within a batch, ids follow ``msg_offset`` and are assigned by the
  distributed ``dense_key``, so no batch is funnelled through one task.

Serial ids are in ``msg_offset`` order across batches. The source must deliver
batches in offset order, as a Kafka partition does; a file topic does if each
segment is consumed before the next is published. Older messages that arrive
after newer ones stop the stream with an error, unless the topic is known to
number its messages without gaps: then messages are held back until all before
them have come.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.json_codec import REJECT_REASON, decode
from ..operators.keys import dense_key
from ..schemas import MESSAGE_FIELDS
from ..sources.stored_tables import StoredTable
from .state import state_on_disk

TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


@dataclass(frozen=True)
class StreamTable:
    """One sink: its serial key, its columns as (output, decoded field), and an optional unique email."""

    name: str
    key: str
    columns: list[tuple[str, str]]
    unique: str | None = None


def _same(*names: str) -> list[tuple[str, str]]:
    return [(n, n) for n in names]


STREAM_TABLES: list[StreamTable] = [
    StreamTable("dim_customer", "customer_id", _same(
        "customer_first_name", "customer_last_name", "customer_age", "customer_email", "customer_country",
        "customer_postal_code", "customer_pet_type", "customer_pet_name", "customer_pet_breed")),
    StreamTable("dim_seller", "seller_id", _same(
        "seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"),
        unique="seller_email"),
    StreamTable("dim_product", "product_id", [
        ("product_name", "product_name"), ("product_category", "product_category"),
        ("product_price", "product_price"), ("product_pet_category", "pet_category"),
        ("product_weight", "product_weight"), ("product_color", "product_color"),
        ("product_size", "product_size"), ("product_brand", "product_brand"),
        ("product_material", "product_material"), ("product_description", "product_description"),
        ("product_rating", "product_rating"), ("product_reviews", "product_reviews"),
        ("product_release_date", "product_release_date"), ("product_expiry_date", "product_expiry_date")]),
    StreamTable("dim_store", "store_id", _same(
        "store_name", "store_location", "store_city", "store_state", "store_country", "store_phone",
        "store_email"), unique="store_email"),
    StreamTable("dim_supplier", "supplier_id", _same(
        "supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
        "supplier_city", "supplier_country"), unique="supplier_email"),
    StreamTable("raw_fact_sales", "sale_id", _same(
        "customer_email", "seller_email", "product_name", "store_email", "supplier_email", "sale_date",
        "sale_quantity", "sale_total_price")),
]

MESSAGE_REJECTS = "message_rejects"
UNIQUE_REJECTS = "unique_rejects"
DECODED = "messages"
_LEDGER = "_serials"
_OFFSETS = "_offsets"
_RUNS = "_runs"
_HELD = "_held"
_WAITING = "_waiting"
_ALL_ROWS = "*"


# Rows per output file of a sink; a batch's rows are merged into this many per file.
ROWS_PER_FILE = 1_000_000


def _files_for(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_FILE))


class UniqueEmailError(RuntimeError):
    """Strict mode: a stream row repeated an email that was already stored."""


class MessageOrderError(RuntimeError):
    """A micro-batch held messages older than those already stored."""


def topic_stream(spark: SparkSession, topic: str, files_per_batch: int | None = None) -> DataFrame:
    """The file topic as a stream from its earliest segment."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(topic)


_FIRST = "_first_of"


def with_first_messages(messages: DataFrame) -> DataFrame:
    """``messages`` and, as further rows, the first message of each guarded email that they hold.

    Such a row names its table in ``_first_of``, has the email as ``value`` and the offset of the
    first good message with it, in this batch or any earlier one, as ``msg_offset``. The emails are
    a streaming aggregation: tasks combine their own rows before any are exchanged.
    """
    guarded = [t for t in STREAM_TABLES if t.unique]
    # A filter on the reason would be moved below the decoding, and parse every message again for each field it tests.
    good = F.col(REJECT_REASON).isNull()
    emails = F.explode(F.array(*[F.struct(F.lit(t.name).alias(_FIRST), F.when(good, F.col(t.unique)).alias("value")) for t in guarded]))
    firsts = decode_batch(messages).select("msg_offset", emails.alias("e")).where("e.value is not null").groupBy(f"e.{_FIRST}", "e.value").agg(F.min("msg_offset").alias("msg_offset"))
    columns = ["msg_offset", "published_at", "value", _FIRST]
    return messages.withColumn(_FIRST, F.lit(None).cast("string")).select(columns).unionByName(
        firsts.withColumn("published_at", F.lit(None).cast("timestamp")).select(columns)
    )


def decode_batch(batch: DataFrame) -> DataFrame:
    """msg_offset, the 45 typed fields and ``reject_reason`` for each message of a batch."""
    return decode(batch, "value", MESSAGE_FIELDS, ["msg_offset"])


# Offsets that are looked at together when one of them is missing.
_OFFSET_BLOCK = 1_000_000


def _complete_until(messages: DataFrame, last: int) -> int:
    """The highest offset such that all from ``last`` + 1 on are in ``messages``; ``last`` if the next one is missing."""
    offsets = messages.where(F.col("msg_offset") > last).select("msg_offset").distinct()
    block = F.expr(f"(msg_offset - {last + 1}) div {_OFFSET_BLOCK}")
    sizes = dict(offsets.groupBy(block.alias("block")).agg(F.count(F.lit(1))).collect())
    full = 0
    while sizes.get(full) == _OFFSET_BLOCK:
        full += 1
    start = last + 1 + full * _OFFSET_BLOCK
    rest = offsets.where((F.col("msg_offset") >= start) & (F.col("msg_offset") < start + _OFFSET_BLOCK))
    # One block at most, so this order is no burden to its task.
    place = F.row_number().over(Window.orderBy("msg_offset"))
    run = rest.withColumn("place", place).where(F.col("msg_offset") - F.lit(start) + 1 == F.col("place"))
    return start - 1 + run.count()


def _keeps(table: StreamTable) -> str:
    return f"_keep_{table.name}"


class FanoutSink:
    """The ``foreachBatch`` function of the fan-out, writing under ``root``.

    ``tables`` limits the sinks (all by default); ``strict`` fails the
    stream on the first rejected email. ``gapless_from`` is the offset of the
    topic's first message if later ones follow without gaps; late messages are
    then waited for.
    """

    def __init__(self, root: str, tables: Sequence[str] | None = None, strict: bool = False,
                 keep_decoded: bool = False, gapless_from: int | None = None) -> None:
        self.root = root.rstrip("/")
        wanted = set(tables) if tables is not None else {t.name for t in STREAM_TABLES}
        self.tables = [t for t in STREAM_TABLES if t.name in wanted]
        self.strict = strict
        self.keep_decoded = keep_decoded
        self.gapless_from = gapless_from

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")

    def _before(self, spark: SparkSession, table: str, batch_id: int) -> list[Row]:
        """What the batch before ``batch_id`` noted in ``table``: a few rows, which sum up all batches until then."""
        try:
            return spark.read.parquet(f"{self.path(table)}/batch_id={batch_id - 1}").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _guard(self, decoded: DataFrame, firsts: DataFrame) -> DataFrame:
        """``decoded`` and, for each table with a unique email, whether it keeps the row.

        A row is kept if it is the first message with its email, or has none. The first
        messages of all tables are matched at once by msg_offset, so a hot email stays spread.
        """
        guarded = [t for t in self.tables if t.unique]
        # Messages that share an offset may be first with different emails.
        emails = [F.collect_set(F.when(F.col(_FIRST) == t.name, F.col("value"))).alias(f"_new_{t.name}") for t in guarded]
        marked = decoded.join(firsts.groupBy("msg_offset").agg(*emails), "msg_offset", "left")
        kept = [
            (F.col(t.unique).isNull() | F.coalesce(F.array_contains(f"_new_{t.name}", F.col(t.unique)), F.lit(False))).alias(_keeps(t))
            for t in guarded
        ]
        return marked.select(*decoded.columns, *kept)

    def _follow_order(self, batch: DataFrame, batch_id: int) -> None:
        """Fail if the batch holds messages from before those already stored: their ids would be out of order."""
        low, high = batch.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        last = self._last_offset(batch.sparkSession, batch_id)
        if low is not None and last is not None and low <= last:
            raise MessageOrderError(f"offset {low} arrived after offset {last} was stored")
        noted = [(high if high is not None else last,)]
        self._write(batch.sparkSession.createDataFrame([r for r in noted if r != (None,)], "last_offset long").coalesce(1), _OFFSETS, batch_id)

    def _last_offset(self, spark: SparkSession, batch_id: int) -> int | None:
        """The highest offset stored before ``batch_id``."""
        return max((r.last_offset for r in self._before(spark, _OFFSETS, batch_id)), default=None)

    def _release(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's rows that no message is missing before, with those held back earlier; the rest is held.

        The first messages of emails are merged and held as well: what they say of a held message
        is final once all messages before it are there.
        """
        spark = batch.sparkSession
        if self._before(spark, _WAITING, batch_id):
            batch = batch.unionByName(spark.read.parquet(f"{self.path(_HELD)}/batch_id={batch_id - 1}"))
        messages = batch.where(F.col(_FIRST).isNull())
        firsts = batch.where(F.col(_FIRST).isNotNull()).groupBy("published_at", "value", _FIRST).agg(F.min("msg_offset").alias("msg_offset"))
        last = self._last_offset(spark, batch_id)
        complete = _complete_until(messages, self.gapless_from - 1 if last is None else last)
        held = messages.where(F.col("msg_offset") > complete)
        waiting = held.count()
        if waiting:
            self._write(held.unionByName(firsts), _HELD, batch_id)
        self._write(spark.createDataFrame([(waiting,)] if waiting else [], "messages long").coalesce(1), _WAITING, batch_id)
        return messages.where(F.col("msg_offset") <= complete).unionByName(firsts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The state store is read once; both kinds of rows are used several times.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        rows = batch if self.gapless_from is None else self._release(batch, batch_id)
        decoded = decode_batch(rows.where(F.col(_FIRST).isNull()))
        if any(t.unique for t in self.tables):
            decoded = self._guard(decoded, rows.where(F.col(_FIRST).isNotNull()))
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        self._follow_order(decoded, batch_id)
        self._write(
            decoded.where(F.col(REJECT_REASON).isNotNull()).select("msg_offset", F.col(REJECT_REASON).alias("reason")),
            MESSAGE_REJECTS, batch_id,
        )
        good = decoded.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
        if self.keep_decoded:
            self._write(good.drop(*map(_keeps, self.tables)), DECODED, batch_id)
        if self.tables:
            self._fan_out(spark, good, batch_id)
        decoded.unpersist()
        batch.unpersist()

    def _fan_out(self, spark: SparkSession, good: DataFrame, batch_id: int) -> None:
        """Number and write every sink of one batch.

        The rows each sink keeps are tagged and numbered together by
        (tag, msg_offset) in one distributed pass; a sink's serial is its
        rank within its tag plus what it kept in earlier batches.
        """
        parts, rejects = [], []
        whole = good.drop(*map(_keeps, self.tables))
        if any(not t.unique for t in self.tables):
            parts.append(whole.withColumn("_tag", F.lit(_ALL_ROWS)))
        for table in self.tables:
            if table.unique:
                parts.append(good.where(F.col(_keeps(table))).select(*whole.columns, F.lit(table.name).alias("_tag")))
                rejects.append(good.where(~F.col(_keeps(table))).select(
                    F.lit(table.name).alias("table_name"), "msg_offset", F.col(table.unique).alias("email")
                ))
        tagged = parts[0]
        for part in parts[1:]:
            tagged = tagged.unionByName(part)
        numbered = dense_key(tagged, "_serial", ["_tag", "msg_offset"])
        spans = {
            r["_tag"]: (int(r["first"]) - 1, int(r["rows"]))
            for r in numbered.groupBy("_tag").agg(F.min("_serial").alias("first"), F.count(F.lit(1)).alias("rows")).collect()
        }
        prior = {r.table_name: r.total for r in self._before(spark, _LEDGER, batch_id)}
        ledger = []
        for table in self.tables:
            tag = table.name if table.unique else _ALL_ROWS
            base, rows = spans.get(tag, (0, 0))
            out = numbered.where(F.col("_tag") == tag).select(
                (F.col("_serial") - F.lit(base) + F.lit(prior.get(table.name, 0))).cast("long").alias(table.key),
                *[F.col(src).alias(name) for name, src in table.columns],
            )
            self._write(out.coalesce(_files_for(rows)), table.name, batch_id)
            ledger.append((table.name, prior.get(table.name, 0) + rows))
        if rejects:
            found = rejects[0]
            for more in rejects[1:]:
                found = found.unionByName(more)
            self._write(found, UNIQUE_REJECTS, batch_id)
            if self.strict:
                first = spark.read.parquet(f"{self.path(UNIQUE_REJECTS)}/batch_id={batch_id}").limit(1).collect()
                if first:
                    raise UniqueEmailError(f"email already stored: {first[0]}")
        self._write(spark.createDataFrame(ledger, "table_name string, total long").coalesce(1), _LEDGER, batch_id)


def run_fanout(
    spark: SparkSession,
    topic: str,
    root: str,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Consume everything now in ``topic`` through the fan-out and wait for it to finish.

    By default that is one micro-batch, so the order in which files were written does not matter.
    """
    with state_on_disk(spark):
        query = (
            with_first_messages(topic_stream(spark, topic, files_per_batch))
            .writeStream.outputMode("update")
            .foreachBatch(sink or FanoutSink(root))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return query


def read_sink(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A fan-out table as stored, without its batch partition column."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}").drop("batch_id")



def record_run(spark: SparkSession, root: str) -> None:
    """Note which batches have been stored since the last start of the job that was noted."""
    runs = StoredTable(spark, f"{root.rstrip('/')}/{_RUNS}")
    noted = runs.read()
    number, last = noted.agg(F.max("run_no"), F.max("last_batch")).first() if noted is not None else (0, -1)
    stored = spark.read.parquet(f"{root.rstrip('/')}/{_LEDGER}").agg(F.max("batch_id")).first()[0]
    row = [(number + 1, last + 1, max(last, stored))]
    runs.append(spark.createDataFrame(row, "run_no int, first_batch long, last_batch long").coalesce(1), str(number + 1))


def rows_by_run(spark: SparkSession, root: str, tables: Sequence[str]) -> DataFrame:
    """(run_no, table_name, rows_added, row_count) for every noted start of the job and each table."""
    runs = StoredTable(spark, f"{root.rstrip('/')}/{_RUNS}").read()
    each = runs.select("run_no", "first_batch", "last_batch", F.explode(F.array(*map(F.lit, tables))).alias("table_name"))
    counts = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{root.rstrip('/')}/{t}").groupBy("batch_id").count().select(F.lit(t).alias("of_table"), "batch_id", "count") for t in tables
    ])
    # One row for each batch and table.
    until = each.join(counts, (F.col("table_name") == F.col("of_table")) & (F.col("batch_id") <= F.col("last_batch")), "left")
    added = F.sum(F.when(F.col("batch_id") >= F.col("first_batch"), F.col("count")))
    return until.groupBy("run_no", "table_name").agg(
        F.coalesce(added, F.lit(0)).alias("rows_added"), F.coalesce(F.sum("count"), F.lit(0)).alias("row_count")
    )
