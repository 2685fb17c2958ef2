"""Streams whose state outlives a micro-batch: live marts, late messages, repeated starts of the job."""

from __future__ import annotations

from pyspark.sql import functions as F

from stellate.plans import stream
from stellate.sources.tables import read_table
from stellate.streaming.fanout import FanoutSink, read_sink, run_fanout, with_first_messages
from stellate.streaming.live_marts import read_marts, update_marts
from stellate.streaming.silences import SilenceReport

from .conftest import tables_folder


def sale_messages(spark):
    return read_table(spark, tables_folder("sf0.001"), "sale_messages")


def test_live_marts_ignore_order_resending_and_batches(spark, tmp_path):
    messages = sale_messages(spark)

    def marts(name, parts, files_per_batch=None):
        topic, path = str(tmp_path / name / "topic"), str(tmp_path / name / "marts")
        for part in parts:
            part.write.mode("append").parquet(topic)
            update_marts(spark, topic, path, str(tmp_path / name / "checkpoint"), files_per_batch)
        return {tuple(r) for r in read_marts(spark, path).collect()}

    once = marts("once", [messages.coalesce(1)])
    later = messages.withColumn("msg_offset", F.col("msg_offset") + 100_000)
    parts = [messages.where(F.col("msg_offset") % 3 == k).repartition(2) for k in (2, 0, 1)]
    # Everything is sent a second time, and a start without news changes nothing.
    assert marts("many", [*parts, later.coalesce(1), later.limit(0)], files_per_batch=1) == once
    assert len({sum(r[2] for r in once if r[0] == mart) for mart in ("product", "customer", "store", "supplier", "time")}) == 1


TABLES = ["dim_customer", "dim_seller"]


def stored(spark, root):
    return {t: {tuple(r) for r in read_sink(spark, root, t).collect()} for t in TABLES}


def test_late_segments_are_waited_for(spark, tmp_path):
    messages = sale_messages(spark)
    first, last = messages.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    cut = lambda k: first + (last - first + 1) * k // 4
    segments = [messages.where((F.col("msg_offset") >= cut(k)) & (F.col("msg_offset") < cut(k + 1))) for k in range(4)]

    def tables(name, order):
        root = str(tmp_path / name)
        for k in order:
            segments[k].write.mode("append").parquet(f"{root}/topic")
            run_fanout(spark, f"{root}/topic", f"{root}/tables", f"{root}/checkpoint", FanoutSink(f"{root}/tables", TABLES, gapless_from=first))
        return stored(spark, f"{root}/tables")

    assert tables("late", [1, 3, 0, 2]) == tables("ordered", range(4))


def sent(spark, values):
    """``values`` as messages, with offsets from 1 on."""
    rows = spark.createDataFrame(list(enumerate(values, 1)), "msg_offset long, value string")
    return rows.select("msg_offset", F.lit(None).cast("timestamp").alias("published_at"), "value")


def test_first_messages_of_emails_are_good_ones(spark):
    # Made-up messages: one with a broken number, one without emails, one cut off and one missing.
    values = [
        '{"seller_email": "a@x", "sale_quantity": "many"}', '{"seller_email": "a@x", "store_email": "a@x"}',
        '{"seller_email": "a@x", "store_email": ""}', '{"seller_email": null}', '{"seller_email": "b@x"', None,
    ]
    rows = with_first_messages(sent(spark, values)).collect()
    assert sorted(r.msg_offset for r in rows if r._first_of is None) == [1, 2, 3, 4, 5, 6]
    firsts = sorted((r._first_of, r.value, r.msg_offset) for r in rows if r._first_of)
    assert firsts == [("dim_seller", "a@x", 2), ("dim_store", "", 3), ("dim_store", "a@x", 2)]


def test_emails_are_taken_from_messages_parsed_once(spark):
    plan = with_first_messages(sale_messages(spark))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not any("from_json" in line for line in filters)


def test_guards_look_up_first_messages_once(spark, tmp_path, monkeypatch):
    # Made-up messages: sellers that repeat, share an offset or have no email, and a broken number.
    first = [(1, '{"seller_email": "a@x", "store_email": "s@x"}'), (2, '{"seller_email": "a@x"}'), (3, '{"seller_email": null, "store_email": "s@x"}')]
    then = [
        (4, '{"seller_email": "b@x", "sale_quantity": "many"}'), (5, '{"seller_email": "b@x"}'), (5, '{"seller_email": "a@x"}'),
        (5, '{"seller_email": "c@x"}'), (6, '{"seller_email": "c@x"}'), (7, None), (8, '{"seller_email": ""}'),
    ]
    root, plans, write = str(tmp_path / "tables"), [], FanoutSink._write

    def noted(self, df, table, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(self, df, table, batch_id)

    monkeypatch.setattr(FanoutSink, "_write", noted)
    for batch in (first, then):
        rows = spark.createDataFrame(batch, "msg_offset long, value string").withColumn("published_at", F.lit(None).cast("timestamp"))
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        run_fanout(spark, str(tmp_path / "topic"), root, str(tmp_path / "checkpoint"), FanoutSink(root))
    sellers = read_sink(spark, root, "dim_seller").orderBy("seller_id").collect()
    assert [r.seller_id for r in sellers] == [1, 2, 3, 4, 5]
    assert [r.seller_email for r in sellers[:2]] == ["a@x", None] and {r.seller_email for r in sellers[2:]} == {"b@x", "c@x", ""}
    rejected = sorted(map(tuple, read_sink(spark, root, "unique_rejects").select("table_name", "msg_offset", "email").collect()))
    assert rejected == [("dim_seller", 2, "a@x"), ("dim_seller", 5, "a@x"), ("dim_seller", 6, "c@x"), ("dim_store", 3, "s@x")]
    # What is written comes from rows already marked, so no table joins them again.
    outside_cache = [line for plan in plans for line in plan.split("InMemoryRelation")[0].splitlines()]
    assert not any("Join" in line for line in outside_cache)


def test_second_run_adds_only_what_is_new(spark):
    rows = stream.stream_second_run(spark, tables_folder("odd")).collect()
    assert len(rows) == 3 * len(stream.FANOUT_TABLES)
    count = {(r.run_no, r.table_name): r.row_count for r in rows}
    for r in rows:
        assert r.rows_added == r.row_count - count.get((r.run_no - 1, r.table_name), 0)
        assert r.run_no < 3 or r.rows_added == 0
    exported = {r.table_name: r.row_count for r in stream.stream_build_exports(spark, tables_folder("odd")).collect()}
    assert count[2, "raw_fact_sales"] - count[1, "raw_fact_sales"] == exported["raw_fact_sales"]


def test_silences_are_reported_while_they_last(spark, tmp_path):
    # Made-up messages: minute of sending, store, and a number that tells sales apart.
    def send(name, batches):
        report, seen = SilenceReport(spark, str(tmp_path / name / "report")), []
        for k, batch in enumerate(batches):
            rows = [(k * 100 + i, float(minute), f'{{"store_email": "{store}", "sale_quantity": "{n}"}}') for i, (minute, store, n) in enumerate(batch)]
            sent = spark.createDataFrame(rows, "msg_offset long, minute double, value string")
            sent.select("msg_offset", F.timestamp_micros((F.lit(1_700_000_000_000_000) + F.col("minute") * 60_000_000).cast("long")).alias("published_at"), "value").coalesce(1).write.mode("append").parquet(str(tmp_path / name / "topic"))
            report.update(str(tmp_path / name / "topic"), str(tmp_path / name / "checkpoint"))
            minutes = [F.round((F.unix_micros(c) - 1_700_000_000_000_000) / 60_000_000, 3).alias(c) for c in ("silent_from", "silent_until")]
            seen.append(sorted(map(tuple, report.read().select("store_email", *minutes).collect()), key=lambda r: r[:2]))
        return seen

    first = [(0, "a", 1), (0, "b", 2), (60, "a", 3), (90, "b", "no number"), (95, "", 4)]
    then = [(120.001, "a", 5), (3000, "b", 6)]
    last = [(3100, "a", 1), (3030, "a", 7), (4000, "b", 6)]
    steps = send("ordered", [first, then, last])
    assert steps[0] == []
    assert steps[1] == [("a", 60, 120.001), ("a", 120.001, None), ("b", 0, 3000)]
    assert steps[2] == [("a", 60, 120.001), ("a", 120.001, 3030), ("b", 0, 3000)]
    # The later copies come first, and then lose their days to the earlier ones.
    assert send("reversed", [last, then, [], first])[-1] == steps[2]
