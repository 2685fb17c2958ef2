"""Laws the jobs must keep, checked on the generated tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from stellate.operators.checks import IntegrityError
from stellate.operators.keys import dense_key
from stellate.plans import checks, marts, messages, star, stream
from stellate.schemas import STAGING_COLUMNS
from stellate.sources.tables import read_table

from .conftest import tables_folder

FOLDER = "sf0.01"


def test_dense_key_ignores_partitioning(spark):
    staging = read_table(spark, tables_folder(FOLDER), "mock_data")
    tuples = staging.select("customer_email", "customer_age").distinct()
    a = dense_key(tuples.repartition(3), "k", ["customer_email", "customer_age"]).collect()
    b = dense_key(tuples.repartition(7), "k", ["customer_email", "customer_age"], partitions=5).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert sorted(r.k for r in a) == list(range(1, len(a) + 1))


def test_sparse_keys_unique(spark):
    dim = star.dim_sparse_keys(spark, tables_folder(FOLDER))
    n, distinct_ids, nulls = dim.agg(
        F.count(F.lit(1)), F.countDistinct("customer_id"), F.sum(F.col("customer_id").isNull().cast("int"))
    ).first()
    assert n == distinct_ids == star.dim_customer(spark, tables_folder(FOLDER)).count()
    assert not nulls


def test_lookup_fact_keeps_rows_and_revenue(spark):
    staging = read_table(spark, tables_folder(FOLDER), "mock_data")
    fact = star.fact_lookup(spark, tables_folder(FOLDER))
    assert fact.count() == staging.count()
    assert fact.agg(F.sum("sale_total_price")).first()[0] == staging.agg(F.sum("sale_total_price")).first()[0]


def test_fanout_report_law(spark):
    report = star.join_fanout_report(spark, tables_folder(FOLDER))
    listed_rows, listed = report.agg(F.sum("fact_rows"), F.count(F.lit(1))).first()
    staging_rows = read_table(spark, tables_folder(FOLDER), "mock_data").count()
    assert listed_rows + (staging_rows - listed) == star.fact_join(spark, tables_folder(FOLDER)).count()


def test_marts_reconcile(spark):
    assert all(r.balanced for r in marts.mart_reconcile(spark, tables_folder(FOLDER)).collect())


def test_encode_decode_round_trip(spark):
    staging = read_table(spark, tables_folder(FOLDER), "mock_data")
    encoded = messages.json_encode(spark, tables_folder(FOLDER)).collect()
    originals = staging.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in STAGING_COLUMNS]).collect()
    decoded = sorted(tuple(json.loads(r.value).values()) for r in encoded)
    assert decoded == sorted(tuple(r) for r in originals)
    assert all(list(json.loads(r.value)) == STAGING_COLUMNS for r in encoded[:50])


def test_control_characters_are_escaped_lower_case(spark):
    # Made-up text holding control characters, a backslash and non-ASCII letters.
    df = spark.createDataFrame([("a\x0bb\x1fc\\u001Fd\n\té",)], "v string")
    from stellate.functions.json_codec import encode

    value = df.select(encode(df, ["v"]).alias("value")).first().value
    assert value == json.dumps({"v": "a\x0bb\x1fc\\u001Fd\n\té"}, ensure_ascii=False, separators=(",", ":"))


def test_strict_checks_raise(spark):
    with pytest.raises(IntegrityError):
        checks.foreign_key_check(spark, tables_folder(FOLDER), strict=True)
    with pytest.raises(IntegrityError):
        checks.unique_email_check(spark, tables_folder(FOLDER), strict=True)


def test_stream_restart_equals_uninterrupted_run(spark, tmp_path):
    from stellate.sources.topic import publish_segments
    from stellate.streaming.fanout import FanoutSink, read_sink, run_fanout

    messages_table = read_table(spark, tables_folder(FOLDER), "sale_messages")
    topic = str(tmp_path / "topic")
    publish_segments(messages_table, topic, 4)
    once = str(tmp_path / "once")
    run_fanout(spark, topic, once, str(tmp_path / "once_ckpt"), FanoutSink(once))
    stopped = stream.stream_restart_resume(spark, tables_folder(FOLDER))
    counts = {r.table_name: r.row_count for r in stopped.collect()}
    for table in stream.FANOUT_TABLES:
        assert read_sink(spark, once, table).count() == counts[table], table
    ids = read_sink(spark, once, "dim_seller").select("seller_id").collect()
    assert sorted(r.seller_id for r in ids) == list(range(1, len(ids) + 1))
