"""Operators on small made-up frames: update-from, empty inputs, micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from stellate.operators.dimensions import extract_dimension
from stellate.operators.facts import lookup_fact
from stellate.operators.joins import update_from
from stellate.operators.keys import dense_key
from stellate.schemas import BATCH_DIMENSIONS, CUSTOMER, STAGING_SCHEMA
from stellate.sources.tables import read_table
from stellate.sources.topic import publish_segments
from stellate.streaming.fanout import FanoutSink, read_sink, run_fanout

from .conftest import tables_folder


def test_update_from_overwrites_matched_rows_only(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "k int, name string, v int")
    source = spark.createDataFrame([(1, 99), (3, None)], "k int, v int")
    rows = sorted(tuple(r) for r in update_from(target, source, ["k"], ["v"]).collect())
    assert rows == [(1, "a", 99), (2, "b", 20), (3, "c", None)]


def test_empty_staging_gives_empty_tables_with_schema(spark):
    empty = spark.createDataFrame([], STAGING_SCHEMA)
    dim = extract_dimension(empty, CUSTOMER)
    assert dim.count() == 0
    assert dim.columns == [CUSTOMER.key, *CUSTOMER.output_columns]
    assert dict(dim.dtypes)[CUSTOMER.key] == "bigint"
    keyed = dense_key(spark.createDataFrame([], "x string"), "k", ["x"])
    assert keyed.count() == 0 and keyed.columns == ["k", "x"]
    dims = [(spec, extract_dimension(empty, spec)) for spec in BATCH_DIMENSIONS]
    fact = lookup_fact(empty, dims, F.lit(1).cast("long"))
    assert fact.count() == 0


def test_micro_batch_boundaries_do_not_change_tables(spark, tmp_path):
    messages = read_table(spark, tables_folder("sf0.001"), "sale_messages")
    topic = str(tmp_path / "topic")
    publish_segments(messages, topic, 3)
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    run_fanout(spark, topic, one, str(tmp_path / "one_ckpt"), FanoutSink(one), files_per_batch=None)
    run_fanout(spark, topic, many, str(tmp_path / "many_ckpt"), FanoutSink(many), files_per_batch=1)
    for table in ["dim_customer", "dim_seller", "dim_store", "raw_fact_sales", "unique_rejects"]:
        a = sorted(map(tuple, read_sink(spark, one, table).collect()), key=str)
        b = sorted(map(tuple, read_sink(spark, many, table).collect()), key=str)
        assert a == b, table


def test_load_position_orders_files_by_name_then_rows(spark, tmp_path):
    from stellate.operators.keys import load_position

    folder = tmp_path / "sales.parquet"
    folder.mkdir()
    # Two made-up files written out of name order; b.parquet must come second.
    spark.createDataFrame([("b", 1), ("b", 2), ("b", 3)], "f string, n int").toPandas().to_parquet(folder / "b.parquet")
    spark.createDataFrame([("a", 1), ("a", 2)], "f string, n int").toPandas().to_parquet(folder / "a.parquet")
    rows = load_position(spark.read.parquet(str(folder)), "pos").collect()
    assert sorted((r.pos, r.f, r.n) for r in rows) == [(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "b", 2), (5, "b", 3)]


def test_strict_guard_stops_the_stream(spark, tmp_path):
    import pytest
    from pyspark.errors import StreamingQueryException

    messages = read_table(spark, tables_folder("sf0.001"), "sale_messages")
    topic = str(tmp_path / "topic")
    publish_segments(messages, topic, 2)
    root = str(tmp_path / "tables")
    with pytest.raises(StreamingQueryException, match="email already stored"):
        run_fanout(spark, topic, root, str(tmp_path / "ckpt"), FanoutSink(root, ["dim_seller"], strict=True))
