"""Edge cases of the text formats, on small rows made up for the tests."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.functions.coerce import convert
from stellate.functions.json_codec import REJECT_REASON, decode
from stellate.plans import stream
from stellate.session import WAREHOUSE_CONF, warehouse_root
from stellate.streaming.fanout import STREAM_TABLES, FanoutSink, read_sink, run_fanout


def test_line_break_after_a_number_or_date_does_not_convert(spark):
    rows = spark.createDataFrame([("30\n", "1.5\n", "1/2/2021\n"), ("30", "1.5", "1/2/2021")], "i string, d string, t string")
    found = rows.select(convert(F.col("i"), T.IntegerType()), convert(F.col("d"), T.DecimalType(5, 2)), convert(F.col("t"), T.DateType())).collect()
    assert tuple(found[0]) == (None, None, None)
    assert None not in tuple(found[1])


def test_only_a_single_object_decodes(spark):
    # Made-up messages; the last four are deliberately malformed.
    texts = ['{"p": 12345678.90, "n": 3}', '{"p": "1.50", "n": "4"} ', '{"p": "1E2"}', '{"n": 1}{"n": 2}', '{"n": 1} x }', '{"n": 1}, {"n": 2}', "[1]"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, v string")
    out = {r.k: r for r in decode(df, "v", [("p", T.DecimalType(10, 2)), ("n", T.IntegerType())], ["k"]).collect()}
    assert [str(out[k].p) for k in (0, 1)] == ["12345678.90", "1.50"] and [out[k].n for k in (0, 1)] == [3, 4]
    assert [out[k][REJECT_REASON] is None for k in range(7)] == [True, True] + [False] * 5


def test_only_bare_numbers_may_have_an_exponent(spark):
    # Made-up messages: the nested number says nothing about the quoted one beside it.
    texts = ['{"q":{"p":5},"p":"1.5E2"}', '{"p":"1.5E2"}', '{"q":{"p":"x"},"p":12345678.90}', '{"p":1.5E2}']
    df = spark.createDataFrame(list(enumerate(texts)), "k int, v string")
    out = {r.k: r for r in decode(df, "v", [("p", T.DecimalType(10, 2))], ["k"]).collect()}
    assert [out[k][REJECT_REASON] is None for k in range(4)] == [False, False, True, True]
    assert [str(out[k].p) for k in (2, 3)] == ["12345678.90", "150.00"]


class _Cluster:
    """Stands for a session on a cluster, which no test starts."""

    def __init__(self, **settings):
        self.conf = settings
        self.sparkContext = type("Context", (), {"master": "yarn", "getCheckpointDir": staticmethod(lambda: None)})


def test_cluster_needs_a_shared_warehouse():
    with pytest.raises(RuntimeError, match=WAREHOUSE_CONF):
        warehouse_root(_Cluster(**{"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}))
    assert warehouse_root(_Cluster(**{WAREHOUSE_CONF: "s3a://shop/tables/"})) == "s3a://shop/tables"


def _messages(spark, count=400):
    # Made-up sales of a few sellers, in several files for each segment.
    fields = {"seller_email": F.concat(F.lit("s"), F.col("id") * 7 % 23, F.lit("@x.org")), "customer_email": F.concat(F.lit("c"), F.col("id"))}
    value = F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]))
    return spark.range(0, count, 1, 7).select(F.col("id").alias("msg_offset"), F.lit(None).cast("timestamp").alias("published_at"), value.alias("value"))


def test_stream_ids_follow_offsets_with_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream, "publish", lambda part, topic, order: part.repartition(3).write.mode("append").parquet(topic))
    root = str(tmp_path / "tables")
    stream.consume_segments(spark, _messages(spark), str(tmp_path), FanoutSink(root, ["dim_customer", "dim_seller"]))
    customers = read_sink(spark, root, "dim_customer").collect()
    assert {r.customer_id: r.customer_email for r in customers} == {k + 1: f"c{k}" for k in range(400)}
    sellers = {r.seller_id: r.seller_email for r in read_sink(spark, root, "dim_seller").collect()}
    assert sellers == {k + 1: f"s{k * 7 % 23}@x.org" for k in range(23)}


def test_older_messages_stop_the_stream(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "tables")
    messages = _messages(spark, 20)
    messages.where("msg_offset >= 10").write.parquet(topic)
    run_fanout(spark, topic, root, str(tmp_path / "ckpt"), FanoutSink(root, ["dim_customer"]))
    messages.where("msg_offset < 10").write.mode("append").parquet(topic)
    with pytest.raises(Exception, match="arrived after offset 19"):
        run_fanout(spark, topic, root, str(tmp_path / "ckpt"), FanoutSink(root, ["dim_customer"]))


def test_restart_gives_the_same_rows_and_ids(spark, tmp_path):
    messages = _messages(spark)
    whole = str(tmp_path / "tables")
    stream.consume_segments(spark, messages, str(tmp_path), FanoutSink(whole))
    again = stream.restarted_tables(spark, messages, 2)
    for table in STREAM_TABLES:
        rows = [sorted(map(str, read_sink(spark, root, table.name).collect())) for root in (whole, again)]
        assert rows[0] == rows[1], table.name
