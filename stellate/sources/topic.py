"""File topic: an append-only folder of message segments, read back in publish order.

A real deployment publishes to a Kafka topic (``kafka_sink_options``); the
file topic stands in where no broker is available. Each ``publish`` call
appends one segment, so a stream reading the folder sees segments in the
order they were written. Messages carry no key.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def json_text_message(names: pd.Series, cells: pd.Series) -> pd.Series:
    """The producer's message text: members named by ``names`` holding ``cells``.

    Formatting follows Python's ``json.dumps`` defaults exactly (', ' and
    ': ' separators, non-ASCII escaped as \\uXXXX), which is what consumers
    of the topic were written against.
    """
    return pd.Series(
        [json.dumps(dict(zip(n, c))) for n, c in zip(names, cells)],
        dtype=object,
    )


def message_value(names: Column, cells: Column) -> Column:
    return json_text_message(names, cells)


def publish(messages: DataFrame, topic: str, order: str) -> None:
    """Append ``messages`` (with a ``value`` column) to a file topic as one segment in ``order``."""
    messages.repartitionByRange(F.col(order)).sortWithinPartitions(order).write.mode("append").parquet(topic)


def segment_ranges(messages: DataFrame, segments: int, order: str = "msg_offset") -> Iterator[DataFrame]:
    """``messages`` in ``segments`` consecutive ranges of ``order``, oldest first."""
    lo, hi = messages.agg(F.min(order), F.max(order)).first()
    if lo is None:
        return
    step = (hi - lo) // segments + 1
    for start in range(lo, hi + 1, step):
        yield messages.where((F.col(order) >= start) & (F.col(order) < start + step))


def publish_segments(messages: DataFrame, topic: str, segments: int, order: str = "msg_offset") -> None:
    """Append ``messages`` to a file topic as ``segments`` separate ranges of ``order``, oldest first.

    A range may be written as several files. A consumer that needs the offsets' order takes
    all files of a range at once, before the next range is published.
    """
    for part in segment_ranges(messages, segments, order):
        publish(part, topic, order)


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options for ``df.write.format("kafka")`` publishing keyless messages to ``topic``."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}
