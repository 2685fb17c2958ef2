"""Settings of streaming queries that keep state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch uploads its changes instead of a whole snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so that it may outgrow the executors' memory.

    A query takes over the session's settings when it starts. A session that names a
    provider of its own is left alone. State is dealt out over ``spark.sql.shuffle.partitions``
    for as long as its checkpoint lives.
    """
    before = {name: spark.conf.get(name, None) for name in _ON_DISK}
    if before[_PROVIDER] and not before[_PROVIDER].endswith(".HDFSBackedStateStoreProvider"):
        yield
        return
    for name, value in _ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
