"""Database tables as sources and sinks, through Spark's JDBC data source.

* ``scan``: a whole table.
* ``scan_partitioned``: a table read in parallel ranges of a numeric column.
  The bounds only split the rows between tasks; rows outside them (and NULL
  values) still arrive, in the first and last ranges.
* ``scan_query``: a query the database runs, used as a source.
* ``overwrite``: replace a table's content, writing in batches.
* ``append``: add rows to an existing table; a rerun adds them again.
* ``write_throttled``: replace a table through a limited number of
  connections with a set batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)


def scan_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str],
) -> DataFrame:
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties,
    )


def scan_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.format("jdbc").options(url=url, query=query, **properties).load()


def overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Replace the table's rows, keeping its definition (truncate rather than drop)."""
    options = {**properties, "batchsize": str(batch_size), "truncate": "true"}
    df.write.jdbc(url, table, mode="overwrite", properties=options)


def append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.write.jdbc(url, table, mode="append", properties=properties)


def write_throttled(
    df: DataFrame, url: str, table: str, properties: dict[str, str], writers: int = 1, batch_size: int = 500
) -> None:
    """Replace the table through at most ``writers`` concurrent connections."""
    options = {**properties, "batchsize": str(batch_size), "numPartitions": str(writers), "truncate": "true"}
    # A shuffle keeps the work before it spread out; merging partitions would pull it into the writers.
    df.repartition(writers).write.jdbc(url, table, mode="overwrite", properties=options)
