"""Reading the input tables and writing the warehouse's own tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing whatever an earlier run left there."""
    df.write.mode("overwrite").parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the stored copy, so later steps see exactly the written rows."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
