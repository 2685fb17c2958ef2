"""Shared plumbing of the jobs: reading inputs, output folders, small helpers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dimensions import extract_dimensions
from ..operators.keys import load_position
from ..schemas import DimensionSpec
from ..session import job_folder
from ..sources.tables import read_table, write_and_read

SALE_POSITION = "_sale_pos"


def staging_with_position(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table with each row's 1-based load-order position in ``_sale_pos``."""
    return load_position(read_table(spark, folder, "mock_data"), SALE_POSITION)


def persisted(df: DataFrame) -> DataFrame:
    """Keep ``df`` for reuse by several outputs; lost blocks are recomputed from the scan."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def output(spark: SparkSession, job: str, table: str) -> str:
    return f"{job_folder(spark, job)}/{table}"


def write_dimensions(
    spark: SparkSession,
    job: str,
    staging: DataFrame,
    specs: list[DimensionSpec],
    names: list[str] | None = None,
) -> list[tuple[DimensionSpec, DataFrame]]:
    """Extract, write and read back each dimension, so facts use the written keys."""
    names = names or [spec.name for spec in specs]
    return [
        (spec, write_and_read(dim, output(spark, job, name)))
        for spec, name, dim in zip(specs, names, extract_dimensions(staging, specs))
    ]


def row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """(table_name, row_count) for each named table, as one lazy union of counts."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out

