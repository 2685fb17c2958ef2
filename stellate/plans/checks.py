"""Integrity and reconciliation jobs over the input tables and the stored star.

Each check returns its violations; an empty result means the data passes.
``strict=True`` makes a check fail the run instead, as a database
constraint would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import foreign_key_violations, primary_key_violations, raise_if_any, unique_violations
from ..operators.marts import union_all
from ..schemas import INPUT_TABLES, STAR_TABLE_KEYS
from ..sources.tables import read_table, write_and_read
from .common import output, row_counts
from .marts import stored_star

# Unique columns of the stored star: emails and the calendar date.
STAR_UNIQUE_COLUMNS = [
    ("wh_customer", "customer_email"),
    ("wh_seller", "seller_email"),
    ("wh_store", "store_email"),
    ("wh_supplier", "supplier_email"),
    ("wh_date", "date"),
]

_FACT_REFERENCES = [
    ("customer_id", "wh_customer"),
    ("seller_id", "wh_seller"),
    ("product_id", "wh_product"),
    ("store_id", "wh_store"),
    ("supplier_id", "wh_supplier"),
    ("date_id", "wh_date"),
]


def star_key_check(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Key values of the stored star that repeat, and a NULL row per table with NULL keys."""
    frames = [
        primary_key_violations(read_table(spark, folder, table).select(key), key).select(
            F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"), F.col("n").cast("long")
        )
        for table, key in STAR_TABLE_KEYS
    ]
    result = write_and_read(union_all(frames), output(spark, "star_key_check", "key_violations"))
    if strict:
        raise_if_any(result, "star keys")
    return result


def unique_email_check(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Non-NULL emails (and dates) of the stored star held by more than one row."""
    frames = [
        unique_violations(read_table(spark, folder, table).select(column), [column]).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            F.col("n").cast("long"),
        )
        for table, column in STAR_UNIQUE_COLUMNS
    ]
    result = write_and_read(union_all(frames), output(spark, "unique_email_check", "unique_violations"))
    if strict:
        raise_if_any(result, "unique columns")
    return result


def foreign_key_check(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Stored fact rows whose dimension keys point at no dimension row."""
    fact = read_table(spark, folder, "wh_fact_sale")
    refs = [(column, read_table(spark, folder, table), column) for column, table in _FACT_REFERENCES]
    result = write_and_read(
        foreign_key_violations(fact, "sale_id", refs), output(spark, "foreign_key_check", "orphans")
    )
    if strict:
        raise_if_any(result, "foreign keys")
    return result


def staging_id_check(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Staging ids that are NULL or occur more than once."""
    staging = read_table(spark, folder, "mock_data").select("id")
    result = primary_key_violations(staging, "id").select("id", F.col("n").cast("long"))
    result = write_and_read(result, output(spark, "staging_id_check", "id_violations"))
    if strict:
        raise_if_any(result, "staging id")
    return result


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every input table, as a load reconciliation."""
    return row_counts([(name, read_table(spark, folder, name)) for name in INPUT_TABLES])


def preview_first_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored fact rows in sale_id order (a per-partition top-n, no full sort)."""
    fact, _ = stored_star(spark, folder)
    return fact.orderBy(F.col("sale_id").asc_nulls_first()).limit(n)


STAR_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS n "
    f"FROM {table} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"
    for table, key in STAR_TABLE_KEYS
)

UNIQUE_EMAIL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
    for table, column in STAR_UNIQUE_COLUMNS
)

FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT f.sale_id, '{column}' AS key_column, f.{column} AS key_value FROM wh_fact_sale f "
    f"WHERE f.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {table} d WHERE d.{column} = f.{column})"
    for column, table in _FACT_REFERENCES
)

STAGING_ID_CHECK_SQL = (
    "SELECT id, CAST(count(*) AS BIGINT) AS n FROM mock_data GROUP BY id HAVING count(*) > 1 OR id IS NULL"
)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in INPUT_TABLES
)

PREVIEW_FIRST_ROWS_SQL = "SELECT * FROM wh_fact_sale ORDER BY sale_id NULLS FIRST LIMIT 20"
