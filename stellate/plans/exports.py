"""Jobs on the raw CSV exports: scanning, loading, validation, renumbering,
publishing as messages, and the SQL profile's end-to-end star build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.csv_text import field_values, records
from ..operators.checks import foreign_key_violations, primary_key_violations, raise_if_any, unique_violations
from ..operators.facts import join_fact
from ..operators.keys import dense_key
from ..operators.marts import union_all
from ..operators.repeated_lines import LINE, file_report, marked_repeats
from ..schemas import SQL_DIMENSIONS, STAGING_COLUMNS
from ..sources.csv_exports import failure_counts, header_report, load_order, renumber, scan_text, typed_lines
from ..sources.tables import read_table, write_and_read, write_table
from ..sources.topic import message_value, publish
from .common import output, persisted, row_counts, write_dimensions


def csv_scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line as text cells by position, as the message producer reads them."""
    return scan_text(read_table(spark, folder, "csv_exports"))


def _load(spark: SparkSession, folder: str, job: str, strict: bool = False) -> DataFrame:
    """Typed accepted lines (with file_name and line_number); rejects written with their reason."""
    lines = persisted(typed_lines(read_table(spark, folder, "csv_exports")))
    rejects = lines.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_number", F.col("reject_reason").alias("reason")
    )
    rejects = write_and_read(rejects, output(spark, job, "load_rejects"))
    if strict:
        raise_if_any(rejects, "rejected export lines")
    accepted = write_and_read(
        lines.where(F.col("reject_reason").isNull()).select("file_name", "line_number", *STAGING_COLUMNS),
        output(spark, job, "loaded_lines"),
    )
    lines.unpersist()
    return accepted


def csv_load(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every export line converted to the typed staging table; lines that do not convert are rejected."""
    return _load(spark, folder, "csv_load", strict).select(*STAGING_COLUMNS)


def coerce_types_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging column, the export fields that fail conversion to its type."""
    return failure_counts(read_table(spark, folder, "csv_exports"))


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: does the header match the staging columns, how many lines, how many of wrong width."""
    return header_report(read_table(spark, folder, "csv_exports"))


def renumbered_exports(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The accepted export lines numbered in load order; rejected lines are written beside them."""
    accepted = _load(spark, folder, job)
    staging = renumber(accepted).select(*STAGING_COLUMNS)
    staging = write_and_read(staging, output(spark, job, "staging"))
    write_table(primary_key_violations(staging, "id"), output(spark, job, "staging_id_check"))
    return staging


def staging_renumber(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports and number the rows 1..N in load order, replacing the per-file id."""
    return renumbered_exports(spark, folder, "staging_renumber")


def export_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each export repeats sales of exports loaded before it; staging is written without the repeats."""
    job = "export_repeats"
    lines = _load(spark, folder, job)
    files = read_table(spark, folder, "csv_exports").select("file_name").distinct()
    order = dense_key(files, "file_no", load_order(F.col("file_name")))
    marked = write_and_read(marked_repeats(lines, order, STAGING_COLUMNS), output(spark, job, "marked_lines"))
    write_table(marked.where("not repeated").select(*STAGING_COLUMNS), output(spark, job, "staging"))
    return write_and_read(file_report(marked.select("file_no", LINE, "repeated", "sale_total_price"), order), output(spark, job, "repeats"))


def exported_messages(exports: DataFrame) -> DataFrame:
    """(seq, file_name, line_number, value): each export line as a JSON message named by its file's header."""
    recs = exports.select("file_name", records(F.col("body")).alias("recs"))
    lines = recs.select(
        "file_name",
        field_values(F.get(F.col("recs"), 0)).alias("header"),
        F.posexplode("recs").alias("pos", "record"),
    ).where(F.col("pos") > 0).select("file_name", "header", "pos", field_values(F.col("record")).alias("fields"))
    cells = F.transform(
        F.sequence(F.lit(0), F.size("header") - 1),
        lambda i: F.coalesce(F.get(F.col("fields"), i), F.lit("")),
    )
    msgs = lines.select(
        "file_name",
        F.col("pos").cast("int").alias("line_number"),
        message_value(F.col("header"), cells).alias("value"),
    )
    return dense_key(msgs, "seq", ["file_name", "line_number"])


def publish_exported(messages: DataFrame, topic: str) -> None:
    """Append exported messages to a sale topic, with ``seq`` as their offset."""
    publish(messages.select(F.col("seq").alias("msg_offset"), F.current_timestamp().alias("published_at"), "value"), topic, "msg_offset")


def csv_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each export line as one JSON message named by its file's header, files in name order."""
    job = "csv_to_messages"
    stored = write_and_read(exported_messages(read_table(spark, folder, "csv_exports")), output(spark, job, "messages"))
    publish_exported(stored, output(spark, job, "topic"))
    return stored


def star_build_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL profile end to end: exports to staging, six distinct dimensions and the inner-join fact."""
    job = "star_build_sql"
    staging = persisted(renumbered_exports(spark, folder, job))
    names = ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "dim_date"]
    dims = write_dimensions(spark, job, staging, SQL_DIMENSIONS, names)
    fact = write_and_read(join_fact(staging, dims), output(spark, job, "fact_sales"))
    staging.unpersist()
    uniques = [
        unique_violations(dim.select(col), [col]).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"), F.col("n").cast("long"),
        )
        for (spec, dim), name in zip(dims, names)
        for col in spec.unique
    ]
    write_table(union_all(uniques), output(spark, job, "unique_check"))
    refs = [(spec.key, dim, spec.key) for spec, dim in dims]
    write_table(foreign_key_violations(fact, "sale_id", refs), output(spark, job, "foreign_key_check"))
    rejects = spark.read.parquet(output(spark, job, "load_rejects"))
    tables = [("staging", staging)] + [(name, dim) for (_, dim), name in zip(dims, names)]
    return row_counts(tables + [("fact_sales", fact), ("load_rejects", rejects)])
