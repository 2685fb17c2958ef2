"""CSV exports held as (file_name, body) rows: scanning, typed loading and load order.

Every export is parsed where it lies, one row per file, into one row per
data line; very long ones are split by many tasks. Nothing is collected. Fields map to the 50 staging columns by
position and the header is skipped whatever it says.

* ``scan_text``: the cells as text, empty cells as ''.
* ``typed_lines``: the cells converted to staging types, with a reject
  reason per line (wrong width, or columns whose values do not convert).
* ``renumber``: accepted rows numbered 1..N in load order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.coerce import convert, failed
from ..functions.csv_split import all_records
from ..functions.csv_text import field_values, fields, raw_fields, records
from ..operators.keys import dense_key
from ..schemas import STAGING_COLUMNS, STAGING_FIELDS

WIDTH = len(STAGING_FIELDS)


def data_lines(exports: DataFrame) -> DataFrame:
    """(file_name, line_number, fields): one row per data line, line_number from 1 after the header."""
    lines = all_records(exports)
    return lines.where(F.col("pos") > 0).select(
        "file_name", F.col("pos").cast("int").alias("line_number"), fields(F.col("record")).alias("fields")
    )


def scan_text(exports: DataFrame) -> DataFrame:
    """file_name, line_number and the 50 staging columns as text, as written ('' when empty or missing)."""
    lines = data_lines(exports)
    cells = [F.coalesce(F.get(F.col("fields"), i)["value"], F.lit("")).alias(name) for i, name in enumerate(STAGING_COLUMNS)]
    return lines.select("file_name", "line_number", *cells)


def _cell_text(i: int) -> Column:
    """Field i as loaded: unquoted empty is NULL, quoted empty is ''."""
    f = F.get(F.col("fields"), i)
    return F.when(f["quoted"], f["value"]).when(f["value"] != F.lit(""), f["value"])


def typed_lines(exports: DataFrame) -> DataFrame:
    """Data lines with typed staging columns, ``width`` and ``reject_reason`` (NULL when accepted)."""
    lines = data_lines(exports).withColumn("width", F.size("fields"))
    values = []
    failures = []
    for i, (name, dtype) in enumerate(STAGING_FIELDS):
        text = _cell_text(i)
        value = convert(text, dtype)
        values.append(value.alias(name))
        if not isinstance(dtype, T.StringType):
            failures.append(F.when(failed(text, value, dtype, empty_fails=True), F.lit(name)))
    bad = F.concat_ws(",", *failures)
    reason = (
        F.when(F.col("width") != WIDTH, F.concat(F.lit(f"expected {WIDTH} fields, found "), F.col("width").cast("string")))
        .when(bad != F.lit(""), F.concat(F.lit("does not convert: "), bad))
    )
    return lines.select("file_name", "line_number", "width", *values, reason.alias("reject_reason"))


def failure_counts(exports: DataFrame) -> DataFrame:
    """(column_name, failed): per staging column, fields of full-width lines that do not convert."""
    lines = data_lines(exports).where(F.size("fields") == WIDTH)
    sums = []
    for i, (name, dtype) in enumerate(STAGING_FIELDS):
        text = _cell_text(i)
        flag = failed(text, convert(text, dtype), dtype, empty_fails=True)
        sums.append(F.coalesce(F.sum(flag.cast("long")), F.lit(0)).alias(name))
    totals = lines.agg(*sums)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("long").alias("failed")) for name in STAGING_COLUMNS
    ]))
    return totals.select(rows.alias("r")).select("r.column_name", "r.failed")


def header_report(exports: DataFrame) -> DataFrame:
    """Per file: header_ok (the header equals the staging names), data_lines and bad_width."""
    recs = exports.select("file_name", records(F.col("body")).alias("recs"))
    expected = F.array(*[F.lit(c) for c in STAGING_COLUMNS])
    data = F.slice(F.col("recs"), 2, F.greatest(F.size("recs") - 1, F.lit(0)))
    widths = F.transform(data, lambda r: F.size(raw_fields(r)))
    return recs.select(
        "file_name",
        F.coalesce((F.size("recs") > 0) & (field_values(F.get(F.col("recs"), 0)) == expected), F.lit(False)).alias("header_ok"),
        F.size(data).cast("long").alias("data_lines"),
        F.size(F.filter(widths, lambda w: w != WIDTH)).cast("long").alias("bad_width"),
    )


def load_order(file_name: Column) -> list[Column]:
    """Sort key of files in load order: folder, unnumbered name first, then (n), then the whole name."""
    folder = F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    number = F.regexp_extract(base, r"\(([0-9]+)\)", 1)
    n = F.when(number != F.lit(""), number.try_cast("decimal(38,0)"))
    return [folder.asc(), n.asc_nulls_first(), file_name.asc()]


def renumber(rows: DataFrame, column: str = "id") -> DataFrame:
    """Replace ``column`` with 1..N over ``rows`` in load order (files, then line_number).

    (file, line_number) is a total order, so the distributed ``dense_key``
    numbers the rows directly; a large file's lines are range partitioned
    across tasks like any others.
    """
    order = [*load_order(F.col("file_name")), F.col("line_number").asc()]
    numbered = dense_key(rows.drop(column), "_load_pos", order)
    return numbered.select(
        *[F.col("_load_pos").cast("int").alias(column) if c == column else F.col(c) for c in rows.columns]
    )
