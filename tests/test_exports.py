"""CSV export jobs checked against a brute-force parse with Python's csv module,
on the real exports and on made-up bodies with awkward quoting."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stellate.plans import exports
from stellate.schemas import STAGING_COLUMNS, STAGING_FIELDS
from stellate.sources.csv_exports import scan_text, typed_lines
from stellate.sources.tables import table_path

from .conftest import same_rows, tables_folder

FOLDERS = ["sf0.01", "odd"]


def py_records(body: str) -> list[list]:
    text = body[1:] if body.startswith("﻿") else body
    return list(csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL))


def exports_table(folder: str) -> list[tuple[str, str]]:
    t = pq.read_table(table_path(tables_folder(folder), "csv_exports")).to_pylist()
    return [(r["file_name"], r["body"]) for r in t]


def py_convert(text, dtype):
    """Brute-force staging conversion: (value, failed)."""
    kind = dtype.simpleString()
    if kind == "string" or text is None:
        return text, False
    if kind == "int":
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
            return int(text), False
        return None, True
    if kind.startswith("decimal"):
        precision, scale = map(int, kind[8:-1].split(","))
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
            value = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
            if abs(value) < Decimal(10) ** (precision - scale):
                return value, False
        return None, True
    if kind == "date":
        for pattern, fmt in ((r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"), (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")):
            if re.fullmatch(pattern, text):
                try:
                    return dt.datetime.strptime(text, fmt).date(), False
                except ValueError:
                    return None, True
        return None, True
    raise TypeError(kind)


def py_typed(folder):
    accepted, failures = [], {name: 0 for name in STAGING_COLUMNS}
    for name, body in exports_table(folder):
        for line_no, rec in enumerate(py_records(body)[1:], start=1):
            if len(rec) != len(STAGING_FIELDS):
                continue
            row, bad = [], False
            for (col, dtype), cell in zip(STAGING_FIELDS, rec):
                value, failed = py_convert(cell, dtype)
                failures[col] += failed
                bad |= failed
                row.append(value)
            if not bad:
                accepted.append(tuple(row))
    return accepted, failures


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_text_matches_csv_module(spark, folder):
    expected = []
    for name, body in exports_table(folder):
        for line_no, rec in enumerate(py_records(body)[1:], start=1):
            cells = [c or "" for c in rec[:50]] + [""] * max(0, 50 - len(rec))
            expected.append((name, line_no, *cells))
    actual = [tuple(r) for r in exports.csv_scan_text(spark, tables_folder(folder)).collect()]
    assert same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_and_failure_counts_match_brute_force(spark, folder):
    accepted, failures = py_typed(folder)
    loaded = [tuple(r) for r in exports.csv_load(spark, tables_folder(folder)).collect()]
    assert same_rows(loaded, accepted)
    report = {r.column_name: r.failed for r in exports.coerce_types_report(spark, tables_folder(folder)).collect()}
    assert report == failures


@pytest.mark.parametrize("folder", FOLDERS)
def test_renumber_follows_load_order(spark, folder):
    staging = exports.staging_renumber(spark, tables_folder(folder))
    ids = sorted(r.id for r in staging.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    loaded = exports.csv_load(spark, tables_folder(folder)).count()
    assert len(ids) == loaded


def test_header_check(spark):
    report = exports.csv_header_check(spark, tables_folder("sf0.01")).collect()
    for r in report:
        assert r.header_ok and r.bad_width == 0 and r.data_lines > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_messages_match_json_dumps(spark, folder):
    expected = []
    seq = 0
    for name, body in sorted(exports_table(folder)):
        recs = py_records(body)
        header = [h or "" for h in recs[0]] if recs else []
        for line_no, rec in enumerate(recs[1:], start=1):
            seq += 1
            cells = [c or "" for c in rec] + [""] * len(header)
            expected.append((seq, name, line_no, json.dumps(dict(zip(header, cells)))))
    actual = [tuple(r) for r in exports.csv_to_messages(spark, tables_folder(folder)).collect()]
    assert same_rows(actual, expected)


# Made-up export bodies with the awkward cases: BOM, CRLF, quoted commas,
# doubled quotes, quoted line breaks, quoted and unquoted empties, a stray
# quote inside an unquoted field, a bad integer and a three-decimal price.
AWKWARD = [
    ("x/a.csv", "﻿h1,h2\r\n" + ",".join(["1"] + ['"a,b"'] + ['"say ""hi"""'] + ["3"] + [""] * 46) + "\r\n"),
    ("x/a (2).csv", "h\n" + ",".join(["2", '"line\nbreak"', '""', "abc"] + ["x"] * 46) + "\n"),
    ("x/a (10).csv", "h\n" + ",".join(["3", 'o"k', "z", "4"] + [""] * 13 + ["1.005"] + [""] * 32)),
    ("x/b.csv", "only,a,header\n"),
    ("x/c.csv", ""),
    ("y/d.csv", "h\n" + ",".join(["4", '"ab"cd', '"e,f"g'] + ["z"] * 47) + "\n"),
]


def test_awkward_bodies_match_csv_module(spark):
    df = spark.createDataFrame(AWKWARD, "file_name string, body string")
    expected = []
    for name, body in AWKWARD:
        for line_no, rec in enumerate(py_records(body)[1:], start=1):
            cells = [c or "" for c in rec[:50]] + [""] * max(0, 50 - len(rec))
            expected.append((name, line_no, *cells))
    actual = [tuple(r) for r in scan_text(df).collect()]
    assert same_rows(actual, expected)


def test_awkward_bodies(spark):
    df = spark.createDataFrame(AWKWARD, "file_name string, body string")
    text = {(r.file_name, r.line_number): r for r in scan_text(df).collect()}
    assert set(text) == {("x/a.csv", 1), ("x/a (2).csv", 1), ("x/a (10).csv", 1), ("y/d.csv", 1)}
    assert text[("y/d.csv", 1)].customer_first_name == "abcd"
    assert text[("y/d.csv", 1)].customer_last_name == "e,fg"
    assert text[("x/a.csv", 1)].customer_first_name == "a,b"
    assert text[("x/a.csv", 1)].customer_last_name == 'say "hi"'
    assert text[("x/a (2).csv", 1)].customer_first_name == "line\nbreak"
    assert text[("x/a (10).csv", 1)].customer_first_name == 'o"k'
    typed = {r.file_name: r for r in typed_lines(df).collect()}
    assert typed["x/a.csv"].reject_reason is None and typed["x/a.csv"].customer_age == 3
    assert typed["x/a.csv"].customer_postal_code is None
    assert "customer_age" in typed["x/a (2).csv"].reject_reason
    assert typed["x/a (2).csv"].customer_last_name == ""
    assert typed["x/a (10).csv"].product_price == Decimal("1.01")
    expected_order = ["x/a.csv", "x/a (2).csv", "x/a (10).csv", "y/d.csv"]
    from stellate.sources.csv_exports import renumber

    ok = typed_lines(df).where(F.col("reject_reason").isNull()).drop("reject_reason", "width")
    numbered = {r.file_name: r.id for r in renumber(ok).collect()}
    assert [f for f, _ in sorted(numbered.items(), key=lambda kv: kv[1])] == [f for f in expected_order if f in numbered]


def test_rejected_lines_are_written_and_strict_mode_fails(spark, tmp_path):
    from stellate.operators.checks import IntegrityError
    from stellate.plans.common import output

    # Made-up export: the second data line has 'abc' as an age.
    good = ",".join(["1", "Ann"] + [""] * 48)
    bad = ",".join(["2", "Bob", "Lee", "abc"] + [""] * 46)
    folder = tmp_path / "tables"
    spark.createDataFrame([("e/x.csv", f"h\n{good}\n{bad}\n")], "file_name string, body string").write.parquet(
        str(folder / "csv_exports.parquet")
    )
    loaded = exports.csv_load(spark, str(folder))
    assert [r.id for r in loaded.collect()] == [1]
    rejects = spark.read.parquet(output(spark, "csv_load", "load_rejects")).collect()
    assert [(r.file_name, r.line_number) for r in rejects] == [("e/x.csv", 2)]
    assert "customer_age" in rejects[0].reason
    with pytest.raises(IntegrityError):
        exports.csv_load(spark, str(folder), strict=True)


def test_exports_reach_the_stream_tables(spark):
    from stellate.plans.exports import csv_to_messages
    from stellate.plans.stream import stream_build_exports

    rows = {r.table_name: r.row_count for r in stream_build_exports(spark, tables_folder("odd")).collect()}
    assert rows["topic"] == csv_to_messages(spark, tables_folder("odd")).count() > 0
    assert rows["message_rejects"] + rows["raw_fact_sales"] == rows["topic"]
    assert rows["dim_seller"] + rows["dim_store"] + rows["dim_supplier"] + rows["unique_rejects"] == 3 * rows["raw_fact_sales"]


def test_sql_star_equals_its_parts_and_can_be_repeated(spark):
    import duckdb

    from stellate.plans.common import output
    from stellate.plans.exports import star_build_sql
    from stellate.plans.sql_text import dimension_sql
    from stellate.plans.star import FACT_PROFILE_COMPARE_SQL
    from stellate.schemas import SQL_DIMENSIONS

    found = {r.table_name: r.row_count for r in star_build_sql(spark, tables_folder("odd")).collect()}
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW mock_data AS SELECT * FROM read_parquet('{output(spark, 'star_build_sql', 'staging')}/*.parquet')")
    count = lambda sql: duck.execute(f"SELECT count(*) FROM ({sql}) t").fetchall()[0][0]
    expected = {spec.name: count(dimension_sql(spec)) for spec in SQL_DIMENSIONS}
    joined = {row[0]: row[1] for row in duck.execute(FACT_PROFILE_COMPARE_SQL).fetchall()}
    rejected = typed_lines(spark.read.parquet(table_path(tables_folder("odd"), "csv_exports"))).where("reject_reason is not null")
    expected |= {"staging": count("SELECT * FROM mock_data"), "fact_sales": joined["join"], "load_rejects": rejected.count()}
    assert found == expected
    assert {r.table_name: r.row_count for r in star_build_sql(spark, tables_folder("odd")).collect()} == found
