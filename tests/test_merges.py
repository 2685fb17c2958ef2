"""Exports that repeat earlier ones, and the catalogue that exports are merged into."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from stellate.operators.repeated_lines import file_report, marked_repeats
from stellate.plans import exports, increments, star
from stellate.plans.common import SALE_POSITION, output, staging_with_position
from stellate.schemas import PRODUCT_CATALOG, STAGING_COLUMNS
from stellate.sources.csv_exports import load_order
from stellate.sources.stored_tables import StoredTable

from .conftest import same_rows, tables_folder


def expected_repeats(files):
    """``files`` in load order: name and lines, each a tuple that ends with its revenue."""
    rows, kept = [], []
    for k, (name, lines) in enumerate(files):
        earlier = [(sum(line in set(other) for line in lines), -j) for j, (_, other) in enumerate(files[:k])]
        most, at = max(earlier, default=(0, 0))
        again = [line for line in lines if any(line in other for _, other in files[:k])]
        money = [line[-1] for line in again if line[-1] is not None]
        rows.append((name, len(lines), len(again), float(sum(money)) if money else None, files[-at][0] if most else None))
        kept += [line for line in lines if line not in again]
    return rows, kept


def test_repeats_equal_a_comparison_of_all_files(spark):
    rng = random.Random(8)
    line = lambda: (rng.choice([None, "", "a", "b"]), rng.choice([None, 1, 2, 3]), rng.choice([None, 5, 7]))
    files = [(f"f{k:02}", [line() for _ in range(rng.randint(0, 9))]) for k in range(12)]
    files += [("g1", files[3][1]), ("g2", files[3][1] * 2), ("g3", files[5][1][:2] + files[3][1][:2]), ("g4", [])]
    lines = spark.createDataFrame([(name, *values) for name, rows in files for values in rows], "file_name string, text string, n int, sale_total_price int")
    order = spark.createDataFrame([(k, name) for k, (name, _) in enumerate(files, 1)], "file_no long, file_name string")
    marked = marked_repeats(lines.repartition(3), order, ["text", "n", "sale_total_price"]).cache()
    rows, kept = expected_repeats(files)
    assert same_rows(file_report(marked, order).collect(), rows)
    assert same_rows(marked.where("not repeated").select("text", "n", "sale_total_price").collect(), kept)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_exports_are_loaded_without_repeats(spark, tables):
    folder = tables_folder(tables)
    found = exports.export_repeats(spark, folder).collect()
    loaded = spark.read.parquet(output(spark, "export_repeats", "loaded_lines"))
    columns = [c for c in STAGING_COLUMNS if c != "sale_total_price"] + ["sale_total_price"]
    lines = {}
    for r in loaded.select("file_name", *columns).collect():
        lines.setdefault(r.file_name, []).append(tuple(r)[1:])
    names = [r.file_name for r in spark.read.parquet(f"{folder}/csv_exports.parquet").select("file_name").distinct().orderBy(*load_order(F.col("file_name"))).collect()]
    rows, kept = expected_repeats([(name, lines.get(name, [])) for name in names])
    assert same_rows(found, rows)
    assert same_rows(spark.read.parquet(output(spark, "export_repeats", "staging")).select(*columns).collect(), kept)


def test_catalogue_keeps_the_latest_price(spark, tmp_path):
    folder = tables_folder("odd")
    result = increments.product_catalog_merge(spark, folder)
    found = {tuple(r)[1:14]: (r.product_id, r.price, r.quantity, r.last_sale) for r in result.collect()}
    assert len(found) == result.count()
    attributes = PRODUCT_CATALOG.staging_columns
    exported = spark.read.parquet(output(spark, "product_catalog_merge", "staging"))
    latest = {}
    for step, sales, position in ((0, staging_with_position(spark, folder), SALE_POSITION), (1, exported, "id")):
        for r in sales.collect():
            key = tuple(r[c] for c in attributes)
            sale = ((r.sale_date or datetime.date.min, step, r[position]), r.product_price, r.product_quantity, r.sale_date)
            latest[key] = max(latest.get(key, sale), sale, key=lambda s: s[0])
    assert {k: v[1:] for k, v in found.items()} == {k: v[1:] for k, v in latest.items()}
    first = {tuple(r)[1:]: r.product_id for r in star.dim_product_catalog(spark, folder).collect()}
    assert all(found[k][0] == n for k, n in first.items())
    order = lambda k: tuple((v is not None, v) for v in k)
    added = sorted((k for k in found if k not in first), key=order)
    assert [found[k][0] for k in added] == list(range(len(first) + 1, len(found) + 1))

    catalogue = StoredTable(spark, str(tmp_path / "catalogue"))
    catalogue.replace(result, "before")
    increments.merge_catalogue(catalogue, exported, "id", "again")
    assert same_rows(catalogue.read().collect(), result.collect())
