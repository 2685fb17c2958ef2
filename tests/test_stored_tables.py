"""Stored tables that outlive a run, and the jobs that add to them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stellate.operators.baskets import companions
from stellate.plans import increments, star
from stellate.plans.common import SALE_POSITION, staging_with_position
from stellate.schemas import BATCH_DIMENSIONS
from stellate.sources.ranges import range_conditions, scan_ranges
from stellate.sources.stored_tables import StoredTable

from .conftest import tables_folder


def values(table):
    return sorted(r.n for r in table.read().collect())


def failing(spark):
    """Rows of which the last cannot be computed, as in a run that breaks while it writes."""
    return spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).cast("long").alias("n"))


def test_a_broken_run_leaves_the_old_rows(spark, tmp_path):
    rows = lambda *n: spark.createDataFrame([(k,) for k in n], "n long")
    table = StoredTable(spark, str(tmp_path / "t"))
    assert table.read() is None and table.history() == []
    table.replace(rows(1, 2), "a")
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing(spark), "b")
    with pytest.raises(Exception, match="made-up failure"):
        table.append(failing(spark), "b")
    assert values(table) == [1, 2] and not table.has("b")
    # The repeated run adds once, however often it is repeated; another run adds again.
    for run in ("b", "b", "c"):
        table.append(rows(2, 3), run)
    assert values(table) == [1, 2, 2, 2, 3, 3]
    table.replace(table.read().where("n > 2"), "d")
    assert values(StoredTable(spark, str(tmp_path / "t"))) == [3, 3]
    table.replace(rows(), "e")
    assert values(table) == []


def test_adding_sales_keeps_what_is_stored(spark, tmp_path, monkeypatch):
    folder = tables_folder("odd")
    staging = staging_with_position(spark, folder).cache()
    half = staging.count() // 2
    stored = increments.StoredStar(spark, str(tmp_path))
    stored.build(staging.where(F.col(SALE_POSITION) <= half), "build")
    before = {k: {tuple(r) for r in t.read().collect()} for k, t in stored.dims.items()}
    facts = {tuple(r) for r in stored.fact.read().collect()}
    rest = staging.where(F.col(SALE_POSITION) > half).withColumn("id", (F.col(SALE_POSITION) - half).cast("int"))

    # The first attempt breaks after two dimensions.
    real, calls = increments.new_members, []

    def breaks(*args):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("made-up failure")
        return real(*args)

    monkeypatch.setattr(increments, "new_members", breaks)
    with pytest.raises(RuntimeError):
        stored.add(rest, "load")
    stored.add(rest, "load")
    stored.add(rest, "load")
    for spec in BATCH_DIMENSIONS:
        rows = [tuple(r) for r in stored.dims[spec.key].read().collect()]
        tuples = {tuple(r) for r in staging.select(*spec.staging_columns).distinct().collect()}
        assert before[spec.key] <= set(rows) and len(rows) == len(tuples)
        assert sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))
        assert {r[1 : 1 + len(spec.attributes)] for r in rows} == tuples
    after = [tuple(r) for r in stored.fact.read().collect()]
    assert facts <= set(after) and sorted(r[0] for r in after) == list(range(1, staging.count() + 1))

    # The same sales again are new facts of known members.
    sizes = {k: t.read().count() for k, t in stored.dims.items()}
    stored.add(rest, "once more")
    assert {k: t.read().count() for k, t in stored.dims.items()} == sizes
    assert stored.fact.read().count() == len(after) + rest.count()


def test_star_add_exports(spark):
    folder = tables_folder("odd")
    fact = increments.star_add_exports(spark, folder).cache()
    old = star.fact_lookup(spark, folder)
    accepted = spark.read.parquet(increments.output(spark, "star_add_exports", "staging"))
    assert fact.count() == old.count() + accepted.count() and fact.select("sale_id").distinct().count() == fact.count()
    assert fact.where(F.col("sale_id") <= old.count()).exceptAll(old).isEmpty()
    new = fact.where(F.col("sale_id") > old.count())
    assert new.where(" or ".join(f"{spec.key} is null" for spec in BATCH_DIMENSIONS)).isEmpty()
    assert new.agg(F.sum("sale_total_price")).first() == accepted.agg(F.sum("sale_total_price")).first()


@pytest.mark.parametrize("lower, upper, ranges", [(1, 1_000_000, 10), (5, 5, 3), (-3, 9, 4), (40, 90, 7), (2000, 3000, 2)])
def test_ranges_cover_every_row_once(spark, tmp_path, lower, upper, ranges):
    rows = [(k,) for k in [*range(-5, 60), 7, 7, 900, None, None]]
    spark.createDataFrame(rows, "id int").repartition(3).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    assert sorted(map(tuple, scan_ranges(table, "id", lower, upper, ranges).collect()), key=str) == sorted(rows, key=str)
    assert scan_ranges(table.where("false"), "id", lower, upper, ranges).collect() == []
    assert len(range_conditions("id", lower, upper, ranges)) == min(ranges, upper - lower + 1)


def test_companions_of_buyers_with_many_products(spark):
    rng = random.Random(6)
    rows = [(b, int(rng.paretovariate(0.7)) % 60) for b in range(80) for _ in range(rng.randint(1, 9))]
    rows += [(999, p) for p in range(60)] + [(None, 1), (5, None), (1000, 77)]
    buyers = {}
    for b, p in rows:
        if b is not None and p is not None:
            buyers.setdefault(p, set()).add(b)
    expected = set()
    for p, mine in buyers.items():
        others = [(-len(mine & o) / len(mine | o), -len(mine & o), q) for q, o in buyers.items() if q != p and mine & o]
        expected |= {(p, k, q, -n, -s) for k, (s, n, q) in enumerate(sorted(others)[:5], 1)}
    sales = spark.createDataFrame(rows, "customer_id long, product_id long")
    for part in (7, 1000):
        assert {tuple(r) for r in companions(sales, "customer_id", "product_id", part=part).collect()} == expected
