"""Jobs keep their tables in a folder that Spark's own settings share with the executors when no other is set."""

from __future__ import annotations

import pytest

from stellate import session
from stellate.catalog import JOBS

from .conftest import tables_folder

JOBS_WITH_TABLES = [
    "conform_mart_types",
    "dim_date",
    "customer_retention",
    "csv_load",
    "customer_master",
    "dim_overwrite_table",
    "dim_customer",
    "customer_scores",
    "demand_forecast",
    "dim_product",
    "dim_product_catalog",
    "dim_sparse_keys",
    "dim_seller",
    "export_repeats",
    "dim_supplier",
    "dim_store",
    "fact_enrich",
    "fact_join",
    "foreign_key_check",
    "fact_lookup",
    "fact_lookup_exact",
    "fact_profile_compare",
    "mart_append_table",
    "json_decode",
]

JOBS_BESIDE_CHECKPOINTS = [
    "customer_retention",
    "csv_load",
    "customer_master",
    "dim_date",
    "dim_overwrite_table",
    "dim_customer",
    "customer_scores",
    "demand_forecast",
    "dim_product",
    "dim_product_catalog",
    "dim_sparse_keys",
    "dim_seller",
    "export_repeats",
    "dim_supplier",
    "dim_store",
    "fact_enrich",
    "fact_join",
    "foreign_key_check",
    "fact_lookup",
    "fact_lookup_exact",
    "fact_profile_compare",
    "mart_append_table",
    "json_decode",
]

JOBS_IN_A_READ_ONLY_FOLDER = [
    "csv_load",
    "customer_master",
    "dim_date",
    "dim_overwrite_table",
    "dim_customer",
    "customer_scores",
    "demand_forecast",
    "dim_product",
    "dim_product_catalog",
    "dim_sparse_keys",
    "dim_seller",
    "export_repeats",
    "dim_supplier",
    "dim_store",
    "fact_enrich",
    "fact_join",
    "foreign_key_check",
    "fact_lookup",
    "fact_lookup_exact",
    "fact_profile_compare",
    "mart_append_table",
    "json_decode",
]


def use_settings(spark, monkeypatch, settings):
    """Lets the test session have only these settings for tables."""
    settings = {session.WAREHOUSE_CONF: None} | settings
    get = spark.conf.get
    monkeypatch.setattr(spark.conf, "get", lambda key, *default: settings[key] if key in settings else get(key, *default))


def count_as_cluster(spark, monkeypatch, settings):
    """Lets the test session count as a cluster's with these settings for tables."""
    use_settings(spark, monkeypatch, settings)
    monkeypatch.setattr(session, "_is_local", lambda _: False)


@pytest.fixture
def warehouse(spark, tmp_path, monkeypatch):
    """The only setting for tables is Spark's warehouse folder."""
    count_as_cluster(spark, monkeypatch, {"spark.sql.warehouse.dir": str(tmp_path)})
    return tmp_path


@pytest.fixture
def checkpoints(spark, tmp_path, monkeypatch):
    """Spark's warehouse folder is the default, which is not shared; the folder for checkpoints is."""
    count_as_cluster(spark, monkeypatch, {"spark.sql.warehouse.dir": f"file:{tmp_path}/spark-warehouse", "spark.checkpoint.dir": f"{tmp_path}/shared"})
    return tmp_path / "shared"


@pytest.fixture
def read_only(spark, tmp_path, monkeypatch):
    """On one machine, Spark's default warehouse folder cannot be made, as in a read-only working folder: a file has its name."""
    (tmp_path / "spark-warehouse").touch()
    use_settings(spark, monkeypatch, {"spark.sql.warehouse.dir": f"file:{tmp_path}/spark-warehouse", "spark.checkpoint.dir": f"{tmp_path}/shared"})
    return tmp_path / "shared"


@pytest.mark.parametrize("job", JOBS_WITH_TABLES)
def test_job_writes_to_the_shared_warehouse(spark, warehouse, job):
    assert JOBS[job](spark, tables_folder("sf0.001")).count() > 0
    assert any((warehouse / "stellate" / job).rglob("*.parquet"))


@pytest.mark.parametrize("job", JOBS_BESIDE_CHECKPOINTS)
def test_job_writes_beside_the_shared_checkpoints(spark, checkpoints, job):
    assert JOBS[job](spark, tables_folder("sf0.001")).count() > 0
    assert any((checkpoints / "stellate" / job).rglob("*.parquet"))
    assert not (checkpoints.parent / "spark-warehouse").exists()


@pytest.mark.parametrize("job", JOBS_IN_A_READ_ONLY_FOLDER)
def test_job_runs_in_a_read_only_folder(spark, read_only, job):
    assert JOBS[job](spark, tables_folder("sf0.001")).count() > 0
    assert any((read_only / "stellate" / job).rglob("*.parquet"))


def test_tables_stay_in_one_folder_when_checkpoints_are_set_in_code():
    context = type("Context", (), {"master": "yarn", "getCheckpointDir": staticmethod(lambda: "hdfs://shop/shared/0b6f")})
    cluster = type("Session", (), {"conf": {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}, "sparkContext": context})
    assert session.warehouse_root(cluster) == "hdfs://shop/shared/stellate"
