"""The four-row case that separates the inner-join fact from the lookup fact.

The rows are made up for this test. Two files' worth of sales are stored in
load order; names collide across members on purpose.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stellate.plans import star, warehouse
from stellate.schemas import STAGING_FIELDS, STAGING_SCHEMA

D = Decimal
FILLER = {
    "customer_first_name": "Ann", "customer_last_name": "Lee", "customer_age": 30, "customer_postal_code": "01000",
    "customer_pet_type": "cat", "customer_pet_name": "Tom", "customer_pet_breed": "Tabby",
    "seller_first_name": "Sam", "seller_last_name": "Roe", "seller_email": "sam@example.com",
    "seller_country": "FR", "seller_postal_code": "02000", "product_quantity": 5,
    "sale_customer_id": 1, "sale_seller_id": 1, "sale_product_id": 1, "store_location": "Unit 1",
    "store_city": "Paris", "store_state": "IDF", "store_country": "FR", "store_phone": "555-0100",
    "pet_category": "Cats", "product_weight": D("1.00"), "product_color": "Red", "product_size": "Small",
    "product_brand": "Acme", "product_material": "Steel", "product_description": "Item",
    "product_release_date": dt.date(2020, 1, 1), "product_expiry_date": dt.date(2025, 1, 1),
    "supplier_name": "Supply One", "supplier_contact": "Kim", "supplier_email": "kim@example.com",
    "supplier_phone": "555-0200", "supplier_address": "Dock 1", "supplier_city": "Lyon", "supplier_country": "FR",
}
VARYING = [
    (1, "a@example.com", "FR", "Leash", "Toy", D("10.00"), D("4.50"), 10, "North", "n1@example.com",
     dt.date(2021, 1, 5), 2, D("20.00")),
    (2, "b@example.com", "DE", "Leash", "Toy", D("12.00"), D("4.50"), 10, "North", "n2@example.com",
     dt.date(2021, 1, 20), 1, D("12.00")),
    (1, "a@example.com", "FR", "Leash", "Cage", D("30.00"), D("3.00"), 4, "South", "s@example.com",
     dt.date(2021, 2, 1), 1, D("30.00")),
    (2, None, "US", "Bowl", "Food", D("5.00"), D("5.00"), 2, "South", "s@example.com",
     dt.date(2021, 2, 1), 3, D("15.00")),
]
VARYING_NAMES = ["id", "customer_email", "customer_country", "product_name", "product_category", "product_price",
                 "product_rating", "product_reviews", "store_name", "store_email", "sale_date", "sale_quantity",
                 "sale_total_price"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = []
    for values in VARYING:
        row = dict(FILLER)
        row.update(zip(VARYING_NAMES, values))
        rows.append(tuple(row[name] for name, _ in STAGING_FIELDS))
    path = tmp_path_factory.mktemp("golden")
    spark.createDataFrame(rows, STAGING_SCHEMA).coalesce(1).write.parquet(str(path / "mock_data.parquet"))
    return str(path)


def test_dimension_sizes(spark, folder):
    sizes = {
        "customer": star.dim_customer(spark, folder).count(),
        "seller": star.dim_seller(spark, folder).count(),
        "catalog": star.dim_product_catalog(spark, folder).count(),
        "product": star.dim_product(spark, folder).count(),
        "store": star.dim_store(spark, folder).count(),
        "supplier": star.dim_supplier(spark, folder).count(),
        "date": star.dim_date(spark, folder).count(),
    }
    assert sizes == {"customer": 3, "seller": 1, "catalog": 3, "product": 4, "store": 3, "supplier": 1, "date": 3}


def test_join_fact_multiplies(spark, folder):
    fact = star.fact_join(spark, folder)
    rows, total = fact.agg(F.count(F.lit(1)), F.sum("sale_total_price")).first()
    assert (rows, total) == (10, D("188.00"))
    assert fact.select("sale_id").distinct().count() == 10


def test_lookup_fact_keys(spark, folder):
    fact = star.fact_lookup(spark, folder).orderBy("sale_id").collect()
    assert [r.sale_id for r in fact] == [1, 2, 3, 4]
    assert [r.product_id for r in fact] == [4, 4, 4, 1]
    assert [r.store_id for r in fact] == [2, 2, 3, 3]
    assert [r.customer_id for r in fact] == [2, 3, 2, 1]
    assert sum(r.sale_total_price for r in fact) == D("77.00")


def test_join_fanout_counts(spark, folder):
    report = {r.sale_pos: r.fact_rows for r in star.join_fanout_report(spark, folder).collect()}
    assert report == {1: 4, 2: 4, 3: 2, 4: 0}


def test_staging_marts(spark, folder):
    product = {tuple(r) for r in warehouse.mart_product_staging(spark, folder).collect()}
    assert product == {(1, "Bowl", "Food", 15.0, 3, 5.0, 2.0), (4, "Leash", "Toy", 62.0, 4, 4.5, 10.0)}
    customer = {tuple(r) for r in warehouse.mart_customer_staging(spark, folder).collect()}
    assert customer == {(1, "US", 15.0, 15.0), (2, "FR", 50.0, 25.0), (3, "DE", 12.0, 12.0)}
    time = {tuple(r) for r in warehouse.monthly_revenue_staging(spark, folder).collect()}
    assert time == {(2021, 1, 32.0, 16.0), (2021, 2, 45.0, 22.5)}
    store = {(r.store_id, r.revenue, r.avg_check) for r in warehouse.mart_store_staging(spark, folder).collect()}
    assert store == {(2, 32.0, 16.0), (3, 45.0, 22.5)}
    supplier = {(r.supplier_id, r.revenue, r.avg_price) for r in warehouse.mart_supplier_staging(spark, folder).collect()}
    assert supplier == {(1, 77.0, 14.25)}
    quality = {tuple(r) for r in warehouse.mart_quality_staging(spark, folder).collect()}
    assert quality == {(1, "Bowl", 5.0, 1, 2.0), (4, "Leash", 4.5, 3, 10.0)}


def test_star_and_marts_counts(spark, folder):
    counts = {r.table_name: r.row_count for r in warehouse.star_and_marts_batch(spark, folder).collect()}
    assert counts["fact_sales"] == 4
    assert counts["mart_time"] == 2
    assert counts["mart_product"] == 2
