"""Plan shape: no Python evaluation and no Cartesian product in the warehouse plans,
filters and pruning reaching the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from stellate.operators.facts import enrich_fact, lookup_fact
from stellate.operators.marts import key_totals_all
from stellate.plans.marts import stored_star
from stellate.schemas import BATCH_DIMENSIONS
from stellate.sources.tables import read_table

from .conftest import tables_folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_fact_plan_stays_in_the_jvm(spark):
    staging = read_table(spark, tables_folder("sf0.01"), "mock_data")
    dims = [(spec, read_table(spark, tables_folder("sf0.01"), "wh_" + spec.name[4:])) for spec in BATCH_DIMENSIONS]
    dims = [(s, d.withColumnRenamed("product_pet_category", "pet_category")) for s, d in dims]
    text = plan(lookup_fact(staging, dims, F.monotonically_increasing_id()))
    assert "EvalPython" not in text and "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text


def test_mart_totals_read_only_needed_columns(spark):
    fact, dims = stored_star(spark, tables_folder("sf0.01"))
    text = plan(key_totals_all(fact, ["product_id", "customer_id"]))
    assert "EvalPython" not in text
    assert "ReadSchema: struct<customer_id:bigint,product_id:bigint,sale_quantity:int" in text


def test_enrichment_has_no_shuffle_of_the_fact(spark):
    fact, dims = stored_star(spark, tables_folder("sf0.01"))
    text = plan(enrich_fact(fact, dims))
    assert "SortMergeJoin" not in text and "EvalPython" not in text


def test_dimension_numbering_has_no_window_over_rows(spark):
    from stellate.operators.dimensions import extract_dimensions
    from stellate.schemas import BATCH_DIMENSIONS

    staging = read_table(spark, tables_folder("sf0.01"), "mock_data")
    dims = extract_dimensions(staging, BATCH_DIMENSIONS)
    for dim in dims:
        text = plan(dim)
        assert "Window" not in text and "EvalPython" not in text


def test_decoding_and_parsing_stay_in_the_jvm(spark):
    from stellate.plans.messages import decode_messages
    from stellate.sources.csv_exports import typed_lines

    messages = read_table(spark, tables_folder("sf0.01"), "sale_messages")
    assert "EvalPython" not in plan(decode_messages(messages))
    exports = read_table(spark, tables_folder("sf0.01"), "csv_exports")
    assert "EvalPython" not in plan(typed_lines(exports))
