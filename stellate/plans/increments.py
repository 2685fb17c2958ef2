"""Jobs on stored tables that outlive a run: adding to a star, replacing a dimension,
appending marts, and reading staging in ranges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dimensions import extract_dimensions
from ..operators.facts import lookup_fact
from ..operators.increments import members_of, merged_members, new_members
from ..operators.marts import MART_NAMES
from ..schemas import BATCH_DIMENSIONS, PRODUCT_CATALOG, STAGING_COLUMNS, STORE
from ..sources.ranges import scan_ranges
from ..sources.stored_tables import StoredTable
from ..sources.tables import read_table
from .common import SALE_POSITION, output, persisted, staging_with_position
from .exports import renumbered_exports
from .marts import MART_CUSTOMER_SQL, computed_marts, stored_star
from .sql_text import dimension_sql

FACT = "fact_sales"


def _new_run() -> str:
    return uuid.uuid4().hex


class StoredStar:
    """The batch star in tables that later loads add to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.dims = {spec.key: StoredTable(spark, f"{root}/{spec.name}") for spec in BATCH_DIMENSIONS}
        self.fact = StoredTable(spark, f"{root}/{FACT}")

    def build(self, staging: DataFrame, run: str) -> None:
        """Replace the whole star by that of ``staging``, whose rows hold their load position."""
        for spec, dim in zip(BATCH_DIMENSIONS, extract_dimensions(staging, BATCH_DIMENSIONS)):
            self.dims[spec.key].replace(dim, run)
        dims = [(spec, self.dims[spec.key].read()) for spec in BATCH_DIMENSIONS]
        self.fact.replace(lookup_fact(staging, dims, F.col(SALE_POSITION)), run)

    def add(self, sales: DataFrame, run: str) -> None:
        """Add ``sales``, numbered from 1 by ``id``, to the star.

        Known members and earlier fact rows stay as they are. A run that failed on the way can be
        repeated with the same ``run`` and the same sales: what it has stored is not added again.
        """
        if self.fact.has(run):
            return
        dims = []
        for spec in BATCH_DIMENSIONS:
            table = self.dims[spec.key]
            if not table.has(run):
                table.append(new_members(table.read(), sales, spec), run)
            dims.append((spec, members_of(table.read(), sales, spec)))
        before = self.fact.read().agg(F.max("sale_id")).first()[0] or 0
        self.fact.append(lookup_fact(sales, dims, (F.lit(before) + F.col("id")).cast("long")), run)


def star_add_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star from staging, then add the sales of the CSV exports to it; the whole fact after the load."""
    job = "star_add_exports"
    star = StoredStar(spark, output(spark, job, f"star-{_new_run()}"))
    staging = persisted(staging_with_position(spark, folder))
    star.build(staging, "staging")
    staging.unpersist()
    star.add(renumbered_exports(spark, folder, job), "exports")
    return star.fact.read()


def dim_overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the content of a stored table by the store dimension, twice; the table read back."""
    table = StoredTable(spark, output(spark, "dim_overwrite_table", f"dim_store-{_new_run()}"))
    table.replace(read_table(spark, folder, "wh_store"), "before")
    for run in ("first", "second"):
        [dim] = extract_dimensions(read_table(spark, folder, "mock_data"), [STORE])
        table.replace(dim, run)
    return table.read()


def append_marts(spark: SparkSession, folder: str, root: str, run: str) -> dict[str, StoredTable]:
    """Append the six marts of the stored star to their tables under ``root``; a repeated ``run`` adds nothing twice."""
    tables = {name: StoredTable(spark, f"{root}/{name}") for name in MART_NAMES}
    fact, dims = stored_star(spark, folder)
    marts = computed_marts(fact, dims)
    for name, table in tables.items():
        table.append(marts[name], run)
    return tables


def mart_append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the six marts to stored tables in two runs; the customer mart's table read back."""
    root = output(spark, "mart_append_table", f"marts-{_new_run()}")
    append_marts(spark, folder, root, "first")
    return append_marts(spark, folder, root, "second")["mart_customer"].read()


def staging_scan_ranges(spark: SparkSession, folder: str, lower: int = 1, upper: int = 1_000_000, ranges: int = 10) -> DataFrame:
    """The staging table read in parallel ranges of id; the bounds deal the rows out and never filter them."""
    return scan_ranges(read_table(spark, folder, "mock_data").select(*STAGING_COLUMNS), "id", lower, upper, ranges)


# What the catalogue keeps of a product's latest sale.
LATEST_SALE = {"price": "product_price", "quantity": "product_quantity", "last_sale": "sale_date"}


def merge_catalogue(catalogue: StoredTable, sales: DataFrame, position: str, run: str) -> None:
    """Bring the stored catalogue up to date with ``sales``; readers see it before or after, never in between."""
    if not catalogue.has(run):
        catalogue.replace(merged_members(catalogue.read(), sales, PRODUCT_CATALOG, LATEST_SALE, "last_sale", position), run)


def product_catalog_merge(spark: SparkSession, folder: str) -> DataFrame:
    """A stored catalogue with each product's current price and stock: built from staging, then merged with the CSV exports."""
    job = "product_catalog_merge"
    catalogue = StoredTable(spark, output(spark, job, f"catalogue-{_new_run()}"))
    merge_catalogue(catalogue, staging_with_position(spark, folder), SALE_POSITION, "staging")
    merge_catalogue(catalogue, renumbered_exports(spark, folder, job), "id", "exports")
    return catalogue.read()


DIM_OVERWRITE_TABLE_SQL = dimension_sql(STORE)
STAGING_SCAN_RANGES_SQL = f"SELECT {', '.join(STAGING_COLUMNS)} FROM mock_data"
MART_APPEND_TABLE_SQL = f"({MART_CUSTOMER_SQL}) UNION ALL ({MART_CUSTOMER_SQL})"
