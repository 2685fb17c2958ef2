"""Column layouts of the wide sales table, the star and the sale messages.

The wide staging table has one row per sale line and 50 flat columns. Every
entity of the star (customer, seller, product, store, supplier, date) is a
slice of those columns. The lists below are the single source of truth for
names, order and types; every operator takes them from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)

# The 50 staging columns in load order, with their types. A CSV export maps
# its fields to these by position.
STAGING_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.IntegerType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", MONEY),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("sale_customer_id", T.IntegerType()),
    ("sale_seller_id", T.IntegerType()),
    ("sale_product_id", T.IntegerType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", MONEY),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", MONEY),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", RATING),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.DateType()),
    ("product_expiry_date", T.DateType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

STAGING_COLUMNS: list[str] = [name for name, _ in STAGING_FIELDS]
STAGING_TYPES: dict[str, T.DataType] = dict(STAGING_FIELDS)
STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS])

# Staging fields a sale message carries but the stream jobs never read.
MESSAGE_IGNORED = ("id", "product_quantity", "sale_customer_id", "sale_seller_id", "sale_product_id")

# The 45 fields the stream jobs decode. Dates stay text on the stream.
MESSAGE_FIELDS: list[tuple[str, T.DataType]] = [
    (name, T.StringType() if isinstance(dtype, T.DateType) else dtype)
    for name, dtype in STAGING_FIELDS
    if name not in MESSAGE_IGNORED
]


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is cut from the wide table.

    ``attributes`` maps each output column to its staging column, in the
    order that defines both the output layout and the surrogate key order.
    ``natural_key`` is the staging column a fact lookup matches on, and
    ``dim_natural_key`` the same value's column in the dimension.
    """

    name: str
    key: str
    attributes: list[tuple[str, str]]
    natural_key: str
    dim_natural_key: str
    unique: tuple[str, ...] = field(default=())

    @property
    def output_columns(self) -> list[str]:
        return [out for out, _ in self.attributes]

    @property
    def staging_columns(self) -> list[str]:
        return [src for _, src in self.attributes]


def _same(*names: str) -> list[tuple[str, str]]:
    return [(n, n) for n in names]


CUSTOMER = DimensionSpec(
    name="dim_customer",
    key="customer_id",
    attributes=_same(
        "customer_first_name", "customer_last_name", "customer_age", "customer_email",
        "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
        "customer_pet_breed",
    ),
    natural_key="customer_email",
    dim_natural_key="customer_email",
    unique=("customer_email",),
)

SELLER = DimensionSpec(
    name="dim_seller",
    key="seller_id",
    attributes=_same(
        "seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code",
    ),
    natural_key="seller_email",
    dim_natural_key="seller_email",
    unique=("seller_email",),
)

# Product with price and stock count as attributes: a new price makes a new row.
PRODUCT = DimensionSpec(
    name="dim_product",
    key="product_id",
    attributes=_same(
        "product_name", "product_category", "product_price", "product_quantity", "pet_category",
        "product_weight", "product_color", "product_size", "product_brand", "product_material",
        "product_description", "product_rating", "product_reviews", "product_release_date",
        "product_expiry_date",
    ),
    natural_key="product_name",
    dim_natural_key="product_name",
)

# Product catalog: price and stock count left out, entity prefix stripped.
PRODUCT_CATALOG = DimensionSpec(
    name="dim_product",
    key="product_id",
    attributes=[
        ("name", "product_name"),
        ("category", "product_category"),
        ("pet_category", "pet_category"),
        ("weight", "product_weight"),
        ("color", "product_color"),
        ("size", "product_size"),
        ("brand", "product_brand"),
        ("material", "product_material"),
        ("description", "product_description"),
        ("rating", "product_rating"),
        ("reviews", "product_reviews"),
        ("release_date", "product_release_date"),
        ("expiry_date", "product_expiry_date"),
    ],
    natural_key="product_name",
    dim_natural_key="name",
)

STORE = DimensionSpec(
    name="dim_store",
    key="store_id",
    attributes=_same(
        "store_name", "store_location", "store_city", "store_state", "store_country", "store_phone",
        "store_email",
    ),
    natural_key="store_name",
    dim_natural_key="store_name",
    unique=("store_email",),
)

SUPPLIER = DimensionSpec(
    name="dim_supplier",
    key="supplier_id",
    attributes=_same(
        "supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
        "supplier_city", "supplier_country",
    ),
    natural_key="supplier_name",
    dim_natural_key="supplier_name",
    unique=("supplier_email",),
)

DATE = DimensionSpec(
    name="dim_date",
    key="date_id",
    attributes=[("date", "sale_date")],
    natural_key="sale_date",
    dim_natural_key="date",
    unique=("date",),
)

# The batch profile's dimensions, in the order the fact lists their keys.
BATCH_DIMENSIONS: list[DimensionSpec] = [CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER, DATE]
# The SQL profile's dimensions: the product catalog replaces the priced product.
SQL_DIMENSIONS: list[DimensionSpec] = [CUSTOMER, SELLER, PRODUCT_CATALOG, STORE, SUPPLIER, DATE]

FACT_KEYS = ["customer_id", "seller_id", "product_id", "store_id", "supplier_id", "date_id"]
FACT_MEASURES = ["sale_quantity", "product_price", "sale_total_price"]
FACT_COLUMNS = ["sale_id", *FACT_KEYS, *FACT_MEASURES]

# Stored star table names and the key column of each.
STAR_TABLE_KEYS: list[tuple[str, str]] = [
    ("wh_customer", "customer_id"),
    ("wh_seller", "seller_id"),
    ("wh_product", "product_id"),
    ("wh_store", "store_id"),
    ("wh_supplier", "supplier_id"),
    ("wh_date", "date_id"),
    ("wh_fact_sale", "sale_id"),
]

# Every table the warehouse reads as input.
INPUT_TABLES = [
    "mock_data", "csv_exports", "sale_messages", "wh_customer", "wh_seller", "wh_product",
    "wh_store", "wh_supplier", "wh_date", "wh_fact_sale",
]
