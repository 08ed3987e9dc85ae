"""Explicit schemas for the source tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
AMOUNT = DecimalType(18, 4)
TOTAL = DecimalType(38, 4)

# A SKU is one brand (a product) from one vendor. An order number is unique only within a vendor.
SKU_KEY = ["vendor_number", "brand"]
ORDER_KEY = ["vendor_number", "po_number"]
STORE_BRAND_KEY = ["store", "brand"]


def table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


PURCHASES_SCHEMA = table_schema(
    row_no=BIGINT,
    inventory_id=STRING,
    store=BIGINT,
    vendor_number=BIGINT,
    vendor_name=STRING,
    brand=BIGINT,
    description=STRING,
    po_number=BIGINT,
    po_date=DATE,
    receiving_date=DATE,
    invoice_date=DATE,
    pay_date=DATE,
    purchase_price=AMOUNT,
    quantity=AMOUNT,
    dollars=AMOUNT,
    classification=INT,
)

STORE_SALES_SCHEMA = table_schema(
    row_no=BIGINT,
    inventory_id=STRING,
    store=BIGINT,
    brand=BIGINT,
    description=STRING,
    sales_quantity=AMOUNT,
    sales_dollars=AMOUNT,
    sales_price=AMOUNT,
    sales_date=DATE,
    volume=AMOUNT,
    classification=INT,
    excise_tax=AMOUNT,
    vendor_no=BIGINT,
    vendor_name=STRING,
)

PURCHASE_PRICES_SCHEMA = table_schema(
    row_no=BIGINT,
    brand=BIGINT,
    description=STRING,
    price=AMOUNT,
    package_size=STRING,
    volume=STRING,
    vendor_number=BIGINT,
    purchase_price=AMOUNT,
)

VENDOR_INVOICE_SCHEMA = table_schema(
    row_no=BIGINT,
    vendor_number=BIGINT,
    vendor_name=STRING,
    po_number=BIGINT,
    quantity=AMOUNT,
    dollars=AMOUNT,
    freight=AMOUNT,
    approval=STRING,
)

INVENTORY_SCHEMA = table_schema(
    row_no=BIGINT,
    inventory_id=STRING,
    store=BIGINT,
    brand=BIGINT,
    description=STRING,
    on_hand=AMOUNT,
    price=AMOUNT,
)

LANDED_CSV_LINES_SCHEMA = table_schema(
    file_id=BIGINT, line_no=BIGINT, source_name=STRING, line_text=STRING
)
# Bitmap of landed lines: bit n of ``lines`` represents line 64 * ``chunk`` + n of the file.
LINE_BITMAP_SCHEMA = table_schema(file_id=BIGINT, chunk=BIGINT, lines=BIGINT)

SOURCE_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "store_sales": STORE_SALES_SCHEMA,
    "purchase_prices": PURCHASE_PRICES_SCHEMA,
    "vendor_invoice": VENDOR_INVOICE_SCHEMA,
    "begin_inventory": INVENTORY_SCHEMA,
    "end_inventory": INVENTORY_SCHEMA,
}

# Columns required by the rebuild. An export missing any of them is rejected.
REQUIRED_COLUMNS = {
    "purchases": [
        *("vendor_number", "vendor_name", "brand", "description", "po_number"),
        *("po_date", "receiving_date", "purchase_price", "quantity", "dollars"),
    ],
    "store_sales": [
        *("vendor_no", "vendor_name", "brand", "description", "sales_date"),
        *("sales_quantity", "sales_dollars", "sales_price", "excise_tax"),
    ],
    "purchase_prices": ["brand", "description", "price", "volume"],
    "vendor_invoice": ["vendor_number", "vendor_name", "freight"],
    "begin_inventory": ["brand", "on_hand", "price"],
    "end_inventory": ["brand", "on_hand", "price"],
}

# Optional planning tables. In both, the latest row for a key supersedes earlier ones.
PLANNING_SCHEMAS = {
    "vendor_terms": table_schema(
        row_no=BIGINT,
        vendor_number=BIGINT,
        payment_days=INT,
        return_limit_pct=AMOUNT,
        restocking_fee_pct=AMOUNT,
    ),
    "vendor_quotes": table_schema(
        row_no=BIGINT,
        vendor_number=BIGINT,
        brand=BIGINT,
        unit_cost=AMOUNT,
        max_units=AMOUNT,
    ),
}

# The primary monetary column of each source table.
AMOUNT_COLUMNS = {
    "purchases": "dollars",
    "store_sales": "sales_dollars",
    "purchase_prices": "price",
    "vendor_invoice": "dollars",
    "begin_inventory": "price",
    "end_inventory": "price",
}

# Exported table and column names that differ from ours by more than case or underscores.
_EXPORTED_TABLE_NAMES = {"store_sales": "sales"}
_EXPORTED_COLUMN_NAMES = {"package_size": "Size"}


def get_export_name(table_name: str) -> str:
    """Return the name under which a source table is exported."""
    return _EXPORTED_TABLE_NAMES.get(table_name, table_name)


def normalize_header_name(name: str) -> str:
    """Trim, lowercase and remove underscores, so that ``PONumber`` matches ``po_number``."""
    return name.strip().replace("_", "").lower()


def get_header_aliases(column_name: str) -> list[str]:
    """Return the normalized header names that map to a column, in order of preference."""
    aliases = [column_name, _EXPORTED_COLUMN_NAMES.get(column_name)]
    return [normalize_header_name(alias) for alias in aliases if alias]
