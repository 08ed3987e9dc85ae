"""Parse the raw lines of landed CSV files into typed rows.

A landed line is keyed by ``file_id`` and ``line_no``, and may be delivered more than once.
Every file has its own header on line 1.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from provender.functions.amounts import zero_if_null
from provender.functions.columns import first_match
from provender.functions.parsing import parse_as, split_fields, unquote, nullify_markers
from provender.functions.text import strip
from provender.sources.line_sets import build_line_bitmap
from provender.sources.schemas import (
    AMOUNT,
    BIGINT,
    INT,
    LANDED_CSV_LINES_SCHEMA,
    SOURCE_SCHEMAS,
    STORE_SALES_SCHEMA,
    STRING,
    get_export_name,
    get_header_aliases,
    table_schema,
)
from provender.sources.tables import Sources
from provender.toolkit.combine import broadcast_or_salted_join
from provender.toolkit.workspace import stage_to_parquet

LINE_KEY = ["file_id", "line_no"]

MISSING_HEADER = "missing_header"

REJECTED_LINES_SCHEMA = StructType(
    [*LANDED_CSV_LINES_SCHEMA, *table_schema(reason=STRING)]
)
TYPED_SALES_SCHEMA = table_schema(
    file_id=BIGINT,
    line_no=BIGINT,
    **{
        f.name.replace("vendor_no", "vendor_number"): f.dataType
        for f in STORE_SALES_SCHEMA[1:]
    },
    zeroed_measures=INT,
)

# Sentinel below any ``arrival_order``, for data that predates the first landed file.
MIN_ARRIVAL_ORDER = Decimal(1 - 10**38)

# Measures that default to 0 when missing or unparseable. A missing unit cost stays null.
_PURCHASE_ZERO_FILL_COLUMNS = ["quantity", "dollars"]
_SALES_ZERO_FILL_COLUMNS = [
    "sales_quantity",
    "sales_dollars",
    "sales_price",
    "excise_tax",
]

_FILE_ID_MULTIPLIER = Decimal(10**19)


def is_header() -> Column:
    """Return whether a landed line is its file's header."""
    return F.col("line_no") == 1


def is_blank() -> Column:
    """Return whether a landed line is null or empty. These are neither accepted nor rejected."""
    return F.col("line_text").isNull() | (F.col("line_text") == "")


def is_from_source(table: str) -> Column:
    """Return whether a landed line belongs to the given source table."""
    return F.col("source_name") == get_export_name(table)


def arrival_order() -> Column:
    """Combine ``file_id`` and ``line_no`` into one numeric sort key that replaces ``row_no``."""
    return F.col("file_id") * F.lit(_FILE_ID_MULTIPLIER) + F.col("line_no")


def get_landed_schema(table: str) -> StructType:
    """Return the source table's schema without ``row_no``, which landed files do not supply."""
    return StructType(
        [field for field in SOURCE_SCHEMAS[table] if field.name != "row_no"]
    )


class LandedLineParser:
    """Validate landed lines against their file's header and map fields to the target schema.

    A line is accepted if both it and its header are well formed and have the same field count.
    """

    def __init__(
        self, lines: DataFrame, headers: DataFrame, schema: StructType | None = None
    ):
        self._columns = schema or StructType()
        self._lines = broadcast_or_salted_join(
            lines, self._layouts(headers), ["file_id"], spread_by=["line_no"]
        )

    @classmethod
    def of_all(cls, landed_df: DataFrame) -> LandedLineParser:
        """Create a validation-only parser over the lines of all sources."""
        return cls(landed_df, landed_df.filter(is_header()))

    @classmethod
    def of_table(
        cls, landed_df: DataFrame, table: str, schema: StructType | None = None
    ) -> LandedLineParser:
        """Create a parser for one source table, defaulting to all of its columns."""
        lines = landed_df.filter(is_from_source(table))
        return cls(
            lines, landed_df.filter(is_header()), schema or get_landed_schema(table)
        )

    def settled(self) -> DataFrame:
        """Return the bitmap of lines that need no reprocessing: those whose header is present."""
        return build_line_bitmap(self._lines.filter(F.col("positions").isNotNull()))

    def accepted(self) -> DataFrame:
        """Return one typed row per accepted line. Invalid values become null; the row is kept."""
        names = self._columns.names
        raw_fields = (
            F.get("fields", F.col("positions")[index]) for index in range(len(names))
        )
        typed_columns = {
            f.name: parse_as(F.col(f.name), f.dataType, _clean_field)
            for f in self._columns
        }
        string_columns = [
            field.name for field in self._columns if field.dataType == STRING
        ]
        return (
            self._lines.filter(_is_record() & _matches_header_field_count())
            .dropDuplicates(LINE_KEY)
            .withColumn("fields", _fields())
            .select(
                *LINE_KEY,
                *(field.alias(name) for field, name in zip(raw_fields, names)),
            )
            .withColumns(typed_columns)
            .withColumns(
                {name: nullify_markers(F.col(name)) for name in string_columns}
            )
        )

    def rejected(self) -> DataFrame:
        """Return the deduplicated rejected lines with their rejection reason."""
        reasons = [
            (F.col("positions").isNull(), MISSING_HEADER),
            (F.col("header_fields").isNull(), "malformed_header"),
            (_fields().isNull(), "malformed_line"),
        ]
        return (
            self._lines.filter(_is_record() & ~_matches_header_field_count())
            .withColumn("reason", first_match(reasons, "wrong_field_count"))
            .select(*REJECTED_LINES_SCHEMA.names)
            .dropDuplicates(LINE_KEY)
        )

    def audit(self) -> DataFrame:
        """Count the accepted, rejected, blank and redelivered lines per file."""
        cases = [
            (is_header(), "header"),
            (is_blank(), "blank"),
            (_matches_header_field_count(), "accepted"),
        ]
        outcome = first_match(cases, "rejected")
        counts = [
            F.count_if(F.col("outcome") == name).alias(f"{name}_lines")
            for name in ("accepted", "rejected", "blank")
        ]
        return (
            self._lines.groupBy(
                *LINE_KEY, "source_name", "header_fields", outcome.alias("outcome")
            )
            .agg(F.count("*").alias("deliveries"))
            .groupBy("file_id")
            .agg(
                F.min("source_name").alias("source_name"),
                F.min("header_fields").alias("header_fields"),
                *counts,
                F.sum(F.col("deliveries") - 1).alias("redelivered_rows"),
            )
        )

    def _layouts(self, headers: DataFrame) -> DataFrame:
        """Return each file's header field count and the index of each target column."""
        normalized_names = F.transform(
            _fields(), lambda name: F.lower(F.replace(_clean_field(name), F.lit("_")))
        )

        def find_column_index(column: str) -> Column:
            alias_positions = [
                F.nullifzero(F.array_position("keys", alias))
                for alias in get_header_aliases(column)
            ]
            return (F.coalesce(*alias_positions) - 1).cast("int")

        return (
            headers.select("file_id", "line_text")
            .distinct()
            .withColumn("keys", normalized_names)
            .select(
                "file_id",
                F.array_size("keys").alias("header_fields"),
                F.array(*map(find_column_index, self._columns.names)).alias(
                    "positions"
                ),
            )
        )


def clean_purchases(accepted: DataFrame) -> DataFrame:
    """Fill null quantities and amounts with 0 in accepted purchase lines."""
    return _fill_nulls_with_zero(accepted, _PURCHASE_ZERO_FILL_COLUMNS)


def clean_sales(accepted: DataFrame) -> DataFrame:
    """Count and zero-fill null measures in accepted sales lines, and standardize the vendor key."""
    null_count = sum(
        F.col(name).isNull().cast("int") for name in _SALES_ZERO_FILL_COLUMNS
    )
    sales_df = accepted.withColumn("zeroed_measures", null_count)
    return _fill_nulls_with_zero(sales_df, _SALES_ZERO_FILL_COLUMNS).withColumnRenamed(
        "vendor_no", "vendor_number"
    )


def parse_landed_sources(landed_df: DataFrame) -> Sources:
    """Build the six source tables from accepted lines. A table with no such lines is empty."""

    def load_table(name: str) -> DataFrame:
        df = (
            LandedLineParser.of_table(landed_df, name)
            .accepted()
            .withColumn("row_no", arrival_order())
        )
        return stage_to_parquet(
            df.select(*SOURCE_SCHEMAS[name].names), f"landed-{name}"
        )

    return Sources(landed_df.sparkSession, load_table)


def _clean_field(field: Column) -> Column:
    return strip(unquote(field))


def _is_record() -> Column:
    return ~is_header() & ~is_blank()


def _fields() -> Column:
    return split_fields(F.col("line_text"))


def _matches_header_field_count() -> Column:
    return (F.array_size(_fields()) - F.col("header_fields")).eqNullSafe(0)


def _fill_nulls_with_zero(df: DataFrame, measures: list[str]) -> DataFrame:
    return df.withColumns({name: zero_if_null(name).cast(AMOUNT) for name in measures})
