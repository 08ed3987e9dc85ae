"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from provender.queries.statements import SQL_DIR, SqlStatementRegistry
from provender.sources.schemas import (
    AMOUNT,
    DATE,
    LANDED_CSV_LINES_SCHEMA,
    PLANNING_SCHEMAS,
    SOURCE_SCHEMAS,
)

SCHEMAS = {
    **SOURCE_SCHEMAS,
    **PLANNING_SCHEMAS,
    "landed_csv_lines": LANDED_CSV_LINES_SCHEMA,
}
STATEMENTS = SqlStatementRegistry(SQL_DIR)


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from rows, using the named table's schema.

    Missing values are null, and ``row_no`` defaults to the 1-based row position.
    """

    def coerce(value, data_type):
        if value is not None and data_type == AMOUNT:
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if data_type == DATE and isinstance(value, str)
            else value
        )

    schema = SCHEMAS[table_name]
    numbered = [{"row_no": row_no, **row} for row_no, row in enumerate(rows, start=1)]
    records = [
        {f.name: coerce(row.get(f.name), f.dataType) for f in schema}
        for row in numbered
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame from rows using ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each table as a Parquet file and return the directory path for use as job input."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB, with the directory's Parquet tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(statement)


def expected_rows(data_dir: str, query_name: str, columns: str = "*") -> list[tuple]:
    """Run the named reference SQL statement in DuckDB and return its rows."""
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({STATEMENTS.select(query_name)})"
    ).fetchall()


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    sorted_actual = _sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    sorted_expected = _sorted(expected)
    assert len(sorted_actual) == len(
        sorted_expected
    ), f"{len(sorted_actual)} rows instead of {len(sorted_expected)}: {sorted_actual[:5]}"
    for row, expected_row in zip(sorted_actual, sorted_expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the result has the same columns and rows as the SQL statement's output."""
    expected = run_sql(data_dir, statement)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def part_files(output_dir: str | Path) -> list[Path]:
    """List the part files in a Spark output directory, sorted by name."""
    return sorted(Path(output_dir).glob("part-*"))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def _sorted(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 5) if isinstance(v, float) else v) for v in row]

    return sorted(
        (tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows),
        key=sort_key,
    )


def _values_match(left, right) -> bool:
    if left is not None and right is not None and float in (type(left), type(right)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
