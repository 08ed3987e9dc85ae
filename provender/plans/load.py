"""Load the CSV exports and the published summary into SQL tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from provender.plans.mart import Mart
from provender.plans.outputs import OutputFolder
from provender.sources.exports import CsvExport, find_exports
from provender.sources.schemas import SOURCE_SCHEMAS
from provender.sources.warehouse import Warehouse
from provender.toolkit.workspace import run_concurrently

_SUMMARY_TABLE = "vendor_summary"


def load_warehouse(
    warehouse: Warehouse, input_dir: str, output_dir: str | None = None
) -> list[str]:
    """Load each export, and the summary if it has been published, into a table of the same name.

    The six sources use their declared schemas; any other export is loaded with string columns.
    Nothing is cleaned or dropped, so a line that does not match its header fails that table's
    load and leaves its existing rows in place. Returns the names of the loaded tables.
    """
    spark = warehouse.spark
    exports = find_exports(spark, input_dir)
    if not exports:
        raise FileNotFoundError(f"There are no CSV exports in {input_dir}")

    def load_export(name: str) -> str:
        export = CsvExport(spark, exports[name], strict=True)
        schema = SOURCE_SCHEMAS.get(name) or export.text_schema()
        return warehouse.publish(export.read(schema), name)

    table_names = run_concurrently(spark, load_export, exports)
    if output_dir and (publisher := OutputFolder(spark, output_dir)).has(
        _SUMMARY_TABLE
    ):
        table_names.append(
            warehouse.publish(publisher.read(_SUMMARY_TABLE), _SUMMARY_TABLE)
        )
    return table_names


def create_session_with_tables(spark: SparkSession, data_dir: str) -> SparkSession:
    """Create an isolated session with temp views for a directory's sources and their summary.

    The source views are backed by their files, so the sources are not copied; the summary is
    materialized.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    mart = (
        Mart.in_folder(session, data_dir)
        .share("purchases_by_sku")
        .share(_SUMMARY_TABLE)
    )
    for name, df in (
        mart.sources.available() | {_SUMMARY_TABLE: mart.vendor_summary}
    ).items():
        df.createTempView(name)
    return session
