"""Jobs that run multiple analyses and write the results as reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.plans import sql_files
from provender.plans.load import create_session_with_tables
from provender.plans.mart import Mart
from provender.plans.outputs import OUTPUTS, OutputFolder
from provender.plans.report import ReportSettings, publish_report
from provender.queries.job import job, resolve_output_dir, forwards_settings_to
from provender.sources.schemas import BIGINT, INT, STRING, empty_table, table_schema
from provender.toolkit.combine import union_by_name
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import run_concurrently

_STATEMENT_RESULTS_SCHEMA = table_schema(
    file_no=INT, statement_no=INT, result_name=STRING, row_count=BIGINT
)


@job
@forwards_settings_to(ReportSettings)
def findings_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Write the five business findings from the outputs, publishing any missing outputs first."""
    publisher = OutputFolder(spark, resolve_output_dir(spark, output_dir))
    if missing := [name for name in OUTPUTS if not publisher.has(name)]:
        mart = Mart.in_folder(spark, data_dir)
        mart.share("vendor_name_map", "purchases_by_sku", "orders")
        run_concurrently(
            spark, lambda name: publisher.publish(name, getattr(mart, name)), missing
        )
    return publish_report(publisher, ReportSettings(**settings))


@job
def run_sql_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Sequence[str] = sql_files.ANALYSIS_FILES,
    as_csv: bool = False,
) -> DataFrame:
    """Run SQL files against the sources and the summary, and write each result to ``answers``."""
    results_dir = join(resolve_output_dir(spark, output_dir), "answers")
    results = sql_files.run_sql_files(
        create_session_with_tables(spark, data_dir), files, results_dir, as_csv
    )
    row_counts = (
        result.read(spark).agg(
            F.lit(result.statement.file_no).alias("file_no"),
            F.lit(result.statement.statement_no).alias("statement_no"),
            F.lit(result.statement.name).alias("result_name"),
            F.count("*").alias("row_count"),
        )
        for result in results
    )
    return union_by_name(empty_table(spark, _STATEMENT_RESULTS_SCHEMA), *row_counts)
