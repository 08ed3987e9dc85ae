"""The ``provender`` command-line interface."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from provender.operators.delivery import DEFAULT_SLA_DAYS
from provender.plans.findings import publish_findings
from provender.plans.load import load_warehouse
from provender.plans.outputs import OutputFolder
from provender.plans.rebuild import STEPS, MissingStepError, rebuild
from provender.plans.sql_files import (
    Statement,
    StatementError,
    read_statements,
    run_statements,
)
from provender.quality.integrity import integrity_checks
from provender.queries import JOBS
from provender.queries.job import get_default_settings
from provender.session import start_session
from provender.sources.csv_files import write_csv
from provender.sources.exports import DATE_FORMATS_SETTING, BadExportError
from provender.sources.landing import append_landed_files
from provender.sources.schemas import (
    LANDED_CSV_LINES_SCHEMA,
    PURCHASES_SCHEMA,
    SOURCE_SCHEMAS,
    STORE_SALES_SCHEMA,
    VENDOR_INVOICE_SCHEMA,
)
from provender.sources.tables import Sources
from provender.sources.warehouse import Warehouse
from provender.streaming.daily_close import DailyCloseStream
from provender.streaming.intake import SalesIngestionStream
from provender.streaming.job import read_parquet_stream
from provender.streaming.orders import UnmatchedOrdersStream, VendorOtifStream
from provender.streaming.sales import (
    MonthlySalesStream,
    RollingDemandStream,
    SkuProfitStream,
)
from provender.toolkit.filesystem import join

# Maps each streaming job to its class and the schemas of its input directories, in order.
STREAMS = {
    "monthly_sales": (MonthlySalesStream, [STORE_SALES_SCHEMA]),
    "rolling_demand": (RollingDemandStream, [STORE_SALES_SCHEMA]),
    "daily_close": (DailyCloseStream, [STORE_SALES_SCHEMA]),
    "sku_profit": (SkuProfitStream, [PURCHASES_SCHEMA, STORE_SALES_SCHEMA]),
    "vendor_otif": (VendorOtifStream, [PURCHASES_SCHEMA]),
    "unmatched_orders": (
        UnmatchedOrdersStream,
        [PURCHASES_SCHEMA, VENDOR_INVOICE_SCHEMA],
    ),
    "csv_intake": (SalesIngestionStream, [LANDED_CSV_LINES_SCHEMA]),
}

_USER_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    BadExportError,
    MissingStepError,
    StatementError,
)
_MAX_DISPLAY_ROWS = 50
_CHECK_STATUS_LABELS = {True: "passed", False: "FAILED", None: "skipped"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("provender").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except _USER_ERRORS as error:
        print(f"provender: {error}", file=sys.stderr)
        return 2


def _rebuild(options: argparse.Namespace) -> None:
    """Rebuild the outputs, samples and validation files from the six sources."""
    job = rebuild(
        _create_session(options),
        options.input_dir,
        options.output_dir,
        step=options.step,
        resume=options.resume,
        sla_days=options.sla_days,
    )
    _show_result(job.progress())


def _check(options: argparse.Namespace) -> int:
    """Run the acceptance checks on a rebuild's outputs; exit with 1 if any fails."""
    sources = _sources(options)
    publisher = OutputFolder(sources.spark, options.output_dir)
    published_dfs = map(publisher.read, ("vendor_summary", "vendor_sales_monthly"))
    checks = integrity_checks(sources, *published_dfs).collect()
    for check in checks:
        print(
            f"{_CHECK_STATUS_LABELS[check.passed]:8}{check.check_name} (observed {check.observed})"
        )
    return int(any(check.passed is False for check in checks))


def _findings(options: argparse.Namespace) -> None:
    """Write the standard business reports as CSV from a rebuild's outputs."""
    print(*publish_findings(_sources(options), options.output_dir), sep="\n")


def _load(options: argparse.Namespace) -> None:
    """Load the CSV exports and the summary into SQL tables, and write any query results."""
    spark = _create_session(options)
    statements = [
        *(
            Statement("--sql", 0, n, 1, f"query_{n}", sql)
            for n, sql in enumerate(options.sql, 1)
        ),
        *read_statements(options.sql_file),
    ]
    warehouse = Warehouse(
        spark, options.database, join(options.output_dir, "warehouse")
    )
    print(*load_warehouse(warehouse, options.input_dir, options.output_dir))
    if statements:
        spark.catalog.setCurrentDatabase(warehouse.database)
    results_dir = join(options.output_dir, "answers")
    for result in run_statements(spark, statements, results_dir, options.csv):
        print(f"The whole answer is in {result.path}")
        _show_result(result.read(spark))


def _land(options: argparse.Namespace) -> None:
    """Append incoming CSV files to the landing table, assigning the next file numbers."""
    append_landed_files(
        _create_session(options), options.files, options.table, options.input_dir
    )


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job, and show its result or write it as CSV."""
    job = JOBS[options.job]
    output_dir = options.output_dir
    output_kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    if unknown_settings := sorted(
        dict(options.set).keys() - get_default_settings(job).keys()
    ):
        raise SystemExit(
            f"No setting {', '.join(unknown_settings)}; see 'provender list {options.job}'"
        )
    result_df = job(
        _create_session(options),
        options.input_dir,
        **output_kwargs,
        **dict(options.set),
    )
    if output_dir:
        write_csv(result_df, join(output_dir, "results", options.job))
    else:
        _show_result(result_df)


def _list(options: argparse.Namespace) -> None:
    """List the built-in jobs, or describe one with its settings."""
    if options.job:
        print(inspect.getdoc(JOBS[options.job]))
        for name, value in get_default_settings(JOBS[options.job]).items():
            print(
                f"  --set {name}={json.dumps(value, default=list, separators=(',', ':'))}"
            )
        return
    for name, job in sorted(JOBS.items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _stream(options: argparse.Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in the input directories."""
    job_class, schemas = STREAMS[options.job]
    if len(options.inboxes) != len(schemas):
        raise SystemExit(
            f"The stream '{options.job}' reads {len(schemas)} inbox folder(s)"
        )
    spark = _create_session(options)
    streams = [
        read_parquet_stream(spark, *source, options.files)
        for source in zip(options.inboxes, schemas)
    ]
    job = job_class(spark, options.output_dir)
    job.start(*streams, every=options.every).awaitTermination()
    if options.last:
        job.finish()
    _show_result(job.result())


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"the value of {name} is not JSON: {value}"
        ) from None


def _create_session(options: argparse.Namespace) -> SparkSession:
    settings = dict(options.conf)
    if options.date_format:
        settings[DATE_FORMATS_SETTING] = ";".join(options.date_format)
    return start_session(settings=settings)


def _sources(options: argparse.Namespace) -> Sources:
    return Sources.in_folder(_create_session(options), options.input_dir)


def _show_result(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="provender", description="Procurement analytics."
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Spark setting, which overrides the recommended ones",
    )
    parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        metavar="PATTERN",
        help="a further way in which the CSV exports write dates, such as dd.MM.yyyy",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        command_parser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    dirs_parser = argparse.ArgumentParser(add_help=False)
    dirs_parser.add_argument("input_dir", help="folder with the source tables")
    dirs_parser.add_argument(
        "output_dir", help="folder for everything that is published"
    )

    subparser = add_command("rebuild", _rebuild, dirs_parser)
    subparser.add_argument(
        "--sla-days", type=int, default=DEFAULT_SLA_DAYS, help="on-time limit"
    )
    step_group = subparser.add_mutually_exclusive_group()
    step_group.add_argument("--step", choices=STEPS, help="run only this step")
    step_group.add_argument(
        "--resume", action="store_true", help="run only the unfinished steps"
    )

    add_command("check", _check, dirs_parser)
    add_command("findings", _findings, dirs_parser)

    subparser = add_command("load", _load, dirs_parser)
    subparser.add_argument("--database", default="procurement")
    subparser.add_argument(
        "--sql", action="append", default=[], help="a query to run afterwards"
    )
    subparser.add_argument(
        "--sql-file", action="append", default=[], help="a file of such queries"
    )
    subparser.add_argument(
        "--csv", action="store_true", help="write the answers as CSV, not Parquet"
    )

    subparser = add_command("land", _land)
    subparser.add_argument(
        "table", choices=SOURCE_SCHEMAS, help="what the files are exports of"
    )
    subparser.add_argument("files", help="a CSV file, or a folder of them")
    subparser.add_argument("input_dir", help="folder with the source tables")

    subparser = add_command("list", _list)
    subparser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="job")

    subparser = add_command("run", _run)
    subparser.add_argument(
        "job", choices=sorted(JOBS), metavar="job", help="see 'provender list'"
    )
    subparser.add_argument("input_dir", help="folder with the source tables")
    subparser.add_argument(
        "output_dir", nargs="?", help="folder for the result and what is saved"
    )
    subparser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a threshold or other setting of the job, in JSON; see 'provender list JOB'",
    )

    subparser = add_command("stream", _stream)
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument(
        "output_dir", help="folder for the job's progress and tables"
    )
    subparser.add_argument(
        "inboxes", nargs="+", help="one folder per input stream, purchases first"
    )
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    subparser.add_argument(
        "--files", type=int, help="the most files to take into one batch"
    )
    subparser.add_argument(
        "--last", action="store_true", help="no more input will come after this"
    )
    return parser
