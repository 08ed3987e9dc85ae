"""Full rebuild pipeline: build four outputs, samples and validation files from six sources."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.operators.delivery import DEFAULT_SLA_DAYS
from provender.operators.sampling import DEFAULT_SAMPLE_ROWS
from provender.plans.mart import Mart
from provender.plans.outputs import OUTPUTS, OutputFolder
from provender.quality.report import warn_of_problems
from provender.sources.landed import LandedLineParser, parse_landed_sources
from provender.sources.saved import Commit, CommitLog
from provender.sources.tables import Sources
from provender.toolkit.combine import union_by_name
from provender.toolkit.filesystem import FileSystem, join
from provender.toolkit.workspace import run_concurrently, save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A pipeline step: the sources it reads and the ``Mart`` tables it materializes.

    Each entry in ``waves`` is a group of tables that are computed concurrently and may depend on
    earlier groups. ``result`` is the step's main table and ``control`` its control total column.
    """

    reads: list[str]
    waves: list[list[str]]
    result: str
    control: str

    @property
    def tables(self) -> list[str]:
        """The names of all tables that the step materializes."""
        return [table for table_group in self.waves for table in table_group]


STEPS = {
    "vendor_map": Step(
        reads=["purchases", "store_sales", "vendor_invoice"],
        waves=[["vendor_name_map"], ["name_audit"]],
        result="vendor_name_map",
        control="name_count",
    ),
    "purchase_prices": Step(
        reads=["purchase_prices"],
        waves=[["price_list", "price_audit"]],
        result="price_list",
        control="actual_price",
    ),
    "purchases": Step(
        reads=["purchases"],
        waves=[["purchases_by_sku", "orders", "purchase_audit"]],
        result="purchases_by_sku",
        control="total_purchase_dollars",
    ),
    "sales": Step(
        reads=["store_sales"],
        waves=[["sales_by_sku", "monthly_sales", "sales_audit"]],
        result="sales_by_sku",
        control="total_sales_dollars",
    ),
    "freight": Step(
        reads=["vendor_invoice"],
        waves=[["freight_by_vendor", "freight_audit"]],
        result="freight_by_vendor",
        control="freight_cost",
    ),
    "finalize": Step(
        reads=["begin_inventory", "end_inventory"],
        waves=[
            ["average_inventory", "vendor_lead_time", "vendor_otif"],
            ["vendor_summary", "inventory_allocation", "inventory_audit"],
            ["validation_figures"],
        ],
        result="vendor_summary",
        control="gross_profit",
    ),
}

_FINAL_STEP = "finalize"

# Commit log markers that hold no data but invalidate steps completed by earlier runs.
_START_MARKER = "start"
_PUBLISHING_MARKER = "publishing"


class MissingStepError(RuntimeError):
    """Raised when the saved results of a required step are missing."""


class Rebuild:
    """Runs the pipeline steps and tracks their completion in the output directory's commit log.

    Each call to ``run``, ``resume`` or ``run_step`` gets a new run number. A failed step aborts
    the run, and its partial output is never read. Only the final step publishes, and it does so
    whether or not the totals reconcile. ``sample_rows=0`` disables samples.
    """

    def __init__(
        self,
        sources: Sources,
        output_dir: str,
        sla_days: int = DEFAULT_SLA_DAYS,
        sample_rows: int = DEFAULT_SAMPLE_ROWS,
    ):
        self.outputs = OutputFolder(sources.spark, output_dir)
        self._spark = sources.spark
        self._sources = sources
        self._sla_days = sla_days
        self._sample_rows = sample_rows
        self._log = CommitLog(sources.spark, join(output_dir, "steps"))

    def run(self) -> None:
        """Run all steps, ignoring results saved by earlier runs."""
        run_number = self._next_run()
        self._log.note(run_number, _START_MARKER)
        self._run_steps(run_number, list(STEPS))

    def resume(self) -> None:
        """Run the remaining steps of an interrupted rebuild."""
        completed_steps = self._finished()
        self._run_steps(
            self._next_run(), [name for name in STEPS if name not in completed_steps]
        )

    def run_step(self, name: str) -> None:
        """Run a single step. The final step requires the saved results of all the others."""
        if name not in STEPS:
            raise ValueError(f"Unknown step '{name}'; the steps are {', '.join(STEPS)}")
        self._run_steps(self._next_run(), [name])

    def finished_steps(self) -> dict[str, int]:
        """Map each step with up-to-date results to the number of the run that completed it."""
        return {name: commit.number for name, commit in self._finished().items()}

    def saved(self, step: str, table_name: str) -> DataFrame:
        """Read a table or audit saved by a completed step."""
        return self._spark.read.parquet(join(self._folder_of(step), table_name))

    def progress(self) -> DataFrame:
        """Return each completed step's run number and its result's row count and control total."""
        progress_dfs = [
            self.saved(name, STEPS[name].result).agg(
                F.lit(name).alias("step_name"),
                F.lit(run_number).alias("completed_in_run"),
                F.count("*").alias("row_count"),
                total(STEPS[name].control).cast("double").alias("control_total"),
            )
            for name, run_number in self.finished_steps().items()
        ]
        if not progress_dfs:
            raise MissingStepError("No step has finished yet")
        return union_by_name(*progress_dfs)

    def _run_steps(self, run_number: int, step_names: list[str]) -> None:
        mart = Mart(self._sources, self._sla_days)
        if _FINAL_STEP in step_names:
            for name, step in STEPS.items():
                if name not in step_names:
                    mart.restore(step.tables, self._folder_of(name))
        # Open the required sources in one call so their files are parsed concurrently.
        self._sources.available(
            {source for name in step_names for source in STEPS[name].reads}
        )
        for name in step_names:
            log.info("Run %d, step %s", run_number, name)
            with self._log.commit(run_number, name) as commit_dir:
                for table_group in STEPS[name].waves:
                    mart.save(table_group, commit_dir)
                if name == _FINAL_STEP:
                    self._log.note(run_number, _PUBLISHING_MARKER)
                    self._publish(mart)

    def _publish(self, mart: Mart) -> None:
        publisher = self.outputs
        sources_to_sample = self._sources.available() if self._sample_rows else {}
        publish_sample = partial(publisher.publish_sample, size=self._sample_rows)
        tasks = [
            *(
                partial(publisher.publish, name, getattr(mart, name))
                for name in OUTPUTS
            ),
            *(
                partial(publish_sample, name, df)
                for name, df in sources_to_sample.items()
            ),
            partial(publisher.publish_metrics, mart.validation_figures),
            partial(publisher.publish_report, mart.validation_figures),
            partial(warn_of_problems, mart.validation_figures),
        ]
        run_concurrently(self._spark, lambda task: task(), tasks)

    def _next_run(self) -> int:
        return 1 + max((commit.number for commit in self._log.commits()), default=0)

    def _finished(self) -> dict[str, Commit]:
        """Return the latest commit of each step that is still valid.

        A new full run invalidates all steps, and any later run invalidates the final step.
        """
        latest_commits = {commit.kind: commit for commit in self._log.commits()}
        start_run = (
            latest_commits[_START_MARKER].number
            if _START_MARKER in latest_commits
            else 0
        )
        latest_run = max(
            (commit.number for commit in latest_commits.values()), default=0
        )
        return {
            name: commit
            for name in STEPS
            if (commit := latest_commits.get(name))
            and commit.number >= (latest_run if name == _FINAL_STEP else start_run)
        }

    def _folder_of(self, name: str) -> str:
        commit = self._finished().get(name)
        step = STEPS[name]
        fs = FileSystem(self._spark)
        for table in step.tables:
            if commit is None or not fs.exists(join(commit.path, table)):
                raise MissingStepError(
                    f"'{table}' has not been saved: run step '{name}' first"
                )
        return commit.path


def rebuild(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    step: str | None = None,
    resume: bool = False,
    sla_days: int = DEFAULT_SLA_DAYS,
    date_formats: Sequence[str] = (),
) -> Rebuild:
    """Rebuild from a directory of CSV exports, running all steps, one ``step`` or those remaining."""
    if step and resume:
        raise ValueError("Choose either one step or resume, not both")
    job = Rebuild(
        Sources.in_folder(spark, input_dir, date_formats), output_dir, sla_days
    )
    if step:
        job.run_step(step)
    elif resume:
        job.resume()
    else:
        job.run()
    return job


def rebuild_from_landed(
    landed_df: DataFrame, output_dir: str, sla_days: int = DEFAULT_SLA_DAYS
) -> Rebuild:
    """Rebuild from landed lines only, writing rejected lines to ``<output_dir>/quarantine``."""
    save_table(
        LandedLineParser.of_all(landed_df).rejected(), join(output_dir, "quarantine")
    )
    job = Rebuild(parse_landed_sources(landed_df), output_dir, sla_days, sample_rows=0)
    job.run()
    return job
