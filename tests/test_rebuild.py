"""End-to-end tests for the rebuild pipeline (CSV exports to published outputs) and the CLI."""

import csv
import json
import shutil
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from provender.cli import STREAMS, main
from provender.plans.outputs import OUTPUTS, OutputFolder
from provender.plans.rebuild import STEPS, MissingStepError, Rebuild, rebuild
from provender.quality.metrics import METRIC_NAMES
from provender.queries import JOBS
from provender.sources.csv_files import write_csv
from provender.sources.tables import Sources
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    assert_rows,
    expected_rows,
    part_files,
)


@pytest.fixture(scope="module")
def exports_dir(spark, untidy_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("exports")
    for name, df in Sources.in_folder(spark, untidy_dir).available().items():
        write_csv(df, str(path / name), rows_per_file=300)
    return str(path)


@pytest.fixture(scope="module")
def output_dir(exports_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("outputs"))
    assert main(["rebuild", exports_dir, path]) == 0
    return path


def read_csv_records(path):
    return [
        row
        for file in part_files(path)
        for row in csv.DictReader(file.open(newline=""))
    ]


@pytest.mark.parametrize("name", OUTPUTS)
def test_outputs_match_reference_sql_and_are_sorted(
    spark, untidy_dir, output_dir, name
):
    assert_matches_sql(
        OutputFolder(spark, output_dir).read(name), untidy_dir, STATEMENTS.select(name)
    )
    layout = OUTPUTS[name]
    sort_keys = [
        [-float(row[column]) for column in layout.descending]
        + [float(row[column].replace("-", "")) for column in layout.ascending]
        for row in read_csv_records(f"{output_dir}/{name}")
    ]
    assert sort_keys == sorted(sort_keys)


def test_control_totals_reconcile_with_each_output(spark, untidy_dir, output_dir):
    expected = [
        row
        for name, layout in OUTPUTS.items()
        for row in expected_rows(
            untidy_dir,
            name,
            f"'{name}', count(*), count(DISTINCT vendor_number), sum({layout.control})::DOUBLE",
        )
    ]
    assert_rows(OutputFolder(spark, output_dir).control_totals(), expected)


def test_progress_reports_control_totals_per_step(spark, untidy_dir, output_dir):
    expected = [
        row
        for name, step in STEPS.items()
        for row in expected_rows(
            untidy_dir,
            step.result.replace("price_list", "price_list_dedup"),
            f"'{name}', 1, count(*), sum({step.control})::DOUBLE",
        )
    ]
    assert_rows(Rebuild(Sources.from_frames(spark), output_dir).progress(), expected)


def test_missing_column_fails_rebuild_before_publishing(
    spark, exports_dir, tmp_path, capsys
):
    exports = shutil.copytree(exports_dir, tmp_path / "exports")
    header = part_files(exports / "purchases")[0].read_text().splitlines()[0]
    (exports / "purchases" / "late.csv").write_text(header.replace("dollars", "Dolars"))
    assert main(["rebuild", str(exports), str(tmp_path / "out")]) == 2
    assert "late.csv lacks the required dollars" in capsys.readouterr().err
    assert not OutputFolder(spark, str(tmp_path / "out")).has("vendor_summary")


def test_publishing_summary_table_leaves_csv_unchanged(
    untidy_dir, exports_dir, output_dir
):
    published = read_csv_records(f"{output_dir}/vendor_summary")
    assert main(["run", "vendor_summary", untidy_dir, output_dir]) == 0
    assert main(["findings", untidy_dir, output_dir]) == 0
    assert main(["load", exports_dir, output_dir]) == 0
    assert published and read_csv_records(f"{output_dir}/vendor_summary") == published


def test_metrics_file_is_single_json_object_with_native_types(untidy_dir, output_dir):
    (file,) = part_files(f"{output_dir}/validation_metrics")
    metrics = json.loads(file.read_text())
    (expected,) = expected_rows(untidy_dir, "validation_metrics")
    assert list(metrics) == METRIC_NAMES
    assert [(type(value), value) for value in metrics.values()] == [
        (type(v), v) for v in expected
    ]
    assert part_files(f"{output_dir}/validation_report")


def test_samples_are_valid_rebuild_input_and_rerun_overwrites_outputs(
    spark, typical_dir, untidy_dir, output_dir, tmp_path
):
    Rebuild(Sources.in_folder(spark, typical_dir), str(tmp_path), sample_rows=10).run()
    sample = read_csv_records(tmp_path / "samples" / "purchases_sample")
    assert [int(row["row_no"]) for row in sample] == list(range(1, 11))

    # The tables in untidy_dir are smaller than the sample size, so their samples contain every row.
    rerun = rebuild(spark, f"{output_dir}/samples", str(tmp_path))
    assert rerun.finished_steps() == dict.fromkeys(STEPS, 2)
    assert_rows(
        rerun.outputs.read("vendor_summary"),
        expected_rows(untidy_dir, "vendor_summary"),
    )


def test_failed_rebuild_publishes_nothing_and_resumes_from_failed_step(
    spark, untidy_dir, tmp_path
):
    tables = Sources.in_folder(spark, untidy_dir).available()
    failing_col = F.when(
        F.col("row_no") > 1_000, F.raise_error("bad sector")
    ).otherwise(F.col("excise_tax"))
    faulty = tables | {
        "store_sales": tables["store_sales"].withColumn("excise_tax", failing_col)
    }
    failed_run = Rebuild(Sources.from_frames(spark, **faulty), str(tmp_path))
    with pytest.raises(Exception, match="bad sector"):
        failed_run.run()
    assert [path.name for path in tmp_path.iterdir()] == ["steps"]
    with pytest.raises(MissingStepError, match="run step 'sales' first"):
        failed_run.run_step("finalize")

    # Drop these sources so that accidentally rerunning a completed step would fail.
    del tables["purchases"], tables["purchase_prices"]
    resumed_run = Rebuild(Sources.from_frames(spark, **tables), str(tmp_path))
    resumed_run.resume()
    assert list(resumed_run.finished_steps().values()) == [1, 1, 1, 2, 2, 2]
    for name in OUTPUTS:
        assert_rows(resumed_run.outputs.read(name), expected_rows(untidy_dir, name))

    (tmp_path / "vendor_otif" / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        resumed_run.run_step("finalize")
    assert "finalize" not in resumed_run.finished_steps()

    (tmp_path / "vendor_otif" / "notes.txt").unlink()
    resumed_run.resume()
    assert resumed_run.finished_steps()["finalize"] == 4
    resumed_run.run_step("freight")
    assert "finalize" not in resumed_run.finished_steps()
    with pytest.raises(FileNotFoundError, match="purchases"):
        resumed_run.run()
    assert resumed_run.finished_steps() == {}


def test_missing_input_is_reported_in_one_line(spark, tmp_path, capsys):
    assert main(["rebuild", str(tmp_path / "nowhere"), str(tmp_path)]) == 2
    assert "'purchases' was not found" in capsys.readouterr().err


def test_check_command_exits_nonzero_on_failed_check(exports_dir, output_dir, capsys):
    assert main(["check", exports_dir, output_dir]) == 1
    stdout = capsys.readouterr().out
    assert "passed  unique_keys" in stdout and "FAILED  names_unpadded" in stdout


def test_load_command_runs_sql_queries(spark, exports_dir, output_dir, capsys):
    sql_args = [
        "--sql",
        "SELECT count(*) FROM store_sales",
        "--sql",
        "SELECT * FROM store_sales",
    ]
    try:
        assert main(["load", exports_dir, output_dir, *sql_args, "--csv"]) == 0
    finally:
        spark.catalog.setCurrentDatabase("default")
    stdout = capsys.readouterr().out
    assert "vendor_summary" in stdout and "900|" in stdout
    assert len(read_csv_records(f"{output_dir}/answers/query_2")) == 900


def test_every_job_and_stream_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in (*JOBS, *STREAMS) if f"| `{name}` |" not in job_docs] == []


def test_list_and_run_commands(spark, untidy_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert main(["run", "portfolio_margin", untidy_dir]) == 0
    assert "margin_pct" in capsys.readouterr().out
    assert main(["run", "freight_by_vendor", untidy_dir, str(tmp_path)]) == 0
    assert part_files(tmp_path / "freight_by_vendor")
    assert len(read_csv_records(tmp_path / "results" / "freight_by_vendor")) == 18


def test_cli_settings_are_passed_to_job(spark, typical_dir, tmp_path, capsys):
    command = ["run", "loss_making_skus", typical_dir, str(tmp_path)]
    assert main([*command, "--set", "min_sales=100000", "--set", "top=null"]) == 0
    columns = "profit_margin, total_sales_dollars, brand"
    summary = expected_rows(typical_dir, "vendor_summary", columns)
    expected = sorted(
        row for row in summary if row[1] > 100_000 and -100 < (row[0] or 0) < 0
    )
    actual = read_csv_records(tmp_path / "results" / "loss_making_skus")
    assert expected and [int(row["brand"]) for row in actual] == [
        row[2] for row in expected
    ]

    assert main(["list", "markdown_or_return_plan"]) == 0
    assert {"year=null", "horizon_weeks=8"} <= set(capsys.readouterr().out.split())
    with pytest.raises(SystemExit, match="No setting floor"):
        main([*command, "--set", "floor=1"])
