"""Tests for the SQL file runner, the findings report and the preflight report."""

import csv
import json

import pytest

from provender.plans.outputs import OutputFolder
from provender.plans.sql_files import StatementError, read_statements, run_sql_files
from provender.queries import JOBS
from provender.sources.exports import MissingColumnError
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    assert_rows,
    part_files,
    write_tables,
)


def test_bundled_sql_files_match_reference_results(spark, any_dir, tmp_path):
    results = JOBS["run_sql_files"](spark, any_dir, str(tmp_path)).collect()
    assert len(results) == 11
    for result in results:
        df = spark.read.parquet(f"{tmp_path}/answers/{result.result_name}")
        assert_matches_sql(df, any_dir, STATEMENTS.select(result.result_name))


def test_semicolons_in_quotes_and_comments_do_not_split_statements(spark, tmp_path):
    spark = spark.newSession()
    sql_file = tmp_path / "mine.sql"
    sql_file.write_text("""-- It's made up; and so is the rest.
        CREATE OR REPLACE TEMP VIEW marks AS SELECT 'a;''\\';' AS `b;`, "c;" /* d; */ AS e;;
        -- name: twice
        SELECT e, e, repeat(`b;`, 100) AS long FROM marks;
        SELECT * FROM range(1000) WHERE id < 0
        -- The end; really.""")
    locations = [
        (s.statement_no, s.line_no, s.name) for s in read_statements([sql_file])
    ]
    assert locations == [(1, 2, "mine_1"), (2, 4, "twice"), (3, 5, "mine_3")]
    for as_csv in (True, False):
        dup_column_result, empty_result = run_sql_files(
            spark, [sql_file], str(tmp_path / "answers"), as_csv
        )
        assert dup_column_result.read(spark).first().asDict() == dict(
            e="c;", e_2="c;", long="a;'';" * 100
        )
        assert (
            empty_result.read(spark).columns == ["id"]
            and empty_result.read(spark).isEmpty()
        )


@pytest.mark.parametrize(
    "mistake", ["SELEC 2", "FROM nowhere", "SELECT 1 / id FROM range(2)"]
)
def test_statement_error_includes_location(spark, tmp_path, mistake):
    (tmp_path / "broken.sql").write_text(f"SELECT 1;\n\n{mistake};")
    with pytest.raises(StatementError, match="broken.sql, statement 2, line 3"):
        run_sql_files(spark, [tmp_path / "broken.sql"], str(tmp_path / "answers"))


def test_findings_report_applies_settings_and_reuses_published_outputs(spark, tmp_path):
    def make_purchase(vendor, units, dollars, receiving_date):
        order = dict(po_number=1, po_date="2024-01-01", receiving_date=receiving_date)
        line = dict(
            vendor_number=vendor,
            vendor_name=f"V{vendor}",
            brand=vendor,
            purchase_price=1,
        )
        return {**order, **line, "quantity": units, "dollars": dollars}

    def make_sale(vendor, sales_date, units, dollars):
        line = dict(vendor_no=vendor, brand=vendor, sales_date=sales_date)
        return {**line, "sales_quantity": units, "sales_dollars": dollars}

    tables = {
        "purchases": [
            make_purchase(1, 10, 90_000, "2024-01-15"),
            make_purchase(2, 10, 10_000, "2024-01-21"),
        ],
        "store_sales": [
            make_sale(1, "2024-02-01", 4, 20_000),
            make_sale(1, "2024-12-01", 6, 50_000),
            make_sale(2, "2025-01-01", 1, 10_000),
        ],
        "purchase_prices": [],
        "vendor_invoice": [],
    }
    output_dir = str(tmp_path / "out")
    metrics_df = JOBS["findings_report"](
        spark, write_tables(tmp_path / "in", tables), output_dir
    )
    expected = dict(
        total_spend=100_000, top10_spend_pct=100, margin_pct=-25, loss_skus=1
    )
    expected |= dict(loss_sales=70_000, unsold_value=9_000, top10_unsold_value=9_000)
    expected |= dict(stalled_vendors=1, q4_uplift_pct=150, december_change_pct=150)
    expected |= dict(mean_lead_days=17, median_lead_days=17, reliable_vendors=1)
    assert {row.metric: row.value for row in metrics_df.collect()} == expected

    summary_files = OutputFolder(spark, output_dir).read("vendor_summary").inputFiles()
    settings = dict(min_sales=70_000, top_losses=None, stalled_above_pct=90, year=2025)
    metrics_df = JOBS["findings_report"](
        spark, str(tmp_path / "nowhere"), output_dir, **settings
    )
    expected |= dict(loss_skus=0, loss_sales=0, stalled_vendors=0)
    expected |= dict(q4_uplift_pct=None, december_change_pct=None)
    assert {row.metric: row.value for row in metrics_df.collect()} == expected
    assert (
        OutputFolder(spark, output_dir).read("vendor_summary").inputFiles()
        == summary_files
    )
    csv_row = next(csv.DictReader(part_files(f"{output_dir}/report/figures")[0].open()))
    assert settings.items() <= json.loads(csv_row["settings"]).items()


def test_preflight_counts_unparseable_values_and_rejects_missing_columns(
    spark, tmp_path
):
    # Synthetic export with non-numeric values in numeric columns and a multiline description.
    csv_text = 'Brand,onHand,Price,Description\n1,.5,pending,"a\nb"\n#2,5.,,\n'
    (tmp_path / "end_inventory.csv").write_text(csv_text)
    assert_rows(
        JOBS["export_preflight"](spark, str(tmp_path)).drop("table_name"),
        [
            ("row_no", 2, 0, 3.0),
            ("inventory_id", 2, 0, 0.0),
            ("store", 2, 0, 0.0),
            ("brand", 2, 1, 1.0),
            ("description", 2, 0, 1.0),
            ("on_hand", 2, 0, 5.5),
            ("price", 2, 1, 0.0),
        ],
    )
    (tmp_path / "begin_inventory.csv").write_text("Brand,Count,Price\n")
    with pytest.raises(
        MissingColumnError, match="begin_inventory.csv lacks the required on_hand"
    ):
        JOBS["export_preflight"](spark, str(tmp_path))
