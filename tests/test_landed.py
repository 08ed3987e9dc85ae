"""Tests for validating and parsing landed CSV lines. The malformed lines are synthetic."""

import pytest

from provender.cli import main
from provender.plans.outputs import OUTPUTS
from provender.queries.intake import csv_intake_audit, rebuild_from_landed_csv
from provender.sources.landed import LandedLineParser, clean_sales
from provender.sources.landing import read_landed_lines
from provender.sources.schemas import (
    AMOUNT,
    DATE,
    SOURCE_SCHEMAS,
    STRING,
    get_export_name,
)
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    assert_rows,
    part_files,
    run_sql,
)


@pytest.fixture
def landed(table):
    return table(
        "landed_csv_lines",
        "file_id line_no source_name line_text",
        (1, 1, "mislabelled", '"vendor_NO",Description,SalesDollars,VendorNo'),
        (1, 2, "sales", '7," Gin, ""Dry"" ",NA,8'),
        (1, 2, "sales", '7," Gin, ""Dry"" ",NA,8'),
        (1, 3, "sales", "7,N/A,-2.5,8"),
        (1, 4, "sales", "7,N/A,-2.5,8"),
        (1, 5, "sales", ""),
        (1, 6, "sales", None),
        (1, 7, "sales", " "),
        (1, 8, "sales", '7,5" bottle,1,8'),
        (1, 8, "sales", '7,5" bottle,1,8'),
        (2, 2, "sales", "7,Gin,1,8"),
        (3, 1, "sales", 'VendorNo,"Brand'),
        (3, 2, "sales", "7,8"),
    )


def test_columns_map_to_first_matching_header_name(landed):
    parsed = clean_sales(LandedLineParser.of_table(landed, "store_sales").accepted())
    assert_rows(
        parsed.select(
            "line_no",
            "vendor_number",
            "description",
            "sales_dollars",
            "zeroed_measures",
        ),
        [(2, 7, 'Gin, "Dry"', 0.0, 4), (3, 7, None, -2.5, 3), (4, 7, None, -2.5, 3)],
    )


def test_rejected_lines_are_deduplicated_and_include_reason(landed):
    assert_rows(
        LandedLineParser.of_all(landed)
        .rejected()
        .select("file_id", "line_no", "reason"),
        [
            (1, 7, "wrong_field_count"),
            (1, 8, "malformed_line"),
            (2, 2, "missing_header"),
            (3, 2, "malformed_header"),
        ],
    )


def test_audit_accounts_for_every_row(landed):
    assert_rows(
        LandedLineParser.of_all(landed).audit(),
        [
            (1, "mislabelled", 4, 3, 2, 2, 2),
            (2, "sales", None, 0, 1, 0, 0),
            (3, "sales", None, 0, 1, 0, 0),
        ],
    )


def test_land_command_assigns_sequential_file_ids_across_runs(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a 1%.csv").write_text("Brand\n\n1\n")
    (tmp_path / "inbox" / "b.csv").write_text("Store\r\n2")
    for table_name, input_path in [
        ("store_sales", "inbox"),
        ("purchases", "inbox/b.csv"),
    ]:
        assert (
            main(["land", table_name, str(tmp_path / input_path), str(tmp_path)]) == 0
        )
    sales = [(1, 1, "Brand"), (1, 2, ""), (1, 3, "1"), (2, 1, "Store"), (2, 2, "2")]
    landed = read_landed_lines(spark, str(tmp_path))
    assert_rows(landed.drop("source_name"), [*sales, (3, 1, "Store"), (3, 2, "2")])
    assert_rows(landed.groupBy("source_name").count(), [("sales", 5), ("purchases", 2)])


def test_quarantine_counts_match_audit_rejected_counts(spark, untidy_dir, tmp_path):
    audit = csv_intake_audit(spark, untidy_dir, str(tmp_path))
    quarantined = (
        spark.read.parquet(str(tmp_path / "quarantine")).groupBy("file_id").count()
    )
    assert_rows(
        quarantined,
        audit.filter("rejected_lines > 0")
        .select("file_id", "rejected_lines")
        .collect(),
    )


def test_rebuild_from_landed_csv_matches_sql_summary_of_parsed_rows(
    spark, any_dir, tmp_path
):
    column_by_type = {STRING: "words", AMOUNT: "amount", DATE: "day"}
    for name, schema in SOURCE_SCHEMAS.items():
        columns = (
            f"max({column_by_type.get(f.dataType, 'whole')}) "
            f"FILTER (name = '{f.name.replace('_', '')}') AS {f.name}"
            for f in schema[1:]
        )
        pivot_sql = f"""
            SELECT row_number() OVER (ORDER BY file_id, line_no) AS row_no, {", ".join(columns)}
            FROM ({STATEMENTS.select("landed_fields")})
            WHERE source_name = '{get_export_name(name)}' GROUP BY file_id, line_no"""
        run_sql(any_dir, pivot_sql).write_parquet(str(tmp_path / f"{name}.parquet"))

    summary = rebuild_from_landed_csv(spark, any_dir, str(tmp_path / "out"))
    assert_matches_sql(summary, str(tmp_path), STATEMENTS.select("vendor_summary"))
    for output_name in (*OUTPUTS, "validation_metrics", "quarantine"):
        assert part_files(tmp_path / "out" / output_name)
