"""Tests that incremental loads are idempotent and independent of batching and file order."""

from pathlib import Path

import pytest

from provender.plans.incremental import MonthlySales, PriceList, PurchaseTotals
from provender.queries import JOBS
from provender.sources.landed import LandedLineParser
from tests.support import assert_rows, expected_rows, read_rows, write_tables


@pytest.fixture
def landed_file(table):
    def build(file_id, source, *lines):
        rows = (
            (file_id, line_no, source, line)
            for line_no, line in enumerate(lines, start=1)
        )
        return table("landed_csv_lines", "file_id line_no source_name line_text", *rows)

    return build


@pytest.mark.parametrize("batches", [[[1], [2], [2]], [[2], [1, 2]]])
def test_merged_purchase_totals_match_full_recompute(
    spark, table, landed_file, tmp_path, batches
):
    history = table(
        "purchases",
        "vendor_number brand description purchase_price quantity dollars",
        (1, 10, "Known", 2, 90, 180),
        (1, 11, "Unpriced", 0, 5, 0),
        (1, 12, "Untouched", 1, 1, 1),
    )
    header = "VendorNumber,Brand,Description,PurchasePrice,Quantity,Dollars"
    first = landed_file(
        1, "purchases", header, "1,10,Renamed,12,10,120", "1,11,First,4,1,4"
    )
    second = landed_file(
        2, "purchases", header, "1,11,Second,6,3,18", "1,13,Free,NA,1,0"
    )
    landed = first.union(second)

    PurchaseTotals(spark, str(tmp_path)).start(history)
    totals = PurchaseTotals(spark, str(tmp_path))
    for file_ids in batches:
        totals.merge(landed.filter(landed.file_id.isin(file_ids)))
    assert_rows(
        totals.read(),
        [
            (1, 10, "Known", 3.0, 100.0, 300.0, 0, 1, False),
            (1, 11, "First", 5.5, 4.0, 22.0, 1, 2, True),
            (1, 12, "Untouched", 1.0, 1.0, 1.0, 0, 0, False),
        ],
    )
    with pytest.raises(FileExistsError):
        totals.start(history)


@pytest.mark.parametrize("name", ["update_purchase_totals", "update_monthly_sales"])
def test_incremental_run_requires_only_landed_lines(spark, untidy_dir, tmp_path, name):
    landed = read_rows(untidy_dir, "landed_csv_lines")
    history = {
        table: read_rows(untidy_dir, table) for table in ("purchases", "store_sales")
    }
    initial_lines = [line for line in landed if line["file_id"] < 9]
    first_dir = write_tables(
        tmp_path / "first", {**history, "landed_csv_lines": initial_lines}
    )
    second_dir = write_tables(tmp_path / "second", {"landed_csv_lines": landed})
    JOBS[name](spark, first_dir, str(tmp_path))
    assert_rows(
        JOBS[name](spark, second_dir, str(tmp_path)), expected_rows(untidy_dir, name)
    )


def test_price_upsert_keeps_latest_record_in_any_load_order(
    spark, table, landed_file, tmp_path
):
    prices = PriceList(spark, str(tmp_path))
    prices.start(
        table(
            "purchase_prices",
            "brand description price volume",
            (1, "Gin", 10, "750"),
            (2, "Rum", 20, "50"),
        )
    )
    older = landed_file(
        5, "purchase_prices", "Brand,Price,Volume", "1,11,1", "3,30,2", "2,NA,3"
    )
    newer = landed_file(6, "purchase_prices", "Price,Brand", "12,1", "13,1", "9,")
    for landed in (newer, older, newer):
        prices.apply(landed)
    assert_rows(
        prices.read(),
        [
            (1, None, 13.0, None, 10.0, 6, "updated"),
            (2, "Rum", 20.0, 50.0, 20.0, None, "kept"),
            (3, None, 30.0, 2.0, None, 5, "inserted"),
        ],
    )
    assert_rows(prices.skipped().select("file_id", "line_no"), [(5, 4), (6, 4)])


def test_restate_rewrites_only_affected_month_partitions(
    spark, table, landed_file, tmp_path
):
    monthly_sales = MonthlySales(spark, str(tmp_path))
    monthly_sales.start(
        table(
            "store_sales",
            "vendor_no brand sales_date sales_quantity sales_dollars",
            (1, 10, "2024-11-30", 1, 10),
            (1, 10, "2024-12-01", 2, 20),
            (1, 11, "2024-12-02", 3, 30),
        )
    )

    def get_november_mtimes():
        partition_dir = Path(
            monthly_sales.month_folders()["2024-11"].removeprefix("file:")
        )
        return {file: file.stat().st_mtime_ns for file in partition_dir.iterdir()}

    mtimes_before = get_november_mtimes()
    header = "VendorNo,Brand,SalesDate,SalesQuantity,SalesDollars"
    landed = landed_file(
        1,
        "sales",
        header,
        "1,10,12/31/2024,4,40",
        "1,10,2025-01-02,5,50",
        "1,10,soon,6,60",
    )
    assert monthly_sales.restate(landed) == ["2024-12", "2025-01"]
    assert monthly_sales.restate(landed) == []
    assert get_november_mtimes() == mtimes_before
    assert_rows(
        monthly_sales.read(),
        [
            (1, 10, "2024-11", 1.0, 10.0, 0),
            (1, 10, "2024-12", 6.0, 60.0, 1),
            (1, 11, "2024-12", 3.0, 30.0, 0),
            (1, 10, "2025-01", 5.0, 50.0, 1),
        ],
    )


@pytest.mark.parametrize(
    "parts", [[[1, 2], [1, 2, 3]], [[1, 2], [3], [2]], [[3], [1, 2, 3]]]
)
def test_partial_file_loads_count_each_line_once(
    spark, table, landed_file, tmp_path, parts
):
    header = "VendorNo,Brand,SalesDate,SalesDollars"
    landed = landed_file(1, "sales", header, "1,1,2025-01-02,10", "1,1,2025-01-03,90")
    MonthlySales(spark, str(tmp_path)).start(table("store_sales", "brand"))
    for line_numbers in parts:
        monthly_sales = MonthlySales(spark, str(tmp_path))
        monthly_sales.restate(landed.filter(landed.line_no.isin(line_numbers)))
    assert_rows(
        monthly_sales.read().select("monthly_dollars", "landed_rows"), [(100.0, 2)]
    )


def test_applied_price_lines_are_not_reparsed(
    spark, table, landed_file, tmp_path, monkeypatch
):
    prices = PriceList(spark, str(tmp_path))
    prices.start(table("purchase_prices", "brand"))
    first_batch = landed_file(
        1, "purchase_prices", "Brand,Price", "1,5", "2,NA", "cut short"
    )
    prices.apply(first_batch)

    parsed, original = [], LandedLineParser.accepted
    monkeypatch.setattr(
        LandedLineParser,
        "accepted",
        lambda self: parsed.append(original(self)) or parsed[-1],
    )
    prices.apply(first_batch)
    prices.apply(
        first_batch.union(landed_file(2, "purchase_prices", "Brand,Price", "1,6"))
    )
    assert [df.select("file_id", "line_no").collect() for df in parsed] == [[(2, 2)]]
