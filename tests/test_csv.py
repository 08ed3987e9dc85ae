"""Test reading and writing CSV files. All malformed files are synthetic."""

import csv
import gzip
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from provender.functions.parsing import parse_as
from provender.sources.csv_files import read_csv, read_csv_in_order, write_csv
from provender.sources.exports import (
    DATE_FORMATS_SETTING,
    BadExportError,
    CsvExport,
    find_exports,
)
from provender.sources.schemas import (
    AMOUNT,
    INVENTORY_SCHEMA,
    PURCHASES_SCHEMA,
    PURCHASE_PRICES_SCHEMA,
)
from provender.sources.tables import MissingSourceError, Sources
from provender.toolkit.workspace import save_table
from tests.support import assert_rows, part_files, settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\tpad ",
    "NA",
    'a "b", c',
    '"',
    "end\\",
    "#x",
    "雪🍷",
    "a\nb",
    "a\r\n",
    "\r",
]


def test_edge_case_text_and_amounts_round_trip(spark, table, tmp_path):
    df = table(
        "begin_inventory",
        "description price",
        *((text, "-12345678901234.5678") for text in EDGE_CASE_TEXTS),
        ("long " * 20_000, None),
    )
    write_csv(df, str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), INVENTORY_SCHEMA), df.collect())
    assert_rows(CsvExport(spark, str(tmp_path)).read(INVENTORY_SCHEMA), df.collect())


@pytest.mark.usefixtures("many_partitions")
def test_sorted_write_is_globally_ordered_and_overwrites_previous_export(
    spark, tmp_path
):
    write_csv(spark.range(1_000, 2_000), str(tmp_path))
    write_csv(spark.range(500), str(tmp_path), [F.desc("id")], rows_per_file=30)

    files = [
        list(csv.reader(file.read_text().splitlines())) for file in part_files(tmp_path)
    ]
    assert len(files) > 10 and all(lines[0] == ["id"] for lines in files)
    assert [int(line[0]) for lines in files for line in lines[1:]] == list(
        range(499, -1, -1)
    )
    numbered_df = read_csv_in_order(spark, str(tmp_path), spark.range(1).schema)
    assert_rows(numbered_df, [(value, 500 - value) for value in range(500)])


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for write in (write_csv, save_table):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_maps_columns_using_each_files_header(spark, tmp_path):
    (tmp_path / "a 1% [final].csv").write_text(
        "\N{BYTE ORDER MARK}PONumber,Note,PODate,Dollars,Dollars\r\n12.0,x,1/5/2024, 5.5 ,9\r\n"
    )
    with gzip.open(tmp_path / "b.csv.gz", "wt") as file:
        file.write('dollars,"po_number",odd.name\n$3,#4,y\n\n7\n')
    (tmp_path / "c.csv").touch()
    df = CsvExport(spark, str(tmp_path)).read(PURCHASES_SCHEMA)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in PURCHASES_SCHEMA
    ]
    assert_rows(
        df.select("row_no", "po_number", "po_date", "dollars"),
        [(1, 12, date(2024, 1, 5), 5.5), (2, None, None, None), (3, None, None, 7.0)],
    )


def test_row_numbers_follow_file_order_across_splits(spark, tmp_path):
    for file_index, brands in enumerate(
        [range(1, 1_501), range(1_501, 1_511), range(1_511, 4_001)]
    ):
        lines = ["Brand,Size", *(f"{brand},750mL" for brand in brands)]
        (tmp_path / f"{file_index}.csv").write_text("\n".join(lines))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        df = CsvExport(spark, str(tmp_path)).read(PURCHASE_PRICES_SCHEMA)
    assert_rows(
        df.select("row_no", "brand", "package_size"),
        [(n, n, "750mL") for n in range(1, 4_001)],
    )


def test_finds_exports_by_table_name_or_alias(spark, tmp_path):
    (tmp_path / "purchases_sample").mkdir()
    (tmp_path / "pictures").mkdir()
    for name in (
        "Sales.csv",
        "purchases_sample/1.csv",
        "end_inventory.csv.gz",
        "notes.txt",
        "README",
    ):
        (tmp_path / name).touch()
    assert set(find_exports(spark, str(tmp_path))) == {
        "store_sales",
        "purchases",
        "end_inventory",
    }
    with pytest.raises(MissingSourceError, match="vendor_invoice"):
        Sources.in_folder(spark, str(tmp_path)).table("vendor_invoice")

    (tmp_path / "store_sales.csv").touch()
    with pytest.raises(ValueError, match="exports of 'store_sales'"):
        find_exports(spark, str(tmp_path))


def test_detects_multiline_fields_and_treats_stray_quotes_as_literals(spark, tmp_path):
    header = "Brand,Description,PODate,Dollars\n"
    (tmp_path / "a.csv").write_text(
        header + '1,12" tall,2024-01-05 00:00:00,.5\n2,"a,b",,5.\n'
    )
    (tmp_path / "b c.csv").write_text(
        header + '3,"two\n\n4,lines",2024-01-05T23:59:59Z,50\n5,,,\n'
    )
    df = CsvExport(spark, str(tmp_path), strict=True).read(PURCHASES_SCHEMA)
    assert_rows(
        df.select("row_no", "brand", "description", "po_date", "dollars"),
        [
            (1, 1, '12" tall', date(2024, 1, 5), 0.5),
            (2, 2, "a,b", None, 5.0),
            (3, 3, "two\n\n4,lines", date(2024, 1, 5), 50.0),
            (4, 5, None, None, None),
        ],
    )


def test_rejects_multiline_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Brand,"long\nname"\n1,2\n')
    with pytest.raises(BadExportError, match="a.csv ends within quotes"):
        CsvExport(spark, str(tmp_path))


def test_additional_date_formats_are_configurable(spark, tmp_path):
    (tmp_path / "a.csv").write_text("PODate\n05.01.2024\n5/1/2024\n1/13/2024 9:30 PM\n")

    def read_dates(**options):
        df = (
            CsvExport(spark, str(tmp_path), **options)
            .read(PURCHASES_SCHEMA)
            .orderBy("row_no")
        )
        return [row.po_date and row.po_date.isoformat() for row in df.collect()]

    assert read_dates() == [None, "2024-05-01", "2024-01-13"]
    assert read_dates(date_formats=["d/M/yyyy"]) == [None, "2024-01-05", "2024-01-13"]
    spark.conf.set(DATE_FORMATS_SETTING, "")
    with settings(spark, {DATE_FORMATS_SETTING: "dd.MM.yyyy;d/M/yyyy"}):
        assert read_dates() == ["2024-01-05", "2024-01-05", "2024-01-13"]


def test_large_file_is_scanned_once_in_parallel_and_cached_until_modified(
    spark, tmp_path, monkeypatch
):
    file = tmp_path / "prices.csv"
    file.write_text(
        "Brand,Description\n" + "".join(f'{n},"a, b"\n' for n in range(3_000))
    )
    lines_read = spark.sparkContext.accumulator(0)
    read_text = DataFrameReader.text

    @F.udf("boolean", useArrow=False)
    def count_line(_):
        lines_read.add(1)
        return True

    counting_filter = count_line.asNondeterministic()("value")
    monkeypatch.setattr(
        DataFrameReader, "text", lambda *args: read_text(*args).filter(counting_filter)
    )
    monkeypatch.delattr(DataFrameReader, "csv")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        for _ in range(2):
            df = CsvExport(spark, str(file)).read(PURCHASE_PRICES_SCHEMA)
            assert df.count() == 3_000 and len(df.inputFiles()) > 5
    assert lines_read.value == 3_001

    file.write_text("Brand\n1\n")
    assert CsvExport(spark, str(file)).read(PURCHASE_PRICES_SCHEMA).count() == 1


@pytest.mark.parametrize(("name", "opener"), [("a.csv", open), ("a.csv.gz", gzip.open)])
def test_file_with_early_multiline_field_is_parsed_only_once(
    spark, tmp_path, monkeypatch, name, opener
):
    with opener(tmp_path / name, "wt") as file:
        file.write('Brand,Description\n1,one\n2,"two\nlines"\n')
    monkeypatch.delattr(DataFrameReader, "text")
    df = CsvExport(spark, str(tmp_path)).read(PURCHASE_PRICES_SCHEMA)
    assert_rows(df.select("row_no", "description"), [(1, "one"), (2, "two\nlines")])


def test_reads_export_mixing_early_late_and_no_multiline_fields(spark, tmp_path):
    filler = "x" * 200_000
    (tmp_path / "a.csv").write_text(
        f'Brand,Description\n1,"{filler}"\n2,"late\nbreak"\n'
    )
    (tmp_path / "b.csv").write_text('Description,Brand\n"early\nbreak",3\n')
    (tmp_path / "c.csv").write_text(f'Description,Brand\n"{filler}",4\n')
    df = CsvExport(spark, str(tmp_path), strict=True).read(PURCHASE_PRICES_SCHEMA)
    assert_rows(
        df.select("row_no", "brand", "description"),
        [(1, 1, filler), (2, 2, "late\nbreak"), (3, 3, "early\nbreak"), (4, 4, filler)],
    )


def test_standard_amount_formats_parse_without_cleaning(spark):
    amounts = {
        ".5": 0.5,
        "5.": 5.0,
        " -1.25 ": -1.25,
        "12345e-4": 1.2345,
        "5E-05": 0.0001,
    }
    df = spark.createDataFrame([(text,) for text in amounts], "text string")
    parsed_amount = parse_as(
        F.col("text"), AMOUNT, lambda text: F.raise_error(text).cast("string")
    )
    assert_rows(df.select("text", parsed_amount), amounts.items())


def test_cached_export_is_smaller_than_equivalent_saved_table(spark, tmp_path):
    file = tmp_path / "prices.csv"
    file.write_text(
        "row_no,Brand\n" + "".join(f"{n},{n % 50}\n" for n in range(30_000))
    )
    df = CsvExport(spark, str(file)).read(PURCHASE_PRICES_SCHEMA)
    assert save_table(df, str(tmp_path / "plain")).count() == 30_000
    cached_bytes = sum(
        Path(unquote(urlparse(uri).path)).stat().st_size for uri in df.inputFiles()
    )
    assert cached_bytes < sum(
        part.stat().st_size for part in part_files(tmp_path / "plain")
    )
