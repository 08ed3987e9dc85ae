"""Tests that an incremental refresh matches a full rebuild over existing and landed data."""

import json

import pytest

from provender.plans.outputs import OUTPUTS
from provender.plans.refresh import IncrementalRefresh
from provender.queries import JOBS
from provender.sources.landing import read_landed_lines
from provender.sources.schemas import (
    AMOUNT,
    DATE,
    SOURCE_SCHEMAS,
    STRING,
    get_export_name,
)
from provender.sources.tables import Sources
from provender.toolkit.filesystem import FileSystem
from tests.support import (
    assert_rows,
    expected_rows,
    part_files,
    read_rows,
    write_tables,
)


def landed_rows(data_dir, table_name):
    """Return a source table's accepted rows in arrival order, as parsed by the reference SQL."""
    rows = {}
    columns = "source_name, file_id, line_no, name, words, amount, day, whole"
    fields = {
        field.name.replace("_", ""): field for field in SOURCE_SCHEMAS[table_name]
    }
    for source, file_id, line_no, name, text, amount, date, integer in expected_rows(
        data_dir, "landed_fields", columns
    ):
        if source == get_export_name(table_name) and name in fields:
            value = {STRING: text, AMOUNT: amount, DATE: date}.get(
                fields[name].dataType, integer
            )
            rows.setdefault(10**6 * file_id + line_no, {})[fields[name].name] = value
    return [{**row, "row_no": row_no} for row_no, row in sorted(rows.items())]


@pytest.fixture(scope="module")
def combined_dir(untidy_dir, tmp_path_factory):
    tables = {name: read_rows(untidy_dir, name) for name in SOURCE_SCHEMAS}
    for name in ("purchases", "store_sales", "vendor_invoice"):
        tables[name] += landed_rows(untidy_dir, name)
    price_struct = "{brand: brand, description: description, price: actual_price, volume: volume::TEXT}"
    prices = [
        price_row
        for (price_row,) in expected_rows(untidy_dir, "upsert_price_list", price_struct)
    ]

    def inventory_key(row):
        return row.get("store"), row.get("brand")

    updates = [
        row
        for row in landed_rows(untidy_dir, "end_inventory")
        if None not in inventory_key(row)
    ]
    unchanged = [
        row
        for row in tables["end_inventory"]
        if inventory_key(row) not in map(inventory_key, updates)
    ]
    tables |= {"purchase_prices": prices, "end_inventory": unchanged + updates}
    return write_tables(tmp_path_factory.mktemp("combined"), tables)


def test_refresh_matches_rebuild_across_batches_crashes_and_replays(
    spark, untidy_dir, combined_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    landed_df = read_landed_lines(spark, untidy_dir)
    refresh = IncrementalRefresh(spark, output_dir)
    refresh.start(Sources.in_folder(spark, untidy_dir))
    refresh.publish()
    # Split every file across two batches; half of the files have no header in the first batch.
    refresh.take(landed_df.filter("(file_id + line_no) % 2 = 0"))

    original_rename = FileSystem.rename

    def rename_and_fail(fs, path, new_path):
        original_rename(fs, path, new_path)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(FileSystem, "rename", rename_and_fail)
        refresh.publish()
    for name in OUTPUTS:
        assert_rows(refresh.outputs.read(name), expected_rows(untidy_dir, name))

    IncrementalRefresh(spark, output_dir).take(
        landed_df.filter("(file_id + line_no) % 2 = 1")
    )
    lines = read_rows(untidy_dir, "landed_csv_lines")
    lines_only_dir = write_tables(tmp_path / "in", {"landed_csv_lines": lines})
    overview_df = JOBS["refresh_published_outputs"](spark, lines_only_dir, output_dir)
    for name in OUTPUTS:
        assert_rows(refresh.outputs.read(name), expected_rows(combined_dir, name))
    assert overview_df.count() == refresh.outputs.read("vendor_summary").count()

    rejected_counts = expected_rows(
        untidy_dir, "csv_intake_audit", "file_id, rejected_lines"
    )
    quarantine_counts = refresh.quarantine().groupBy("file_id").count()
    assert_rows(
        quarantine_counts,
        [(file_id, count) for file_id, count in rejected_counts if count],
    )
    metrics = json.loads(part_files(f"{output_dir}/validation_metrics")[0].read_text())
    total_columns = [name for name in metrics if "total" in name]
    assert_rows(
        [[metrics[name] for name in total_columns]],
        expected_rows(combined_dir, "validation_metrics", ", ".join(total_columns)),
    )
    with pytest.raises(FileExistsError):
        refresh.start(Sources.in_folder(spark, untidy_dir))
