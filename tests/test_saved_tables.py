"""Tests for crash recovery and idempotent writes in versioned and warehouse tables."""

import os
import uuid
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from provender.plans.load import load_warehouse
from provender.plans.mart import Mart
from provender.plans.outputs import OutputFolder
from provender.sources.csv_files import write_csv
from provender.sources.exports import BadExportError
from provender.sources.line_sets import build_line_bitmap, exclude_processed_lines
from provender.sources.saved import AppendTable, KeyedTable
from provender.sources.schemas import BIGINT, STRING, table_schema
from provender.sources.warehouse import Warehouse
from provender.toolkit import workspace
from tests.support import assert_rows, part_files

SCHEMA = table_schema(key=BIGINT, value=STRING)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


@pytest.mark.parametrize("compact_after", [2, 20])
def test_upsert_inserts_updates_and_deletes(spark, rows, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after)
    batches = [
        [(1, "a"), (2, "b")],
        [(2, "c"), (3, "d")],
        [(1, None)],
        [(1, "e"), (3, None)],
        [],
    ]
    state, snapshots = {}, []
    for batch_id, batch in enumerate(batches):
        snapshots.append(list(state.items()))
        table.upsert(rows(*batch), batch_id, remove=F.col("value").isNull())
        state = {key: value for key, value in (state | dict(batch)).items() if value}
    assert_rows(table.read(), state.items())
    assert_rows(table.read(keys_of=rows((2, None), (3, None))), [(2, "c")])
    for batch_id, snapshot in enumerate(snapshots):
        assert_rows(table.read(before=batch_id), snapshot)


def test_replayed_batch_is_skipped(spark, rows, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "appended"), SCHEMA)
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["key"])
    for batch_id, value in [(0, "a"), (1, "b"), (1, "again")]:
        append_table.append(rows((batch_id, value)), batch_id)
        keyed_table.upsert(rows((1, value)), batch_id)
    assert_rows(append_table.read(), [(0, "a"), (1, "b")])
    assert_rows(keyed_table.read(), [(1, "b")])


def test_write_without_commit_marker_is_ignored(spark, rows, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows((1, "kept")))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("provender.toolkit.filesystem.FileSystem.touch", raise_interrupt)
        table.upsert(rows((1, "lost")), lines=spark.sql("SELECT 1L, 0L, 2L"))
    assert table.taken_lines().isEmpty()
    table.upsert(rows((2, "new")))
    assert_rows(table.read(), [(1, "kept"), (2, "new")])


def test_compaction_limits_directory_count_and_preserves_processed_lines(
    spark, rows, tmp_path
):
    def make_lines_df(*line_nos):
        return spark.createDataFrame(
            [(1, n) for n in line_nos], "file_id long, line_no long"
        )

    processed_line_nos = [-1, 0, 1, 63, 64, 65, 127, 128, 2**40, 5, 6]
    for key, line_no in enumerate(processed_line_nos):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
        table.upsert(rows((key, "x")), lines=build_line_bitmap(make_lines_df(line_no)))
    # Of the 11 versions, nine are compacted into one directory and two remain uncompacted.
    assert len({os.path.dirname(file) for file in table.read().inputFiles()}) == 3
    assert_rows(
        table.read(keys_of=rows((0, None), (10, None), (99, None))),
        [(0, "x"), (10, "x")],
    )
    unprocessed_df = exclude_processed_lines(
        make_lines_df(*processed_line_nos, 2, 62, -64), table.taken_lines()
    )
    assert_rows(unprocessed_df, [(1, 2), (1, 62), (1, -64)])


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = workspace.get_checkpoint_dir(spark).removeprefix("file:")
    (file,) = workspace.stage_to_parquet(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert checkpoint_dir in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, f"test_{uuid.uuid4().hex}", os.path.relpath(tmp_path / "it's tables")
    )


def test_load_overwrites_rows_and_failed_load_preserves_them(
    spark, warehouse, tmp_path
):
    export_path = tmp_path / "purchases.csv"
    count_sql = f"SELECT count(*), sum(dollars) FROM {warehouse.database}.purchases"
    for content in ("Brand,Dollars\n1,5\n", "Brand,Dollars\n1,2\n1,2\n"):
        export_path.write_text(content)
        assert load_warehouse(warehouse, str(tmp_path), str(tmp_path / "outputs")) == [
            "purchases"
        ]
    assert_rows(spark.sql(count_sql), [(2, 4.0)])
    assert len(list((tmp_path / "it's tables" / "purchases").iterdir())) == 2

    # Synthetic export with a truncated last line.
    export_path.write_text("row_no,Brand,Dollars,Note\n" + "1,1,9,x\n" * 5_000 + "2,1")
    with pytest.raises(
        BadExportError, match="purchases.csv doesn't fit its header: 2,1"
    ):
        load_warehouse(warehouse, str(tmp_path))
    assert_rows(spark.sql(count_sql), [(2, 4.0)])
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "purchases"
    ]


def test_unknown_exports_load_as_strings_and_allow_schema_changes(warehouse, tmp_path):
    for content, expected in [
        ("a\n1\n", ("1",)),
        ("Store No.,city\n007,Elm\n", ("007", "Elm")),
    ]:
        (tmp_path / "Store List.csv").write_text(content)
        assert load_warehouse(warehouse, str(tmp_path)) == ["store_list"]
        assert_rows(warehouse.table("store_list"), [expected])


def test_load_includes_published_summary(spark, warehouse, untidy_dir, tmp_path):
    summary_df = Mart.in_folder(spark, untidy_dir).vendor_summary
    OutputFolder(spark, str(tmp_path / "outputs")).publish("vendor_summary", summary_df)
    (tmp_path / "sales.csv").write_text('Description\n""\n" "\n')
    table_names = load_warehouse(warehouse, str(tmp_path), str(tmp_path / "outputs"))
    counts_df = warehouse.fill_counts(table_names).filter("column_name = 'description'")
    non_null_count = summary_df.filter("description IS NOT NULL").count()
    assert_rows(
        counts_df.drop("column_name"),
        [
            ("store_sales", 2, 1),
            ("vendor_summary", summary_df.count(), non_null_count),
        ],
    )


def test_publish_does_not_overwrite_managed_table(spark, warehouse):
    spark.range(3).write.saveAsTable(f"{warehouse.database}.precious")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish(spark.range(1), "precious")
    assert warehouse.table("precious").count() == 3


def test_gzipped_exports_load_losslessly_into_zstd_parquet(warehouse, table, tmp_path):
    df = table(
        "purchases", "description dollars", ('a "b", c', 1.5), ("d\ne", None), ("", 2)
    )
    write_csv(df, str(tmp_path / "purchases"), gzipped=True)
    assert {file.suffix for file in part_files(tmp_path / "purchases")} == {".gz"}

    load_warehouse(warehouse, str(tmp_path))
    assert_rows(warehouse.table("purchases"), df.collect())
    footers = map(pq.read_metadata, (tmp_path / "it's tables").rglob("part-*.parquet"))
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}
