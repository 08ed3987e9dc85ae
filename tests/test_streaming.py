"""Tests that streaming jobs match the batch results across crashes and restarts."""

import os
from collections import defaultdict
from datetime import timedelta
from itertools import count
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from provender.cli import main
from provender.operators.summary import MATCHED, SALES_ONLY
from provender.sources.saved import VersionedTable
from provender.streaming.daily_close import DailyCloseStream
from provender.streaming.intake import SalesIngestionStream
from provender.streaming.job import StreamJob, read_parquet_stream
from provender.streaming.orders import UnmatchedOrdersStream, VendorOtifStream
from provender.streaming.sales import (
    MonthlySalesStream,
    RollingDemandStream,
    SkuProfitStream,
)
from provender.toolkit.filesystem import FileSystem
from tests.support import (
    SCHEMAS,
    make_arrow_table,
    assert_rows,
    expected_rows,
    read_rows,
)


class StreamHarness:
    """Manage a streaming job's input directories and create a new job instance for each run."""

    def __init__(self, spark, folder, job_type, *tables):
        self._spark = spark
        self._folder = folder
        self._job_type = job_type
        self._tables = tables
        self._serials = count(1)
        for name in tables:
            (folder / name).mkdir()

    @property
    def job(self):
        return self._job_type(self._spark, str(self._folder / "job"))

    def deliver(self, table_name, rows):
        seq_no = next(self._serials)
        path = self._folder / f"{seq_no}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), path)
        os.utime(path, (seq_no, seq_no))
        path.rename(self._folder / table_name / path.name)

    def run(self):
        input_streams = (
            read_parquet_stream(self._spark, str(self._folder / n), SCHEMAS[n], 1)
            for n in self._tables
        )
        self.job.catch_up(*input_streams)
        return self.job.result()

    def crash(self):
        """Fail the next micro-batch after its first table commit, before Spark checkpoints it."""
        original_touch = FileSystem.touch

        def touch_and_fail(fs, path):
            original_touch(fs, path)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(FileSystem, "touch", touch_and_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.run()

    def replay(self, folder, order=None):
        """Stream each table in three chunks, injecting a crash on the second."""
        tables = {name: read_rows(folder, name) for name in self._tables}
        for chunk_idx, action in enumerate([self.run, self.crash, self.run]):
            for name, rows in tables.items():
                rows = sorted(rows, key=order) if order else rows
                self.deliver(
                    name,
                    rows[chunk_idx * len(rows) // 3 : (chunk_idx + 1) * len(rows) // 3],
                )
            action()
        return self.job.result()


@pytest.fixture
def harness(spark, tmp_path):
    return lambda job_type, *tables: StreamHarness(spark, tmp_path, job_type, *tables)


def test_monthly_sales(harness, untidy_dir):
    result = harness(MonthlySalesStream, "store_sales").replay(untidy_dir)
    assert_rows(result, expected_rows(untidy_dir, "monthly_sales"))


def test_sku_profit(harness, untidy_dir):
    result = harness(SkuProfitStream, "purchases", "store_sales").replay(untidy_dir)
    assert_rows(
        result, expected_rows(untidy_dir, "vendor_summary", ", ".join(result.columns))
    )


def test_sales_only_sku_becomes_matched_when_purchase_arrives(harness):
    stream = harness(SkuProfitStream, "purchases", "store_sales")
    stream.deliver("store_sales", [dict(vendor_no=1, brand=2, sales_dollars=50)])
    assert_rows(stream.run().select("row_type", "gross_profit"), [(SALES_ONLY, None)])
    stream.deliver(
        "purchases", [dict(vendor_number=1, brand=2, purchase_price=3, dollars=30)]
    )
    assert_rows(stream.run().select("row_type", "gross_profit"), [(MATCHED, 20.0)])


def test_vendor_otif(harness, untidy_dir):
    result = harness(VendorOtifStream, "purchases").replay(untidy_dir)
    assert_rows(
        result.drop("negative_pos"),
        expected_rows(untidy_dir, "vendor_otif", "* EXCLUDE vendor_name"),
    )
    negative_counts = expected_rows(
        untidy_dir, "vendor_lead_time", "vendor_number, negative_lead_time_count"
    )
    assert_rows(result.select("vendor_number", "negative_pos"), negative_counts)


def test_later_receipts_reclassify_order_as_on_time_then_late(harness):
    stream = harness(VendorOtifStream, "purchases")
    order = dict(vendor_number=1, po_number=5, po_date="2024-03-10")
    expected_by_date = {
        "2024-03-01": [],
        "2024-03-24": [(1, 1, 0)],
        "2024-03-25": [(1, 0, 0)],
    }
    for receiving_date, expected in expected_by_date.items():
        stream.deliver("purchases", [{**order, "receiving_date": receiving_date}])
        assert_rows(
            stream.run().select("total_pos", "on_time_pos", "negative_pos"), expected
        )


def test_unmatched_orders(harness, untidy_dir):
    result = harness(UnmatchedOrdersStream, "purchases", "vendor_invoice").replay(
        untidy_dir
    )
    columns = """vendor_number, po_number, match_status,
        line_rows + invoice_rows, line_dollars + invoice_dollars"""
    missing_by_status = {"not_invoiced": "invoice", "no_lines": "receipt"}
    expected = [
        (vendor, po_number, missing_by_status[status], *totals)
        for vendor, po_number, status, *totals in expected_rows(
            untidy_dir, "invoice_po_match", columns
        )
        if status in missing_by_status
    ]
    assert_rows(result, expected)


def test_rolling_demand(harness, untidy_dir):
    windows = defaultdict(list)
    for sale in read_rows(untidy_dir, "store_sales"):
        if sale["brand"] is not None and sale["sales_date"]:
            for window_start in (
                sale["sales_date"] - timedelta(days=offset) for offset in range(28)
            ):
                if window_start.weekday() == 0:
                    windows[sale["brand"], window_start].append(sale)
    expected = [
        (
            *key,
            len(sales),
            *(
                sum(s[name] or 0 for s in sales)
                for name in ("sales_quantity", "sales_dollars")
            ),
        )
        for key, sales in windows.items()
    ]
    assert_rows(
        harness(RollingDemandStream, "store_sales").replay(untidy_dir), expected
    )


@pytest.mark.parametrize("folder", ["typical_dir", "untidy_dir"])
def test_daily_close(harness, request, folder):
    folder = request.getfixturevalue(folder)
    max_date_by_store = {}
    daily_totals = defaultdict(lambda: [0, 0, 0, 0])
    late_rows = []
    for sale in sorted(read_rows(folder, "store_sales"), key=itemgetter("row_no")):
        store, day = sale["store"], sale["sales_date"]
        if store is not None and day:
            max_date_by_store[store] = max(max_date_by_store.get(store, day), day)
            is_late = (max_date_by_store[store] - day).days > 7
            daily_totals[store, day][2 * is_late] += 1
            daily_totals[store, day][2 * is_late + 1] += sale["sales_dollars"] or 0
            late_rows += [tuple(sale.values())] * is_late

    stream = harness(DailyCloseStream, "store_sales")
    result = stream.replay(folder, order=itemgetter("row_no"))
    assert_rows(result, [(*key, *totals) for key, totals in daily_totals.items()])
    assert_rows(stream.job.adjustments(), late_rows)


def test_csv_ingestion(harness, untidy_dir):
    stream = harness(SalesIngestionStream, "landed_csv_lines")
    control_totals = stream.replay(untidy_dir)
    assert_rows(stream.job.sales(), expected_rows(untidy_dir, "ingest_sales_csv"))

    audit_rows = expected_rows(
        untidy_dir,
        "csv_intake_audit",
        "source_name, file_id, accepted_lines, rejected_lines",
    )
    file_counts = [row[1:] for row in audit_rows if row[0] == "sales"]
    assert_rows(
        control_totals.select("file_id", "sale_rows"),
        [(file_id, valid) for file_id, valid, _ in file_counts if valid],
    )
    not_ingested_df = stream.job.quarantine().drop("reason").union(stream.job.held())
    assert_rows(
        not_ingested_df.groupBy("file_id").count(),
        [(file_id, invalid) for file_id, _, invalid in file_counts if invalid],
    )
    assert_rows(stream.job.held().select("file_id").distinct(), [(20,)])

    for _ in range(2):
        stream.job.finish()
    quarantine_counts = stream.job.quarantine().groupBy("file_id").count()
    assert_rows(
        quarantine_counts,
        [(file_id, invalid) for file_id, _, invalid in file_counts if invalid],
    )
    assert stream.job.held().isEmpty()


def one_order(number):
    dates = dict(po_date="2024-01-01", receiving_date="2024-01-02")
    return [dict(vendor_number=1, po_number=number, **dates)]


def one_day(number):
    return [dict(row_no=number, store=1, sales_date=f"2024-01-{number:02d}")]


def one_file(number):
    lines = enumerate(["Brand", "7"], start=1)
    return [
        dict(file_id=number, line_no=n, source_name="sales", line_text=x)
        for n, x in lines
    ]


@pytest.mark.parametrize(
    ("job_type", "table", "batch", "counted"),
    [
        (VendorOtifStream, "purchases", one_order, "total_pos"),
        (DailyCloseStream, "store_sales", one_day, "on_time_rows"),
        (SalesIngestionStream, "landed_csv_lines", one_file, "sale_rows"),
    ],
)
def test_compaction_limits_directories_scanned_per_batch(
    harness, monkeypatch, job_type, table, batch, counted
):
    scanned_dirs = []
    original_scan = VersionedTable._scan
    monkeypatch.setattr(StreamJob, "compact_after", 2)
    monkeypatch.setattr(
        VersionedTable,
        "_scan",
        lambda *args: scanned_dirs.append(args[1]) or original_scan(*args),
    )
    stream = harness(job_type, table)
    for number in range(1, 7):
        stream.deliver(table, batch(number))
    assert stream.run().groupBy().sum(counted).first()[0] == 6
    assert max(map(len, scanned_dirs)) == 2


def test_running_query_processes_new_files(spark, harness, tmp_path):
    stream = harness(MonthlySalesStream, "store_sales")
    input_stream = read_parquet_stream(
        spark, str(tmp_path / "store_sales"), SCHEMAS["store_sales"]
    )
    query = stream.job.start(input_stream, every="100 milliseconds")
    try:
        for expected_count in (1, 2):
            stream.deliver(
                "store_sales", [dict(vendor_no=1, brand=2, sales_date="2024-05-06")]
            )
            query.processAllAvailable()
            assert_rows(stream.job.result().select("sale_rows"), [(expected_count,)])
    finally:
        query.stop()


def test_stream_command(harness, tmp_path, capsys):
    stream = harness(MonthlySalesStream, "store_sales")
    stream.deliver("store_sales", [dict(vendor_no=1, brand=2, sales_date="2024-05-06")])
    assert (
        main(["stream", "monthly_sales", f"{tmp_path}/job", f"{tmp_path}/store_sales"])
        == 0
    )
    assert "2024-05" in capsys.readouterr().out
