"""Write web pages to WARC archives with payload deduplication, and read archives back.

Tasks stream the archives through PyArrow, so the folder must be on a file system that PyArrow
supports and all executors can access: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from provender.llm.text import empty_if_null, row_key
from provender.llm.warc_records import encode_record, labelled_digest, read_records
from provender.toolkit.combine import LARGE_LOOKUP_SALTS, salted_join, union_by_name
from provender.toolkit.filesystem import FileSystem, join
from provender.toolkit.workspace import save_table, stage_to_parquet

PAGE_ID_HEADER = "WARC-Page-ID"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        *((name, pa.string()) for name in _HEADER_COLUMNS),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page and one archive per partition to a new or empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id (nulls last) becomes a response record and the rest become revisits of it. A
    duplicate row is a revisit of its first copy. Null HTML is written as an empty payload, a null
    id or URL omits its header, and characters not allowed in headers are percent-encoded. Other
    columns are ignored, and empty input produces no archives. Returns the manifest (``archive``,
    ``records``), which is also saved in the folder.
    """
    fs = FileSystem(pages.sparkSession)
    if any(fs.children(folder)):
        raise FileExistsError(f"{folder} is not empty")
    keyed_pages = pages.select(
        row_key(id_column, url_column, empty_if_null(html_column)).alias("key"),
        F.col(url_column).alias("url"),
        empty_if_null(html_column).cast("binary").alias("payload"),
    )
    copy_index = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    with_originals = keyed_pages.join(
        _find_original_pages(keyed_pages, min_revisit_bytes), "key", "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest = with_originals.withColumn("copy", copy_index).mapInArrow(
        partial(_write_archive, fs.absolute(folder), date),
        "archive string, records long",
    )
    return save_table(manifest, join(folder, "manifest.parquet"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc.gz`` files under a path into one row per record, verifying digests.

    Each archive is read sequentially by a single task. ``offset`` and ``length`` locate a record's
    gzip member. A corrupt byte range produces one row with an ``error`` and no payload.
    """
    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return listing.select("path").mapInArrow(
        _read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Index response and revisit records with the size and digest of their full payload.

    A revisit inherits both from the response it refers to if their digests match; otherwise they
    are null. Page ids are returned as strings. A corrupt record fails the job.
    """
    error_message = F.format_string("%s, byte %d: %s", "archive", "offset", "error")
    type_if_valid = F.when(F.isnull("error"), F.col("record_type"))
    index = stage_to_parquet(
        records.select(
            F.try_url_decode(F.col("headers")[PAGE_ID_HEADER.lower()]).alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            type_if_valid.otherwise(F.raise_error(error_message)).alias("record_type"),
            *("refers_to", "record_id", "target_uri", "archive", "offset", "length"),
        ),
        "captures",
    )
    responses = index.where("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("refers_to"),
        "payload_digest",
        F.struct("page_id", "payload_bytes", "payload_digest").alias("original"),
    )
    revisits = salted_join(
        index.where("record_type = 'revisit'"),
        originals.distinct(),
        ["refers_to", "payload_digest"],
        spread_by=["record_id"],
        salts=LARGE_LOOKUP_SALTS,
    ).withColumns(
        {
            "refers_to": F.col("original.page_id"),
            "payload_bytes": F.col("original.payload_bytes"),
            "payload_digest": F.col("original.payload_digest"),
        }
    )
    return union_by_name(responses, revisits.drop("original"))


def _find_original_pages(keyed_pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicated payload to the smallest page key with that payload."""
    # SHA-1 is vulnerable to collision attacks, so it is only used in headers, never to deduplicate.
    digests = stage_to_parquet(
        keyed_pages.where(F.octet_length("payload") >= min_bytes).select(
            "key", F.unhex(F.sha2("payload", 256)).alias("digest")
        ),
        "payloads",
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("key").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicates = salted_join(
        digests, originals, ["digest"], ["key"], "inner", LARGE_LOOKUP_SALTS
    )
    return duplicates.groupBy("key").agg(F.min("original").alias("original"))


def _locate(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, location = path.partition(":")
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    fs, base_path = _locate(folder)
    fs.create_dir(base_path)
    # Write to a temporary file and rename it once complete, so task retries leave no duplicates.
    temp_path = f"{base_path}/_{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for record_count, page in enumerate(chain([first_page], pages), start=1):
            archive.write(_encode_page_record(page, date))
    fs.move(temp_path, f"{base_path}/{file_name}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _encode_page_record(page: dict, date: str) -> bytes:
    def build_record_id(key: dict, copy_index: int) -> str:
        name = f"{date} {key['id']!r} {key['content']} {copy_index}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    key = page["key"]
    url = page["url"]
    payload = page["payload"]
    is_revisit = page["original"] is not None and (
        page["original"] != key or page["copy"] > 0
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(key, page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=punctuation),
        PAGE_ID_HEADER: None if key["no_id"] else quote(str(key["id"])),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["original"], 0) if is_revisit else None,
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _read_archives(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for listing in listings for path in listing["path"].to_pylist()):
        fs, file_path = _locate(path)
        with io.BufferedReader(fs.open_input_file(file_path), _BUFFER_BYTES) as archive:
            for record in read_records(archive):
                header_values = {
                    column: record.headers.get(header)
                    for column, header in _HEADER_COLUMNS.items()
                }
                rows.append({"archive": path, **vars(record), **header_values})
                buffered_bytes += record.length + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
