"""Test WARC round trips and corruption detection. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from provender.llm.queries import archived_pages
from provender.llm.warc import index_captures, read_archives, write_archives
from provender.llm.warc_records import encode_record, labelled_digest, read_records
from tests.support import assert_rows, read_rows

RANDOM_BYTES = Random(1).randbytes(100_000)


def sha1_base32(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def make_resource_record(payload):
    headers = {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(payload)}
    return encode_record(headers, payload)


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


@pytest.fixture
def pages(spark):
    def build(*rows):
        df = spark.createDataFrame(list(rows), "page_id long, url string, html string")
        return df.withColumns(
            dict.fromkeys(("key", "payload", "copy", "original"), F.lit(0))
        )

    return build


def test_records_are_framed_by_length_regardless_of_payload():
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        make_resource_record(b"nested"),
        RANDOM_BYTES,
        b"a" * 1_000_000,
    ]
    members = [make_resource_record(payload) for payload in payloads]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == payloads
    assert [record.length for record in records] == [len(member) for member in members]


@pytest.mark.parametrize(
    ("member", "complaint"),
    [
        (
            replace_in_gzip_member(make_resource_record(b"hello"), b"hello", b"jello"),
            "block-digest",
        ),
        (
            encode_record({"WARC-Payload-Digest": labelled_digest(b"a")}, b"b"),
            "payload-digest",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"hello"), b"Length: 5", b"Length: 4"
            ),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"hello"), b"Length: 5", b"Length: 50"
            ),
            "ends within",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"hello"), b"Length: 5", b"Length: -5"
            ),
            "Content-Length",
        ),
        (gzip.compress(gzip.decompress(make_resource_record(b"hello")) * 2), "goes on"),
        (gzip.compress(b"plain text"), "no WARC record"),
        (make_resource_record(RANDOM_BYTES)[:50_000], ""),
        (b"not gzip \x1f\x8b\x08 at all", "header check"),
    ],
    ids=range(9),
)
def test_reports_corrupt_record_once_and_continues_reading(member, complaint):
    first, corrupt, last = read_records(
        io.BytesIO(make_resource_record(b"1") + member + make_resource_record(b"2"))
    )
    assert (first.payload, corrupt.payload, last.payload) == (b"1", None, b"2")
    assert complaint in corrupt.error and corrupt.length == len(member)


def test_reads_folded_headers_and_sha256_digests():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nnote: a\r\n\tb\r\nwarc-block-digest: SHA256:{digest}\r\ncontent-length: 2"
    (record,) = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nhi\r\n\r\n".encode()))
    )
    assert (record.payload, record.headers["note"]) == (b"hi", "a b")


@pytest.mark.usefixtures("many_partitions")
def test_deduplicates_identical_payloads(spark, pages, tmp_path):
    long_page = "<p>" * 1_000_000
    unicode_page = "雪\r\n\r\n"
    output_dir = tmp_path / "100% #1"
    rows = [
        (7, "a", unicode_page),
        (3, "b\r\nWARC-Type: x", unicode_page),
        (None, None, unicode_page),
        (4, "c", None),
    ]
    rows += [(5, "d", ""), (6, "e", long_page), (6, "e", long_page)]
    manifest = write_archives(pages(*rows), str(output_dir)).collect()
    assert sum(row.records for row in manifest) == 7 and len(manifest) > 1

    index = index_captures(read_archives(spark, str(output_dir)))
    assert_rows(
        index.select(index.columns[:5]),
        [
            ("3", 7, sha1_base32(unicode_page), "response", None),
            ("7", 7, sha1_base32(unicode_page), "revisit", "3"),
            (None, 7, sha1_base32(unicode_page), "revisit", "3"),
            ("4", 0, sha1_base32(""), "response", None),
            ("5", 0, sha1_base32(""), "revisit", "4"),
            ("6", 3_000_000, sha1_base32(long_page), "response", None),
            ("6", 3_000_000, sha1_base32(long_page), "revisit", "6"),
        ],
    )
    assert index.select("record_id").distinct().count() == 7
    entry = index.filter("page_id = '3'").first()
    member = (output_dir / Path(entry.archive).name).read_bytes()[entry.offset :][
        : entry.length
    ]
    assert gzip.decompress(member).endswith(f"\r\n\r\n{unicode_page}\r\n\r\n".encode())
    with pytest.raises(FileExistsError):
        write_archives(pages(*rows), str(output_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, pages, tmp_path):
    pages_df = pages((1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc"))
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    revisits = index_captures(read_archives(spark, str(tmp_path))).filter(
        "record_type = 'revisit'"
    )
    assert_rows(revisits.select("page_id", "refers_to"), [("4", "3")])


def test_indexing_corrupt_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_resource_record(b"whole") + make_resource_record(RANDOM_BYTES)[:99]
    )
    records = read_archives(spark, str(tmp_path))
    assert [row.error is None for row in records.collect()] == [True, False]
    with pytest.raises(Exception, match="cut.warc.gz, byte"):
        index_captures(records)


def test_empty_input_writes_no_archives(spark, pages, tmp_path):
    assert write_archives(pages(), str(tmp_path / "new")).isEmpty()
    assert index_captures(read_archives(spark, str(tmp_path / "new"))).isEmpty()


def test_job_round_trips_every_page(spark, typical_dir, tmp_path):
    source_rows = [tuple(row.values()) for row in read_rows(typical_dir, "pages")]
    assert_rows(
        archived_pages(spark, typical_dir, str(tmp_path)),
        [
            (n, len(html.encode()), sha1_base32(html), "response", None, url)
            for n, url, html in source_rows
        ],
    )
    payloads = read_archives(spark, str(tmp_path)).select(
        F.col("payload").cast("string")
    )
    assert_rows(payloads, [(html,) for *_, html in source_rows])
