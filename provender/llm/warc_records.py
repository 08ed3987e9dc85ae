"""Encode and decode compressed WARC records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class _CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one complete, valid record."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record with lowercase header names, or a corrupt byte range with its ``error``."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def labelled_digest(data: bytes) -> str:
    """Return a digest header value in the conventional format: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its length and block digest. Omits null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def read_records(archive: BinaryIO) -> Iterator[WarcRecord]:
    """Read and verify the records in order, holding one at a time in memory.

    Each corrupt byte range is reported once, and reading resumes at the next valid record.
    """
    size = archive.seek(0, io.SEEK_END)
    offset, pending_error = archive.seek(0), None
    while offset < size:
        try:
            headers, payload = _read_record(_GzipMemberReader(archive))
        except (_CorruptRecordError, zlib.error) as error:
            pending_error = pending_error or (offset, str(error))
            _seek_next_member(archive, offset + 1)
        else:
            if pending_error:
                yield WarcRecord(
                    pending_error[0], offset - pending_error[0], error=pending_error[1]
                )
            pending_error = None
            yield WarcRecord(offset, archive.tell() - offset, headers, payload)
        offset = archive.tell()
    if pending_error:
        yield WarcRecord(
            pending_error[0], size - pending_error[0], error=pending_error[1]
        )


class _GzipMemberReader:
    """Reader that incrementally decompresses the gzip member at an archive's current position."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._ready = bytearray()

    def read(self, size: int) -> bytes:
        while len(self._ready) < size:
            self._inflate()
        data = bytes(self._ready[:size])
        del self._ready[:size]
        return data

    def read_through(self, delimiter: bytes) -> bytes:
        search_start = 0
        while (index := self._ready.find(delimiter, search_start)) < 0:
            search_start = max(0, len(self._ready) - len(delimiter))
            self._inflate()
        return self.read(index + len(delimiter))

    def finish(self) -> None:
        """Verify that the member is fully consumed, then seek to the start of the next one."""
        while not self._ready and not self._inflater.eof:
            self._inflate()
        if self._ready:
            raise _CorruptRecordError("the gzip member goes on after its record")
        self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)

    def _inflate(self) -> None:
        if self._inflater.eof:
            raise _CorruptRecordError("the gzip member ends within its record")
        compressed = self._inflater.unconsumed_tail or self._archive.read(_CHUNK_BYTES)
        inflated = self._inflater.decompress(compressed, 4 * _CHUNK_BYTES)
        if not compressed and not inflated:
            raise _CorruptRecordError("the archive ends within a gzip member")
        self._ready += inflated


def _read_record(member: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    if member.read(5) != b"WARC/":
        raise _CorruptRecordError("the gzip member holds no WARC record")
    header_text = member.read_through(_BLANK_LINE).decode(errors="replace")
    unfolded_lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")[1:-2]
    fields = (line.partition(":") for line in unfolded_lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise _CorruptRecordError("the record has no valid Content-Length")
    block = member.read(int(headers["content-length"]))
    if member.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError(
            "the record doesn't end where its Content-Length says"
        )
    member.finish()
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    # Revisit and truncated records don't contain the full payload that their digest refers to.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _verify_digest(headers: Mapping[str, str], header_name: str, data: bytes) -> None:
    """Verify a Base32 or hex digest header, if it is present and uses a supported algorithm."""
    algorithm, _, expected_digest = headers.get(header_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected_digest.rstrip("=") not in encoded_digests:
            raise _CorruptRecordError(f"the record doesn't match its {header_name}")


def _seek_next_member(archive: BinaryIO, offset: int) -> None:
    """Seek to the first gzip magic number at or after ``offset``, or to EOF if there is none."""
    archive.seek(offset)
    buffer = b""
    while chunk := archive.read(_CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (index := buffer.find(_GZIP_MAGIC)) >= 0:
            archive.seek(index - len(buffer), io.SEEK_CUR)
            return
