"""Annotate every token in a corpus with the training counts of the n-grams ending at that token.

The count table is too large for one machine, so lookups use two shuffles. Each block of documents
sends its distinct n-grams, pre-aggregated, to the shards that own them. Each shard sums the counts
it receives and responds in request order. An n-gram is sent only once per block, regardless of its
frequency. N-grams are identified by 63-bit hashes, and messages are compressed arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from provender.llm.text import empty_if_null

BLOCK_BYTES = 1 << 23

# Start- and end-of-text markers. Whitespace can never collide with a real token.
_START, _END = b" ", b"\n"
# The lowest bit of a key distinguishes unigrams from higher-order n-grams.
_SINGLE = np.uint64(1)
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class NgramCountBlock:
    """A block of documents with their tokens concatenated. Count matrices have one row per order."""

    ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return np.cumsum(self.lengths) - self.lengths


def count_ngrams(
    docs: DataFrame,
    is_training: Column,
    order: int,
    id_column: str,
    text_column: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count n-grams and return one row per block of documents, to unpack with ``iter_count_blocks``.

    ``counts`` cover all training documents, while ``deleted_counts`` are leave-one-out counts that
    exclude the token's own document. ``documents``, ``tokens`` and ``vocabulary`` sum across rows
    to the training totals.
    """
    texts = docs.select(
        F.col(id_column).alias("id"),
        is_training.eqNullSafe(True).alias("training"),
        empty_if_null(text_column).cast("binary").alias("text"),
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    num_shards = num_blocks * order
    blocks = texts.select(
        F.pmod(F.xxhash64("id", "text"), F.lit(num_blocks)).cast("int").alias("block"),
        "id",
        "training",
        F.arrow_udf(_compress_texts, "binary")("text").alias("text"),
    )
    blocks = _group_one_per_partition(blocks, "block", num_blocks)
    requests = blocks.applyInArrow(
        lambda block: _build_count_requests(block, order, num_shards),
        "shard int, asker int, keys binary, counts binary",
    )
    responses = _group_one_per_partition(requests, "shard", num_shards).applyInArrow(
        _build_count_responses, "asker int, shard int, counts binary, vocabulary long"
    )
    return blocks.cogroup(
        _group_one_per_partition(responses, "asker", num_blocks)
    ).applyInArrow(
        lambda block, block_responses: _attach_counts(block, block_responses, order),
        f"ids array<{texts.schema['id'].dataType.simpleString()}>, training array<boolean>, "
        "lengths array<long>, counts binary, deleted_counts binary, "
        "documents long, tokens long, vocabulary long",
    )


def iter_count_blocks(
    batches: Iterator[pa.RecordBatch], counts_column: str
) -> Iterator[NgramCountBlock]:
    """Unpack rows of ``count_ngrams`` one at a time, reading the counts from ``counts_column``."""
    for batch in batches:
        for row_index in range(len(batch)):
            lengths = batch["lengths"][row_index].values.to_numpy()
            yield NgramCountBlock(
                batch["ids"][row_index].values,
                batch["training"][row_index].values.to_numpy(zero_copy_only=False),
                lengths,
                _unpack_int64(batch[counts_column][row_index].as_py()).reshape(
                    -1, lengths.sum()
                ),
            )


def _group_one_per_partition(
    df: DataFrame, group_column: str, num_partitions: int
) -> GroupedData:
    """Put each group in its own partition. Hash partitioning would give some tasks several and others none."""
    return df.repartitionById(num_partitions, group_column).groupBy(group_column)


def _compress_texts(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [compressor.compress(text.as_py().lower()) for text in texts], pa.binary()
    )


def _pack_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, omitting high-order planes that are all zero."""
    values = values.ravel().view(np.uint64)
    byte_width = max(1, math.ceil(int(values.max()).bit_length() / 8))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=byte_width * len(values)
    )
    parts = [bytes([byte_width])]
    for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]:
        parts.append(compressor.compress(plane.tobytes()))
        parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def _unpack_int64(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(np.int64).ravel()


def _splitmix64_mix(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each key."""
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31


def _compute_ngram_keys(block: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token, and each document's token count."""
    decompressor = zstandard.ZstdDecompressor()
    tokenized_docs = (
        [*decompressor.decompress(text.as_py()).split(), _END] for text in block["text"]
    )
    hashed_docs = [
        np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
        for tokens in tokenized_docs
    ]
    lengths = np.array([len(hashes) for hashes in hashed_docs])
    token_hashes = np.concatenate(hashed_docs)
    keys = np.empty((order, len(token_hashes)), np.uint64)
    keys[0] = token_hashes | _SINGLE
    for order_index in range(order - 1):
        contexts = np.roll(keys[order_index], 1)
        contexts[np.cumsum(lengths) - lengths] = xxh3_64_intdigest(
            _START * (order_index + 1)
        )
        keys[order_index + 1] = (_splitmix64_mix(contexts) + token_hashes) & ~_SINGLE
    return keys, lengths


def _build_count_requests(block: pa.Table, order: int, num_shards: int) -> pa.Table:
    """Return a block's distinct n-grams and local training counts, range-partitioned by key."""
    keys, lengths = _compute_ngram_keys(block, order)
    unique_keys, counts = np.unique(keys, return_counts=True)
    held_out_mask = np.repeat(~block["training"].to_numpy(), lengths)
    held_out_keys, held_out_counts = np.unique(
        keys[:, held_out_mask], return_counts=True
    )
    counts[np.searchsorted(unique_keys, held_out_keys)] -= held_out_counts
    shard_ids = ((unique_keys >> 32) * num_shards >> 32).astype(np.int32)
    split_points = np.flatnonzero(np.diff(shard_ids)) + 1
    key_deltas = (
        np.diff(part, prepend=np.uint64(0))
        for part in np.split(unique_keys, split_points)
    )
    return pa.table(
        {
            "shard": shard_ids[np.append(0, split_points)],
            "asker": pa.repeat(block["block"][0], len(split_points) + 1),
            "keys": [_pack_int64(part) for part in key_deltas],
            "counts": [_pack_int64(part) for part in np.split(counts, split_points)],
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Return the total counts for each request. The first response also holds the shard's vocabulary size."""
    requested_keys = [
        np.cumsum(_unpack_int64(deltas.as_py()).view(np.uint64))
        for deltas in questions["keys"]
    ]
    unique_keys, inverse_indices = np.unique(
        np.concatenate(requested_keys), return_inverse=True
    )
    totals = np.zeros(len(unique_keys), np.int64)
    indices_by_request = np.split(
        inverse_indices, np.cumsum([len(keys) for keys in requested_keys])[:-1]
    )
    for indices, counts in zip(indices_by_request, questions["counts"]):
        totals[indices] += _unpack_int64(counts.as_py())
    vocabulary_sizes = np.zeros(len(requested_keys), np.int64)
    vocabulary_sizes[0] = np.count_nonzero(unique_keys[totals > 0] & _SINGLE)
    return pa.table(
        {
            "asker": questions["asker"],
            "shard": questions["shard"],
            "counts": [_pack_int64(totals[indices]) for indices in indices_by_request],
            "vocabulary": vocabulary_sizes,
        }
    )


def _attach_counts(block: pa.Table, responses: pa.Table, order: int) -> pa.Table:
    """Map the response counts, which are in sorted key order, back to the block's tokens."""
    keys, lengths = _compute_ngram_keys(block, order)
    unique_keys = np.sort(keys, axis=None)
    unique_keys = unique_keys[np.append(True, unique_keys[1:] != unique_keys[:-1])]
    totals = np.concatenate(
        [_unpack_int64(part.as_py()) for part in responses.sort_by("shard")["counts"]]
    )
    is_training = block["training"].to_numpy()
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.empty(keys.shape, np.int64)
    leave_one_out_counts = np.empty(keys.shape, np.int64)
    for order_index, ngram_keys in enumerate(keys):
        sort_indices = np.argsort(ngram_keys, kind="stable")
        sorted_keys = ngram_keys[sort_indices]
        sorted_docs = doc_indices[sort_indices]
        boundaries = (
            np.flatnonzero(
                (sorted_keys[1:] != sorted_keys[:-1])
                | (sorted_docs[1:] != sorted_docs[:-1])
            )
            + 1
        )
        in_doc_counts = np.diff(boundaries, prepend=0, append=len(sorted_keys))
        global_counts = totals[np.searchsorted(unique_keys, sorted_keys)]
        counts[order_index, sort_indices] = global_counts
        leave_one_out_counts[order_index, sort_indices] = (
            global_counts
            - np.repeat(in_doc_counts, in_doc_counts) * is_training[sorted_docs]
        )
    return pa.table(
        {
            "ids": pa.ListArray.from_arrays(
                [0, len(lengths)], block["id"].combine_chunks()
            ),
            "training": [is_training],
            "lengths": [lengths],
            "counts": [_pack_int64(counts)],
            "deleted_counts": [_pack_int64(leave_one_out_counts)],
            "documents": [is_training.sum()],
            "tokens": [lengths[is_training].sum()],
            "vocabulary": [responses["vocabulary"].to_numpy().sum()],
        }
    )
