"""Group near-duplicate texts whose 64-bit SimHash fingerprints differ in at most 3 bits.

A fingerprint is treated as a circular sequence of four 16-bit blocks. For each block, the next 23
bits are decoded to nearby Golay codewords, and each codeword index is combined with the block to
form a bucket key. Three differing bits leave at least one block unchanged. If all three fall in the
23-bit segment after that block, the preceding block is also unchanged, and so on until some segment
contains at most two, which the code tolerates. Near-duplicate fingerprints therefore always share a
bucket key, while unrelated ones rarely collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from provender.llm.golay import INDEX_BITS, WORD_BITS, find_nearby_codeword_indices
from provender.llm.text import empty_if_null, row_key
from provender.toolkit.combine import (
    LARGE_LOOKUP_SALTS,
    salted_join,
    broadcast_or_salted_join,
    union_by_name,
)
from provender.toolkit.components import connected_components
from provender.toolkit.workspace import stage_to_parquet

MAX_DISTANCE = 3
MAX_BUCKET_ROWS = 2048

_SEED = 42
_NUM_BLOCKS = MAX_DISTANCE + 1
_BLOCK_BITS = 64 // _NUM_BLOCKS


def simhash_fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text's word shingles as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Only ASCII
    letters are lower-cased. A text shorter than ``shingle_words`` is treated as a single shingle,
    and a text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(empty_if_null(text_column).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the component's smallest id).

    Near-duplicate links are transitive. Null and empty texts have fingerprint 0, which is matched
    like any other. Duplicate input rows each produce an output row. ``component_id`` is null only
    if every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_canonical_keys(
        docs, shingle_words, max_distance, id_column, text_column
    ).select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, unchanged."""
    assignments = _assign_canonical_keys(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return (
        docs.select(
            row_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
        )
        .join(assignments.filter("key = keeper"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges (``left``, ``right``) that connect distinct near-duplicate fingerprints.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    Fingerprints are bucketed by key, and Hamming distances are verified within each bucket. Buckets
    larger than ``bucket_rows`` are split repeatedly until they fit, without losing any pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_rows < 2**MAX_DISTANCE:
        raise ValueError(
            f"Distances go up to {MAX_DISTANCE}, and a bucket must hold 8 rows"
        )
    members = fingerprints.select("fingerprint").mapInArrow(
        _generate_golay_keys, "fingerprint long, bucket long, agreed long, rest long"
    )
    links, remaining_bits = [], 64 - _BLOCK_BITS
    while True:
        bucket_sizes = members.groupBy("bucket").count()
        oversized_buckets = stage_to_parquet(
            bucket_sizes.filter(F.col("count") > bucket_rows).select("bucket"),
            "crowded",
        )
        if oversized_buckets.isEmpty():
            return union_by_name(*links, _find_verified_links(members, max_distance))
        within_limit, over_limit = (
            broadcast_or_salted_join(
                members, oversized_buckets, ["bucket"], ["fingerprint"], how
            )
            for how in ("left_anti", "left_semi")
        )
        links.append(_find_verified_links(within_limit, max_distance))
        members = stage_to_parquet(
            _split_buckets(over_limit, remaining_bits // _NUM_BLOCKS), "subdivided"
        )
        remaining_bits -= remaining_bits // _NUM_BLOCKS


def _assign_canonical_keys(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's smallest key as ``keeper``."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    fingerprinted = stage_to_parquet(
        docs.select(
            row_key(id_column, text_column).alias("key"),
            simhash_fingerprint(text_column, shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct_fingerprints = stage_to_parquet(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("rows")
        ),
        "distinct-fingerprints",
    )
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance), "left", "right"
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    duplicate_groups = (
        with_roots.groupBy("root")
        .agg(F.min("first").alias("keeper"), F.sum("rows").alias("size"))
        .filter("size > 1")
    )
    canonical_keys = salted_join(
        with_roots,
        duplicate_groups,
        ["root"],
        ["fingerprint"],
        "inner",
        LARGE_LOOKUP_SALTS,
    )
    canonical_keys = canonical_keys.select("fingerprint", "keeper")
    assignments = salted_join(
        fingerprinted,
        canonical_keys,
        ["fingerprint"],
        ["key"],
        salts=LARGE_LOOKUP_SALTS,
    )
    return assignments.withColumn("keeper", F.coalesce("keeper", "key"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _generate_golay_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per fingerprint and bucket key.

    ``agreed`` identifies the block shared by all bucket members; ``rest`` holds the remaining bits.
    """
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        rotated = fingerprints.view(np.uint64)
        for block in range(_NUM_BLOCKS):
            block_keys = (rotated % 2**_BLOCK_BITS).view(np.int64) * _NUM_BLOCKS + block
            remainders = (rotated >> _BLOCK_BITS).view(np.int64)
            rows, codeword_indices = find_nearby_codeword_indices(
                remainders % 2**WORD_BITS
            )
            buckets = block_keys[rows] << INDEX_BITS | codeword_indices
            yield pa.record_batch(
                [fingerprints[rows], buckets, block_keys[rows], remainders[rows]],
                ["fingerprint", "bucket", "agreed", "rest"],
            )
            rotated = rotated >> _BLOCK_BITS | rotated << (64 - _BLOCK_BITS)


def _split_buckets(members: DataFrame, part_bits: int) -> DataFrame:
    """Re-bucket members by each of four parts of their remaining bits.

    By the pigeonhole principle, near duplicates match exactly on at least one part.
    """

    def extract_bits(start: int, count: int) -> Column:
        return F.shiftright("rest", start).bitwiseAND(2**count - 1)

    def build_sub_bucket(start: int) -> Column:
        high_bits = F.shiftleft(F.shiftright("rest", start + part_bits), start)
        return F.struct(
            F.xxhash64("agreed", F.lit(start), extract_bits(start, part_bits)).alias(
                "agreed"
            ),
            high_bits.bitwiseOR(extract_bits(0, start)).alias("rest"),
        )

    sub_buckets = F.array(
        *(build_sub_bucket(part * part_bits) for part in range(_NUM_BLOCKS))
    )
    exploded = (
        members.drop("bucket").distinct().select("fingerprint", F.inline(sub_buckets))
    )
    return exploded.withColumn("bucket", F.col("agreed"))


def _find_verified_links(members: DataFrame, max_distance: int) -> DataFrame:
    return (
        members.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
        .mapInArrow(partial(_link_buckets, max_distance), "left long, right long")
    )


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each bucket member to the smallest fingerprint reachable by breadth-first search.

    This emits fewer edges than the bucket has members, rather than one per near-duplicate pair.
    """
    for batch in batches:
        links = set()
        for bucket in batch["members"]:
            unvisited = bucket.values.to_numpy()
            while len(unvisited) > 1:
                root = int(unvisited[0])
                frontier = unvisited[:1]
                unvisited = unvisited[1:]
                while len(frontier) and len(unvisited):
                    distances = np.bitwise_count(
                        (frontier[:, None] ^ unvisited).view(np.uint64)
                    )
                    is_near = (distances <= max_distance).any(axis=0)
                    frontier = unvisited[is_near]
                    unvisited = unvisited[~is_near]
                    links.update(zip(repeat(root), frontier.tolist()))
        left, right = np.array(list(links), np.int64).reshape(-1, 2).T
        yield pa.record_batch({"left": left, "right": right})
