"""Test that Golay-code bucketing finds every link found by all-pairs fingerprint comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from provender.llm.golay import find_nearby_codeword_indices
from provender.llm.queries import near_copies
from provender.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    link_fingerprints,
    find_near_duplicates,
)
from tests.llm.support import random_text, split_words
from tests.support import assert_rows, read_rows


def reference_simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    differences = {
        (a, b): (fingerprints[a] ^ fingerprints[b]) % 2**64 for a, b in pairs
    }
    return [
        pair for pair, bits in differences.items() if bits.bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.fixture
def links_of(spark):
    def collect_links(fingerprints, **options):
        df = spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint long"
        )
        return link_fingerprints(df, **options).distinct().collect()

    return collect_links


def test_words_within_two_bits_share_a_codeword_index():
    flip_masks = np.array([1 << a | 1 << b for a in range(23) for b in range(a + 1)])
    for word in np.random.default_rng(1).integers(2**23, size=200):
        word_indices = find_nearby_codeword_indices(np.array([word]))[1]
        rows, indices = find_nearby_codeword_indices(word ^ flip_masks)
        assert len(word_indices) in (1, 6) and word_indices.max() < 4096
        assert len(set(rows[np.isin(indices, word_indices)])) == len(flip_masks)


def test_links_every_three_bit_difference(links_of):
    rng, pairs = Random(8), set()
    for bits in combinations(range(64), 3):
        value = rng.getrandbits(64)
        pairs.add(
            tuple(
                sorted(
                    [
                        to_signed_int64(value),
                        to_signed_int64(value ^ sum(1 << bit for bit in bits)),
                    ]
                )
            )
        )
    assert (
        set(map(tuple, links_of([value for pair in pairs for value in pair]))) == pairs
    )


@pytest.mark.parametrize(("distance", "bucket_rows"), [(3, 2048), (3, 24), (2, 60)])
def test_splitting_skewed_buckets_preserves_connected_components(
    links_of, distance, bucket_rows
):
    rng = Random(9)
    base_fingerprint = rng.getrandbits(64)
    flipped_bits = (rng.sample(range(64), rng.randint(2, 4)) for _ in range(500))
    values = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in flipped_bits
    }
    expected = reference_connected_components(
        values, find_near_duplicate_pairs({value: value for value in values}, distance)
    )
    links = links_of(values, max_distance=distance, bucket_rows=bucket_rows)
    assert reference_connected_components(values, links) == expected and 1 < len(
        set(expected.values())
    ) < len(values)


def test_single_shingle_fingerprint_matches_spark_xxhash64(corpus):
    hashes_match = simhash_fingerprint("text") == F.xxhash64(F.lit("two Éé"))
    assert corpus((1, " TWO\n\tÉé ")).select(hashes_match).first()[0]


@pytest.mark.usefixtures("many_partitions")
def test_deduplicates_edge_case_rows(corpus):
    long_text = random_text(Random(1), 200_000)
    rows = [
        (5, None),
        (4, " "),
        (None, ""),
        (7, "a b c d"),
        (7, "a b c d"),
        (8, "A  B\nC D"),
    ]
    docs = corpus(*rows, (None, "alone"), (2, long_text + " more"), (3, long_text))
    assert_rows(
        find_near_duplicates(docs).drop("fingerprint"),
        [
            (5, 4),
            (4, 4),
            (None, 4),
            (7, 7),
            (7, 7),
            (8, 7),
            (None, None),
            (2, 2),
            (3, 2),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "key"),
        [(n, "my key") for n in (2, 4, 7, None)],
    )


def test_handles_empty_corpus_and_rejects_unsupported_distance(corpus):
    assert (
        find_near_duplicates(corpus()).isEmpty()
        and drop_near_duplicates(corpus()).isEmpty()
    )
    with pytest.raises(ValueError, match="up to 3"):
        find_near_duplicates(corpus(), max_distance=4)


def test_job_matches_reference_implementation(spark, typical_dir):
    docs = read_rows(typical_dir, "documents")
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in docs}
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert_rows(
        near_copies(spark, typical_dir),
        [
            (doc_id, f"{value:016x}", roots[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )
