"""Test merge-tree exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict
from random import Random

import pytest

from provender.llm.exact_dedup import find_exact_duplicates, merge_digests
from provender.llm.queries import exact_copies
from tests.llm.support import random_text
from tests.support import assert_rows, read_rows


def reference_exact_dedup(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        sort_key = -len(text or ""), doc_id is None, doc_id
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(sort_key)
    return [
        (
            row[-1],
            min(group)[-1],
            len(group),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for index, row in enumerate(sorted(group))
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("fan_in", "run_rows"), [(2, 70), (3, 50), (4, 10_000)])
def test_duplicate_groups_are_independent_of_merge_tree_shape(corpus, fan_in, run_rows):
    rng = Random(7)
    texts = ["hot text"] * 200 + [random_text(rng, 2, 1) for _ in range(400)]
    docs = list(
        enumerate(text.replace(" ", rng.choice(["", " ", "\t\n"])) for text in texts)
    )
    rng.shuffle(docs)
    result_df = find_exact_duplicates(corpus(*docs), fan_in=fan_in, run_rows=run_rows)
    assert_rows(result_df, reference_exact_dedup(docs))


def test_handles_edge_case_rows(corpus):
    long_text = "word " * 500_000
    docs = [
        (1, None),
        (2, ""),
        (3, "\x0b\x0c"),
        (4, "a\xa0b"),
        (5, "ab"),
        (6, "AB"),
        (None, "ab"),
    ]
    docs += [(7, "🍷 "), (7, "🍷 "), (None, "x"), (None, "x")]
    docs += [(8, long_text), (9, long_text + " "), (10, long_text + "!")]
    assert_rows(find_exact_duplicates(corpus(*docs)), reference_exact_dedup(docs))


def test_whitespace_is_significant_when_ignored_is_none(corpus):
    result_df = find_exact_duplicates(
        corpus((1, "a b"), (2, "ab"), (3, "ab")), ignored=None
    )
    assert_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 2)])


def test_hash_collisions_are_not_merged_at_any_level(spark):
    # Simulate a hash collision: three texts share a digest but have different checksums.
    rows = [(b"same digest", 5, i % 3, -5, False, i, i) for i in range(30)]
    rank_fields = "shortness int, no_id boolean, id long, serial long"
    schema = f"digest binary, bytes int, checksum long, {rank_fields}"
    merged_df = merge_digests(spark.createDataFrame(rows, schema), fan_in=2, run_rows=4)
    assert_rows(merged_df.select("id", "size"), [(0, 10), (1, 10), (2, 10)])


def test_empty_corpus_returns_no_rows(corpus):
    assert find_exact_duplicates(corpus()).isEmpty()


def test_job_matches_reference(spark, typical_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(typical_dir, "documents")]
    assert_rows(exact_copies(spark, typical_dir), reference_exact_dedup(docs))
