"""Test that source targets are allocated by weight, met, and distributed evenly across shards."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from provender.llm.mixing import (
    Corpus,
    MixLayout,
    CorpusMix,
    compute_capped_targets,
    compute_shard_quotas,
)
from provender.llm.queries import source_mix, build_weighted_mix
from tests.llm.support import random_text, split_words
from tests.support import assert_rows, read_rows

SMALL_SHARD_OPTIONS = dict(block_words=20, shard_words=400)


@pytest.fixture
def docs(corpus):
    rng = Random(1)
    sources = ["hot", "hot", "b", "Z", "é", None]
    return corpus(
        *((n, random_text(rng, rng.randint(0, 30)), sources[n % 6]) for n in range(240))
    )


def test_redistributes_excess_from_capped_sources():
    sizes = dict(a=10, b=45, c=500, d=7)
    weights = dict(a=3, b=2, c=1)
    assert compute_capped_targets(sizes, weights, 240, 2) == dict(
        a=20, b=90, c=130, d=0
    )
    assert compute_capped_targets(sizes, weights, 30, 2) == dict(a=15, b=10, c=5, d=0)
    assert compute_capped_targets(sizes, weights, 10**6, 1) == dict(
        a=10, b=45, c=500, d=0
    )
    with pytest.raises(ValueError):
        compute_capped_targets(sizes, dict(a=-1), 30, 2)


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_shard_ranges_are_contiguous_balanced_and_sum_to_quotas(shards):
    quotas = np.array([1000, 0, 37, 1, 400])
    ranges = [
        compute_shard_quotas(quotas, shards, shard, seed=5) for shard in range(shards)
    ]
    offsets, counts = map(np.array, zip(*ranges))
    assert (counts.sum(axis=0) == quotas).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quotas_match_hypergeometric_mean_and_variance():
    samples = [
        compute_shard_quotas(np.array([300, 500]), 8, 5, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(37.5, abs=0.4)
    assert np.var(samples) == pytest.approx(100 * 3 / 8 * 5 / 8 * 700 / 799, rel=0.12)


@pytest.mark.usefixtures("many_partitions")
def test_partial_documents_meet_word_targets_exactly(docs):
    mix = build_weighted_mix(
        docs, MixLayout(**SMALL_SHARD_OPTIONS, whole_documents=False)
    )
    usage = mix.usage().collect()
    words_by_source = Counter()
    words_by_doc = Counter()
    for row in usage:
        words_by_source[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    assert words_by_source == {row.source: round(row.target) for row in usage}

    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    for row in mixed_df.collect():
        words_by_doc[row.doc_id] += len(split_words(row.text))
        assert row.shard == "my shard"
    assert words_by_doc == Counter({row.doc_id: row.taken for row in usage})

    partition_counts_df = mixed_df.groupBy(F.spark_partition_id()).count()
    assert_rows(partition_counts_df, mix.draws.groupBy("shard").count().collect())
    shard_stats_df = mix.draws.groupBy("shard").agg(
        {"taken": "sum", "position": "max", "*": "count"}
    )
    for shard in shard_stats_df.collect():
        assert (
            200 < shard["sum(taken)"] < 600
            and shard["max(position)"] == shard["count(1)"]
        )


def test_mix_depends_on_seed_but_not_on_partitioning(docs):
    def get_sample_order(df, seed):
        samples_df = build_weighted_mix(
            df, MixLayout(**SMALL_SHARD_OPTIONS, seed=seed)
        ).draws
        return (
            samples_df.orderBy("shard", "position").select("key.id", "shard").collect()
        )

    baseline = get_sample_order(docs, 1)
    assert baseline == get_sample_order(docs.repartition(5), 1)
    assert baseline != get_sample_order(docs, 2)


def test_edge_case_rows_are_sampled_whole_or_skipped(corpus):
    long_text = "word " * 200_000
    rows = [(1, None), (2, " "), (None, "a b"), (3, "c d"), (3, "c d"), (4, "", "void")]
    sized_corpus = Corpus(corpus(*rows, (5, long_text, None), (6, "e f g", "unwanted")))
    assert list(sized_corpus.source_sizes.items()) == [
        ("unwanted", 3),
        ("void", 0),
        ("web", 6),
        (None, 200_000),
    ]
    mix = CorpusMix(sized_corpus, {"web": 12, "void": 9, None: 290_000})
    assert_rows(
        mix.documents().select("doc_id", "text"),
        [(None, "a b")] * 2 + [(3, "c d")] * 4 + [(5, long_text)],
    )
    assert mix.usage().count() == 8


def test_empty_corpus_returns_empty_mix(corpus):
    mix = build_weighted_mix(corpus())
    assert mix.usage().isEmpty() and mix.documents().isEmpty()


def test_job_assigns_source_weights_in_name_order(spark, typical_dir):
    docs = read_rows(typical_dir, "documents")
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in docs}
    usage = source_mix(spark, typical_dir).collect()
    assert {row.doc_id: row.size for row in usage} == sizes
    sources = sorted({(row.source, row.source_size, row.target) for row in usage})
    assert sum(target for *_, target in sources) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    target_per_weight = max(
        target / (3, 1, 2)[n % 3] for n, (*_, target) in enumerate(sources)
    )
    for n, (_, size, target) in enumerate(sources):
        assert target == pytest.approx(
            min(2 * size, target_per_weight * (3, 1, 2)[n % 3])
        )
