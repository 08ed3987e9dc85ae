"""Test the distributed n-gram model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from provender.llm.language_model import fit_mixture_weights, score_documents
from provender.llm.queries import language_model_scores
from tests.llm.support import random_text, split_words
from tests.support import assert_rows, read_rows


class ReferenceNgramModel:
    """In-memory model that counts n-grams and their contexts, keyed by word tuples."""

    def __init__(self, texts, order):
        self.order = order
        self.ngrams = Counter(
            ngram for text in texts for row in self.rows(text) for ngram in row
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.outcomes = 1 + sum(len(ngram) == 1 for ngram in self.ngrams)

    def rows(self, text):
        padded = ["<start >"] * self.order + split_words(text) + ["<end >"]
        for stop in range(self.order + 1, len(padded) + 1):
            yield [tuple(padded[stop - n : stop]) for n in range(1, self.order + 1)]

    def events(self, text):
        """Yield each token's bucket and its probability for each order with a known context."""
        for row in self.rows(text):
            seen = [ngram for ngram in row if self.contexts[ngram[:-1]]]
            count_bits = self.contexts[seen[-1][:-1]].bit_length() if seen else 0
            yield (len(seen), count_bits), [
                self.ngrams[g] / self.contexts[g[:-1]] for g in seen
            ]

    def scores(self, text, weights):
        counts = [self.ngrams[row[0]] for row in self.rows(text)]
        unigram_probs = [
            (count + 0.1) / (self.contexts[()] + 0.1 * self.outcomes)
            for count in counts
        ]
        interpolated_probs = [
            sum(w * p for w, p in zip(weights[bucket], [1 / self.outcomes, *estimates]))
            for bucket, estimates in self.events(text)
        ]
        log_probs = (
            sum(map(math.log10, probs)) for probs in (unigram_probs, interpolated_probs)
        )
        return len(counts), np.count_nonzero(counts), *log_probs


@pytest.fixture(scope="module")
def texts():
    rng = Random(5)
    phrases = [random_text(rng, 4, 2) for _ in range(30)]
    return [
        f"{' '.join(rng.choices(phrases, k=5))} {random_text(rng, 5)}"
        for _ in range(80)
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_across_blocks_and_shards(corpus, texts, order):
    edge_cases = [(None, None, "web"), (None, "", None), (1, "BA\tba\x0bÉ\xa0é", "web")]
    edge_cases += [(2, "ba " * 5000, "web")]
    rows = [
        (n, text, "web" if n % 5 else "test") for n, text in enumerate(texts)
    ] + edge_cases * 2
    result = score_documents(
        corpus(*rows), F.col("source") == "web", order, block_bytes=5_000
    )
    reference = ReferenceNgramModel(
        [text for _, text, source in rows if source == "web"], order
    )
    assert result.totals[1:] == (reference.contexts[()], reference.outcomes - 1)
    assert np.allclose(result.weights.sum(axis=2), 1)
    assert_rows(
        result.scores,
        [
            (n, source == "web", *reference.scores(text, result.weights))
            for n, text, source in rows
        ],
    )


def test_weights_maximise_leave_one_out_likelihood(corpus, texts):
    weights = score_documents(
        corpus(*enumerate(texts)), F.lit(True), block_bytes=5_000
    ).weights
    uniform_prob = 1 / ReferenceNgramModel(texts, 3).outcomes
    buckets = defaultdict(list)
    for i, text in enumerate(texts):
        for bucket, estimates in ReferenceNgramModel(
            texts[:i] + texts[i + 1 :], 3
        ).events(text):
            buckets[bucket].append([uniform_prob, *estimates])
    learned_loglik = optimal_loglik = baseline_loglik = 0
    for bucket, events in buckets.items():
        events = np.array(events)
        learned_loglik += np.log(events @ weights[bucket][: events.shape[1]]).sum()
        optimal_loglik += np.log(
            events @ fit_mixture_weights(events.T, np.ones(len(events)))
        ).sum()
        baseline_loglik += np.log(events.mean(axis=1)).sum()
    assert (
        learned_loglik == pytest.approx(optimal_loglik, rel=1e-3)
        and learned_loglik > 0.95 * baseline_loglik
    )


def test_expectation_maximisation_recovers_known_mixture():
    components = np.array([[0.5, 0.5, 0.0], [0.0, 0.2, 0.8]])
    token_counts = 1e7 * np.array([0.3, 0.7]) @ components
    assert fit_mixture_weights(components, token_counts) == pytest.approx(
        [0.3, 0.7], abs=1e-5
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(corpus):
    scores_df = score_documents(corpus((1, "a b")), F.lit(False)).scores
    assert_rows(scores_df, [(1, False, 3, 0, 0.0, 0.0)])
    assert score_documents(corpus(), F.lit(True)).scores.isEmpty()


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, typical_dir):
    docs = {row["doc_id"]: row["text"] for row in read_rows(typical_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_tokens = sum(
        len(split_words(docs[doc_id])) + 1 for doc_id in docs.keys() - held_out_ids
    )
    scores = language_model_scores(spark, typical_dir).filter("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in scores} == {
        (n, train_tokens) for n in held_out_ids
    }
    assert sum(row.score > row.base_score for row in scores) > 0.9 * len(scores)
