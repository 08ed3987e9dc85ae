"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of the uniform probability and the maximum-likelihood
estimates of each order. The weights are bucketed by the longest observed context and its count,
on a log2 scale. They are learned by expectation-maximisation on leave-one-out counts: each
training document in turn is removed from the counts and predicted from all the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.llm.ngram_counts import (
    BLOCK_BYTES,
    NgramCountBlock,
    count_ngrams,
    iter_count_blocks,
)
from provender.toolkit.workspace import stage_to_parquet

MAX_ORDER = 4
BASE_SMOOTHING = 0.1

# Counts and estimates are quantised by their base-2 logarithm, which fits in six bits.
_QUANTIZATION_LEVELS = 64
_MAX_EM_STEPS = 1000
_EM_TOLERANCE = 1e-7


class CorpusStats(NamedTuple):
    """Document count, token count and vocabulary size of the training corpus."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores, with the corpus statistics and interpolation weights that produced them.

    ``weights[n, k]`` holds the mixture weights for the uniform component and orders 1 and up,
    where ``n`` is the highest order with an observed context and ``k`` is the bit length of that
    context's count.
    """

    scores: DataFrame
    totals: CorpusStats
    weights: np.ndarray


def score_documents(
    docs_df: DataFrame,
    training: Column,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Train on all rows where ``training`` is true, and score the full text of every row.

    Tokens are the words with A to Z lowercased, followed by an end token; a null or empty text has
    only the end token. Out-of-vocabulary tokens share one vocabulary entry. The scores contain the
    id, ``training``, ``n_tokens``, ``n_known``, and the text's log10 probability under this model
    (``score``) and under a unigram model with add-0.1 smoothing (``base_score``). Both are 0 if
    there are no training rows. Duplicate rows and rows with a null id are counted and scored like
    any other, and empty input returns no scores. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    counts_df = count_ngrams(
        docs_df, training, order, id_column, text_column, block_bytes
    )
    # Partitions that don't fit in memory or are lost with an executor are recomputed from shuffle files.
    counts_df.persist(StorageLevel.MEMORY_ONLY)
    try:
        totals = CorpusStats(
            *counts_df.agg(
                *(F.zeroifnull(F.sum(name)) for name in CorpusStats._fields)
            ).first()
        )
        weights = _fit_weights_by_bucket(counts_df.drop("counts"), totals, order)
        scores_df = counts_df.drop("deleted_counts").mapInArrow(
            partial(_score_blocks, totals, weights),
            f"id {docs_df.schema[id_column].dataType.simpleString()}, training boolean, "
            "n_tokens long, n_known long, base_score double, score double",
        )
        scores_df = stage_to_parquet(scores_df, "scores").withColumnRenamed(
            "id", id_column
        )
        return ScoredCorpus(scores_df, totals, weights)
    finally:
        counts_df.unpersist()


def fit_mixture_weights(estimates: np.ndarray, event_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights to maximise held-out likelihood, using expectation-maximisation.

    ``estimates`` has a row per component and a column per event; ``event_counts`` gives each
    event's frequency. Each component gets a pseudocount of one, so that no weight reaches zero.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_MAX_EM_STEPS):
        expected_counts = (
            weights * (estimates @ (event_counts / (weights @ estimates))) + 1
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _fit_weights_by_bucket(
    counts_df: DataFrame, totals: CorpusStats, order: int
) -> np.ndarray:
    """Fit each bucket independently. Buckets without held-out tokens get uniform weights."""
    bucket_weights_df = (
        counts_df.mapInArrow(
            partial(_count_held_out_events, totals), "bucket long, event long, n long"
        )
        .groupBy("bucket", "event")
        .agg(F.sum("n").alias("tokens"))
        .groupBy("bucket")
        .applyInArrow(
            lambda events: _fit_bucket(events, totals),
            "bucket long, weights array<double>",
        )
    )
    weights = np.zeros((order + 1, _QUANTIZATION_LEVELS, order + 1))
    for highest_order in range(order + 1):
        weights[highest_order, :, : highest_order + 1] = 1 / (highest_order + 1)
    for bucket, fitted_weights in bucket_weights_df.collect():
        weights[divmod(bucket, _QUANTIZATION_LEVELS)][
            : len(fitted_weights)
        ] = fitted_weights
    return weights


def _compute_ml_estimates(
    block: NgramCountBlock, num_documents: int, num_tokens: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's maximum-likelihood estimates by order, and its bucket.

    A context's count is the count of the lower-order n-gram that ends one token earlier.
    """
    estimates = np.zeros(block.counts.shape)
    buckets = np.zeros(block.counts.shape[1], np.int64)
    context_counts = np.broadcast_to(num_tokens, buckets.shape)
    for order_index, counts in enumerate(block.counts):
        has_context = context_counts > 0
        np.divide(counts, context_counts, out=estimates[order_index], where=has_context)
        np.add(
            (order_index + 1) * _QUANTIZATION_LEVELS,
            np.frexp(context_counts)[1],
            out=buckets,
            where=has_context,
        )
        context_counts = np.roll(counts, 1)
        context_counts[block.starts] = num_documents
    return estimates, buckets


def _count_held_out_events(
    totals: CorpusStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count training tokens by bucket and by leave-one-out estimates, rounded to powers of 2.

    Rounding barely affects the weights, and bounds the events per bucket at any corpus size.
    """
    for block in iter_count_blocks(batches, "deleted_counts"):
        num_remaining_tokens = totals.tokens - np.repeat(block.lengths, block.lengths)
        estimates, event_codes = _compute_ml_estimates(
            block, totals.documents - 1, num_remaining_tokens
        )
        for estimate in estimates[::-1]:
            exponent = np.log2(estimate, out=np.ones_like(estimate), where=estimate > 0)
            event_codes = (
                event_codes * _QUANTIZATION_LEVELS
                + 1
                - np.rint(exponent).astype(np.int64)
            )
        event_codes, event_counts = np.unique(
            event_codes[np.repeat(block.training, block.lengths)], return_counts=True
        )
        bucket, event = np.divmod(event_codes, _QUANTIZATION_LEVELS ** len(estimates))
        yield pa.record_batch({"bucket": bucket, "event": event, "n": event_counts})


def _fit_bucket(events: pa.Table, totals: CorpusStats) -> pa.Table:
    events = events.sort_by("event")
    bucket = events["bucket"][0].as_py()
    event_codes = events["event"].to_numpy()
    estimates = [np.full(len(event_codes), 1 / (totals.vocabulary + 1))]
    for _ in range(bucket // _QUANTIZATION_LEVELS):
        event_codes, levels = np.divmod(event_codes, _QUANTIZATION_LEVELS)
        estimates.append(np.where(levels > 0, 2.0 ** (1 - levels), 0))
    weights = fit_mixture_weights(np.array(estimates), events["tokens"].to_numpy())
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_blocks(
    totals: CorpusStats, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    uniform_weights, *order_weights = weights.reshape(-1, weights.shape[-1]).T
    vocab_size = totals.vocabulary + 1
    for block in iter_count_blocks(batches, "counts"):
        estimates, buckets = _compute_ml_estimates(
            block, totals.documents, totals.tokens
        )
        interpolated_probs = uniform_weights[buckets] / vocab_size
        for weight, estimate in zip(order_weights, estimates):
            interpolated_probs += weight[buckets] * estimate
        unigram_probs = (block.counts[0] + BASE_SMOOTHING) / (
            totals.tokens + BASE_SMOOTHING * vocab_size
        )
        yield pa.record_batch(
            {
                "id": block.ids,
                "training": block.training,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    block.counts[0] > 0, block.starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
            }
        )
