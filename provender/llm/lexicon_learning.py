"""Learn a toxicity lexicon, in any language, from documents labelled toxic or clean."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from provender.llm.text import empty_if_null
from provender.llm.toxicity import (
    MISSPELLING_WEIGHT,
    STEM_WILDCARD,
    WORD_PATTERN,
    Lexicon,
    TermFinder,
)
from provender.toolkit.workspace import stage_to_parquet

_STEM_LENGTHS = range(4, 8)
_MAX_TERM_LENGTH = 40
_MIN_TOXIC_TEXTS = 3
_TEXTS_PER_BATCH = 500
_MAX_BENIGN_WORDS_PER_TERM = 20


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 5_000,
    min_precision: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Learn the words and stems that indicate toxic text, and the weights of their misspellings.

    Fits on a hash-based sample of at most ``max_examples`` labelled ids and keeps up to
    ``max_terms`` of the most significant terms with a precision of at least ``min_precision``.
    Null ids and labels are ignored, and an id with both labels is treated as toxic. Texts are
    approximately deduplicated with MinHash. Returns an empty lexicon if either class is missing.
    """
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("boolean").alias("y")
        )
        .dropna()
        .groupBy("id")
        .agg(F.bool_or("y").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), empty_if_null(text_column).alias("text")
    )
    examples = stage_to_parquet(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("toxic", F.arrow_udf(_min_hash, "long")("text").alias("family"))
        .agg(F.min("text").alias("text"))
        .drop("family"),
        "labelled-texts",
    )
    num_examples, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    if not 0 < num_toxic < num_examples:
        return Lexicon({})
    top_terms = _select_significant_terms(
        examples, num_examples, num_toxic / num_examples, min_precision
    ).take(max_terms)
    term_weights = {
        row.term: (row.toxic + num_toxic / num_examples) / (row.uses + 1)
        for row in _prune_imprecise_stems(top_terms, min_precision)
    }
    return _calibrate_misspellings(examples, Lexicon(term_weights))


def _prune_imprecise_stems(terms: list[Row], min_precision: float) -> Iterator[Row]:
    """Drop stems that miss ``min_precision`` on the occurrences not covered by their best longer term."""
    best_term_by_stem = {}
    for row in sorted(terms, key=lambda row: row.toxic):
        best_term_by_stem |= dict.fromkeys(
            _generate_stems(row.term.rstrip(STEM_WILDCARD)), row
        )
    for row in terms:
        longer_term = best_term_by_stem.get(row.term)
        extra_occurrences = longer_term and max(0, row.uses - longer_term.uses)
        if not longer_term or row.toxic - longer_term.toxic >= min_precision * (
            extra_occurrences + 1
        ):
            yield row


def _select_significant_terms(
    examples: DataFrame, num_examples: int, base_rate: float, min_precision: float
) -> DataFrame:
    """Return the terms significantly overrepresented in toxic texts, most significant first.

    Near-duplicates of one toxic text would make all its rare words look toxic. Those words share
    the same adjacent words in every copy, so toxic occurrences count once per distinct context.
    A stem counts once for each of its forms in a text, so a highly inflected term can be learned
    from few labels.
    """
    toxic_counts = (
        examples.filter("toxic")
        .mapInArrow(_extract_term_contexts, "term string, context long, first boolean")
        .groupBy("term")
        .agg(
            F.count_distinct("context").alias("toxic"),
            F.count_if("first").alias("texts"),
        )
        .filter(F.col("texts") >= _MIN_TOXIC_TEXTS)
    )
    clean_counts = (
        examples.filter("NOT toxic")
        .mapInArrow(_count_terms, "term string, uses long")
        .groupBy("term")
        .agg(F.sum("uses").alias("clean"))
    )
    occurrences = F.col("toxic") + F.zeroifnull("clean")
    precision = F.col("toxic") / occurrences
    kl_divergence = precision * F.ln(precision / base_rate) + F.zeroifnull(
        (1 - precision) * F.ln((1 - precision) / (1 - base_rate))
    )
    return (
        toxic_counts.join(clean_counts, "term", "left")
        .withColumn("evidence", occurrences * kl_divergence)
        .filter((precision >= min_precision) & (precision > base_rate))
        .filter(F.col("evidence") >= math.log(10 * num_examples))
        .orderBy(F.desc("evidence"), "term")
        .select("term", "toxic", occurrences.alias("uses"))
    )


def _calibrate_misspellings(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Return the lexicon with per-term misspelling weights and an allowlist of benign fuzzy matches.

    Weights are estimated from spellings seen in only one text, as a proxy for unseen spellings.
    """
    spellings = stage_to_parquet(
        examples.mapInArrow(
            partial(_find_misspellings, lexicon),
            "term string, word string, toxic boolean",
        )
        .groupBy("term", "word")
        .agg(F.count("*").alias("texts"), F.count_if("toxic").alias("toxic")),
        "spellings",
    )
    smoothed_weight = (F.sum("toxic") + MISSPELLING_WEIGHT) / (F.count("*") + 1)
    weights = (
        spellings.filter("texts = 1").groupBy("term").agg(smoothed_weight).collect()
    )
    benign_words = spellings.filter("toxic < texts").orderBy(F.desc("texts"), "word")
    return Lexicon(
        lexicon.terms,
        {term: weight for term, weight in weights},
        frozenset(
            row.word
            for row in benign_words.take(
                _MAX_BENIGN_WORDS_PER_TERM * len(lexicon.terms)
            )
        ),
    )


def _min_hash(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash over 3-word shingles. Near-duplicates usually share this value."""
    min_hashes = []
    for text in texts:
        words = text.as_py().encode().split()
        shingles = zip(words, words[1:], words[2:]) if len(words) > 3 else [words]
        min_hashes.append(min(map(xxh32_intdigest, map(b" ".join, shingles))))
    return pa.array(min_hashes, pa.int64())


def _generate_stems(word: str) -> set[str]:
    return {
        word[:length] + STEM_WILDCARD for length in _STEM_LENGTHS if length < len(word)
    }


def _iter_term_positions(words: list[str]) -> Iterator[tuple[str, int]]:
    """Yield each distinct word and each of its stems, paired with the word's last position."""
    for word, position in {
        word: position for position, word in enumerate(words)
    }.items():
        if len(word) <= _MAX_TERM_LENGTH:
            for term in (word, *_generate_stems(word)):
                yield term, position


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[list[str]]]:
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            texts = batch["text"][start : start + _TEXTS_PER_BATCH]
            yield (WORD_PATTERN.findall(text.as_py().lower()) for text in texts)


def _extract_term_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"term": pa.string(), "context": pa.int64(), "first": pa.bool_()}
    )
    for tokenized_texts in _tokenize_batches(batches):
        terms, context_hashes, is_first = [], [], []
        for words in tokenized_texts:
            first_positions = {}
            for term, position in _iter_term_positions(words):
                terms.append(term)
                is_first.append(first_positions.setdefault(term, position) == position)
                context_hashes.append(
                    xxh32_intdigest(
                        " ".join(words[max(0, position - 1) : position + 2]).encode()
                    )
                )
        yield pa.record_batch([terms, context_hashes, is_first], schema=schema)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"term": pa.string(), "uses": pa.int64()})
    for tokenized_texts in _tokenize_batches(batches):
        counts = Counter()
        for words in tokenized_texts:
            counts.update(term for term, _ in _iter_term_positions(words))
        yield pa.record_batch([list(counts), list(counts.values())], schema=schema)


def _find_misspellings(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"term": pa.string(), "word": pa.string(), "toxic": pa.bool_()})
    finder = TermFinder(lexicon)
    for batch in batches:
        rows = [
            {"term": match.term, "word": match.word, "toxic": is_toxic}
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist())
            for match in set(finder.find(text.as_py().lower().split()).values())
            if match.edits
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)
