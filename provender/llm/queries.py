"""Predefined corpus jobs that run on a folder of Parquet tables.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.llm import tokenization, url_filter, warc
from provender.llm.exact_dedup import find_exact_duplicates
from provender.llm.language_model import score_documents
from provender.llm.lexicon_learning import learn_lexicon
from provender.llm.line_dedup import remove_repeated_lines
from provender.llm.mixing import Corpus, MixLayout, CorpusMix, compute_capped_targets
from provender.llm.neighbours import find_nearest_neighbours
from provender.llm.simhash import find_near_duplicates
from provender.llm.text import is_held_out
from provender.llm.toxicity import Lexicon, with_toxicity
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import new_staging_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
QUERY_ID_STEP = 20
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
PIECE_MODEL = "piece_bpe_32k.model"
LISTED_SITES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}
# Gambling, pharmacy, adult and spam keywords. A page containing any of them is labelled unwanted.
SPAM_WORDS = "adult bets betting casino lottery pills poker porn spam viagra".split()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the folder."""
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def build_weighted_mix(docs: DataFrame, layout: MixLayout = MixLayout()) -> CorpusMix:
    """Build a weighted mix targeting 150% of the corpus word count.

    Source weights cycle through 3, 1, 2 in name order. No source is repeated more than twice.
    """
    corpus = Corpus(docs)
    sizes = corpus.source_sizes
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    targets = compute_capped_targets(
        sizes, weights, MIX_SHARE * sum(sizes.values()), MAX_REPEATS
    )
    return CorpusMix(corpus, targets, layout)


def learn_toxicity_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Learn a toxicity lexicon from 80% of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, folder, "labels").filter(
        ~is_held_out("doc_id", TOXICITY_FOLDS)
    )
    return learn_lexicon(read_table(spark, folder, "documents"), labels)


def load_sentencepiece_codec(
    model_path: str | None = None,
) -> tokenization.SentencePieceCodec:
    """Load a codec from a model file on the driver, by default the one in ``TOKENIZER_DIR``."""
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a model file, or set TOKENIZER_DIR to a folder with {PIECE_MODEL}"
        )
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return tokenization.SentencePieceCodec(path.read_bytes())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words used per document in a weighted mix that meets each target exactly."""
    docs = read_table(spark, folder, "documents")
    return build_weighted_mix(docs, MixLayout(whole_documents=False)).usage()


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest neighbours, excluding itself, of each vector with id divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, k
    )


def archived_pages(
    spark: SparkSession, folder: str, archives: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return an index of the captures.

    ``archives`` defaults to a new path in the shared staging folder.
    """
    pages = read_table(spark, folder, "pages")
    archives = archives or new_staging_path(spark, "archives")
    warc.write_archives(pages, archives)
    id_type = pages.schema["page_id"].dataType
    return warc.index_captures(warc.read_archives(spark, archives)).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type),
        "target_uri",
    )


def document_tokens(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, with parity and round-trip checks."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return tokenization.encode(docs, load_sentencepiece_codec(model_path)).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and the lexicon terms it matched."""
    docs = read_table(spark, folder, "documents")
    return with_toxicity(docs, learn_toxicity_lexicon(spark, folder)).select(
        "doc_id",
        is_held_out("doc_id", TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.sort_array(F.array_distinct("hits.term")).alias("terms"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each URL by the allow/block list, falling back to rules mined from spam pages.

    Labels come from page content, but the rules only need the URL, so they can block it before
    it is fetched.
    """
    pages = read_table(spark, folder, "pages")
    is_unwanted = (
        F.col("html").rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b").alias("unwanted")
    )
    rules = url_filter.mine_rules(pages.select("url", is_unwanted))
    return url_filter.classify_urls(pages, rules, LISTED_SITES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on a 90% split."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(
        docs, training=~is_held_out("doc_id", LANGUAGE_MODEL_FOLDS)
    )
    return scored.scores.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(scored.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen runs of 3 lines or 50 words removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).withColumn("n_removed", F.size("removed_lines"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the id to keep."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate component.

    Two documents are linked if their fingerprints are within a Hamming distance of 3.
    """
    components = find_near_duplicates(read_table(spark, folder, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
