"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the session, the output of the previous stage and the input table directory. All
stages but the last return the ``documents`` schema. Stages that use Python workers lower the
session's Arrow batch size to ``PYTHON_BATCH_BYTES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.llm.line_dedup import remove_repeated_lines
from provender.llm.queries import (
    load_sentencepiece_codec,
    read_table,
    learn_toxicity_lexicon,
    build_weighted_mix,
)
from provender.llm.simhash import drop_near_duplicates
from provender.llm.tokenization import encode
from provender.llm.toxicity import drop_toxic
from provender.toolkit.workspace import stage_to_parquet

# Python workers are reused across stages and run alongside a JVM heap already filled by shuffles.
# Their memory usage scales with the Arrow batch size, so keep batches small.
PYTHON_BATCH_BYTES = 4 * 2**20


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a lexicon learned from the labels in ``sf_dir``.

    Null and empty texts are kept, as are non-toxic duplicate rows.
    """
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, learn_toxicity_lexicon(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of 3 lines or 50 words, keeping the first, and recompute ``n_chars``.

    No rows are dropped, and null text gives a null ``n_chars``. The next stage treats rows left
    without text as duplicates of each other.
    """
    deduplicated = remove_repeated_lines(docs, removed_column=None)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked if their SimHashes of 3-word shingles are within a Hamming distance of 3.
    Null and empty texts form one cluster, and duplicate rows are reduced to one.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight, each at most twice, into shuffled shards.

    Null and empty texts are never sampled. A null source is ordered last when assigning weights.
    """
    return build_weighted_mix(docs).documents()


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, verified by decoding. Nulls stay null."""
    _limit_arrow_batch_size(spark)
    return encode(docs, load_sentencepiece_codec()).drop("text")


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", PYTHON_BATCH_BYTES)
