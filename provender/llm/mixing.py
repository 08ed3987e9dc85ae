"""Mix sources according to target weights and partition the result into shuffled shards.

Each source's documents are concatenated in a seeded order, and that stream of words is repeated
until it reaches the source's target. Splitting the stream into blocks gives the source's exact
quota. A tree of multivariate hypergeometric draws divides all quotas among the shards, equivalent
to a full shuffle of the blocks. Each shard then takes its own range of every source's permuted
blocks and shuffles the documents that start in them.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.llm.text import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    row_key,
    word_count,
)
from provender.toolkit.ordered import running_totals
from provender.toolkit.workspace import stage_to_parquet

Source = str | None

# Weights are configured per source, so the list of sources must be small enough to collect.
MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires fewer than 10**9 items, so larger mixes use larger blocks.
_MAX_BLOCKS = 900_000_000
_SOURCE_ARROW_TYPE = pa.struct(
    [
        ("source", pa.string()),
        ("stream", pa.int64()),
        ("source_size", pa.int64()),
        ("target", pa.float64()),
        *((name, pa.int64()) for name in ("words", "quota", "stride", "shift")),
    ]
)


@dataclass(frozen=True)
class MixLayout:
    """Settings for splitting a mix into blocks and shards.

    A source's target usually falls within a document. With ``whole_documents``, that document is
    included if at least half of it fits. Without it, the document is truncated to meet the target
    exactly.
    """

    block_words: int = 4096
    shard_words: int = 2**21
    whole_documents: bool = True
    seed: int = 0


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: float,
    max_repeats: float,
) -> dict[Source, float]:
    """Allocate ``total_words`` by weight, capping each source at ``max_repeats`` times its size.

    Any excess over a cap is redistributed among the other sources. A source with no weight gets 0.
    """
    if min([total_words, max_repeats, *weights.values()]) < 0:
        raise ValueError("The total, the repeats and the weights cannot be negative")
    caps = {source: Fraction(max_repeats) * size for source, size in sizes.items()}
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(total_words)
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        target = min(
            caps[source], remaining_words * active_weights[source] / remaining_weight
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, shards: int, shard_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all earlier shards and to this shard.

    Each tree node seeds its own draw, so all shards get consistent results without coordination.
    """
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total_blocks * middle // shards - total_blocks * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard_id < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


class Corpus:
    """Documents and their word counts, computed once and reusable across mixes.

    A null or empty text has size 0 and is never sampled. Null is treated as a separate source.
    Duplicate rows and rows with a null id each count as a document. Other columns are preserved.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self.id_column = id_column
        self.text_column = text_column
        metadata_json = F.to_json(F.struct("*").dropFields(text_column))
        key = row_key(id_column, text_column, metadata_json).alias("key")
        self.rows = docs.select(key, F.struct("*").alias("row"))
        self.sizes = stage_to_parquet(
            docs.select(
                key,
                F.monotonically_increasing_id().alias("serial"),
                F.col(source_column).cast("string").alias("source"),
                word_count(text_column).alias("size"),
            ),
            "sizes",
        )

    @cached_property
    def source_sizes(self) -> dict[Source, int]:
        """Total word count per source, in code point order with the null source last."""
        totals = self.sizes.groupBy("source").agg(F.sum("size"))
        source_rows = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
        if len(source_rows) > MAX_SOURCES:
            raise ValueError(
                f"Cannot weigh more than {MAX_SOURCES} sources; group them first"
            )
        return {source: size for source, size in source_rows}


class CorpusMix:
    """Documents sampled to meet ``targets``, given in words per source. Empty for an empty corpus.

    The result depends only on the rows and the layout, not on row order or partitioning.
    """

    def __init__(
        self,
        corpus: Corpus,
        targets: Mapping[Source, float],
        layout: MixLayout = MixLayout(),
    ):
        self._corpus, self._layout = corpus, layout
        sizes = corpus.source_sizes
        target_words = [
            round(targets.get(source, 0)) if size else 0
            for source, size in sizes.items()
        ]
        self._block_words = max(
            layout.block_words, math.ceil(sum(target_words) / _MAX_BLOCKS)
        )
        self._quotas = [
            math.ceil(num_words / self._block_words) for num_words in target_words
        ]
        self._shards = math.ceil(sum(target_words) / layout.shard_words)
        rng = random.Random(layout.seed)
        source_rows = [
            (
                source,
                stream_id,
                size,
                float(targets.get(source, 0)),
                target_words[stream_id],
                quota,
            )
            + _draw_permutation_params(quota, rng)
            for stream_id, ((source, size), quota) in enumerate(
                zip(sizes.items(), self._quotas)
            )
        ]
        self._spark = corpus.sizes.sparkSession
        source_table = pa.Table.from_struct_array(
            pa.array(source_rows, _SOURCE_ARROW_TYPE)
        )
        self._sources = F.broadcast(self._spark.createDataFrame(source_table))

    @cached_property
    def draws(self) -> DataFrame:
        """One row per sampled copy of a document, with the words ``taken``, ``shard`` and ``position``."""
        shuffle_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(F.lit(self._layout.seed), "stream", "start"), "stream", "start"
        )
        assignments = self._stream_positions().join(
            self._shard_blocks(), ["stream", "block"]
        )
        position = F.row_number().over(shuffle_window).alias("position")
        return stage_to_parquet(
            assignments.select("key", "serial", "size", "taken", "shard", position),
            "draws",
        )

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, words sampled and assigned shards."""
        usage_by_doc = self.draws.groupBy("serial").agg(
            F.sum("taken").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        return (
            self._with_sources()
            .join(usage_by_doc, "serial", "left")
            .select(
                F.col("key.id").alias(self._corpus.id_column),
                "size",
                "source_size",
                "target",
                F.coalesce("taken", F.lit(0)).alias("taken"),
                "source",
                F.coalesce("shards", F.array()).alias("shards"),
            )
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents with the corpus schema. Partition n holds shard n, in order."""
        text = F.col("row").getField(self._corpus.text_column)
        truncated_text = F.when(
            F.col("taken") < F.col("size"), _truncate_to_words(text, F.col("taken"))
        )
        return (
            self._corpus.rows.dropDuplicates(["key"])
            .join(self.draws, "key")
            .repartitionById(max(1, self._shards), F.col("shard").cast("int"))
            .sortWithinPartitions("shard", "position")
            .select(
                F.col("row").withField(
                    self._corpus.text_column, truncated_text.otherwise(text)
                )
            )
            .toDF("row")
            .select("row.*")
        )

    def _with_sources(self) -> DataFrame:
        sources = self._sources.withColumnRenamed("source", "listed")
        return self._corpus.sizes.join(
            sources, F.col("source").eqNullSafe(F.col("listed"))
        )

    def _stream_positions(self) -> DataFrame:
        """Compute the word offset of each sampled copy of a document in its source's stream."""
        eligible_docs = (
            self._with_sources()
            .filter("size > 0 AND words > 0")
            .withColumn("order", F.xxhash64(F.lit(self._layout.seed), "key"))
        )
        docs_with_offsets = running_totals(
            eligible_docs, ["order", "key", "serial"], {"stop": "size"}, ["stream"]
        )
        remaining_words = F.col("words") - F.col("start")
        whole_doc_size = F.when(2 * remaining_words >= F.col("size"), F.col("size"))
        return (
            docs_with_offsets.withColumn(
                "lap", F.explode(F.expr("sequence(0, (words - 1) div source_size)"))
            )
            .withColumn("start", F.expr("lap * source_size + stop - size"))
            .withColumn("block", F.expr(f"start div {self._block_words}"))
            .withColumn(
                "taken",
                (
                    whole_doc_size
                    if self._layout.whole_documents
                    else F.least("size", remaining_words)
                ),
            )
            .filter("taken > 0")
        )

    def _shard_blocks(self) -> DataFrame:
        """Assign every block of every stream to a shard."""
        split_quotas = partial(
            _split_quotas, np.array(self._quotas), self._shards, self._layout.seed
        )
        return (
            self._spark.range(self._shards)
            .mapInArrow(
                split_quotas, "shard long, stream long, earlier long, blocks long"
            )
            .join(self._sources, "stream")
            .withColumn(
                "slot", F.explode(F.expr("sequence(earlier, earlier + blocks - 1)"))
            )
            .selectExpr("stream", "(slot * stride + shift) % quota AS block", "shard")
        )


def _split_quotas(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_id in batch["id"].to_pylist():
            offsets, block_counts = compute_shard_quotas(quotas, shards, shard_id, seed)
            stream_ids = np.flatnonzero(block_counts)
            yield pa.record_batch(
                [
                    np.full(len(stream_ids), shard_id),
                    stream_ids,
                    offsets[stream_ids],
                    block_counts[stream_ids],
                ],
                ["shard", "stream", "earlier", "blocks"],
            )


def _draw_permutation_params(num_blocks: int, rng: random.Random) -> tuple[int, int]:
    """Draw a stride and shift such that ``(i * stride + shift) % num_blocks`` is a permutation."""
    stride = rng.randint(1, num_blocks + 1)
    while num_blocks and math.gcd(stride, num_blocks) > 1:
        stride += 1
    return stride, rng.randint(0, num_blocks)


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    words_with_whitespace = F.split(
        text, f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"
    )
    return F.array_join(F.slice(words_with_whitespace, 1, max_words.cast("int")), "")
