"""Exact text deduplication using a tree merge of sorted digest runs.

Each leaf sorts the digests of its partition into a run. In each round, ``fan_in`` sibling nodes
shuffle and merge their runs, keeping one entry per text; with a fan-in of 2 this is a binomial
tree. Each merged run is range-partitioned by digest, with one range per leaf below it, so tasks
are as small at the root as at the leaves.
"""

from __future__ import annotations

import heapq
import math
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.llm.text import WHITESPACE_PATTERN, empty_if_null
from provender.toolkit.combine import LARGE_LOOKUP_SALTS, salted_join
from provender.toolkit.workspace import stage_to_parquet

ROWS_PER_RUN = 25_000

# A run entry holds the dedup key, then the rank columns of its top-ranked row, then its row count.
_DEDUP_KEY_COLUMNS = ("digest", "bytes", "checksum")
_RANK_COLUMNS = ("shortness", "no_id", "id", "serial")


def find_exact_duplicates(
    docs_df: DataFrame,
    ignored: str | None = WHITESPACE_PATTERN,
    fan_in: int = 4,
    run_rows: int = ROWS_PER_RUN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` flag and ``text_sha256``.

    Texts are compared after removing all matches of the ``ignored`` pattern; null is treated as
    empty. Each duplicate group keeps the row with the longest original text, breaking ties by
    smallest id, nulls last. Exactly one row per group is kept, even among identical rows. Other
    columns are ignored, and empty input returns no rows.
    """
    text = empty_if_null(text_column)
    normalized_df = docs_df.select(
        (F.regexp_replace(text, ignored, "") if ignored else text).alias("text"),
        (-F.length(text)).alias("shortness"),
        F.isnull(id_column).alias("no_id"),
        F.col(id_column).alias("id"),
        F.monotonically_increasing_id().alias("serial"),
    )
    digests_df = stage_to_parquet(
        normalized_df.select(
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("bytes"),
            F.xxhash64("text").alias("checksum"),
            *_RANK_COLUMNS,
        ),
        "digests",
    )
    duplicate_groups_df = (
        merge_digests(digests_df, fan_in, run_rows)
        .filter("size > 1")
        .select(*_DEDUP_KEY_COLUMNS, "size", F.struct("id", "serial").alias("keeper"))
    )
    canonical_row = F.coalesce("keeper", F.struct("id", "serial"))
    return salted_join(
        digests_df,
        duplicate_groups_df,
        _DEDUP_KEY_COLUMNS,
        ["serial"],
        salts=LARGE_LOOKUP_SALTS,
    ).select(
        F.col("id").alias(id_column),
        canonical_row["id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (canonical_row["serial"] == F.col("serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def merge_digests(digests_df: DataFrame, fan_in: int, run_rows: int) -> DataFrame:
    """Return the top-ranked row for each distinct text, with the ``size`` of its group.

    At every level, equal digests are merged only if the texts' lengths and independent checksums
    also match, so a digest collision alone cannot drop a document.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs")
    num_leaves = num_nodes = max(fan_in, math.ceil(digests_df.count() / run_rows))
    leaf_id = F.pmod(F.xxhash64("serial"), F.lit(num_leaves)).alias("node")
    runs_df = (
        digests_df.groupBy(leaf_id, *_DEDUP_KEY_COLUMNS)
        .agg(F.min(F.struct(*_RANK_COLUMNS)).alias("best"), F.count("*").alias("size"))
        .select("node", F.struct(*_DEDUP_KEY_COLUMNS, "best.*", "size").alias("entry"))
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("entry")).alias("run"))
    )
    schema = f"node long, run {runs_df.schema['run'].dataType.simpleString()}"
    while num_nodes > 1:
        num_nodes = math.ceil(num_nodes / fan_in)
        parent_runs_df = runs_df.withColumn("node", F.expr(f"node div {fan_in}"))
        grouped_runs = _split_runs_by_digest_range(
            parent_runs_df, math.ceil(num_leaves / num_nodes)
        ).groupBy("node", "range")
        runs_df = stage_to_parquet(
            grouped_runs.applyInArrow(_merge_runs, schema), "digest-runs"
        )
    return runs_df.select(F.inline("run"))


def _split_runs_by_digest_range(runs_df: DataFrame, num_ranges: int) -> DataFrame:
    """Split each run at the boundaries of ``num_ranges`` equal-width digest ranges."""

    def get_range_id(entry: Column) -> Column:
        leading_bits = F.conv(F.hex(F.substring(entry["digest"], 1, 4)), 16, 10).cast(
            "long"
        )
        return F.shiftright(leading_bits * num_ranges, 32)

    range_ids = F.sequence(
        get_range_id(F.element_at("run", 1)), get_range_id(F.element_at("run", -1))
    )
    return runs_df.withColumn("range", F.explode(range_ids)).withColumn(
        "run", F.filter("run", lambda entry: get_range_id(entry) == F.col("range"))
    )


def _merge_runs(received: pa.Table) -> pa.Table:
    """Merge sorted runs, keeping each text's first (top-ranked) entry and summing row counts."""
    runs = [
        zip(*(field.to_pylist() for field in run.values.flatten()))
        for run in received["run"]
    ]
    merged = []
    for _, entries in groupby(
        heapq.merge(*runs), key=lambda entry: entry[: len(_DEDUP_KEY_COLUMNS)]
    ):
        *top_entry, size = next(entries)
        merged.append((*top_entry, size + sum(entry[-1] for entry in entries)))
    entry_type = pa.struct(
        field.with_nullable(True) for field in received["run"].type.value_type
    )
    return pa.table(
        {"node": received["node"][:1], "run": pa.array([merged], pa.list_(entry_type))}
    )
