"""Exact nearest neighbour search by inner product, implemented as a join of quantised matrix blocks.

Queries and candidates are hash-partitioned into blocks and quantised to int8 once. Each pair of a
query block and a candidate block forms a tile. The tile's integer products, with a bound on the
quantisation error, prune nearly all pairs. The remaining pairs are rescored on the original
vectors, and the tiles' sorted lists are combined with a heap merge. The error bound always holds,
so no true neighbour is pruned.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.toolkit.workspace import stage_to_parquet

_INT8_MAX = 127
# Float32 sums integers exactly below 2**24 and, unlike int32, has fast matrix kernels.
_MAX_EXACT_FLOAT32_DIMENSIONS = 2**24 // _INT8_MAX**2
# Safety margin on the error bound, far larger than any float64 rounding error.
_ROUNDING_TOLERANCE = 1e-9
_QUERIES_PER_BATCH = 64
_HITS_SCHEMA = "array<struct<score: double, id: long>>"
_HIT_TYPE = pa.struct([("score", pa.float64()), ("id", pa.int64())])
_BLOCK_SCHEMA = "dimensions int, block int, ids binary, vectors binary, codes binary, factors binary"


@dataclass(frozen=True)
class TilingConfig:
    """Rows per block, and the number of sorted lists combined in each heap merge."""

    query_rows: int = 2048
    candidate_rows: int = 8192
    fan_in: int = 32


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the inner product in double precision, with ties broken by the smaller id. A query
    never matches its own id and is only compared with vectors of the same dimension. Rows with a
    null id are ignored, as are vectors that are null, empty, all zero or contain a null or
    non-finite component. Duplicate ids are deduplicated, keeping the smallest vector. The result is
    empty if there are no queries or no candidates. Ids must be integers; other columns are ignored.
    """
    if k < 1 or tiling.fan_in < 2:
        raise ValueError("k must be at least 1, and a heap must merge at least 2 lists")
    query_blocks, num_query_blocks = _build_vector_blocks(
        queries, id_column, vector_column, tiling.query_rows, None
    )
    # Among identical vectors, only the k smallest ids other than the query's own can be returned.
    candidate_blocks, num_branches = _build_vector_blocks(
        candidates, id_column, vector_column, tiling.candidate_rows, k + 1
    )
    tile_keys = ["dimensions", "query_block", "branch"]
    left = query_blocks.withColumnRenamed("block", "query_block").withColumn(
        "branch", _explode_range(num_branches)
    )
    right = candidate_blocks.withColumnRenamed("block", "branch")
    hit_lists = (
        left.groupBy(*tile_keys)
        .cogroup(
            right.withColumn("query_block", _explode_range(num_query_blocks)).groupBy(
                *tile_keys
            )
        )
        .applyInArrow(
            lambda query_row, candidate_row: _search_tile(query_row, candidate_row, k),
            f"query_id long, branch int, hits {_HITS_SCHEMA}",
        )
    )
    merge_udf = F.arrow_udf(lambda groups: _merge_top_k(groups, k), _HITS_SCHEMA)
    while num_branches > 1:
        num_branches = math.ceil(num_branches / tiling.fan_in)
        parent_branch = (F.col("branch") % num_branches).alias("branch")
        hit_lists = hit_lists.groupBy("query_id", parent_branch).agg(
            merge_udf(F.collect_list("hits")).alias("hits")
        )
    return (
        hit_lists.select("query_id", F.posexplode(F.slice("hits", 1, k)))
        .selectExpr("query_id", "pos + 1", "col.id", "col.score")
        .toDF("query_id", "rank", id_column, "score")
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _build_vector_blocks(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    rows_per_block: int,
    max_copies: int | None,
) -> tuple[DataFrame, int]:
    """Return the valid vectors packed into one row per block, and the number of blocks."""
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    num_blocks = max(1, math.ceil(vectors.count() / rows_per_block))
    blocks = (
        vectors.filter(
            F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int"))
        .groupBy("dimensions", "block")
        .applyInArrow(lambda block: _quantise(block, max_copies), _BLOCK_SCHEMA)
    )
    return stage_to_parquet(blocks, "vector-blocks"), num_blocks


def _quantise(block: pa.Table, max_copies: int | None) -> pa.Table:
    """Decompose each vector as ``scale * codes + residual`` and record the residual's norm."""
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    vectors = pc.list_flatten(block["vector"]).to_numpy().reshape(len(ids), -1)
    if max_copies:
        keep_mask = (
            _count_prior_duplicates(np.unique(vectors, axis=0, return_inverse=True)[1])
            < max_copies
        )
        ids, vectors = ids[keep_mask], vectors[keep_mask]
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * _INT8_MAX
    codes = np.rint(scaled).astype(np.int8)
    norms = np.linalg.norm(scaled, axis=1)
    residual_norms = (
        np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_TOLERANCE * norms
    )
    factors = np.stack([max_abs / _INT8_MAX, norms, residual_norms], axis=1)
    arrays = {"ids": ids, "vectors": vectors, "codes": codes, "factors": factors}
    return pa.table(
        {name: block[name][:1] for name in ("dimensions", "block")}
        | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _count_prior_duplicates(values: np.ndarray) -> np.ndarray:
    """For each element, count the earlier elements with the same value."""
    order = np.argsort(values, kind="stable")
    counts = np.empty_like(order)
    counts[order] = np.arange(len(order)) - np.searchsorted(
        values[order], values[order]
    )
    return counts


@dataclass(frozen=True)
class _VectorBlock:
    """A block's arrays, one row per vector. Norms and residuals are in units of the scale."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    residuals: np.ndarray

    @classmethod
    def unpack(cls, row: pa.Table) -> _VectorBlock:
        def read_array(name: str, dtype: type, width: int) -> np.ndarray:
            return np.frombuffer(row[name][0].as_py(), dtype).reshape(-1, width)

        dimensions = row["dimensions"][0].as_py()
        exact_dtype = (
            np.float32 if dimensions <= _MAX_EXACT_FLOAT32_DIMENSIONS else np.float64
        )
        return cls(
            read_array("ids", np.int64, 1).ravel(),
            read_array("vectors", np.float64, dimensions),
            read_array("codes", np.int8, dimensions).astype(exact_dtype),
            *read_array("factors", np.float64, 3).T.copy(),
        )

    def strips(self, batch_size: int) -> Iterator[_VectorBlock]:
        for start in range(0, len(self.ids), batch_size):
            yield _VectorBlock(
                *(values[start : start + batch_size] for values in vars(self).values())
            )


def _search_tile(query_row: pa.Table, candidate_row: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` hits within one candidate block, as a sorted list."""
    schema = pa.schema(
        [
            ("query_id", pa.int64()),
            ("branch", pa.int32()),
            ("hits", pa.list_(_HIT_TYPE)),
        ]
    )
    if not query_row.num_rows or not candidate_row.num_rows:
        return schema.empty_table()
    candidates = _VectorBlock.unpack(candidate_row)
    branch = candidate_row["branch"][0]
    results = []
    for queries in _VectorBlock.unpack(query_row).strips(_QUERIES_PER_BATCH):
        query_indices, candidate_indices = _prune_candidate_pairs(
            queries, candidates, k
        )
        # Accumulate one dimension at a time so identical vectors get identical scores in every tile.
        scores = np.zeros(len(query_indices))
        for query_values, candidate_values in zip(
            queries.vectors.T, candidates.vectors.T
        ):
            scores += query_values[query_indices] * candidate_values[candidate_indices]
        order = np.lexsort((candidate_indices, -scores, query_indices))
        top_k = order[_count_prior_duplicates(query_indices[order]) < k]
        matched_queries, offsets = np.unique(query_indices[top_k], return_index=True)
        hits = pa.StructArray.from_arrays(
            [scores[top_k], candidates.ids[candidate_indices[top_k]]], type=_HIT_TYPE
        )
        hit_lists = pa.ListArray.from_arrays(np.append(offsets, len(top_k)), hits)
        results.append(
            pa.table(
                [
                    queries.ids[matched_queries],
                    pa.repeat(branch, len(matched_queries)),
                    hit_lists,
                ],
                schema=schema,
            )
        )
    return pa.concat_tables(results)


def _prune_candidate_pairs(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound is at least the query's k-th largest lower bound.

    With residuals r and s, the product of the quantised vectors is dot(q - r, x - s), which differs
    from dot(q, x) by at most |q||s| + |r|(|x| + |s|). A query's own scale doesn't affect its ranking.
    """
    approx_scores = queries.codes @ candidates.codes.T
    error_bounds = np.outer(queries.norms, candidates.residuals)
    error_bounds += np.outer(queries.residuals, candidates.norms + candidates.residuals)
    non_self_mask = queries.ids[:, None] != candidates.ids
    if len(candidates.ids) <= k:
        return np.nonzero(non_self_mask)
    lower_bounds = np.where(
        non_self_mask, (approx_scores - error_bounds) * candidates.scales, -np.inf
    )
    thresholds = np.partition(lower_bounds, -k, axis=1)[:, -k, None]
    return np.nonzero(
        non_self_mask
        & ((approx_scores + error_bounds) * candidates.scales >= thresholds)
    )


def _merge_top_k(groups: pa.Array, k: int) -> pa.Array:
    """Merge each group's sorted lists and keep the top ``k`` hits."""
    merged = []
    for hit_lists in groups:
        hit_iterators = [
            zip(*(field.to_numpy().tolist() for field in hits.values.flatten()))
            for hits in hit_lists.values
        ]
        merged.append(
            list(
                islice(
                    heapq.merge(*hit_iterators, key=lambda hit: (-hit[0], hit[1])), k
                )
            )
        )
    return pa.array(merged, pa.list_(_HIT_TYPE))
