"""Track processed landed lines in a bitmap with one bit per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.toolkit.combine import broadcast_or_salted_join, union_by_name
from provender.toolkit.workspace import checkpoint

_CHUNK_KEY = ["file_id", "chunk"]
_CHUNK_INDEX_EXPR = "shiftright(line_no, 6)"
_LINE_BITMASK_EXPR = "shiftleft(1L, int(line_no & 63))"


def build_line_bitmap(lines_df: DataFrame) -> DataFrame:
    """Aggregate raw or typed landed lines into a bitmap with ``LINE_BITMAP_SCHEMA``."""
    chunk = F.expr(_CHUNK_INDEX_EXPR).alias("chunk")
    return lines_df.groupBy("file_id", chunk).agg(
        F.bit_or(F.expr(_LINE_BITMASK_EXPR)).alias("lines")
    )


def exclude_processed_lines(
    lines_df: DataFrame, processed_bitmap: DataFrame
) -> DataFrame:
    """Return the landed lines that are not in ``processed_bitmap``.

    New lines are identified by key columns alone, so the text of older files is not rescanned.
    """
    input_bitmap = build_line_bitmap(lines_df).withColumnRenamed("lines", "offered")
    unprocessed_bitmap = checkpoint(
        union_by_name(input_bitmap, processed_bitmap)
        .groupBy(*_CHUNK_KEY)
        .agg(F.expr("bit_or(offered) & ~coalesce(bit_or(lines), 0)").alias("fresh"))
        .filter("fresh != 0")
    )
    min_file_id, max_file_id = unprocessed_bitmap.agg(
        F.min("file_id"), F.max("file_id")
    ).first()
    candidates_df = lines_df.filter(F.col("file_id").between(min_file_id, max_file_id))
    chunked_df = candidates_df.withColumn("chunk", F.expr(_CHUNK_INDEX_EXPR))
    return (
        broadcast_or_salted_join(
            chunked_df,
            unprocessed_bitmap,
            _CHUNK_KEY,
            spread_by=["line_no"],
            how="inner",
        )
        .filter(f"fresh & {_LINE_BITMASK_EXPR} != 0")
        .drop("chunk", "fresh")
    )
