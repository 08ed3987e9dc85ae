"""Fixtures for small test corpora. All text is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators also use internally.
COLLIDING_COLUMN_NAMES = (
    "key row size lines removed fingerprint block serial taken shard id _salt".split()
)


@pytest.fixture(scope="session")
def larger_dir(typical_dir) -> str:
    """Return the directory of sample tables with enough labels for training."""
    return str(Path(typical_dir).with_name("sf0.1"))


@pytest.fixture
def corpus(spark):
    """Return a factory for corpora from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples.

    Each DataFrame is coalesced to three partitions and has extra columns with edge-case names
    and types.
    """

    def make_corpus(*rows: tuple) -> DataFrame:
        rows_with_source = [(*row, "web")[:3] for row in rows]
        docs_df = spark.createDataFrame(
            rows_with_source, "doc_id long, text string, source string"
        )
        extra_cols = {name: F.lit(f"my {name}") for name in COLLIDING_COLUMN_NAMES}
        map_col = F.create_map(F.lit("a"), F.lit(1))
        return docs_df.withColumns({**extra_cols, "a.b": map_col}).coalesce(3)

    return make_corpus
