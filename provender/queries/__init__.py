"""Predefined jobs that take a Spark session and a directory of Parquet or CSV source tables.

Each job reads only the tables it needs and returns amounts as doubles. Jobs that write output
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory contains equivalent SQL queries that the tests use as a reference.
"""

from provender.queries import (
    building_blocks,
    intake,
    modelling,
    profit,
    publishing,
    reporting,
    stock,
    trends,
    updates,
    validation,
    vendors,
)
from provender.queries.job import JOBS

__all__ = [
    "JOBS",
    "building_blocks",
    "intake",
    "modelling",
    "profit",
    "publishing",
    "reporting",
    "stock",
    "trends",
    "updates",
    "validation",
    "vendors",
]
