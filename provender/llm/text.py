"""Shared column helpers for text handling, row keys and holdout splits in the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from provender.functions.columns import ColumnOrName

# ASCII whitespace: the characters that ``bytes.split`` splits on.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace. Null counts as 0."""
    return F.regexp_count(
        empty_if_null(text), F.lit(NON_WHITESPACE_PATTERN + "+")
    ).cast("long")


def row_key(id_column: str, *content: ColumnOrName) -> Column:
    """Build a non-null join key that sorts by id, nulls last, with a content hash for reused ids."""
    fields = {
        "no_id": F.isnull(id_column),
        "id": F.col(id_column),
        "content": F.xxhash64(*content),
    }
    # Make the fields nullable to match keys read back from storage. A nullability mismatch would
    # add a cast to the join and cause an extra shuffle.
    return F.struct(
        *(F.nullif(field, F.lit(None)).alias(name) for name, field in fields.items())
    )


def is_held_out(id_column: str, folds: int) -> Column:
    """Flag about one in ``folds`` rows by the CRC-32 of the id as a string. False for null ids."""
    checksum = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(0)
