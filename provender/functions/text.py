"""Text cleaning for exported data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from provender.functions.columns import ColumnOrName

# The code points with the Unicode White_Space property.
UNICODE_WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace. Plain ``trim`` leaves tabs and no-break spaces."""
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip the text, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def comparable_name(text: ColumnOrName) -> Column:
    """Lowercase a name and normalise its whitespace, returning null if it is blank."""
    return F.lower(
        F.regexp_replace(strip_to_null(text), f"[{UNICODE_WHITESPACE}]+", " ")
    )
