"""Strict parsing of CSV lines and field values. Malformed input becomes null."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from provender.functions.text import strip

# Strings that exporters write for a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)?\z"
_STRICT_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Fast-path formats that Spark casts correctly without preprocessing.
_PLAIN_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+0?[0-9])? *+\z"
)
_PLAIN_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_TIME_SUFFIX_PATTERN = (
    r"[ T][0-9]{1,2}(:[0-9]{2}){1,2}(\.[0-9]+)?( ?[AP]M|Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)
_BIGINT_DIGITS = 19

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if empty or badly quoted.

    Spark's CSV parser silently repairs stray quotes, so it cannot identify the lines to reject.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ",", -1))
        .when(line.rlike(_CSV_LINE_PATTERN), quoted_fields)
    )


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def nullify_markers(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_double(text: Column) -> Column:
    """Parse a double from ASCII digits with an optional sign, fraction and exponent."""
    return F.when(text.rlike(_STRICT_NUMBER_PATTERN), text.try_cast("double"))


def plain_day(field: Column, formats: Sequence[str] = ()) -> Column:
    """Normalise a date for ``parse_as``: use the first matching format, else drop the time."""
    text = strip(field)
    parsed_dates = (F.try_to_date(text, pattern).cast("string") for pattern in formats)
    return F.coalesce(*parsed_dates, F.regexp_replace(text, _TIME_SUFFIX_PATTERN, ""))


def parse_date_field(field: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a date normalised by ``plain_day``, with a fast path for ISO dates and timestamps."""
    parsed_date = parse_as(field, DateType(), partial(plain_day, formats=formats))
    if formats:
        return parsed_date
    return F.when(
        field.rlike(_ISO_DATETIME_PATTERN), field.substr(1, 10).try_cast("date")
    ).otherwise(parsed_date)


def parse_as(
    field: Column, data_type: DataType, preprocess: Callable[[Column], Column] = strip
) -> Column:
    """Parse a field as ``data_type`` after applying ``preprocess``.

    Decimals accept forms such as ``.5`` or ``5.`` and round half away from zero. Integers must be
    whole numbers, such as ``12.0`` or ``1.2e1``. Dates must be valid calendar dates in
    ``yyyy-MM-dd`` or ``M/d/yyyy`` format.
    """
    match data_type:
        case StringType():
            return preprocess(field)
        case IntegralType():
            fast_path_pattern, parse = _PLAIN_INTEGER_PATTERN, _parse_integer
        case DecimalType():
            fast_path_pattern, parse = _PLAIN_DECIMAL_PATTERN, _parse_decimal
        case DateType():
            fast_path_pattern, parse = _ISO_DATE_PATTERN, _parse_date
        case _:
            raise TypeError(f"Cannot read {data_type.simpleString()} from text")
    # A lambda keeps the slow path out of codegen. Otherwise the generated method for a whole row
    # is too large for the JVM to compile, and parsing takes well over twice as long.
    slow_path = F.transform(
        F.array(preprocess(field)), lambda text: parse(text, data_type)
    )[0]
    return F.when(field.rlike(fast_path_pattern), field.try_cast(data_type)).when(
        field.isNotNull(), slow_path
    )


def _parse_decimal(text: Column, data_type: DataType) -> Column:
    # Check the magnitude as a double so the decimal cast never sees exponents like 1e-999999.
    magnitude = F.when(text.rlike(_NUMBER_PATTERN), F.abs(text.try_cast("double")))
    return (
        F.when(magnitude < 1e-40, "0").when(magnitude < 1e40, text).try_cast(data_type)
    )


def _parse_integer(text: Column, data_type: DataType) -> Column:
    value = _parse_decimal(text, DecimalType(2 * _BIGINT_DIGITS, _BIGINT_DIGITS))
    significant_digits = F.length(
        F.btrim(F.regexp_replace(text, r"[eE].*|[-+.]", ""), F.lit("0"))
    )
    # Reject values that the cast rounded to an integer: they have too many significant digits.
    is_exact = significant_digits <= F.when(value == 0, 0).otherwise(_BIGINT_DIGITS)
    return F.when(is_exact & (value % 1 == 0), value.try_cast(data_type))


def _parse_date(text: Column, data_type: DataType) -> Column:
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(
            text.rlike(_US_DATE_PATTERN),
            F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast(data_type)
    )
