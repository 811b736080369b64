"""Strict parsing of strings into typed values. Invalid input becomes null.

Spark's casts are too permissive (``'12d'`` is a double, ``'2021'`` a timestamp), so input is
validated with a regex before each cast. Possessive quantifiers keep matching linear in time and
avoid stack overflows in the regex engine on very long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tripclock.functions.numbers import finite_or_null

# Capture groups: sign, integer part, fractional part, exponent.
_DECIMAL = r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
_INTEGER = r"\A-?[0-9]++\z"
_TRAILING_ZEROS = r"(?<!0)0++\z"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = r"(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5][0-9]"
_TIMESTAMP = rf"\A{_DATE} {_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}\z"
_ISO_TIMESTAMP = (
    rf"\A({_DATE}[T ]{_HOUR}:{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:\.[0-9]++)?)?)"
    rf"(?:Z|[+-]{_HOUR}(?::?{_MINUTE_OR_SECOND})?)?\z"
)

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^,"]*+)'
_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf',"?+((?<="){_QUOTED_CONTENT}|[^,"]*+)"?+'


def parse_double(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse an integral value that fits the type: ``2.0`` and ``1e2`` are valid, ``1.5`` is not.

    The exponent is applied with string operations, since a double cannot represent every 64-bit
    integer.
    """
    sign, integer_part, fractional_part, exponent = (
        F.regexp_extract(text, _DECIMAL, i) for i in range(1, 5)
    )
    digits = F.regexp_replace(
        F.concat(integer_part, fractional_part), _TRAILING_ZEROS, ""
    )
    shift = F.when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    num_zeros = F.length(integer_part) + shift - F.length(digits)
    expanded = F.when(digits == "", "0").when(
        num_zeros.between(0, 18),
        F.concat(sign, digits, F.repeat(F.lit("0"), num_zeros.try_cast("int"))),
    )
    integer_text = F.when(text.rlike(_INTEGER), text).when(
        text.rlike(_DECIMAL), expanded
    )
    return integer_text.try_cast(data_type)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``YYYY-MM-DD HH:MM:SS``."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as local time. A UTC offset is accepted but ignored."""
    return F.regexp_extract(text, _ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as the given type. Empty fields are null; other strings are unchanged."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    raise TypeError(f"Cannot read text as {data_type.simpleString()}")


def split_csv(line: Column) -> Column:
    """Split a CSV line into fields to read with ``csv_field``; null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE), quoted_fields
    )


def csv_field(fields: Column, index: Column | int) -> Column:
    """Return the unescaped field at a zero-based index, or null if the index is out of range."""
    return F.replace(F.get(fields, index), F.lit('""'), F.lit('"'))
