"""Strict parsers that convert strings to typed values.

Spark's casts accept many malformed values ('2024' as a date, '1d' as a double) and raise on the
rest under ANSI mode. These parsers validate the format first and return null for invalid input,
regardless of the session's ANSI setting and time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG_TYPE = LongType()
AMOUNT_TYPE = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP_TYPE = TimestampNTZType()

DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
)

_NESTED_TYPES = (ArrayType, MapType, StructType)
# The regex a string must match to be cast to each type.
_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?[0-9]+"),
    (DecimalType, DECIMAL_PATTERN),
    (FractionalType, DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity"),
    (DateType, _DATE_PATTERN),
    (TimestampNTZType, _TIMESTAMP_PATTERN),
    (TimestampType, _TIMESTAMP_PATTERN + r"(?:Z|[+-][0-9]{2}(?::[0-9]{2}){0,2})?"),
    (BooleanType, r"(?i:true|false|t|f)"),
)


def parse_strict(
    text: Column | str, data_type: DataType, pattern: str | None = None
) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern`` (default: the type's regex), else return null."""
    pattern = pattern or _get_type_pattern(data_type)
    return F.when(
        F.rlike(text, F.lit(rf"\A(?:{pattern})\z")), as_column(text).try_cast(data_type)
    )


def cast_from_text(text: Column | str, data_type: DataType) -> Column:
    """Cast database text to ``data_type``, ignoring surrounding spaces. String values pass through unchanged."""
    if isinstance(data_type, StringType):
        return as_column(text)
    if isinstance(data_type, BinaryType):
        return F.unhex(text)
    if isinstance(data_type, _NESTED_TYPES):
        return F.from_json(text, data_type)
    return parse_strict(F.trim(text), data_type)


def day_first_date(text: Column | str) -> Column:
    """Parse a date in the zero-padded dd/MM/yyyy format used by banks. Return null if invalid."""
    day = F.substring(text, 1, 2)
    month = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    matches_format = F.rlike(text, F.lit(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"))
    return F.when(matches_format, F.concat_ws("-", year, month, day).try_cast(DATE))


def cast_to_text(value: Column, data_type: DataType) -> Column:
    """Serialize ``value`` to a string that round-trips losslessly through ``cast_from_text``. Nulls are preserved."""
    if isinstance(data_type, TimestampNTZType):
        # date_format would convert through the session time zone and shift timestamps that fall in a DST gap.
        text = value.cast("string")
        fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
        return F.concat(F.substring(text, 1, 19), F.lit("."), fraction)
    if isinstance(data_type, TimestampType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, _NESTED_TYPES):
        return F.to_json(value)
    # Unlike cast, try_cast never formats a decimal in scientific notation.
    return value.try_cast("string")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column or table name with backticks, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape ``text`` as an SQL string literal, for use where parameter binding is not supported."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_type_pattern(data_type: DataType) -> str:
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return pattern
    raise TypeError(f"text cannot be read as {data_type.simpleString()}")
