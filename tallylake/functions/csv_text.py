"""Fault-tolerant CSV parsing: a malformed line cannot fail the job or corrupt other rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.values import quoted

# Struct field that is non-null when the parsed line has too few or too many fields.
CORRUPT_RECORD_COLUMN = "_miscounted"

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
# Spark's parser treats this character as a record terminator and leaks the rest of the line into the next row.
_RECORD_TERMINATOR = chr(0xFFFF)


def parse_csv_line(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a line into a struct of ``field_names`` and ``CORRUPT_RECORD_COLUMN``.

    Read the resulting fields with ``get_csv_field_text``.
    """
    # The parser fails on thousands of columns, so truncate the line. One extra field is enough to detect too many.
    leading_fields_pattern = rf'\A(?:(?:"[^"]*+")*+[^,]*+,?){{{len(field_names) + 1}}}'
    line = F.regexp_extract(line, leading_fields_pattern, 0)
    # Lines never contain a newline, so it is a safe placeholder for the record terminator. Prepending an
    # empty field stops the parser from stripping a byte order mark.
    escaped_line = F.concat(
        F.lit(","), F.replace(line, F.lit(_RECORD_TERMINATOR), F.lit("\n"))
    )
    schema = ", ".join(
        f"{quoted(name)} string"
        for name in ("_in_front", *field_names, CORRUPT_RECORD_COLUMN)
    )
    return F.from_csv(escaped_line, schema, _CSV_OPTIONS)


def get_csv_field_text(field: Column) -> Column:
    """Return the unescaped text of a ``parse_csv_line`` field, or null if the field is empty or missing."""
    return F.replace(field, F.lit("\n"), F.lit(_RECORD_TERMINATOR))
