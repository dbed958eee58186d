"""Extract names and dates from statement descriptions, invoice titles and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.values import DATE, parse_strict

# The bank's delimiter between the parts of a description or title.
SEPARATOR = " - "


def file_name(path: Column | str) -> Column:
    """Return the base name of a path, with spaces URL-encoded."""
    return F.replace(F.substring_index(path, "/", -1), F.lit(" "), F.lit("%20"))


def due_date(invoice_file: Column | str) -> Column:
    """Parse the due date after the seven-character prefix of an invoice file name. Return null if invalid."""
    return parse_strict(F.substring(invoice_file, 8, 10), DATE)


def other_party(description: Column | str) -> Column:
    """Extract the counterparty from 'kind - name - details', up to its first hyphen or digit. Return '' if absent."""
    return F.regexp_extract(description, SEPARATOR + "([^-0-9]+)", 1)


def merchant(title: Column | str) -> Column:
    """Extract the merchant from a card transaction title, dropping any installment number or remark."""
    return F.substring_index(title, SEPARATOR, 1)


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name."""
    return F.lower(F.trim(name))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Concatenate the names whose condition is true into a comma-separated string, preserving order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
