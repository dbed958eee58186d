"""Parse the text output of PostgreSQL logical replication (the test_decoding plugin).

    BEGIN 701
    table shop.items: UPDATE: id[integer]:7 name[text]:'it''s' note[text]:unchanged-toast-datum
    table shop.items: UPDATE: old-key: id[integer]:7 new-tuple: id[integer]:8 name[text]:null
    table shop.items: TRUNCATE: (no-flags)
    COMMIT 701

Each line is validated in full, then tokenized into names, types and values in a single pass. This keeps
nulls and negative numbers from shifting later values, and quoted text from being parsed as syntax.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.incremental import unseen

LOG_SCHEMA = "line_no bigint, lsn string, xid bigint, data string"
# Columns that identify duplicate deliveries of a line.
LINE_DEDUP_KEY = ("lsn", "xid", "data")
# Fixed-size form of the deduplication key, used to track lines already seen.
DIGEST_SCHEMA = "lsn string, xid bigint, digest binary"

# Atomic groups keep matching linear and avoid stack overflows for values of any length. Text with
# escaped (doubled) quotes is matched as several adjacent quoted segments.
_NAME_PATTERN = r'(?>\w+|(?>"[^"]*")++)'
_TYPE_PATTERN = r"\[(?>[^\[\]]*)(?:\[\])?\]"
_VALUE_PATTERN = r""":(?>(?>'[^']*')++|[^\s'"]+)"""
_FIELDS_PATTERN = rf"{_NAME_PATTERN}{_TYPE_PATTERN}{_VALUE_PATTERN}(?: {_NAME_PATTERN}{_TYPE_PATTERN}{_VALUE_PATTERN})*+"
_HEADER_PATTERN = r"\Atable (\S+): ([A-Z]+): "
_OLD_KEY_PATTERN = rf"old-key: ({_FIELDS_PATTERN}) new-tuple: "
_CHANGE_PATTERN = (
    rf"(?s){_HEADER_PATTERN}(?:(?:{_OLD_KEY_PATTERN})?{_FIELDS_PATTERN}|\(.*\))\z"
)

_TOKENS_PER_FIELD = 3
# Sentinel tokens for SQL NULL and for a large (TOASTed) value that the change did not modify.
_NULL = ":null"
_UNCHANGED = ":unchanged-toast-datum"


@dataclass(frozen=True)
class ChangeFields:
    """Accessors for change fields stored in ``column`` as a token array: 'name', '[type]', ':value', 'name', ...

    A field's offset is the index of its name token. Tokens are unquoted only on access.
    """

    column: str

    def places(self) -> Column:
        """Return the offsets of all fields, or null if there are none."""
        token_count = F.size(self.column)
        return F.when(
            token_count > 0,
            F.sequence(F.lit(0), token_count - 1, F.lit(_TOKENS_PER_FIELD)),
        )

    def number(self, offset: Column) -> Column:
        """Return the 1-based ordinal position of the field at ``offset``."""
        return F.floor(offset / _TOKENS_PER_FIELD) + 1

    def name(self, offset: Column) -> Column:
        """Return the column name of the field at ``offset``."""
        return _unquote(F.get(self.column, offset), '"')

    def type(self, offset: Column) -> Column:
        """Return the database type of the field at ``offset``."""
        return _strip_delimiters(F.get(self.column, offset + 1))

    def token(self, offset: Column) -> Column:
        """Return the value token of the field at ``offset``."""
        return F.get(self.column, offset + 2)

    def token_of(self, name: str) -> Column:
        """Return the value token of the last field called ``name``, or null if there is none."""
        name_variants = [name, '"' + name.replace('"', '""') + '"']
        reverse_position = F.least(
            *[
                F.nullifzero(F.array_position(F.reverse(self.column), variant))
                for variant in name_variants
            ]
        )
        return self.token(F.size(self.column) - reverse_position.cast("int"))


# The token arrays added by ``decode``: the row's previous key (if it changed) and the row's fields.
OLD_KEY = ChangeFields("old_key_tokens")
ROW = ChangeFields("row_tokens")


def starts_with(prefix: str) -> Column:
    """Check whether a line's text starts with ``prefix``."""
    return F.startswith("data", F.lit(prefix))


def is_commit() -> Column:
    """Check whether a line commits its transaction."""
    return starts_with("COMMIT")


def is_change_line(table: str | None = None) -> Column:
    """Check whether a line has a change prefix (optionally for ``table``), without validating the rest."""
    return starts_with(f"table {table}: " if table else "table ")


def is_well_formed() -> Column:
    """Check whether the entire line is a valid change record."""
    return F.rlike("data", F.lit(_CHANGE_PATTERN))


def source_table() -> Column:
    """Extract the table name from a change line."""
    return F.regexp_extract("data", _HEADER_PATTERN, 1)


def parse_operation() -> Column:
    """Extract the operation from a change line."""
    return F.regexp_extract("data", _HEADER_PATTERN, 2)


def deduplicate_lines(log_df: DataFrame) -> DataFrame:
    """Deduplicate lines, keeping the earliest line number and counting occurrences in ``deliveries``."""
    return log_df.groupBy(*LINE_DEDUP_KEY).agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("deliveries")
    )


def filter_new_lines(log_df: DataFrame, seen_digests_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each line not in ``seen_digests_df``, with its ``digest``."""
    hashed_df = log_df.select(
        "lsn", "xid", F.unhex(F.sha2("data", 256)).alias("digest"), "line_no", "data"
    )
    return unseen(hashed_df, seen_digests_df, ["lsn", "xid", "digest"])


def get_committed_transactions(log_df: DataFrame) -> DataFrame:
    """Return the distinct ``xid`` values that have a COMMIT line."""
    return log_df.filter(is_commit()).select("xid").distinct()


def get_malformed_lines(log_df: DataFrame) -> DataFrame:
    """Return every occurrence of a change line that cannot be parsed, such as a truncated one."""
    return log_df.filter(is_change_line() & ~is_well_formed()).select(
        "line_no", *LINE_DEDUP_KEY
    )


def decode(lines_df: DataFrame) -> DataFrame:
    """Parse the well-formed change lines, adding source_table, operacao, ``OLD_KEY`` and ``ROW``.

    Both token arrays are empty if the body is only a parenthesized note, such as ``(no-flags)``.
    """
    old_key_text = F.regexp_extract("data", _HEADER_PATTERN + _OLD_KEY_PATTERN, 3)
    row_text = F.regexp_replace(
        "data", rf"(?s){_HEADER_PATTERN}(?:{_OLD_KEY_PATTERN}|\(.*)?", ""
    )
    token_pattern = F.lit(f"{_NAME_PATTERN}|{_TYPE_PATTERN}|{_VALUE_PATTERN}")
    return lines_df.filter(is_well_formed()).withColumns(
        {
            "source_table": source_table(),
            "operacao": parse_operation(),
            OLD_KEY.column: F.regexp_extract_all(old_key_text, token_pattern, 0),
            ROW.column: F.regexp_extract_all(row_text, token_pattern, 0),
        }
    )


def value_of(token: Column) -> Column:
    """Return a value token's unquoted text, or null if the value is null, unchanged or missing."""
    return F.when(
        ~token.isin(_NULL, _UNCHANGED), _unquote(F.substr(token, F.lit(2)), "'")
    )


def is_unchanged(token: Column) -> Column:
    """Check whether a value token marks an unchanged TOAST value. Never returns null."""
    return token.eqNullSafe(_UNCHANGED)


def _unquote(text: Column, quote: str) -> Column:
    return F.when(
        text.startswith(quote),
        F.replace(_strip_delimiters(text), F.lit(quote * 2), F.lit(quote)),
    ).otherwise(text)


def _strip_delimiters(text: Column) -> Column:
    return F.substr(text, F.lit(2), F.length(text) - 2)
