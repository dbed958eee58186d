"""DuckDB expression builders for parsing and converting values, shared by the SQL queries."""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
NUMBER_PATTERN = "[+-]?[0-9]+([.][0-9]+)?"


def typed(text: str, pattern: str, sql_type: str) -> str:
    """Cast ``text`` to ``sql_type``, yielding null unless it fully matches ``pattern``."""
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END)"


def trim_spaces(text: str) -> str:
    """Trim leading and trailing spaces."""
    return f"trim({text}, ' ')"


def whole(text: str) -> str:
    """Parse a source database string as an integer."""
    return typed(trim_spaces(text), "[+-]?[0-9]+", "BIGINT")


def amount(text: str) -> str:
    """Parse a source database string as a decimal amount, rounded to cents."""
    rounded = f"round({typed(trim_spaces(text), NUMBER_PATTERN, 'DECIMAL(38,20)')}, 2)"
    return f"TRY_CAST({rounded} AS DECIMAL(10,2))"


def parse_exact_date(text: str) -> str:
    """Parse a yyyy-MM-dd date, allowing no surrounding characters."""
    return f"(CASE WHEN {text} NOT LIKE '0000%' THEN {typed(text, _DATE_PATTERN, 'DATE')} END)"


def date(text: str) -> str:
    """Parse a source database string as a date."""
    return parse_exact_date(trim_spaces(text))


def time(text: str) -> str:
    """Parse a source database string as a timestamp."""
    timestamp_expr = typed(
        trim_spaces(text), f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP"
    )
    return f"(CASE WHEN {trim_spaces(text)} NOT LIKE '0000%' THEN {timestamp_expr} END)"


def parse_statement_date(text: str) -> str:
    """Parse a zero-padded dd/MM/yyyy date."""
    return f"""(CASE WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
        AND {text} NOT LIKE '%0000' THEN try_strptime({text}, '%d/%m/%Y')::DATE END)"""


def cents(amount_expr: str) -> str:
    """Convert an amount to integer cents, or null if it is out of range."""
    return f"(CASE WHEN abs({amount_expr}) < 100000000 THEN TRY_CAST(round({amount_expr} * 100) AS BIGINT) END)"


def month(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def merchant(title: str) -> str:
    """Extract the merchant from a card transaction title: the text before the first separator."""
    return f"string_split({title}, ' - ')[1]"


def file_name(path: str) -> str:
    """Extract the file name from a path and URL-encode its spaces."""
    return f"replace(string_split({path}, '/')[-1], ' ', '%20')"
