"""Strict JSON parsing that detects truncated or malformed documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document"


def parse_json_object(text: Column | str, *fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields`` ('name: type'). Return null unless it is exactly one JSON object.

    Spark's parsers stop after the first value and return partial results for truncated input. To detect
    both cases, the text is wrapped in an array and followed by a sentinel. The sentinel is parsed as
    the second element only if the text is one complete object with no trailing content.
    """
    schema = f"array<struct<{', '.join([*fields, f'{_END_SENTINEL}: boolean'])}>>"
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))

    def unwrap_if_valid(elements: Column) -> Column:
        return F.when(
            (F.size(elements) == 2) & F.get(elements, 1)[_END_SENTINEL],
            F.get(elements, 0),
        )

    # Bind the result to a lambda variable so the JSON is parsed once despite being referenced three times.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
        ),
        0,
    )
