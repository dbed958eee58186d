"""Helpers for building small document tables. All text is synthetic."""

from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "spans score size count row row_id id value group label start end first ids kept target epoch rank document "
    "shard block anchor text_key fences level pool component"
).split()


@cache
def word(number: int) -> str:
    return "".join(Random(number).choices("abcdeéfghilmnorstu", k=2 + number % 7))


def prose(random: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate lowercase words of two to eight letters, in lines that end with a full stop."""

    def next_word() -> str:
        return (
            word(random.randrange(vocabulary))
            + random.choices([" ", ", ", ".\n"], [30, 2, 1])[0]
        )

    return "".join(next_word() for _ in range(n_words)).strip(" ,.\n") + "."


def replace_random_words(random: Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for i in random.sample(range(len(words)), n_edits):
        words[i] = f"edit{random.randrange(10**9)}"
    return " ".join(words)


def generate_edge_case_rows(random: Random) -> list[tuple[int | None, str | None]]:
    """Generate (doc_id, text) rows with nulls, empty and periodic text, duplicate rows and ids, extreme ids and special characters."""
    shared_text = prose(random, 90)
    other_text = prose(random, 70)
    return [
        (2**63 - 1, shared_text),
        (-(2**63), f"{other_text} {shared_text}"),
        (None, shared_text),
        (None, None),
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "one"),
        (5, "ONE"),
        *[(6, f"{shared_text} tail")] * 2,
        (7, prose(random, 60)),
        (7, other_text.replace(" ", "\t ")),
        (8, "a " * 300),
        (9, "a " * 200 + "b"),
        (10, "\0😀\N{NO-BREAK SPACE}É " * 60),
        (11, "x\0😀\N{NO-BREAK SPACE}É" + " \0😀\N{NO-BREAK SPACE}É" * 60 + " \0😁"),
    ]


def texts(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def assert_conflicting_columns_preserved(
    result: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    """Assert that each column from ``with_conflicting_columns`` appears once, unchanged unless listed in ``replaced``."""
    assert len(set(result.columns)) == len(result.columns)
    preserved_columns = [
        f"`{name}`"
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in replaced
    ]
    assert {
        value for row in result.select(preserved_columns).collect() for value in row
    } == {"mine"}
