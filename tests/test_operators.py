"""Tests for the generic operators against native Spark equivalents or Python reference implementations."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.operators.conform import as_text, conform, to_string_schema
from tallylake.operators.dedupe import first_per_key, last_per_key
from tallylake.operators.diff import diff
from tallylake.operators.incremental import bloom_prefilter, unseen, prune_by_range
from tallylake.operators.membership import not_in, possibly_in_list
from tallylake.operators.merge import merge, apply_effective_changes, preview_merge
from tallylake.operators.skew import skew_join
from tallylake.operators.timeline import (
    Timeline,
    max_before,
    min_after,
    sum_after,
    sum_before,
)
from tests.compare import assert_same_rows
from tests.support import make_df, make_session


def generate_skewed_keys(count: int) -> list[int | None]:
    rng = Random(count)
    return [rng.choice([1, None, rng.randrange(30)]) for _ in range(count)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_native_join(large, how, nulls_match):
    df = make_df(
        large,
        "key bigint, n int",
        [(key, n % 7) for n, key in enumerate(generate_skewed_keys(300))],
    )
    lookup_df = make_df(
        large,
        "key int, fact string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")],
    )
    expected_df = df.join(
        lookup_df,
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key,
        how,
    )
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], how, nulls_match=nulls_match),
        expected_df.drop(lookup_df.key),
    )


def test_running_aggregates_match_python_reference(either):
    rng = Random(1)
    rows = [
        (key, rng.randrange(-20, 60), rng.choice([None, 1, 5, -2]))
        for key in generate_skewed_keys(240)
    ]
    df = make_df(either, "key bigint, place bigint, value bigint", rows)
    value = F.col("value")
    result_df = Timeline.of(df, ["key"], "place").add(
        df,
        high=max_before(value),
        low=min_after(value),
        before=sum_before(value),
        after=sum_after(value),
    )

    def compute_expected_row(
        key: int | None, position: int, row_value: int | None
    ) -> tuple:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        sums = [sum(values) if values else None for values in (preceding, following)]
        return (
            key,
            position,
            row_value,
            max(preceding, default=None),
            min(following, default=None),
            *sums,
        )

    assert_same_rows(result_df, [compute_expected_row(*row) for row in rows])


def test_not_in_follows_sql_three_valued_logic(either):
    lists = {"empty": [], "plain": [1, 1], "with null": [1, None], "only null": [None]}
    df = make_df(
        either,
        "scope string, value int",
        [(scope, value) for scope in lists for value in (1, 2, None)] * 6,
    )
    list_df = make_df(
        either,
        "scope string, value int",
        [(scope, value) for scope in lists for value in lists[scope]],
    )
    assert_same_rows(
        not_in(df, list_df, "value", ["scope"]),
        [("empty", 1), ("empty", 2), ("empty", None), ("plain", 2)] * 6,
    )
    excluded_rows = [
        *[("plain", 1, "listed"), ("plain", None, "null_value")],
        *[
            ("with null", 1, "listed"),
            ("with null", 2, "null_in_list"),
            ("with null", None, "null_value"),
        ],
        *[
            ("only null", 1, "null_in_list"),
            ("only null", 2, "null_in_list"),
            ("only null", None, "null_value"),
        ],
    ]
    assert_same_rows(
        possibly_in_list(df, list_df, "value", ["scope"]), excluded_rows * 6
    )


def test_deduplication_sorts_nulls_first(spark):
    df = make_df(
        spark,
        "key int, time int, seq int",
        [(1, 5, 1), (1, 5, 2), (1, None, 3), (None, None, None)],
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["time", "seq"]), [(1, 5, 2), (None, None, None)]
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["time", "seq"]), [(1, None, 3), (None, None, None)]
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(large):
    target_df = large.range(200_000).selectExpr("nullif(id, 0) AS key", "id")
    keys_df = large.range(0, 200_000, 10).selectExpr("int(nullif(id, 0)) AS key")
    matches, false_positives = (
        bloom_prefilter(target_df, keys_df)
        .selectExpr("count_if(id % 10 = 0)", "count_if(id % 10 != 0)")
        .first()
    )
    assert matches == 20_000 and false_positives < 100


def test_prune_by_range_includes_bounds_and_nulls(large):
    df = make_df(large, "seq int", [(1,), (2,), (3,), (4,), (5,), (None,)])
    assert_same_rows(
        prune_by_range(df, df.filter("seq IN (2, 4)"), "seq"),
        [(2,), (3,), (4,), (None,)],
    )
    assert_same_rows(prune_by_range(df, df.limit(0), "seq"), [(None,)])


def test_unseen_returns_first_row_per_new_key(either):
    nan = float("nan")
    existing_df = make_df(
        either, "name string, amount double", [(None, nan), ("a", 0.0), ("z", 1.0)]
    )
    incoming_rows = [
        (None, nan, 1, "x"),
        ("a", -0.0, 1, "x"),
        ("a", None, 3, "x"),
        ("a", None, 2, "y"),
    ]
    incoming_df = make_df(
        either, "name string, amount double, time int, note string", incoming_rows
    )
    assert_same_rows(
        unseen(incoming_df, existing_df, ["name", "amount"]), [("a", None, 2, "y")]
    )


def test_conform_casts_only_columns_shared_with_schema(spark):
    schema = StructType.fromDDL("b date, a bigint, absent string")
    df = make_df(
        spark,
        "a string, extra string, b string",
        [(" 1 ", " x", None), ("1.5", None, "NaT")],
    )
    conformed_df = conform(df, schema, failed_column="failed")
    assert conformed_df.dtypes == [
        ("a", "bigint"),
        ("extra", "string"),
        ("b", "date"),
        ("failed", "string"),
    ]
    assert_same_rows(conformed_df, [(1, " x", None, ""), (None, None, None, "a,b")])


def test_to_string_schema_does_not_mutate_input(spark):
    schema = StructType.fromDDL("a bigint")
    assert to_string_schema(schema).simpleString() == "struct<a:string>"
    assert schema.simpleString() == "struct<a:bigint>"


def test_string_round_trip_preserves_values(spark):
    session = make_session(spark, {"spark.sql.session.timeZone": "America/New_York"})
    schema = (
        "a bigint, b double, c decimal(30,12), d date, e timestamp_ntz, f timestamp, g boolean, `h.i` string, "
        "j binary, k array<int>"
    )
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 120)
    rows = [
        (
            -(2**63),
            1e-300,
            Decimal("0.000000000001"),
            date(1, 1, 1),
            dst_gap_time,
            dst_gap_time,
            True,
            " ",
            b"\0",
            [],
        ),
        (
            0,
            -float("inf"),
            Decimal(10**17),
            date.max,
            datetime.max,
            datetime(1970, 1, 2),
            False,
            "None",
            b"",
            [None],
        ),
        (None,) * 10,
    ]
    typed_df = make_df(session, schema, rows)
    assert {dtype for _, dtype in as_text(typed_df).dtypes} == {"string"}
    assert conform(as_text(typed_df), typed_df.schema).collect() == typed_df.collect()


OPERATIONS = ["INSERT", "UPDATE", "DELETE", "update", None]


@pytest.fixture
def merge_inputs(spark):
    """Return the target and changes: keys 0-4 are in both, 5-9 only in the changes, and 10 only in the target."""
    target_df = make_df(
        spark, "key int, value string", [(key, "old") for key in (0, 1, 2, 3, 4, 10)]
    )
    changes = [(key, "new", operation) for key, operation in enumerate(OPERATIONS * 2)]
    return target_df, make_df(spark, "key int, value string, operacao string", changes)


def test_merge_preview_covers_every_case(merge_inputs):
    expected = [
        *[
            (0, True, "ignored", "old"),
            (1, True, "updated", "new"),
            (2, True, "deleted", None),
        ],
        *[(3, True, "ignored", "old"), (4, True, "ignored", "old")],
        *[
            (5, False, "inserted", "new"),
            (6, False, "inserted", "new"),
            (7, False, "ignored", None),
        ],
        *[
            (8, False, "ignored", None),
            (9, False, "ignored", None),
            (10, False, "untouched", "old"),
        ],
    ]
    assert_same_rows(preview_merge(*merge_inputs, ["key"]), expected)


@pytest.mark.parametrize(
    ("insert_replaces", "after_insert"), [(False, "old"), (True, "new")]
)
def test_merge_result_matches_preview(merge_inputs, insert_replaces, after_insert):
    expected = [
        (0, after_insert),
        (1, "new"),
        (3, "old"),
        (4, "old"),
        (5, "new"),
        (6, "new"),
        (10, "old"),
    ]
    assert_same_rows(merge(*merge_inputs, ["key"], insert_replaces), expected)
    assert_same_rows(
        preview_merge(*merge_inputs, ["key"], insert_replaces)
        .select("key", "value")
        .dropna(),
        expected,
    )


def test_applying_diff_reproduces_new_snapshot(spark):
    rng = Random(2)
    old_df, new_df = (
        make_df(
            spark,
            "key int, value int",
            [(k, rng.choice([None, 1])) for k in rng.sample(range(40), 25)],
        )
        for _ in range(2)
    )
    assert_same_rows(
        apply_effective_changes(
            old_df, diff(old_df, new_df, ["key"], ["value"]), ["key"]
        ),
        new_df,
    )
    assert diff(old_df, old_df, ["key"], ["value"]).isEmpty()
