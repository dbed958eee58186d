"""Test which data may be collected and broadcast when processing a CDC batch. All log lines are synthetic."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tallylake.operators import incremental
from tallylake.operators.graph import resolve_chains
from tallylake.operators.incremental import unseen
from tallylake.sources.changelog import LOG_SCHEMA
from tallylake.sources.registry import BRANCH_CUSTOMERS
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.streaming.capture import log_folder
from tallylake.streaming.log_replica import capture_tables
from tests.compare import assert_same_rows
from tests.support import write_parquet_file, make_df
from tests.test_changelog import (
    UNCHANGED_TOAST,
    customer,
    make_log_rows,
    read_names_and_notes,
)
from tests.test_scale import get_query_plan


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def assert_captures_insert_and_key_change(lake: Lake) -> None:
    changes = [
        customer("INSERT", 1, "'Ana'", "'long'"),
        customer("UPDATE", 2, "'Bia'", UNCHANGED_TOAST, old_key=1),
    ]
    for xid, change in enumerate(changes, start=1):
        write_parquet_file(
            log_folder(lake, "branch"),
            LOG_SCHEMA,
            make_log_rows(change, f"COMMIT {xid}", xid=xid, start=10 * xid),
        )
        (replica,) = capture_tables(lake, [BRANCH_CUSTOMERS])
    assert_same_rows(read_names_and_notes(replica), [(2, "Bia", "long")])


def test_skips_key_filter_when_batch_is_as_large_as_stored_tables(large):
    with mock.patch.object(
        incremental, "_filtered", side_effect=incremental._filtered
    ) as filter_spy:
        assert_captures_insert_and_key_change(Lake.fresh(large))
    assert filter_spy.call_count == 0


def test_stored_rows_and_inherited_values_are_not_broadcast(lake):
    with written_plans() as plans:
        assert_captures_insert_and_key_change(lake)
    joins = re.findall(
        r"(\w+)Join \[(cliente_id|old_key(?=#\w+, line_no))", "\n".join(plans)
    )
    assert set(joins) == {("SortMerge", "cliente_id"), ("SortMerge", "old_key")}


def test_resolve_chains_does_not_broadcast_in_any_iteration(spark):
    edges_df = make_df(
        spark,
        "node int, next int, value string",
        [(1, 2, None), (2, 3, None), (3, None, "end")],
    )
    with written_plans() as plans, Scratch(spark) as scratch:
        assert_same_rows(
            resolve_chains(edges_df, scratch).select("node", "value"),
            [(1, "end"), (2, "end"), (3, "end")],
        )
    assert set(re.findall(r"(\w+)Join", "\n".join(plans))) == {"SortMerge"}


@pytest.mark.parametrize(("first", "is_filtered"), [(500, False), (990, True)])
def test_existing_rows_are_prefiltered_only_when_batch_is_much_smaller(
    large, first, is_filtered
):
    new_df = unseen(large.range(first, 1002).toDF("id"), large.range(1000), ["id"])
    assert ("Broadcast" in get_query_plan(new_df)) == is_filtered
    assert_same_rows(new_df, [(1000,), (1001,)])
