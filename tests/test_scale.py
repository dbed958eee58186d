"""Tests that use small datasets to verify query plan properties that matter at cluster scale."""

import io
import re
from contextlib import redirect_stdout
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators import skew
from tallylake.operators.incremental import sparse_join, bloom_prefilter, prune_by_range
from tallylake.operators.membership import not_in
from tallylake.operators.sizes import TASK_SIZE_SETTING, is_small
from tallylake.operators.skew import HotKeys, skew_join
from tallylake.operators.timeline import Timeline, sum_before
from tallylake.plans.snapshots import compute_column_counts
from tallylake.queries.catalog import QUERIES
from tallylake.storage.lake import Lake
from tests.compare import assert_same_rows
from tests.support import BROADCAST_SETTING, make_df, make_session

ROW_COUNT = 60_000
# Eight balanced partitions hold 1/8 of the rows each. A partition with the entire hot key would hold over 1/3.
MAX_PARTITION_SHARE = 0.22


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that targets 1,000 rows per task and does not coalesce shuffle partitions."""
    settings = {
        TASK_SIZE_SETTING: "500k",
        BROADCAST_SETTING: "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    return make_session(spark, settings)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def largest_partition_share(df: DataFrame, column: str) -> float:
    """Return the fraction of rows in the largest partition of the stage that computes ``column``."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(column)
    )
    return max(partition.rows for partition in partition_stats_df.collect()) / ROW_COUNT


@pytest.mark.parametrize("hot_key", ["7", "null"])
@pytest.mark.parametrize(
    "hot_value", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_skew_join_distributes_hot_key_across_partitions(cluster, hot_key, hot_value):
    df = cluster.range(ROW_COUNT, numPartitions=40).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key",
        f"if(id % 3 = 0, {hot_value}, id) AS value",
    )
    lookup_df = cluster.range(ROW_COUNT).selectExpr("id AS key", "id AS fact")
    assert largest_partition_share(df.join(lookup_df, "key", "left"), "fact") > 1 / 3
    assert (
        largest_partition_share(skew_join(df, lookup_df, ["key"]), "fact")
        < MAX_PARTITION_SHARE
    )


def test_timeline_distributes_hot_key_across_partitions(cluster):
    df = cluster.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id * id AS seq"
    )
    running_counts_df = Timeline.of(df, ["key"], "seq").add(
        df, earlier=sum_before(F.lit(1))
    )
    assert largest_partition_share(running_counts_df, "earlier") < MAX_PARTITION_SHARE


def test_timeline_splits_all_keys_when_hot_key_limit_is_exceeded(spark):
    session = make_session(
        spark, {TASK_SIZE_SETTING: "2k", "spark.sql.adaptive.enabled": "false"}
    )
    key_count = skew.MAX_HOT_KEYS + 200
    df = session.range(12 * key_count).selectExpr(
        f"id % {key_count} AS key", "id AS seq"
    )
    running_counts_df = Timeline.of(df, ["key"], "seq").add(
        df, earlier=sum_before(F.lit(1))
    )
    with_partition_id_df = running_counts_df.withColumn("task", F.spark_partition_id())
    key_stats = (
        with_partition_id_df.groupBy("key")
        .agg(F.count_distinct("task"), F.sum("earlier"))
        .collect()
    )
    assert all(
        partition_count > 1 and total == sum(range(12))
        for _, partition_count, total in key_stats
    )


def test_not_in_reuses_key_sample_for_both_joins(cluster):
    df = cluster.range(ROW_COUNT).selectExpr("id % 3 AS scope", "id AS value")
    with mock.patch.object(
        skew, "key_sample", side_effect=skew.key_sample
    ) as mock_key_sample:
        assert "_salt" in get_query_plan(
            not_in(df, df.filter("value < 9"), "value", ["scope"])
        )
    assert mock_key_sample.call_count == 1


@pytest.mark.parametrize("name", ["ledger_exclusions", "layer_row_counts"])
def test_ledger_reports_read_silver_without_repeating_cleaning(large, tiny_dir, name):
    assert "RLIKE" not in get_query_plan(QUERIES[name](large, tiny_dir))


def test_skew_join_skips_salting_for_uniform_keys(cluster):
    df = cluster.range(ROW_COUNT).selectExpr("id div 100 AS key")
    assert not HotKeys.of(df, ["key"])
    assert "_salt" not in get_query_plan(
        skew_join(df, cluster.range(ROW_COUNT).toDF("key"), ["key"])
    )


def test_skew_join_broadcasts_only_within_size_threshold(spark):
    small_df = spark.range(10)
    large_df = spark.range(3_000_000)
    assert is_small(small_df) and not is_small(large_df.limit(1))
    assert "BroadcastHashJoin" in get_query_plan(skew_join(large_df, small_df, ["id"]))
    assert "Broadcast" not in get_query_plan(skew_join(large_df, large_df, ["id"]))


@pytest.mark.parametrize("how", ["left_semi", "left_anti", "inner"])
def test_bloom_prefilter_runs_before_shuffle(cluster, how):
    filtered_df = bloom_prefilter(cluster.range(ROW_COUNT), cluster.range(10))
    join_strategies = re.findall(
        r"(\w+)Join",
        get_query_plan(filtered_df.join(cluster.range(ROW_COUNT), "id", how)),
    )
    assert join_strategies == ["SortMerge", "BroadcastHash"]


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_join_matches_native_join(cluster, how):
    df = cluster.range(ROW_COUNT).selectExpr("nullif(id % 9000, 5) AS key", "id")
    lookup_df = cluster.range(0, 9000, 7).selectExpr("int(id) AS key", "-id AS fact")
    assert_same_rows(
        sparse_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_payees",
        "ledger_exclusions",
        "file_lineage",
        "internal_transfers",
        "refund_matching",
        "movements_without_customer",
        "movement_city_at_time",
        "late_and_resent_changes",
        "changelog_schema_drift",
    ],
)
def test_large_input_plans_avoid_broadcast_cartesian_single_partition_and_python_udfs(
    large, tiny_dir, name
):
    plan = get_query_plan(QUERIES[name](large, tiny_dir))
    assert not re.search("Broadcast|Cartesian|Python", plan)
    # A single partition is allowed only to finalize a global aggregate, where each upstream task sends one row.
    assert all(
        "Aggregate(keys=[]" in child_node
        for child_node in re.findall(r"SinglePartition.*\n(.*)", plan)
    )


def test_key_range_filter_is_pushed_down_to_every_keyed_table_scan(large):
    table = Lake.fresh(large).keyed("bronze.things", "id bigint", ["id"])
    table.overwrite(large.range(100))
    table.upsert(large.range(90, 110), "later")
    inserts_df = large.range(110, 120)
    plan = get_query_plan(
        prune_by_range(table.read(near=inserts_df), inserts_df, "id"), "formatted"
    )
    scans = re.findall("PushedFilters: .*", plan)
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(id,110)" in scan for scan in scans
    )


def test_column_counts_are_exact_without_row_expansion(either):
    schema = "id bigint, value double, `a.b` string, rows int"
    nan = float("nan")
    rows = [
        (1, 0.0, "", None),
        (1, -0.0, "a", None),
        (2, nan, "A", None),
        (None, nan, "a", None),
        (None,) * 4,
    ]
    counts_df = compute_column_counts(
        {
            "full": make_df(either, schema, rows),
            "empty": make_df(either, "id bigint", []),
        }
    )
    assert_same_rows(
        counts_df,
        [
            ("full", "id", 5, 3, 2),
            ("full", "value", 5, 4, 2),
            ("full", "a.b", 5, 4, 3),
            ("full", "rows", 5, 0, 0),
            ("empty", "id", 0, 0, 0),
        ],
    )
    assert not re.search("Expand|Generate", get_query_plan(counts_df))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_query_plan(
        QUERIES["invoice_payment_matches"](spark, tiny_dir), "formatted"
    )
    assert "EqualTo(descricao,Pagamento de fatura)" in plan
    assert "struct<account_id:bigint,title:string,arquivo_origem:string>" in plan
