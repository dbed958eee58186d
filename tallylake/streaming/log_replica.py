"""Replicas maintained from a database's change log, using either raw log lines or routed change files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.values import LONG_TYPE, quoted
from tallylake.operators.graph import connected_components
from tallylake.operators.incremental import bloom_prefilter, unseen, prune_by_range
from tallylake.operators.sizes import may_be_much_larger
from tallylake.operators.skew import join_on, skew_join, force_shuffle_join
from tallylake.plans import routing
from tallylake.plans.log_replay import (
    LAST_LINE_COLUMN,
    LogReplay,
    inherits_from_old_key,
    get_affected_keys,
)
from tallylake.session import run_concurrently
from tallylake.sources import changelog
from tallylake.sources.registry import SourceTable
from tallylake.storage.datasets import NAME_COLUMNS, member
from tallylake.storage.keyed_table import KeyedTable
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.streaming.capture import (
    commit_folder,
    read_log_stream,
    route_new_log_lines,
)
from tallylake.streaming.files import process_available_batches, file_stream


class JournaledReplica:
    """Replica in ``bronze.<lake name><suffix>`` that applies committed changes in log order.

    Each change is written once to ``journal`` and applied in the first batch in which its transaction is
    also in ``commits``. The table may be seeded from a snapshot; ``originals`` preserves those rows when they change.
    """

    def __init__(self, lake: Lake, table: SourceTable, suffix: str):
        self.lake = lake
        self.table = table
        self.name = name = table.lake_name + suffix
        self.replay = LogReplay(table.row_schema(), table.key)
        replica_schema = StructType(list(table.row_schema())).add(
            LAST_LINE_COLUMN, LONG_TYPE
        )
        journal_schema = (
            f"line_no bigint, {changelog.DIGEST_SCHEMA}, {self.replay.change_schema}"
        )
        self.replica = lake.keyed(f"bronze.{name}", replica_schema, [table.key])
        self.originals = lake.keyed(f"state.{name}_originals", replica_schema)
        self.journal = lake.keyed(f"state.{name}_journal", journal_schema)
        self.commits = lake.keyed(f"state.{name}_commits", "xid bigint")

    def absorb(
        self, changes: DataFrame, commits: DataFrame, label: str, span: DataFrame
    ) -> None:
        """Record new ``changes`` and ``commits``, then apply committed changes. ``span`` must include all their xids.

        The replica is written last, and retries with the same ``label`` are idempotent.
        """
        journal_df, existing_commits = (
            prune_by_range(t.read(without=label), span, "xid")
            for t in (self.journal, self.commits)
        )
        run_concurrently(
            self.lake.spark,
            lambda: self.journal.append(changes, label),
            lambda: self.commits.append(
                unseen(commits, existing_commits, ["xid"]), label
            ),
        )
        new_changes = self.journal.written(label)
        new_commits = self.commits.written(label)
        earlier_changes = (
            bloom_prefilter(journal_df, new_commits)
            if may_be_much_larger(journal_df, new_changes)
            else journal_df
        )
        deferred_changes = _filter_committed(earlier_changes, new_commits)
        changes_to_apply = _filter_committed(
            new_changes, new_commits.union(existing_commits)
        ).union(deferred_changes)
        with Scratch(self.lake.spark) as scratch:
            self.replica.upsert(
                self._rows_after(scratch.keep(changes_to_apply), label, scratch), label
            )

    def _rows_after(
        self, changes: DataFrame, label: str, scratch: Scratch
    ) -> DataFrame:
        """Compute the updated rows for the keys affected by ``changes``.

        A key is out of order if a transaction commits after later changes to that key were applied. Only
        those keys, and keys linked to them by inherited values, are replayed from the journal.
        """
        key = self.table.key
        is_out_of_order = F.col(LAST_LINE_COLUMN) > F.col("_first_line")
        affected_keys = (
            get_affected_keys(changes)
            .groupBy(F.col("key").alias(key))
            .agg(F.min("line_no").alias("_first_line"))
        )
        pruning_keys = (
            affected_keys.select(key)
            if may_be_much_larger(self.replica.files(), changes)
            else None
        )
        stored_df = self.replica.read(
            near=pruning_keys, without=label, deleted=True
        ).join(force_shuffle_join(affected_keys), key)
        stored_df, out_of_order_count, snapshot_row_count = scratch.keep_and_count(
            stored_df, is_out_of_order, F.isnull(LAST_LINE_COLUMN)
        )
        if snapshot_row_count:
            self.originals.append(stored_df.filter(F.isnull(LAST_LINE_COLUMN)), label)
        if not out_of_order_count:
            return self.replay.final_rows(changes, stored_df, scratch)

        replay_keys = self._linked(
            stored_df.filter(is_out_of_order).select(key), scratch
        )
        snapshot_rows = self.originals.read(near=replay_keys, deleted=True).join(
            replay_keys, key, "left_semi"
        )
        initial_rows = (
            stored_df.drop("_first_line")
            .join(replay_keys, key, "left_anti")
            .unionByName(snapshot_rows)
        )
        updated_rows = self.replay.final_rows(
            scratch.keep(self._history(replay_keys).union(changes).distinct()),
            initial_rows,
            scratch,
        )
        return updated_rows.join(
            force_shuffle_join(affected_keys.select(key).union(replay_keys)),
            key,
            "left_semi",
        )

    def _linked(self, keys: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``keys`` plus all keys transitively connected to them through inherited values."""
        nodes = keys.toDF("node")
        edges = scratch.keep(
            self.journal.read()
            .filter(inherits_from_old_key())
            .selectExpr("key AS a", "old_key AS b")
        )
        if (
            edges.selectExpr("explode(array(a, b)) AS node")
            .join(nodes, "node", "left_semi")
            .isEmpty()
        ):
            return keys
        components = scratch.keep(connected_components(edges, scratch))
        connected_nodes = components.join(
            components.join(nodes, "node").select("component"), "component", "left_semi"
        )
        return scratch.keep(keys.union(connected_nodes.select("node")).distinct())

    def _history(self, keys: DataFrame) -> DataFrame:
        """Return the committed changes whose new or old key is in ``keys``, using a single journal scan."""
        lookup_keys = keys.toDF("_touched")
        entries = self.journal.read().withColumn(
            "_touched", F.explode(F.array_compact(F.array("key", "old_key")))
        )
        matched_df = join_on(
            bloom_prefilter(entries, lookup_keys),
            lookup_keys,
            ["_touched"],
            "left_semi",
        ).drop("_touched")
        return join_on(
            matched_df, force_shuffle_join(self.commits.read()), ["xid"], "left_semi"
        )


class LogReplica(JournaledReplica):
    """Table replica that reads directly from the database's log folder, where lines must arrive in order."""

    def __init__(self, lake: Lake, table: SourceTable):
        super().__init__(lake, table, "_logged")

    def run(self, max_batch_bytes: int | None = None) -> KeyedTable:
        """Apply the log files that have arrived since the last run."""
        log_stream = read_log_stream(self.lake, self.table.database, max_batch_bytes)
        process_available_batches(
            self.lake.folder("checkpoints", self.replica.name), self.apply, log_stream
        )
        return self.lake.publish(self.replica)

    def apply(self, log_df: DataFrame, label: str) -> None:
        """Process one micro-batch of log lines, skipping redelivered lines that are already in the journal."""
        is_table_change = changelog.is_change_line(self.table.name)
        # Non-transactional messages have xid 0, which would widen the xid range to the whole journal.
        span = log_df.filter(is_table_change | changelog.is_commit())
        journal_df = prune_by_range(self.journal.read(without=label), span, "xid")
        new_lines = changelog.filter_new_lines(
            log_df.filter(is_table_change), journal_df
        )
        changes = self.replay.logged_changes(changelog.decode(new_lines))
        run_concurrently(
            self.lake.spark,
            lambda: self.absorb(
                changes, changelog.get_committed_transactions(log_df), label, span
            ),
            lambda: routing.quarantine_malformed(
                self.lake, self.table.lake_name, log_df, label
            ),
        )


class RoutedReplica(JournaledReplica):
    """Table replica built from a routed log. It reads only its own change files and the commit files."""

    def run(self, max_batch_bytes: int | None = None) -> KeyedTable:
        """Apply the files that have arrived since the last run. They may arrive in any order."""
        lake = self.lake
        table = self.table
        metadata_columns = routing.get_metadata_columns()
        data_columns = [
            name
            for name in table.row_schema().names
            if name.lower() not in metadata_columns
        ]
        schema_parts = [
            routing.ROUTED_COLUMNS,
            NAME_COLUMNS,
            *[f"{quoted(name)} string" for name in data_columns],
        ]
        read_stream = partial(file_stream, lake.spark, max_batch_bytes=max_batch_bytes)
        process_available_batches(
            lake.folder("checkpoints", f"{self.replica.name}_routed"),
            partial(self._apply, data_columns),
            read_stream(
                routing.get_table_folder(lake, table.database, table.name),
                ", ".join(schema_parts),
            ),
            read_stream(commit_folder(lake, table.database), "xid bigint"),
        )
        return lake.publish(self.replica)

    def _apply(
        self,
        data_columns: list[str],
        batch_df: DataFrame,
        commits: DataFrame,
        label: str,
    ) -> None:
        """Process one micro-batch. Changes from other sources have no log position and are quarantined."""

        def get_field(name: str) -> Column:
            return F.struct(
                member(name, data_columns).alias("value"),
                F.array_contains("unchanged", name).alias("unchanged"),
            )

        old_key_fields = F.filter(
            "old_fields", lambda field: field["name"] == self.table.key
        )
        old_key = F.try_element_at(old_key_fields, F.lit(-1))["value"]
        changes = self.replay.changes(
            batch_df, F.col("line_operation"), get_field, old_key
        )
        run_concurrently(
            self.lake.spark,
            lambda: self.absorb(
                changes, commits, label, span=commits.union(batch_df.select("xid"))
            ),
            lambda: self.lake.quarantine(
                f"{self.name}_unlogged", batch_df.filter("line_no IS NULL"), label
            ),
        )


def capture_tables(
    lake: Lake, tables: Sequence[SourceTable], max_batch_bytes: int | None = None
) -> list[KeyedTable]:
    """Route new log lines for the tables' databases, then merge the new change files into each replica."""
    for database in dict.fromkeys(table.database for table in tables):
        route_new_log_lines(lake, database, max_batch_bytes)
    return run_concurrently(
        lake.spark,
        *[
            partial(RoutedReplica(lake, table, "").run, max_batch_bytes)
            for table in tables
        ],
    )


def _filter_committed(changes: DataFrame, commits: DataFrame) -> DataFrame:
    return skew_join(changes, commits, ["xid"], "left_semi")
