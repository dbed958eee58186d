"""Merge a batch of INSERT, UPDATE and DELETE changes, one per key, into a keyed table.

An UPDATE is an upsert, and a DELETE removes the key's row if it exists. An INSERT adds a row only if
the key is absent; with ``insert_replaces`` it is also an upsert, so that a key deleted and
reinserted within one batch gets the new row. Any other operation is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.skew import join_on

OPERATION_COLUMN = "operacao"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
OPERATIONS = (INSERT, UPDATE, DELETE)


def merge(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    insert_replaces: bool = False,
) -> DataFrame:
    """Return ``target`` with ``changes`` applied."""
    return apply_effective_changes(
        target, effective_changes(target, changes, key, insert_replaces), key
    )


def effective_changes(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    insert_replaces: bool = False,
) -> DataFrame:
    """Return the ``changes`` that determine their key's final state. ``target`` is only checked for INSERT keys."""
    valid_changes = changes.filter(F.col(OPERATION_COLUMN).isin(*OPERATIONS))
    if insert_replaces:
        return valid_changes
    return join_on(
        valid_changes,
        target.select(*key),
        key,
        "left_anti",
        where=f"{OPERATION_COLUMN} = '{INSERT}'",
    )


def apply_effective_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply ``changes`` to ``target`` as unconditional upserts and deletes."""
    unchanged = join_on(target, changes.select(*key), key, "left_anti")
    return (
        changes.filter(F.col(OPERATION_COLUMN) != DELETE)
        .select(target.columns)
        .union(unchanged)
    )


def preview_merge(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    insert_replaces: bool = False,
) -> DataFrame:
    """Return the match flag, merge outcome and resulting row for every key on either side.

    The outcome is 'inserted', 'updated', 'deleted', 'ignored' or, if the key has no change, 'untouched'.
    """
    value_columns = [name for name in target.columns if name not in key]
    old = target.select(*key, F.struct(*value_columns).alias("_old"))
    new = changes.select(*key, OPERATION_COLUMN, F.struct(*value_columns).alias("_new"))
    in_target = F.isnotnull("_old")
    has_change = F.isnotnull("_new")
    outcome = F.col("outcome")
    after = F.when(outcome.isin("inserted", "updated"), F.col("_new")).when(
        outcome != "deleted", F.col("_old")
    )
    return (
        old.join(new, list(key), "full")
        .withColumn(
            "outcome",
            F.when(has_change, _merge_outcome(in_target, insert_replaces)).otherwise(
                "untouched"
            ),
        )
        .select(
            *key,
            (in_target & has_change).alias("matched"),
            "outcome",
            after.alias("_after"),
        )
        .select(*key, "matched", "outcome", "_after.*")
    )


def _merge_outcome(in_target: Column, insert_replaces: bool) -> Column:
    operation = F.col(OPERATION_COLUMN)
    upsert_operations = [UPDATE, INSERT] if insert_replaces else [UPDATE]
    when_matched = F.when(operation == DELETE, "deleted").when(
        operation.isin(upsert_operations), "updated"
    )
    when_not_matched = F.when(operation.isin(INSERT, UPDATE), "inserted")
    return F.coalesce(
        F.when(in_target, when_matched).otherwise(when_not_matched), F.lit("ignored")
    )
