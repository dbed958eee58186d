"""Compute row-level changes between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.text import concat_matching_names
from tallylake.operators.merge import DELETE, INSERT, OPERATION_COLUMN, UPDATE


def diff(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return one change record per key whose ``value_columns`` differ, using null-safe comparison.

    Each record contains the operation, ``changed_columns`` (for updates) and the new values.
    """
    old = before.select(*key, F.struct(*value_columns).alias("_old"))
    new = after.select(*key, F.struct(*value_columns).alias("_new"))
    operation = (
        F.when(F.isnull("_old"), INSERT)
        .when(F.isnull("_new"), DELETE)
        .otherwise(UPDATE)
    )
    changed = concat_matching_names(
        {name: ~F.equal_null(f"_old.{name}", f"_new.{name}") for name in value_columns}
    )
    return (
        old.join(new, list(key), "full")
        .filter(~F.equal_null("_old", "_new"))
        .select(
            *key,
            operation.alias(OPERATION_COLUMN),
            F.when(operation == UPDATE, changed).alias("changed_columns"),
            "_new.*",
        )
    )
