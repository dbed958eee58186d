"""Scalable SQL NOT IN semantics, evaluated per group.

Spark runs NOT IN by broadcasting the list, regardless of its size. Two equi-joins give the same result:
one against the values in each group's list, and one against the groups whose list contains a null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.sizes import is_small
from tallylake.operators.skew import HotKeys, skew_join

LISTED = "listed"
NULL_VALUE = "null_value"
NULL_IN_LIST = "null_in_list"


def not_in(
    df: DataFrame,
    exclusions: DataFrame,
    column: str,
    scope: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose ``column`` is definitely not in ``exclusions`` within their ``scope``.

    ``like`` is a cheaper DataFrame with a key distribution similar to ``df``, used to detect hot keys.
    """
    values, null_scopes = _build_exclusion_tables(exclusions, column, scope)
    return _join_exclusion_tables(
        df,
        values.drop("_since"),
        null_scopes.drop("_since"),
        column,
        scope,
        "left_anti",
        like,
    )


def possibly_in_list(
    df: DataFrame,
    exclusions: DataFrame,
    column: str,
    scope: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``not_in`` excludes, with the first applicable reason in ``doubt``.

    The reason is ``LISTED``, ``NULL_VALUE`` (the value is null and the list is not empty) or ``NULL_IN_LIST``.
    """
    values, null_scopes = (
        table.drop("_since")
        for table in _build_exclusion_tables(exclusions, column, scope)
    )
    values = values.withColumn(
        "_own", F.when(F.isnull(column), NULL_VALUE).otherwise(LISTED)
    )
    joined = _join_exclusion_tables(
        df,
        values,
        null_scopes.withColumn("_shared", F.lit(NULL_IN_LIST)),
        column,
        scope,
        "left",
        like,
    )
    return joined.select(
        *df.columns, F.coalesce("_own", "_shared").alias("doubt")
    ).filter("doubt IS NOT NULL")


def add_excluded_since(
    df: DataFrame, exclusions: DataFrame, column: str, scope: Sequence[str], since: str
) -> DataFrame:
    """Add the ``since`` value at which ``not_in`` first excludes each row, as the list grows in ``since`` order."""
    values, null_scopes = _build_exclusion_tables(
        exclusions, column, scope, F.col(since)
    )
    joined = _join_exclusion_tables(
        df,
        values,
        null_scopes.withColumnRenamed("_since", "_blocked"),
        column,
        scope,
        "left",
        None,
    )
    return joined.select(*df.columns, F.least("_since", "_blocked").alias(since))


def _build_exclusion_tables(
    exclusions: DataFrame,
    column: str,
    scope: Sequence[str],
    since: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the excluded values per scope, always including null, and the scopes whose list contains a null.

    Both tables have ``_since``, the minimum ``since`` among the rows that cause the exclusion.
    """
    since = F.lit(0) if since is None else since
    entries = (
        exclusions.withColumns(
            {"_since": since, "_null_since": F.when(F.isnull(column), since)}
        )
        .select(
            *scope,
            "_since",
            "_null_since",
            F.explode(F.array(column, F.lit(None))).alias(column)
        )
        .groupBy(*scope, column)
        .agg(F.min("_since").alias("_since"), F.min("_null_since").alias("_null_since"))
    )
    null_scopes = entries.filter("_null_since IS NOT NULL").select(
        *scope, F.col("_null_since").alias("_since")
    )
    return entries.drop("_null_since"), null_scopes


def _join_exclusion_tables(
    df: DataFrame,
    values: DataFrame,
    null_scopes: DataFrame,
    column: str,
    scope: Sequence[str],
    how: str,
    like: DataFrame | None,
) -> DataFrame:
    """Join ``df`` to both tables from ``_build_exclusion_tables``, detecting hot keys from a single sample."""
    join_keys = [*scope, column], scope
    hot_keys_per_join = (
        [None, None]
        if is_small(values)
        else HotKeys.of_each(df if like is None else like, *join_keys)
    )
    for lookup, key, hot_keys in zip(
        (values, null_scopes), join_keys, hot_keys_per_join
    ):
        df = skew_join(df, lookup, key, how, like=hot_keys, nulls_match=True)
    return df
