"""Parallel JDBC reads of source database tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in parallel, split into ``connections`` ranges of the integer ``partition_column``.

    ``properties``, including the user and password, are passed through to JDBC.
    """
    properties = {"fetchsize": "10000", **(properties or {})}
    bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {table}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=properties
    ).first()
    if lower_bound is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        partition_column,
        lower_bound,
        upper_bound + 1,
        connections,
        properties=properties,
    )
