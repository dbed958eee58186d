"""Conversions between all-string DataFrames and typed schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallylake.functions.text import concat_matching_names
from tallylake.functions.values import (
    parse_strict,
    quoted,
    cast_from_text,
    cast_to_text,
)


def to_string_schema(schema: StructType) -> StructType:
    """Return a new schema with the same columns, all typed as strings."""
    return StructType([StructField(field.name, StringType()) for field in schema])


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to a string that round-trips through ``conform``."""
    return df.select(
        [
            cast_to_text(F.col(quoted(f.name)), f.dataType).alias(f.name)
            for f in df.schema
        ]
    )


def conform(
    df: DataFrame, schema: StructType, failed_column: str | None = None
) -> DataFrame:
    """Cast the columns of ``df`` to their types in ``schema``.

    Values that fail to cast become null. Columns present on only one side are neither added nor changed.
    If set, ``failed_column`` is added and lists each row's columns that failed to cast. A field's metadata
    may specify a ``form``, a pattern that its strings must match instead of the type's default pattern.
    """
    target_types = {field.name: field.dataType for field in schema}
    casts = {}
    for field in df.schema:
        data_type = target_types.get(field.name, field.dataType)
        if data_type != field.dataType:
            value = F.col(quoted(field.name))
            if not isinstance(field.dataType, StringType):
                casts[field.name] = value.try_cast(data_type)
            elif pattern := schema[field.name].metadata.get("form"):
                casts[field.name] = parse_strict(value, data_type, pattern)
            else:
                casts[field.name] = cast_from_text(value, data_type)
    if failed_column:
        cast_failures = {
            name: F.isnotnull(quoted(name)) & F.isnull(value)
            for name, value in casts.items()
        }
        casts[failed_column] = concat_matching_names(cast_failures)
    return df.withColumns(casts)
