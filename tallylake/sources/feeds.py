"""Feed definitions for exported files, and validation that splits their lines into parsed rows and rejects."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    StringType,
    StructType,
)

from tallylake.functions.csv_text import (
    CORRUPT_RECORD_COLUMN,
    parse_csv_line,
    get_csv_field_text,
)
from tallylake.functions.json_text import parse_json_object
from tallylake.functions.text import file_name
from tallylake.functions.values import DECIMAL_PATTERN, LONG_TYPE, parse_strict, quoted
from tallylake.sources.files import split_lines
from tallylake.storage.folders import Folder

LINE_FORMATS = ("csv", "json")
BAD_FOLDER = "bad_folder"
IN_REJECTED_FILE = "in_refused_file"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_URL_HOST = "^[^/]*(?://[^/]*)?+"


@dataclass(frozen=True)
class Feed:
    """A feed of files ingested into the table ``bronze.<project>_<table>``.

    ``schema`` is a DDL string. If ``header`` is set, a CSV file's first line must match the schema's column names.
    """

    project: str
    table: str
    schema: str
    format: str = "csv"
    header: bool = True
    partition_by: str | None = None

    @property
    def name(self) -> str:
        """The feed name, formatted as ``<project>_<table>``."""
        return f"{self.project}_{self.table}"

    def table_in(self, layer: str) -> str:
        """Return the feed's qualified table name in the given lake layer."""
        return f"{layer}.{self.name}"

    @property
    def landed_schema(self) -> str:
        """The feed schema plus the account ID, source file and arrival timestamp columns."""
        return f"account_id bigint, {self.schema}, arquivo_origem string, landed_at timestamp_ntz"


STATEMENTS = Feed(
    "banco",
    "extrato",
    "data string, valor double, identificador string, descricao string",
)
INVOICES = Feed("banco", "fatura", "date date, title string, amount double")


def get_export_lines(exports_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the numbered lines of a feed's files from the export archive."""
    return split_lines(exports_df.filter(F.col("feed") == feed.table).drop("feed"))


def with_account_id(files_df: DataFrame, folder: str) -> DataFrame:
    """Add ``account_id``, parsed from the first subfolder under ``folder`` in each file's path.

    Files directly in ``folder`` belong to account 0. An unparseable subfolder name yields null, so that
    files from different owners are never attributed to the same account.
    """
    root_depth = re.sub(
        _URL_HOST, "", Folder(files_df.sparkSession, folder).url()
    ).count("/")
    path_segments = F.split(
        F.regexp_replace("file_path", _URL_HOST + "(?:/[^/]*)" * root_depth + "/", ""),
        "/",
    )
    return files_df.withColumn(
        "account_id",
        F.when(F.size(path_segments) == 1, 0).otherwise(
            parse_strict(path_segments[0], LONG_TYPE)
        ),
    )


def with_lineage(df: DataFrame, data_columns: list) -> DataFrame:
    """Select ``data_columns`` and the lineage columns in ``Feed.landed_schema`` order."""
    return df.select(
        "account_id",
        *data_columns,
        file_name("file_path").alias("arquivo_origem"),
        "landed_at",
    )


def parse_and_validate_lines(
    lines_df: DataFrame, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Parse numbered lines with the feed schema, returning rows and rejects (file_path, line_no, reason, raw_line).

    A file with no account ID or an invalid header is rejected entirely, since its values would be loaded
    into the wrong account or columns; all its lines are copied to the rejects. A malformed line in any
    other file is also rejected, but still produces a row with the fields that could be parsed.
    """
    schema = StructType.fromDDL(feed.schema)
    has_header = feed.header and feed.format == "csv"
    is_valid_file = (
        _header_matches_schema(F.col("first_line"), schema)
        if has_header
        else F.isnotnull("first_line")
    )
    is_valid_file &= F.isnotnull("account_id")
    file_error = F.when(F.isnull("account_id"), BAD_FOLDER).otherwise("bad_header")
    line_no = F.col("line_no")
    is_record = is_valid_file & (line_no > int(has_header)) & (F.trim("line") != "")

    line = F.col("line")
    if not has_header:
        line = F.when(line_no == 1, _strip_bom(line)).otherwise(line)
    fields, raw_values, line_error = _parse_line(line, feed.format, schema.names)
    typed_values = [
        _cast_field(raw_value, field.dataType).alias(field.name)
        for raw_value, field in zip(raw_values, schema)
    ]
    for raw_value, typed_value, field in zip(raw_values, typed_values, schema):
        if not isinstance(field.dataType, StringType):
            line_error = line_error.when(
                F.isnotnull(raw_value) & F.isnull(typed_value),
                _cast_error_reason(field.dataType),
            )

    reject_reason = (
        F.when(line_no == 0, "empty_file")
        .when(
            ~is_valid_file, F.when(line_no == 1, file_error).otherwise(IN_REJECTED_FILE)
        )
        .when(is_record, line_error)
    )
    parsed_df = with_lineage(
        lines_df.filter(is_record).withColumn("fields", fields), typed_values
    )
    # Use explode: a filter on the reason would be pushed down and re-parse the line for every field.
    rejects_df = lines_df.withColumn("fields", fields).select(
        "file_path",
        "line_no",
        F.explode(F.array_compact(F.array(reject_reason))).alias("reason"),
        F.col("line").alias("raw_line"),
    )
    return parsed_df, rejects_df


def _header_matches_schema(line: Column, schema: StructType) -> Column:
    return F.rlike(_strip_bom(line), F.lit(rf"(?iu)\A\Q{','.join(schema.names)}\E\z"))


def _strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", "")


def _parse_line(
    line: Column, line_format: str, field_names: list[str]
) -> tuple[Column, list[Column], Column]:
    """Return the parsed struct, raw field values and parse error. The last two need the struct in column ``fields``."""
    field_columns = [F.col(f"fields.{quoted(name)}") for name in field_names]
    if line_format == "csv":
        parse_error = F.when(
            F.isnotnull(f"fields.{CORRUPT_RECORD_COLUMN}"), "field_count"
        )
        return (
            parse_csv_line(line, field_names),
            [get_csv_field_text(column) for column in field_columns],
            parse_error,
        )
    if line_format == "json":
        parse_error = F.when(F.isnull("fields"), "bad_json")
        return (
            parse_json_object(
                line, *[f"{quoted(name)}: string" for name in field_names]
            ),
            field_columns,
            parse_error,
        )
    raise ValueError(f"{line_format} is not one of the line formats {LINE_FORMATS}")


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return raw_value
    is_float = isinstance(data_type, (DoubleType, FloatType))
    return parse_strict(
        raw_value, data_type, f"{DECIMAL_PATTERN}|NaN" if is_float else None
    )


def _cast_error_reason(data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return "bad_date"
    return "bad_amount" if isinstance(data_type, FractionalType) else "bad_value"
