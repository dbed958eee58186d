"""Test helpers for building input data and simulating mid-job failures."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.operators.sizes import TASK_SIZE_SETTING
from tallylake.storage.folders import Folder

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Disable auto-broadcast joins, treat every input as large, and treat keys with more than four rows as skewed.
LARGE_INPUT_SETTINGS = {TASK_SIZE_SETTING: "2k", BROADCAST_SETTING: "-1"}


def make_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a Parquet-backed DataFrame, which Spark plans like a real input rather than a local collection."""
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/input-{uuid4().hex}"
    write_parquet_file(folder, schema, rows)
    return spark.read.schema(schema).parquet(folder)


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def write_parquet_file(folder: str, schema: str, rows: list[tuple]) -> None:
    """Write ``rows`` to a new Parquet file in ``folder``."""
    local(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), local(folder) / f"{uuid4().hex}.parquet"
    )


def write_text_file(folder: str, name: str, text: str) -> None:
    """Write a text file under ``folder``, creating parent directories as needed."""
    path = local(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@contextmanager
def crash_before_marking(path_part: str) -> Iterator[None]:
    """Simulate and expect a crash after the block writes its files but before it writes the completion marker."""
    original_mark = Folder.mark

    def failing_mark(folder: Folder, name: str, text: str = "") -> None:
        if path_part in f"{folder.path}/{name}":
            raise OSError("simulated crash")
        original_mark(folder, name, text)

    with mock.patch.object(Folder, "mark", failing_mark), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
