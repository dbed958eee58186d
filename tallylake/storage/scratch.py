"""Intermediate tables stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.sizes import is_small
from tallylake.storage.folders import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_exit_stack: ContextVar[ExitStack | None] = ContextVar("run", default=None)
# Local-mode fallback for the shared checkpoint directory, removed when Python exits.
_local_temp_dirs: list[tempfile.TemporaryDirectory] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's configured checkpoint directory.

    If none is set, fall back to a temporary directory in local mode only, since cluster executors
    could not access it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if not _local_temp_dirs:
        _local_temp_dirs.append(
            tempfile.TemporaryDirectory(prefix="tallylake-", ignore_cleanup_errors=True)
        )
    return f"file:{_local_temp_dirs[0].name}"


@contextmanager
def run_scope() -> Iterator[None]:
    """Remove all scratch folders and temporary lakes created in the block when it exits.

    DataFrames read from them lazily, so write or collect results inside the block.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_run_exit_stack.reset, _run_exit_stack.set(exit_stack))
        yield


def register_cleanup(cleanup: Callable[[], None]) -> None:
    """Register ``cleanup`` to run when the enclosing ``run_scope``, if any, exits."""
    if exit_stack := _run_exit_stack.get():
        exit_stack.callback(cleanup)


class Scratch:
    """A temporary folder for one job's intermediate tables.

    Materializing a table truncates its lineage and gives the planner its actual size. When used as a
    context manager, the folder is removed on exit. Otherwise it is retained until the ``run_scope``
    ends, since lazy results may still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(
            spark, f"{get_checkpoint_dir(spark)}/scratch-{uuid4().hex}"
        )
        self._tables: dict[DataFrame, ManagedFolder] = {}
        register_cleanup(self._folder.remove)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def url(self) -> str:
        """Return the folder's URL, for tasks that write their own temporary files under it."""
        return self._folder.url()

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame backed by those files."""
        folder = ManagedFolder(self._spark, f"{self._folder.path}/{uuid4().hex}")
        df.write.parquet(folder.path, partitionBy=partition_by, compression="zstd")
        materialized_df = self._spark.read.schema(df.schema).parquet(folder.path)
        self._tables[materialized_df] = folder
        return materialized_df

    def discard(self, materialized_df: DataFrame) -> None:
        """Delete a table returned by ``keep``. Call this only when nothing still needs to read it."""
        self._tables.pop(materialized_df).remove()

    def keep_if_large(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse if it is large. Small DataFrames are cheaper to recompute."""
        return df if is_small(df) else self.keep(df)

    def keep_and_count(
        self, df: DataFrame, *conditions: Column
    ) -> tuple[DataFrame, *tuple[int, ...]]:
        """Materialize ``df`` and return it with a row count per condition, or the total count if none are given."""
        observation = Observation()
        counts = [
            F.count_if(condition).alias(str(i))
            for i, condition in enumerate(conditions or [F.lit(True)])
        ]
        materialized_df = self.keep(df.observe(observation, *counts))
        return materialized_df, *(observation.get[str(i)] for i in range(len(counts)))
