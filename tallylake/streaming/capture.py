"""Streaming jobs that convert change data capture (CDC) output into the change files that replicas read."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.incremental import prune_by_range
from tallylake.plans.routing import merge_documents, route
from tallylake.session import run_concurrently
from tallylake.sources import changelog
from tallylake.sources.files import parent_folder_name
from tallylake.storage.folders import Folder
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.streaming.files import (
    process_available_batches,
    file_stream,
    read_whole_file_stream,
)


def log_folder(lake: Lake, database: str) -> str:
    """Return the landing folder for Parquet files of a database's log lines."""
    return lake.folder("raw", database, "log")


def commit_folder(lake: Lake, database: str) -> str:
    """Return the folder where routing writes each committed ``xid``, alongside the tables' change files."""
    return lake.folder("raw", database, "commits")


def document_folder(lake: Lake, database: str) -> str:
    """Return the landing folder for a database's individual JSON changes, with one subfolder per table."""
    return lake.folder("raw", database, "docs")


def has_routed_log(lake: Lake, database: str) -> bool:
    """Return whether a database's change files are routed from its log."""
    return Folder(lake.spark, commit_folder(lake, database)).exists()


def read_log_stream(
    lake: Lake, database: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a database's log lines as a stream."""
    return file_stream(
        lake.spark,
        log_folder(lake, database),
        changelog.LOG_SCHEMA,
        max_batch_bytes=max_batch_bytes,
    )


def route_new_log_lines(
    lake: Lake, database: str, max_batch_bytes: int | None = None
) -> None:
    """Route the log lines that have arrived since the last run to their tables' change folders.

    Lines are deduplicated against stored digests, so a redelivered line is never routed twice,
    regardless of its delay or the batch size.
    """
    routed_digests = lake.keyed(
        f"state.{database}_routed_lines", changelog.DIGEST_SCHEMA
    )
    commits_dir = Folder(lake.spark, commit_folder(lake, database))

    def write_commits(log_df: DataFrame, label: str) -> None:
        if not commits_dir.has(label):
            staging_dir = commits_dir / f"_{uuid4().hex}"
            changelog.get_committed_transactions(log_df).write.parquet(staging_dir.path)
            staging_dir.move_to(commits_dir / label)

    def process_batch(log_df: DataFrame, label: str) -> None:
        commits_dir.create()
        change_lines = log_df.filter(changelog.is_change_line())
        known_digests = prune_by_range(
            routed_digests.read(without=label), change_lines, "xid"
        )
        with Scratch(lake.spark) as scratch:
            new_lines = scratch.keep_if_large(
                changelog.filter_new_lines(change_lines, known_digests)
            )
            run_concurrently(
                lake.spark,
                lambda: route(lake, database, new_lines, label),
                lambda: write_commits(log_df, label),
                lambda: routed_digests.append(new_lines, label),
            )

    process_available_batches(
        lake.folder("checkpoints", f"{database}_log"),
        process_batch,
        read_log_stream(lake, database, max_batch_bytes),
    )


def merge_new_documents(
    lake: Lake,
    database: str,
    max_batch_bytes: int | None = None,
    documents: DataFrame | None = None,
) -> None:
    """Merge the JSON changes that have arrived since the last run into their tables' change folders.

    Files are read from ``documents``, a stream of archive rows, or by default from the database's document folder.
    """
    if documents is None:
        documents = read_whole_file_stream(
            lake.spark, document_folder(lake, database), max_batch_bytes
        ).select(
            F.col("file_path").alias("doc_path"),
            parent_folder_name("file_path").alias("source_table"),
            F.col("content").alias("body"),
        )
    process_available_batches(
        lake.folder("checkpoints", f"{database}_docs"),
        partial(merge_documents, lake, database),
        documents,
    )
