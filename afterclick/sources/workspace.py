"""Working folders under ``spark.checkpoint.dir``, the storage that the whole cluster shares.

What is written there outlives any executor, so a job that loses one re-reads its intermediate tables instead of
recomputing them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from afterclick.sources.files import ManagedFolder
from afterclick.sources.shards import partition_writer

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("release", default=None)


@cache
def _local_temp_dir() -> TemporaryDirectory:
    """Return a temporary directory that is deleted when Python exits."""
    return TemporaryDirectory(prefix="afterclick-")


def shared_folder(spark: SparkSession) -> str:
    """Return this library's path under the checkpoint directory, which must be configured except in local mode."""
    folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"{(folder or _local_temp_dir().name).rstrip('/')}/afterclick"


def resolve_output_folder(spark: SparkSession, root: str | None, job_name: str) -> str:
    """Return a job's output directory: ``root`` if given, otherwise a unique path under the shared directory."""
    return root or f"{shared_folder(spark)}/{job_name}-{uuid4().hex}"


@contextmanager
def releasing_workspaces() -> Iterator[None]:
    """Clean up all workspaces created in the block on exit. Save any results that depend on their tables first."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


class Workspace:
    """Manages a job's intermediate tables. When used as a context manager, it deletes them on exit.

    Otherwise the tables are retained, which is required when a job returns a DataFrame that reads from them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._parent = shared_folder(spark)
        self._folders: list[ManagedFolder] = []
        if stack := _cleanup_stack.get():
            stack.push(self)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._keep_newest(0)

    def new_folder(self) -> str:
        """Return a directory path that does not exist yet and is cleaned up with the workspace."""
        self._folders.append(ManagedFolder(self._spark, self._parent, "work"))
        return self._folders[-1].path

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as Parquet, truncating its lineage and giving Spark size statistics for join planning."""
        path = self.new_folder()
        partition_writer(df, *partition_by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def store_instead(self, df: DataFrame) -> DataFrame:
        """Materialize the next iteration's result and delete all previously stored tables."""
        materialized = self.store(df)
        self._keep_newest(1)
        return materialized

    def _keep_newest(self, count: int) -> None:
        while len(self._folders) > count:
            self._folders.pop(0).remove()
