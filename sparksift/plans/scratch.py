"""Intermediate tables stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from sparksift.plans.partitions import is_local_mode
from sparksift.sources.files import Location

_run_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted when the application exits."""
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _run_folders:
        folder = Location(spark, shared_folder) / f"sparksift-{uuid.uuid4().hex}"
        folder.create_temporary_folder()
        _run_folders[shared_folder] = folder.uri
    return f"{_scoped_folder.get() or _run_folders[shared_folder]}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope the scratch tables that this thread creates to the block, deleting them on exit."""
    with Location(spark, scratch_path(spark, "block")).as_temporary_folder() as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, to truncate lineage and avoid recomputing it for each consumer."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Like `materialize`, but with lower startup cost and no column pruning. Use for narrow aggregates and lookups."""
    if _scoped_folder.get():
        return materialize(df)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_folder(df.sparkSession))
    return df.checkpoint()


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="sparksift-")
