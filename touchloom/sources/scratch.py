"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from touchloom.sources.file_system import get_fs_and_path

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_WRITE_SETTINGS = {
    # Shuffle files are never reread once the table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several off-heap copies, which adds up when rows contain long text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_scope", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_scratch_dir(spark).rstrip('/')}/touchloom-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to the scratch directory and reading it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the actual size of
    the result, so that Spark broadcasts it only if it is small, and shuffles it otherwise.
    """
    return _write_scratch_table(df, _scoped_scratch_paths.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that ``materialize`` wrote inside the block.

    DataFrames built inside the block are unusable afterwards. Yields a function that materializes a result
    in the parent scope, so that it outlives the block.
    """
    parent_paths = _scoped_scratch_paths.get()
    scope_paths = []
    token = _scoped_scratch_paths.set(scope_paths)
    try:
        yield lambda df: _write_scratch_table(df, parent_paths)
    finally:
        _scoped_scratch_paths.reset(token)
        for scratch_path in scope_paths:
            file_system, path = get_fs_and_path(spark, scratch_path)
            file_system.delete(path, True)


def _write_scratch_table(df: DataFrame, scope_paths: list[str] | None) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark)
    if scope_paths is not None:
        scope_paths.append(path)
    with temporary_settings(spark, _WRITE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override the session config with ``settings`` inside the block, and restore the original values on exit."""
    original_settings = {
        key: current
        for key, override in settings.items()
        if (current := spark.conf.get(key)) != override
    }
    try:
        for key in original_settings:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _get_scratch_dir(spark: SparkSession) -> str:
    if (
        scratch_dir := spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return scratch_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _get_local_scratch_dir()
    raise RuntimeError(
        f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors can read and write"
    )


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="touchloom-")
