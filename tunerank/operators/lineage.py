"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tunerank.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folders: dict[str, str] = {}
_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{urlsplit(configured_dir).path.rstrip('/')}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunerank-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, valid until the current ``scratch_scope`` (if any) or the application ends."""
    scratch_dir = get_scratch_dir(spark)
    if scratch_dir not in _scratch_folders:
        _scratch_folders[scratch_dir] = files.make_temporary_folder(spark, scratch_dir)
    path = f"{_scratch_folders[scratch_dir]}/{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the intermediate tables that this thread creates within the block, and delete them on exit.

    Any DataFrame needed after the block must be saved, or passed to the yielded function, which materializes
    it in the enclosing scope.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    tracked_paths = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(
    rows: DataFrame,
    session: SparkSession | None = None,
    compression: str | None = "zstd",
) -> DataFrame:
    """Write the rows to the scratch directory as Parquet and read them back, using ``session`` if given.

    Besides truncating lineage, this gives the optimizer accurate size statistics. It also lets adaptive query
    execution (AQE) split a skewed key in a join against the rows, which it cannot do for an unmaterialized aggregate.
    """
    path = scratch_path(rows.sparkSession)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path, compression=compression)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and return them with the given SQL aggregates, observed during the write."""
    observation = Observation()
    result = materialize(
        rows.observe(
            observation,
            *(F.expr(expr).alias(name) for name, expr in aggregates.items()),
        )
    )
    return result, observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and return them with the row count."""
    result, metrics = materialize_measured(rows, rows_written="count(*)")
    return result, metrics["rows_written"]
