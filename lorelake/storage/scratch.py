"""Store intermediate results on the shared file system so that they survive executor loss."""

import functools
import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lorelake.storage.files import FileSystem, TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def shared_scratch_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lorelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@functools.lru_cache(maxsize=8)
def _application_temp_dir(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the current scope exits or, if unscoped, at application exit."""
    temp_dir = _scope.get() or _application_temp_dir(spark, shared_scratch_dir(spark))
    return f"{temp_dir.path}/{prefix}-{uuid.uuid4().hex[:12]}"


@functools.lru_cache(maxsize=8)
def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if (
        not package_dir.is_dir()
    ):  # Already running from an archive distributed by spark-submit.
        return
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{_application_temp_dir(spark, shared_scratch_dir(spark)).path}/lorelake-{uuid.uuid4().hex[:12]}.zip"
    fs = FileSystem(spark, zip_path)
    fs.create(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(zip_path))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Long-running jobs need this to avoid leaking storage."""
    with TemporaryFolder(spark, shared_scratch_dir(spark)) as temp_dir:
        token = _scope.set(temp_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to scratch storage as Parquet and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss. Unlike checkpointing, it gives downstream
    steps column pruning and accurate size statistics for join planning.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized_df, observation.get


def materialize_counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and also return the row count."""
    materialized_df, metrics = materialize_with_metrics(frame, rows=count("*"))
    return materialized_df, metrics["rows"]
