"""DataFrame size and cost estimates for join strategy, compaction and parallelism decisions.

Spark's own estimate is the compressed size of a stored table, and is far too high for a join.
Materialize a derived DataFrame first if it is likely to be small.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

MAX_BROADCAST_BYTES = 64 << 20

_TINY_BYTES = 1 << 20
_SMALL_FILE_BYTES = 128 << 10
_HASHED_BYTES_PER_TASK = 32 << 20
_BYTES_PER_BUSY_TASK = 4 << 20
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)
_READING_STEPS = {
    "Project",
    "Filter",
    "Union",
    "Relation",
    "LocalRelation",
    "LogicalRDD",
    "Range",
}

# Cache decoded sizes by plan hash and estimate, since a job often joins one dimension under several aliases.
_size_cache: dict[tuple[int, int], int] = {}
_MAX_MEASURED = 10_000


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_simple_scan(df: DataFrame) -> bool:
    """Return whether the plan only scans, projects, filters and unions, so that rescanning a column is cheap."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return (
        set(re.findall(r"^(?:[ :]*[+:]- )?(\w+)", plan, re.MULTILINE)) <= _READING_STEPS
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def decoded_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the approximate in-memory size of the rows, regardless of file compression."""
    size_exprs = [str(8 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0L)")
        elif not isinstance(field.dataType, _FIXED_WIDTH):
            size_exprs.append(f"bigint(octet_length(to_json(array(`{field.name}`))))")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0L)")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    Its size estimate must be within the session's threshold. The estimate uses compressed file sizes
    and assumes short strings, so the decoded size is measured as well. Measuring is skipped only for
    tiny tables with fixed-width columns, where the estimate can't be far off.
    """
    estimate = estimate_bytes(df)
    if estimate > get_broadcast_threshold(df.sparkSession):
        return False
    if estimate <= _TINY_BYTES and all(
        isinstance(field.dataType, _FIXED_WIDTH) for field in df.schema
    ):
        return True
    return _measure_bytes(df, estimate) <= MAX_BROADCAST_BYTES


def should_hash_join(df: DataFrame) -> bool:
    """Return whether a stored DataFrame is costly to sort, yet small enough for each partition to fit in memory."""
    spark = df.sparkSession
    estimate = estimate_bytes(df)
    max_bytes = _HASHED_BYTES_PER_TASK * min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return (
        _TINY_BYTES < estimate <= max_bytes
        and is_simple_scan(df)
        and _measure_bytes(df, estimate) <= max_bytes
    )


def has_small_files(scan: DataFrame) -> bool:
    """Return whether a scan's average file size is small enough that a rewrite should compact the files."""
    return estimate_bytes(scan) < _SMALL_FILE_BYTES * len(scan.inputFiles())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution only considers bytes, and would coalesce such a stage into a single task.
    """
    spark = df.sparkSession
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimate_bytes(df) // _BYTES_PER_BUSY_TASK,
    )
    return min(target_tasks, get_shuffle_partitions(spark))


def _measure_bytes(df: DataFrame, estimate: int) -> int:
    cache_key = df.semanticHash(), estimate
    if (size := _size_cache.get(cache_key)) is None:
        if len(_size_cache) >= _MAX_MEASURED:
            _size_cache.clear()
        size = _size_cache[cache_key] = df.agg(decoded_bytes(df)).collect()[0][0]
    return size
