"""Gapless row numbering in sort order, without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from lorelake.functions.arrays import int_array_literal
from lorelake.functions.numbers import format_padded_id
from lorelake.operators.joins import lookup_join
from lorelake.storage.scratch import materialize_with_metrics


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Prepend a global row number column, ordered by ``order_by`` and beginning at ``start``.

    After a distributed sort, each range partition numbers its own rows. The result is materialized so
    that task retries can't change the numbering, and each partition is then offset by the row count
    of the preceding ones. ``order_by`` should be unique, or ties are numbered arbitrarily.
    """
    numbered_df = df.orderBy(*order_by).withColumns(
        {"_run": spark_partition_id(), "_slot": monotonically_increasing_id()}
    )
    staged_df, metrics = materialize_with_metrics(numbered_df, last_run=F.max("_run"))

    offsets = [start] * ((metrics["last_run"] or 0) + 1)
    if len(offsets) > 1:
        for partition_id, min_id, row_count in sorted(
            staged_df.groupBy("_run").agg(F.min("_slot"), count("*")).collect()
        ):
            offsets[partition_id] = start - min_id
            start += row_count
    return staged_df.select(
        (col("_slot") + int_array_literal(offsets)[col("_run")]).alias(name),
        *df.columns
    )


def with_stable_id(
    df: DataFrame, order_by: Sequence[str], name: str, prefix: str
) -> DataFrame:
    """Assign sequential ids ``<prefix>0001``, ``<prefix>0002`` ... ordered by ``order_by``."""
    return with_position(df, order_by, name).withColumn(
        name, format_padded_id(prefix, col(name))
    )


def with_position_in_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number rows within each group like ``row_number``, but let a group span multiple partitions."""
    numbered_df = with_position(df, [*keys, *order_by], name)
    group_starts = numbered_df.groupBy(*keys).agg(F.min(name).alias("_start"))
    return (
        lookup_join(numbered_df, group_starts, keys, "inner")
        .withColumn(name, col(name) - col("_start") + 1)
        .drop("_start")
    )
