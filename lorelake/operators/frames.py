"""DataFrame helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    grouping_id,
    inline,
    lit,
    row_number,
    struct,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    The optimizer would inline an ordinary projection into downstream filters and into lambdas, where
    it is re-evaluated for every array element. Generator output is never inlined.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def rollup(
    df: DataFrame, levels: Sequence[str], count_col: str, **aggregates: Column
) -> DataFrame:
    """Count and aggregate at every ``depth`` of a hierarchy, where depth 0 is the grand total.

    Spark's built-in rollup returns no grand total for empty input. An all-null row is added to force one,
    so the aggregates must ignore nulls.
    """
    padded = union_all(
        [
            df.withColumn("_real", lit(True)),
            df.sparkSession.range(1, numPartitions=1).select(),
        ]
    )
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    agg_exprs = (
        value.alias(name)
        for name, value in {count_col: count("_real"), **aggregates}.items()
    )
    return (
        padded.rollup(*levels)
        .agg(depth, *agg_exprs)
        .filter((col("depth") == 0) | (col(count_col) > 0))
    )


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)
