"""Building blocks for data quality checks. Checks return all violations as rows instead of failing fast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, when, xxhash64

from lorelake.errors import require
from lorelake.operators.joins import lookup_join


def broken_rules(
    df: DataFrame, columns: Sequence[Column | str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return ``columns`` and ``rule_name`` for each row and each violation condition it meets, in one pass."""
    rule_names = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(*columns, explode(rule_names).alias("rule_name")).dropna(
        subset="rule_name"
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*key).agg(count("*").alias("row_count")).filter(col("row_count") > 1)
    )


def find_orphan_rows(
    df: DataFrame, parents: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``key`` has no match in ``parents``."""
    return lookup_join(df, parents.select(*key).distinct(), key, "anti")


def has_same_rows(expected: DataFrame, actual: DataFrame) -> bool:
    """Return whether both DataFrames contain the same rows, comparing the columns of ``expected``.

    Row hashes are added for one side and subtracted for the other, which avoids shuffling rows.
    """
    row_hash = xxhash64(*expected.columns, *map(isnull, expected.columns)).cast(
        "decimal(20,0)"
    )
    signed_hashes = expected.select(row_hash.alias("hash")).union(
        actual.select(-row_hash)
    )
    return not signed_hashes.agg(F.sum("hash")).first()[0]


def require_same_rows(expected: DataFrame, actual: DataFrame, message: str) -> None:
    """Raise a :class:`GateError` unless the DataFrames match according to :func:`has_same_rows`."""
    require(has_same_rows(expected, actual), message)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise a :class:`GateError` with an example row if there are any violations."""
    example = violations.first()
    require(example is None, f"{message}, for example {example}")


def require_columns(df: DataFrame, table: str, *columns: str) -> None:
    """Raise a :class:`GateError` if the table is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    require(not missing, f"{table} lacks the columns {missing}")


def require_unique_key(df: DataFrame, table: str, key: str) -> None:
    """Raise a :class:`GateError` unless the ``key`` column exists and is non-null and unique."""
    require_columns(df, table, key)
    invalid_keys = (
        df.groupBy(key).count().filter(col(key).isNull() | (col("count") > 1))
    )
    require_no_violations(invalid_keys, f"{key} is no key of {table}")
