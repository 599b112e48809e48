"""Skew-aware joins that stay balanced when one key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from lorelake.operators.sizing import (
    get_broadcast_threshold,
    is_simple_scan,
    get_shuffle_partitions,
    is_broadcastable,
    should_hash_join,
)
from lorelake.storage.scratch import materialize

# Upper bound on both the number of salted keys and the number of salt buckets per key.
MAX_SALT_BUCKETS = 1000

_BYTES_PER_KEY_HASH = 32
_MIN_ROWS_PER_SALT_BUCKET = 16
_FILTER_WORD_BITS = 21
_HASHABLE_TYPES = (NumericType, StringType, BinaryType, DateType, TimestampType)


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``dimension`` that has one or a few rows per key.

    ``how`` is inner, left, semi or anti. A dimension within the session's broadcast threshold is
    broadcast, which avoids skew. For a larger one, the join keys of ``df`` are scanned first:

    * hot keys are salted, and only their matching dimension rows are replicated to each salt bucket;
    * if ``df`` is small, its key hashes prefilter the dimension before the shuffle;
    * a shuffle hash join avoids sorting if each task can hash its partition of the dimension.

    ``df`` is computed once: if it involves joins, aggregates or Python, it is materialized for that scan.
    To skip the write, pass the materialized DataFrame that its keys come from as ``keys_from``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(dimension):
        return df.join(broadcast(dimension), join_keys, how)
    if keys_from is None:
        keys_from = df = df if is_simple_scan(df) else materialize(df)

    # Hash the keys as strings so hashes match even when the two sides differ in integer width.
    spark = df.sparkSession
    key_hash = xxhash64(*(col(key).cast("string") for key in join_keys))
    hashes = keys_from.select(key_hash.alias("_key"))
    hot_keys, row_count = _find_hot_keys(
        hashes, min(4 * get_shuffle_partitions(spark), MAX_SALT_BUCKETS)
    )
    strategy = "shuffle_hash" if should_hash_join(dimension) else "merge"
    if row_count * _BYTES_PER_KEY_HASH <= get_broadcast_threshold(spark):
        dimension = dimension.join(broadcast(hashes), key_hash == col("_key"), "semi")
    if not hot_keys:
        return df.join(dimension.hint(strategy), join_keys, how)

    # The partition id also spreads exact duplicates and, unlike a random salt, is stable across retries.
    salt_buckets = coalesce(
        *(when(key_hash.isin(values), count) for count, values in hot_keys.items()),
        lit(1),
    )
    salt = F.hash(
        spark_partition_id(),
        *(f.name for f in df.schema if isinstance(f.dataType, _HASHABLE_TYPES)),
    )
    salted = df.withColumn(
        "_lane", when(salt_buckets > 1, pmod(salt, salt_buckets)).otherwise(0)
    )
    replicated = dimension.withColumn(
        "_lane", explode(sequence(lit(0), salt_buckets - 1))
    )
    return salted.join(replicated.hint(strategy), [*join_keys, "_lane"], how).drop(
        "_lane"
    )


def apply_bloom_filter(
    df: DataFrame, key_columns: Sequence[str], lookup_keys: DataFrame
) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose key may be in ``lookup_keys``. Key types must match.

    Each lookup key sets two bits in one of at most 2 ** 21 words, giving a Bloom filter of at most 32 MiB.
    It is always broadcast; beyond roughly ten million keys, only the false positive rate grows.
    """
    bloom_filter, might_contain = _build_bloom_filter(key_columns, lookup_keys)
    return df.join(broadcast(bloom_filter), might_contain, "semi")


def split_by_bloom_filter(
    df: DataFrame, key_columns: Sequence[str], lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see :func:`apply_bloom_filter`) and definite non-matches."""
    bloom_filter, might_contain = _build_bloom_filter(key_columns, lookup_keys)
    bloom_filter = broadcast(materialize(bloom_filter))
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )


def _build_bloom_filter(
    key_columns: Sequence[str], lookup_keys: DataFrame
) -> tuple[DataFrame, Column]:
    key_hash = xxhash64(*key_columns)
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)

    def build_bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    mask = build_bit_mask(0).bitwiseOR(build_bit_mask(6))
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return bloom_filter, (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )


def _find_hot_keys(hashes: DataFrame, lanes: int) -> tuple[dict[int, list[int]], int]:
    """Return the hot keys, grouped by the number of salt buckets they need, and the total row count.

    A key is hot if it has more rows than one of ``lanes`` even buckets should hold. A frequent-items
    sketch yields at most ``lanes`` candidates, including every hot key, and only those are counted.
    """
    observation = Observation()
    candidates = (
        hashes.observe(observation, F.count("*").alias("rows"))
        .freqItems(["_key"], 1 / lanes)
        .first()[0]
    )
    row_count, hot_keys = observation.get["rows"], {}
    rows_per_bucket = max(row_count // lanes, _MIN_ROWS_PER_SALT_BUCKET)
    if row_count > rows_per_bucket and candidates:
        key_counts = (
            hashes.filter(f"_key IN ({', '.join(map(str, candidates))})")
            .groupBy("_key")
            .count()
        )
        for key, count in (
            key_counts.filter(col("count") > rows_per_bucket).coalesce(1).collect()
        ):
            hot_keys.setdefault(
                min(1 << (count // rows_per_bucket).bit_length(), lanes), []
            ).append(key)
    return hot_keys, row_count
