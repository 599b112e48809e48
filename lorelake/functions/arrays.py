"""Column expressions for arrays."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    from_json,
    lit,
    nullif,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

_PREFIX_SUM_CHUNK_SIZE = 512


def string_array_literal(values: Iterable[str] = ()) -> Column:
    """Build a string array literal."""
    return array(*map(lit, values)).cast("array<string>")


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array literal, serialized as a single JSON string to support large arrays."""
    return from_json(lit(str(list(values))), "array<bigint>")


def null_to_empty_array(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(values, array())


def singleton_array(value: Column | str) -> Column:
    """Wrap a value in a single-element array, or return an empty array for null."""
    return array_compact(array(value))


def sorted_distinct(values: Column | str) -> Column:
    """Return the distinct non-null, non-empty elements in code point order. Never returns null."""
    return sort_array(
        array_except(null_to_empty_array(values), array(lit(""), lit(None)))
    )


def last_index_of(values: Column | str, target: str) -> Column:
    """Return the zero-based index of the last occurrence of ``target``, or null if not found."""
    return (
        size(values) - nullif(array_position(reverse(values), target), lit(0))
    ).cast("int")


def after(values: Column | str, position: Column) -> Column:
    """Return the elements after the one-based ``position``."""
    return F.slice(values, position + 1, size(values))


def collect_ordered(value: Column | str, by: str) -> Column:
    """Aggregate a group's values into an array sorted by the ``by`` column. Intended for small groups."""
    value_col = col(value) if isinstance(value, str) else value
    return sort_array(
        collect_list(struct(col(by).alias("place"), value_col.alias("item")))
    )["item"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if referenced repeatedly or in nested lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending copies the array, so sums are computed within small chunks first and then offset across chunks.
    """

    def prefix_sums(values: Column) -> Column:
        return aggregate(
            values,
            int_array_literal([0]),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def sum_within_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_PREFIX_SUM_CHUNK_SIZE))
        return transform(
            starts,
            lambda start: prefix_sums(F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE)),
        )

    def add_chunk_offsets(chunks: Column) -> Column:
        offsets = F.slice(
            prefix_sums(transform(chunks, lambda chunk: element_at(chunk, -1))),
            1,
            size(chunks),
        )
        return zip_with(
            chunks,
            offsets,
            lambda chunk, base: transform(after(chunk, lit(1)), lambda x: base + x),
        )

    return flatten(let(let(numbers, sum_within_chunks), add_chunk_offsets))
