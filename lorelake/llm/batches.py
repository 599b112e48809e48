"""Helpers for vectorized text processing in size-bounded batches within Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lorelake.storage.scratch import ship_library

SLICE_SIZE = 2 << 20
SLICE_ROWS = 2_000

_ROW_OVERHEAD = 64


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_size`` text bytes or list elements, without splitting any value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = np.maximum(lengths, slice_size // SLICE_ROWS).cumsum() // slice_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def rebatch_rows(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[list[tuple]]:
    """Yield rows in lists of about ``target_size`` bytes, regardless of Spark's batch size.

    The last column must contain the text, which is used to estimate each row's size.
    """
    buffer, buffered_size = [], 0
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            for row in zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, SLICE_ROWS).columns
                )
            ):
                buffer.append(row)
                buffered_size += len(row[-1]) + _ROW_OVERHEAD
                if buffered_size >= target_size:
                    yield buffer
                    buffer, buffered_size = [], 0
    if buffer:
        yield buffer


def make_sliced_udf(
    spark: SparkSession,
    transform_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Wrap ``transform_fn`` in an Arrow UDF that slices its input so memory use is independent of batch size."""
    ship_library(spark)

    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(transform_fn, iter_slices(batch, slice_size))

    return arrow_udf(transform_slices, return_type)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch: text ``i`` contains ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets = tokens.offsets.to_numpy()
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
        )
