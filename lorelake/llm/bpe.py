"""Byte-level BPE encoding and decoding for DataFrames.

No shuffle is required. The vocabulary is broadcast once, and each Python worker incrementally builds
its own :class:`~lorelake.llm.transducer.Transducer` from it and reuses it across tasks.
"""

import functools
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from lorelake.errors import require
from lorelake.functions.arrays import null_to_empty_array
from lorelake.functions.text import null_to_empty
from lorelake.llm.batches import make_sliced_udf, to_list_array, to_struct_array
from lorelake.llm.columns import with_struct_fields
from lorelake.llm.pieces import split_texts
from lorelake.llm.transducer import StreamDecoder, Transducer, Vocabulary
from lorelake.storage.files import FileSystem

# GPT-2 style pre-tokenization pattern: splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 32 << 20

# Equal-length pieces are encoded as a vectorized batch when there are at least this many.
_MIN_VECTORIZED_BATCH_SIZE = 8
_VECTORIZED_BATCH_BYTES = 1 << 17
_DECODE_CHUNK_TOKENS = 4096
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def resolve_tokenizer_uri(name: str, directory: str | None = None) -> str:
    """Return the URI of a file in a local tokenizer directory, which defaults to ``TOKENIZER_DIR``."""
    return "file://" + os.path.abspath(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )


def encode_texts(
    df: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Add ``token_ids`` using the merge ranks in a ``.tiktoken`` file, without special tokens.

    If ``decode_again`` is set, the ids are also decoded into ``decoded`` in the same pass as a round-trip check.

    Null and empty texts produce no tokens. Texts and individual pieces are encoded in linear time and never
    truncated. Ties between merges resolve to the leftmost. Duplicate rows get the same ids. Existing columns
    with the output names are overwritten. Empty input produces empty output.
    """
    codec = _load_broadcast_codec(df.sparkSession, ranks_path, pattern)

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return to_struct_array(
            token_ids=ids,
            **({"decoded": codec.value.decode(ids)} if decode_again else {}),
        )

    return_type = "token_ids array<int>" + (", decoded string" if decode_again else "")
    return with_struct_fields(
        df,
        make_sliced_udf(df.sparkSession, encode, return_type)(null_to_empty(text_col)),
    )


def decode_tokens(
    df: DataFrame, ranks_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, overwriting it if it exists.

    Null and empty arrays decode to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    Each array is decoded independently and in full, so duplicate rows get the same text. Empty input
    produces empty output.
    """
    codec = _load_broadcast_codec(df.sparkSession, ranks_path, SPLIT_PATTERN)
    decode_udf = make_sliced_udf(
        df.sparkSession, lambda id_lists: codec.value.decode(id_lists), "string"
    )
    return with_struct_fields(
        df, struct(decode_udf(null_to_empty_array(ids_col)).alias("decoded"))
    )


class _Codec:
    """BPE codec that is broadcast to workers, which build its derived lookup tables lazily."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self._vocabulary = vocabulary
        self._whole = vocabulary.unmergeable()
        self._pattern = regex.compile(pattern)
        require(
            not self._pattern.groups, "the split pattern must not have capturing groups"
        )

    @functools.cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._vocabulary)

    @functools.cached_property
    def _spellings(self) -> np.ndarray:
        return self._vocabulary.spellings()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct piece only once."""
        pieces_per_text = [
            pa.array(pieces, pa.binary())
            for pieces in split_texts(texts, self._pattern)
        ]
        pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
        order = pc.binary_length(pieces.dictionary).to_numpy().argsort()
        encoded = pa.chunked_array(
            self._encode_pieces(pieces.dictionary.take(order)), _TOKEN_IDS_TYPE
        ).combine_chunks()
        ids = encoded.take(order.argsort()[pieces.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *map(len, pieces_per_text)])), ids.values
        )

    def _encode_pieces(self, pieces: pa.Array) -> Iterator[pa.ListArray]:
        """Yield batches of token ids for ``pieces``, which must be sorted by length."""
        lengths = pc.binary_length(pieces).to_numpy()
        is_unmergeable = pc.is_in(
            pieces, pa.array(list(self._whole), pa.binary())
        ).to_numpy(zero_copy_only=False)
        batch_keys = np.stack(
            [lengths, lengths.cumsum() // _VECTORIZED_BATCH_BYTES, is_unmergeable]
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(batch_keys, prepend=-1).any(axis=0)), len(pieces)]
        ):
            batch = pieces[start:end].to_numpy(zero_copy_only=False)
            if is_unmergeable[start]:
                yield pa.array(
                    [[self._whole[piece]] for piece in batch], _TOKEN_IDS_TYPE
                )
            elif len(batch) < _MIN_VECTORIZED_BATCH_SIZE:
                yield pa.array(map(self._transducer.encode, batch), _TOKEN_IDS_TYPE)
            else:
                byte_matrix = np.frombuffer(b"".join(batch), np.uint8).reshape(
                    len(batch), -1
                )
                yield to_list_array(*self._transducer.encode_rows(byte_matrix))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = id_lists.offsets.to_numpy()
        decoder = StreamDecoder(self._spellings)
        texts = []
        for ids in np.split(
            id_lists.flatten().fill_null(-1).to_numpy(), offsets[1:-1] - offsets[0]
        ):
            chunks = [
                decoder.feed(ids[i : i + _DECODE_CHUNK_TOKENS])
                for i in range(0, len(ids), _DECODE_CHUNK_TOKENS)
            ]
            texts.append("".join(chunks) + decoder.finish())
        return pa.array(texts, pa.string())


def _load_broadcast_codec(
    spark: SparkSession, ranks_path: str, pattern: str
) -> Broadcast:
    fs = FileSystem(spark, ranks_path)
    file_infos = fs.describe(ranks_path)
    require(len(file_infos) == 1, f"{ranks_path} must be one file")
    require(
        file_infos[0].size_bytes <= MAX_VOCABULARY_BYTES,
        f"{ranks_path} is too large for a vocabulary",
    )
    return _broadcast_codec(spark, fs.read_text(ranks_path), pattern)


@functools.lru_cache(maxsize=4)
def _broadcast_codec(spark: SparkSession, ranks: str, pattern: str) -> Broadcast:
    return spark.sparkContext.broadcast(
        _Codec(Vocabulary.parse(ranks.splitlines()), pattern)
    )
