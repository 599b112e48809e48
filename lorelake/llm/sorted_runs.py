"""Sorted runs of word windows: the per-task data in an external sort of a corpus's phrases.

A window is a language followed by the words starting at one position, padded at the end of its text segment.
Sorting makes windows with a common prefix adjacent, so phrases can be counted by summing consecutive rows.
"""

import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from lorelake.llm.batches import to_list_array

# Phrases never cross these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} {'\n' * len(PHRASE_DELIMITERS)}".encode(),
)
_PADDING = pa.array([b""])


class Block(NamedTuple):
    """A slice of a run with its own word dictionary, compressed for a shuffle."""

    letters: bytes
    lengths: bytes
    codes: bytes
    counts: bytes


class Run(NamedTuple):
    """Dictionary-encoded windows and their ``counts``.

    Window ``i`` is ``words[codes[:, i]]``, padded with empty strings.
    """

    words: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(
        cls, langs: Sequence[bytes], texts: Sequence[bytes], width: int
    ) -> "Run":
        """Build an unsorted run with a window of ``width`` words at each word position, in input order."""
        data = np.frombuffer(
            b"\n".join([*texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = (data != ord(" ")) & (data != ord("\n"))
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        segment_ids = np.flatnonzero(data == ord("\n")).searchsorted(starts)
        text_ids = np.cumsum([len(text) + 1 for text in texts]).searchsorted(
            starts, "right"
        )

        arrays = [
            _PADDING,
            pa.array(langs, pa.binary()),
            _to_binary_array(data[in_word], ends - starts),
        ]
        encoded = pa.concat_arrays(arrays).dictionary_encode()
        lang_codes, word_codes = np.split(encoded.indices.to_numpy()[1:], [len(langs)])
        codes = np.zeros((1 + width, len(starts)), np.int32)
        codes[0] = lang_codes[text_ids]
        for offset in range(min(width, len(starts))):
            n_windows = len(starts) - offset
            codes[1 + offset, :n_windows] = word_codes[offset:] * (
                segment_ids[offset:] == segment_ids[:n_windows]
            )
        return cls(encoded.dictionary, codes, np.ones(len(starts), np.int64))

    @classmethod
    def of_block(cls, block: Block) -> "Run":
        words = _to_binary_array(
            zstandard.decompress(block.letters), _unpack(block.lengths)
        )
        counts = _unpack(block.counts)
        return cls(words, _unpack(block.codes).reshape(-1, len(counts)), counts)

    @classmethod
    def merged(cls, runs: Sequence["Run"]) -> "Run":
        """Merge runs into one sorted run, summing the counts of duplicate windows.

        Windows are compared word by word in byte order. The resulting codes sort in the same order as their words.
        """
        encoded = pa.concat_arrays(
            [_PADDING, *(run.words for run in runs)]
        ).dictionary_encode()
        word_order = pc.sort_indices(encoded.dictionary).to_numpy()
        ranks = word_order.argsort().astype(np.int32)[encoded.indices.to_numpy()[1:]]
        ranks = np.split(ranks, np.cumsum([len(run.words) for run in runs]))
        counts = np.concatenate([run.counts.astype(np.int64) for run in runs])
        codes = np.empty((len(runs[0].codes), len(counts)), np.int32)
        for position, column in enumerate(codes):
            np.concatenate(
                [run_ranks[run.codes[position]] for run_ranks, run in zip(ranks, runs)],
                out=column,
            )

        keys = _sort_keys(codes, len(word_order).bit_length())
        order = np.lexsort(keys[::-1])
        group_starts = np.flatnonzero(
            np.any([np.diff(key[order], prepend=-1) != 0 for key in keys], axis=0)
        )
        words = encoded.dictionary.take(word_order)
        return cls(
            words,
            codes.take(order[group_starts], axis=1),
            np.add.reduceat(counts[order], group_starts),
        )

    def cut(self, bounds: Sequence[list[bytes]]) -> Iterator[tuple[int, Block]]:
        """Range-partition a merged run at ascending ``bounds``, yielding each non-empty partition's id and block."""
        words = self.words.to_numpy(zero_copy_only=False)
        rows = range(len(self.counts))
        splits = [
            bisect_left(rows, bound, key=lambda row: words[self.codes[:, row]].tolist())
            for bound in bounds
        ]
        code_map = np.empty(len(words), np.int32)
        for partition_id, (start, end) in enumerate(pairwise([0, *splits, len(rows)])):
            if start < end:
                codes = self.codes[:, start:end].ravel()
                used_codes = np.sort(codes)
                used_codes = used_codes[np.diff(used_codes, prepend=-1) != 0]
                code_map[used_codes] = np.arange(len(used_codes))
                lengths = pc.binary_length(self.words.take(used_codes)).to_numpy()
                packed_arrays = map(
                    _pack, (lengths, code_map[codes], self.counts[start:end])
                )
                yield partition_id, Block(
                    zstandard.compress(b"".join(words[used_codes]), 1), *packed_arrays
                )

    def prefix_counts(self, min_count: int) -> pa.Table:
        """Return the ``count`` of each window prefix in a merged run. A ``path`` is a language and zero or more words.

        Prefixes below ``min_count`` are dropped, except at either end of the run, where they may continue in another.
        """
        is_group_start = np.zeros(len(self.counts), bool)
        tables = []
        for size, column in enumerate(self.codes, start=1):
            is_group_start |= np.diff(column, prepend=-1) != 0
            group_starts = np.flatnonzero(is_group_start)
            counts = np.add.reduceat(self.counts, group_starts)
            keep = counts >= min_count
            keep[[0, -1]] = True
            if size > 1:
                keep &= column[group_starts] != 0
            words = self.words.take(self.codes[:size, group_starts[keep]].T.ravel())
            tables.append(
                pa.table(
                    {
                        "path": to_list_array(words, np.full(keep.sum(), size)),
                        "count": counts[keep],
                    }
                )
            )
        return pa.concat_tables(tables)


def _to_binary_array(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _sort_keys(codes: np.ndarray, bits_per_code: int) -> list[np.ndarray]:
    """Bit-pack the code columns into as few int64 sort keys as possible, since each key costs a sort pass."""
    keys = []
    for columns in batched(codes, 63 // bits_per_code):
        keys.append(np.zeros(codes.shape[1], np.int64))
        for column in columns:
            keys[-1] <<= bits_per_code
            keys[-1] |= column
    return keys


def _pack(numbers: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest width that fits, then byte-shuffle and compress them."""
    width = np.min_scalar_type(numbers.max()).itemsize
    byte_planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return byte_planes.T.copy().view(f"<u{packed[0]}").ravel()
