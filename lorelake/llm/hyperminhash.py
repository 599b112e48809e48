"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash in a 16-bit register that
encodes the leading-zero count and the ten bits after the first set bit. Zero marks an empty bucket.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lorelake.llm.batches import Words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Expected register collisions between disjoint sets of equal size, in units of 2 ** (bucket bits - mantissa bits).
_COLLISION_CONSTANT = 0.169919487159739


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]

    # Zero-pad each text so that shingles never span two texts and short texts still fill a window.
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], shingle_size), 0)
    shingles = _combine_hashes(
        np.lib.stride_tricks.sliding_window_view(padded, shingle_size)
    )
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    stops = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [_sorted_unique(shingles[start:stop]) for start, stop in zip(starts, stops)]


def compute_registers(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of registers for each sorted set of shingle hashes."""
    hashes = np.concatenate(shingle_sets)
    register_indices = np.repeat(
        np.arange(len(shingle_sets)) * BUCKETS, list(map(len, shingle_sets))
    ) + (hashes >> (64 - BUCKET_BITS)).astype(int)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    fraction, exponent = np.frexp(
        ((hashes[min_indices] << BUCKET_BITS >> 11) | 1) / 2.0**53
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(int)
    registers = np.zeros(len(shingle_sets) * BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        1 - exponent
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(len(shingle_sets), BUCKETS)


def compute_band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of ``rows_per_band`` registers.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own probe order
    (Shrivastava, 2017). This keeps the register match probability equal to the similarity, even for short texts.
    """
    densified = registers.astype(np.uint64)
    sketch_idx, bucket_idx = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probe_buckets in _densification_orders():
        if not len(sketch_idx):
            break
        probed_values = registers[sketch_idx, probe_buckets[bucket_idx]]
        densified[sketch_idx, bucket_idx] = probed_values
        sketch_idx = sketch_idx[probed_values == 0]
        bucket_idx = bucket_idx[probed_values == 0]
    with_bucket_ids = densified | np.arange(BUCKETS, dtype=np.uint64) << 16
    num_bands = BUCKETS // rows_per_band
    return _combine_hashes(
        with_bucket_ids[:, : num_bands * rows_per_band].reshape(
            len(registers), num_bands, rows_per_band
        )
    ).view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray,
    set_size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each other sketch, and the number of buckets each estimate uses.

    Truncated registers can match by chance, so the expected collision count for these set sizes is subtracted.
    """
    used_buckets = ((sketch | other_sketches) != 0).sum(axis=1)
    matches = (sketch == other_sketches).sum(axis=1) - (BUCKETS - used_buckets)
    size_ratio = other_sizes / set_size
    expected_collisions = (
        _COLLISION_CONSTANT
        * 2.0 ** (BUCKET_BITS - MANTISSA_BITS)
        * 4
        * size_ratio
        / (1 + size_ratio) ** 2
    )
    return (
        matches - expected_collisions * used_buckets / BUCKETS
    ) / used_buckets, used_buckets


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _combine_hashes(values: np.ndarray) -> np.ndarray:
    """Combine the 64-bit values along the last axis into one order-sensitive hash."""
    state = np.zeros(values.shape[:-1], np.uint64)
    for idx in range(values.shape[-1]):
        state ^= values[..., idx]
        state *= np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> 29
    return state * np.uint64(0xBF58476D1CE4E5B9)


@functools.cache
def _densification_orders() -> np.ndarray:
    """Return a matrix whose column ``b`` is the probe order for bucket ``b``."""
    sort_keys = [
        xxhash.xxh3_64_intdigest(pair_idx.to_bytes(4))
        for pair_idx in range(BUCKETS * BUCKETS)
    ]
    return np.array(sort_keys, np.uint64).reshape(BUCKETS, BUCKETS).argsort(axis=0)
