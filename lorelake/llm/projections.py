"""Near-neighbour search by collision counting on sorted random projections (Huang et al., 2015).

The projected difference of two unit vectors is normally distributed, with their distance as its standard deviation.
A nearby vector therefore falls in a query-centred window on most projections, and a distant one on few.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np

_MAX_BATCH_ELEMENTS = 1 << 18


@dataclass(frozen=True)
class CollisionCounter:
    """Finds similar vectors, missing a pair at the cosine ``threshold`` for at most ``miss_rate`` of all seeds.

    The collision window extends ``window`` times the threshold distance to either side of the query.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-6
    projections: int = 64
    window: float = 2.0
    seed: int = 0

    @functools.cached_property
    def required_collisions(self) -> int:
        """The highest collision cutoff whose false negative rate at the threshold is within ``miss_rate``."""
        p_collision = math.erf(self.window / math.sqrt(2))
        n_projections = self.projections
        p_miss = 0.0
        for count in range(n_projections):
            p_miss += (
                math.comb(n_projections, count)
                * p_collision**count
                * (1 - p_collision) ** (n_projections - count)
            )
            if p_miss > self.miss_rate:
                return count
        return n_projections

    def colliding(
        self, queries: np.ndarray, candidates: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Return a query-by-candidate mask of the unit vectors that collide on at least ``min_collisions`` projections.

        A window is a range of a sorted projection, so its members are the difference of two prefix sets. Sets
        are stored as bitsets, and the counts use bit-sliced addition to process 64 pairs per operation.
        """
        directions = _random_directions(
            self.seed, 0, queries.shape[1], self.projections
        )
        radius = self.window * math.sqrt(2 - 2 * self.threshold) + 1e-9
        n_words = -(-len(candidates) // 64)
        n_digits = self.projections.bit_length()

        # Start the counters at 2**n_digits - min_collisions, so the last required collision carries into the top bit.
        all_ones = np.full((len(queries), n_words), ~np.uint64(0))
        counts = [
            [all_ones] * (((1 << n_digits) - min_collisions) >> digit & 1)
            for digit in range(n_digits + 1)
        ]
        for query_proj, candidate_proj in zip(
            directions @ queries.T, directions @ candidates.T
        ):
            order = candidate_proj.argsort()
            prefix_sets = np.zeros((len(candidates) + 1, n_words), np.uint64)
            prefix_sets[np.arange(1, len(prefix_sets)), order >> 6] = np.uint64(1) << (
                order & 63
            ).astype(np.uint64)
            np.bitwise_or.accumulate(prefix_sets, out=prefix_sets)
            starts, ends = candidate_proj[order].searchsorted(
                [query_proj - radius, query_proj + radius]
            )
            _carry_save_add(counts, 0, prefix_sets[starts] ^ prefix_sets[ends])
        for digit in range(n_digits):
            if len(counts[digit]) == 2:
                _carry_save_add(counts, digit + 1, counts[digit][0] & counts[digit][1])
        packed_mask = functools.reduce(
            np.bitwise_or, counts[n_digits], np.zeros_like(all_ones)
        )
        return np.unpackbits(
            packed_mask.astype("<u8").view(np.uint8), 1, len(candidates), "little"
        ).view(bool)

    def links(
        self, queries: np.ndarray, candidates: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs in ``pair_mask`` that meet the threshold, verifying only those with enough collisions."""
        rows, cols = np.nonzero(
            pair_mask & self.colliding(queries, candidates, self.required_collisions)
        )
        is_similar = np.empty(len(rows), bool)
        batch_size = max(_MAX_BATCH_ELEMENTS // queries.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            is_similar[batch] = (
                np.einsum("ij,ij->i", queries[rows[batch]], candidates[cols[batch]])
                >= self.threshold
            )
        return rows[is_similar], cols[is_similar]


@dataclass(frozen=True)
class Cells:
    """Partitions vectors into LSH cells, using ``tables`` independent hash tables of ``bits`` random hyperplanes."""

    bits: int
    tables: int

    @classmethod
    @functools.lru_cache(maxsize=1024)
    def cheapest(
        cls, n_vectors: int, threshold: float, miss_rate: float, copy_cost: int
    ) -> "Cells":
        """Return the lowest-cost configuration whose false negative rate is within ``miss_rate``.

        Replicating a vector to one more table costs as much as ``copy_cost`` comparisons. A single
        cell is cheapest for up to about ``50 * copy_cost`` vectors.
        """
        p_same_side = 1 - math.acos(threshold) / math.pi - 1e-12
        configs = [
            cls(bits, math.ceil(math.log(miss_rate) / math.log1p(-(p_same_side**bits))))
            for bits in range(1, 41)
        ]
        return min(
            [cls(0, 1), *configs],
            key=lambda config: config.tables * (n_vectors / 2**config.bits + copy_cost),
        )

    def of(self, vectors: np.ndarray, seed: int) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        sign_bits = (
            vectors
            @ _random_directions(seed, 1, vectors.shape[1], self.tables * self.bits).T
            > 0
        )
        return sign_bits.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits, dtype=np.int64)
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _carry_save_add(
    counts: list[list[np.ndarray]], digit: int, bits: np.ndarray
) -> None:
    """Add ``bits`` at a binary digit. Each digit holds up to two addends; a third reduces them to a sum and a carry."""
    counts[digit].append(bits)
    if len(counts[digit]) == 3:
        first, second, third = counts[digit]
        partial_sum = first ^ second
        counts[digit] = [partial_sum ^ third]
        _carry_save_add(counts, digit + 1, first & second | partial_sum & third)


@functools.lru_cache(maxsize=8)
def _random_directions(
    seed: int, purpose: int, dimensions: int, count: int
) -> np.ndarray:
    return np.random.default_rng([seed, purpose]).standard_normal((count, dimensions))
