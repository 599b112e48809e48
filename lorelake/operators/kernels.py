"""NumPy and Arrow kernels that Spark tasks run on one bounded block of rows at a time.

This module imports nothing from the library and is pickled by value with the tasks, so the library
doesn't need to be installed on the executors.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Given k, questions and chunks, a matcher returns each question's top k hits: question_id, chunk_id and score.
Matcher = Callable[[int, pa.Table, pa.Table], pa.Table]

# BM25's term saturation and length normalisation (Robertson and Zaragoza, 2009).
K1, B = 1.2, 0.75
# Scores are ranked at six decimal places so that floating-point noise doesn't affect the order.
SCORE_SCALE = 1e6

MENTIONS_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "mentions": pa.list_(pa.struct({"value": pa.string(), "term": pa.string()})),
    }
)

_MAX_SCORES_PER_BLOCK = 500_000


def bm25_term_weight(idf, frequency, length, mean_length):
    """Compute a term's BM25 weight in a chunk. Accepts NumPy arrays or Spark columns."""
    return (
        idf
        * (K1 + 1)
        * frequency
        / (frequency + K1 * (1 - B + B * length / mean_length))
    )


def bm25(k: int, questions: pa.Table, chunks: pa.Table) -> pa.Table:
    """Return each question's top ``k`` chunks by BM25, matching its ``terms`` (token and idf) to their ``tokens``.

    Only the postings of a question's own terms are read. A question with a ``facet`` matches only chunks
    that list it in their ``facets``. Chunks with a partial token list must provide their full ``length``.
    """
    if not (len(questions) and len(chunks)):
        return _build_hit_table(questions, chunks, [])
    chunks = chunks.sort_by("chunk_id")
    terms = questions["terms"].combine_chunks()
    tokens = terms.flatten().field("token").dictionary_encode()
    idf = terms.flatten().field("idf").to_numpy()
    offsets, chunk_indices, frequency = _build_postings(
        chunks["tokens"], tokens.dictionary
    )
    has_length = "length" in chunks.column_names
    lengths = (
        chunks["length"] if has_length else pc.list_value_length(chunks["tokens"])
    ).to_numpy()
    weights = bm25_term_weight(
        1.0, frequency, lengths[chunk_indices], questions["mean_length"][0].as_py()
    )
    question_indices = terms.value_parent_indices().to_numpy()
    token_codes = tokens.indices.to_numpy()
    posting_counts = np.diff(offsets)[token_codes]
    facet_filter = _build_facet_filter(questions, chunks)

    hits = []
    block_ids = (
        np.bincount(question_indices, posting_counts).cumsum() // _MAX_SCORES_PER_BLOCK
    )[question_indices]
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(question_indices)]
    ):
        counts = posting_counts[start:end]
        term_indices = np.repeat(np.arange(start, end), counts)
        posting_indices = np.arange(len(term_indices)) + np.repeat(
            offsets[token_codes[start:end]] - counts.cumsum() + counts, counts
        )
        pair_keys = (
            question_indices[term_indices] * len(chunks)
            + chunk_indices[posting_indices]
        )
        order = pair_keys.argsort(kind="stable")
        pair_starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
        scores = np.add.reduceat(
            (idf[term_indices] * weights[posting_indices])[order], pair_starts
        )
        row, column = np.divmod(pair_keys[order[pair_starts]], len(chunks))
        mask = facet_filter(row, column) if facet_filter else slice(None)
        hits.append(_top_k_per_row(row[mask], column[mask], scores[mask], k))
    return _build_hit_table(questions, chunks, hits)


def cosine(k: int, questions: pa.Table, chunks: pa.Table) -> pa.Table:
    """Return each question's top ``k`` chunks by cosine similarity of the ``vector`` columns.

    Scores are computed in double precision. Facets are filtered as in :func:`bm25`.
    """
    if not (len(questions) and len(chunks)):
        return _build_hit_table(questions, chunks, [])
    chunks, hits, kth = chunks.sort_by("chunk_id"), [], -min(k, len(chunks))
    question_vectors = normalise_vectors(questions["vector"])
    chunk_vectors = normalise_vectors(chunks["vector"])
    facet_filter = _build_facet_filter(questions, chunks)
    for block in _split_into_blocks(len(questions), len(chunks)):
        scores = question_vectors[block] @ chunk_vectors.T
        if facet_filter:
            scores[~facet_filter(np.array(block)[:, None], np.arange(len(chunks)))] = (
                -np.inf
            )
        row, column = np.nonzero(
            scores > np.partition(scores, kth, axis=1)[:, [kth]] - 2 / SCORE_SCALE
        )
        hits.append(_top_k_per_row(row + block.start, column, scores[row, column], k))
    return _build_hit_table(questions, chunks, hits)


def first_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Greedily select non-overlapping occurrences in each text and return the first mention of each value.

    The input columns are text key, term, start, end and value, sorted by text, term priority and start.
    An occurrence that starts inside the previous one of the same term is skipped, even if that one was rejected.
    """

    def select_mentions(occurrences: Iterator[tuple]) -> list[dict]:
        covered = bytearray()
        first_by_value = {}
        previous_term = None
        previous_end = 0
        for _, term, start, end, value in occurrences:
            if term != previous_term or start >= previous_end:
                previous_term, previous_end = term, end
                covered.extend(bytes(max(end - len(covered), 0)))
                if covered.find(1, start, end) < 0:
                    covered[start:end] = b"\1" * (end - start)
                    first_by_value[value] = min(
                        first_by_value.get(value, (start, term)), (start, term)
                    )
        return [
            {"value": value, "term": first_by_value[value][1]}
            for value in sorted(first_by_value, key=first_by_value.get)
        ]

    rows = chain.from_iterable(
        zip(*(column.to_numpy(False).tolist() for column in batch.columns))
        for batch in batches
    )
    records = (
        {"key": key, "mentions": select_mentions(occurrences)}
        for key, occurrences in groupby(rows, itemgetter(0))
    )
    return (
        pa.RecordBatch.from_pylist(list(output_batch), MENTIONS_SCHEMA)
        for output_batch in batched(records, 5_000)
    )


def nearest_cells(means: np.ndarray, vectors: pa.Array) -> pa.Array:
    """Return the index of each vector's nearest centroid in ``means``, by cosine similarity."""
    unit_vectors = normalise_vectors(vectors)
    unit_centroids = means / np.maximum(
        np.linalg.norm(means, axis=1, keepdims=True), 1e-12
    )
    return pa.array(
        np.concatenate(
            [
                (unit_vectors[block] @ unit_centroids.T).argmax(axis=1)
                for block in _split_into_blocks(len(unit_vectors), len(means))
            ]
        )
    )


def pair_with_nearest(
    means: np.ndarray, sizes: np.ndarray, vectors: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the index of each vector and of its nearest cell. ``sizes`` is ignored."""
    return np.arange(len(vectors)), nearest_cells(means, vectors)


def promising_cells(
    means: np.ndarray, sizes: np.ndarray, k: int, coverage: float, vectors: pa.Array
) -> pa.Array:
    """Select the cells to probe for each vector: the fewest expected to hold ``coverage`` of its ``k`` nearest chunks.

    A cell's cosine similarities are modelled as a normal distribution centred on its centroid's score, widening
    with the cell's variance. A question close to one cluster probes few cells; one between clusters probes many.
    """
    question_vectors = normalise_vectors(vectors)
    variances = (1 - (means**2).sum(axis=1)) * sizes / np.maximum(sizes - 1, 1)
    std_devs = np.sqrt(np.maximum(variances, 1e-6) / means.shape[1])
    probe_cells = []
    for block in _split_into_blocks(len(question_vectors), len(means)):
        centroid_scores = question_vectors[block] @ means.T
        threshold = np.zeros((len(block), 1))
        for bisection_step in range(14):
            expected_hits = (
                sizes
                * (1 - np.tanh(0.851 * (threshold - centroid_scores) / std_devs))
                / 2
            )
            threshold += (
                np.where(expected_hits.sum(axis=1, keepdims=True) >= k, 1, -1)
                / 2**bisection_step
            )
        for hits_per_cell in expected_hits:
            order = np.argsort(-hits_per_cell, kind="stable")
            coverage_cutoff = np.searchsorted(
                hits_per_cell[order].cumsum(), coverage * hits_per_cell.sum()
            )
            probe_cells.append(
                order[
                    : max(coverage_cutoff, np.searchsorted(sizes[order].cumsum(), k))
                    + 1
                ]
            )
    return pa.array(probe_cells, pa.list_(pa.int64()))


def normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the L2-normalised vectors as matrix rows. They must be non-zero and of equal dimension."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_into_blocks(row_count: int, column_count: int) -> list[range]:
    block_size = max(_MAX_SCORES_PER_BLOCK // column_count, 1)
    return [
        range(start, min(start + block_size, row_count))
        for start in range(0, row_count, block_size)
    ]


def _build_postings(
    lists: pa.ChunkedArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index of ``lists`` as ``(offsets, rows, counts)``.

    ``rows[offsets[i]:offsets[i + 1]]`` are the rows containing ``vocabulary[i]``; ``counts`` gives its frequency in each.
    """
    lists = lists.combine_chunks()
    codes = (
        pc.index_in(lists.flatten(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    pair_keys, counts = np.unique(
        (codes * len(lists) + lists.value_parent_indices())[codes >= 0],
        return_counts=True,
    )
    return (
        np.searchsorted(pair_keys, np.arange(len(vocabulary) + 1) * len(lists)),
        pair_keys % len(lists),
        counts,
    )


def _build_facet_filter(
    questions: pa.Table, chunks: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray] | None:
    """Return a predicate for whether a chunk (column) has the facet of a question (row), or None without facets."""
    if "facet" not in questions.column_names:
        return None
    facets = questions["facet"].combine_chunks().dictionary_encode()
    facet_codes = facets.indices.fill_null(-1).to_numpy().astype(np.int64)
    offsets, chunk_indices, _ = _build_postings(chunks["facets"], facets.dictionary)
    posting_keys = np.append(
        -1,
        np.repeat(np.arange(len(facets.dictionary)), np.diff(offsets)) * len(chunks)
        + chunk_indices,
    )

    def matches_facet(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        lookup_keys = np.maximum(facet_codes[row] * len(chunks) + column, -1)
        return (
            posting_keys[posting_keys.searchsorted(lookup_keys, "right") - 1]
            == lookup_keys
        )

    return matches_facet


def _top_k_per_row(
    row: np.ndarray, column: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each row's top ``k`` entries, breaking ties by lowest column. Input must be sorted by row and column."""
    row_starts = np.flatnonzero(np.diff(row, prepend=-1))
    rank_keys = np.floor(scores * SCORE_SCALE + 0.5).astype(np.int64) * len(
        row
    ) - np.arange(len(row))
    sentinel = np.iinfo(np.int64).min
    indices_by_rank = [np.empty(0, int)]
    for _ in range(min(k, len(row))):
        row_maxima = np.maximum.reduceat(rank_keys, row_starts)
        indices_by_rank.append(-row_maxima[row_maxima != sentinel] % len(row))
        rank_keys[indices_by_rank[-1]] = sentinel
    top_indices = np.concatenate(indices_by_rank)
    return row[top_indices], column[top_indices], scores[top_indices]


def _build_hit_table(
    questions: pa.Table, chunks: pa.Table, hits: list[tuple[np.ndarray, ...]]
) -> pa.Table:
    row, column, score = map(
        np.concatenate, zip((np.empty(0, int), np.empty(0, int), np.empty(0)), *hits)
    )
    ids = {
        "question_id": questions["question_id"].take(row),
        "chunk_id": chunks["chunk_id"].take(column),
    }
    return pa.table(ids | {"score": score})
