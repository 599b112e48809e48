import random

import numpy as np
import pyarrow as pa
import pytest

from lorelake.llm import hyperminhash, near_duplicates
from lorelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    reference_near_duplicates,
    prose,
    reference_shingles,
    with_conflicting_columns,
)


def make_overlapping_sets(rng, union_size, similarity):
    hashes = rng.integers(0, 2**64, union_size, np.uint64)
    n_exclusive = round(union_size * (1 - similarity) / 2)
    return [np.sort(hashes[n_exclusive:]), np.sort(hashes[: union_size - n_exclusive])]


def test_shingle_set_sizes_match_reference():
    texts = [
        "",
        " \t",
        "One",
        "a b c d",
        "A b\nc D e",
        "a a a a a a a",
        "É é É é É é é",
        " x\xa0y z ",
        prose(1, 500),
    ]
    sets = hyperminhash.build_shingle_sets(pa.array(texts + ["a B  c d\rE"]), 5)
    assert list(map(len, sets[:-1])) == [
        len(reference_shingles(text)) for text in texts
    ]
    assert list(sets[4]) == list(sets[-1]) != list(sets[3])


@pytest.mark.parametrize("union", [8, 200, 20_000])
def test_jaccard_estimates_and_band_collisions_match_theory(union):
    rng = np.random.default_rng(union)
    estimates = []
    shared_bands = []
    for _ in range(200):
        sets = make_overlapping_sets(rng, union, 0.75)
        registers = hyperminhash.compute_registers(sets)
        estimates += list(
            hyperminhash.estimate_jaccard(
                registers[0], len(sets[0]), registers[1:], np.array([len(sets[1])])
            )[0]
        )
        shared_bands.append(
            np.equal(*hyperminhash.compute_band_keys(registers, 5)).sum()
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert (
        np.mean(shared_bands) == pytest.approx(51 * 0.75**5, rel=0.1)
        and min(shared_bands) > 0
    )


def test_jaccard_estimate_corrects_for_random_collisions():
    rng = np.random.default_rng(1)
    registers = hyperminhash.compute_registers(
        [np.sort(rng.integers(0, 2**64, 4_000, np.uint64)) for _ in range(400)]
    )
    sizes = np.full(400, 4_000)
    estimates = [
        hyperminhash.estimate_jaccard(registers[n], 4_000, registers[:n], sizes[:n])[0]
        for n in range(1, 400)
    ]
    uncorrected = np.concatenate(
        [(registers[n] == registers[:n]).mean(axis=1) for n in range(1, 400)]
    )
    assert abs(np.concatenate(estimates).mean()) < uncorrected.mean() / 10


def make_mixed_corpus() -> dict[int, str | None]:
    """Build a corpus of near-duplicate test cases, keyed by document ID.

    Includes exact duplicates, a cluster around the similarity threshold, a transitive chain, documents sharing
    a passage, a pair exactly at the threshold and a pair just below it.
    """
    base = prose("base", 120)
    passage = prose("passage", 80)
    chain_words = prose("chain", 400).split()
    texts = [prose("copy", 40)] * 30 + [
        apply_random_edits(base, n, 1 + n % 5) for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {prose(n, 4 + n // 2)}" for n in range(100)]
    texts += [prose("tie", 44), prose("tie", 34), prose("miss", 44), prose("miss", 33)]
    texts += [
        None,
        None,
        "",
        " ",
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
        prose("long", 60_000),
        prose("long", 50_000),
    ]
    return dict(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


def test_clusters_match_brute_force(spark):
    texts = make_mixed_corpus()
    assert rows(
        find_near_duplicates(documents(spark, list(texts.values()), list(texts)))
    ) == reference_near_duplicates(texts)


def test_finds_all_matches_when_candidates_span_many_blocks(spark, as_if_large):
    texts = make_mixed_corpus()
    result_df = find_near_duplicates(
        documents(spark, list(texts.values()), list(texts)),
        SimilarityConfig(block_documents=4),
    )
    assert rows(result_df) == reference_near_duplicates(texts)


def test_templated_pages_are_bucketed_by_rare_shingles_without_losing_matches(
    spark, monkeypatch
):
    def spy_across_blocks(members, similarity):
        assignments, cost = original_across_blocks(members, similarity)
        shuffle_costs.append(cost["moved"])
        return assignments, cost

    shuffle_costs = []
    original_across_blocks = near_duplicates._across_blocks
    rng = random.Random(3)
    snippets = [prose(n, 12) for n in range(60)]
    texts = [
        " ".join([prose("template", 140), *rng.sample(snippets, 6)])
        for _ in range(1000)
    ]
    monkeypatch.setattr(near_duplicates, "_across_blocks", spy_across_blocks)
    actual = rows(
        find_near_duplicates(
            documents(spark, texts), SimilarityConfig(block_documents=100)
        )
    )
    assert actual == reference_near_duplicates(dict(enumerate(texts))) and not all(
        is_kept for *_, is_kept in actual
    )
    band_cost, rare_shingle_cost = shuffle_costs
    assert rare_shingle_cost < band_cost / 3


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 60)
    texts = [text, text, apply_random_edits(text, 1, 1), text, text, None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, [4, 4, 5, None, None, 7, 8])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "kept", "node") == [
        (doc_id, "mine", "mine") for doc_id in (None, None, 4, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []
