import random
from collections import Counter

import pytest

from lorelake.llm.mixing import (
    cyclic_weights,
    allocate_capped_budget,
    mix_sources,
    named_weights,
)
from tests.helpers import rows, values
from tests.llm.corpus import documents, create_df, with_conflicting_columns

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def allocate_by_bisection(sources, budget):
    low, high = 0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        allocated = sum(min(level * weight, 3 * size) for _, size, weight in sources)
        low, high = (level, high) if allocated < budget else (low, level)
    return {name: min(level * weight, 3 * size) for name, size, weight in sources}


@pytest.fixture
def corpus(spark):
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["Z"] * 200 + ["é"] * 60 + [None] * 150 + ["rare"] * 3
    return documents(
        spark, ["w " * int(rng.lognormvariate(4, 1)) for _ in sources], sources=sources
    )


@pytest.mark.parametrize("share", [0.5, 1.0, 2.9, 5.0])
def test_targets_match_water_filling_by_bisection(spark, share):
    sources = [(f"s{n}", 3**n - 1, float(n % 4)) for n in range(12)]
    targets_df = allocate_capped_budget(
        create_df(spark, SOURCES_SCHEMA, sources), 3, share
    )
    expected = allocate_by_bisection(
        sources, share * sum(size for _, size, _ in sources)
    )
    assert dict(rows(targets_df, "source", "target")) == pytest.approx(expected)


def test_each_source_approximates_target_within_repeat_cap(corpus):
    mixture = mix_sources(corpus, cyclic_weights(1, 2, 3))
    assert dict(rows(mixture.sources(), "source", "weight")) == {
        "Z": 1,
        "hot": 2,
        "rare": 3,
        "é": 1,
        None: 2,
    }
    sampled_sizes = dict(rows(mixture.allocation().groupBy("source").sum("taken")))
    assert sampled_sizes == pytest.approx(
        dict(rows(mixture.sources(), "source", "target")), rel=0.003
    )

    repeats = dict(rows(mixture.allocation(), "doc_id", "repeats"))
    assert set(repeats.values()) == {0, 1, 2, 3}
    assert Counter(values(mixture.documents(), "doc_id")) == +Counter(repeats)


def test_sampling_depends_on_seed_but_not_on_partitioning(corpus, as_if_large):
    def collect_allocation(docs, seed):
        return rows(
            mix_sources(
                docs, named_weights({"hot": 1}, others=2), seed=seed
            ).allocation()
        )

    assert (
        collect_allocation(corpus, 1)
        == collect_allocation(corpus.repartition(5), 1)
        != collect_allocation(corpus, 2)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [None, "", "a b", "a b", "c\xa0d e", "w " * 200_000, "x"]
    docs = with_conflicting_columns(
        documents(
            spark,
            texts,
            [1, 2, 3, 3, None, 5, 6],
            ["void", "void", "a", "a", "a", "b", "c"],
        )
    )
    mixture = mix_sources(docs, named_weights({"a": 1, "b": 1, "void": 1}))
    assert rows(mixture.allocation(), "doc_id", "size", "repeats") == [
        *[(None, 2, 3), (1, 0, 0), (2, 0, 0), (3, 2, 3), (3, 2, 3)],
        *[(5, 200_000, 1), (6, 1, 0)],
    ]
    assert mixture.documents().columns == docs.columns
    assert values(mixture.documents(), "size") == ["mine"] * 10


def test_empty_input_returns_empty_mixture(spark):
    mixture = mix_sources(documents(spark, []), cyclic_weights(1, 2, 3))
    assert (
        rows(mixture.allocation())
        == rows(mixture.documents())
        == rows(mixture.sources())
        == []
    )
