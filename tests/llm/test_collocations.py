"""Test collocation mining against brute-force n-gram counts on synthetic text."""

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lorelake.llm import collocations
from lorelake.llm.collocations import SortLayout, mine_collocations
from lorelake.llm.sorted_runs import Run
from tests.helpers import rows
from tests.llm.corpus import documents, create_df, prose, with_conflicting_columns

MANY_SMALL_TASKS = SortLayout(run_bytes=1500, fan_out=3, page_rows=40)


def count_ngrams(langs, texts, max_length=5) -> Counter:
    counts = Counter()
    for lang, text in zip(langs, texts):
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_length, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, tuple(words[start:end]))
                    for end in ends
                )
    return counts


def reference_collocations(
    counts: Counter, min_count, nested_percent=100, top_k=None
) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    nested = {
        (lang, words[i:j])
        for (lang, words), count in candidates.items()
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if j - i < len(words)
        and 100 * count >= nested_percent * counts[lang, words[i:j]]
    }
    rows_by_lang = {}
    for lang, words in candidates.keys() - nested:
        count, total_words = counts[lang, words], counts[lang, ()]
        splits = [
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        score, split, prefix_count, suffix_count = min(
            (
                1000 * count * total_words // (prefix_count * suffix_count),
                split,
                prefix_count,
                suffix_count,
            )
            for split, prefix_count, suffix_count in splits
        )
        rows_by_lang.setdefault(lang, []).append(
            (
                " ".join(words),
                count,
                prefix_count,
                suffix_count,
                total_words,
                score,
                split,
            )
        )
    return sorted(
        (lang, rank, *row)
        for lang, lang_rows in rows_by_lang.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda row: (-row[5], -row[1], row[0].encode()))[
                :top_k
            ],
            1,
        )
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    phrases = [
        "of the"
    ] * 6 + "New York|NEW york city|Éa|éa|a\x01|a|b\tb|ｚ|😀|x.|y,|\n|to be or not to be".split(
        "|"
    )
    texts = [" ".join(rng.choices(phrases, k=rng.randint(0, 40))) for _ in range(120)]
    texts += [None, "", " .,\r\n", "lone", "la " * 3000, texts[0], texts[0]]
    return [rng.choice(["en", "en", "de", "", None, "und"]) for _ in texts], texts


@pytest.mark.parametrize(
    "layout, nested_percent, top",
    [(SortLayout(), 100, 25), (MANY_SMALL_TASKS, 80, None)],
)
def test_matches_brute_force_across_sort_layouts(
    spark, corpus, layout, nested_percent, top
):
    langs, texts = corpus
    docs_df = with_conflicting_columns(
        documents(spark, texts, langs=langs)
    ).withColumns(dict.fromkeys(["words", "a"], lit(1)))
    result_df = mine_collocations(
        docs_df, min_count=3, nested_percent=nested_percent, top=top, layout=layout
    )
    expected = reference_collocations(
        count_ngrams(langs, texts), 3, nested_percent, top
    )
    assert len(expected) >= 100 and rows(result_df) == expected


def test_skewed_bigram_is_spread_across_range_partitions(spark):
    texts = [
        " ".join(f"of the {word}" for word in prose(seed, 300).split())
        for seed in range(40)
    ]
    docs_df = documents(spark, texts).selectExpr(
        "binary(lang) AS lang", "binary(text) AS text"
    )
    collocations.ship_library(spark)
    blocks = collocations._range_partition_windows(
        docs_df, 5, SortLayout(run_bytes=10_000)
    ).toArrow()
    partitions = [
        blocks.filter(blocks["range"].to_numpy() == range_id)
        for range_id in set(blocks["range"].to_pylist())
    ]
    counts = [
        row
        for partition in partitions
        for row in collocations._merged(partition).prefix_counts(1).to_pylist()
    ]
    bigram_counts = [
        row["count"] for row in counts if row["path"] == [b"en", b"of", b"the"]
    ]
    assert sum(bigram_counts) == 12_000 and max(bigram_counts) < 2_400


def test_products_beyond_64_bits_are_exact(spark):
    counts = Counter(
        {
            ("en", ()): 9 * 10**15 + 7,
            ("en", ("a",)): 10**14 + 3,
            ("en", ("b",)): 10**13 + 1,
        }
    )
    counts["en", ("a", "b")] = 10**13 - 1
    counts_df = create_df(
        spark,
        "lang string, words array<string>, count bigint",
        [(*key, n) for key, n in counts.items()],
    )
    with patch.object(collocations, "count_phrases", return_value=counts_df):
        collocations.ship_library(spark)
        assert rows(mine_collocations(counts_df)) == reference_collocations(counts, 100)


@pytest.mark.parametrize("texts", [[], [None, "", "..."]])
def test_input_without_words_returns_no_rows(spark, texts):
    assert rows(mine_collocations(documents(spark, texts), min_count=1)) == []


@given(
    st.lists(st.text("aAb .\té\x00"), min_size=1),
    st.lists(st.lists(st.binary(max_size=2), max_size=3)),
)
def test_ngram_counts_are_independent_of_block_boundaries(texts, bounds):
    run = Run.merged(
        [Run.of_texts([b"en"] * len(texts), [text.encode() for text in texts], 3)]
    )
    actual_counts = Counter()
    for _, block in run.cut(sorted([b"en", *bound] for bound in bounds)):
        for row in Run.merged([Run.of_block(block)]).prefix_counts(1).to_pylist():
            actual_counts[
                "en", tuple(word.decode() for word in row["path"][1:])
            ] += row["count"]
    assert actual_counts == count_ngrams(["en"] * len(texts), texts, 3)
