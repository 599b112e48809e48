"""Test the toxicity models against a reference Kneser-Ney implementation. All texts and insults are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lorelake.llm import kneser_ney
from lorelake.llm.batches import Words
from lorelake.llm.kneser_ney import Smoothing, tokenize
from lorelake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers import get_executed_plan, rows, values
from tests.llm.corpus import documents, create_df, prose, with_conflicting_columns
from tests.oracle import assert_same_rows

SMOOTHING = Smoothing(order=3, min_evidence=8, min_ratio=3)
INSULTS = ["Numbskull!", "you nitwit", "ka-ka lo-lo mi-mi"]


def generate_text(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = prose(seed, 40, "ka lo mi ren".split()).split()
    for _ in range(3 * toxic):
        words.insert(rng.randrange(40), rng.choice(INSULTS))
    return " ".join([*words, "thank you"])


def make_labels_df(spark, records):
    return create_df(spark, "doc_id bigint, toxic int", records)


def extract_trigrams(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    tokens = [
        "^",
        "^",
        *(
            "+" * (pos > 0) + word[pos : pos + 5]
            for word in words
            for pos in range(0, len(word), 5)
        ),
    ]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramModels:
    def __init__(self, texts_by_class):
        self.counts = {
            3: [
                Counter(g for text in texts for g in set(extract_trigrams(text)))
                for texts in texts_by_class
            ]
        }
        for order in (2, 1):
            self.counts[order] = [
                Counter(gram[1:] for gram in counts)
                for counts in self.counts[order + 1]
            ]
        self.kept = {}
        for counts_by_class in self.counts.values():
            context_counts = [
                Counter(gram[:-1] for gram in counts.elements())
                for counts in counts_by_class
            ]
            for gram in {*counts_by_class[0], *counts_by_class[1]}:
                freqs, totals = [c[gram] for c in counts_by_class], [
                    c[gram[:-1]] for c in context_counts
                ]
                g_stat = 2 * sum(
                    n * math.log(n / total * sum(totals) / sum(freqs))
                    for n, total in zip(freqs, totals)
                    if n
                )
                rates = [n / max(total, 1) for n, total in zip(freqs, totals)]
                is_discriminative = g_stat >= SMOOTHING.min_evidence and max(
                    rates
                ) >= SMOOTHING.min_ratio * min(rates)
                if is_discriminative and sum(freqs) >= SMOOTHING.min_count:
                    self.kept[gram] = np.array(
                        [
                            max(n - 0.75, 0) / max(total, 1)
                            for n, total in zip(freqs, totals)
                        ]
                    )
        self.shared = Counter()
        for counts in self.counts[1]:
            self.shared.update(
                {gram: 0.75 if gram in self.kept else n for gram, n in counts.items()}
            )

    def probability(self, gram: tuple) -> np.ndarray:
        rare = [mass for mass in self.shared.values() if mass < SMOOTHING.min_count]
        backoff_count = (
            self.shared[gram]
            if self.shared[gram] >= SMOOTHING.min_count
            else sum(rare) / (len(rare) + 1)
        )
        shared_prob = (backoff_count + 1) / (self.shared.total() + len(self.shared) + 1)
        backoff_weight = np.ones(2) - sum(
            mass for other, mass in self.kept.items() if other[:-1] == gram[:-1]
        )
        return self.kept.get(gram, 0) + backoff_weight * (
            self.probability(gram[1:]) if len(gram) > 1 else shared_prob
        )


@pytest.fixture(scope="module")
def plain():
    return ReferenceNgramModels(
        [
            [generate_text(n, toxic) for n in range(120) if (n % 4 == 0) == toxic]
            for toxic in (False, True)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_text(seed, seed % 4 == 0) for seed in range(120)),
        generate_text(1, False),
        None,
        "",
        "unlabelled nitwit",
    ]
    labels = [
        *((seed, int(seed % 4 == 0)) for seed in range(120)),
        (0, 0),
        (120, 0),
        (121, 1),
        (123, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(make_labels_df(spark, labels)),
        SMOOTHING,
    )


def test_likelihoods_match_reference_kneser_ney(spark, model, plain):
    assert {len(gram) for gram in plain.kept} == {1, 2, 3}
    assert set(values(model.expressions(), "gram")) == set(map(" ".join, plain.kept))
    texts = [
        generate_text(500, True),
        generate_text(501, False),
        "never seen NUMBSKULLS",
    ]
    scored_rows = rows(
        score_toxicity(documents(spark, texts), model),
        "doc_id",
        "log_ordinary",
        "log_toxic",
    )
    for text, (_, *actual) in zip(texts, scored_rows, strict=True):
        assert actual == pytest.approx(
            np.log([plain.probability(gram) for gram in extract_trigrams(text)]).mean(
                axis=0
            )
        )


@pytest.mark.parametrize("context", [[], ["you"], ["ka", "ka"], ["unknown"]])
def test_next_token_probabilities_sum_to_one(model, plain, context):
    next_tokens = [token for (token,) in plain.shared] + ["unknown"]
    tokens = Words.of(pa.array([" ".join([*context, token]) for token in next_tokens]))
    probabilities = model.classes.broadcast.value.probabilities(tokens)
    assert probabilities[:, tokens.bounds[1:] - 1].sum(axis=1) == pytest.approx([1, 1])


def test_join_fallback_matches_broadcast_scoring(
    spark, model, monkeypatch, as_if_large
):
    texts = [
        None,
        "",
        "?!",
        "never seen NUMBSKULLS",
        f"{generate_text(7, True)} " * 500,
        *[generate_text(8, False)] * 60,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    expected = score_toxicity(docs_df, model).toArrow()
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", 0)
    joined_df = score_toxicity(docs_df, model)
    assert_same_rows(joined_df.toArrow(), expected)
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_classifies_unseen_texts_regardless_of_length(spark, model):
    texts = [generate_text(seed, seed % 2) for seed in range(200, 240)]
    texts += [f"{texts[0]} " * 8000, f"{texts[1]} " * 8000]
    scored_df = score_toxicity(documents(spark, texts), model)
    assert rows(scored_df, "doc_id", "predicted") == [
        (doc_id, doc_id % 2) for doc_id in range(42)
    ]


def test_scoring_preserves_columns_and_uses_base_rate_for_texts_without_tokens(
    spark, model
):
    docs_df = with_conflicting_columns(
        documents(
            spark, [None, "", "?!", "numbskull", "numbskull"], ids=[None, 1, 2, 3, 3]
        )
    )
    scored_df = score_toxicity(docs_df, model)
    actual = rows(scored_df, "doc_id", "score", "predicted", "row")
    assert scored_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert [row[1:] for row in actual[:3]] == [(model.base_rate, 0, "mine")] * 3
    assert actual[3] == actual[4] and actual[3][2] == 1
    assert rows(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_labels(spark, marks):
    docs_df = documents(spark, ["one text", "another", None])
    scored_rows = rows(
        score_toxicity(
            docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, marks))
        ),
        "score",
        "predicted",
    )
    assert len(scored_rows) == 3 and all(
        0 <= score < 0.5 and not predicted for score, predicted in scored_rows
    )


def test_tokenize_splits_words_into_subwords():
    tokens = tokenize(pa.array(["Worthless,idiot! ÄÖÜäöüßß+1", ""]))
    assert tokens.vocabulary.take(tokens.codes).to_pylist() == [
        "worth",
        "+less",
        "idiot",
        "äöüäö",
        "+üßß",
        "1",
    ]
    assert tokens.bounds.tolist() == [0, 6, 6]
