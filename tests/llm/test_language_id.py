import functools
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lorelake.errors import GateError
from lorelake.llm import queries
from lorelake.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
)
from lorelake.llm.spelling import EncodedWords
from lorelake.llm.viterbi import find_best_spans
from tests.helpers import rows
from tests.llm.corpus import documents, prose, with_conflicting_columns, split_words

# Synthetic languages, two of which share a script.
SYLLABLES = {
    "north": "sk ing th or ed wh an st".split(),
    "south": "ci ón la que ado mi es ña".split(),
    "east": "на по ст ко ли ве".split(),
    "far": "가 온 누 리 하 늘".split(),
}


def generate_text(lang, n_words, seed=0):
    return prose(f"{lang}{seed}", n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES, "north", "north"] * 5
    texts = [generate_text(lang, 200, seed) for seed, lang in enumerate(langs, start=1)]
    return fit_language_model(
        documents(
            spark,
            [*texts, None, "no label", "123"],
            langs=[*langs, "a", None, "digits"],
        )
    )


def best_path_score(scores, penalty):
    totals = np.zeros(scores.shape[1], int)
    for row in scores:
        totals = np.maximum(totals, totals.max() - penalty) + row
    return totals.max()


@functools.cache
def buckets_of(word: str) -> list[int]:
    """Return the hash buckets of a word's character n-grams, treating non-letters as word boundaries."""
    code_points = [0, *(ord(char) * char.isalpha() for char in word.lower()), 0]
    buckets = []
    for start in range(len(code_points) - 1):
        state = 1
        for end in range(start + 1, min(start + 4, len(code_points)) + 1):
            state = (state ^ state >> 15 ^ code_points[end - 1]) * 0x9E3779B1 % 2**32
            if (
                any(code_points[start:end])
                and all(code_points[start + 1 : end - 1])
                and state >> 15
            ):
                buckets.append(state >> 15)
    return buckets


def scripts_of(word: str) -> list[str]:
    return [unicodedata.name(char).split()[0] for char in word if char.isalpha()]


class ReferenceLanguageModel:
    def __init__(self, examples):
        self.ngrams = defaultdict(Counter)
        self.scripts = defaultdict(Counter)
        for lang, text in examples:
            for word in split_words(text):
                self.ngrams[lang].update(buckets_of(word))
                self.scripts[lang].update(scripts_of(word))
        self.totals = {lang: counts.total() for lang, counts in self.ngrams.items()}
        self.scores = functools.cache(self.scores)

    def scores(self, word: str) -> dict[str, float]:
        counts = [
            [self.ngrams[lang][bucket] for lang in self.totals]
            for bucket in buckets_of(word)
        ]
        probs = np.array(counts) / list(self.totals.values())
        log_probs = dict(
            zip(
                self.totals,
                np.log(0.99 * probs + 0.01 * probs.mean(1, keepdims=True) + 1e-9).sum(0)
                / 4,
            )
        )
        candidates = [
            lang
            for lang, freqs in self.scripts.items()
            if freqs[scripts_of(word)[0]] >= freqs.total() / 100
        ]
        best = max(log_probs[lang] for lang in candidates or log_probs)
        return {
            lang: (
                max(log_probs[lang] - best, -8)
                if lang in (candidates or log_probs)
                else -312.5
            )
            for lang in log_probs
        }

    def predict(self, text: str) -> str:
        paths = {lang: (0.0, Counter()) for lang in self.totals}
        for word in filter(scripts_of, split_words(text)):
            best_score, best_counts = max(paths.values(), key=lambda path: path[0])
            for lang, score in self.scores(word).items():
                total, counts = (
                    paths[lang]
                    if paths[lang][0] >= best_score - 12
                    else (best_score - 12, best_counts)
                )
                paths[lang] = total + score, counts + Counter(
                    {lang: len(scripts_of(word))}
                )
        _, best_counts = max(paths.values(), key=lambda path: path[0])
        return max(best_counts, key=best_counts.get, default="und")


def test_word_scores_and_query_match_reference_model(spark, tiny):
    df = tiny.as_stored("documents")
    records = rows(df, "doc_id", "lang", "text")
    reference = ReferenceLanguageModel(
        example
        for doc_id, *example in records
        if zlib.crc32(str(doc_id).encode()) % 4 != 2
    )
    fitted = fit_language_model(df.filter("crc32(string(doc_id)) % 4 != 2"))
    words = sorted(
        {
            word
            for *_, text in records
            for word in split_words(text)
            if len(set(scripts_of(word))) == 1
        }
    )
    expected = [
        [reference.scores(word)[lang] for lang in fitted.languages] for word in words
    ]
    assert (
        np.abs(fitted.word_scores(EncodedWords(pa.array(words))) / 64 - expected).max()
        < 0.2
    )
    actual = rows(
        queries.document_languages(spark, tiny.data_dir), "doc_id", "lang_pred"
    )
    assert actual == [(doc_id, reference.predict(text)) for doc_id, _, text in records]


@pytest.mark.parametrize("penalty", [0, 3, 25, 2_000])
def test_span_scores_match_reference_viterbi(penalty):
    rng = np.random.default_rng(penalty)
    offsets = np.cumsum([0, 0, 1, 127, 128, 0, 1500, *rng.integers(0, 300, 20), 0])
    scores = -rng.integers(0, 9, (offsets[-1], 3)).astype(np.int16)
    span_starts, labels = find_best_spans(scores, offsets, penalty)
    position_labels = np.repeat(labels, np.diff([*span_starts, len(scores)]))
    for start, end in zip(offsets, offsets[1:]):
        path = position_labels[start:end]
        total = scores[np.arange(start, end), path].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )
        assert total == best_path_score(scores[start:end], penalty) and (
            start == end or start in span_starts
        )


def test_creates_span_for_quoted_sentence_but_not_for_loanword(spark, model):
    segments = [
        ("north", "😀 " + generate_text("north", 30)),
        ("south", generate_text("south", 10)),
        ("far", "가온"),
        ("east", "поли"),
    ]
    loanword_text = (
        f"{generate_text('north', 9)} ciónque {generate_text('north', 9, 1)}"
    )
    mixed_text = " \n".join(segment for _, segment in segments)
    actual = rows(
        identify_languages(documents(spark, [mixed_text, loanword_text]), model),
        "doc_id",
        "lang_pred",
        "score",
        "spans",
    )
    (_, mixed_lang, mixed_score, mixed_spans), (_, loanword_lang, _, loanword_spans) = (
        actual
    )
    assert [
        (span["lang"], mixed_text[span["start"] : span["end"]]) for span in mixed_spans
    ] == segments
    assert mixed_lang == loanword_lang == "north" and 0.6 < mixed_score < 0.8
    assert loanword_spans == [{"start": 0, "end": len(loanword_text), "lang": "north"}]


def test_falls_back_to_script_for_unseen_ngrams(spark, model):
    result_df = identify_languages(documents(spark, ["ЖЩ", "뷁", "αβγ"]), model)
    assert rows(result_df, "doc_id", "lang_pred", "score") == [
        (0, "east", 1.0),
        (1, "far", 1.0),
        (2, "north", 0.25),
    ]


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + 3 😀",
        generate_text("south", 300_000),
        "la" * 200_000,
        generate_text("far", 3),
        generate_text("far", 3),
    ]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, texts, [None, 1, 2, 3, 4, 5, 6, 6])),
        model,
    )
    assert model.languages[0] == "north" and set(model.languages) == set(SYLLABLES)
    assert [lang for _, lang in rows(result_df, "doc_id", "lang_pred")] == [
        "und"
    ] * 4 + ["south"] * 2 + ["far"] * 2
    assert (
        rows(result_df.filter("lang_pred = 'und'"), "score", "spans") == [(0.0, [])] * 4
    )
    assert rows(identify_languages(documents(spark, [None]), model), "lang_pred") == [
        ("und",)
    ]


def test_untrained_model_predicts_undetermined(spark, model):
    untrained = fit_language_model(documents(spark, []))
    assert rows(
        identify_languages(documents(spark, ["word"]), untrained), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert rows(identify_languages(documents(spark, []), model)) == []


def test_rejects_label_column_exceeding_max_languages(spark):
    labels = [str(n) for n in range(MAX_LANGUAGES + 1)]
    with pytest.raises(GateError, match="languages"):
        fit_language_model(documents(spark, labels, langs=labels))
