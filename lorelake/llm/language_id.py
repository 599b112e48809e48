"""Language identification and segmentation of texts into single-language spans.

A word's script determines its candidate languages, which are scored with character n-grams. Viterbi
decoding then labels the words of each text with a penalty for every language switch, so that a
loanword does not trigger a switch but a quoted sentence gets its own span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from lorelake.errors import require
from lorelake.functions.text import null_to_empty
from lorelake.llm.batches import (
    SLICE_SIZE,
    Words,
    make_sliced_udf,
    to_list_array,
    to_struct_array,
    iter_slices,
)
from lorelake.llm.columns import with_struct_fields
from lorelake.llm.spelling import (
    LONGEST_NGRAM,
    NGRAM_BUCKETS,
    SCRIPT_COUNT,
    EncodedWords,
)
from lorelake.llm.viterbi import find_best_spans
from lorelake.storage.scratch import ship_library

UNDETERMINED = "und"

# Limits the broadcast model to 64 MiB.
MAX_LANGUAGES = 256
# A language is a candidate for any script that makes up at least this share of its letters.
MIN_SCRIPT_SHARE = 0.01
# Maximum evidence, in nats, that a single word can contribute against a candidate language.
MAX_WORD_EVIDENCE = 8

_UNITS_PER_NAT = 64
_EXCLUDED_SCORE = -20_000
_MAX_PENALTY = 100
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages`` (most frequent first), their n-gram log probabilities and a candidate mask per script."""

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray

    def word_scores(self, encoded: EncodedWords) -> np.ndarray:
        """Score each word per language, relative to its best score. Words without letters score all zeros."""
        position_scores = sum(
            self.weights.take(buckets, axis=0) for buckets in encoded.ngrams()
        )
        scores = (
            np.add.reduceat(position_scores, encoded.starts, dtype=np.int64)
            // LONGEST_NGRAM
        )
        is_candidate = self.candidates[encoded.script]
        scores -= scores.max(
            axis=1, keepdims=True, where=is_candidate, initial=np.iinfo(np.int64).min
        )
        scores = np.where(
            is_candidate,
            np.maximum(scores, -MAX_WORD_EVIDENCE * _UNITS_PER_NAT),
            _EXCLUDED_SCORE,
        )
        return (scores * (encoded.letters > 0)[:, None]).astype(np.int16)


def fit_language_model(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang"
) -> LanguageModel:
    """Fit a model from the n-gram and script counts of all labelled texts, without truncating them.

    Other columns are ignored, as are rows with no label or no letters. Duplicate rows are counted each
    time. Empty input produces a model with no languages.
    """
    labelled = docs.select(
        docs[lang_column].cast("string").alias("lang"), docs[text_column].alias("text")
    ).dropna()
    n_labels = labelled.select("lang").distinct().count()
    require(
        n_labels <= MAX_LANGUAGES,
        f"{lang_column} has {n_labels} values, but a model holds {MAX_LANGUAGES} languages",
    )
    ship_library(docs.sparkSession)
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature bigint, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    names = totals["lang"].unique().sort()
    counts = np.zeros((NGRAM_BUCKETS + SCRIPT_COUNT, len(names)))
    counts[
        totals["feature"].to_numpy(), pc.index_in(totals["lang"], names).to_numpy()
    ] = totals["count"].to_numpy()
    letter_counts = counts[NGRAM_BUCKETS:].sum(axis=0)
    order = np.argsort(-letter_counts, kind="stable")[: np.count_nonzero(letter_counts)]
    ngram_counts = counts[:NGRAM_BUCKETS, order]
    script_counts = counts[NGRAM_BUCKETS:, order]

    # Interpolate with the mean over all languages so that unseen n-grams score the same regardless of training size.
    probs = ngram_counts / ngram_counts.sum(axis=0)
    weights = np.log(
        0.99 * probs
        + 0.01 * probs.sum(axis=1, keepdims=True) / max(len(order), 1)
        + 1e-9
    )
    candidates = script_counts >= MIN_SCRIPT_SHARE * letter_counts[order]
    candidates[~candidates.any(axis=1)] = True
    weights = np.rint(weights * _UNITS_PER_NAT).astype(np.int16, order="C")
    return LanguageModel(tuple(names.take(order).to_pylist()), weights, candidates)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text_column: str = "text",
) -> DataFrame:
    """Add single-language ``spans`` (code point offsets) and ``lang_pred``, the language with the most letters.

    ``score`` is that language's share of the letters, weighted by the confidence of each span.
    ``switch_penalty`` is in nats.

    Null texts and texts without letters are labelled ``und``, with score 0 and no spans, as are all
    texts if the model is empty. Long texts are not truncated. Ties go to the language with more
    training text. Duplicate rows get the same result, and existing columns with the output names are
    overwritten. Empty input produces empty output.
    """
    require(
        0 <= switch_penalty <= _MAX_PENALTY,
        f"the switch penalty must be between 0 and {_MAX_PENALTY}",
    )
    if not model.languages:
        return with_struct_fields(
            docs,
            struct(lit(UNDETERMINED), lit(0.0), array()).cast(
                f"struct<{_PREDICTION_SCHEMA}>"
            ),
        )
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    penalty = round(switch_penalty * _UNITS_PER_NAT)
    slice_size = SLICE_SIZE * 4 // max(len(model.languages), 4)
    predict = make_sliced_udf(
        docs.sparkSession,
        lambda texts: _predict(model_bc.value, penalty, texts),
        _PREDICTION_SCHEMA,
        slice_size,
    )
    return with_struct_fields(docs, predict(null_to_empty(text_column)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one partition's feature counts per language: n-gram buckets, followed by letters per script."""
    totals = defaultdict(lambda: np.zeros(NGRAM_BUCKETS + SCRIPT_COUNT))
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = totals[lang.as_py()]
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                words = Words.of(texts)
                encoded = EncodedWords(words.vocabulary)
                freqs = np.bincount(words.codes, minlength=len(words.vocabulary))
                counts[NGRAM_BUCKETS:] += np.bincount(
                    encoded.script, freqs * encoded.letters, SCRIPT_COUNT
                )
                position_weights = np.repeat(freqs.astype(float), encoded.widths)
                for buckets in encoded.ngrams():
                    counts[1:NGRAM_BUCKETS] += np.bincount(
                        buckets, position_weights, NGRAM_BUCKETS
                    )[1:]
    for lang, counts in totals.items():
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(features)),
                "feature": features,
                "count": counts[features],
            }
        )


def _predict(model: LanguageModel, penalty: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    encoded = EncodedWords(words.vocabulary)
    scores = model.word_scores(encoded).take(words.codes, axis=0)
    first_words, labels = find_best_spans(scores, words.bounds, penalty)
    last_words = np.append(first_words, len(scores))[1:] - 1
    text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
    span_letters = np.add.reduceat(encoded.letters[words.codes], first_words)

    span_scores = np.add.reduceat(scores, first_words, dtype=np.int64) / _UNITS_PER_NAT
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    weighted_letters = (
        span_letters * odds[np.arange(len(labels)), labels] / odds.sum(axis=1)
    )
    letters_by_language = np.zeros((len(texts), len(model.languages)))
    np.add.at(letters_by_language, (text_indices, labels), span_letters)
    predictions = letters_by_language.argmax(axis=1)
    total_letters = letters_by_language.sum(axis=1)
    predicted_letters = np.bincount(
        text_indices,
        weighted_letters * (labels == predictions[text_indices]),
        len(texts),
    )

    names = pa.array([*model.languages, UNDETERMINED])
    has_letters = total_letters[text_indices] > 0
    starts, ends = _places(
        texts,
        text_indices[has_letters],
        first_words[has_letters],
        last_words[has_letters],
    )
    spans = to_struct_array(
        start=starts, end=ends, lang=names.take(labels[has_letters])
    )
    return to_struct_array(
        lang_pred=names.take(
            np.where(total_letters > 0, predictions, len(model.languages))
        ),
        score=np.minimum(predicted_letters / np.maximum(total_letters, 1), 1.0),
        spans=to_list_array(
            spans, np.bincount(text_indices[has_letters], minlength=len(texts))
        ),
    )


def _places(
    texts: pa.Array,
    text_indices: np.ndarray,
    first_words: np.ndarray,
    last_words: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Convert each span's batch-level word indices to start and end code point offsets within its text."""
    code_points = np.frombuffer(
        " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    boundaries = np.flatnonzero(
        np.diff((code_points == 0x20) | ((code_points >= 0x09) & (code_points <= 0x0D)))
    )
    widths = pc.utf8_length(texts).to_numpy() + 1
    text_offsets = (widths.cumsum() - widths)[text_indices]
    return (
        boundaries[2 * first_words] - text_offsets,
        boundaries[2 * last_words + 1] - text_offsets,
    )
