"""Interpolated Kneser-Ney models for toxic and ordinary text, with a shared backoff distribution.

Each class has its own discounted n-gram counts and, below the highest order, its own continuation
counts (Chen and Goodman, 1999). An n-gram that is too rare or too evenly distributed to discriminate
between the classes passes all of its mass to the lower order. The unigram backoff mass of both classes
is pooled into one distribution, so rare n-grams are about equally likely in both and sampling noise
does not affect classification.

The models are materialized tables that grow with the training data. Small models are broadcast; larger
ones are joined with the n-grams of the input texts. Both strategies produce the same likelihoods.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from lorelake.functions.text import fingerprint, null_to_empty
from lorelake.llm.batches import Words, make_sliced_udf, to_struct_array, rebatch_rows
from lorelake.llm.columns import pack_row, unpack_row, with_struct_fields
from lorelake.operators.joins import lookup_join
from lorelake.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    ship_library,
)

CLASSES = ("ordinary", "toxic")
PIECE_LENGTH = 5
# Models with up to this many tokens and n-grams are broadcast. A token is at most 21 bytes.
MAX_BROADCAST_ENTRIES = 500_000

_LIKELIHOODS = ("n_tokens", *(f"log_{name}" for name in CLASSES))
_START = "^"
_SLAB_BYTES = 4 << 20
# Odd multiplier for hashing the token IDs of an n-gram into 64 bits.
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Smoothing:
    """The n-gram ``order``, the absolute ``discount`` and the thresholds for discriminative n-grams.

    An n-gram is discriminative if its count reaches ``min_count``, the ratio of its class rates reaches
    ``min_ratio`` and its G statistic reaches ``min_evidence``. Tokens with a backoff mass below ``min_count``
    get the same shared probability as out-of-vocabulary tokens.
    """

    order: int = 2
    discount: float = 0.75
    min_count: int = 3
    min_evidence: float = 20.0
    min_ratio: float = 4.0


class Table(NamedTuple):
    """Lookup table that maps each of the sorted ``keys`` to one value per class."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, keys: np.ndarray, values: np.ndarray) -> "Table":
        unique_keys, indices = np.unique(keys, return_inverse=True)
        return cls(
            unique_keys,
            np.array(
                [np.bincount(indices, weights, len(unique_keys)) for weights in values]
            ),
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the input ``keys`` found in the table, and their values."""
        indices = (
            pc.index_in(pa.array(keys), pa.array(self.keys)).fill_null(-1).to_numpy()
        )
        return np.flatnonzero(indices >= 0), self.values[:, indices[indices >= 0]]


@dataclass(frozen=True)
class LoadedModels:
    """In-memory form of both models, used for broadcasting.

    ``shared`` holds the backoff probability of each of the ``tokens``, followed by the out-of-vocabulary
    probability. Each entry of ``orders`` holds the per-class discounted mass by n-gram and its total by context.
    """

    tokens: pa.Array
    shared: np.ndarray
    orders: list[tuple[Table, Table]]

    def probabilities(self, tokens: Words) -> np.ndarray:
        """Return the per-class probability of each token given the preceding tokens in its text."""
        vocabulary = pa.concat_arrays([tokens.vocabulary, pa.array([_START])])
        token_ids = (
            pc.index_in(vocabulary, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        ngrams = token_ids[_build_ngrams(tokens, len(self.orders))]
        probs = np.tile(self.shared[ngrams[-1]], (len(CLASSES), 1))
        for size, (ngram_mass, context_mass) in enumerate(self.orders, start=1):
            indices, mass = context_mass.find(_ngram_keys(ngrams[-size:-1]))
            probs[:, indices] *= 1 - mass
            indices, mass = ngram_mass.find(_ngram_keys(ngrams[-size:]))
            probs[:, indices] += mass
        return probs

    def likelihoods(self, texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        lengths = np.diff(tokens.bounds).astype(np.int64)
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        log_sums = [
            np.bincount(text_indices, np.log(probs), len(texts))
            for probs in self.probabilities(tokens)
        ]
        return to_struct_array(
            **dict(zip(_LIKELIHOODS, [lengths, *(log_sums / np.maximum(lengths, 1))]))
        )


@dataclass(frozen=True)
class ClassModels:
    """Both models as DataFrames, with ``entries`` rows in total.

    ``shared`` holds the backoff ``probability`` of each frequent ``token``, and ``rare`` applies to all others.
    ``telling`` holds the discriminative n-grams of each order, with their ``evidence`` and per-class discounted mass.
    """

    shared: DataFrame
    rare: float
    telling: list[DataFrame]
    entries: int

    def with_likelihoods(self, docs: DataFrame, text: str) -> DataFrame:
        """Add ``n_tokens`` and the mean log-probabilities ``log_ordinary`` and ``log_toxic`` (0 if no tokens)."""
        content = make_valid_utf8(null_to_empty(docs[text]))
        if self.entries <= MAX_BROADCAST_ENTRIES:
            models = self.broadcast
            schema = "n_tokens bigint, log_ordinary double, log_toxic double"
            score_udf = make_sliced_udf(
                docs.sparkSession, lambda texts: models.value.likelihoods(texts), schema
            )
            return with_struct_fields(docs, score_udf(content))

        texts = docs.select(
            fingerprint(content).alias("key"), content.alias("text")
        ).distinct()
        joined = lookup_join(
            pack_row(docs, key=fingerprint(content)),
            materialize(self._by_joins(texts)),
            "key",
        )
        return unpack_row(
            joined, struct(*(zeroifnull(name).alias(name) for name in _LIKELIHOODS))
        )

    @cached_property
    def broadcast(self) -> Broadcast[LoadedModels]:
        frequent = self.shared.toArrow()
        ngram_tables = [table.toArrow() for table in self.telling]
        ngrams = [
            pc.split_pattern(table["gram"].combine_chunks(), " ").flatten()
            for table in ngram_tables
        ]
        tokens = pa.concat_arrays(
            [frequent["token"].combine_chunks(), *ngrams]
        ).unique()
        shared = np.append(
            frequent["probability"].to_numpy(),
            np.full(len(tokens) + 1 - len(frequent), self.rare),
        )

        orders = []
        for size, (table, ngram_tokens) in enumerate(
            zip(ngram_tables, ngrams), start=1
        ):
            ids = pc.index_in(ngram_tokens, tokens).to_numpy().reshape(-1, size).T
            mass = np.array([table[name].to_numpy() for name in CLASSES])
            orders.append(
                (
                    Table.summing(_ngram_keys(ids), mass),
                    Table.summing(_ngram_keys(ids[:-1]), mass),
                )
            )
        return self.shared.sparkSession.sparkContext.broadcast(
            LoadedModels(tokens, shared, orders)
        )

    def _by_joins(self, texts: DataFrame) -> DataFrame:
        """Compute the likelihoods of each ``key`` and ``text`` with joins, scoring each distinct n-gram once."""
        order = len(self.telling)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _count_by_text(*zip(*batch), order)
                for batch in rebatch_rows(batches, _SLAB_BYTES)
            )

        counts = materialize(
            texts.mapInArrow(count_ngrams, "key binary, gram string, times bigint")
        )
        probs = lookup_join(
            counts,
            self._probabilities(materialize(counts.select("gram").distinct())),
            "gram",
            "inner",
        )
        means = (F.sum(col("times") * log(name)) / F.sum("times") for name in CLASSES)
        return (
            probs.groupBy("key").agg(F.sum("times"), *means).toDF("key", *_LIKELIHOODS)
        )

    def _probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the per-class probability of the last token of each ``gram`` given its context."""
        probs = lookup_join(
            ngrams.withColumn("token", substring_index("gram", " ", -1)),
            self.shared,
            "token",
        )
        probs = probs.withColumns(
            dict.fromkeys(CLASSES, coalesce("probability", lit(self.rare)))
        )
        interpolated = [
            f"{name} * (1 - zeroifnull(after.{name})) + zeroifnull(kept.{name}) AS {name}"
            for name in CLASSES
        ]
        for size, model_df in enumerate(self.telling, start=1):
            ngram_mass = model_df.select(
                col("gram").alias("ending"), struct(*CLASSES).alias("kept")
            )
            context_mass = model_df.groupBy("context").agg(
                struct(*(F.sum(n).alias(n) for n in CLASSES)).alias("after")
            )
            suffix = substring_index("gram", " ", -size)
            key_columns = {
                "ending": suffix,
                "context": substring_index(suffix, " ", size - 1),
            }
            probs = probs.withColumns(key_columns)
            keys = ngrams.withColumns(key_columns)
            for table, key in (
                (ngram_mass, "ending"),
                (materialize(context_mass), "context"),
            ):
                probs = lookup_join(probs, table, key, keys_from=keys)
            probs = materialize(probs.selectExpr("gram", *interpolated))
        return probs


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric subwords, so that inflected forms share their first token.

    ``Worthless!`` becomes ``worth`` and ``+less``. Each distinct word is tokenized only once.
    """
    words = Words.of(texts)
    normalized = pc.utf8_lower(words.vocabulary)
    for pattern, replacement in (
        (r"[^\pL\pM\pN]+", " "),
        (f"[^ ]{{{PIECE_LENGTH}}}", r"\0 +"),
        (r"\+( |$)", ""),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    subwords = Words.of(normalized)
    word_tokens = pa.ListArray.from_arrays(
        subwords.bounds.astype(np.int32), subwords.codes
    ).take(words.codes)
    return Words(
        subwords.vocabulary,
        word_tokens.flatten().to_numpy(),
        word_tokens.offsets.to_numpy()[words.bounds],
    )


def fit_class_models(examples: DataFrame, smoothing: Smoothing) -> ClassModels:
    """Fit both models from the ``is_toxic`` and ``text`` columns."""
    ship_library(examples.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_by_class(*zip(*batch), smoothing.order)
            for batch in rebatch_rows(batches, _SLAB_BYTES)
        )

    partials = examples.select("is_toxic", "text").mapInArrow(
        count_ngrams, "gram string, ordinary bigint, toxic bigint"
    )
    ngram_tables, entries = [], 0
    for size in range(smoothing.order, 0, -1):
        counts = materialize(
            partials.groupBy("gram").agg(*(F.sum(name).alias(name) for name in CLASSES))
        )
        selected, selected_count = materialize_counted(
            _select_discriminative_ngrams(counts, size, smoothing)
        )
        ngram_tables = [selected, *ngram_tables]
        entries = entries + selected_count
        continuations = (least(name, lit(1)).alias(name) for name in CLASSES)
        partials = counts.select(
            substring_index("gram", " ", 1 - size).alias("gram"), *continuations
        )

    discounts = sum(least(name, lit(smoothing.discount)) for name in CLASSES)
    backoff_mass = (
        when(col("evidence").isNull(), sum(map(col, CLASSES)))
        .otherwise(discounts)
        .alias("mass")
    )
    is_rare = col("mass") < smoothing.min_count
    tokens, metrics = materialize_with_metrics(
        lookup_join(counts, ngram_tables[0].select("gram", "evidence"), "gram").select(
            col("gram").alias("token"), backoff_mass
        ),
        known=count("*"),
        mass=zeroifnull(F.sum("mass")),
        rare=count_if(is_rare),
        rare_mass=zeroifnull(F.sum(when(is_rare, col("mass")))),
    )

    # Apply add-one smoothing over the known tokens plus a single out-of-vocabulary token.
    total = metrics["mass"] + metrics["known"] + 1
    shared = tokens.filter(~is_rare).select(
        "token", ((col("mass") + 1) / total).alias("probability")
    )
    rare_prob = (metrics["rare_mass"] / (metrics["rare"] + 1) + 1) / total
    return ClassModels(
        shared, rare_prob, ngram_tables, entries + metrics["known"] - metrics["rare"]
    )


def _count_by_class(
    is_toxic: tuple[bool, ...], texts: tuple[str, ...], order: int
) -> pa.RecordBatch:
    """Compute per-class document frequencies of n-grams, so that repetition within a text adds no evidence."""
    counts, vocabulary = _count_encoded_ngrams(texts, order)
    counts = counts.append_column(
        "toxic", pa.array(np.array(is_toxic, np.int64)[counts["owner"].to_numpy()])
    )
    sums = counts.group_by(_places(order), use_threads=False).aggregate(
        [("toxic", "sum"), ("toxic", "count")]
    )
    toxic = sums["toxic_sum"].to_numpy()
    total = sums["toxic_count"].to_numpy()
    return pa.record_batch(
        {
            "gram": _decode_ngrams(sums, vocabulary, order),
            "ordinary": total - toxic,
            "toxic": toxic,
        }
    )


def _count_by_text(
    keys: tuple[bytes, ...], texts: tuple[str, ...], order: int
) -> pa.RecordBatch:
    counts, vocabulary = _count_encoded_ngrams(texts, order)
    text_keys = pa.array(keys, pa.binary()).take(counts["owner"].to_numpy())
    freqs = counts["count_all"].to_numpy()
    return pa.record_batch(
        {
            "key": text_keys,
            "gram": _decode_ngrams(counts, vocabulary, order),
            "times": freqs,
        }
    )


def _count_encoded_ngrams(
    texts: tuple[str, ...], order: int
) -> tuple[pa.Table, pa.Array]:
    """Return n-gram counts by text index (``owner``), with one token ID column per position, and the vocabulary."""
    tokens = tokenize(pa.array(texts, pa.string()))
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(tokens.bounds)
    )
    ngrams = pa.table(
        [*_build_ngrams(tokens, order), text_indices], [*_places(order), "owner"]
    )
    counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts, pa.concat_arrays([tokens.vocabulary, pa.array([_START])])


def _decode_ngrams(ngrams: pa.Table, vocabulary: pa.Array, order: int) -> pa.Array:
    return pc.binary_join_element_wise(
        *(vocabulary.take(ngrams[column].to_numpy()) for column in _places(order)), " "
    )


def _places(order: int) -> list[str]:
    return list(map(str, range(order)))


def _select_discriminative_ngrams(
    counts: DataFrame, size: int, smoothing: Smoothing
) -> DataFrame:
    """Return the discriminative n-grams with their G statistic (``evidence``) and per-class discounted rates."""
    ngrams = counts.withColumn("context", substring_index("gram", " ", size - 1))
    contexts = materialize(
        ngrams.groupBy("context").agg(
            *(F.sum(name).alias(f"all_{name}") for name in CLASSES)
        )
    )
    freqs = [col(name) for name in CLASSES]
    totals = [col(f"all_{name}") for name in CLASSES]

    def g_test_term(observed: Column, total: Column) -> Column:
        return when(
            observed > 0, observed * log(observed / total * sum(totals) / sum(freqs))
        ).otherwise(0)

    def rate(observed: Column, total: Column) -> Column:
        return greatest(observed, lit(0)) / greatest(total, lit(1))

    rates = list(map(rate, freqs, totals))
    candidates = lookup_join(
        ngrams.filter(sum(freqs) >= smoothing.min_count), contexts, "context", "inner"
    )
    candidates = candidates.withColumn(
        "evidence", 2 * sum(map(g_test_term, freqs, totals))
    )
    meets_min_ratio = greatest(*rates) >= smoothing.min_ratio * least(*rates)
    discounted = (
        rate(n - smoothing.discount, total).alias(name)
        for n, total, name in zip(freqs, totals, CLASSES)
    )
    selected = candidates.filter(
        meets_min_ratio & (col("evidence") >= smoothing.min_evidence)
    )
    return selected.select("gram", "context", "evidence", *discounted)


def _build_ngrams(tokens: Words, order: int) -> np.ndarray:
    """Return a matrix of token IDs in which each column is the n-gram ending at that token.

    Texts are left-padded with a start token whose ID is the vocabulary size.
    """
    positions = np.arange(len(tokens.codes)) - np.repeat(
        tokens.bounds[:-1], np.diff(tokens.bounds)
    )
    start_id = len(tokens.vocabulary)
    return np.array(
        [
            np.where(positions >= lag, np.roll(tokens.codes, lag), start_id)
            for lag in reversed(range(order))
        ]
    )


def _ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    keys = np.zeros(ngrams.shape[1], np.uint64)
    for token_ids in ngrams:
        keys = keys * _MIX + token_ids.astype(np.uint64)
    return keys
