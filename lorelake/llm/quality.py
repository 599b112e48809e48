"""Rule-based quality filtering for documents and their hosts.

Rules are evaluated per document. Failures are then aggregated per host, and the rates are shrunk
towards a beta prior fitted to all hosts, so that two bad pages don't block a site but two hundred
do. Each host's result is joined back to its documents. Everything is a DataFrame expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_samp,
    when,
)

from lorelake.functions.arrays import let, total
from lorelake.functions.text import null_to_empty
from lorelake.llm.columns import WORD_PATTERN, split_words
from lorelake.operators.joins import lookup_join
from lorelake.storage.scratch import materialize, materialize_with_metrics

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH = (2.0, 100.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the failure rate above which a host is blocked."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.2
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2, 15)
    max_host_failure_rate: float = 0.5
    host_margin_deviations: float = 2.0

    def failures(self, signals: Column) -> dict[str, Column]:
        """Map each rule name to its failure condition on the output of :func:`compute_text_signals`."""
        n_words, (min_length, max_length) = signals["n_words"], self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * signals["n_repeat_words"]
            > self.max_repeat_percent * n_words,
            "many_symbols": signals["n_symbols"] > self.max_symbols_per_word * n_words,
            "duplicate_lines": signals["n_dup_lines"]
            > self.max_duplicate_line_share * signals["n_lines"],
            "odd_word_length": ~signals["word_chars"].between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class QualityReport:
    """Quality results for a corpus. ``hosts`` has each host's failures per rule, smoothed rate and blocked flag."""

    hosts: DataFrame
    prior: tuple[float, float]
    _judged: DataFrame

    def documents(self) -> DataFrame:
        """Return the passthrough columns, followed by signals, failed rules, host metrics and ``kept``.

        Result columns replace passthrough columns of the same name.
        """
        result_cols = self._judged.drop("row").columns
        passthrough_cols = [
            name
            for name in self._judged.schema["row"].dataType.names
            if name.lower() not in result_cols
        ]
        return self._judged.select(
            *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
        )

    def kept(self) -> DataFrame:
        """Return the unchanged passthrough columns of documents that pass all rules and whose host isn't blocked."""
        return self._judged.filter("kept").select("row.*")


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    host: Column | str = "source",
    carry: Sequence[str] = ("*",),
) -> QualityReport:
    """Evaluate the quality rules for every document and host. For web pages, pass ``host=extract_host("url")``.

    Signals are computed once and materialized with the passthrough columns in ``carry``; leave the
    text column out of ``carry`` if only the results are needed.

    Null text is treated as empty and fails as too short. Long texts are not truncated. Documents
    with a null host are checked against the document rules only. Duplicate rows are each counted
    and returned. A value exactly at a threshold passes. Empty input produces no rows and no hosts.
    """
    with_signals = materialize(
        docs.select(
            struct(*carry).alias("row"),
            coalesce(host).alias("host"),
            compute_text_signals(text).alias("signals"),
        )
    )
    failures = rules.failures(col("signals"))
    any_failed = greatest(*failures.values())

    host_counts = (
        with_signals.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            count_if(any_failed).alias("n_failed"),
            *(count_if(failed).alias(f"n_{name}") for name, failed in failures.items()),
        )
    )
    hosts, prior = _evaluate_hosts(host_counts, rules)

    is_blocked = coalesce("host_blocked", lit(False))
    results = lookup_join(
        with_signals, hosts.select("host", "host_failure_rate", "host_blocked"), "host"
    ).select(
        "row",
        "signals.*",
        array_compact(
            array(*(when(failed, name) for name, failed in failures.items()))
        ).alias("failed_rules"),
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        (~any_failed & ~is_blocked).alias("kept"),
    )
    return QualityReport(hosts, prior, results)


def compute_text_signals(text: Column | str) -> Column:
    """Return a struct of the signals used by the quality rules. Null is treated as empty text.

    The fields count words (``n_words``), their code points (``word_chars``), symbols (``n_symbols``),
    non-blank lines (``n_lines``), those that duplicate an earlier line (``n_dup_lines``), and words
    covered by a 5-gram that occurs more than once in the text (``n_repeat_words``).
    """
    text = null_to_empty(text)

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_sliding_windows(words), _count_words_in_repeats),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def fit_beta_prior(
    mean: float | None, variance: float | None, noise: float | None
) -> tuple[float, float]:
    """Estimate alpha and beta by the method of moments, from the mean and variance of the raw host failure rates.

    ``noise``, the mean of ``1 / n_documents`` over hosts, is the fraction of the maximum possible variance
    due to sampling noise. Lower residual variance means more similar hosts and a stronger prior.
    """
    min_strength, max_strength = PRIOR_STRENGTH
    mean = min(max(0.5 if mean is None else mean, 0.001), 0.999)
    if variance is None or noise == 1:
        strength = min_strength
    else:
        overdispersion = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = max(
            1 / max(overdispersion, 1 / (max_strength + 1)) - 1, min_strength
        )
    return strength * mean, strength * (1 - mean)


def _evaluate_hosts(
    host_counts: DataFrame, rules: QualityRules
) -> tuple[DataFrame, tuple[float, float]]:
    """Fit the prior and block hosts whose raw failure rate and posterior lower bound both exceed the threshold."""
    raw_rate = col("n_failed") / col("n_documents")
    host_counts, moments = materialize_with_metrics(
        host_counts,
        mean=avg(raw_rate),
        variance=var_samp(raw_rate),
        noise=avg(1 / col("n_documents")),
    )
    alpha, beta = fit_beta_prior(**moments)
    effective_count = col("n_documents") + alpha + beta
    rate = (col("n_failed") + alpha) / effective_count
    lower_bound = rate - rules.host_margin_deviations * sqrt(
        rate * (1 - rate) / (effective_count + 1)
    )
    is_blocked = least(raw_rate, lower_bound) > rules.max_host_failure_rate
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_blocked": is_blocked}
    ), (alpha, beta)


def _sliding_windows(words: Column) -> Column:
    def build_window(last_word: Column, start: Column) -> Column:
        return concat_ws(
            " ",
            *(words[start + offset] for offset in range(REPEAT_WINDOW - 1)),
            last_word,
        )

    return transform(F.slice(words, REPEAT_WINDOW, size(words)), build_window)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows, counting overlaps once. Sorting makes duplicates adjacent."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry["window"] == get(sorted_windows, index - 1)["window"]) | (
                entry["window"] == get(sorted_windows, index + 1)["window"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return total(
            transform(
                starts,
                lambda start, index: least(get(starts, index + 1) - start, width),
            )
        )

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        let(let(sort_array(indexed), find_repeat_starts), count_covered_words),
    ).otherwise(0)
