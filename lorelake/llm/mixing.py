"""Mix sources to target weights, with a cap on the number of epochs per source.

Targets are computed by capped water-filling. Each source contributes all of its documents for every
full epoch, and a seeded sample for the final partial epoch. Everything is a DataFrame expression, and
neither the sources nor the documents of one source need to fit in a single task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lorelake.llm.columns import null_safe_join_key, pack_row, split_words
from lorelake.operators.joins import lookup_join
from lorelake.operators.ordinals import with_position
from lorelake.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Assign weights by source name. ``others`` is the default for unlisted sources, including null."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source") == name, float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(others))))

    return add_weights


def cyclic_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_position(sources, [asc_nulls_last("source")], "place", start=0)
        weight_array = array(*(lit(float(weight)) for weight in weights))
        return numbered.withColumn(
            "weight", weight_array[col("place") % len(weights)]
        ).drop("place")

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Sampling plan that determines how many times each document appears in the mixed corpus."""

    _plan: DataFrame
    _sizes: DataFrame
    _rows: DataFrame

    def sources(self) -> DataFrame:
        """Return each source with its size, weight and target word count."""
        return self._plan.select("source", "source_size", "weight", "target")

    def allocation(self) -> DataFrame:
        """Return each document's ID, ``size``, source totals, ``repeats`` and sampled word count (``taken``)."""
        sampled_words = (col("repeats") * col("size")).alias("taken")
        allocated = self._with_repeats(self._sizes.drop("source"))
        return allocated.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "repeats",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one unchanged copy of an input row for each time it is sampled."""
        copies = explode(array_repeat(lit(True), "repeats"))
        return self._with_repeats(self._rows).select("row", copies).select("row.*")

    def _with_repeats(self, docs: DataFrame) -> DataFrame:
        in_partial_epoch = (col("draw") <= col("last_draw")) | (
            col("draw") == col("closing_draw")
        )
        repeats = col("epochs") + when(in_partial_epoch, 1).otherwise(0)
        return lookup_join(docs, self._plan, "key", "inner").withColumn(
            "repeats", repeats
        )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    max_epochs: int = 3,
    budget_share: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Plan a mixture of ``budget_share`` times the corpus word count, using each document at most ``max_epochs`` times.

    A source deviates from its target by at most half a document, and usually by far less. Sampling is
    deterministic and depends only on IDs, sizes and ``seed``. If every source reaches its cap, the
    remaining budget is unused.

    Null and empty texts have size 0, and long texts are not truncated. Null is treated as a source of
    its own. Sources with no words or no positive weight are excluded. Rows of a source that share an
    ID, including a null ID, get the same repeat count. Other columns are passed through regardless of
    their names. Empty input produces empty output.
    """
    sampling_keys = {
        "key": null_safe_join_key(docs[source_column]),
        "draw": xxhash64(lit(seed), docs[id_column]),
    }
    sizes, doc_count = materialize_counted(
        pack_row(
            docs,
            doc_id=docs[id_column],
            source=docs[source_column],
            size=size(split_words(text_column)).cast("bigint"),
            **sampling_keys
        ).drop("row")
    )
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = allocate_capped_budget(
        weighting(sources), max_epochs, budget_share
    ).withColumn("key", null_safe_join_key(col("source")))

    target_words = F.round("target").cast("bigint")
    epochs = zeroifnull(floor(try_divide(target_words, "source_size"))).cast("int")
    targets = targets.withColumns(
        {"epochs": epochs, "rest": target_words - epochs * col("source_size")}
    )
    partial_epoch = _sample_partial_epoch(
        sizes.filter("size > 0"),
        doc_count,
        targets.select("key", "rest").filter("rest > 0"),
    )
    return Mixture(
        materialize(targets.join(partial_epoch, "key", "left")),
        sizes,
        pack_row(docs, **sampling_keys),
    )


def allocate_capped_budget(
    sources: DataFrame, max_epochs: float, budget_share: float = 1.0
) -> DataFrame:
    """Add each source's ``target``: its share of the budget by ``weight``, up to its cap.

    Excess budget from capped sources is redistributed among the others until none exceeds its cap.
    Each iteration runs one aggregation and clamps all over-cap sources at once.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    sources, totals = materialize_with_metrics(
        sources, words=F.sum("source_size"), weight=F.sum(weight)
    )
    budget = budget_share * (totals["words"] or 0)
    words_per_weight = 0.0
    capped_words = 0.0
    uncapped_weight = totals["weight"]
    capped_count = 0
    prev_capped_count = -1
    while uncapped_weight and capped_count > prev_capped_count:
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_capped_count = capped_count
        exceeds_cap = words_per_weight * weight > cap
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, cap).otherwise(0.0)),
            F.sum(when(~exceeds_cap, weight)),
        ).first()
    return sources.withColumn("target", least(words_per_weight * weight, cap))


def _sample_partial_epoch(
    sizes: DataFrame, doc_count: int, budgets: DataFrame
) -> DataFrame:
    """Sample documents to fill each source's remaining word budget (``rest``).

    Documents are selected in hash (``draw``) order while they fit, up to the cutoff ``last_draw``. The
    cutoff is located first among about sqrt(doc_count) hash buckets, then among the documents of one
    bucket. The remaining document that most reduces the gap, if any, is added as ``closing_draw``.
    """
    bucketed = sizes.withColumn(
        "range", shiftright("draw", 63 - doc_count.bit_length() // 2)
    )
    cutoff_bucket = lookup_join(
        bucketed,
        _find_first_overflow(bucketed, budgets, "range"),
        ["key", "range"],
        "inner",
    )
    cutoff_bucket = materialize(cutoff_bucket.select("key", "draw", "size", "rest"))
    cutoffs = _find_first_overflow(
        cutoff_bucket, cutoff_bucket.select("key", "rest").distinct(), "draw"
    ).withColumnRenamed("draw", "stop")

    unselected = lookup_join(sizes, cutoffs, "key", "inner").filter("draw >= stop")
    best_fit = F.min(struct(F.abs(col("size") - col("rest")).alias("miss"), "draw"))
    best_by_source = unselected.groupBy("key", "stop", "rest").agg(
        best_fit.alias("best")
    )
    return best_by_source.selectExpr(
        "key",
        "try_subtract(stop, 1) AS last_draw",
        "if(best.miss < rest, best.draw, NULL) AS closing_draw",
    )


def _find_first_overflow(
    sizes: DataFrame, budgets: DataFrame, order_column: str
) -> DataFrame:
    """Find, per source, the first ``order_column`` value at which the running word count exceeds ``rest``.

    The returned ``rest`` is the budget remaining just before that value.
    """
    word_counts = (
        sizes.groupBy("key", order_column)
        .agg(F.sum("size").alias("words"))
        .join(budgets, "key")
    )
    running_total = F.sum("words").over(Window.partitionBy("key").orderBy(order_column))
    remaining = word_counts.withColumn(
        "rest", col("rest") - running_total + col("words")
    )
    return materialize(
        remaining.filter("rest >= 0 AND rest < words").select(
            "key", order_column, "rest"
        )
    )
