"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

The approach follows external-memory language model estimation (Heafield et al., 2013). An external sort
of all word windows yields exact counts of frequent phrases. In prefix order, a phrase follows its prefixes
and immediately precedes its extensions; in suffix order, the same holds for suffixes. Both sorted streams
are scanned sequentially and then merge-joined, so no count requires a hash table lookup.

Work is range-partitioned on the sort order to handle skew. A word or passage that makes up a third of the
corpus is spread over many tasks, and only its partial counts are combined.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    rand,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lorelake.functions.text import null_to_empty
from lorelake.llm.batches import to_list_array, rebatch_rows
from lorelake.llm.sorted_runs import PHRASE_DELIMITERS, Block, Run
from lorelake.operators.ordinals import with_position, with_position_in_group
from lorelake.session import run_concurrently
from lorelake.storage.scratch import materialize, materialize_counted, ship_library

UNKNOWN_LANGUAGE = "und"

_BLOCKS = pa.schema(
    {
        "range": pa.int64(),
        "lot": pa.int64(),
        **dict.fromkeys(Block._fields, pa.binary()),
    }
)
_SAMPLES_PER_RANGE = 64
_SAMPLE_BYTES = 96


@dataclass(frozen=True)
class SortLayout:
    """Tuning options that control per-task memory use. They do not affect results.

    Each sorted run and each range partition holds the windows of about ``run_bytes`` of text. A pass splits
    a run into at most ``fan_out`` ranges, so blocks stay large and a larger corpus takes more passes. At most
    ``max_ranges`` range bounds are broadcast, each a few words long. Sorted counts are scanned in pages of
    ``page_rows`` phrases.
    """

    run_bytes: int = 8 << 20
    fan_out: int = 256
    max_ranges: int = 1 << 20
    page_rows: int = 100_000


def mine_collocations(
    documents: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    nested_percent: int = 100,
    top: int | None = 2000,
    layout: SortLayout = SortLayout(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the ``top`` collocations per language, or all of them if ``top`` is None.

    The output columns are lang, rank, phrase, a, l, r, n, score and cut.

    A candidate has two to ``max_words`` words and occurs ``a`` times (at least ``min_count``) among the ``n``
    words of its language. When it is split after ``cut`` words, its parts occur ``l`` and ``r`` times and its
    score is exactly ``1000 * a * n // (l * r)``. The lowest-scoring split is used, with ties going to the first.
    A candidate is dropped if a longer one contains it and has at least ``nested_percent`` percent of its
    occurrences. Phrases are ranked by score, then by ``a``, then in byte order. See :func:`count_phrases` for
    the counting rules and edge cases.
    """
    counts = count_phrases(documents, max_words, min_count, layout, text, lang)
    phrases = counts.filter(size("words") > 0)
    prefixes, suffixes = run_concurrently(
        documents.sparkSession,
        lambda: _add_prefix_and_extension_counts(phrases, max_words, layout).toDF(
            "lang", "words", "a", "firsts", "followed"
        ),
        lambda: _reverse_phrases(
            _add_prefix_and_extension_counts(
                _reverse_phrases(phrases), max_words, layout
            )
        ),
    )
    suffixes = suffixes.selectExpr(
        "lang", "words", "reverse(parts) AS rests", "extension AS preceded"
    )
    joined = prefixes.join(suffixes.hint("merge"), ["lang", "words"])
    non_nested = joined.filter(
        _to_decimal(greatest("followed", "preceded")) * 100
        < _to_decimal(col("a")) * nested_percent
    )

    def score_split(left_count: Column, index: Column) -> Column:
        right_count = col("rests")[index]
        score = call_function(
            "div",
            _to_decimal(col("a")) * col("n") * 1000,
            _to_decimal(left_count) * right_count,
        )
        return struct(
            score.alias("score"),
            (index + 1).alias("cut"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    word_totals = counts.filter(size("words") == 0).selectExpr("lang", "count AS n")
    min_split = array_min(transform("firsts", score_split)).alias("weakest")
    candidates = non_nested.join(materialize(word_totals), "lang").select(
        "*", array_join("words", " ").alias("phrase"), min_split
    )
    candidates = materialize(candidates.select("lang", "phrase", "a", "n", "weakest.*"))
    ranked = with_position_in_group(
        candidates, ["lang"], [desc("score"), desc("a"), "phrase"], "rank"
    )
    top_phrases = ranked if top is None else ranked.filter(col("rank") <= top)
    return top_phrases.selectExpr(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "bigint(cut) AS cut"
    )


def count_phrases(
    documents: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    layout: SortLayout = SortLayout(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Count n-grams of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    The output has ``lang``, ``words`` and an exact ``count``. The row with empty ``words`` holds the language's
    total word count. ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span
    a line break or any of ``.,;:!?``. Overlapping occurrences and duplicate rows are all counted.

    A null language becomes ``und``. Null and empty texts have no words, and text is never truncated.
    Other columns are ignored. Empty input produces empty output.
    """
    if max_words < 2 or min_count < 1 or layout.fan_out < 2:
        raise ValueError(
            "max_words and fan_out must be at least 2, and min_count at least 1"
        )
    ship_library(documents.sparkSession)
    texts = documents.select(
        coalesce(documents[lang].cast("string"), lit(UNKNOWN_LANGUAGE))
        .cast("binary")
        .alias("lang"),
        null_to_empty(documents[text]).cast("binary").alias("text"),
    )

    def count_prefixes(blocks: pa.Table) -> pa.Table:
        return _merged(blocks).prefix_counts(min_count)

    ranges = _range_partition_windows(texts, max_words, layout).groupBy("range")
    counts = (
        ranges.applyInArrow(count_prefixes, "path array<binary>, count bigint")
        .groupBy("path")
        .agg(F.sum("count"))
    )
    counts = counts.toDF("path", "count").filter(col("count") >= min_count)
    words = F.slice("path", 2, max_words).cast("array<string>").alias("words")
    return materialize(
        counts.select(col("path")[0].cast("string").alias("lang"), words, "count")
    )


def _range_partition_windows(
    texts: DataFrame, max_words: int, layout: SortLayout
) -> DataFrame:
    """Partition word windows into blocks, each within one ``range``. Every pass subdivides ranges by the fan-out."""
    sampled_bounds = _sample_range_bounds(texts, max_words, layout)
    strides = [1]
    while strides[0] * layout.fan_out <= len(sampled_bounds):
        strides.insert(0, strides[0] * layout.fan_out)
    bounds = texts.sparkSession.sparkContext.broadcast(sampled_bounds)

    def partition_run(run: Run, start: int, stride: int, run_id: str) -> pa.Table:
        split_keys = bounds.value[
            start + stride - 1 : start + stride * layout.fan_out - 1 : stride
        ].to_pylist()
        salt = xxhash.xxh32_intdigest(run_id.encode())
        rows = [
            {"range": start + index * stride, "lot": salt, **block._asdict()}
            for index, block in run.cut(split_keys)
        ]
        return pa.Table.from_pylist(rows, _BLOCKS)

    def build_initial_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index, rows in enumerate(rebatch_rows(batches, layout.run_bytes)):
            run_id = f"{TaskContext.get().partitionId()}:{index}"
            yield from partition_run(
                Run.merged([Run.of_texts(*zip(*rows), max_words)]),
                0,
                strides[0],
                run_id,
            ).to_batches()

    def repartition_blocks(blocks: DataFrame, stride: int) -> DataFrame:
        def partition_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            return partition_run(
                _merged(group), key[0].as_py(), stride, f"{key[0]}:{key[1]}"
            )

        return (
            blocks.withColumn("lot", col("lot") % (stride * layout.fan_out))
            .groupBy("range", "lot")
            .applyInArrow(partition_group, blocks.schema)
        )

    blocks = texts.mapInArrow(build_initial_blocks, from_arrow_schema(_BLOCKS))
    for stride in strides[1:]:
        blocks = repartition_blocks(blocks, stride)
    return blocks


def _sample_range_bounds(
    texts: DataFrame, max_words: int, layout: SortLayout
) -> pa.Array:
    """Estimate balanced range partition bounds by sampling word windows at regular intervals in the texts."""
    interval = max(layout.run_bytes // _SAMPLES_PER_RANGE, 1)
    text_length = F.length("text")
    offsets = texts.withColumn("start", floor(rand(0) * interval) + 1).filter(
        col("start") <= text_length
    )
    offsets = offsets.withColumn(
        "start", explode(sequence("start", text_length.cast("bigint"), lit(interval)))
    )

    # Wrap around to the start of the text so the first word, which has no preceding separator, can be sampled.
    substrings = (
        substring("text", start, _SAMPLE_BYTES).cast("string")
        for start in (col("start").cast("int"), 1)
    )
    snippet = translate(
        concat_ws("\n", *substrings), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.slice(
        split(
            regexp_extract(
                snippet, f"[ \t{PHRASE_DELIMITERS}]+([^{PHRASE_DELIMITERS}]*)", 1
            ),
            "[ \t]+",
        ),
        1,
        max_words,
    )
    window = concat(
        array(substring("lang", 1, _SAMPLE_BYTES)), words.cast("array<binary>")
    )
    samples, sample_count = materialize_counted(offsets.select(window.alias("window")))
    if sample_count < _SAMPLES_PER_RANGE:
        return pa.array([], pa.list_(pa.binary()))
    stride = max(_SAMPLES_PER_RANGE, sample_count // layout.max_ranges + 1)
    bounds = with_position(samples, ["window"], "place").filter(
        col("place") % stride == 0
    )
    return bounds.toArrow().sort_by("place")["window"].combine_chunks()


def _merged(blocks: pa.Table) -> Run:
    return Run.merged(
        [
            Run.of_block(Block(**block))
            for block in blocks.select(Block._fields).to_pylist()
        ]
    )


def _add_prefix_and_extension_counts(
    phrases: DataFrame, max_words: int, layout: SortLayout
) -> DataFrame:
    """Return multi-word phrases with their prefix counts (``parts``) and highest ``extension`` count.

    The prefixes of each page's first phrase are prepended to that page so pages can be scanned independently.
    """
    numbered = with_position(phrases, ["lang", "words"], "place", 0)
    page = expr(f"place DIV {layout.page_rows}").alias("page")
    prefix = explode(
        transform("words", lambda _, length: F.slice("words", 1, length))
    ).alias("words")
    page_prefixes = numbered.filter(col("place") % layout.page_rows == 0).select(
        page, "lang", prefix
    )
    pages = numbered.select(page, "*").unionByName(
        page_prefixes.join(numbered.hint("merge"), ["lang", "words"])
    )

    def scan_page(rows: pa.Table) -> pa.Table:
        return _scan_sorted_phrases(
            rows.sort_by("place").select(["lang", "words", "count"]), max_words
        )

    output_schema = "lang string, words array<string>, count bigint, parts array<bigint>, extension bigint"
    scanned = (
        pages.groupBy("page")
        .applyInArrow(scan_page, output_schema)
        .filter(size("words") > 1)
    )
    return scanned.groupBy("lang", "words").agg(
        *(F.max(name).alias(name) for name in ("count", "parts", "extension"))
    )


def _scan_sorted_phrases(page: pa.Table, max_words: int) -> pa.Table:
    """Compute prefix and extension counts for a sorted page by tracking the last phrase seen of each length."""
    lengths = pc.list_value_length(page["words"]).to_numpy()
    counts = page["count"].to_numpy()
    prefix_counts = np.zeros((len(page), max_words - 1), np.int64)
    extension_counts = np.zeros(len(page), np.int64)
    for length in range(1, max_words):
        prefix_indices = np.maximum.accumulate(
            np.where(lengths == length, np.arange(len(page)), 0)
        )
        prefix_counts[:, length - 1] = counts[prefix_indices]
        np.maximum.at(
            extension_counts,
            prefix_indices[lengths == length + 1],
            counts[lengths == length + 1],
        )
    proper_prefix_counts = to_list_array(
        prefix_counts[np.arange(1, max_words) < lengths[:, None]], lengths - 1
    )
    return page.append_column("parts", proper_prefix_counts).append_column(
        "extension", pa.array(extension_counts)
    )


def _reverse_phrases(phrases: DataFrame) -> DataFrame:
    return phrases.withColumn("words", reverse("words"))


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(38,0)")
