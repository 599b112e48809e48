"""Substring matching of dictionary terms using equi-joins, for dictionaries of any size.

Each term is indexed by an anchor, the hash of its first 1, 2, 4, 8 or 16 bytes, and an anchor
stores only the lengths of its terms. Anchors are looked up at each position of a text, and candidate
substrings of those lengths are extracted and joined to the terms. The cost per text therefore depends
on the number of distinct term lengths for a prefix, not on how many terms share it.

Matching runs on UTF-8 bytes, where a substring can be sliced in constant time and a match can never
begin or end inside a character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lorelake.operators import kernels
from lorelake.operators.joins import lookup_join, apply_bloom_filter
from lorelake.operators.sizing import estimate_task_count, is_broadcastable
from lorelake.storage.scratch import materialize, materialize_with_metrics

ANCHOR_WIDTHS = (1, 2, 4, 8, 16)


def find_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Find every occurrence of a term in a text, including overlapping matches and matches inside words.

    ``texts`` must be unique on ``text`` and ``terms`` on ``term``. Both are read more than once, so
    pass materialized or cheap DataFrames. The result has their other columns, ``term``, and the
    match's byte offsets ``start`` and ``end`` (exclusive).
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    encoded = texts.filter(col("text") != "").select(
        *passthrough_cols, col("text").cast("binary").alias("_bytes")
    )
    encoded = encoded.repartition(estimate_task_count(texts), "_bytes")
    anchors = _build_anchors(terms)

    def extract_substrings(candidates: DataFrame) -> DataFrame:
        end = col("start") + col("_size")
        substring = _slice_bytes(col("_size")).cast("string")
        return candidates.filter(end <= length("_bytes")).select(
            *passthrough_cols, "start", end.alias("end"), substring.alias("term")
        )

    if is_broadcastable(terms):
        candidates = (
            _build_probes(encoded)
            .join(broadcast(anchors), "_anchor")
            .withColumn("_size", explode("_sizes"))
        )
        return extract_substrings(candidates).join(broadcast(terms), "term")

    # Shuffle the probes without their text, and join it back only for those that match an anchor.
    encoded = encoded.withColumn("_text", xxhash64("_bytes"))
    anchors, metrics = materialize_with_metrics(
        anchors, shortest=zeroifnull(F.min(array_min("_sizes")))
    )
    probes = apply_bloom_filter(
        _build_probes(encoded, metrics["shortest"]).select("_text", "start", "_anchor"),
        ["_anchor"],
        anchors,
    )
    hits = (
        lookup_join(probes, anchors, "_anchor", "inner")
        .select("_text", "start", explode("_sizes").alias("_size"))
        .groupBy("_text")
        .agg(collect_set(struct("start", "_size")).alias("_places"))
    )
    candidates = encoded.join(hits.hint("merge"), "_text").select(
        *passthrough_cols, "_bytes", inline("_places")
    )
    return lookup_join(
        materialize(extract_substrings(candidates)), terms, "term", "inner"
    )


def find_mentions(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Find the non-overlapping mentions in each text, preferring longer terms.

    ``texts`` has ``text`` and its fingerprint ``key``, and ``terms`` has ``term`` and its ``value``.
    The result has each ``key`` with ``mentions``: every value once, with the term of its leftmost
    mention, from left to right. Matches are sorted and streamed, so time is nearly linear in
    their number, and memory in the length of one text.
    """
    matches = find_terms(texts, terms).select("key", "term", "start", "end", "value")
    by_text = matches.repartition(estimate_task_count(texts), "key")
    ordered = by_text.sortWithinPartitions("key", -length("term"), "term", "start")
    return ordered.mapInArrow(
        kernels.first_mentions, from_arrow_schema(kernels.MENTIONS_SCHEMA)
    )


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the ``values`` of each text's non-overlapping whole-word matches, preferring most words, then leftmost.

    ``texts`` has ``text`` and its fingerprint ``key``, and ``phrases`` has ``phrase`` and its ``value``.
    In both, words are separated by single spaces.
    """

    def pad_words(col_name: str) -> Column:
        """Pad each word with its own space on both sides so that adjacent phrases don't overlap."""
        return concat(lit(" "), replace(col(col_name), lit(" "), lit("  ")), lit(" "))

    terms = phrases.select(
        pad_words("phrase").alias("term"),
        "value",
        F.size(split("phrase", " ")).alias("words"),
    )
    matches = find_terms(
        texts.withColumn("text", pad_words("text")), terms
    ).repartition(estimate_task_count(texts), "key")
    ordered = matches.sortWithinPartitions("key", desc("words"), "start")
    spans = ordered.select(
        "key", concat_ws("-", "start", "end").alias("span"), "start", "end", "value"
    )
    accepted = spans.mapInArrow(
        kernels.first_mentions, from_arrow_schema(kernels.MENTIONS_SCHEMA)
    )
    return accepted.selectExpr("key", "mentions.value AS values")


def find_substring_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct pairs from two single-column sets of values in which either contains the other."""

    def find_contained(texts: DataFrame, terms: DataFrame) -> DataFrame:
        (text_col,), (term_col,) = texts.columns, terms.columns
        matches = find_terms(
            texts.withColumn("text", col(text_col)), terms.toDF("term")
        )
        return matches.select(text_col, col("term").alias(term_col))

    return (
        find_contained(left, right).unionByName(find_contained(right, left)).distinct()
    )


def _slice_bytes(size: Column) -> Column:
    return F.substring("_bytes", col("start") + 1, size)


def _build_anchors(terms: DataFrame) -> DataFrame:
    size = octet_length("term")
    width = coalesce(*(when(size >= width, width) for width in reversed(ANCHOR_WIDTHS)))
    anchor = xxhash64(F.substring(col("term").cast("binary"), 1, width))
    return (
        terms.filter(size > 0)
        .groupBy(anchor.alias("_anchor"))
        .agg(collect_set(size).alias("_sizes"))
    )


def _build_probes(encoded: DataFrame, min_term_bytes: int = 0) -> DataFrame:
    widths = [
        width
        for width in ANCHOR_WIDTHS
        if 2 * width > min(min_term_bytes, ANCHOR_WIDTHS[-1])
    ]
    return (
        encoded.withColumn("_width", explode(lit(widths)))
        .filter(col("_width") <= length("_bytes"))
        .withColumn(
            "start", explode(sequence(lit(0), length("_bytes") - col("_width")))
        )
        .withColumn("_anchor", xxhash64(_slice_bytes(col("_width"))))
    )
