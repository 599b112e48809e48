"""Measure vocabulary divergence between sources of the same language using exact integer arithmetic.

Texts are tokenized with one ``bytes.translate`` and one ``bytes.split``, and terms are counted per document.
Only nonzero counts are shuffled; the contribution of absent terms is computed in closed form.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lorelake.functions.text import null_to_empty
from lorelake.llm.batches import rebatch_rows
from lorelake.operators.joins import lookup_join
from lorelake.storage.scratch import materialize, ship_library

# Shares (smoothed relative frequencies) are fixed-point integers in parts per billion.
SCALE = 1_000_000_000
SOURCES_PER_TILE = 32
TERMS_PER_TILE = 30_000

# Translation table that lowercases A-Z, keeps a-z and non-ASCII bytes, and maps all other bytes to a space.
_TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
_SLAB_BYTES = 64 << 20
_GROUP = ["lang", "source"]
_COUNTS = pa.schema(
    {
        **dict.fromkeys([*_GROUP, "term"], pa.string()),
        "count": pa.int64(),
        "holders": pa.int64(),
    }
)


@dataclass(frozen=True)
class SourceProfiles:
    """Term counts per (language, source) group, and the divergence reports derived from them.

    ``counts`` has one row per retained ``term`` that a group uses, with its ``count`` and ``lang_count``.
    ``groups`` has one row per group, with the ``total`` and ``lang_total`` of these counts and the language's
    ``vocabulary`` size. A term's Laplace-smoothed share is ``1 + SCALE * (count + 1) // (total + vocabulary)``,
    and the chi-squared divergence of a share ``p`` from a share ``q`` is ``(p - q) ** 2 // q``.
    """

    counts: DataFrame
    groups: DataFrame

    def pairs(self) -> DataFrame:
        """Compute the divergence of each group from every ``other`` source in its language.

        ``value`` is the sum over all retained terms, or 0 if there are none. ``rank`` orders by ``value``
        descending, then by ``other``.
        """
        lang_window = Window.partitionBy("lang")
        groups = materialize(
            self.groups.select(
                *_GROUP,
                "total",
                "vocabulary",
                (row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
                ceil(F.count("*").over(lang_window) / SOURCES_PER_TILE)
                .cast("int")
                .alias("sides"),
                (floor(col("vocabulary") / TERMS_PER_TILE) + 1)
                .cast("int")
                .alias("lanes"),
            )
        )
        common_cols = ("lang", "number", "sides", "vocabulary")
        term_shares = lookup_join(self.counts, groups, _GROUP, "inner").select(
            *common_cols,
            "term",
            _share(col("count"), "total").alias("p"),
            pmod(F.hash("term"), "lanes").alias("lane"),
        )
        default_shares = groups.select(
            *common_cols,
            lit(None),
            _share(lit(0), "total"),
            explode(sequence(lit(0), col("lanes") - 1)),
        )
        block_id = floor(col("number") / SOURCES_PER_TILE).cast("int")
        replicated = term_shares.union(default_shares).withColumn(
            "partner", explode(sequence(lit(0), col("sides") - 1))
        )
        tiled = replicated.withColumns(
            {"low": least(block_id, "partner"), "high": greatest(block_id, "partner")}
        )
        tiles = tiled.withColumn("is_low", block_id == col("low")).drop(
            "sides", "partner"
        )
        sums = tiles.groupBy("lang", "low", "high", "lane").applyInArrow(
            _compute_tile_sums,
            "lang string, number int, other_number int, value bigint",
        )
        sums = sums.groupBy("lang", "number", "other_number").agg(
            F.sum("value").alias("value")
        )
        source_names = groups.select("lang", "number", "source")
        source_pairs = sums.join(source_names, ["lang", "number"]).join(
            source_names.toDF("lang", "other_number", "other"), ["lang", "other_number"]
        )
        return _add_rank(source_pairs, "other")

    def telling_terms(self, top: int = 200) -> DataFrame:
        """Return each group's ``top`` terms overrepresented relative to its language, ranked by divergence, then term."""
        p = _share(col("count"), "total")
        q = _share(col("lang_count"), "lang_total")
        shares = lookup_join(self.counts, self.groups, _GROUP, "inner").select(
            *_GROUP, "term", p.alias("p"), q.alias("q")
        )
        divergences = shares.filter("p > q").withColumn(
            "value", expr("(p - q) * (p - q) DIV q")
        )
        return _add_rank(divergences, "term").filter(col("rank") <= top)

    def report(self, top: int = 200) -> DataFrame:
        """Union both reports. ``part`` is ``pair`` or ``term``, and ``item`` is the other source or the term."""
        pairs = self.pairs().selectExpr(
            *_GROUP, "'pair' AS part", "other AS item", "value", "rank"
        )
        return pairs.union(
            self.telling_terms(top).selectExpr(
                *_GROUP, "'term'", "term", "value", "rank"
            )
        )


def profile_sources(
    documents: DataFrame,
    min_documents: int = 3,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> SourceProfiles:
    """Count terms per language and source, keeping those in at least ``min_documents`` of a language's documents.

    A term is a sequence of lowercased ASCII letters and non-ASCII characters. A null text, language or source
    is treated as an empty string. Groups without any terms are kept, and text is never truncated. Duplicate
    rows count as separate documents. Other columns are ignored. Empty input produces empty reports.
    """
    ship_library(documents.sparkSession)
    group_cols = (
        null_to_empty(documents[column].cast("string")) for column in (lang, source)
    )
    texts = documents.select(
        *group_cols, null_to_empty(documents[text]).cast("binary")
    ).toDF(*_GROUP, "text")

    # Counts are pre-aggregated map-side, so the most frequent term shuffles no more rows than a rare one can.
    partial_counts = texts.mapInArrow(
        _count_terms, from_arrow_schema(_COUNTS)
    ).repartition("lang", "term")
    source_counts = partial_counts.groupBy("lang", "term", "source").agg(
        *(F.sum(c).alias(c) for c in ("count", "holders"))
    )
    term_window = Window.partitionBy("lang", "term")
    term_stats = source_counts.withColumns(
        {
            "lang_count": F.sum("count").over(term_window),
            "holders": F.sum("holders").over(term_window),
        }
    )
    filtered = term_stats.filter(
        (col("holders") >= min_documents) | (col("term") == "")
    ).drop("holders")
    counts = materialize(
        filtered.withColumn("leads", F.min("source").over(term_window) == col("source"))
    )

    lang_window = Window.partitionBy("lang")
    groups = counts.groupBy(*_GROUP).agg(
        F.sum("count").alias("total"), expr("count_if(leads AND term != '') AS led")
    )
    groups = groups.select(
        *_GROUP,
        "total",
        F.sum("total").over(lang_window).alias("lang_total"),
        F.sum("led").over(lang_window).alias("vocabulary"),
    )
    return SourceProfiles(
        counts.filter("term != ''").drop("leads"), materialize(groups)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term and document frequencies per group. An empty sentinel term ensures every group is emitted."""
    for rows in rebatch_rows(batches, _SLAB_BYTES):
        texts_by_group = defaultdict(list)
        for lang, source, text in rows:
            texts_by_group[lang, source].append(text)
        rows.clear()
        while texts_by_group:
            group, texts = texts_by_group.popitem()
            term_freqs, doc_freqs = Counter({b"": 0}), Counter({b"": 0})
            for text in texts:
                doc_terms = Counter(text.translate(_TERM_BYTES).split())
                term_freqs.update(doc_terms)
                doc_freqs.update(doc_terms.keys())
            key_arrays = (pa.repeat(key, len(doc_freqs)) for key in group)
            terms = pa.array(doc_freqs, pa.binary())
            count_arrays = (
                pa.array(counter.values(), pa.int64())
                for counter in (term_freqs, doc_freqs)
            )
            yield pa.record_batch(
                [*key_arrays, terms.view(pa.string()), *count_arrays], schema=_COUNTS
            )


def _compute_tile_sums(tile: pa.Table) -> pa.Table:
    """Compute partial divergences over one term bucket (``lane``) for source pairs across a tile's two blocks.

    A row with a null term holds its source's default share for absent terms. Bucket 0 initializes each pair's
    sum as if all terms were absent from both sources, and every bucket then corrects it for its own terms.
    """
    metadata = {
        name: tile[name][0].as_py()
        for name in ("lang", "vocabulary", "lane", "low", "high")
    }
    source_ids, first_indices, rows = np.unique(
        tile["number"].to_numpy(), return_index=True, return_inverse=True
    )
    terms = tile["term"].combine_chunks().dictionary_encode()
    share_values = tile["p"].to_numpy()
    columns = terms.indices.fill_null(-1).to_numpy() + 1
    shares = np.empty((len(source_ids), len(terms.dictionary) + 1), np.int64)
    shares[rows[columns == 0]] = share_values[columns == 0, None]
    shares[rows, columns] = share_values

    is_low = tile["is_low"].to_numpy()[first_indices]
    results = []
    default_weight = (metadata["vocabulary"] if metadata["lane"] == 0 else 0) - len(
        terms.dictionary
    )
    for row, p in enumerate(shares):
        pair_mask = (
            source_ids != source_ids[row]
            if metadata["low"] == metadata["high"]
            else is_low != is_low[row]
        )
        chi2 = (p - shares[pair_mask]) ** 2 // shares[pair_mask]
        results.append(
            (
                np.full(len(chi2), source_ids[row]),
                source_ids[pair_mask],
                chi2[:, 1:].sum(axis=1) + default_weight * chi2[:, 0],
            )
        )
    ids, other_ids, sums = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "lang": pa.repeat(metadata["lang"], len(ids)),
            "number": ids,
            "other_number": other_ids,
            "value": sums,
        }
    )


def _share(count: Column, total_col: str) -> Column:
    """Compute a smoothed share. Decimals are slow, so they are used only when the product would overflow 64 bits."""
    smoothed = count.cast("bigint") + 1
    denominator = greatest(col(total_col) + col("vocabulary"), lit(1))
    bigint_share, decimal_share = (
        call_function("div", n * SCALE, denominator)
        for n in (smoothed, smoothed.cast("decimal(20,0)"))
    )
    return (
        when(smoothed < (1 << 63) // SCALE, bigint_share).otherwise(decimal_share) + 1
    )


def _add_rank(rows: DataFrame, item_col: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP).orderBy(desc("value"), item_col)
    )
    return rows.select(*_GROUP, item_col, "value", rank.alias("rank"))
