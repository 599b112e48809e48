"""Find exactly which questions meet a BM25 score threshold, with as little scoring as possible.

The request log and the corpus both grow, so scoring every question against every chunk is too
expensive. Three stages of increasing cost each resolve as many questions as they can:

1. Score bounds. A question scores at least the highest weight of any of its tokens, and at most the sum
   of its tokens' maximum weights. One rare term is enough to pass, so only questions with common terms remain.
2. Champion lists. Scoring the few top chunks per token confirms most of the remaining passing questions.
3. A full corpus search for the questions that are still undecided.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from lorelake.functions.text import fingerprint
from lorelake.operators import kernels
from lorelake.operators.frames import union_all
from lorelake.operators.joins import lookup_join
from lorelake.operators.postings import cells_by_token, postings, weight
from lorelake.operators.ranking import find_top_k_chunks
from lorelake.operators.text_index import TextIndex
from lorelake.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

CHAMPIONS_PER_TOKEN = 16


def filter_by_score_threshold(
    questions: DataFrame, corpus: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``text_key`` of each question whose ``terms`` score at least ``threshold`` on any tokenized chunk."""
    # Questions with the same in-vocabulary tokens score the same, so deduplicate them before searching.
    query_key = fingerprint(array_join("terms.token", " "))
    keyed_questions = materialize(questions.withColumn("question_id", query_key))
    queries = keyed_questions.select("question_id", "terms", "mean_length").distinct()

    champions = materialize(_build_champion_lists(queries, corpus))
    max_weights = champions.groupBy("token").agg(F.max("weight").alias("weight"))
    bounds, metrics = materialize_with_metrics(
        lookup_join(
            queries.select("question_id", explode("terms.token").alias("token")),
            max_weights,
            "token",
            "inner",
        )
        .groupBy("question_id")
        .agg(
            (F.max("weight") >= threshold).alias("certain"),
            F.sum("weight").alias("ceiling"),
        )
        .filter(col("ceiling") >= threshold),
        open=count_if(~col("certain")),
    )
    passed = [bounds.filter("certain").select("question_id")]
    undecided_count = metrics["open"]

    undecided = queries.join(bounds.filter(~col("certain")), "question_id", "semi")
    champion_chunks = corpus.join(
        champions.select("chunk").distinct(),
        xxhash64("chunk_id") == col("chunk"),
        "semi",
    )
    for candidates in (champion_chunks, corpus):
        if undecided_count:
            top_hits = find_top_k_chunks(
                undecided, candidates, kernels.bm25, cells_by_token, 1
            )
            confirmed, count = materialize_counted(
                top_hits.filter(col("score") >= threshold).select("question_id")
            )
            passed.append(confirmed)
            undecided = undecided.join(confirmed, "question_id", "anti")
            undecided_count = undecided_count - count
    return lookup_join(
        keyed_questions.select("question_id", "text_key"),
        union_all(passed),
        "question_id",
        "semi",
    ).select("text_key")


def filter_by_score_threshold_in_index(
    questions: DataFrame, index: TextIndex, threshold: float
) -> DataFrame:
    """Apply :func:`filter_by_score_threshold` to ``question`` text, fetching chunks only where bounds are inconclusive."""
    questions = materialize(questions)
    is_certain = col("floor") >= threshold
    bounds = index.score_ranges(questions, "text_key").filter(
        col("ceiling") >= threshold
    )
    bounds, metrics = materialize_with_metrics(bounds, open=count_if(~is_certain))
    passed = bounds.filter(is_certain).select("text_key")
    if not metrics["open"]:
        return passed
    queries, candidates = index.matching(
        materialize(questions.join(bounds.filter(~is_certain), "text_key", "semi"))
    )
    return passed.union(
        filter_by_score_threshold(queries, materialize(candidates), threshold)
    )


def _build_champion_lists(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the maximum ``weight`` and its ``chunk`` hash per query token and corpus hash bucket."""
    vocabulary = materialize(queries.select(inline("terms"), "mean_length").distinct())
    chunk_hash = xxhash64("chunk_id")
    return (
        lookup_join(postings(corpus), vocabulary, "token", "inner")
        .groupBy("token", pmod(chunk_hash, lit(CHAMPIONS_PER_TOKEN)).alias("slice"))
        .agg(
            F.max(weight()).alias("weight"), max_by(chunk_hash, weight()).alias("chunk")
        )
    )
