"""Posting lists and BM25 top-k candidate pruning for large batches of questions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat_ws,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    transform,
    when,
    xxhash64,
)

from lorelake.operators import kernels
from lorelake.operators.frames import with_columns_evaluated_once, top_per_group
from lorelake.operators.joins import lookup_join
from lorelake.operators.ranking import round_score
from lorelake.storage.scratch import materialize, materialize_counted

ROWS_PER_CELL = 500


def postings(corpus: DataFrame, *carried: str) -> DataFrame:
    """Compute term frequencies per chunk by run-length encoding its sorted tokens, which avoids a shuffle."""

    def run_end(token: Column, index: Column) -> Column:
        return when(~token.eqNullSafe(get("ordered", index + 1)), index)

    runs = with_columns_evaluated_once(
        with_columns_evaluated_once(corpus, ordered=sort_array("tokens")),
        ends=array_compact(transform("ordered", run_end)),
    )
    return runs.select("*", posexplode("ends").alias("run", "end")).selectExpr(
        "chunk_id",
        "ordered[end] AS token",
        "end - coalesce(get(ends, run - 1), -1) AS frequency",
        "length" if "length" in corpus.columns else "size(ordered) AS length",
        *carried,
    )


def weight() -> Column:
    """Return the BM25 weight of a posting that has been joined with its token's ``idf`` and ``mean_length``."""
    return kernels.bm25_term_weight(
        *map(col, ("idf", "frequency", "length", "mean_length"))
    ).alias("weight")


def cells_by_token(
    questions: DataFrame, corpus: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Route each question to the chunks containing its essential terms (MaxScore; Turtle and Flood, 1995).

    The top ``k`` postings of any single term set a score threshold. The lowest-scoring terms, whose
    combined upper bounds fall below it, are non-essential: they generate no candidates and only add to
    the scores of candidates from other terms. If every term is essential, the lowest-scoring one still
    needs only its top ``k`` postings. No term is dropped and the result is exact. With a facet filter,
    each (token, facet) pair is a separate term, found only in chunks that match the filter.

    Rare terms share cells to avoid tiny tasks; the cell of a frequent term is split into tiles.
    """
    corpus = materialize(corpus)
    has_facet = "facet" in questions.columns
    key = concat_ws(" ", "token", *(["facet"] if has_facet else [])).alias("key")
    terms = questions.select("*", inline("terms")).select(
        "question_id", key, "idf", "mean_length"
    )
    vocabulary = materialize(terms.drop("question_id").distinct())
    postings_df = postings(
        corpus,
        *(
            ["explode(array_distinct(array_append(facets, NULL))) AS facet"]
            if has_facet
            else []
        ),
    )
    postings_df = lookup_join(
        postings_df.select(key, "chunk_id", "frequency", "length"),
        vocabulary,
        "key",
        "inner",
    )
    postings_df = materialize(postings_df.select("key", "chunk_id", weight()))
    top_postings = materialize(
        top_per_group(
            postings_df, "key", [round_score("weight").desc(), "chunk_id"], k, "place"
        )
    )

    posting_lists = materialize(
        _select_posting_lists(terms.select("question_id", "key"), top_postings, k)
    )
    candidates = postings_df.selectExpr("xxhash64(key, true) AS list", "chunk_id")
    candidates = candidates.union(
        top_postings.selectExpr("xxhash64(key, false)", "chunk_id")
    )
    candidates, candidate_count = materialize_counted(
        lookup_join(
            candidates,
            materialize(posting_lists.select("list").distinct()),
            "list",
            "semi",
        )
    )

    def assign_cells(df: DataFrame, memberships: DataFrame, id_col: str) -> DataFrame:
        cells = memberships.select(
            id_col,
            pmod("list", lit(1 + candidate_count // ROWS_PER_CELL)).alias("cell"),
        )
        return materialize(df.join(cells.distinct(), id_col))

    return assign_cells(questions, posting_lists, "question_id"), assign_cells(
        corpus, candidates, "chunk_id"
    )


def _select_posting_lists(terms: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Select the posting lists to search for each question.

    ``list`` is a hash of the term and of whether all its postings are needed or only the top ``k``.
    """
    bounds = best.groupBy("key").agg(
        (F.max("weight") + 3 / kernels.SCORE_SCALE).alias("ceiling"),
        F.max(when(col("place") == k, col("weight")).otherwise(0)).alias("bar"),
    )
    question_window = Window.partitionBy("question_id")
    upper_bound_window = question_window.orderBy("ceiling", "key")
    flagged_terms = lookup_join(terms, materialize(bounds), "key", "inner").select(
        "question_id",
        xxhash64("key", row_number().over(upper_bound_window) > 1).alias("list"),
        (
            F.sum("ceiling").over(upper_bound_window)
            >= F.max("bar").over(question_window)
        ).alias("decisive"),
    )
    return flagged_terms.filter("decisive").drop("decisive")
