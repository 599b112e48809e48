"""Batch retrieval of knowledge chunks using text, vector and hybrid search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from lorelake.functions.arrays import null_to_empty_array
from lorelake.functions.text import words
from lorelake.functions.vectors import DIMENSIONS, is_usable
from lorelake.operators import kernels
from lorelake.operators.chunks import get_field_values
from lorelake.operators.frames import (
    with_columns_evaluated_once,
    top_per_group,
    union_all,
)
from lorelake.operators.joins import lookup_join
from lorelake.operators.postings import cells_by_token
from lorelake.operators.ranking import find_top_k_chunks, one_cell
from lorelake.session import run_concurrently
from lorelake.storage.scratch import materialize

DEFAULT_TOP_K = 5
FILTER_FIELDS = (
    "technology",
    "category",
    "architecture_layer",
    "company",
    "evidence_type",
    "source_id",
)
# The rank constant for reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009).
RRF_RANK_CONSTANT = 60


def text_search(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = DEFAULT_TOP_K,
    filtered: bool = False,
) -> DataFrame:
    """Return each question's top ``k`` chunks by BM25 over content, technology, category and company.

    With ``filtered``, a question only matches chunks that have its ``filter_value`` in its
    ``filter_field``. Scores still use the statistics of the full corpus.
    """
    facet, facets = facet_columns(filtered)
    corpus = tokenize_chunks(chunks, *facets)
    queries = compute_question_terms(
        questions.select("question_id", "question", *facet), corpus
    )
    return find_top_k_chunks(queries, corpus, kernels.bm25, cells_by_token, k)


def vector_search(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = DEFAULT_TOP_K,
    filtered: bool = False,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return each question's ``k`` nearest chunks by exact cosine similarity, skipping invalid vectors."""
    facet, facets = facet_columns(filtered)
    queries = with_usable_vector(questions, "question_vector", dimensions).select(
        "question_id", "vector", *facet
    )
    candidates = with_usable_vector(chunks, "content_vector", dimensions).select(
        "chunk_id", "vector", *facets
    )
    return find_top_k_chunks(queries, candidates, kernels.cosine, one_cell, k)


def hybrid_search(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = DEFAULT_TOP_K,
    filtered: bool = False,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return each question's top ``k`` chunks after fusing its ``k`` text hits and ``k`` vector hits."""
    text_hits, vector_hits = run_concurrently(
        questions.sparkSession,
        lambda: text_search(questions, chunks, k, filtered),
        lambda: vector_search(questions, chunks, k, filtered, dimensions),
    )
    return fuse_rankings(text_hits, vector_hits, k)


def fuse_rankings(
    text_hits: DataFrame, vector_hits: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Combine two hit lists with reciprocal rank fusion, since their raw scores aren't comparable."""
    rankings = {"text_rank": text_hits, "vector_rank": vector_hits}
    candidates = (
        union_all(
            hits.withColumnRenamed("hit_rank", rank_col)
            for rank_col, hits in rankings.items()
        )
        .repartition("question_id")
        .groupBy("question_id", "chunk_id")
        .agg(*(F.min(rank_col).alias(rank_col) for rank_col in rankings))
        .withColumn(
            "score",
            sum(
                zeroifnull(1 / (RRF_RANK_CONSTANT + col(rank_col)))
                for rank_col in rankings
            ),
        )
    )
    top_hits = top_per_group(
        candidates, "question_id", [desc("score"), "chunk_id"], k, "hit_rank"
    )
    return top_hits.select("question_id", "hit_rank", "chunk_id", "score", *rankings)


def with_citations(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add citation metadata to each hit: its chunk's source, evidence type and technologies."""
    technology_ids = null_to_empty_array("technology_ids").alias("technology_ids")
    citations = chunks.select("chunk_id", "source_id", "evidence_type", technology_ids)
    return lookup_join(materialize(hits), citations, "chunk_id", "inner").select(
        *hits.columns, *citations.columns[1:]
    )


def with_usable_vector(
    df: DataFrame, column: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Keep the rows with a valid search vector in ``column`` and rename that column to ``vector``."""
    return df.filter(is_usable(column, dimensions)).withColumnRenamed(column, "vector")


def tokenize_chunks(chunks: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return each chunk's searchable ``tokens``, including duplicates."""
    text = concat_ws(" ", "content", "technology", "category", "company")
    return chunks.select("chunk_id", words(text).alias("tokens"), *extra_columns)


def token_frequencies(corpus: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Return each token's document frequency (``holders``) and the total ``length`` of the chunks containing it.

    The empty token holds the corpus totals. Chunks are weighted by ``weight_expr``; those without tokens are skipped.
    """
    return (
        with_columns_evaluated_once(corpus, _tokens=col("tokens"))
        .select(
            size("_tokens").alias("length"),
            expr(weight_expr).alias("times"),
            _explode_with_empty_token("_tokens"),
        )
        .filter(col("length") > 0)
        .groupBy("token")
        .agg(
            F.sum("times").alias("holders"),
            F.sum(col("times") * col("length")).alias("length"),
        )
    )


def idf(doc_freq: Column, doc_count: Column) -> Column:
    """Return the inverse document frequency of a token that occurs in ``doc_freq`` of ``doc_count`` chunks."""
    return log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def compute_question_terms(questions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Apply :func:`with_weighted_terms` using frequencies computed from the tokenized chunks."""
    return with_weighted_terms(questions, token_frequencies(corpus))


def with_weighted_terms(questions: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Replace ``question`` with its ``terms`` (token and corpus IDF), and add ``mean_length``.

    Questions that share no token with the corpus are dropped.
    """
    group_columns = [name for name in questions.columns if name != "question"]
    is_total = col("token") == ""
    matched = (
        lookup_join(
            questions.select(
                *group_columns, _explode_with_empty_token(words("question"))
            ),
            frequencies,
            "token",
            "inner",
        )
        .groupBy(*group_columns)
        .agg(
            sort_array(collect_list(when(~is_total, struct("token", "holders")))).alias(
                "known"
            ),
            F.max("holders").alias("total"),
            F.max(when(is_total, col("length") / col("holders"))).alias("mean_length"),
        )
        .filter(size("known") > 0)
    )

    def with_idf(term: Column) -> Column:
        return struct(
            term["token"].alias("token"),
            idf(term["holders"], col("total")).alias("idf"),
        )

    return matched.select(
        *group_columns, transform("known", with_idf).alias("terms"), "mean_length"
    )


def facet_columns(filtered: bool) -> tuple[list[Column], list[Column]]:
    """Return columns for a question's filter and a chunk's metadata, both encoded as ``<field number>:<value>``."""
    if not filtered:
        return [], []

    def encode_facets(number: int, field: str) -> Column:
        return transform(
            get_field_values(field), lambda value: concat(lit(f"{number}:"), value)
        )

    field_number = array_position(array(*map(lit, FILTER_FIELDS)), col("filter_field"))
    facet = concat(field_number.cast("string"), lit(":"), "filter_value")
    facets = concat(
        *(
            encode_facets(number, field)
            for number, field in enumerate(FILTER_FIELDS, start=1)
        )
    )
    return [facet.alias("facet")], [facets.alias("facets")]


def _explode_with_empty_token(tokens: Column | str) -> Column:
    return explode(array_append(array_distinct(tokens), "")).alias("token")
