"""An inverted index stored as two tables, which serves BM25 queries without reading any chunk.

Both tables are append-only. Deleting a chunk appends its rows again with negative counts, so loads never
look up or rewrite existing postings, and a search aggregates only the rows for its query tokens.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_repeat,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    length,
    lit,
    signum,
)

from lorelake.functions.text import words
from lorelake.operators import kernels
from lorelake.operators.joins import lookup_join
from lorelake.operators.postings import cells_by_token, postings, weight
from lorelake.operators.ranking import find_top_k_chunks
from lorelake.operators.search import (
    DEFAULT_TOP_K,
    facet_columns,
    idf,
    token_frequencies,
    tokenize_chunks,
    with_weighted_terms,
)
from lorelake.storage.scratch import materialize, materialize_with_metrics

# A batch's tokens are pushed down to the scans as an IN list if their total length is within this limit.
MAX_LISTED_CHARACTERS = 100_000


@dataclass(frozen=True)
class TextIndex:
    """The ``postings`` (chunk_id, token, frequency, length) and :func:`token_frequencies` of a set of chunks."""

    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def of_change(cls, chunks: DataFrame) -> "TextIndex":
        """Build the index rows to append for inserted (``sign`` 1) and deleted (``sign`` -1) chunks."""
        corpus = materialize(tokenize_chunks(chunks, col("sign")))
        signed_postings = (
            postings(corpus, "sign")
            .withColumn("frequency", col("frequency") * col("sign"))
            .drop("sign")
        )
        return cls(signed_postings, token_frequencies(corpus, "sign"))

    @classmethod
    def of(cls, chunks: DataFrame) -> "TextIndex":
        """Build an index in scratch storage, for applications that search the same chunks repeatedly."""
        index = cls.of_change(chunks.withColumn("sign", lit(1)))
        return cls(
            materialize(index.postings.sortWithinPartitions("token")),
            materialize(index.frequencies),
        )

    def search(
        self,
        questions: DataFrame,
        k: int = DEFAULT_TOP_K,
        metadata: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``text_search`` results from the index. Question filters apply if chunk ``metadata`` is given."""
        question_facet_cols, chunk_facet_cols = facet_columns(metadata is not None)
        queries, candidates = self.matching(
            questions.select("question_id", "question", *question_facet_cols)
        )
        if metadata is not None:
            candidates = candidates.join(
                metadata.select("chunk_id", *chunk_facet_cols), "chunk_id"
            )
        return find_top_k_chunks(queries, candidates, kernels.bm25, cells_by_token, k)

    def score_ranges(self, questions: DataFrame, key: str) -> DataFrame:
        """Return bounds (``floor``, ``ceiling``) on the top score of each question with an indexed token, by ``key``.

        The bounds are the maximum and the sum of its tokens' highest weights. A weight depends only on frequency
        and length, so postings are aggregated map-side by those two, without reconstructing any chunk.
        """
        filter_by_tokens, frequencies = self._vocabulary(questions)
        corpus_stats = frequencies.filter("token = ''").selectExpr(
            "holders AS total", "length / holders AS mean_length"
        )
        max_weights = (
            filter_by_tokens(self.postings)
            .groupBy("token", "length", F.abs("frequency").alias("frequency"))
            .agg(F.sum(signum("frequency")).alias("held"))
            .filter("held > 0")
            .join(frequencies.drop("length"), "token")
            .crossJoin(broadcast(corpus_stats))
            .withColumn("idf", idf(col("holders"), col("total")))
            .groupBy("token")
            .agg(F.max(weight()).alias("weight"))
        )
        query_tokens = questions.select(
            key, explode(array_distinct(words("question"))).alias("token")
        )
        weights = lookup_join(query_tokens, materialize(max_weights), "token", "inner")
        return weights.groupBy(key).agg(
            F.max("weight").alias("floor"), F.sum("weight").alias("ceiling")
        )

    def matching(self, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the questions with weighted terms, and the chunks containing any, with only those ``tokens``."""
        filter_by_tokens, frequencies = self._vocabulary(questions)
        repeated_tokens = array_repeat("token", col("frequency").cast("int"))
        candidates = (
            filter_by_tokens(self.postings)
            .repartition("chunk_id")
            .groupBy("chunk_id", "length", "token")
            .agg(F.sum("frequency").alias("frequency"))
            .filter("frequency > 0")
            .groupBy("chunk_id", "length")
            .agg(flatten(collect_list(repeated_tokens)).alias("tokens"))
        )
        return with_weighted_terms(questions, frequencies), candidates

    def _vocabulary(
        self, questions: DataFrame
    ) -> tuple[Callable[[DataFrame], DataFrame], DataFrame]:
        """Return a row filter for the query tokens and the empty token, along with their current frequencies."""
        tokens, metrics = materialize_with_metrics(
            questions.select(
                explode(array_append(words("question"), "")).alias("token")
            ).distinct(),
            characters=F.sum(length("token") + 1),
        )
        in_list = None
        if metrics["characters"] and metrics["characters"] <= MAX_LISTED_CHARACTERS:
            in_list = ", ".join(f"'{token}'" for (token,) in tokens.collect())

        def filter_by_tokens(df: DataFrame) -> DataFrame:
            return (
                df.filter(f"token IN ({in_list})")
                if in_list
                else lookup_join(df, tokens, "token", "semi")
            )

        totals = (F.sum(name).alias(name) for name in ("holders", "length"))
        return filter_by_tokens, materialize(
            filter_by_tokens(self.frequencies)
            .groupBy("token")
            .agg(*totals)
            .filter("holders > 0")
        )
