"""Compute embeddings for chunks and questions using hashing or an external model."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    explode_outer,
    expr,
    log1p,
    pandas_udf,
    transform,
    when,
)

from lorelake.functions.text import is_blank, words
from lorelake.functions.vectors import l2_norm
from lorelake.operators.frames import with_columns_evaluated_once
from lorelake.operators.joins import lookup_join
from lorelake.storage.scratch import materialize

# When querying with half of a chunk's words, the top-1 miss rate is 1 in 8 at 32 dimensions and 1 in 40 at 128.
HASHED_DIMENSIONS = 128


def word_weights(corpus: DataFrame, text_col: str) -> DataFrame:
    """Materialize each word's inverse document frequency. Reuse the corpus weights when embedding questions."""
    document_count = corpus.count()
    document_frequencies = (
        corpus.select(explode(array_distinct(words(text_col))).alias("word"))
        .groupBy("word")
        .count()
    )
    return materialize(
        document_frequencies.select(
            "word", log1p(document_count / col("count")).alias("weight")
        )
    )


def compute_hashed_embeddings(
    df: DataFrame,
    key_col: str,
    text_col: str,
    weights: DataFrame,
    dimensions: int = HASHED_DIMENSIONS,
) -> DataFrame:
    """Return a unit ``vector`` per ``key_col``, or null if the text has no weighted words.

    Each word maps to a sign vector derived from its hash bits, and a text is the weighted sum of those vectors.
    This is a random projection of TF-IDF (Achlioptas, 2003), which approximately preserves cosine similarity.
    """
    occurrences = lookup_join(
        df.select(key_col, explode_outer(words(text_col)).alias("word")),
        weights,
        "word",
    )
    occurrences = occurrences.selectExpr(
        key_col,
        "weight",
        *(
            f"xxhash64(word, {hash_index}) AS bits{hash_index}"
            for hash_index in range(dimensions // 64 + 1)
        ),
    )
    sum_exprs = (
        f"sum(if(bit_get(bits{axis // 64}, {axis % 64}) = 1, weight, -weight))"
        for axis in range(dimensions)
    )
    sums = occurrences.groupBy(key_col).agg(
        expr(f"array({', '.join(sum_exprs)}) AS total")
    )
    unit_vector = transform("total", lambda x: (x / col("norm")).cast("float"))
    return with_columns_evaluated_once(
        with_columns_evaluated_once(sums, norm=l2_norm("total")),
        vector=when(col("norm") > 0, unit_vector),
    ).select(key_col, "vector")


def compute_model_embeddings(
    df: DataFrame,
    key_col: str,
    text_col: str,
    model_factory: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]],
) -> DataFrame:
    """Return a ``vector`` per ``key_col`` from a caller-supplied model, or null for blank text.

    ``model_factory`` runs once per task and returns a function that embeds a batch of texts. Texts are
    deduplicated first, and the vectors are materialized so downstream steps never call the model again.
    """

    @pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for batch in batches:
            yield pd.Series(list(model(batch.tolist())), dtype=object)

    vectors = materialize(
        df.filter(~is_blank(text_col))
        .select(text_col)
        .distinct()
        .withColumn("vector", embed(text_col))
    )
    return lookup_join(df.select(key_col, text_col), vectors, text_col).select(
        key_col, "vector"
    )
