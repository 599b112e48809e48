"""Top-k retrieval for a batch of questions, without materializing the question-chunk cross join.

Each task scores a batch of chunks and emits only its top ``k`` per question.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lorelake.operators import kernels
from lorelake.operators.frames import top_per_group
from lorelake.operators.joins import lookup_join
from lorelake.operators.sizing import (
    MAX_BROADCAST_BYTES,
    decoded_bytes,
    estimate_task_count,
)
from lorelake.storage.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_QUESTIONS = 20_000
QUESTIONS_PER_TILE = 10_000
CHUNKS_PER_TILE = 50_000

# Takes (questions, chunks, k) and returns both DataFrames with a row per assigned ``cell``, their join key.
Router = Callable[[DataFrame, DataFrame, int], tuple[DataFrame, DataFrame]]


def round_score(score: str) -> Column:
    """Scale and round a score to the integer used for ranking."""
    return floor(col(score) * kernels.SCORE_SCALE + 0.5)


def one_cell(
    questions: DataFrame, chunks: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Route all questions and chunks to a single cell, since exact cosine search must compare every pair."""
    return questions.withColumn("cell", lit(0)), chunks.withColumn("cell", lit(0))


def find_top_k_chunks(
    questions: DataFrame,
    chunks: DataFrame,
    matcher: kernels.Matcher,
    router: Router,
    k: int,
) -> DataFrame:
    """Return the exact top ``k`` chunks per question: ``question_id``, ``hit_rank``, ``chunk_id``, ``score``.

    If their measured size is within the limits, the questions are broadcast and the chunks are scanned
    without a shuffle. Otherwise, the two are joined on the cells assigned by ``router``.
    """
    questions, metrics = materialize_with_metrics(
        questions, rows=count("*"), bytes=decoded_bytes(questions)
    )
    if (
        metrics["rows"] > MAX_BROADCAST_QUESTIONS
        or metrics["bytes"] > MAX_BROADCAST_BYTES
    ):
        return find_top_k_chunks_in_cells(*router(questions, chunks, k), matcher, k)

    broadcast_questions = questions.sparkSession.sparkContext.broadcast(
        questions.toArrow()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from matcher(
                k, broadcast_questions.value, pa.table(batch)
            ).to_batches()

    return _rank_matches(chunks.mapInArrow(score_batches, _match_schema(questions)), k)


def find_top_k_chunks_in_cells(
    questions: DataFrame, chunks: DataFrame, matcher: kernels.Matcher, k: int
) -> DataFrame:
    """Like :func:`find_top_k_chunks`, but compare only rows with the same ``cell``.

    A question has a row for each cell that it searches. Large cells are split into tiles on both
    sides, so a task holds at most one question tile and one chunk tile at a time.
    """

    def count_tiles(df: DataFrame, rows_per_tile: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / rows_per_tile).alias(name))

    def hash_to_tile(key: str, tile_count_col: str) -> Column:
        return pmod(xxhash64(key), tile_count_col)

    def explode_tiles(tile_count_col: str) -> Column:
        return explode(sequence(lit(0), col(tile_count_col) - 1))

    grid = materialize(
        count_tiles(questions, QUESTIONS_PER_TILE, "down").join(
            count_tiles(chunks, CHUNKS_PER_TILE, "across"), "cell"
        )
    )
    question_tiles = lookup_join(questions, grid, "cell", "inner").withColumn(
        "down", hash_to_tile("question_id", "down")
    )
    chunk_tiles = lookup_join(chunks, grid, "cell", "inner").withColumn(
        "across", hash_to_tile("chunk_id", "across")
    )
    tile_key = ("cell", "down", "across")
    num_partitions = max(estimate_task_count(questions), estimate_task_count(chunks))
    question_tiles = (
        question_tiles.withColumn("across", explode_tiles("across"))
        .repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
    )
    chunk_tiles = (
        chunk_tiles.withColumn("down", explode_tiles("down"))
        .repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
    )

    def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return matcher(k, left, right)

    matches = (
        question_tiles.cogroup(chunk_tiles)
        .applyInArrow(score_tile, _match_schema(questions))
        .repartition("question_id")
    )
    return _rank_matches(
        matches.groupBy("question_id", "chunk_id").agg(F.max("score").alias("score")), k
    )


def _match_schema(questions: DataFrame) -> str:
    return f"question_id {questions.schema['question_id'].dataType.simpleString()}, chunk_id string, score double"


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked_df = top_per_group(
        matches, "question_id", [round_score("score").desc(), "chunk_id"], k, "hit_rank"
    )
    return ranked_df.select("question_id", "hit_rank", "chunk_id", "score")
