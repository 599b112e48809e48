"""ML classifiers as alternatives to the rule-based domain guard and layer assignment."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    size,
    transform,
    trim,
    when,
)

from lorelake.errors import require
from lorelake.functions.arrays import sorted_distinct
from lorelake.functions.text import is_blank, words
from lorelake.functions.vectors import DIMENSIONS, is_usable, l2_norm
from lorelake.operators.frames import with_columns_evaluated_once

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"
# The L2 norm that chunk embeddings are scaled to, relative to a weight of 1 per word feature.
DIRECTION_WEIGHT = 20.0


def split_questions(questions: DataFrame) -> DataFrame:
    """Drop blank questions and add ``split_name``. Labelled questions with an id divisible by 5 are held out."""
    split = _assign_split(col("domain_label"), held_out=col("question_id") % 5 == 0)
    return questions.filter(~is_blank("question")).withColumn("split_name", split)


def train_domain_guard(
    train_df: DataFrame, num_features: int = 1 << 16
) -> PipelineModel:
    """Train a classifier that predicts ``domain_label`` from the words in ``question``.

    Naive Bayes is count-based, so it trains in one pass and the model is independent of partitioning.
    """
    examples = _with_words(train_df).select(
        "words", col("domain_label").cast("double").alias("label")
    )
    require(
        examples.select("label").distinct().count() == 2,
        "training needs on-topic and off-topic questions",
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    return Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.1)]).fit(examples)


def score_domain(model: PipelineModel, questions: DataFrame) -> DataFrame:
    """Add each question's on-topic ``probability`` and the ``in_domain`` prediction."""
    probability = vector_to_array("probability")[1]
    return model.transform(_with_words(questions)).select(
        *questions.columns,
        probability.alias("probability"),
        (probability >= 0.5).alias("in_domain")
    )


def split_chunks(chunks: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Keep chunks with a usable vector and add ``layer`` (null unless there is exactly one) and ``split_name``."""
    layers = sorted_distinct(transform("architecture_layer", lambda layer: trim(layer)))
    return (
        chunks.filter(is_usable("content_vector", dimensions))
        .select(
            "chunk_id",
            "content",
            "content_vector",
            when(size(layers) == 1, get(layers, 0)).alias("layer"),
        )
        .withColumn(
            "split_name",
            _assign_split(col("layer"), held_out=col("chunk_id").rlike(r"[05]\z")),
        )
    )


def train_layer_model(
    train_df: DataFrame, num_features: int = 1 << 12
) -> PipelineModel:
    """Train a ``layer`` classifier on the words in ``content`` and the normalized ``content_vector``."""
    require(not train_df.isEmpty(), "training needs chunks that have exactly one layer")
    indexer = StringIndexer(
        inputCol="layer", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(
            inputCol="words", outputCol="wording", numFeatures=num_features, binary=True
        ),
        VectorAssembler(inputCols=["wording", "direction"], outputCol="features"),
        NaiveBayes(smoothing=0.03),
        IndexToString(
            inputCol="prediction", outputCol="suggested_layer", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(
        indexer.transform(_with_chunk_features(train_df))
    )


def suggest_layers(model: PipelineModel, chunks: DataFrame) -> DataFrame:
    """Add ``suggested_layer`` and the model's ``confidence`` to chunks with a usable vector."""
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(_with_chunk_features(chunks)).select(
        *chunks.columns, "suggested_layer", confidence
    )


def holdout_accuracy(
    scored_df: DataFrame, prediction_col: str, label_col: str
) -> DataFrame:
    """Return the holdout set's row count and prediction accuracy as a single row."""
    is_correct = (col(prediction_col) == col(label_col)).cast("int")
    holdout_df = scored_df.filter(col("split_name") == HOLDOUT)
    return holdout_df.agg(
        count("*").alias("holdout_rows"), avg(is_correct).alias("accuracy")
    )


def _assign_split(label: Column, held_out: Column) -> Column:
    return when(label.isNull(), UNLABELLED).when(held_out, HOLDOUT).otherwise(TRAIN)


def _with_words(questions: DataFrame) -> DataFrame:
    return questions.withColumn("words", words("question"))


def _with_chunk_features(chunks: DataFrame) -> DataFrame:
    """Add word and embedding features.

    Naive Bayes requires non-negative values, so each dimension is split into two features, one per sign.
    """
    signed_components = concat(
        "content_vector", transform("content_vector", lambda x: -x)
    )
    direction = transform(
        signed_components,
        lambda x: greatest(x * DIRECTION_WEIGHT / col("_norm"), lit(0.0)),
    )
    chunks_with_norm = with_columns_evaluated_once(
        chunks, _norm=l2_norm("content_vector")
    )
    return chunks_with_norm.withColumns(
        {"words": words("content"), "direction": array_to_vector(direction)}
    )
