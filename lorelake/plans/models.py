"""Model training jobs. Each saves its model, predictions and holdout accuracy."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lorelake.functions.text import is_blank
from lorelake.operators import learning
from lorelake.operators.requests import deduplicate_requests
from lorelake.storage.scratch import materialize
from lorelake.storage.store import Snapshot, TableStore

PREDICTIONS = "predictions"
ACCURACY = "holdout_accuracy"


def learn_domain_guard(
    store: TableStore, questions: DataFrame, ask_log: DataFrame
) -> None:
    """Train the domain classifier on labelled questions, then score all of them and every non-blank logged request."""
    questions = learning.split_questions(questions)
    model = learning.train_domain_guard(
        questions.filter(col("split_name") == learning.TRAIN)
    )
    probes = questions.selectExpr(
        "'probe' AS item_kind", "string(question_id) AS item_id", "question"
    )
    requests = deduplicate_requests(ask_log.filter(~is_blank("question")), "question")
    scoring_df = probes.union(
        requests.selectExpr("'request'", "request_id", "question")
    )
    accuracy = learning.holdout_accuracy(
        learning.score_domain(model, questions), "in_domain", "domain_label"
    )
    _publish(
        store,
        model,
        learning.score_domain(model, scoring_df).drop("question"),
        accuracy,
    )


def learn_layers(store: TableStore, chunks: DataFrame) -> None:
    """Train the layer classifier on single-layer chunks, then predict a layer for every usable chunk."""
    chunks = materialize(learning.split_chunks(chunks))
    model = learning.train_layer_model(
        chunks.filter(col("split_name") == learning.TRAIN)
    )
    predictions = learning.suggest_layers(model, chunks)
    accuracy = learning.holdout_accuracy(predictions, "suggested_layer", "layer")
    _publish(
        store,
        model,
        predictions.select("chunk_id", "split_name", "suggested_layer", "confidence"),
        accuracy,
    )


def load_model(store: Snapshot) -> PipelineModel:
    """Load the model from the latest training run for scoring new rows."""
    return PipelineModel.load(f"{store.root}/{store.marks['model']}")


def _publish(
    store: TableStore, model: PipelineModel, predictions: DataFrame, accuracy: DataFrame
) -> None:
    model_dir = f"models/{uuid.uuid4().hex}"
    model.save(f"{store.root}/{model_dir}")
    store.commit(
        {PREDICTIONS: predictions, ACCURACY: accuracy}, marks={"model": model_dir}
    )
