"""Score toxicity from the per-token log-likelihood margin between toxic and ordinary language models."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from lorelake.llm.kneser_ney import ClassModels, Smoothing, fit_class_models
from lorelake.operators.frames import union_all
from lorelake.storage.scratch import materialize, materialize_with_metrics

# For calibration, margins are clipped to this magnitude and rounded to 0.001, which bounds the histogram size.
_MAX_MARGIN = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """The per-class language models and the Platt scaling parameters that map a margin to log-odds."""

    classes: ClassModels
    base_rate: float
    slope: float = 0.0
    intercept: float = 0.0

    def expressions(self) -> DataFrame:
        """Return each ``gram`` that can affect a score, with its rate in each class, for manual review."""
        return union_all(self.classes.telling).drop("context")


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    smoothing: Smoothing = Smoothing(),
    max_examples: int = 250_000,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 1 or 0 in ``labels``, using text as the only feature.

    Each class is fitted on at most ``max_examples`` labelled ids, sampled by hash. N-grams are counted over the
    full texts on the executors, and calibration reweights the sample to the true class proportions.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. Texts are deduplicated
    within each class, keeping the smallest id. Other columns are ignored. If either class has no examples,
    all texts score near the base rate.
    """
    labels_df = labels.select(
        labels[id_column].alias("id"), labels[label].cast("boolean").alias("is_toxic")
    ).dropna()
    labels_df, class_sizes = materialize_with_metrics(
        labels_df.groupBy("id").agg(F.max("is_toxic").alias("is_toxic")),
        ordinary=count_if(~col("is_toxic")),
        toxic=count_if("is_toxic"),
    )
    class_dfs = (
        labels_df.filter(col("is_toxic") == class_label)
        for class_label in (False, True)
    )
    sampled_ids = union_all(
        df.orderBy(xxhash64("id"), "id").limit(max_examples) for df in class_dfs
    )
    texts = documents.select(
        documents[id_column].alias("id"), make_valid_utf8(documents[text]).alias("text")
    )
    labelled = texts.filter("text != ''").join(broadcast(sampled_ids), "id")
    deduped_ids = materialize(
        labelled.groupBy("is_toxic", xxhash64("text").alias("copy")).agg(
            F.min("id").alias("id")
        )
    )
    examples = texts.join(broadcast(deduped_ids.drop("copy")), "id").filter(
        "text != ''"
    )

    base_rate = (class_sizes["toxic"] + 0.5) / (
        class_sizes["ordinary"] + class_sizes["toxic"] + 2
    )
    model = ToxicityModel(fit_class_models(examples, smoothing), base_rate)
    margin = F.round(_clip_margin("lead"), 3)
    histogram = (
        score_toxicity(examples, model)
        .groupBy(col("is_toxic").cast("int"), margin)
        .count()
        .collect()
    )
    is_toxic, margins, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    sample_weights = np.maximum(
        np.where(is_toxic, class_sizes["toxic"], class_sizes["ordinary"])
        / max_examples,
        1,
    )
    slope, intercept = _fit_platt_scaling(
        margins, is_toxic, counts * sample_weights, base_rate
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label, which is 1 when the score is at least 0.5.

    Also adds ``n_tokens``, each model's mean log-likelihood per token (``log_ordinary``, ``log_toxic``)
    and the margin between them (``lead``). Existing columns with these names are replaced; all others are kept.

    Texts with no tokens, including null and empty ones, score the base rate. Long texts are not truncated.
    Rows are scored independently, so duplicate rows get equal scores. Empty input returns an empty DataFrame.
    """
    likelihoods = model.classes.with_likelihoods(documents, text).withColumn(
        "lead", expr("log_toxic - log_ordinary")
    )
    log_odds = model.slope * _clip_margin("lead") + model.intercept
    score = when(col("n_tokens") > 0, 1 / (1 + exp(-log_odds))).otherwise(
        model.base_rate
    )
    return likelihoods.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def _clip_margin(margin_column: str) -> Column:
    return greatest(least(margin_column, lit(_MAX_MARGIN)), lit(-_MAX_MARGIN))


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray, base_rate: float
) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method and return the slope and intercept.

    One pseudo-observation at the base rate and a small ridge penalty keep the coefficients finite.
    """
    inputs = np.column_stack([np.append(margins, 0), np.ones(len(margins) + 1)])
    targets, weights, ridge = (
        np.append(is_toxic, base_rate),
        np.append(weights, 1),
        np.diag([1e-4, 1e-9]),
    )

    def loss(coef: np.ndarray) -> float:
        return (
            weights @ (np.logaddexp(0, inputs @ coef) - targets * (inputs @ coef))
            + coef @ ridge @ coef / 2
        )

    coef = np.zeros(2)
    for _ in range(50):
        scores = _sigmoid(inputs @ coef)
        hessian = inputs.T * (weights * scores * (1 - scores)) @ inputs + ridge
        step = np.linalg.solve(
            hessian, inputs.T @ (weights * (targets - scores)) - ridge @ coef
        )
        coef = min((coef + step / 2**halvings for halvings in range(12)), key=loss)
    return float(coef[0]), float(coef[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
