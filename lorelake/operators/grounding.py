"""Guardrail for detecting out-of-domain questions.

Vector search returns neighbours for any question, so hits alone don't imply relevance. A question is in the
knowledge base's domain only if it mentions a known technology or its top text score meets the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, lower, when

from lorelake.functions.text import fingerprint, null_to_empty, squeeze
from lorelake.operators.joins import lookup_join
from lorelake.operators.score_bounds import (
    filter_by_score_threshold,
    filter_by_score_threshold_in_index,
)
from lorelake.operators.search import compute_question_terms, tokenize_chunks
from lorelake.operators.sizing import is_simple_scan
from lorelake.operators.substrings import find_terms
from lorelake.operators.text_index import TextIndex
from lorelake.session import run_concurrently
from lorelake.storage.scratch import materialize

# Minimum text score for a question to count as in-domain; applies until recalibrated.
DEFAULT_THRESHOLD = 3.961351
# Words too common to show that a question is about the knowledge base.
GENERIC_TERMS = (
    "data",
    "portal",
    "backend",
    "analysis",
    "service",
    "services",
    "cloud",
)
MIN_TERM_LENGTH = 4
NEGATIVE_MARGIN = 1.2


def build_guard_terms(technologies: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the normalised technology names and aliases that mark a question as in-domain."""
    names = technologies.select(col("technology_name").alias("name")).union(
        aliases.select("alias_text")
    )
    terms = names.select(_normalise_text("name").alias("term"))
    return terms.filter(
        (length("term") >= MIN_TERM_LENGTH) & ~col("term").isin(*GENERIC_TERMS)
    ).distinct()


def with_max_search_score(questions: DataFrame, text_hits: DataFrame) -> DataFrame:
    """Add each question's ``max_search_score``, defaulting to 0 when it has no hits."""
    max_scores = text_hits.groupBy("question_id").agg(
        F.max("score").alias("max_search_score")
    )
    return questions.join(max_scores, "question_id", "left").fillna(
        {"max_search_score": 0.0}
    )


def assess_questions(
    questions: DataFrame,
    text_hits: DataFrame,
    terms: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Classify each question as in- or out-of-domain, with the supporting evidence and a reason code."""
    term_matches = materialize(_naming(_distinct_texts(questions), terms)).withColumn(
        "term_hit", lit(True)
    )
    keyed_questions = questions.select(
        "question_id", fingerprint(_normalise_text()).alias("text_key")
    )
    assessed = (
        lookup_join(keyed_questions, term_matches, "text_key")
        .fillna({"term_hit": False})
        .drop("text_key")
    )
    term_hit = col("term_hit")
    meets_threshold = col("max_search_score") >= threshold
    reason = (
        when(term_hit, "AUTHORITATIVE_TECH_TERM")
        .when(meets_threshold, "SEARCH_SCORE_PASS")
        .otherwise("SEARCH_SCORE_BELOW_DOMAIN_THRESHOLD")
    )
    return with_max_search_score(assessed, text_hits).withColumns(
        {"in_domain": term_hit | meets_threshold, "reason": reason}
    )


def calibration(scores: DataFrame) -> DataFrame:
    """Calibrate the threshold from the ``max_search_score`` of labelled questions and return a one-row summary.

    If the classes are separable, the threshold is the midpoint between them. Otherwise it is set above all
    out-of-domain scores, so low-scoring in-domain questions pass only by matching a guard term.
    """
    label = col("domain_label")
    score = col("max_search_score")
    min_positive = F.min(when(label, score))
    max_negative = F.max(when(~label, score))
    is_separable = min_positive > max_negative
    threshold = when(is_separable, (min_positive + max_negative) / 2).when(
        ~is_separable, max_negative * NEGATIVE_MARGIN
    )
    method = when(is_separable, "MIDPOINT_SEPARATED_CALIBRATION").when(
        ~is_separable, "NEGATIVE_CEILING_WITH_TECH_TERM_OVERRIDE"
    )
    return scores.agg(
        count_if(label).alias("positive_count"),
        count_if(~label).alias("negative_count"),
        min_positive.alias("min_positive"),
        max_negative.alias("max_negative"),
        is_separable.alias("separated"),
        threshold.alias("threshold"),
        method.alias("calibration_method"),
        coalesce(threshold > 0, lit(False)).alias("usable"),
    )


def assess_log(
    requests: DataFrame,
    chunks: DataFrame | TextIndex,
    terms: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Replace ``question`` with the ``in_domain`` flag of :func:`assess_questions`, for a log of any size.

    Only the flag is needed, not the score, so candidates are pruned in stages: deduplicate the questions,
    skip those matching a guard term, then skip those that score bounds already decide. If ``chunks`` is
    an index, only the postings for the remaining questions are read.
    """
    if threshold <= 0:
        return requests.drop("question").withColumn("in_domain", lit(True))
    texts, corpus, terms = run_concurrently(
        requests.sparkSession,
        lambda: materialize(_distinct_texts(requests)),
        lambda: (
            chunks
            if isinstance(chunks, TextIndex)
            else materialize(tokenize_chunks(chunks))
        ),
        lambda: terms if is_simple_scan(terms) else materialize(terms),
    )
    term_matches = materialize(_naming(texts, terms))
    unmatched = texts.join(term_matches, "text_key", "anti").withColumnRenamed(
        "text", "question"
    )
    if corpus is chunks:
        score_matches = filter_by_score_threshold_in_index(unmatched, corpus, threshold)
    else:
        score_matches = filter_by_score_threshold(
            compute_question_terms(unmatched, corpus), corpus, threshold
        )
    in_domain_keys = term_matches.union(materialize(score_matches)).withColumn(
        "in_domain", lit(True)
    )
    keyed_requests = requests.withColumn(
        "text_key", fingerprint(_normalise_text())
    ).drop("question")
    return (
        lookup_join(keyed_requests, in_domain_keys, "text_key")
        .fillna({"in_domain": False})
        .drop("text_key")
    )


def _normalise_text(column: str = "question") -> Column:
    return squeeze(lower(null_to_empty(column)))


def _distinct_texts(questions: DataFrame) -> DataFrame:
    return (
        questions.select(_normalise_text().alias("text"))
        .distinct()
        .withColumn("text_key", fingerprint("text"))
    )


def _naming(texts: DataFrame, terms: DataFrame) -> DataFrame:
    return find_terms(texts, terms).select("text_key").distinct()
