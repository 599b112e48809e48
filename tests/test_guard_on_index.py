"""Tests that the index-backed domain guard matches a full search and fetches chunks only for borderline scores."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from lorelake.operators.grounding import assess_log, build_guard_terms
from lorelake.operators.increments import signed
from lorelake.operators.search import text_search
from lorelake.operators.text_index import TextIndex
from tests.helpers import table_from_columns, rows, table

# Synthetic test data.
CONTENTS = [
    "red fox",
    "red red hen runs",
    "blue fox sleeps all day",
    "blue hen",
    "green frog",
    "owl",
]
QUESTIONS = ["owl", "red fox", "red blue", "red", "cake", None]


def get_in_domain_flags(
    spark, index: TextIndex, questions: list, threshold: float
) -> list[bool]:
    terms = build_guard_terms(
        table(spark, "mart_technology"), table(spark, "technology_alias")
    )
    requests_df = table_from_columns(spark, "ask_log", question=questions).select(
        "request_id", "question"
    )
    return [
        in_domain
        for _, in_domain in rows(
            assess_log(requests_df, index, terms, threshold), "request_id", "in_domain"
        )
    ]


def test_unambiguous_questions_are_classified_without_fetching_chunks(spark):
    index = TextIndex.of(
        table_from_columns(spark, "knowledge_chunks", content=CONTENTS)
    )
    with patch.object(
        TextIndex, "matching", side_effect=AssertionError("chunks were fetched")
    ):
        assert get_in_domain_flags(spark, index, ["red owl", "red", "cake"], 2.0) == [
            True,
            False,
            False,
        ]


def test_borderline_classifications_match_full_search(spark):
    chunks_df = table_from_columns(spark, "knowledge_chunks", content=CONTENTS)
    hits_df = text_search(
        table_from_columns(spark, "probe_questions", question=QUESTIONS), chunks_df, 1
    )
    assert rows(hits_df.filter("score >= 2.0"), "question_id") == [(1,), (2,)]
    assert get_in_domain_flags(spark, TextIndex.of(chunks_df), QUESTIONS, 2.0) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_deleted_chunk_does_not_affect_score_bounds(spark):
    chunks_df = table_from_columns(
        spark, "knowledge_chunks", content=[*CONTENTS, "red red red cake"]
    )
    is_deleted = col("chunk_id") == "C7"
    questions_df = table_from_columns(
        spark, "probe_questions", question=["red", "cake"]
    )
    index = TextIndex.of_change(signed([chunks_df], [chunks_df.filter(is_deleted)]))
    ((top_score,),) = rows(
        text_search(questions_df, chunks_df.filter(~is_deleted), 1), "score"
    )
    assert rows(index.score_ranges(questions_df, "question_id")) == [
        pytest.approx((1, top_score, top_score), abs=1e-12)
    ]
