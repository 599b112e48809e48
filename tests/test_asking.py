"""Tests for answering questions and recording the requests. All questions and answers are synthetic."""

import pytest

from lorelake.errors import GateError
from lorelake.operators.answers import NO_EVIDENCE_ANSWER
from lorelake.plans.asking import ask_and_record
from lorelake.plans.requests import BRIDGE, FACTS, REJECTED
from lorelake.queries import retrieval
from lorelake.queries.retrieval_sql import ANSWER_QUESTIONS
from tests.helpers import table_from_columns, rows, table, vector
from tests.oracle import assert_same_rows, run_sql


@pytest.fixture
def knowledge(spark):
    chunks_df = table_from_columns(
        spark,
        "knowledge_chunks",
        content=["Tessark stores invoices.", "Ghostware haunts."],
        technology_ids=[["T2", "T1", None, ""], ["T9"]],
        company=[["Acme"], None],
        content_vector=[vector(1), vector(-1)],
    )
    technologies_df = table_from_columns(
        spark,
        "mart_technology",
        technology_name=["Tessark", "Ozo"],
        technology_key=[20, 10],
    )
    return chunks_df, technologies_df, table(spark, "technology_alias")


def test_each_question_is_recorded_or_quarantined_idempotently(spark, store, knowledge):
    questions_df = table_from_columns(
        spark,
        "probe_questions",
        question=[
            "What does Tessark do?",
            "What does Tessark do?",
            "Soup?",
            "Soup?",
            "Soup?",
            " ",
        ],
        question_vector=[None, None, vector(1), vector(-1), None, vector(1)],
    )
    first_run, second_run = (
        rows(ask_and_record(store, questions_df, *knowledge, "week-1", k=1))
        for _ in range(2)
    )
    citation = dict.fromkeys(("technology", "category", "architecture_layer"), [])
    citation |= {
        "chunk_id": "C1",
        "source_id": "S1",
        "evidence_type": "DIRECT",
        "company": ["Acme"],
    }
    grounded = (
        True,
        "Tessark stores invoices. [C1]",
        [citation | {"technology_ids": ["T2", "T1", None, ""]}],
    )
    ungrounded = (False, NO_EVIDENCE_ANSWER, [])
    assert first_run == second_run
    assert first_run == [
        (1, *grounded, True, 1, 1, True, [10, 20]),
        (2, *grounded, True, 2, 1, True, [10, 20]),
        (3, *ungrounded, True, 3, 1, False, []),
        (4, *ungrounded, False, None, None, None, None),
        (5, *ungrounded, True, 4, 0, False, []),
    ]
    assert (store.rows(FACTS), store.rows(BRIDGE)) == (4, 4)
    assert rows(store.read(REJECTED), "reason") == [
        ("empty_question",),
        ("unknown_technology",),
    ]
    assert not any("Soup" in str(rows(store.read(name))) for name in store.tables)


def test_rejects_id_reused_for_different_question(spark, store, knowledge):
    first_df, second_df = (
        table_from_columns(spark, "probe_questions", question=[text])
        for text in ("Tessark?", "Soup?")
    )
    ask_and_record(store, first_df, *knowledge, "week-1")
    with pytest.raises(GateError, match="another question"):
        ask_and_record(store, second_df, *knowledge, "week-1")
    assert rows(
        ask_and_record(store, second_df, *knowledge, "week-2"),
        "request_key",
        "citation_flag",
    ) == [(2, False)]


def test_custom_models_embed_questions_and_receive_only_grounded_prompts(
    spark, store, knowledge
):
    first_chunk_vector = vector(1)

    def make_embedder():
        return lambda texts: [first_chunk_vector] * len(texts)

    def make_generator():
        def generate(prompts):
            assert all(
                prompt.startswith("QUESTION:\nTessarks?\n\nRETRIEVAL CONTEXT:\n")
                for prompt in prompts
            )
            return [prompt.splitlines()[-1].upper() for prompt in prompts]

        return generate

    questions_df = table_from_columns(
        spark, "probe_questions", question=["Tessarks?", "Soup?"]
    ).drop("question_vector")
    answers_df = ask_and_record(
        store, questions_df, *knowledge, "week-1", make_embedder, make_generator, k=1
    )
    assert rows(answers_df, "question_id", "answer") == [
        (1, "TESSARK STORES INVOICES."),
        (2, NO_EVIDENCE_ANSWER),
    ]


def test_citations_match_answer_questions_sql(spark, tiny):
    answers_df = retrieval.ask_and_record(spark, tiny.data_dir)
    citations_df = answers_df.selectExpr(
        "question_id", "grounded", "citations.chunk_id AS cited_chunk_ids"
    )
    assert_same_rows(
        citations_df.toArrow(),
        run_sql(ANSWER_QUESTIONS, tiny.data_dir).select(citations_df.columns),
    )
    assert answers_df.filter("recorded AND citation_flag != grounded").isEmpty()
