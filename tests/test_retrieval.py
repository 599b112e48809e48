"""Tests for search, the domain guard, answer generation and models. All questions and answers are synthetic."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr, length, split

from lorelake.errors import GateError
from lorelake.operators import (
    answers,
    embeddings,
    grounding,
    learning,
    postings,
    ranking,
    search,
    vector_index,
)
from lorelake.plans import models, retrieval, search_index, vector_cells
from lorelake.queries import retrieval as queries
from lorelake.queries.retrieval_sql import FILTERED_SEARCH, TEXT_SEARCH
from lorelake.storage.store import TableStore, create_scratch_store
from tests.helpers import (
    table_from_columns,
    hit,
    get_executed_plan,
    rows,
    table,
    values,
    vector,
)
from tests.oracle import assert_same_rows, run_sql


def test_search_above_broadcast_limit_matches_reference_sql(spark, tiny, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_QUESTIONS", 10)
    monkeypatch.setattr(ranking, "QUESTIONS_PER_TILE", 150)
    monkeypatch.setattr(ranking, "CHUNKS_PER_TILE", 25)
    assert_same_rows(
        queries.text_search(spark, tiny.data_dir).toArrow(),
        run_sql(TEXT_SEARCH, tiny.data_dir),
    )
    assert_same_rows(
        queries.filtered_search(spark, tiny.data_dir).toArrow(),
        run_sql(FILTERED_SEARCH, tiny.data_dir),
    )


def test_token_in_every_chunk_is_scored_without_join_explosion(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_QUESTIONS", 10)
    monkeypatch.setattr(postings, "ROWS_PER_CELL", 20)
    texts = [f"the word{n}" for n in range(3_000)]
    chunks = table_from_columns(spark, "knowledge_chunks", content=texts)
    questions = table_from_columns(spark, "probe_questions", question=texts)
    hits = rows(
        search.text_search(questions, chunks, k=2)
        .filter("question_id > 1")
        .drop("score")
    )
    assert hits == [
        (n, *ranked_hit)
        for n in range(2, 3_001)
        for ranked_hit in ((1, f"C{n}"), (2, "C1"))
    ]

    corpus = search.tokenize_chunks(chunks)
    question_terms = search.compute_question_terms(
        questions.select("question_id", "question"), corpus
    )
    question_counts, chunk_counts = (
        Counter(values(df, "cell"))
        for df in postings.cells_by_token(question_terms, corpus, 2)
    )
    assert sum(
        question_counts[cell] * chunk_counts[cell] for cell in question_counts
    ) < 60 * len(texts)


@pytest.mark.parametrize("cells_per_region", [1024, 12])
def test_stored_vector_index_meets_recall_target_while_pruning_cells(
    spark, small, store, monkeypatch, cells_per_region
):
    monkeypatch.setattr(vector_index, "CELLS_PER_REGION", cells_per_region)
    vector_cells.store_vector_index(store, small.knowledge_chunks)
    index = vector_cells.open_vector_index(TableStore(spark, store.root))
    ann_hits = rows(index.search(small.probe_questions))

    exact_hits = rows(
        search.vector_search(small.probe_questions, small.knowledge_chunks)
    )
    cutoff_scores = {
        question: score for question, rank, _, score in exact_hits if rank == 5
    }
    exact_scores = {
        (question, chunk): score for question, _, chunk, score in exact_hits
    }
    assert Counter(question for question, *_ in ann_hits) == dict.fromkeys(
        cutoff_scores, 5
    )
    assert (
        np.mean(
            [
                score >= cutoff_scores[question] - 1e-6
                for question, *_, score in ann_hits
            ]
        )
        >= 0.9
    )
    assert all(
        score == pytest.approx(exact_scores.get((question, chunk), score))
        for question, _, chunk, score in ann_hits
    )
    assert (
        index.probes(small.probe_questions, 5, 0.9).count()
        < 0.4 * len(cutoff_scores) * index.cells.count()
    )


@pytest.mark.parametrize(
    "vectors, hits",
    [([], 0), ([vector(1), vector(-1), None], 2), ([vector(1, 1)] * 50, 5)],
)
def test_vector_index_handles_small_inputs_and_duplicate_vectors(
    spark, store, vectors, hits
):
    vector_cells.store_vector_index(
        store, table_from_columns(spark, "knowledge_chunks", content_vector=vectors)
    )
    questions = table_from_columns(
        spark, "probe_questions", question_vector=[vector(1), None, []]
    )
    assert vector_cells.open_vector_index(store).search(questions).count() == hits


@pytest.mark.parametrize("threshold", [2.5, 6.0])
def test_assess_log_with_score_bounds_matches_full_scoring(small, threshold):
    questions = small.probe_questions
    chunks = small.knowledge_chunks
    terms = grounding.build_guard_terms(
        small.mart_technology.limit(0), small.technology_alias
    )
    expected_df = grounding.assess_questions(
        questions, search.text_search(questions, chunks), terms, threshold
    )
    actual_df = grounding.assess_log(
        questions.select("question_id", "question"), chunks, terms, threshold
    )
    assert rows(actual_df) == rows(expected_df, "question_id", "in_domain")


def test_unusable_calibration_preserves_saved_threshold(spark, store):
    chunks = table_from_columns(spark, "knowledge_chunks", content=["lake", "mart"])
    questions = table_from_columns(
        spark, "probe_questions", question=["lake", "soup"], domain_label=[True, False]
    )
    retrieval.calibrate_guard(store, questions, chunks)
    assert retrieval.get_guard_threshold(store) == pytest.approx(np.log(2) / 2)
    retrieval.calibrate_guard(store, questions.filter("domain_label"), chunks)
    assert rows(store.read("calibration"), "threshold", "usable") == [(None, False)]
    assert retrieval.get_guard_threshold(store) == pytest.approx(np.log(2) / 2)


def test_answer_questions_cites_only_when_in_domain_and_omits_question_text(
    spark, store
):
    chunks = table_from_columns(
        spark,
        "knowledge_chunks",
        content=["lake", "mart"],
        technology_ids=[["T2", "T1"], None],
        content_vector=[vector(1)] * 2,
    )
    questions = table_from_columns(
        spark,
        "probe_questions",
        question=["lake", "soup", "soup", " "],
        question_vector=[None, vector(1), None, None],
    )
    terms = grounding.build_guard_terms(
        table(spark, "mart_technology"), table(spark, "technology_alias")
    )
    retrieval.answer_questions(store, questions, chunks, terms, k=1, threshold=0.5)
    assert rows(store.read(retrieval.ANSWERS)) == [
        (1, True, "SEARCH_SCORE_PASS", ["C1"], ["C1"], ["T1", "T2"]),
        (2, False, "SEARCH_SCORE_BELOW_DOMAIN_THRESHOLD", ["C1"], [], []),
        (3, False, "SEARCH_SCORE_BELOW_DOMAIN_THRESHOLD", [], [], []),
    ]
    assert rows(store.read(retrieval.REFUSED_QUESTIONS)) == [(4, "empty_question")]


def test_reindexing_upserts_documents_by_id(store, tmp_path):
    def load(**contents):
        path = tmp_path / f"{store.version}.jsonl"
        chunks = (
            {"chunk_id": chunk_id, "content": text, "content_vector": vector(1)}
            for chunk_id, text in contents.items()
        )
        path.write_text("\n".join(map(json.dumps, chunks)))
        return retrieval.index_chunks(store, str(path))

    assert load(a="old", b=" ", c="kept") == {
        "added": 2,
        "replaced": 0,
        "unchanged": 0,
        "refused": 1,
    }
    assert load(a="new", b="mended") == {
        "added": 1,
        "replaced": 1,
        "unchanged": 0,
        "refused": 0,
    }
    assert rows(store.read(search_index.DOCUMENTS), "chunk_id", "content") == [
        ("a", "new"),
        ("b", "mended"),
        ("c", "kept"),
    ]
    assert store.rows(search_index.REFUSED_CHUNKS) == 0
    with pytest.raises(GateError, match="no documents"):
        load()


def test_index_embeds_chunks_and_questions_consistently(spark, store, tmp_path):
    contents = [
        "lake storage for raw files",
        "dashboard charts for managers",
        "queue of sensor messages",
    ]
    table_from_columns(spark, "knowledge_chunks", content=contents).write.json(
        str(tmp_path / "chunks")
    )
    assert (
        retrieval.index_chunks(store, str(tmp_path / "chunks"), embed=True)["added"]
        == 3
    )
    questions = table_from_columns(
        spark, "probe_questions", question=["Sensor queue?", "Raw lake storage"]
    )
    hits = search_index.SearchIndex.open(store).vector_search(questions, k=1)
    assert rows(hits, "question_id", "chunk_id") == [(1, "C3"), (2, "C1")]


def test_default_embeddings_retrieve_chunk_from_half_of_its_words(spark, small):
    corpus = small.knowledge_chunks.filter(length("content") > 100)
    weights = embeddings.word_weights(small.knowledge_chunks, "content")
    partial_content = array_join(
        F.filter(split("content", " "), lambda _, index: index % 2 == 0), " "
    )
    full_df = queries.embed_chunks(spark, small.data_dir).join(
        corpus, "chunk_id", "semi"
    )
    partial_df = embeddings.compute_hashed_embeddings(
        corpus.withColumn("content", partial_content), "chunk_id", "content", weights
    )
    full_matrix, partial_matrix = (
        np.array([embedding for _, embedding in rows(df)])
        for df in (full_df, partial_df)
    )
    assert (
        np.mean(
            (partial_matrix @ full_matrix.T).argmax(axis=1)
            == np.arange(len(full_matrix))
        )
        > 0.9
    )


def test_filter_on_embeddings_does_not_duplicate_embedding_expression(tiny):
    weights = embeddings.word_weights(tiny.knowledge_chunks, "content")
    embeddings_df = embeddings.compute_hashed_embeddings(
        tiny.knowledge_chunks, "chunk_id", "content", weights
    )
    assert "sort_array(vector#" in get_executed_plan(
        search.with_usable_vector(embeddings_df, "vector")
    )


def test_every_chunk_with_words_gets_a_unit_vector(spark, tiny):
    contents = dict(rows(tiny.knowledge_chunks, "chunk_id", "content"))
    vectors = dict(rows(queries.embed_chunks(spark, tiny.data_dir)))
    norms = {
        chunk: embedding and round(float(np.linalg.norm(embedding)), 5)
        for chunk, embedding in vectors.items()
    }
    assert norms == {
        chunk: 1 if any(map(str.isalnum, text or "")) else None
        for chunk, text in contents.items()
    }


def test_external_models_are_called_in_batches(spark):
    chunks = table_from_columns(spark, "knowledge_chunks", content=["ab", "ab", " "])
    embeddings_df = embeddings.compute_model_embeddings(
        chunks,
        "chunk_id",
        "content",
        lambda: lambda batch: [[len(text)] for text in batch],
    )
    assert rows(embeddings_df) == [("C1", [2]), ("C2", [2]), ("C3", None)]

    requests = table_from_columns(
        spark, "ask_log", question=["Why?", "Silence"], hits=[[hit("C1")]] * 2
    )
    answers_df = answers.generate_model_answers(
        answers.build_prompts(requests, chunks),
        lambda: lambda batch: [" So. " if "Why?" in prompt else "" for prompt in batch],
    )
    assert rows(answers_df) == [("r1", "So."), ("r2", answers.NO_EVIDENCE_ANSWER)]


def test_extractive_answers_quote_best_matching_retrieved_sentence(spark):
    chunks = table_from_columns(
        spark,
        "knowledge_chunks",
        content=["It is old. Qel stores invoices.", "Qel stores invoices too."],
    )
    requests = table_from_columns(
        spark,
        "ask_log",
        question=["What is it that stores invoices?", "Soup?"],
        hits=[[hit("C1")]] * 2,
    )
    assert rows(answers.generate_extractive_answers(requests, chunks, sentences=1)) == [
        ("r1", True, "Qel stores invoices. [C1]", ["C1"]),
        ("r2", False, answers.NO_EVIDENCE_ANSWER, []),
    ]


def test_stop_word_overlap_alone_does_not_ground_answer(spark):
    chunks = table_from_columns(
        spark, "knowledge_chunks", content=["Qel is the store for a shop."]
    )
    requests = table_from_columns(
        spark,
        "ask_log",
        question=["Who invented the marathon?", "A soup?"],
        hits=[[hit("C1")]] * 2,
    )
    ungrounded = (False, answers.NO_EVIDENCE_ANSWER, [])
    assert rows(answers.generate_extractive_answers(requests, chunks)) == [
        ("r1", *ungrounded),
        ("r2", *ungrounded),
    ]


def test_rare_matching_term_outweighs_longer_common_term(spark):
    chunks = table_from_columns(
        spark,
        "knowledge_chunks",
        content=["Dashboards load. Qel runs.", *["Dashboards."] * 9],
    )
    requests = table_from_columns(
        spark, "ask_log", question=["Qel dashboards?"], hits=[[hit("C1")]]
    )
    assert values(
        answers.generate_extractive_answers(requests, chunks, sentences=1), "answer"
    ) == ["Qel runs. [C1]"]


def test_generated_answers_cite_only_retrieved_chunks(spark, tiny):
    retrieved_ids = dict(rows(tiny.ask_log, "request_id", "hits.chunk_id"))
    answer_rows = rows(queries.generate_answers(spark, tiny.data_dir))
    assert any(grounded for _, grounded, *_ in answer_rows)
    for request_id, grounded, answer, cited_ids in answer_rows:
        assert set(cited_ids) <= set(
            retrieved_ids[request_id] or ()
        ) and grounded == bool(cited_ids)
        assert all(f"[{chunk_id}]" in answer for chunk_id in cited_ids)


def test_domain_guard_model_is_accurate_without_holdout_label_leakage(
    spark, tiny, store
):
    models.learn_domain_guard(store, tiny.probe_questions, tiny.ask_log)
    ((holdout_count, accuracy),) = rows(store.read(models.ACCURACY))
    assert holdout_count >= 50 and accuracy >= 0.85

    flipped_df = tiny.probe_questions.withColumn(
        "domain_label", expr("domain_label != (question_id % 5 = 0)")
    )
    flipped_store = create_scratch_store(spark, "flipped")
    models.learn_domain_guard(flipped_store, flipped_df.repartition(3), tiny.ask_log)
    assert rows(flipped_store.read(models.PREDICTIONS)) == rows(
        store.read(models.PREDICTIONS)
    )

    new_questions = table_from_columns(
        spark, "probe_questions", question=["Which tool?", "WHICH TOOL?"]
    )
    assert (
        len(
            set(
                values(
                    learning.score_domain(models.load_model(store), new_questions),
                    "probability",
                )
            )
        )
        == 1
    )


def test_layer_classifier_meets_holdout_accuracy_target(small, store):
    models.learn_layers(store, small.knowledge_chunks)
    ((holdout_count, accuracy),) = rows(store.read(models.ACCURACY))
    assert holdout_count >= 100 and accuracy >= 0.7
    predictions = store.read(models.PREDICTIONS)
    assert (
        predictions.count()
        == search.with_usable_vector(small.knowledge_chunks, "content_vector").count()
    )
    assert all(0 <= confidence <= 1 for confidence in values(predictions, "confidence"))
