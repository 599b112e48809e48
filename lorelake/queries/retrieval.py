"""Queries for knowledge chunk retrieval, out-of-domain detection and question answering."""

from pyspark.sql import DataFrame, SparkSession

from lorelake.operators import answers, chunks, embeddings, grounding, search
from lorelake.plans import asking, models, retrieval, vector_cells
from lorelake.sources.tables import Tables
from lorelake.storage.store import create_scratch_store


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question by BM25 score."""
    tables = Tables(spark, data_dir)
    return search.text_search(tables.probe_questions, tables.knowledge_chunks)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question by exact cosine similarity."""
    tables = Tables(spark, data_dir)
    return search.vector_search(tables.probe_questions, tables.knowledge_chunks)


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question by text and vector rank fusion, with citation metadata."""
    tables = Tables(spark, data_dir)
    hits = search.hybrid_search(tables.probe_questions, tables.knowledge_chunks)
    return search.with_citations(hits, tables.knowledge_chunks)


def filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hybrid search over the chunks that match each question's metadata filter."""
    tables = Tables(spark, data_dir)
    hits = search.hybrid_search(
        tables.probe_questions, tables.knowledge_chunks, filtered=True
    )
    return hits.drop("text_rank", "vector_rank")


def vector_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clustered vector index and query it for five approximate nearest neighbours per question."""
    tables = Tables(spark, data_dir)
    index_store = create_scratch_store(spark, "index")
    vector_cells.store_vector_index(index_store, tables.knowledge_chunks)
    return vector_cells.open_vector_index(index_store).search(tables.probe_questions)


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chunks per value of each filterable field."""
    return chunks.count_facets(Tables(spark, data_dir).knowledge_chunks)


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each chunk's content as a unit vector using random projection of its TF-IDF weights."""
    corpus = Tables(spark, data_dir).knowledge_chunks
    weights = embeddings.word_weights(corpus, "content")
    return embeddings.compute_hashed_embeddings(
        corpus, "chunk_id", "content", weights
    ).toDF("chunk_id", "content_vector")


def assess_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each question as in or out of the knowledge base's domain, with a reason code."""
    tables = Tables(spark, data_dir)
    guard_terms = grounding.build_guard_terms(
        tables.mart_technology, tables.technology_alias
    )
    return grounding.assess_questions(
        tables.probe_questions, text_search(spark, data_dir), guard_terms
    )


def calibrate_grounding_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the domain guard threshold on labelled questions and return it with the calibration details."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark, "guard")
    retrieval.calibrate_guard(store, tables.probe_questions, tables.knowledge_chunks)
    return store.read("calibration")


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation, the domain guard, retrieval and citation for each question and return the stored results."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark, "answers")
    guard_terms = grounding.build_guard_terms(
        tables.mart_technology, tables.technology_alias
    )
    retrieval.answer_questions(
        store, tables.probe_questions, tables.knowledge_chunks, guard_terms
    )
    return store.read(retrieval.ANSWERS)


def ask_and_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question with full citations, record the request in a new mart, and return the answer and record."""
    tables = Tables(spark, data_dir)
    mart = create_scratch_store(spark, "mart")
    return asking.ask_and_record(
        mart,
        tables.probe_questions,
        tables.knowledge_chunks,
        tables.mart_technology,
        tables.technology_alias,
        "probes",
    )


def ask_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response and citations for each successful logged request."""
    return answers.extract_logged_responses(Tables(spark, data_dir).ask_log)


def prompt_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's model prompt from its question and retrieved chunks."""
    tables = Tables(spark, data_dir)
    return answers.build_prompts(tables.ask_log, tables.knowledge_chunks)


def generate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an extractive answer for each logged question, quoting and citing only its retrieved chunks."""
    tables = Tables(spark, data_dir)
    return answers.generate_extractive_answers(tables.ask_log, tables.knowledge_chunks)


def learned_domain_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an in-domain classifier and return its predictions for all probe and logged questions."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark, "guard-model")
    models.learn_domain_guard(store, tables.probe_questions, tables.ask_log)
    return store.read(models.PREDICTIONS)


def learned_layer_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an architecture layer classifier on chunk vectors and return its prediction for each usable chunk."""
    store = create_scratch_store(spark, "layer-model")
    models.learn_layers(store, Tables(spark, data_dir).knowledge_chunks)
    return store.read(models.PREDICTIONS)
