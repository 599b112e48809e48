"""End-to-end question answering: retrieve, check grounding, generate, cite and record the requests."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, flatten, lit, size, when

from lorelake.functions.arrays import null_to_empty_array, sorted_distinct
from lorelake.functions.text import null_to_empty, sha256
from lorelake.functions.vectors import DIMENSIONS
from lorelake.operators import answers
from lorelake.operators.embeddings import compute_model_embeddings
from lorelake.operators.grounding import DEFAULT_THRESHOLD, build_guard_terms
from lorelake.operators.increments import KeyedTable
from lorelake.operators.joins import apply_bloom_filter
from lorelake.operators.rules import require_no_violations
from lorelake.operators.search import DEFAULT_TOP_K
from lorelake.plans.requests import (
    REJECTED,
    read_facts_with_technology_keys,
    record_requests,
    filter_unrecorded_requests,
)
from lorelake.plans.retrieval import KnowledgeSource, get_chunks, retrieve_with_guard
from lorelake.storage.scratch import materialize
from lorelake.storage.store import TableStore

QUESTION_HASHES = "question_hashes"

# A model factory is called once per task and returns a function that processes a batch of texts.
ModelFactory = Callable[[], Callable[[list[str]], Sequence]]


def ask_and_record(
    mart: TableStore,
    questions: DataFrame,
    chunks: KnowledgeSource,
    technologies: DataFrame,
    aliases: DataFrame,
    batch: str,
    embedder: ModelFactory | None = None,
    generator: ModelFactory | None = None,
    k: int = DEFAULT_TOP_K,
    threshold: float = DEFAULT_THRESHOLD,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Answer the valid questions and return each with its citations and its request record from the mart.

    ``embedder`` overrides the questions' existing vectors. ``generator`` receives prompts for grounded
    questions only; without it, answers are extractive. Each question gets the request id
    ``<batch>:<question_id>``, so rerunning the same ``batch`` records no duplicates; reusing an id for a
    different question is an error. Invalid questions, and those that retrieve an unknown technology, are
    quarantined. No question text is stored.
    """
    request_id = concat_ws(":", lit(batch), "question_id").alias("request_id")
    _reserve_request_ids(
        mart,
        questions.select(
            request_id, sha256(null_to_empty("question")).alias("question_sha256")
        ),
    )
    if embedder:
        vectors = compute_model_embeddings(
            questions, "question_id", "question", embedder
        )
        vectors = vectors.withColumnRenamed("vector", "question_vector")
        questions = questions.drop("question_vector").join(vectors, "question_id")
    terms = build_guard_terms(technologies, aliases)
    retrieved = materialize(
        retrieve_with_guard(questions, chunks, terms, k, threshold, dimensions)
    )
    requests = questions.select("question_id", "question", request_id)
    chunks = get_chunks(chunks)
    requests = materialize(
        requests.join(
            answers.with_citation_metadata(retrieved, chunks), "question_id", "left"
        )
    )

    generated_answers = _generate_answers(
        requests.filter("grounded"), chunks, generator
    )
    record_requests(
        mart, filter_unrecorded_requests(mart, _as_requests(requests)), technologies
    )
    facts = materialize(read_facts_with_technology_keys(mart, requests))
    _require_exactly_once(
        requests,
        facts,
        apply_bloom_filter(mart.read(REJECTED), ["request_id"], requests),
    )

    answered = requests.dropna(subset="grounded").join(
        generated_answers, "request_id", "left"
    )
    return answered.join(facts, "request_id", "left").select(
        "question_id",
        "grounded",
        coalesce("answer", lit(answers.NO_EVIDENCE_ANSWER)).alias("answer"),
        null_to_empty_array(when(col("grounded"), col("citations"))).alias("citations"),
        col("request_key").isNotNull().alias("recorded"),
        *("request_key", "retrieved_chunk_count", "citation_flag", "technology_keys"),
    )


def _reserve_request_ids(mart: TableStore, hashes: DataFrame) -> None:
    """Permanently map each request id to the hash of its question."""
    changes = KeyedTable(QUESTION_HASHES, ["request_id"]).replace(mart, hashes, hashes)
    if changes.replaced:
        require_no_violations(
            changes.leaving.select("request_id"),
            "a request id was already used for another question",
        )
    mart.commit(append={QUESTION_HASHES: changes.writes})


def _generate_answers(
    grounded: DataFrame, chunks: DataFrame, generator: ModelFactory | None
) -> DataFrame:
    requests = grounded.select("request_id", "question", col("citations").alias("hits"))
    if generator:
        return answers.generate_model_answers(
            materialize(answers.build_prompts(requests, chunks)), generator
        )
    return answers.generate_extractive_answers(requests, chunks).select(
        "request_id", "answer"
    )


def _require_exactly_once(
    requests: DataFrame, facts: DataFrame, quarantine: DataFrame
) -> None:
    counts = (
        facts.select("request_id")
        .union(quarantine.select("request_id"))
        .groupBy("request_id")
        .count()
    )
    violations = (
        requests.select("request_id")
        .join(counts, "request_id", "left")
        .filter("count IS DISTINCT FROM 1")
    )
    require_no_violations(
        violations, "a question isn't recorded or quarantined exactly once"
    )


def _as_requests(questions: DataFrame) -> DataFrame:
    """Convert questions and their retrieval results to request records.

    All retrieved technologies must be known, but only those of a cited request are written to the bridge table.
    """
    now = lit(datetime.now(UTC))
    return questions.select(
        "request_id",
        "question",
        now.alias("requested_at"),
        now.alias("logged_at"),
        lit("success").alias("status"),
        lit(None).cast("int").alias("latency_ms"),
        *(
            lit(None).cast("string").alias(name)
            for name in ("error_type", "model_name")
        ),
        size(null_to_empty_array("citations")).alias("retrieved_chunk_count"),
        col("grounded").alias("citation_flag"),
        sorted_distinct(flatten("citations.technology_ids")).alias("technology_ids"),
    )
