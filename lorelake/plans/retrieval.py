"""Build the search index, calibrate the domain guard, and answer batches of questions."""

from functools import partial

from pyspark.sql import DataFrame

from lorelake.errors import require
from lorelake.functions.requests import question_fault
from lorelake.functions.vectors import DIMENSIONS
from lorelake.operators import grounding, search
from lorelake.operators.answers import build_guarded_results
from lorelake.plans.search_index import SearchIndex, load_chunks
from lorelake.schemas import INPUT_SCHEMAS
from lorelake.session import run_concurrently
from lorelake.sources.inline import inline_table
from lorelake.storage.formats import FORMATS
from lorelake.storage.scratch import materialize
from lorelake.storage.store import Snapshot, TableStore

ANSWERS = "answered_questions"
REFUSED_QUESTIONS = "refused_questions"

# Retrieval source: a DataFrame of chunks or a persisted search index.
KnowledgeSource = DataFrame | SearchIndex


def index_chunks(
    index: TableStore,
    jsonl_paths: str | list[str],
    dimensions: int | None = None,
    embed: bool = False,
) -> dict[str, int]:
    """Index published JSON Lines files with :func:`load_chunks`. The input must not be empty."""
    chunks = (
        FORMATS["jsonl"]
        .reader(index.spark, INPUT_SCHEMAS["knowledge_chunks"])
        .load(jsonl_paths)
    )
    require(not chunks.isEmpty(), "there are no documents to index")
    return load_chunks(index, chunks, dimensions, embed)


def get_chunks(source: KnowledgeSource) -> DataFrame:
    return source.documents if isinstance(source, SearchIndex) else source


def calibrate_guard(
    settings: TableStore, questions: DataFrame, chunks: DataFrame
) -> None:
    """Write the labelled ``question_scores`` and their ``calibration``, and update the threshold if it is usable."""
    labelled = questions.dropna(subset="domain_label")
    hits = search.text_search(labelled, chunks)
    scores = materialize(
        grounding.with_max_search_score(
            labelled.select("question_id", "domain_label"), hits
        )
    )
    calibration = grounding.calibration(scores)
    result = calibration.first()
    settings.commit(
        {
            "question_scores": scores,
            "calibration": inline_table(settings.spark, [result], calibration.schema),
        },
        marks=(
            {
                "threshold": result.threshold,
                "calibration_method": result.calibration_method,
            }
            if result.usable
            else {}
        ),
    )


def get_guard_threshold(settings: Snapshot) -> float:
    """Return the threshold from the latest usable calibration, or the default if there is none."""
    return settings.marks.get("threshold", grounding.DEFAULT_THRESHOLD)


def answer_questions(
    output_store: TableStore,
    questions: DataFrame,
    chunks: KnowledgeSource,
    terms: DataFrame,
    k: int = search.DEFAULT_TOP_K,
    threshold: float = grounding.DEFAULT_THRESHOLD,
    dimensions: int = DIMENSIONS,
) -> None:
    """Run validation, the domain guard, retrieval and citation, then write the answered and rejected questions.

    Neither table stores the question text.
    """
    rejected = questions.select("question_id", question_fault().alias("reason")).dropna(
        subset="reason"
    )
    answered = retrieve_with_guard(questions, chunks, terms, k, threshold, dimensions)
    output_store.commit({ANSWERS: answered, REFUSED_QUESTIONS: rejected})


def retrieve_with_guard(
    questions: DataFrame,
    chunks: KnowledgeSource,
    terms: DataFrame,
    k: int,
    threshold: float,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return each valid question's guard verdict with its retrieved and cited chunks.

    The guard and retrieval share a single text search.
    """
    valid_questions = questions.filter(question_fault().isNull())
    if isinstance(chunks, SearchIndex):
        text_search, vector_search = chunks.text_search, chunks.vector_search
    else:
        text_search = partial(search.text_search, chunks=chunks)
        vector_search = partial(
            search.vector_search, chunks=chunks, dimensions=dimensions
        )
    text_hits, vector_hits = run_concurrently(
        questions.sparkSession,
        lambda: materialize(text_search(valid_questions, k=k)),
        lambda: materialize(vector_search(valid_questions, k=k)),
    )
    hits, assessment = run_concurrently(
        questions.sparkSession,
        lambda: search.with_citations(
            search.fuse_rankings(text_hits, vector_hits, k), get_chunks(chunks)
        ),
        lambda: grounding.assess_questions(
            valid_questions, text_hits, terms, threshold
        ),
    )
    return build_guarded_results(assessment, hits)
