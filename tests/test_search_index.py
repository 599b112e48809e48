"""Searching the persisted index matches searching its chunks directly, regardless of load history."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, expr, lit, reverse

from lorelake.errors import GateError
from lorelake.operators import grounding, ranking, search, text_index
from lorelake.operators.chunks import build_search_documents
from lorelake.plans import retrieval
from lorelake.plans.search_index import (
    DOCUMENTS,
    FREQUENCIES,
    POSTINGS,
    REFUSED_CHUNKS,
    SearchIndex,
    load_chunks,
    compact_postings,
)
from lorelake.storage.store import TableStore
from tests.helpers import (
    table_from_columns,
    get_executed_plan,
    recorded_plans,
    rows,
    values,
    vector,
)
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def fit(tiny):
    return build_search_documents(tiny.knowledge_chunks).filter("status = 'indexed'")


@pytest.fixture(scope="module")
def index(spark, tiny, tmp_path_factory):
    """Index all chunks through incremental loads that include synthetic updates and one deleted chunk."""
    chunks = tiny.knowledge_chunks
    root = str(tmp_path_factory.mktemp("index"))
    bucket = expr("pmod(hash(chunk_id), 3)")
    deleted_chunk = make_chunks_from_contents(spark, ghost="technology data " * 3)
    batches = [
        chunks.filter(bucket > 0)
        .withColumn("content", reverse("content"))
        .union(deleted_chunk),
        chunks.filter(bucket < 2).withColumn(
            "content", concat("content", lit(" technology"))
        ),
        chunks.union(deleted_chunk.withColumn("content", lit(" "))),
    ]
    for batch in batches:
        load_chunks(TableStore(spark, root), batch)
    return SearchIndex.open(TableStore(spark, root))


def make_chunks_from_contents(spark, **contents):
    vectors = [vector(1)] * len(contents)
    return table_from_columns(
        spark,
        "knowledge_chunks",
        chunk_id=contents,
        content=contents.values(),
        content_vector=vectors,
    )


def search_chunk_ids(store, question: str) -> list[str]:
    questions = table_from_columns(store.spark, "probe_questions", question=[question])
    return values(
        SearchIndex.open(TableStore(store.spark, store.root)).text_search(questions),
        "chunk_id",
    )


@pytest.mark.parametrize("filtered", [False, True])
def test_index_hits_and_scores_match_direct_search(tiny, index, fit, filtered):
    questions = tiny.probe_questions
    expected = search.text_search(questions, fit, filtered=filtered)
    assert_same_rows(
        index.text_search(questions, filtered=filtered).toArrow(), expected.toArrow()
    )
    hybrid_hits = index.hybrid_search(questions, filtered=filtered).drop("text_score")
    assert rows(hybrid_hits) == rows(
        search.hybrid_search(questions, fit, filtered=filtered)
    )


def test_batch_above_pushdown_and_broadcast_limits_returns_same_hits(
    tiny, index, fit, monkeypatch, as_if_large
):
    expected = search.text_search(tiny.probe_questions, fit).toArrow()
    monkeypatch.setattr(text_index, "MAX_LISTED_CHARACTERS", 0)
    monkeypatch.setattr(ranking, "MAX_BROADCAST_QUESTIONS", 0)
    assert_same_rows(index.text_search(tiny.probe_questions).toArrow(), expected)


def test_search_prunes_content_column_and_pushes_down_token_filter(tiny, index):
    with recorded_plans() as plans:
        plans.append(
            get_executed_plan(index.hybrid_search(tiny.probe_questions, filtered=True))
        )
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert not [scan for scan in scans if re.search(r"\bcontent#", scan)]
    postings_scans = [scan for scan in scans if "frequency#" in scan]
    assert postings_scans and all("In(token" in scan for scan in postings_scans)


def test_index_retrieval_and_guard_verdicts_match_direct_search(
    spark, tiny, index, fit
):
    questions = tiny.probe_questions
    terms = grounding.build_guard_terms(
        tiny.mart_technology.limit(0), tiny.technology_alias
    )
    actual, expected = (
        rows(retrieval.retrieve_with_guard(questions, chunks, terms, 5, 4.0))
        for chunks in (index, fit)
    )
    assert actual == expected
    question_log = questions.select("question_id", "question")
    actual, expected = (
        rows(grounding.assess_log(question_log, chunks, terms, 6.0))
        for chunks in (index.text, fit)
    )
    assert actual == expected and {verdict for _, verdict in actual} == {False, True}


def test_incremental_load_writes_in_proportion_to_changes(spark, store):
    texts = {f"c{number}": f"common word{number}" for number in range(400)}
    assert load_chunks(store, make_chunks_from_contents(spark, **texts))["added"] == 400
    before = store.at(store.version)
    batch = make_chunks_from_contents(
        spark, **texts | {"c7": "fresh", "c8": None, "new": "other"}
    )
    assert load_chunks(store, batch) == {
        "added": 1,
        "replaced": 1,
        "unchanged": 398,
        "refused": 1,
    }
    assert rows(
        store.added_since(before, POSTINGS), "chunk_id", "token", "frequency"
    ) == [
        *[("c7", "common", -1), ("c7", "fresh", 1), ("c7", "word7", -1)],
        *[("c8", "common", -1), ("c8", "word8", -1), ("new", "other", 1)],
    ]
    assert store.added_since(before, DOCUMENTS).count() < 150
    assert values(store.read(REFUSED_CHUNKS), "chunk_id") == ["c8"]

    version = store.version
    assert load_chunks(store, batch) == {
        "added": 0,
        "replaced": 0,
        "unchanged": 400,
        "refused": 1,
    }
    assert store.version == version and search_chunk_ids(
        store, "word7 word8 word9 fresh"
    ) == ["c7", "c9"]

    compact_postings(store)
    assert (store.rows(POSTINGS), store.rows(FREQUENCIES)) == (2 * 398 + 2, 398 + 4)
    load_chunks(store, make_chunks_from_contents(spark, c8="word8"))
    assert (
        search_chunk_ids(store, "word7 word8") == ["c8"]
        and store.rows(REFUSED_CHUNKS) == 0
    )


def test_index_load_is_atomic(spark, store, monkeypatch):
    load_chunks(store, make_chunks_from_contents(spark))
    assert search_chunk_ids(store, "old") == []
    load_chunks(store, make_chunks_from_contents(spark, a="old"))
    with pytest.raises(GateError, match="no key"):
        load_chunks(
            store,
            make_chunks_from_contents(spark, a="one").union(
                make_chunks_from_contents(spark, a="two")
            ),
        )
    monkeypatch.setattr(
        store, "_publish", lambda *_: Path("/no/such/record").read_text()
    )
    with pytest.raises(OSError):
        load_chunks(store, make_chunks_from_contents(spark, a="new", b="new"))
    assert (search_chunk_ids(store, "old"), search_chunk_ids(store, "new")) == (
        ["a"],
        [],
    )
