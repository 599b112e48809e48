"""Tests that vector cells and postings stay in sync across loads, deletes and rebuilds. All data is synthetic."""

import numpy as np
import pytest

from lorelake.errors import GateError
from lorelake.operators import vector_index
from lorelake.plans import search_index, vector_cells
from lorelake.plans.search_index import (
    DOCUMENTS,
    POSTINGS,
    REFUSED_CHUNKS,
    SearchIndex,
    load_chunks,
    withdraw_chunks,
)
from lorelake.storage.store import TableStore
from lorelake.streaming.search import CHUNKS_TABLE, index_stream
from tests.helpers import table_from_columns, get_executed_plan, rows, values, vector
from tests.test_search_index import make_chunks_from_contents, search_chunk_ids


def generate_clustered_vectors(seed: int, ids) -> dict[str, list[float]]:
    centroids = np.random.default_rng(0).standard_normal((12, 32))
    rng = np.random.default_rng(seed)
    return {
        f"c{n}": (rng.choice(centroids) + rng.standard_normal(32) / 2)
        .astype(np.float32)
        .tolist()
        for n in ids
    }


def make_chunks_from_vectors(spark, vectors: dict):
    contents = ["text"] * len(vectors)
    return table_from_columns(
        spark,
        "knowledge_chunks",
        chunk_id=vectors,
        content=contents,
        content_vector=vectors.values(),
    )


def find_nearest_chunks(store, *vectors, k: int = 5):
    questions_df = table_from_columns(
        store.spark, "probe_questions", question_vector=vectors
    )
    return SearchIndex.open(TableStore(store.spark, store.root)).nearest_chunks(
        questions_df, k
    )


def unit(vectors) -> np.ndarray:
    return np.array(vectors) / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_incremental_load_updates_cells_without_rewriting_them(
    spark, store, monkeypatch
):
    monkeypatch.setattr(vector_index, "CELLS_PER_REGION", 8)
    initial = generate_clustered_vectors(1, range(400))
    upserts = generate_clustered_vectors(2, range(350, 500))
    deletes = generate_clustered_vectors(3, range(20))
    load_chunks(store, make_chunks_from_vectors(spark, initial))
    search_index.cluster_vectors(store)
    clustered_snapshot = store.at(store.version)
    load_chunks(
        store,
        make_chunks_from_vectors(spark, upserts),
        withdrawn=make_chunks_from_vectors(spark, deletes),
    )
    assert set(clustered_snapshot.folders(vector_cells.VECTORS)) < set(
        store.folders(vector_cells.VECTORS)
    )
    assert (store.rows(vector_cells.VECTORS), store.rows(vector_cells.RETIRED)) == (
        550,
        70,
    )

    active_vectors = {
        key: embedding
        for key, embedding in (initial | upserts).items()
        if key not in deletes
    }
    index = SearchIndex.open(store)
    assignments = rows(index.cells.vectors, "chunk_id", "region", "cell", "vector")
    assert [(chunk_id, embedding) for chunk_id, *_, embedding in assignments] == sorted(
        active_vectors.items()
    )
    for column_index, (level, centroids_df) in enumerate(
        (("region", index.cells.regions), ("cell", index.cells.cells)), start=1
    ):
        assert sum(values(centroids_df, "size")) == len(active_vectors)
        for key, size, mean in rows(centroids_df, level, "size", "mean"):
            members = unit([row[-1] for row in assignments if row[column_index] == key])
            assert size == len(members) and mean == pytest.approx(
                members.mean(axis=0), abs=1e-9
            )

    query_vectors = list(generate_clustered_vectors(4, range(40)).values())
    fifth_best_scores = np.sort(
        unit(query_vectors) @ unit(list(active_vectors.values())).T
    )[:, -5]
    hits = rows(find_nearest_chunks(store, *query_vectors), "question_id", "score")
    assert (
        len(hits) == 200
        and np.mean(
            [
                score >= fifth_best_scores[question_id - 1] - 1e-6
                for question_id, score in hits
            ]
        )
        >= 0.9
    )


def test_vectors_are_reclustered_after_large_load(spark, store):
    load_chunks(
        store, make_chunks_from_vectors(spark, {"a": vector(1), "b": vector(0, 1)})
    )
    with pytest.raises(GateError, match="haven't been clustered"):
        find_nearest_chunks(store, vector(1))
    search_index.cluster_vectors(store)
    load_chunks(
        store,
        make_chunks_from_vectors(
            spark, generate_clustered_vectors(1, range(98)) | {"a": vector(-1)}
        ),
    )
    assert store.rows(vector_cells.CELLS) > 5 and store.rows(vector_cells.RETIRED) == 0
    hits_df = find_nearest_chunks(store, vector(-1), vector(0, 1), k=1)
    assert values(hits_df, "chunk_id") == ["a", "b"] and "(cell," in get_executed_plan(
        hits_df
    )


def test_deleted_chunks_are_unsearchable_and_postings_are_eventually_purged(
    spark, store
):
    load_chunks(
        store,
        make_chunks_from_contents(
            spark, **dict.fromkeys("abcd", "some words"), blank=" "
        ),
    )
    assert (
        withdraw_chunks(
            store, make_chunks_from_contents(spark, a="", blank="", unknown="")
        )
        == 1
    )
    assert (store.rows(POSTINGS), store.rows(REFUSED_CHUNKS)) == (10, 0)
    assert withdraw_chunks(store, make_chunks_from_contents(spark, b="", c="")) == 2
    assert store.rows(POSTINGS) == 2 and search_chunk_ids(store, "words") == ["d"]


def test_index_stream_syncs_rebuilt_chunks_without_embeddings(spark, store, tmp_path):
    source_store = TableStore(spark, str(tmp_path / "published"), "jsonl")

    def overwrite_chunks(**contents: str) -> None:
        source_store.commit(
            {
                CHUNKS_TABLE: make_chunks_from_contents(spark, **contents).drop(
                    "content_vector"
                )
            }
        )

    def sync_index() -> TableStore:
        index_stream(
            TableStore(spark, store.root), source_store, embed=True
        ).awaitTermination()
        return TableStore(spark, store.root)

    overwrite_chunks(kept="lake house", changed="old lake", dropped="old house")
    before = sync_index()
    overwrite_chunks(kept="lake house", passing="old pond")
    overwrite_chunks(kept="lake house", changed="new lake", added="new house")
    after = sync_index()
    assert values(after.read(DOCUMENTS), "chunk_id") == ["added", "changed", "kept"]
    assert set(values(after.added_since(before, POSTINGS), "chunk_id")) == {
        "added",
        "changed",
        "dropped",
    }
    assert (
        search_chunk_ids(after, "old new") == ["added", "changed"]
        and sync_index().version == after.version
    )
