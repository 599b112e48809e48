"""A persisted search index that is loaded incrementally and can be queried across sessions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from lorelake.errors import require
from lorelake.functions.vectors import DIMENSIONS
from lorelake.operators import search
from lorelake.operators.chunks import build_search_documents
from lorelake.operators.embeddings import (
    HASHED_DIMENSIONS,
    compute_hashed_embeddings,
    word_weights,
)
from lorelake.operators.increments import KeyedTable
from lorelake.operators.rules import require_unique_key
from lorelake.operators.text_index import TextIndex
from lorelake.operators.vector_index import VectorIndex
from lorelake.plans import vector_cells
from lorelake.schemas import INPUT_SCHEMAS
from lorelake.session import run_concurrently
from lorelake.sources.inline import empty_table
from lorelake.storage.scratch import materialize, materialize_with_metrics
from lorelake.storage.store import (
    CommitMetadata,
    PartitionedWrite,
    Snapshot,
    TableStore,
)
from lorelake.storage.upkeep import optimize_tables

DOCUMENTS = "documents"
REFUSED_CHUNKS = "refused_chunks"
WEIGHTS = "word_weights"
POSTINGS = "postings"
FREQUENCIES = "token_frequencies"

# Compact the postings once the number of replaced or deleted chunks exceeds this multiple of the indexed chunk count.
MAX_TURNOVER = 2


def load_chunks(
    index: TableStore,
    chunks: DataFrame,
    dimensions: int | None = None,
    embed: bool = False,
    withdrawn: DataFrame | None = None,
    marks: CommitMetadata | None = None,
) -> dict[str, int]:
    """Atomically upsert chunks by ``chunk_id`` and return the added, replaced, unchanged and refused counts.

    Only new or changed chunks and the versions they replace are analysed, so reloading the same input commits
    nothing. A chunk that becomes invalid moves from the index to quarantine and is reindexed once corrected.
    IDs in ``withdrawn`` are deleted unless they also appear in ``chunks``. With ``embed``, embeddings are computed
    here, using word weights that are fitted on the first such load and reused by all later loads.
    """
    dimensions = (
        dimensions
        or index.marks.get("dimensions")
        or (HASHED_DIMENSIONS if embed else DIMENSIONS)
    )
    require(
        index.marks.get("dimensions", dimensions) == dimensions,
        "the index has vectors of another length",
    )
    overwrites = {}
    appends = {}
    marks = dict(marks or {})
    if embed or WEIGHTS in index:
        if not index.rows(WEIGHTS):
            overwrites[WEIGHTS] = word_weights(chunks, "content")
        weights = overwrites[WEIGHTS] if overwrites else index.read(WEIGHTS)
        chunks = _with_embeddings(chunks, "chunk_id", "content", weights, dimensions)
    is_valid = col("status") == "indexed"
    chunks = build_search_documents(chunks, dimensions)
    chunks, metrics = materialize_with_metrics(
        chunks, fit=count_if(is_valid), unfit=count_if(~is_valid)
    )
    require_unique_key(chunks, "the published chunks", "chunk_id")

    affected = (
        chunks
        if withdrawn is None
        else chunks.select("chunk_id").union(withdrawn.select("chunk_id"))
    )
    document_change, quarantine_change = run_concurrently(
        index.spark,
        lambda: KeyedTable(DOCUMENTS, ["chunk_id"]).replace(
            index, affected, chunks.filter(is_valid)
        ),
        lambda: KeyedTable(REFUSED_CHUNKS, ["chunk_id"]).replace(
            index, affected, chunks.filter(~is_valid)
        ),
    )
    if document_change.writes and (
        metrics["fit"] or document_change.removed or DOCUMENTS not in index
    ):
        text_delta, (vector_overwrites, vector_appends, vector_metadata) = (
            run_concurrently(
                index.spark,
                lambda: TextIndex.of_change(document_change.signed()),
                lambda: vector_cells.prepare_vector_index_update(
                    index,
                    index.read(DOCUMENTS, chunks.schema),
                    document_change,
                    dimensions,
                ),
            )
        )
        overwrites |= vector_overwrites
        appends |= {
            DOCUMENTS: document_change.writes,
            **_sort_by_token(text_delta),
            **vector_appends,
        }
        marks |= {
            "turnover": index.marks.get("turnover", 0)
            + document_change.replaced
            + document_change.removed,
            **vector_metadata,
        }
    if quarantine_change.writes and (
        metrics["unfit"] or quarantine_change.removed or REFUSED_CHUNKS not in index
    ):
        appends[REFUSED_CHUNKS] = quarantine_change.writes

    count_before = index.rows(DOCUMENTS)
    if appends or marks:
        index.commit(overwrites, appends, marks=marks | {"dimensions": dimensions})
        if index.marks.get("turnover", 0) > MAX_TURNOVER * index.rows(DOCUMENTS):
            compact_postings(index)
        optimize_tables(index)
    added = index.rows(DOCUMENTS) - count_before + document_change.removed
    unchanged = metrics["fit"] - added - document_change.replaced
    return {
        "added": added,
        "replaced": document_change.replaced,
        "unchanged": unchanged,
        "refused": metrics["unfit"],
    }


def withdraw_chunks(index: TableStore, chunk_ids: DataFrame) -> int:
    """Delete chunks from the index and quarantine, and return how many were indexed. Unknown IDs are ignored."""
    require(DOCUMENTS in index, f"{index.root} is no search index")
    count_before = index.rows(DOCUMENTS)
    load_chunks(
        index,
        empty_table(index.spark, INPUT_SCHEMAS["knowledge_chunks"]),
        withdrawn=chunk_ids,
    )
    return count_before - index.rows(DOCUMENTS)


def cluster_vectors(index: TableStore) -> None:
    """Cluster the index's vectors for :meth:`SearchIndex.nearest_chunks`. Later loads keep the cells up to date."""
    vector_cells.store_vector_index(
        index, index.read(DOCUMENTS), index.marks["dimensions"]
    )


def compact_postings(index: TableStore) -> None:
    """Rewrite the text index without deltas that net to zero. Loads run this when ``MAX_TURNOVER`` is exceeded."""
    postings = (
        index.read(POSTINGS)
        .groupBy("chunk_id", "token", "length")
        .agg(F.sum("frequency").alias("frequency"))
    )
    postings = postings.filter("frequency != 0").to(index.schema(POSTINGS).toNullable())
    frequencies = (
        index.read(FREQUENCIES)
        .groupBy("token")
        .agg(*(F.sum(name).alias(name) for name in ("holders", "length")))
    )
    index.commit(
        _sort_by_token(TextIndex(postings, frequencies.filter("holders != 0"))),
        marks={"turnover": 0},
    )


@dataclass(frozen=True)
class SearchIndex:
    """A snapshot of the search index at the time it was opened. Searches never read chunk content."""

    documents: DataFrame
    text: TextIndex
    dimensions: int
    weights: DataFrame | None
    cells: VectorIndex | None

    @classmethod
    def open(cls, index: Snapshot) -> "SearchIndex":
        text_index = TextIndex(index.read(POSTINGS), index.read(FREQUENCIES))
        weights = index.read(WEIGHTS) if WEIGHTS in index else None
        vector_index = (
            vector_cells.open_vector_index(index)
            if vector_cells.CELLS in index
            else None
        )
        return cls(
            index.read(DOCUMENTS),
            text_index,
            index.marks["dimensions"],
            weights,
            vector_index,
        )

    def with_vectors(self, questions: DataFrame) -> DataFrame:
        """Embed the questions with the index's word weights, or keep their existing vectors if it has no weights."""
        if self.weights is None:
            return questions
        return _with_embeddings(
            questions, "question_id", "question", self.weights, self.dimensions
        )

    def text_search(
        self,
        questions: DataFrame,
        k: int = search.DEFAULT_TOP_K,
        filtered: bool = False,
    ) -> DataFrame:
        return self.text.search(questions, k, self.documents if filtered else None)

    def vector_search(
        self,
        questions: DataFrame,
        k: int = search.DEFAULT_TOP_K,
        filtered: bool = False,
    ) -> DataFrame:
        return search.vector_search(
            self.with_vectors(questions), self.documents, k, filtered, self.dimensions
        )

    def nearest_chunks(
        self,
        questions: DataFrame,
        k: int = search.DEFAULT_TOP_K,
        target_recall: float = 0.9,
    ) -> DataFrame:
        """Approximate :meth:`vector_search` by probing only the cells expected to reach ``target_recall``."""
        require(
            self.cells is not None, "the vectors of the index haven't been clustered"
        )
        return self.cells.search(self.with_vectors(questions), k, target_recall)

    def hybrid_search(
        self,
        questions: DataFrame,
        k: int = search.DEFAULT_TOP_K,
        filtered: bool = False,
    ) -> DataFrame:
        """Fuse the text and vector rankings, including ``text_score`` for hits found by the text search."""
        text_hits, vector_hits = run_concurrently(
            questions.sparkSession,
            lambda: materialize(self.text_search(questions, k, filtered)),
            lambda: self.vector_search(questions, k, filtered),
        )
        text_scores = text_hits.selectExpr(
            "question_id", "chunk_id", "score AS text_score"
        )
        fused = search.fuse_rankings(text_hits, vector_hits, k).join(
            text_scores, ["question_id", "chunk_id"], "left"
        )
        return fused.select(
            "question_id",
            "hit_rank",
            "chunk_id",
            "score",
            "text_rank",
            "text_score",
            "vector_rank",
        )


def _sort_by_token(text_index: TextIndex) -> dict[str, PartitionedWrite]:
    return {
        POSTINGS: PartitionedWrite(
            text_index.postings, None, order=["token", "chunk_id"]
        ),
        FREQUENCIES: PartitionedWrite(text_index.frequencies, None, order=["token"]),
    }


def _with_embeddings(
    df: DataFrame,
    key_column: str,
    text_column: str,
    weights: DataFrame,
    dimensions: int,
) -> DataFrame:
    vectors = compute_hashed_embeddings(
        df, key_column, text_column, weights, dimensions
    ).toDF(key_column, f"{text_column}_vector")
    return df.drop(f"{text_column}_vector").join(vectors, key_column, "left")
