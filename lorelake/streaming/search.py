"""Incrementally sync the search index with the published chunks."""

from pyspark.sql.streaming import StreamingQuery

from lorelake.plans.search_index import load_chunks
from lorelake.schemas import INPUT_SCHEMAS
from lorelake.storage.scratch import materialize
from lorelake.storage.store import CommitMetadata, Snapshot, TableStore
from lorelake.streaming.changes import ChangeSet, stream_changes

CHUNKS_TABLE = "knowledge_chunks"


def index_stream(
    index_store: TableStore,
    source_store: Snapshot,
    embed: bool = False,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep the index in sync with the source store's chunks across appends, updates and rebuilds.

    A rebuild republishes all chunks, but only changed chunks are written to the index. Chunks dropped by the
    rebuild are deleted in the same commit, so no answer cites them. If ``embed`` is set, embeddings are computed here.
    """

    def apply_changes(changes: ChangeSet, commit_metadata: CommitMetadata) -> None:
        changes_df = materialize(
            changes.rows(CHUNKS_TABLE, INPUT_SCHEMAS[CHUNKS_TABLE])
        )
        upserts_df = changes_df.filter("sign > 0").to(
            INPUT_SCHEMAS[CHUNKS_TABLE].toNullable()
        )
        load_chunks(
            index_store,
            upserts_df,
            embed=embed,
            withdrawn=changes_df.filter("sign < 0"),
            marks=commit_metadata,
        )

    return stream_changes(
        "index", source_store, index_store, apply_changes, trigger_interval
    )
