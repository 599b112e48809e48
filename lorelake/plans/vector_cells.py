"""Persist the clustered vector index and maintain it incrementally.

Each load assigns new vectors to their nearest cells, appends them, and updates the centroids for the added and
removed vectors. Removed vectors are only tombstoned. Once growth exceeds ``MAX_GROWTH``, all vectors are
reclustered. The threshold is a multiple of the previously clustered count, so the amortized cost per vector
is constant.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lorelake.functions.vectors import DIMENSIONS
from lorelake.operators.increments import KeyedTable, TableChange, signed
from lorelake.operators.vector_index import VectorIndex, build_vector_index
from lorelake.storage.scratch import materialize
from lorelake.storage.store import (
    Changes,
    CommitMetadata,
    PartitionedWrite,
    Snapshot,
    TableStore,
)

VECTORS = "cell_vectors"
RETIRED = "retired_vectors"
CELLS = "cells"
REGIONS = "regions"
# Recluster once the stored vector count exceeds this multiple of the count at the last clustering.
MAX_GROWTH = 4

_VECTOR_LOCATIONS = KeyedTable("vector_places", ["chunk_id"])
_VERSION_KEY = ["chunk_id", "load"]


def store_vector_index(
    index: TableStore, chunks: DataFrame, dimensions: int = DIMENSIONS
) -> None:
    """Cluster the chunk vectors and persist the index for reuse across question batches."""
    tables, metadata = _build_cluster_tables(index, chunks, dimensions)
    index.commit(tables, marks=metadata)


def open_vector_index(index: Snapshot) -> VectorIndex:
    """Open the index written by :func:`store_vector_index`, including changes from all later loads."""
    vectors = index.read(VECTORS)
    for tombstones in index.read_present(RETIRED):
        vectors = vectors.join(tombstones, _VERSION_KEY, "anti")
    return VectorIndex(vectors.drop("load"), index.read(CELLS), index.read(REGIONS))


def prepare_vector_index_update(
    index: Snapshot, existing_chunks: DataFrame, change: TableChange, dimensions: int
) -> tuple[Changes, Changes, CommitMetadata]:
    """Return the vector index overwrites, appends and commit metadata for a ``change`` to ``existing_chunks``.

    All three are empty if the vectors haven't been clustered.
    """
    if VECTORS not in index:
        return {}, {}, {}
    vector_count = index.rows(VECTORS) + change.arriving.count()
    if (
        not index.rows(CELLS)
        or vector_count > MAX_GROWTH * index.marks["clustered_chunks"]
    ):
        current_chunks = existing_chunks.join(
            change.leaving, "chunk_id", "anti"
        ).unionByName(change.arriving)
        tables, metadata = _build_cluster_tables(
            index,
            materialize(current_chunks.select("chunk_id", "content_vector")),
            dimensions,
        )
        return tables, {}, metadata

    vector_index = open_vector_index(index)
    added = materialize(_with_load_version(index, vector_index.place(change.arriving)))
    location_change = _VECTOR_LOCATIONS.replace(
        index, change.signed(), added.drop("vector")
    )
    removed = location_change.leaving.join(
        change.leaving.selectExpr("chunk_id", "content_vector AS vector"), "chunk_id"
    )
    cells, regions = vector_index.centres_after(signed([added], [removed]), dimensions)
    appends = {
        VECTORS: _sort_by_cell(added),
        RETIRED: location_change.leaving.select(*_VERSION_KEY),
        _VECTOR_LOCATIONS.name: location_change.writes,
    }
    return {CELLS: cells, REGIONS: regions}, appends, {}


def _build_cluster_tables(
    index: Snapshot, chunks: DataFrame, dimensions: int
) -> tuple[Changes, CommitMetadata]:
    vector_index = build_vector_index(chunks, dimensions)
    vectors = _with_load_version(index, vector_index.vectors)
    tables = {
        VECTORS: _sort_by_cell(vectors),
        RETIRED: vectors.select(*_VERSION_KEY).limit(0),
        _VECTOR_LOCATIONS.name: PartitionedWrite(
            vectors.drop("vector"), _VECTOR_LOCATIONS.buckets(index)
        ),
        CELLS: vector_index.cells,
        REGIONS: vector_index.regions,
    }
    return tables, {"clustered_chunks": vectors.count()}


def _with_load_version(index: Snapshot, vectors: DataFrame) -> DataFrame:
    return vectors.select(
        "chunk_id",
        lit(index.version + 1).cast("bigint").alias("load"),
        "region",
        "cell",
        "vector",
    )


def _sort_by_cell(vectors: DataFrame) -> PartitionedWrite:
    return PartitionedWrite(vectors, None, order=["region", "cell", "chunk_id"])
