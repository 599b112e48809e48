"""Find clusters of near-duplicate embeddings using collision counting on sorted projections.

Identical vectors are deduplicated into one node. Nodes with the same label are compared in tiles (pairs of
bounded-size blocks). Each task counts collisions, verifies the candidate pairs, and returns only link counts
and a spanning forest.

Each projection window covers a fixed fraction of a label's nodes, so collision counting alone is quadratic.
When it is cheaper, nodes are first partitioned into cells across multiple hash tables. The chance that every
table separates a similar pair is a thousand times lower than the miss rate of collision counting, so
collision counting determines recall at any scale.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from lorelake.functions.vectors import is_usable
from lorelake.llm.batches import to_list_array, to_matrix
from lorelake.llm.projections import Cells, CollisionCounter, normalize_rows
from lorelake.operators.components import connected_components, with_component
from lorelake.operators.joins import lookup_join
from lorelake.operators.sizing import get_shuffle_partitions
from lorelake.storage.scratch import materialize, ship_library


@dataclass(frozen=True)
class PartitionLayout:
    """Settings for partitioning vectors into :class:`Cells`, then into blocks of about ``block_size``."""

    block_size: int = 2048
    cell_miss_rate: float = 1e-9
    copy_cost: int = 1000


def find_embedding_duplicates(
    embeddings: DataFrame,
    counter: CollisionCounter = CollisionCounter(),
    layout: PartitionLayout = PartitionLayout(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if they have the same label and dimension, and their cosine similarity is at
    or above the counter's threshold. With ``label=None``, labels are ignored. Each connected component
    is identified by its smallest id, and the row with that id is kept.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. A row with a null id has no links or component, and is kept.
    Duplicate rows each produce an output row and are linked to each other. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    ids = embeddings[id_column].cast("bigint")
    vectors = embeddings[vector_column]
    labels = embeddings[label].cast("string") if label else lit("")
    group_key = concat(size(vectors).cast("string"), lit(":"), labels)
    fingerprint = concat_ws(
        ":", *(xxhash64(lit(salt), group_key, vectors) for salt in range(2))
    )
    is_comparable = (
        ids.isNotNull() & group_key.isNotNull() & is_usable(vectors, size(vectors))
    )
    rows = embeddings.select(ids, when(is_comparable, fingerprint), group_key, vectors)
    rows = rows.toDF("node", "fingerprint", "group", "vector")
    nodes = materialize(
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "group", "vector")
        .agg(F.min("node").alias("node"), count("*").alias("copies"))
    )

    tile_results = materialize(
        _compare_tiles(_assign_cells(nodes, counter, layout), counter, layout)
    )
    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    results = nodes.join(degrees, "node", "left").select(
        "fingerprint",
        "node",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    results = with_component(
        results,
        "node",
        connected_components(tile_results.select("node", "root")),
        "component",
    )

    component = coalesce("component", "node")
    return lookup_join(
        rows.select("node", "fingerprint"),
        materialize(results.drop("node")),
        "fingerprint",
    ).select(
        col("node").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        col("node").eqNullSafe(component).alias("kept"),
    )


def _assign_cells(
    nodes: DataFrame, counter: CollisionCounter, layout: PartitionLayout
) -> DataFrame:
    """Return one row per node and hash ``table``, with its ``cell`` and its cells in ``earlier`` tables."""

    def assign_partition_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), layout.block_size):
                yield from _assign_batch_cells(
                    batch.slice(offset, layout.block_size), counter, layout
                )

    ship_library(nodes.sparkSession)
    group_sizes = materialize(nodes.groupBy("group").agg(count("*").alias("size")))
    with_sizes = lookup_join(nodes.drop("fingerprint"), group_sizes, "group", "inner")
    with_cells = materialize(
        with_sizes.mapInArrow(
            assign_partition_cells,
            f"{with_sizes.schema.toNullable().toDDL()}, cells array<bigint>",
        )
    )
    exploded = with_cells.select("*", posexplode("cells").alias("table", "cell"))
    return exploded.withColumn("earlier", F.slice("cells", 1, col("table"))).drop(
        "size", "cells"
    )


def _assign_batch_cells(
    batch: pa.RecordBatch, counter: CollisionCounter, layout: PartitionLayout
) -> Iterator[pa.RecordBatch]:
    group_shapes = np.column_stack([batch["size"], batch["vector"].value_lengths()])
    for shape in np.unique(group_shapes, axis=0):
        sub_batch = batch.filter((group_shapes == shape).all(axis=1))
        partitioner = Cells.cheapest(
            int(shape[0]), counter.threshold, layout.cell_miss_rate, layout.copy_cost
        )
        cells = partitioner.of(
            normalize_rows(to_matrix(sub_batch["vector"])), counter.seed
        )
        yield sub_batch.append_column(
            "cells", to_list_array(cells.ravel(), [partitioner.tables] * len(sub_batch))
        )


def _compare_tiles(
    cell_assignments: DataFrame, counter: CollisionCounter, layout: PartitionLayout
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its tile-local ``links`` count and component ``root``."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, counter)

    cell_keys = ["group", "table", "cell"]
    cell_sizes = cell_assignments.groupBy(*cell_keys).count().filter("count > 1")
    cell_sizes = materialize(
        cell_sizes.select(
            *cell_keys, ceil(col("count") / layout.block_size).alias("blocks")
        )
    )
    replicated = lookup_join(
        cell_assignments, cell_sizes, cell_keys, "inner", cell_assignments
    ).selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0L, blocks - 1)) AS partner",
    )
    with_tile_keys = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    tiles = with_tile_keys.repartition(
        get_shuffle_partitions(cell_assignments.sparkSession), *cell_keys, "low", "high"
    )
    return tiles.groupBy(*cell_keys, "low", "high").applyInArrow(
        compare, "node bigint, links bigint, root bigint"
    )


def _compare_tile(tile: pa.Table, counter: CollisionCounter) -> pa.Table:
    """Compute link counts and component roots for one tile.

    Each pair is counted once: in the tile for its two blocks, in the first table where it shares a cell.
    """
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    src = dst = np.empty(0, int)
    if len(left) and len(right):
        unit_vectors = normalize_rows(to_matrix(tile["vector"]))
        pair_mask = (left[:, None] < right) | (blocks[left[0]] != blocks[right[0]])
        src, dst = counter.links(unit_vectors[left], unit_vectors[right], pair_mask)
        src, dst = left[src], right[dst]
        for cells in to_matrix(tile["earlier"]).T:
            is_new_pair = cells[src] != cells[dst]
            src, dst = src[is_new_pair], dst[is_new_pair]

    degrees = (
        np.bincount(src, copies[dst], len(tile))
        + np.bincount(dst, copies[src], len(tile))
    ).astype(np.int64)
    return pa.table(
        {
            "node": nodes,
            "links": degrees,
            "root": nodes[_find_component_roots(len(tile), src, dst)],
        }
    ).filter(degrees > 0)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each tile row's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
