"""Approximate nearest neighbour search with a two-level IVF index of regions and their cells.

Each question probes only a few cells. The cell count is unbounded, at about the square root of the vector
count. Only the regions are collected to the driver, about a thousand for a trillion vectors; cells are
joined to vectors or questions by region.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from lorelake.functions.arrays import int_array_literal
from lorelake.functions.vectors import DIMENSIONS, l2_norm
from lorelake.operators import kernels
from lorelake.operators.frames import with_columns_evaluated_once, union_all
from lorelake.operators.joins import lookup_join
from lorelake.operators.ranking import find_top_k_chunks_in_cells
from lorelake.operators.search import DEFAULT_TOP_K, with_usable_vector
from lorelake.storage.scratch import materialize, materialize_with_metrics

CELLS_PER_REGION = 1024
ROWS_PER_LANE = 20_000
# Up to this many probed cells are pushed down as an IN list, so the scan skips the row groups of all others.
MAX_LISTED_CELLS = 1000


@dataclass(frozen=True)
class VectorIndex:
    """``vectors`` with their region and cell, and the size and centroid of all ``cells`` and ``regions``."""

    vectors: DataFrame
    cells: DataFrame
    regions: DataFrame

    def search(
        self, questions: DataFrame, k: int = DEFAULT_TOP_K, target_recall: float = 0.9
    ) -> DataFrame:
        """Return each question's ``k`` nearest chunks in its probed cells, with their exact cosine similarities.

        ``target_recall`` is the fraction of the true neighbours to aim for; the estimate is conservative.
        """
        metric_exprs = {level: collect_set(level) for level in ("region", "cell")}
        probes, metrics = materialize_with_metrics(
            self.probes(questions, k, target_recall), **metric_exprs
        )
        level = "cell" if len(metrics["cell"]) <= MAX_LISTED_CELLS else "region"
        candidates = self.vectors.filter(
            f"{level} IN ({', '.join(map(str, metrics[level])) or 'NULL'})"
        )
        return find_top_k_chunks_in_cells(
            probes.drop("region"), candidates.drop("region"), kernels.cosine, k
        )

    def probes(self, questions: DataFrame, k: int, target_recall: float) -> DataFrame:
        """Return one row per ``cell`` to probe for each question with a usable vector.

        Regions are selected first, then candidate cells within each, and the candidates are pruned across regions.
        A neighbour must pass all three stages, so their recall targets multiply to ``target_recall``.
        """
        regions = sorted(self.regions.collect())
        queries = with_usable_vector(
            questions, "question_vector", len(regions[0].mean) if regions else 0
        )
        centroids = np.array([region.mean for region in regions])
        sizes = np.array([region.size for region in regions])
        stage_recall = target_recall**0.25 if len(regions) > 1 else target_recall
        region_indices = _apply_vector_kernel(
            partial(kernels.promising_cells, centroids, sizes, k, stage_recall),
            "array<bigint>",
        )
        with_region = queries.select(
            "question_id", "vector", explode(region_indices).alias("place")
        ).select(
            "question_id",
            "vector",
            int_array_literal(region.region for region in regions)[col("place")].alias(
                "region"
            ),
        )

        def select_candidate_cells(
            centroids: np.ndarray, sizes: np.ndarray, vectors: pa.Array
        ) -> tuple[pa.Array, pa.Array]:
            cell_indices = kernels.promising_cells(
                centroids, sizes, k, stage_recall, vectors
            )
            return cell_indices.value_parent_indices(), cell_indices.flatten()

        def prune_candidates(candidates: pa.Table) -> pa.Table:
            candidates = candidates.sort_by("cell")
            cell_stats = (
                np.stack(candidates["mean"].to_numpy()),
                candidates["size"].to_numpy(),
            )
            cell_indices = kernels.promising_cells(
                *cell_stats, k, math.sqrt(target_recall), candidates["vector"][:1]
            )
            return candidates.take(cell_indices.flatten()).drop_columns(
                ["size", "mean"]
            )

        candidate_cells = _assign_cells(
            *_salt_regions(materialize(with_region), "question_id"),
            self.cells,
            select_candidate_cells,
        )
        if len(regions) < 2:
            return candidate_cells
        with_centroids = lookup_join(
            candidate_cells, self.cells, ["region", "cell"], "inner"
        )
        return with_centroids.groupBy("question_id").applyInArrow(
            prune_candidates, with_centroids.drop("size", "mean").schema
        )

    def place(self, chunks: DataFrame) -> DataFrame:
        """Assign each new usable vector to the nearest cell of its nearest region. The index must not be empty."""
        regions = sorted(self.regions.collect())
        centroids = np.array([region.mean for region in regions])
        vectors = with_usable_vector(
            chunks, "content_vector", centroids.shape[1]
        ).select("chunk_id", "vector")
        region_index = (
            _apply_vector_kernel(partial(kernels.nearest_cells, centroids), "bigint")
            if len(regions) > 1
            else 0
        )
        with_region = vectors.withColumn(
            "region",
            int_array_literal(region.region for region in regions)[region_index],
        )
        return _assign_cells(
            *_salt_regions(materialize(with_region), "chunk_id"),
            self.cells,
            kernels.pair_with_nearest,
        )

    def centres_after(
        self, changes: DataFrame, dimensions: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the cells and regions after inserting (``sign`` 1) or deleting (``sign`` -1) assigned vectors."""

        def as_weighted_vectors(cells: DataFrame) -> DataFrame:
            return cells.withColumns({"vector": col("mean"), "norm": lit(1.0)})

        deltas = with_columns_evaluated_once(
            changes.withColumnRenamed("sign", "size"), norm=l2_norm("vector")
        )
        cells = materialize(
            _compute_weighted_means(
                union_all([as_weighted_vectors(self.cells), deltas]),
                dimensions,
                "region",
                "cell",
            )
        )
        return cells, _compute_weighted_means(
            as_weighted_vectors(cells), dimensions, "region"
        )


def build_vector_index(
    chunks: DataFrame, dimensions: int = DIMENSIONS, iterations: int = 2
) -> VectorIndex:
    """Build the index with spherical k-means on both levels, fitted on all usable vectors.

    Initial centroids are picked by hash, so the result is independent of the input order.
    """
    vectors = with_usable_vector(chunks, "content_vector", dimensions).select(
        "chunk_id", "vector"
    )
    cell_size = max(math.isqrt(vectors.count()), 1)
    vectors = _assign_regions(
        vectors, math.ceil(cell_size / CELLS_PER_REGION), dimensions, iterations
    )
    vectors, region_salts = _salt_regions(vectors, "chunk_id")

    chunk_hash = xxhash64("chunk_id")
    cells = vectors.groupBy(
        "region", pmod(chunk_hash, ceil(col("region_size") / cell_size))
    ).agg(
        F.min(chunk_hash).alias("cell"),
        F.count("*").alias("size"),
        min_by("vector", chunk_hash).alias("mean"),
    )
    for _ in range(iterations):
        assigned = _assign_cells(
            vectors, region_salts, cells, kernels.pair_with_nearest
        )
        cells = materialize(_compute_centroids(assigned, dimensions, "region", "cell"))
    assigned = materialize(
        _assign_cells(vectors, region_salts, cells, kernels.pair_with_nearest)
    )
    return VectorIndex(
        assigned,
        _compute_centroids(assigned, dimensions, "region", "cell"),
        _compute_centroids(assigned, dimensions, "region"),
    )


def _assign_regions(
    vectors: DataFrame, count: int, dimensions: int, iterations: int
) -> DataFrame:
    if count == 1:
        return vectors.withColumn("region", lit(0).cast("bigint"))

    def assign_to_nearest(centroids: list[list[float]]) -> DataFrame:
        return vectors.withColumn(
            "region",
            _apply_vector_kernel(
                partial(kernels.nearest_cells, np.array(centroids)), "bigint"
            ),
        )

    centroids = [
        row.vector for row in vectors.orderBy(xxhash64("chunk_id")).take(count)
    ]
    for _ in range(iterations):
        centroids = [
            region.mean
            for region in sorted(
                _compute_centroids(
                    assign_to_nearest(centroids), dimensions, "region"
                ).collect()
            )
        ]
    return materialize(assign_to_nearest(centroids))


def _salt_regions(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a per-region salt in ``lane``, and all (region, salt) pairs."""
    sizes = materialize(rows.groupBy("region").agg(F.count("*").alias("region_size")))
    salt_count = ceil(col("region_size") / ROWS_PER_LANE)
    return (
        lookup_join(rows, sizes, "region", "inner").withColumn(
            "lane", pmod(xxhash64(key, "region"), salt_count)
        ),
        sizes.select("region", explode(sequence(lit(0), salt_count - 1)).alias("lane")),
    )


def _assign_cells(
    rows: DataFrame, lanes: DataFrame, cells: DataFrame, select_cells: Callable
) -> DataFrame:
    """Assign rows to cells in their region, using the row and cell indices returned by ``select_cells``."""

    def assign_group(members: pa.Table, centroids: pa.Table) -> pa.Table:
        members = members.drop_columns(["region_size", "lane"])
        centroids = centroids.sort_by("cell")
        row_indices = cell_indices = np.empty(0, int)
        if len(members):
            row_indices, cell_indices = select_cells(
                np.stack(centroids["mean"].to_numpy()),
                centroids["size"].to_numpy(),
                members["vector"],
            )
        return members.take(row_indices).append_column(
            "cell", centroids["cell"].take(cell_indices)
        )

    replicated_cells = lookup_join(
        lanes,
        cells.select("region", "cell", "size", "mean"),
        "region",
        "inner",
        keys_from=lanes,
    )
    output_schema = (
        f"{rows.drop('region_size', 'lane').schema.toNullable().toDDL()}, cell bigint"
    )
    return (
        rows.groupBy("region", "lane")
        .cogroup(replicated_cells.groupBy("region", "lane"))
        .applyInArrow(assign_group, output_schema)
    )


def _compute_centroids(placed: DataFrame, dimensions: int, *by: str) -> DataFrame:
    return _compute_weighted_means(
        with_columns_evaluated_once(placed, norm=l2_norm("vector")).withColumn(
            "size", lit(1)
        ),
        dimensions,
        *by,
    )


def _compute_weighted_means(parts: DataFrame, dimensions: int, *by: str) -> DataFrame:
    """Return each non-empty group's total ``size`` and its ``mean`` of ``vector / norm``, weighted by ``size``."""
    mean_exprs = ", ".join(
        f"try_divide(sum(vector[{axis}] / norm * size), sum(size))"
        for axis in range(dimensions)
    )
    return (
        parts.groupBy(*by)
        .agg(F.sum("size").alias("size"), expr(f"array({mean_exprs}) AS mean"))
        .filter("size > 0")
    )


def _apply_vector_kernel(
    kernel: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    @arrow_udf(data_type)
    def apply(vectors: pa.Array) -> pa.Array:
        return kernel(vectors)

    return apply("vector")
