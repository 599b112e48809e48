"""Near-duplicate document clustering using banded HyperMinHash LSH and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes with the same band key share an LSH bucket. Buckets with the same minimum node id (the leader)
   form one candidate group, so nodes that collide in many bands are still compared only once.
3. Candidate groups are hash-partitioned into blocks of bounded size. One task links the nodes of a block
   and returns a spanning forest instead of pairs. This resolves every group that fits in one block.
4. In larger groups, nodes that provably can't link to another component are pruned. The rest are compared
   in tiles (block pairs), skipping comparisons within the largest component. Templated pages skew the
   buckets of every band, so they are regrouped by their rarest shingles if that shuffles less data.
   Either way a pair must share a band, pass the estimate and be verified, so the links are the same.

Bucket sizes are not capped, so false negatives occur only when sketches share no band or greatly
underestimate the similarity: about one in a million at a similarity of 0.75, and fewer above it.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lorelake.functions.text import null_to_empty
from lorelake.llm import hyperminhash
from lorelake.llm.batches import (
    make_sliced_udf,
    to_list_array,
    to_matrix,
    to_struct_array,
)
from lorelake.llm.columns import pack_row, with_struct_fields
from lorelake.operators.components import connected_components, with_component
from lorelake.operators.joins import lookup_join
from lorelake.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# Up to this replication factor, shuffling the shingle sets is cheaper than evaluating the prefix filter plan.
_FEW_COPIES = 6

_SKETCH_FIELDS = {
    "n_shingles": "bigint",
    "fingerprint": "binary",
    "bands": "array<bigint>",
    "registers": "array<smallint>",
    "shingles": "array<bigint>",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block size limits for near-duplicate detection.

    A pair is verified unless its estimate is ``margin_deviations`` standard deviations below the
    threshold. The block sizes bound a task's memory and don't change the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    band_rows: int = 5
    margin_deviations: float = 5.0
    block_documents: int = 256
    block_shingles: int = 1_000_000

    def reached(self, intersection_size, union_size):
        """Check ``intersection_size / union_size >= threshold`` in integer arithmetic, on arrays or columns."""
        threshold = Fraction(str(self.threshold))
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents are linked if the Jaccard similarity of their shingle sets is at or above the threshold.
    A component's id is its smallest document id, and that document is kept.

    Null and wordless texts have no shingles and no links. Long texts are not truncated. A row with
    a null id has no links, no component and is kept. Rows with duplicate ids each get a result
    row. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        docs[id_column].cast("bigint").alias("node"), null_to_empty(text).alias("text")
    )
    sketches = materialize(
        _compute_sketches(texts, similarity, "n_shingles", "fingerprint", "bands")
    )
    nodes = materialize(
        sketches.filter("node IS NOT NULL AND n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "bands")
        .agg(F.min("node").alias("node"))
    )
    component_lookup = nodes.selectExpr("fingerprint", "node AS component")
    for merges in _find_component_merges(
        texts, _build_candidate_groups(nodes), similarity
    ):
        component_lookup = materialize(
            with_component(component_lookup, "component", merges, "component")
        )

    component = when(col("node").isNotNull(), coalesce("component", "node"))
    return lookup_join(sketches.drop("bands"), component_lookup, "fingerprint").select(
        col("node").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        col("node").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged.

    Rows with the same id count as one document: they are either all dropped or deduplicated by text.
    Rows with a null id are always kept.
    """
    results = find_near_duplicates(docs, similarity, id_column, text)
    dropped_ids = materialize(
        results.filter("NOT kept").select(col(id_column).alias("node")).distinct()
    )
    rows = pack_row(
        docs, node=docs[id_column].cast("bigint"), content=xxhash64(docs[text])
    )
    retained = rows.filter("node IS NOT NULL").join(
        dropped_ids.hint("shuffle_hash"), "node", "anti"
    )
    ranked = retained.withColumn(
        "copy", row_number().over(Window.partitionBy("node", "content").orderBy("node"))
    )
    return (
        ranked.filter("copy = 1")
        .select("row")
        .union(rows.filter("node IS NULL").select("row"))
        .select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, *fields: str
) -> DataFrame:
    """Replace the ``text`` column with the requested sketch fields."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = hyperminhash.build_shingle_sets(batch, similarity.shingle_words)
        sizes = np.array(list(map(len, shingle_sets)))
        registers = hyperminhash.compute_registers(shingle_sets)
        bands = hyperminhash.compute_band_keys(registers, similarity.band_rows)
        field_arrays = {
            "n_shingles": sizes,
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "bands": to_list_array(bands.ravel(), [bands.shape[1]] * len(shingle_sets)),
            "registers": to_list_array(
                registers.view(np.int16).ravel(),
                [hyperminhash.BUCKETS] * len(shingle_sets),
            ),
            "shingles": to_list_array(
                np.concatenate(shingle_sets).view(np.int64), sizes
            ),
        }
        return to_struct_array(**{field: field_arrays[field] for field in fields})

    schema = ", ".join(f"{field} {_SKETCH_FIELDS[field]}" for field in fields)
    return with_struct_fields(
        texts, make_sliced_udf(texts.sparkSession, sketch_batch, schema)(texts["text"])
    ).drop("text")


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return the distinct ``(node, n_shingles, leader)`` rows for LSH buckets with more than one node."""
    postings = nodes.select("node", "n_shingles", explode("bands").alias("band"))
    buckets = postings.groupBy("band").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter("size > 1").drop("size"))
    return materialize(
        lookup_join(postings, shared_buckets, "band", "inner", postings)
        .drop("band")
        .distinct()
    )


def _find_component_merges(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return the within-block component mapping, followed by the cross-block mapping if one is needed."""
    block_counts = members.groupBy("leader").agg(
        _block_count(similarity).alias("blocks")
    )
    block_counts, metrics = materialize_with_metrics(
        block_counts, large=count_if(col("blocks") > 1)
    )
    members = materialize(lookup_join(members, block_counts, "leader", "inner"))

    # Replicate the leader to every block of its group, so that it connects components across blocks.
    tiles = "if(node = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(leader, node), blocks))) AS tiles"
    placed = _group_tiles_by_node(
        members.selectExpr("leader", "node", "node AS component", tiles)
    )
    candidates = texts.join(placed.hint("shuffle_hash"), "node").distinct()
    sketches = materialize(
        _compute_sketches(
            candidates, similarity, "n_shingles", "bands", "registers", "shingles"
        )
    )
    components = _link_components(sketches, similarity)
    if not metrics["large"]:
        return [components]

    oversized = materialize(
        with_component(
            members.filter("blocks > 1").drop("blocks"), "node", components, "component"
        )
    )
    oversized, sketches = _filter_unresolved_groups(
        oversized, sketches.drop("component", "places")
    )
    linkable, count = materialize_counted(
        oversized.join(_filter_linkable_nodes(sketches, similarity), "node", "semi")
    )
    if not count:
        return [components]
    placed, cost = _across_blocks(linkable, similarity)
    if cost["moved"] > _FEW_COPIES * cost["held"]:
        regrouped = _group_by_prefix_filter(
            sketches.join(linkable, "node", "semi"), similarity
        )
        placed, cost = min(
            (placed, cost),
            _across_blocks(regrouped, similarity),
            key=lambda plan: plan[1]["moved"],
        )
    return [
        components,
        _link_components(
            sketches.join(placed.drop("n_shingles"), ["node", "component"]), similarity
        ),
    ]


def _group_tiles_by_node(placed: DataFrame) -> DataFrame:
    """Collect each node's ``(leader, tiles)`` pairs into ``places``, which has at most one per band or shingle."""
    assignments = collect_list(struct("leader", "tiles")).alias("places")
    return placed.groupBy(*placed.drop("leader", "tiles").columns).agg(assignments)


def _block_count(
    similarity: SimilarityConfig, condition: Column | None = None
) -> Column:
    """Aggregate the blocks needed under the document and shingle limits, optionally filtering by ``condition``."""
    weight = greatest(
        "n_shingles", lit(similarity.block_shingles // similarity.block_documents)
    )
    weight = least(weight, lit(similarity.block_shingles))
    return ceil(
        F.sum(weight if condition is None else when(condition, weight).otherwise(0))
        / similarity.block_shingles
    )


def _filter_unresolved_groups(
    members: DataFrame, sketches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members and sketches of the candidate groups that still contain multiple components."""
    group_status = members.groupBy("leader").agg(
        (F.min("component") < F.max("component")).alias("divided")
    )
    members = materialize(
        lookup_join(
            members, materialize(group_status.filter("divided")), "leader", "semi"
        )
    )
    return members, materialize(
        lookup_join(
            sketches, members.select("node", "component").distinct(), "node", "inner"
        )
    )


def _filter_linkable_nodes(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes with few enough private shingles to still link to another component.

    A shingle is private if all nodes of one component have it and no other node does. This runs in
    linear time and prunes the many documents that only share a passage.
    """
    postings = sketches.select("component", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("component").alias("component"),
        F.max("component").alias("last"),
        F.count("*").alias("nodes"),
    )
    exclusive = (
        shingle_stats.filter("component = last")
        .groupBy("component", "nodes")
        .agg(F.count("*").alias("private"))
    )
    component_sizes = sketches.groupBy("component").agg(F.count("*").alias("nodes"))
    private_counts = materialize(
        exclusive.join(component_sizes, ["component", "nodes"])
    )
    nodes = lookup_join(
        sketches.select("node", "component", "n_shingles"), private_counts, "component"
    )
    return nodes.filter(
        similarity.reached(col("n_shingles") - zeroifnull("private"), col("n_shingles"))
    )


def _group_by_prefix_filter(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate groups with an exact prefix filter: similar sets must overlap in their rarest shingles.

    Shingles that occur in exactly the same nodes, such as boilerplate, are treated as one. Shingles that no
    other component has sort first: they take up part of the prefix without generating candidates.
    """
    node_cols = ("node", "component", "n_shingles")
    postings = materialize(sketches.select(*node_cols, "shingles")).select(
        *node_cols, explode("shingles").alias("shingle")
    )
    shingle_classes = postings.groupBy("shingle").agg(
        when(F.min("component") < F.max("component"), F.count("*")).alias("holders"),
        bit_xor(xxhash64("node")).alias("kind"),
    )
    shared = lookup_join(
        postings, materialize(shingle_classes.dropna()), "shingle", "inner", postings
    )
    shared = shared.groupBy(*node_cols, "holders", "kind").count()
    suffix_size = F.sum("count").over(
        Window.partitionBy(*node_cols).orderBy(desc("holders"), "kind")
    )
    prefixes = shared.withColumn("rest", suffix_size).filter(
        similarity.reached(col("rest"), col("n_shingles"))
    )
    prefixes = materialize(prefixes.select(*node_cols, "kind"))
    leaders = materialize(prefixes.groupBy("kind").agg(F.min("node").alias("leader")))
    return materialize(
        lookup_join(prefixes, leaders, "kind", "inner").drop("kind").distinct()
    )


def _across_blocks(
    members: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, dict[str, int]]:
    """Assign members to tiles (block pairs) that cover every pair of nodes in their candidate group.

    Pairs within the largest component are exempt if it fills a block. Returns each node's tile
    assignments, and the total shingle count before (``held``) and after (``moved``) replication.
    """
    component_sizes = members.groupBy("leader", "component").count()
    component_sizes = component_sizes.filter(col("count") >= similarity.block_documents)
    largest = component_sizes.groupBy("leader").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    outside_largest = ~col("component").eqNullSafe(col("largest"))
    members = materialize(lookup_join(members, materialize(largest), "leader"))
    block_counts = members.groupBy("leader").agg(
        _block_count(similarity, outside_largest).alias("outer"),
        _block_count(similarity, ~outside_largest).alias("inner"),
    )
    placed = lookup_join(
        members, materialize(block_counts.filter(col("outer") > 0)), "leader", "inner"
    )

    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    block = when(outside_largest, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    other_blocks = sequence(
        lit(0), when(outside_largest, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tiles = transform(
        other_blocks,
        lambda other: least(block, other) * (n_outer + n_inner)
        + greatest(block, other),
    )
    return materialize_with_metrics(
        _group_tiles_by_node(
            placed.select(
                "leader", "node", "component", "n_shingles", tiles.alias("tiles")
            )
        ),
        held=zeroifnull(F.sum("n_shingles")),
        moved=zeroifnull(F.sum(col("n_shingles") * size(flatten("places.tiles")))),
    )


def _link_components(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Shuffle each sketch to the tiles in its ``places``, find links per tile and compute connected components."""

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, similarity)

    tiled = (
        sketches.select("*", inline("places"))
        .withColumn("tile", explode("tiles"))
        .drop("places", "tiles", "node")
    )
    return connected_components(
        tiled.groupBy("leader", "tile").applyInArrow(
            find_links, "one bigint, other bigint"
        )
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge the components of pairs that share a band and pass both the estimated and exact Jaccard checks."""
    initial_components = tile["component"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    bands = to_matrix(tile["bands"])
    registers = to_matrix(tile["registers"])
    shingle_sets = [
        shingles.values.to_numpy().view(np.uint64) for shingles in tile["shingles"]
    ]
    margin = (
        similarity.margin_deviations
        * (similarity.threshold * (1 - similarity.threshold)) ** 0.5
    )

    components = initial_components.copy()
    for i in range(1, len(tile)):
        candidates = np.flatnonzero(components[:i] != components[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if len(candidates):
            estimate, buckets = hyperminhash.estimate_jaccard(
                registers[i], sizes[i], registers[candidates], sizes[candidates]
            )
            candidates = candidates[
                estimate + margin / np.sqrt(buckets) + 1 / buckets
                >= similarity.threshold
            ]
        if len(candidates):
            probes = np.concatenate([shingle_sets[j] for j in candidates])
            is_match = (
                shingle_sets[i].take(
                    np.searchsorted(shingle_sets[i], probes), mode="clip"
                )
                == probes
            )
            overlap = np.add.reduceat(
                is_match, sizes[candidates].cumsum() - sizes[candidates]
            )
            verified = candidates[
                similarity.reached(overlap, sizes[i] + sizes[candidates] - overlap)
            ]
            merged_ids = components[[i, *verified]]
            components[np.isin(components, merged_ids)] = merged_ids.min()
    changed = components != initial_components
    return pa.table({"one": initial_components[changed], "other": components[changed]})
