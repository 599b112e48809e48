"""Technology graph analytics: downstream reachability, connected components and PageRank.

All algorithms iterate on numeric technology keys and checkpoint each iteration to shared storage, so
losing an executor recomputes one iteration rather than the whole run.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from lorelake.operators.components import connected_components, with_component
from lorelake.operators.frames import union_all
from lorelake.operators.gold import FLOWS_TO
from lorelake.operators.joins import lookup_join, apply_bloom_filter
from lorelake.operators.sizing import estimate_task_count
from lorelake.session import run_concurrently
from lorelake.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

EDGES_PER_LANE = 5_000
ORIGINS_PER_LANE = 1_000
_MAX_STACKED_STEPS = 12


def find_downstream_technologies(
    relations: DataFrame, technologies: DataFrame, origins: DataFrame
) -> DataFrame:
    """Return every technology reachable from each of the ``origins`` via data flows, with its minimum hop count.

    Each iteration expands the nodes whose distance improved in the previous one. Pointer jumping concurrently
    adds shortcuts of 2, 4, 8 ... hops along unbranched chains, so a long chain doesn't need one iteration per edge.
    """
    edges = materialize(
        _build_edges(_filter_flow_relations(relations), technologies).withColumn(
            "length", lit(1).cast("bigint")
        )
    )
    spark = edges.sparkSession
    out_degrees = edges.groupBy("src", "length").agg(
        F.min("dst").alias("dst"), count("*").alias("exits")
    )
    chain_edges = out_degrees.filter(col("exits") == 1).select("src", "dst", "length")
    initial_frontier = origins.selectExpr(
        "technology_id AS origin", "technology_key AS node", "0L AS hops"
    )
    (jumps, chain_edge_count), (frontier, frontier_size) = run_concurrently(
        spark,
        partial(materialize_counted, chain_edges),
        partial(materialize_counted, initial_frontier),
    )

    reached = [frontier]
    new_jump_count = chain_edge_count
    salt_buckets = 1 + frontier_size // ORIGINS_PER_LANE
    while frontier_size:
        expand_frontier = partial(
            _closer, edges, frontier, union_all(reached), salt_buckets
        )
        double_jumps = partial(_double_jumps, jumps, chain_edge_count)
        if new_jump_count:
            (frontier, frontier_size), (jumps, new_jump_count) = run_concurrently(
                spark, expand_frontier, double_jumps
            )
            edges = edges.unionByName(jumps)
        else:
            frontier, frontier_size = expand_frontier()
        reached.append(frontier)
        if len(reached) > _MAX_STACKED_STEPS:
            reached = [materialize(union_all(reached))]

    min_hops = (
        union_all(reached)
        .groupBy("origin", "node")
        .agg(F.min("hops").cast("int").alias("hops"))
    )
    return lookup_join(min_hops, _select_nodes(technologies), "node", "inner").select(
        col("origin").alias("origin_technology_id"), "technology_id", "hops"
    )


def clusters(relations: DataFrame, technologies: DataFrame) -> DataFrame:
    """Return the weakly connected components, each identified by its smallest technology id."""
    components = connected_components(_build_edges(relations, technologies))
    members = materialize(
        with_component(_select_nodes(technologies), "node", components, "group")
    )
    cluster_stats = members.groupBy("group").agg(
        F.min("technology_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, cluster_stats, "group", "inner").select(
        "technology_id", "cluster_id", "cluster_size"
    )


def influence(
    relations: DataFrame,
    technologies: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank over the data flows, redistributing the scores of dangling nodes uniformly.

    Edges are partitioned once and cached, so only scores are shuffled. The edges of a high-degree
    node are salted, and its score is replicated to each salt bucket.
    """
    edges = materialize(_build_edges(_filter_flow_relations(relations), technologies))
    out_degrees = edges.groupBy("src").agg(count("*").alias("degree"))
    nodes = technologies.select(col("technology_key").alias("src")).join(
        out_degrees, "src", "left"
    )
    nodes, metrics = materialize_with_metrics(
        nodes, nodes=count("*"), senders=count("degree")
    )
    uniform_score = 1 / max(metrics["nodes"], 1)
    scores = nodes.withColumn("score", lit(uniform_score))
    dangling_mass = (metrics["nodes"] - metrics["senders"]) * uniform_score

    salt = pmod(xxhash64("dst"), ceil(col("degree") / EDGES_PER_LANE)).alias("lane")
    salted_edges = lookup_join(edges, out_degrees, "src", "inner").select(
        "src", salt, "dst"
    )
    salted_edges = salted_edges.repartition(
        estimate_task_count(edges), "src", "lane"
    ).persist()
    try:
        for _ in range(iterations):
            scores, dangling_mass = _propagate_scores(
                scores,
                salted_edges,
                damping,
                base=(1 - damping + damping * dangling_mass) * uniform_score,
            )
    finally:
        salted_edges.unpersist()
    scored_nodes = _select_nodes(technologies).join(
        scores.withColumnRenamed("src", "node"), "node"
    )
    return scored_nodes.select("technology_id", col("score").alias("influence"))


def filter_technologies_by_layer(
    technologies: DataFrame, layer_rules: DataFrame, layer: str
) -> DataFrame:
    """Return the technologies whose name exactly matches a rule for ``layer``."""
    names = layer_rules.filter(col("layer_name") == layer).select(
        col("canonical_name").alias("technology_name")
    )
    return lookup_join(technologies, names, "technology_name", "semi")


def _filter_flow_relations(relations: DataFrame) -> DataFrame:
    return relations.filter(col("relation_type") == FLOWS_TO)


def _select_nodes(technologies: DataFrame) -> DataFrame:
    return technologies.select("technology_id", col("technology_key").alias("node"))


def _build_edges(relations: DataFrame, technologies: DataFrame) -> DataFrame:
    """Return the distinct ``src``, ``dst`` edges between known technologies, excluding self-loops."""
    pairs = relations.select("source_technology_id", "target_technology_id")
    for id_column, endpoint in zip(pairs.columns, ("src", "dst")):
        pairs = lookup_join(
            pairs,
            _select_nodes(technologies).toDF(id_column, endpoint),
            id_column,
            "inner",
            keys_from=relations,
        )
    return pairs.select("src", "dst").filter("src != dst").distinct()


def _closer(
    edges: DataFrame, frontier: DataFrame, reached: DataFrame, lanes: int
) -> tuple[DataFrame, int]:
    """Relax the frontier's outgoing edges and return the improved (origin, node) distances and their count.

    Edges and reached pairs unrelated to the frontier are Bloom-filtered before any shuffle. To limit skew
    on nodes reached from many origins, the frontier is salted into ``lanes`` buckets and edges are replicated to each.
    """
    frontier = frontier.selectExpr(
        "origin", "node AS src", "hops", f"pmod(xxhash64(origin), {lanes}) AS lane"
    )
    out_edges = apply_bloom_filter(edges, ["src"], frontier)
    if lanes > 1:
        out_edges = lookup_join(
            out_edges, frontier.select("src", "lane").distinct(), "src", "inner"
        )
    candidates = lookup_join(
        out_edges, frontier, ["src", "lane"] if lanes > 1 else "src", "inner"
    )
    candidates = materialize(
        candidates.groupBy("origin", expr("dst AS node")).agg(
            expr("min(hops + length) AS offer")
        )
    )
    return materialize_counted(
        union_all(
            [candidates, apply_bloom_filter(reached, ["origin", "node"], candidates)]
        )
        .groupBy("origin", "node")
        .agg(F.min("offer").alias("hops"), F.min("hops").alias("before"))
        .filter("before IS NULL OR hops < before")
        .drop("before")
    )


def _double_jumps(jumps: DataFrame, longest: int) -> tuple[DataFrame, int]:
    """Combine each pair of consecutive jumps into one. Jumps exceeding ``longest`` imply a cycle and are dropped."""
    jump_pairs = lookup_join(
        jumps.toDF("src", "via", "length"),
        jumps.selectExpr("src AS via", "dst"),
        "via",
        "inner",
    )
    doubled = jump_pairs.selectExpr("src", "dst", "2 * length AS length")
    return materialize_counted(
        doubled.filter((col("src") != col("dst")) & (col("length") <= longest))
    )


def _propagate_scores(
    scores: DataFrame, salted_edges: DataFrame, damping: float, base: float
) -> tuple[DataFrame, float]:
    """Run one PageRank iteration and return the new scores and the total score of dangling nodes."""
    salt_expr = f"explode(sequence(0, (degree - 1) DIV {EDGES_PER_LANE})) AS lane"
    replicated_scores = scores.selectExpr(
        "src", salt_expr, "score / degree AS received"
    )
    contributions = salted_edges.join(
        replicated_scores.hint("shuffle_hash"), ["src", "lane"]
    ).selectExpr("dst AS src", "received")
    updated = (
        union_all([contributions, scores.drop("score")])
        .groupBy("src")
        .agg(
            F.max("degree").alias("degree"),
            (base + damping * zeroifnull(F.sum("received"))).alias("score"),
        )
    )
    observation = Observation()
    checkpointed = updated.observe(
        observation, expr("sum(if(degree IS NULL, score, 0)) AS unsent")
    ).checkpoint()
    return checkpointed, observation.get["unsent"] or 0.0
