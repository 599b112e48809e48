"""Distributed connected components using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, greatest, least, lit

from lorelake.operators.joins import lookup_join
from lorelake.operators.sizing import get_shuffle_partitions, estimate_task_count
from lorelake.storage.scratch import materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edge_list`` with the smallest node of its ``component``.

    The smallest node itself is omitted. Self-loops and edges with a null endpoint are ignored.

    Each node takes its smallest neighbour as its parent. Every iteration redirects parent edges to the
    grandparent and all other edges to the parents of their endpoints, until each component is a star
    (Liu and Tarjan, 2019). Path lengths therefore shrink geometrically. The edges of a high-degree node
    are never collected, and each iteration is materialized to shared storage.

    There are usually far fewer edges than the session's shuffle partitions are sized for, so each
    iteration derives its task count from its own data size, with at least one task per core.
    """
    initial_edges = (
        edge_list.toDF("one", "other").dropna().withColumn("moved", lit(True))
    )
    edges, changed_count = _stored(
        initial_edges, get_shuffle_partitions(edge_list.sparkSession)
    )
    while changed_count:
        num_partitions = estimate_task_count(edges)
        parents = (
            edges.groupBy("node")
            .agg(F.min("lower").alias("parent"))
            .coalesce(num_partitions)
        )
        edges_with_parents = lookup_join(edges, parents, "node", "inner")
        edges_with_parents = lookup_join(
            edges_with_parents, parents.toDF("lower", "above"), "lower", keys_from=edges
        )
        updated_edges = edges_with_parents.selectExpr(
            "if(lower = parent, node, parent) AS one",
            "coalesce(above, lower) AS other",
            "lower != parent OR above IS NOT NULL AS moved",
        )
        edges, changed_count = _stored(updated_edges, num_partitions)
    return edges.toDF("node", "component")


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``, falling back to the node itself."""
    joined = lookup_join(df, components.toDF(node_col, "_component"), node_col)
    return joined.withColumn(output_col, coalesce("_component", node_col)).drop(
        "_component"
    )


def _stored(edge_list: DataFrame, num_partitions: int) -> tuple[DataFrame, int]:
    """Materialize the distinct edges, directed from larger to smaller node, and count those that changed."""
    grouped = edge_list.filter("one != other").groupBy(
        greatest("one", "other").alias("node"), least("one", "other").alias("lower")
    )
    deduplicated = grouped.agg(F.max("moved").alias("moved")).coalesce(num_partitions)
    edges, metrics = materialize_with_metrics(deduplicated, moved=count_if("moved"))
    return edges.drop("moved"), metrics["moved"]
