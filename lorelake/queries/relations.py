"""Queries that extract relations from flow text and analyse the resulting graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lorelake.operators import aliases, flow_profile, flows, graph
from lorelake.plans.relation_load import RELATIONS, repair_relations
from lorelake.schemas import EDGE_KEY
from lorelake.sources.tables import Tables
from lorelake.storage.scratch import scratch_path
from lorelake.storage.store import create_scratch_store


def hint_alias_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias with hints to its best-matching technology, leaving ties unresolved."""
    tables = Tables(spark, data_dir)
    return aliases.match_hints(tables.technology_alias, tables.mart_technology)


def derive_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective alias list from configuration, hints and spelling variants in flow text."""
    tables = Tables(spark, data_dir)
    return aliases.derive_aliases(
        tables.technology_alias, tables.mart_technology, tables.bronze_relation
    )


def flow_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract non-overlapping technology mentions from each distinct flow stage, matching longest terms first."""
    return _load_mined_flows(spark, data_dir).mentions()


def flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed edges between technologies in adjacent flow stages."""
    return _load_mined_flows(spark, data_dir).edges()


def unresolved_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow fragments that produce no edges, each with a reason code."""
    return _load_mined_flows(spark, data_dir).unresolved()


def flow_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows that use each arrow and separator, and those that mention technologies."""
    tables = Tables(spark, data_dir)
    return flow_profile.profile_patterns(tables.bronze_relation, tables.mart_technology)


def flow_unmatched_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 most frequent flow tokens that name no technology: candidates for new aliases."""
    tables = Tables(spark, data_dir)
    return flow_profile.find_unmatched_tokens(
        tables.bronze_relation, tables.mart_technology
    )


def relation_repair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing mined edges into the relation fact table and return it with new rows flagged ``inserted``."""
    tables = Tables(spark, data_dir)
    mart = create_scratch_store(spark, "mart")
    mart.adopt(RELATIONS, tables.path("mart_relation"))
    inputs = map(
        tables.as_stored, ("bronze_relation", "mart_technology", "technology_alias")
    )
    report = repair_relations(mart, *inputs, scratch_path(spark, "repair"))
    is_inserted = col("relation_key") > report["last_key_before"]
    return mart.read(RELATIONS).select(
        "relation_key", *EDGE_KEY, is_inserted.alias("inserted")
    )


def downstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technologies reachable from each source-layer technology, with the minimum hop count."""
    tables = Tables(spark, data_dir)
    origins = graph.filter_technologies_by_layer(
        tables.mart_technology, tables.layer_rules, "Source"
    )
    return graph.find_downstream_technologies(
        tables.mart_relation, tables.mart_technology, origins
    )


def technology_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each technology to its connected component in the undirected relation graph."""
    tables = Tables(spark, data_dir)
    return graph.clusters(tables.mart_relation, tables.mart_technology)


def technology_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's PageRank in the flow graph."""
    tables = Tables(spark, data_dir)
    return graph.influence(tables.mart_relation, tables.mart_technology)


def _load_mined_flows(spark: SparkSession, data_dir: str) -> flows.MinedFlows:
    tables = Tables(spark, data_dir)
    dictionary = flows.build_flow_dictionary(
        tables.mart_technology, tables.technology_alias
    )
    return flows.mine_flows(tables.bronze_relation, dictionary)
