"""Validate relations extracted from free-text flows and insert the new ones into the mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    current_timestamp,
    lit,
    size,
    when,
)

from lorelake.errors import require
from lorelake.operators.aliases import derive_aliases
from lorelake.operators.flows import build_flow_dictionary, mine_flows
from lorelake.operators.increments import materialize_with_partitions
from lorelake.operators.ordinals import with_position
from lorelake.operators.quality import (
    edge_rules,
    check_relation_integrity,
    flag_unknown_endpoints,
)
from lorelake.operators.rules import find_orphan_rows, require_columns
from lorelake.operators.sizing import is_simple_scan
from lorelake.schemas import EDGE_KEY
from lorelake.session import run_concurrently
from lorelake.storage.scratch import materialize
from lorelake.storage.store import PartitionedWrite, Snapshot, TableStore
from lorelake.storage.upkeep import get_bucket_expression, optimize_tables

RELATIONS = "fact_technology_relation"


def repair_relations(
    mart: TableStore,
    bronze_relation: DataFrame,
    technologies: DataFrame,
    aliases: DataFrame,
    work_dir: str,
) -> dict[str, int]:
    """Extract edges from all flows using derived aliases, insert the new valid ones, and return a load report.

    Aliases, unresolved fragments, quarantined edges and the Silver and Gold edges are written to ``work_dir``,
    with the report as commit metadata. Existing mart rows are never modified, even if invalid.
    """
    require_columns(
        bronze_relation,
        "relation",
        "source_id",
        "extract_record_id",
        "flow_fragment_raw",
    )
    require_columns(technologies, "dim_technology", "technology_id", "technology_name")
    require_columns(
        aliases, "technology_alias", "alias_text", "canonical_name", "hints"
    )

    work_store = TableStore(mart.spark, work_dir)
    derived_aliases = materialize(
        derive_aliases(aliases, technologies, bronze_relation)
    )
    mined_flows = mine_flows(
        bronze_relation, build_flow_dictionary(technologies, derived_aliases)
    )
    valid_edges, rejected_edges = validate_edges(mined_flows.edges(), technologies)

    def audit(staged: Snapshot) -> None:
        require(staged.rows("gold_relation") > 0, "no flow yields a sound edge")
        require(
            staged.rows("gold_relation") == staged.rows("silver_relation"),
            "Silver and Gold edge counts differ",
        )

    def write_work_tables() -> None:
        tables = {
            "derived_aliases": derived_aliases,
            "unresolved_fragments": mined_flows.unresolved(),
            "quarantined_edges": rejected_edges,
            "silver_relation": valid_edges.withColumn(
                "resolution_status", lit("resolved")
            ),
            "gold_relation": valid_edges,
        }
        work_store.commit(tables, audit=audit)

    rows_before = mart.rows(RELATIONS)
    last_key = mart.last_key(RELATIONS)
    _, new_relations = run_concurrently(
        mart.spark, write_work_tables, lambda: build_new_relations(mart, valid_edges)
    )
    mart.commit(append={RELATIONS: new_relations})

    report = {
        "last_key_before": last_key,
        "rows_before": rows_before,
        "rows_inserted": mart.rows(RELATIONS) - rows_before,
        **check_relation_integrity(mart.read(RELATIONS), technologies).first().asDict(),
    }
    work_store.commit(marks=report)
    return report


def validate_edges(
    edges: DataFrame, technologies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split edges into valid and rejected rows, listing each rejected row's violations in ``broken_rules``."""
    violations = array_compact(
        array(*(when(is_violated, name) for name, is_violated in edge_rules().items()))
    )
    edges = edges if is_simple_scan(edges) else materialize(edges)
    validated = materialize(
        flag_unknown_endpoints(edges, technologies).select(
            *EDGE_KEY, violations.alias("broken_rules")
        )
    )
    is_valid = size("broken_rules") == 0
    return validated.filter(is_valid).drop("broken_rules"), validated.filter(~is_valid)


def bucket_by_source(mart: TableStore) -> None:
    """Bucket the relation fact table by source so small loads can prune it, unless already partitioned or clustered."""
    if not (mart.partitioning(RELATIONS) or mart.clusters(RELATIONS)):
        mart.commit(
            {
                RELATIONS: PartitionedWrite(
                    mart.read(RELATIONS),
                    get_bucket_expression(mart, RELATIONS, "source_id"),
                )
            }
        )
        optimize_tables(mart)


def find_new_edges(mart: TableStore, edges: DataFrame) -> DataFrame:
    """Return the ``edges`` that are not yet in the mart's relation fact table.

    A clustered fact table is neither shuffled nor sorted: each bucket is the streamed side of a hash join.
    """
    if mart.clusters(RELATIONS):
        join_keys = list(EDGE_KEY)
        incoming_df = edges.select(*EDGE_KEY).hint("shuffle_hash")
        return edges.join(
            mart.through_catalog(RELATIONS)
            .join(incoming_df, join_keys, "semi")
            .hint("shuffle_hash"),
            join_keys,
            "anti",
        )
    partition_expr = mart.partitioning(RELATIONS)
    edges, affected_partitions = (
        materialize_with_partitions(edges, partition_expr)
        if partition_expr
        else (edges, None)
    )
    for existing_df in mart.read_present(RELATIONS, partitions=affected_partitions):
        edges = find_orphan_rows(edges, existing_df, EDGE_KEY)
    return edges


def build_new_relations(mart: TableStore, edges: DataFrame) -> PartitionedWrite:
    """Build relation fact rows for the distinct ``edges`` that are not yet in the mart."""
    partition_expr = mart.partitioning(RELATIONS)
    edges = find_new_edges(mart, edges)
    keyed_df = with_position(
        edges, EDGE_KEY, "relation_key", mart.last_key(RELATIONS) + 1
    )
    return PartitionedWrite(
        keyed_df.withColumn("loaded_at", current_timestamp()).select(
            *mart.schema(RELATIONS).names
        ),
        partition_expr,
    )
