"""Merge a new build into a live mart.

A build numbers its technologies by name, so one new name shifts all later ids. Chunks, relations and requests
reference the mart's ids, so the build's ids are remapped to those, and the merge is insert-only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    min_by,
    regexp_extract,
    trim,
    when,
    zeroifnull,
)

from lorelake.functions.numbers import format_padded_id
from lorelake.operators.frames import union_all
from lorelake.operators.joins import lookup_join
from lorelake.operators.ordinals import with_position
from lorelake.operators.quality import flag_unknown_endpoints
from lorelake.operators.rules import require_unique_key, require_no_violations
from lorelake.plans.relation_load import RELATIONS, build_new_relations
from lorelake.schemas import EDGE_KEY
from lorelake.storage.scratch import materialize
from lorelake.storage.store import Snapshot, TableStore

TECHNOLOGIES = "dim_technology"
MAPPING = "build_mapping"
REFUSED_EDGES = "refused_build_edges"

_TABLE_KEYS = (
    (TECHNOLOGIES, "technology_key"),
    (TECHNOLOGIES, "technology_id"),
    (RELATIONS, "relation_key"),
)


def merge_build(
    mart: TableStore, technologies: DataFrame, relations: DataFrame
) -> dict[str, int]:
    """Insert a Gold build's new technologies and relations into the mart in one commit and return row counts.

    ``build_mapping`` maps each build id to its mart id. Self-loops and relations with an empty source
    are quarantined. The merge is idempotent: merging the same build again inserts nothing.
    """
    mapping = materialize(_build_id_mapping(mart, technologies))
    edges = relations = materialize(relations.select(*EDGE_KEY))
    for endpoint in ("source_technology_id", "target_technology_id"):
        id_lookup = mapping.select("built_technology_id", "technology_id").toDF(
            endpoint, "in_mart"
        )
        edges = (
            lookup_join(edges, id_lookup, endpoint, keys_from=relations)
            .withColumn(endpoint, col("in_mart"))
            .drop("in_mart")
        )
    rejection_reason = (
        when(
            col("source_technology_id").isNull() | col("target_technology_id").isNull(),
            "unknown_endpoint",
        )
        .when(col("source_technology_id") == col("target_technology_id"), "self_edge")
        .when(coalesce(col("source_id") == "", lit(True)), "empty_source_id")
    )
    edges = materialize(
        edges.select(*EDGE_KEY, rejection_reason.alias("reason")).distinct()
    )

    new_technologies = mapping.filter("merge_status = 'inserted'").withColumn(
        "loaded_at", current_timestamp()
    )
    inserts = {
        TECHNOLOGIES: new_technologies.select(*mart.schema(TECHNOLOGIES).names),
        RELATIONS: build_new_relations(
            mart, edges.filter("reason IS NULL").drop("reason")
        ),
    }

    def audit(staged: Snapshot) -> None:
        for table, key in _TABLE_KEYS:
            require_unique_key(staged.read(table), table, key)
        inserted = flag_unknown_endpoints(
            staged.added_since(mart, RELATIONS), staged.read(TECHNOLOGIES)
        )
        require_no_violations(
            inserted.filter("unknown_source OR unknown_target"),
            "a new relation would be an orphan",
        )

    counts_before = {
        "technologies": mart.rows(TECHNOLOGIES),
        "relations": mart.rows(RELATIONS),
    }
    audit_tables = {MAPPING: mapping, REFUSED_EDGES: edges.dropna(subset="reason")}
    mart.commit(
        audit_tables,
        inserts,
        marks={"last_relation_before_merge": mart.last_key(RELATIONS)},
        audit=audit,
    )
    return {
        f"{name}_{metric}": count
        for (name, before), after in zip(counts_before.items(), map(mart.rows, inserts))
        for metric, count in (
            ("before", before),
            ("after", after),
            ("inserted", after - before),
        )
    }


def get_merge_outcome(mart: Snapshot) -> DataFrame:
    """Return each technology's status (inserted, matched or retained) and new relation count from the last merge."""
    inserted = mart.read(RELATIONS).filter(
        col("relation_key") > mart.marks["last_relation_before_merge"]
    )
    inserted_counts = inserted.groupBy(
        col("source_technology_id").alias("technology_id")
    ).count()
    mapping = mart.read(MAPPING).select(
        "technology_id", "merge_status", "built_technology_id"
    )
    return (
        mart.read(TECHNOLOGIES)
        .join(mapping, "technology_id", "left")
        .join(inserted_counts, "technology_id", "left")
        .select(
            *("technology_key", "technology_id", "technology_name"),
            coalesce("merge_status", lit("retained")).alias("merge_status"),
            "built_technology_id",
            zeroifnull("count").alias("inserted_relations"),
        )
    )


def _build_id_mapping(mart: Snapshot, technologies: DataFrame) -> DataFrame:
    """Map the build's technologies to mart keys and ids by name, assigning the next available ones if unmatched."""
    existing = mart.read(TECHNOLOGIES)
    incoming = technologies.withColumnRenamed("technology_id", "built_technology_id")
    ids_by_name = existing.groupBy(
        trim("technology_name").alias("technology_name")
    ).agg(
        *(
            min_by(name, "technology_key").alias(name)
            for name in ("technology_key", "technology_id")
        )
    )
    joined = materialize(incoming.join(ids_by_name, "technology_name", "left"))
    id_number = regexp_extract("technology_id", r"\AT([0-9]+)\z", 1).try_cast(
        "decimal(37,0)"
    )
    max_key, max_id_number = existing.agg(
        zeroifnull(F.max("technology_key")), zeroifnull(F.max(id_number))
    ).first()
    new_technologies = with_position(
        joined.filter("technology_key IS NULL"), ["technology_name"], "place"
    ).withColumns(
        {
            "technology_key": col("place") + max_key,
            "technology_id": format_padded_id("T", col("place") + max_id_number),
        }
    )
    rows_by_status = {
        "matched": joined.dropna(subset="technology_key"),
        "inserted": new_technologies.drop("place"),
    }
    return union_all(
        df.withColumn("merge_status", lit(status))
        for status, df in rows_by_status.items()
    )
