"""Data quality checks for mart tables and workspace files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    spark_partition_id,
    struct,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from lorelake.functions.text import sha256
from lorelake.operators.frames import combine_summaries, union_all
from lorelake.operators.gold import DIRECT, FLOWS_TO
from lorelake.operators.joins import lookup_join
from lorelake.operators.mart import summarize_catalogue
from lorelake.operators.operations import (
    resolve_grounded_technologies,
    grounding_counts,
)
from lorelake.operators.requests import deduplicate_requests, extract_grounding_pairs
from lorelake.operators.rules import broken_rules
from lorelake.schemas import EDGE_KEY

# Regex patterns for detecting hardcoded credentials.
SECRET_PATTERNS = {
    "password": r"""password\s*=\s*["'][^"']{8,}["']""",
    "api_key": r"""api[_-]?key\s*=\s*["'][^"']{8,}["']""",
    "account_key": r"""account[_-]?key\s*=\s*["'][^"']{16,}["']""",
    "client_secret": r"""client[_-]?secret\s*=\s*["'][^"']{8,}["']""",
    "bearer_token": r"authorization:\s*bearer\s+[A-Za-z0-9._-]{20,}",
}


def flag_unknown_endpoints(edges: DataFrame, technologies: DataFrame) -> DataFrame:
    """Add ``unknown_source`` and ``unknown_target`` flags for endpoints missing from the technology dimension."""
    flagged_df = edges
    for side in ("source", "target"):
        known_ids = technologies.select("technology_id", lit(False)).toDF(
            f"{side}_technology_id", f"unknown_{side}"
        )
        flagged_df = lookup_join(
            flagged_df, known_ids, f"{side}_technology_id", keys_from=edges
        ).fillna({f"unknown_{side}": True})
    return flagged_df


def edge_rules() -> dict[str, Column]:
    """Return row-level violation conditions, keyed by rule name, for :func:`flag_unknown_endpoints` output."""
    return {
        "unknown_source": col("unknown_source"),
        "unknown_target": col("unknown_target"),
        "self_edge": col("source_technology_id") == col("target_technology_id"),
        "bad_relation_type": ~col("relation_type").eqNullSafe(FLOWS_TO),
        "bad_evidence_type": ~col("evidence_type").eqNullSafe(DIRECT),
        "blank_source_id": coalesce(trim("source_id") == "", lit(True)),
    }


def relation_violations(relations: DataFrame, technologies: DataFrame) -> DataFrame:
    """Return all rule violations in the stored relations, identified by ``relation_key``."""
    duplicate_edges = (
        relations.groupBy(*EDGE_KEY)
        .agg(F.min("relation_key").alias("first_key"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    flagged_df = flag_unknown_endpoints(
        relations.select("relation_key", *EDGE_KEY), technologies
    )
    flagged_df = lookup_join(flagged_df, duplicate_edges, EDGE_KEY, keys_from=relations)
    is_duplicate = col("relation_key") > col("first_key")
    return broken_rules(
        flagged_df, ["relation_key"], {**edge_rules(), "repeated_edge": is_duplicate}
    )


def check_relation_integrity(
    relations: DataFrame, technologies: DataFrame
) -> DataFrame:
    """Return ``relation_rows``, ``relation_orphans`` and ``relation_self_edges`` counts as a single row."""
    rules = edge_rules()
    return flag_unknown_endpoints(relations.select(*EDGE_KEY[:2]), technologies).agg(
        count("*").alias("relation_rows"),
        count_if(rules["unknown_source"] | rules["unknown_target"]).alias(
            "relation_orphans"
        ),
        count_if(rules["self_edge"]).alias("relation_self_edges"),
    )


def run_acceptance_checks(
    technologies: DataFrame, relations: DataFrame, ask_log: DataFrame
) -> DataFrame:
    """Run the mart's acceptance checks and return each one's ``observed`` count and ``passed`` flag."""
    grounded_df = resolve_grounded_technologies(
        grounding_counts(extract_grounding_pairs(ask_log)), technologies
    )
    counts = combine_summaries(
        summarize_catalogue(technologies).toDF("technology_rows", "categories"),
        check_relation_integrity(relations, technologies),
        deduplicate_requests(ask_log).agg(count("*").alias("request_rows")),
        grounded_df.agg(
            zeroifnull(F.sum("grounded_request_count")).alias("bridge_rows")
        ),
    )
    check_name = col("check_name")
    observed = col("observed")
    passed = (
        when(
            check_name.isin("technology_rows", "categories", "relation_rows"),
            observed > 0,
        )
        .when(check_name.isin("relation_orphans", "relation_self_edges"), observed == 0)
        .otherwise(True)
    )
    return counts.unpivot([], None, "check_name", "observed").withColumn(
        "passed", passed
    )


def summarize_key_uniqueness(
    table_name: str, df: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Return a single row comparing a table's row count with its distinct key count, given its duplicate keys."""
    counts = combine_summaries(
        df.agg(count("*").alias("rows")),
        duplicate_keys.agg(
            count("*").alias("repeated_keys"),
            zeroifnull(F.sum(col("row_count") - 1)).alias("surplus"),
            F.max("row_count").alias("most"),
        ),
    )
    return counts.select(
        lit(table_name).alias("table_name"),
        col("rows").alias("row_count"),
        (col("rows") - col("surplus")).alias("distinct_keys"),
        "repeated_keys",
        coalesce("most", least("rows", lit(1))).alias("max_rows_per_key"),
        (col("surplus") == 0).alias("is_unique"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's type, null count, blank count and maximum string length in one pass per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = []
        for position, field in enumerate(df.schema, start=1):
            value = df[field.name]
            text = (
                value
                if isinstance(field.dataType, StringType)
                else lit(None).cast("string")
            )
            column_stats.append(
                struct(
                    lit(field.name).alias("column_name"),
                    lit(position).alias("column_number"),
                    lit(field.dataType.simpleString()).alias("data_type"),
                    count("*").alias("row_count"),
                    count_if(value.isNull()).alias("null_count"),
                    count_if(trim(text) == "").alias("blank_count"),
                    F.max(length(text)).alias("max_length"),
                )
            )
        return df.select(
            lit(table_name).alias("table_name"), inline(array(*column_stats))
        )

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def detect_schema_drift(actual: StructType, expected: StructType) -> dict[str, str]:
    """Map each column that differs from the expected schema to ``missing``, ``extra`` or ``retyped``."""
    actual_types, expected_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (actual, expected)
    )
    return {
        name: (
            "missing"
            if name not in actual_types
            else "extra" if name not in expected_types else "retyped"
        )
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    }


def measure_partition_skew(df: DataFrame) -> DataFrame:
    """Return a single-row summary of the row distribution across partitions, as an early indicator of skew."""
    return (
        df.groupBy(spark_partition_id())
        .count()
        .agg(
            count("*").alias("partitions"),
            zeroifnull(F.sum("count")).alias("rows"),
            zeroifnull(F.max("count")).alias("largest_partition_rows"),
        )
    )


def hash_drift(files: DataFrame) -> DataFrame:
    """Return the frozen files whose content no longer matches their locked hash."""
    actual_hash = col("actual_sha256")
    locked_hash = col("locked_sha256")
    is_unreadable = col("content").isNull()
    reason = (
        when(is_unreadable, "unreadable")
        .when(locked_hash == "", "empty_lock")
        .when(locked_hash != actual_hash, "changed")
    )
    return (
        files.dropna(subset="locked_sha256")
        .withColumns(
            {
                "actual_sha256": sha256("content"),
                "size_bytes": octet_length("content").cast("bigint"),
            }
        )
        .select(
            "file_id",
            "source_id",
            "file_path",
            reason.alias("reason"),
            actual_hash,
            "size_bytes",
            "modified_at",
        )
        .dropna(subset="reason")
    )


def secret_findings(
    files: DataFrame, patterns: Mapping[str, str] = SECRET_PATTERNS
) -> DataFrame:
    """Count matches per file and secret pattern. The matched text is never included in the output."""
    counts = (
        struct(
            lit(name).alias("pattern_name"),
            regexp_count("content", lit(f"(?i){pattern}")).alias("match_count"),
        )
        for name, pattern in patterns.items()
    )
    scan_results = files.select(
        "file_id", "source_id", "file_path", inline(array(*counts))
    )
    return scan_results.filter(col("match_count") > 0).select(
        "file_id", "pattern_name", "source_id", "file_path", "match_count"
    )
