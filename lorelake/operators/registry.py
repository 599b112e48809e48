"""Parsing and validation rules for each workspace's component and evidence registries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    col,
    explode,
    get,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from lorelake.functions.text import lines, strip
from lorelake.operators.frames import with_columns_evaluated_once, union_all
from lorelake.operators.joins import lookup_join
from lorelake.sources.markdown import (
    extract_fenced_blocks,
    parse_table_rows_by_headers,
    section,
)
from lorelake.sources.workspace import (
    ARCHITECTURE_PATH,
    COMPONENTS_PATH,
    EVIDENCE_PATH,
    filter_files_by_path,
)

# Column names mapped to the Markdown headers of the two registry tables.
COMPONENT_COLUMNS = {
    "component_id": "Component ID",
    "component_name": "Component",
    "track": "Track",
    "component_scope": "Scope",
    "status": "Status",
}
EVIDENCE_COLUMNS = {
    "evidence_id": "Evidence ID",
    "component_id": "Component ID",
    "evidence_type": "Type",
    "evidence_location": "Location",
}

# Allowed registry values and the evidence types required for each status.
TRACKS = ("MAIN", "SKILL_PROOF")
SCOPES = ("REQUIRED", "OPTIONAL")
STATUSES = ("Planned", "In Progress", "Implemented", "Prototype", "Blocked")
EVIDENCE_TYPES = ("SOURCE", "EXECUTION", "OUTPUT")
REQUIRED_EVIDENCE = {
    "Implemented": ("SOURCE", "EXECUTION", "OUTPUT"),
    "Prototype": ("SOURCE", "EXECUTION"),
}

_ROW_RULE_BASE = {
    "scope": ["source_id"],
    "table": "component_rows",
    "subject": "component_id",
}
_COMPONENT_RULE_BASE = _ROW_RULE_BASE | {"table": "components"}
_EVIDENCE_RULE_BASE = _ROW_RULE_BASE | {"table": "evidence"}
_EVIDENCE_ID_RULE_BASE = _EVIDENCE_RULE_BASE | {
    "subject": "evidence_id",
    "where": "evidence_id != ''",
}
_IS_REQUIRED = "component_scope = 'REQUIRED'"

# Validation rules applied to each workspace's registries.
REGISTRY_RULES = [
    _ROW_RULE_BASE | {"name": "duplicate_component", "kind": "unique"},
    _ROW_RULE_BASE
    | {"name": "bad_track", "kind": "allowed", "column": "track", "values": TRACKS},
    _ROW_RULE_BASE
    | {
        "name": "bad_scope",
        "kind": "allowed",
        "column": "component_scope",
        "values": SCOPES,
    },
    _ROW_RULE_BASE
    | {"name": "bad_status", "kind": "allowed", "column": "status", "values": STATUSES},
    *(
        _COMPONENT_RULE_BASE
        | {
            "name": "incomplete_evidence",
            "kind": "required_set",
            "where": f"status = '{status}'",
        }
        | {
            "other_table": "evidence",
            "column": "evidence_type",
            "values": required_types,
        }
        for status, required_types in REQUIRED_EVIDENCE.items()
    ),
    _COMPONENT_RULE_BASE
    | {
        "name": "not_ready",
        "kind": "condition",
        "where": f"{_IS_REQUIRED} AND track IN {TRACKS}",
    }
    | {"holds": "status = 'Implemented'"},
    _COMPONENT_RULE_BASE
    | {
        "name": "blocked_required",
        "kind": "condition",
        "where": _IS_REQUIRED,
        "holds": "status != 'Blocked'",
    },
    _EVIDENCE_ID_RULE_BASE | {"name": "duplicate_evidence", "kind": "unique"},
    _EVIDENCE_ID_RULE_BASE
    | {"name": "bad_evidence_id", "kind": "shape", "pattern": "(?i)EVD-[A-Z0-9_-]+"},
    _EVIDENCE_RULE_BASE
    | {
        "name": "bad_evidence_type",
        "kind": "allowed",
        "subject": "evidence_type",
        "values": EVIDENCE_TYPES,
    },
    _EVIDENCE_RULE_BASE
    | {
        "name": "bad_location",
        "kind": "references",
        "subject": "file_path",
        "other_table": "files",
    },
    _EVIDENCE_RULE_BASE
    | {"name": "unknown_component", "kind": "references", "where": "component_id != ''"}
    | {"other_table": "component_rows"},
]

# The headings of the four diagrams in an architecture document.
VIEW_TITLES = {
    "current": "Current MAIN Architecture",
    "target": "Target MAIN Architecture",
    "flow": "Target Key Data Flow",
    "skill": "Skill Proof Flow",
}

_COMPONENT_KEY = ["source_id", "component_id"]


def component_rows(files: DataFrame) -> DataFrame:
    """Parse the rows of the component registries."""
    return parse_table_rows_by_headers(
        filter_files_by_path(files, COMPONENTS_PATH).select("source_id", "content"),
        COMPONENT_COLUMNS,
    )


def parse_evidence_rows(files: DataFrame) -> DataFrame:
    """Parse the rows of the evidence registries."""
    return parse_table_rows_by_headers(
        filter_files_by_path(files, EVIDENCE_PATH).select("source_id", "content"),
        EVIDENCE_COLUMNS,
    )


def parse_registry_rows(files: DataFrame) -> DataFrame:
    """Parse and union both registries, adding a ``registry`` discriminator column."""
    registries = {
        "component": component_rows(files),
        "evidence": parse_evidence_rows(files),
    }
    return union_all(
        df.select("source_id", lit(name).alias("registry"), *df.columns[1:])
        for name, df in registries.items()
    )


def get_latest_components(df: DataFrame) -> DataFrame:
    """Deduplicate components, keeping the row with the highest line number."""
    latest_row = F.max(
        struct("line_number", "track", "component_scope", "status")
    ).alias("last")
    return df.groupBy(*_COMPONENT_KEY).agg(latest_row).select(*_COMPONENT_KEY, "last.*")


def build_registry_tables(
    components: DataFrame, evidence: DataFrame, files: DataFrame
) -> dict[str, DataFrame]:
    """Build the tables referenced by :data:`REGISTRY_RULES`."""
    return {
        "component_rows": components,
        "components": get_latest_components(components),
        "evidence": evidence.withColumn(
            "file_path", btrim("evidence_location", lit("`"))
        ),
        "files": files,
    }


def find_view_mismatches(files: DataFrame) -> DataFrame:
    """Find mismatches between the diagrams and the component registry: unregistered, not_allowed or missing."""
    documents = filter_files_by_path(files, ARCHITECTURE_PATH).select(
        "source_id", "content"
    )
    is_main = col("track") == "MAIN"
    status = col("status")
    policy = {
        "current": (
            is_main & status.isin("Implemented", "Prototype"),
            is_main & (status == "Implemented"),
        ),
        "target": (is_main, is_main),
        "flow": (is_main, lit(False)),
        "skill": (
            lit(True),
            (col("track") == "SKILL_PROOF") & (col("component_scope") == "REQUIRED"),
        ),
    }
    view_rules = (
        struct(
            lit(view).alias("view_name"),
            allowed.alias("allowed"),
            required.alias("required"),
        )
        for view, (allowed, required) in policy.items()
    )
    components = lookup_join(
        get_latest_components(component_rows(files)),
        documents.select("source_id"),
        "source_id",
        "semi",
    )
    expected_df = components.select(*_COMPONENT_KEY, inline(array(*view_rules)))

    join_keys = ["source_id", "view_name", "component_id"]
    finding = (
        when(col("allowed").isNull(), "unregistered")
        .when(col("drawn") & ~col("allowed"), "not_allowed")
        .when(col("drawn").isNull() & col("required"), "missing")
    )
    joined_df = expected_df.join(
        _extract_view_components(documents).withColumn("drawn", lit(True)),
        join_keys,
        "full",
    )
    return joined_df.select(*join_keys, finding.alias("finding")).dropna(
        subset="finding"
    )


def _extract_view_components(documents: DataFrame) -> DataFrame:
    """Extract component ids from each view's diagram, skipping views that don't have exactly one diagram."""
    views = (
        struct(
            lit(view).alias("view_name"),
            extract_fenced_blocks(section("text", title), "mermaid").alias("diagrams"),
        )
        for view, title in VIEW_TITLES.items()
    )
    component_ids = array_distinct(
        regexp_extract_all(get("diagrams", 0), lit(r"(?U)\bCMP_[A-Z0-9_]+\b"), 0)
    )
    return (
        with_columns_evaluated_once(
            documents, text=array_join(transform(lines("content"), strip), "\n")
        )
        .select("source_id", inline(array(*views)))
        .filter(size("diagrams") == 1)
        .select("source_id", "view_name", explode(component_ids).alias("component_id"))
    )
