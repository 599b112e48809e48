"""DuckDB SQL equivalents of the data quality audit queries."""

from lorelake.queries.documents_sql import (
    COMPANY_USECASE_SCAN,
    COMPONENT_ROWS,
    EVIDENCE_ROWS,
    SNAPSHOT_TYPED_IMPORT,
    csv_cells_sql,
    file_lines_sql,
)
from lorelake.queries.medallion_sql import CATEGORY_DIMENSION, SILVER_TECHNOLOGY
from lorelake.queries.reporting_sql import SUMMARY_HEADERS
from lorelake.queries.requests_sql import (
    CATEGORY_COUNT,
    GROUNDED_REQUESTS_BY_TECHNOLOGY,
)
from lorelake.queries.sql_text import strip, with_ctes
from lorelake.schemas import INPUT_SCHEMAS

_EDGE_KEY_COLUMNS = "source_technology_id, target_technology_id, relation_type, evidence_type, source_id"
_KNOWN_IDS = "(SELECT technology_id FROM mart_technology)"

VERIFY_MART = f"""
    SELECT 'technology_rows' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM mart_technology
    UNION ALL SELECT 'categories', {CATEGORY_COUNT}, {CATEGORY_COUNT} > 0
    UNION ALL SELECT 'relation_rows', count(*), count(*) > 0 FROM mart_relation
    UNION ALL SELECT 'relation_orphans', count(*), count(*) = 0 FROM mart_relation
              WHERE source_technology_id NOT IN {_KNOWN_IDS} OR target_technology_id NOT IN {_KNOWN_IDS}
    UNION ALL SELECT 'relation_self_edges', count(*), count(*) = 0 FROM mart_relation
              WHERE source_technology_id = target_technology_id
    UNION ALL SELECT 'request_rows', count(DISTINCT request_id), true FROM ask_log
    UNION ALL SELECT 'bridge_rows', coalesce(sum(grounded_request_count), 0)::BIGINT, true
              FROM ({GROUNDED_REQUESTS_BY_TECHNOLOGY})"""

RELATION_QUALITY_GATE = f"""
    SELECT relation_key, 'unknown_source' AS rule_name FROM mart_relation WHERE source_technology_id NOT IN {_KNOWN_IDS}
    UNION ALL SELECT relation_key, 'unknown_target' FROM mart_relation WHERE target_technology_id NOT IN {_KNOWN_IDS}
    UNION ALL SELECT relation_key, 'self_edge' FROM mart_relation WHERE source_technology_id = target_technology_id
    UNION ALL SELECT relation_key, 'bad_relation_type' FROM mart_relation WHERE relation_type <> 'flows_to'
    UNION ALL SELECT relation_key, 'bad_evidence_type' FROM mart_relation WHERE evidence_type <> 'DIRECT'
    UNION ALL SELECT relation_key, 'blank_source_id' FROM mart_relation WHERE trim(source_id, ' ') = ''
    UNION ALL SELECT relation_key, 'repeated_edge' FROM mart_relation
              QUALIFY row_number() OVER (PARTITION BY {_EDGE_KEY_COLUMNS} ORDER BY relation_key) > 1"""

KEY_UNIQUENESS_PROOF = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
           count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
           row_count = distinct_keys AS is_unique
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in {
        "mart_technology": "technology_id",
        "mart_relation": _EDGE_KEY_COLUMNS,
        "bronze_technology": "source_id, extract_record_id",
        "bronze_relation": "source_id, extract_record_id",
        "ask_log": "request_id",
    }.items()
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_number,
           if(column_name = 'ingest_date', 'date', 'string') AS data_type, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_count,
           if(data_type = 'date', NULL, max(length({column}::VARCHAR)))::INT AS max_length
    FROM {table}"""
    for table in ("bronze_technology", "bronze_relation")
    for position, column in enumerate(INPUT_SCHEMAS[table].names, start=1)
)

_LATEST_COMPONENT_ROWS = """
    SELECT * FROM components QUALIFY line_number = max(line_number) OVER (PARTITION BY source_id, component_id)"""

REGISTRY_LINT = with_ctes(
    """
    SELECT source_id, 'duplicate_component' AS rule_name, component_id AS subject
    FROM components GROUP BY ALL HAVING count(*) > 1
    UNION SELECT source_id, 'bad_track', component_id FROM components WHERE track NOT IN ('MAIN', 'SKILL_PROOF')
    UNION SELECT source_id, 'bad_scope', component_id FROM components
           WHERE component_scope NOT IN ('REQUIRED', 'OPTIONAL')
    UNION SELECT source_id, 'bad_status', component_id FROM components
          WHERE status NOT IN ('Planned', 'In Progress', 'Implemented', 'Prototype', 'Blocked')
    UNION SELECT source_id, 'incomplete_evidence', component_id
          FROM needs ANTI JOIN evidence USING (source_id, component_id, evidence_type)
    UNION SELECT source_id, 'not_ready', component_id FROM last_rows
          WHERE component_scope = 'REQUIRED' AND track IN ('MAIN', 'SKILL_PROOF') AND status <> 'Implemented'
    UNION SELECT source_id, 'blocked_required', component_id FROM last_rows
          WHERE component_scope = 'REQUIRED' AND status = 'Blocked'
    UNION SELECT source_id, 'duplicate_evidence', evidence_id FROM evidence WHERE evidence_id <> ''
          GROUP BY ALL HAVING count(*) > 1
    UNION SELECT source_id, 'bad_evidence_id', evidence_id FROM evidence
          WHERE evidence_id <> '' AND NOT regexp_full_match(upper(evidence_id), 'EVD-[A-Z0-9_-]+')
    UNION SELECT source_id, 'unknown_component', component_id
          FROM evidence ANTI JOIN components USING (source_id, component_id) WHERE component_id <> ''
    UNION SELECT source_id, 'bad_evidence_type', evidence_type FROM evidence
          WHERE evidence_type NOT IN ('SOURCE', 'EXECUTION', 'OUTPUT')
    UNION (SELECT source_id, 'bad_location', trim(evidence_location, '`') FROM evidence
           EXCEPT SELECT source_id, 'bad_location', file_path FROM workspace_files)""",
    components=COMPONENT_ROWS,
    evidence=EVIDENCE_ROWS,
    last_rows=_LATEST_COMPONENT_ROWS,
    needs="""
    SELECT source_id, component_id, unnest(CASE status WHEN 'Implemented' THEN ['SOURCE', 'EXECUTION', 'OUTPUT']
                                                       WHEN 'Prototype' THEN ['SOURCE', 'EXECUTION'] END)
                                                           AS evidence_type
    FROM last_rows""",
)

ARCHITECTURE_VIEW_LINT = with_ctes(
    """
    SELECT *, 'unregistered' AS finding FROM members ANTI JOIN components USING (source_id, component_id)
    UNION ALL SELECT members.*, 'not_allowed' FROM members NATURAL JOIN policy WHERE NOT allowed
    UNION ALL SELECT source_id, view_name, component_id, 'missing' FROM policy NATURAL ANTI JOIN members
           WHERE needed""",
    components=COMPONENT_ROWS,
    views="""
    SELECT source_id, unnest(['current', 'target', 'flow', 'skill']) AS view_name,
           unnest(['current main architecture', 'target main architecture', 'target key data flow', 'skill proof flow'])
               AS title
    FROM workspace_files WHERE file_path = 'docs/architecture.md'""",
    lines=f"SELECT source_id, n, {strip('line')} AS line FROM ({file_lines_sql('docs/architecture.md')})",
    headings=r"""
    SELECT source_id, n, length(regexp_extract(line, '^#+')) AS level,
           lower(regexp_replace(line, '^#+\s+(\d+(\.\d+)*\.?\s+)?', '')) AS title
    FROM lines WHERE regexp_matches(line, '^#{1,6}\s')""",
    bounds="""
    SELECT source_id, view_name, n AS top,
           (SELECT min(n) FROM headings later
            WHERE later.source_id = h.source_id AND later.n > h.n AND later.level <= h.level) AS bottom
    FROM headings h JOIN views USING (source_id, title) QUALIFY n = min(n) OVER (PARTITION BY source_id, view_name)""",
    diagrams=r"""
    SELECT source_id, view_name,
           regexp_extract_all(string_agg(line, chr(10) ORDER BY n), '(?is)```mermaid\n(.*?)```') AS blocks
    FROM bounds JOIN lines USING (source_id) WHERE n > top AND (n < bottom OR bottom IS NULL) GROUP BY 1, 2""",
    members=r"""
    SELECT DISTINCT source_id, view_name, unnest(regexp_extract_all(blocks[1], '\bCMP_[A-Z0-9_]+\b')) AS component_id
    FROM diagrams WHERE len(blocks) = 1""",
    policy=f"""
    SELECT source_id, view_name, component_id,
           view_name = 'skill' OR track = 'MAIN' AND (view_name <> 'current' OR status IN ('Implemented', 'Prototype'))
               AS allowed,
           CASE view_name WHEN 'current' THEN track = 'MAIN' AND status = 'Implemented'
               WHEN 'target' THEN track = 'MAIN'
                WHEN 'skill' THEN track = 'SKILL_PROOF' AND component_scope = 'REQUIRED' END AS needed
    FROM ({_LATEST_COMPONENT_ROWS}) JOIN views USING (source_id)""",
)

CSV_SCHEMA_DRIFT = with_ctes(
    """
    SELECT *, 'missing' AS drift FROM (SELECT * FROM wanted EXCEPT SELECT * FROM present)
    UNION ALL SELECT *, 'extra' FROM (SELECT * FROM present EXCEPT SELECT * FROM wanted)""",
    present=" UNION ".join(
        f"SELECT source_id, '{path}' AS file_path, cell AS column_name FROM ({csv_cells_sql(path)}) WHERE record_number = 0"
        for path in ("snapshot/AIRequestDetail.csv", "snapshot/ExecutiveSummary.csv")
    ),
    wanted=f"""
    SELECT source_id, file_path, unnest(CASE file_path
        WHEN 'snapshot/ExecutiveSummary.csv' THEN {SUMMARY_HEADERS}
        WHEN 'snapshot/AIRequestDetail.csv' THEN ['RequestKey', 'RequestTimestamp', 'Status', 'LatencyMs',
                                                  'RetrievedChunkCount', 'CitationFlag', 'FeedbackScore', 'ModelName']
        END) AS column_name
    FROM workspace_files""",
)

SNAPSHOT_RECONCILIATION = with_ctes(
    """
    SELECT source_id, measure_name, declared, coalesce(found, 0) AS counted,
           coalesce(declared = counted, false) AS agrees
    FROM measures NATURAL LEFT JOIN declarations NATURAL LEFT JOIN counts""",
    measures="""
    SELECT DISTINCT source_id, unnest(['AIRequests', 'SuccessfulRequests', 'CitationRequests']) AS measure_name
    FROM workspace_files WHERE file_path IN ('snapshot/ExecutiveSummary.csv', 'snapshot/AIRequestDetail.csv')""",
    declarations=f"""
    SELECT source_id, max(cell) FILTER (record_number = 0) AS measure_name,
           max(try_cast(cell AS BIGINT)) FILTER (record_number = 1 AND regexp_full_match(cell, ' *[0-9]+ *'))
               AS declared
    FROM ({csv_cells_sql("snapshot/ExecutiveSummary.csv")}) GROUP BY source_id, column_number""",
    counts=f"""
    SELECT source_id, unnest(['AIRequests', 'SuccessfulRequests', 'CitationRequests']) AS measure_name,
           unnest([count(*), count(*) FILTER (status = 'success'), count(*) FILTER (citation_flag)]) AS found
    FROM ({SNAPSHOT_TYPED_IMPORT}) GROUP BY source_id""",
)

SOURCE_HASH_DRIFT = """
    SELECT file_id, source_id, file_path,
           CASE WHEN content IS NULL THEN 'unreadable' WHEN locked_sha256 = '' THEN 'empty_lock'
               ELSE 'changed' END AS reason,
           sha256(content) AS actual_sha256, strlen(content) AS size_bytes, modified_at
    FROM workspace_files WHERE locked_sha256 IS NOT NULL AND locked_sha256 IS DISTINCT FROM sha256(content)"""

SECRET_SCAN = r"""
    SELECT file_id, pattern_name, source_id, file_path,
           len(regexp_extract_all(content, '(?i)' || replace(pattern, '\s', '[[:space:]]')))::INT AS match_count
    FROM workspace_files, (VALUES
        ('password', 'password\s*=\s*["''][^"'']{8,}["'']'),
        ('api_key', 'api[_-]?key\s*=\s*["''][^"'']{8,}["'']'),
        ('account_key', 'account[_-]?key\s*=\s*["''][^"'']{16,}["'']'),
        ('client_secret', 'client[_-]?secret\s*=\s*["''][^"'']{8,}["'']'),
        ('bearer_token', 'authorization:\s*bearer\s+[A-Za-z0-9._-]{20,}')) patterns(pattern_name, pattern)
    WHERE match_count > 0"""


def _column_constraints_sql(
    table: str, source_sql: str, row_id: str, column_specs: str
) -> str:
    """Build SQL that unpivots columns with their constraints, given as ``name:max_length`` (``*`` if required)."""
    column_structs = (
        f"{{'name': '{name}', 'cell': {name}, 'most': {limit.rstrip('*')}, 'required': {limit.endswith('*')}}}"
        for name, limit in (spec.split(":") for spec in column_specs.split())
    )
    return f"""
        SELECT '{table}' AS table_name, {row_id} AS row_id, unnest([{", ".join(column_structs)}], recursive := true)
        FROM ({source_sql})"""


_COLUMN_CONSTRAINT_QUERIES = [
    _column_constraints_sql(
        "technology",
        SILVER_TECHNOLOGY,
        "technology_id",
        "technology_id:16* technology_name:256* category_raw:256 source_id:16*",
    ),
    _column_constraints_sql(
        "category",
        CATEGORY_DIMENSION,
        "category_id",
        "category_id:16* category_name:256* source_id:16*",
    ),
    _column_constraints_sql(
        "relation",
        "FROM mart_relation",
        "relation_key::VARCHAR",
        "source_technology_id:16* target_technology_id:16* relation_type:128* evidence_type:32* source_id:16*",
    ),
    _column_constraints_sql(
        "use_case",
        COMPANY_USECASE_SCAN,
        "source_id || ':' || record_number",
        "company_name:256* industry:256 technology_id:16* use_case:1000 business_effect:1000 evidence_type:32"
        " source_id:16",
    ),
    _column_constraints_sql(
        "request",
        "FROM ask_log",
        "request_id",
        "status:32* error_type:128 model_name:128",
    ),
]

MART_CONSTRAINT_GATE = rf"""
    SELECT table_name, row_id, name AS column_name, if(cell IS NULL, 'missing', 'too_long') AS rule_name,
           max(units)::INT AS value_length
    FROM (SELECT *, length(regexp_replace(cell, '[^\x00-\x{{FFFF}}]', '..', 'g')) AS units
          FROM ({" UNION ALL ".join(_COLUMN_CONSTRAINT_QUERIES)}))
    WHERE units > most OR (required AND cell IS NULL) GROUP BY ALL"""

# Rule name -> (source table, grouping column, HAVING condition that identifies a violation).
_VIOLATION_CHECKS = {
    "one_layer_rule": ("layer_rules", "canonical_name", "count(*) > 1"),
    "sheet_id_shape": (
        "layer_sheet",
        "technology_id",
        "NOT regexp_full_match(technology_id, 'T[0-9]{4,}')",
    ),
    "sheet_id_known": (
        "layer_sheet",
        "technology_id",
        f"technology_id NOT IN {_KNOWN_IDS}",
    ),
    "sheet_evidence": (
        "layer_sheet",
        "evidence_type",
        "evidence_type NOT IN ('DIRECT', 'INDIRECT')",
    ),
    "technology_in_sheet": (
        "mart_technology ANTI JOIN layer_sheet USING (technology_id)",
        "technology_id",
        "true",
    ),
    "alias_not_name": (
        "technology_alias",
        "alias_text",
        "alias_text IN (SELECT technology_name FROM mart_technology)",
    ),
    "both_evidence_types": (
        "bronze_technology",
        "source_row_sha256",
        "NOT list_has_all(list(evidence_type), ['DIRECT', 'INDIRECT'])",
    ),
    "error_has_type": (
        "ask_log",
        "request_id",
        "bool_or(status = 'error' AND error_type IS NULL)",
    ),
}

CHECK_RULE_LIST = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name, {subject} AS subject, count(*) AS row_count
    FROM {table} WHERE {subject} IS NOT NULL GROUP BY {subject} HAVING {violation_condition}"""
    for name, (table, subject, violation_condition) in _VIOLATION_CHECKS.items()
)
