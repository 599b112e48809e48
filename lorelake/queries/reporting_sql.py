"""DuckDB SQL equivalents of the reporting queries."""

from lorelake.queries.conversations_sql import DISTINCT_REQUESTS
from lorelake.queries.documents_sql import COMPANY_USECASE_SCAN, csv_cells_sql
from lorelake.queries.relations_sql import RELATION_REPAIR_LOAD
from lorelake.queries.requests_sql import (
    CATEGORY_COUNT,
    DAILY_REQUEST_SUMMARY,
    GROUNDED_REQUESTS_BY_TECHNOLOGY,
    RECONCILE_OUT_OF_DOMAIN,
    RECORD_REQUESTS,
    REQUEST_DETAIL,
)
from lorelake.queries.sql_text import (
    truncated_decimal_mean,
    blank_to_null,
    integer,
    keep_characters,
    strip,
    with_ctes,
)

SUMMARY_HEADERS = """['TotalTechnologies', 'Categories', 'Companies', 'DirectClaims', 'IndirectClaims',
                      'ArchitectureLayers', 'AIRequests', 'SuccessfulRequests', 'CitationRequests', 'AvgLatencyMs']"""

TECHNOLOGY_OVERVIEW = with_ctes(
    """
    SELECT technology_id, technology_name, category_name, source_id,
           (SELECT count(*) FROM mart_relation WHERE source_technology_id = t.technology_id) AS outgoing_relation_count,
           (SELECT count(*) FROM mart_relation WHERE target_technology_id = t.technology_id) AS incoming_relation_count,
           (SELECT count(DISTINCT company_name) FROM uses WHERE uses.technology_id = t.technology_id) AS company_count
    FROM mart_technology t""",
    uses=COMPANY_USECASE_SCAN,
)

CATEGORY_TECHNOLOGY_COUNTS = """
    SELECT printf('CAT%04d', row_number() OVER (ORDER BY name, source)) AS category_id, name AS category_name,
           (SELECT count(*) FROM mart_technology t WHERE t.category_name = name) AS technology_count
    FROM (SELECT DISTINCT trim(category_raw, ' ') AS name, coalesce(source_id, 'SRC001') AS source
           FROM bronze_technology)
    WHERE name <> ''"""

TECHNOLOGY_DETAIL = with_ctes(
    """
    SELECT DISTINCT t.technology_id, t.technology_name, t.category_name, coalesce(line_kind, 'none') AS line_kind,
           counterpart_id, coalesce(other.technology_name, company) AS counterpart_name, detail_text, evidence_type,
           lines.source_id
    FROM mart_technology t LEFT JOIN lines ON own_id = t.technology_id
    LEFT JOIN mart_technology other ON other.technology_id = counterpart_id""",
    lines=f"""
    SELECT 'outgoing' AS line_kind, source_technology_id AS own_id, target_technology_id AS counterpart_id,
           NULL AS company, relation_type AS detail_text, evidence_type, source_id FROM mart_relation
    UNION ALL SELECT 'incoming', target_technology_id, source_technology_id, NULL, relation_type, evidence_type,
           source_id
              FROM mart_relation
    UNION ALL SELECT 'use_case', technology_id, NULL, company_name, use_case, evidence_type, source_id
              FROM ({COMPANY_USECASE_SCAN})""",
)

MERGE_LAYER_MAPPING = with_ctes(
    """
    SELECT * EXCLUDE (sheet_row, chunk_id) FROM pairs SEMI JOIN mart_technology USING (technology_id)
    WHERE architecture_layer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY technology_id, architecture_layer ORDER BY sheet_row DESC NULLS LAST,
           chunk_id) = 1""",
    pairs=f"""
    SELECT {blank_to_null("technology_id")} AS technology_id, {blank_to_null("architecture_layer")} AS architecture_layer,
           {integer(strip("layer_order"))} AS layer_order, {blank_to_null("evidence_type")} AS evidence_type,
           if(sheet_row IS NULL, 'chunk', 'sheet') AS mapping_origin, sheet_row, chunk_id
    FROM (SELECT * FROM layer_sheet
          UNION ALL BY NAME
          SELECT chunk_id, evidence_type, technology_id, unnest(architecture_layer) AS architecture_layer
          FROM (SELECT *, unnest(technology_ids) AS technology_id FROM knowledge_chunks))""",
)

_NORMALIZED_NAME = keep_characters(
    r"regexp_replace(lower(technology_name), '(?s)\(.*?\)', ' ', 'g')", "0-9a-z가-힣"
)

LAYER_SHEET_NAME_MATCH = with_ctes(
    """
    SELECT sheet_row,
           CASE WHEN bool_or(known = form) THEN 'exact' WHEN count(known) = 1 THEN 'contained'
                WHEN count(known) > 1 THEN 'ambiguous' ELSE 'none' END AS match_kind,
           coalesce(min(id) FILTER (known = form), if(count(known) = 1, min(id), NULL)) AS technology_id
    FROM typed LEFT JOIN catalogue ON contains(known, form) OR contains(form, known) GROUP BY sheet_row""",
    typed=f"SELECT sheet_row, nullif({_NORMALIZED_NAME}, '') AS form FROM layer_sheet",
    catalogue=f"""
    SELECT {_NORMALIZED_NAME} AS known, arg_max(technology_id, technology_key) AS id
    FROM mart_technology WHERE known <> '' GROUP BY ALL""",
)

TECHNOLOGY_EXPLORER = f"""
    SELECT technology_key, technology_id, technology_name, category_name,
           coalesce(m.architecture_layer, 'Unmapped') AS architecture_layer, layer_order, evidence_type, source_id
    FROM mart_technology LEFT JOIN ({MERGE_LAYER_MAPPING}) m USING (technology_id)
    QUALIFY row_number() OVER (PARTITION BY technology_key ORDER BY layer_order NULLS LAST, m.architecture_layer) = 1"""

EXPLORER_DRILLDOWN = f"""
    SELECT (3 - grouping(category_name) - grouping(architecture_layer) - grouping(technology_name))::INT AS drill_level,
           category_name, architecture_layer, technology_name, count(*) AS technology_count,
           count(mapped) AS mapped_count, count(DISTINCT mapped) AS layer_count
    FROM (SELECT *, nullif(architecture_layer, 'Unmapped') AS mapped FROM ({TECHNOLOGY_EXPLORER}))
    GROUP BY ROLLUP (category_name, architecture_layer, technology_name)"""

SEMANTIC_MEASURES = f"""
    SELECT * FROM
    (SELECT count(*) AS technology_count, coalesce(sum(outgoing_relation_count), 0)::BIGINT AS total_relations,
            coalesce(sum(company_count), 0)::BIGINT AS companies_using_technology FROM ({TECHNOLOGY_OVERVIEW})),
    (SELECT sum(success_count) / sum(request_count) AS success_rate,
            sum(citation_request_count) / sum(request_count) AS grounding_rate,
            avg(avg_latency_ms)::DOUBLE AS mean_daily_latency_ms, avg(avg_feedback_score)::DOUBLE AS mean_daily_feedback
     FROM ({DAILY_REQUEST_SUMMARY})),
    (SELECT avg(latency_ms) AS overall_latency_ms FROM ({DISTINCT_REQUESTS}))"""

CHUNK_EVIDENCE_TALLY = f"""
    SELECT count(*) AS chunk_count, count(*) FILTER (kind = 'DIRECT') AS direct_chunks,
           count(*) FILTER (kind = 'INDIRECT') AS indirect_chunks,
           count(*) FILTER (coalesce(kind, '') NOT IN ('DIRECT', 'INDIRECT')) AS other_chunks,
           (SELECT count(DISTINCT {blank_to_null("name")}) FROM (SELECT unnest(company) AS name FROM knowledge_chunks))
               AS company_count
    FROM (SELECT upper({strip("evidence_type")}) AS kind FROM knowledge_chunks)"""

REQUEST_METRICS = f"""
    SELECT count(*) AS ai_requests, count(*) FILTER (status = 'success') AS successful_requests,
           count(*) FILTER (citation_flag) AS citation_requests, coalesce({truncated_decimal_mean("latency_ms")}, 0) AS avg_latency_ms
    FROM ({DISTINCT_REQUESTS})"""

REFRESH_BI_TABLES = f"""
    SELECT (SELECT count(*) FROM mart_technology) AS total_technologies, {CATEGORY_COUNT} AS categories,
           (SELECT count(DISTINCT company_name) FROM ({COMPANY_USECASE_SCAN})) AS companies,
           (SELECT count(*) FROM mart_relation WHERE upper(evidence_type) = 'DIRECT') AS direct_claims,
           (SELECT count(*) FROM mart_relation WHERE upper(evidence_type) = 'INDIRECT') AS indirect_claims,
           (SELECT count(DISTINCT architecture_layer) FROM ({MERGE_LAYER_MAPPING})) AS architecture_layers,
           * REPLACE (round(avg_latency_ms, 2)::DECIMAL(18, 2) AS avg_latency_ms)
    FROM ({REQUEST_METRICS})"""


def _csv_export_sql(file_name: str, query: str, order_by: str) -> str:
    return rf"""
        SELECT '{file_name}' AS file_name, row_number() OVER (ORDER BY {order_by}) AS record_number,
               array_to_string([if(regexp_matches(v, '[,"\r\n]'), '"' || replace(v, '"', '""') || '"', coalesce(v, ''))
                                FOR v IN cells], ',') AS record_text
        FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM ({query}))"""


_DETAIL_TEXT = f"""
    SELECT * REPLACE (strftime(request_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS request_timestamp)
    FROM ({REQUEST_DETAIL})"""

EXPORT_BI_SNAPSHOT = " UNION ALL ".join(
    [
        _csv_export_sql("ExecutiveSummary.csv", REFRESH_BI_TABLES, "ai_requests"),
        _csv_export_sql(
            "TechnologyExplorer.csv", TECHNOLOGY_EXPLORER, "technology_key"
        ),
        _csv_export_sql("AIRequestDetail.csv", _DETAIL_TEXT, "request_key"),
        _csv_export_sql(
            "GroundedTechnology.csv",
            GROUNDED_REQUESTS_BY_TECHNOLOGY,
            "grounded_request_count DESC, technology_name, technology_id",
        ),
    ]
)

# The standard BI export, with rejected requests excluded and citations cleared for out-of-domain requests.
REPORT_FROM_MART = with_ctes(
    EXPORT_BI_SNAPSHOT.replace(DISTINCT_REQUESTS, "SELECT * FROM corrected"),
    repaired=RELATION_REPAIR_LOAD,
    verdicts=RECONCILE_OUT_OF_DOMAIN,
    corrected=f"""
    SELECT logged.* REPLACE (verdicts.citation_flag AS citation_flag)
    FROM ({DISTINCT_REQUESTS}) logged JOIN verdicts USING (request_id)""",
    on_topic="SELECT ask_log.* FROM ask_log JOIN verdicts USING (request_id) WHERE in_domain",
    ask_log="SELECT * FROM on_topic",
    mart_relation="SELECT * FROM repaired",
)

PUBLISH_MART_VIEWS = with_ctes(
    " UNION ALL ".join(
        f"""SELECT '{phase}' AS phase, '{view_name}' AS view_name, count(*) AS row_count,
                   coalesce(sum({measure}), 0)::BIGINT AS measure_total
            FROM ({view_sql}) WHERE {phase == "after" or "request" not in view_name}"""
        for phase in ("before", "after")
        for view_name, view_sql, measure in [
            (
                "technology_overview",
                TECHNOLOGY_OVERVIEW,
                "outgoing_relation_count + incoming_relation_count + company_count",
            ),
            (
                "category_technology_counts",
                CATEGORY_TECHNOLOGY_COUNTS,
                "technology_count",
            ),
            ("daily_request_summary", DAILY_REQUEST_SUMMARY, "citation_request_count"),
            (
                "grounded_requests_by_technology",
                GROUNDED_REQUESTS_BY_TECHNOLOGY,
                "grounded_request_count",
            ),
            ("request_detail", REQUEST_DETAIL, "feedback_score"),
        ]
    ),
    accepted=f"SELECT * FROM ask_log SEMI JOIN ({RECORD_REQUESTS}) USING (request_id)",
    ask_log="SELECT * FROM accepted",
)

CLUSTERED_MART_OVERVIEW = with_ctes(
    TECHNOLOGY_OVERVIEW, loaded=RELATION_REPAIR_LOAD, mart_relation="FROM loaded"
)

MERGE_BI_SNAPSHOT = with_ctes(
    f"""
    SELECT source_id, (row_number() OVER (PARTITION BY source_id ORDER BY appended, place))::INT AS column_number,
           column_name,
           CASE column_name WHEN 'AIRequests' THEN ai_requests::VARCHAR
                WHEN 'SuccessfulRequests' THEN successful_requests::VARCHAR
                WHEN 'CitationRequests' THEN citation_requests::VARCHAR WHEN 'AvgLatencyMs' THEN avg_latency_ms::VARCHAR
                WHEN 'TotalTechnologies' THEN coalesce(old, (SELECT count(*) FROM mart_technology)::VARCHAR)
                WHEN 'Categories' THEN coalesce(old, {CATEGORY_COUNT}::VARCHAR)
                ELSE coalesce(old, if(list_contains({SUMMARY_HEADERS}, column_name), '0', '')) END AS cell_text
    FROM (SELECT * FROM present UNION ALL BY NAME SELECT *
           FROM wanted ANTI JOIN present USING (source_id, column_name)),
         ({REQUEST_METRICS})""",
    cells=csv_cells_sql("snapshot/ExecutiveSummary.csv"),
    present="""
    SELECT source_id, false AS appended, column_number AS place, max(cell) FILTER (record_number = 0) AS column_name,
           max(cell) FILTER (record_number = 1) AS old
    FROM cells GROUP BY ALL HAVING column_name IS NOT NULL""",
    wanted=f"""
    SELECT source_id, true AS appended, unnest(range(10)) AS place, unnest({SUMMARY_HEADERS}) AS column_name
    FROM workspace_files WHERE file_path = 'snapshot/ExecutiveSummary.csv'""",
)
