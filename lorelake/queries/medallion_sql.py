"""DuckDB SQL equivalents of the Bronze, Silver and Gold queries."""

from lorelake.queries.documents_sql import (
    EXTRACT_FLOW_FRAGMENTS,
    EXTRACT_TECHNOLOGY_CLAIMS,
)
from lorelake.queries.sql_text import integer, keep_characters, padded_id, with_ctes


def name_key(text: str) -> str:
    return keep_characters(f"lower({text})", "0-9a-z가-힣+#.")


_ALIAS_KEYS = f"""
    SELECT {name_key("alias_text")} AS name_key, min(trim(canonical_name, ' ')) AS canonical
    FROM technology_alias WHERE name_key <> '' AND trim(canonical_name, ' ') <> '' GROUP BY ALL"""

BRONZE_LATEST_INGEST = f"""
    SELECT DISTINCT source_id, ingest_date, extract_record_id,
           {integer("trim(source_row_number, ' ')")} AS source_row_number,
           {integer("trim(source_line_number, ' ')")} AS source_line_number,
           {integer("trim(item_number, ' ')")} AS item_number, evidence_type, category_raw, technology_raw
    FROM bronze_technology QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY source_id)"""

SILVER_TECHNOLOGY = with_ctes(
    """
    SELECT printf('T%04d', dense_rank() OVER (ORDER BY technology_name)) AS technology_id, *
    FROM (SELECT coalesce(canonical, name) AS technology_name, category AS category_raw, evidence AS evidence_type,
                 source AS source_id, min(if(canonical IS NULL, 'normalized_raw', 'alias_resolved'))
                     AS resolution_status
          FROM firsts LEFT JOIN alias_keys USING (name_key) GROUP BY ALL)""",
    alias_keys=_ALIAS_KEYS,
    firsts=f"""
    SELECT trim(technology_raw, ' ') AS name, {
        name_key("technology_raw")
    } AS name_key, trim(category_raw, ' ') AS category,
           upper(trim(evidence_type, ' ')) AS evidence, coalesce(source_id, 'SRC001') AS source
    FROM bronze_technology WHERE name <> ''
    QUALIFY row_number() OVER (PARTITION BY name_key, category, evidence, source ORDER BY extract_record_id,
           name) = 1""",
)

TECHNOLOGY_DIMENSION = f"""
    SELECT technology_id, technology_name,
           first(category_raw ORDER BY category_raw = '', category_raw) AS category_name,
           min(source_id) AS source_id
    FROM ({SILVER_TECHNOLOGY}) GROUP BY ALL"""

CATEGORY_DIMENSION = f"""
    SELECT {padded_id("CAT", "ORDER BY category_name, source_id")} AS category_id, *
    FROM (SELECT DISTINCT trim(category_raw, ' ') AS category_name, coalesce(source_id, 'SRC001') AS source_id
          FROM bronze_technology WHERE category_name <> '')"""

SINGLE_ARROW_RELATIONS = with_ctes(
    """
    SELECT source_id, extract_record_id, flow_text, source_technology_name, s.technology_id AS source_technology_id,
           target_technology_name, t.technology_id AS target_technology_id,
           CASE WHEN len(pieces) <> 2 THEN 'ambiguous_flow_fragment'
                WHEN s.technology_id IS NULL OR t.technology_id IS NULL THEN 'unresolved_technology'
                ELSE 'resolved' END AS resolution_status
    FROM named LEFT JOIN ids s ON s.technology_name = source_technology_name
               LEFT JOIN ids t ON t.technology_name = target_technology_name""",
    alias_keys=_ALIAS_KEYS,
    ids=f"SELECT DISTINCT technology_id, technology_name FROM ({SILVER_TECHNOLOGY})",
    cut=r"""
    SELECT coalesce(source_id, 'SRC001') AS source_id, extract_record_id, trim(flow_fragment_raw, ' ') AS flow_text,
           regexp_split_to_array(flow_text, '[[:space:]]*(→|->)[[:space:]]*') AS pieces
    FROM bronze_relation WHERE flow_text <> ''""",
    named=f"""
    SELECT cut.*, if(len(pieces) = 2, coalesce(s.canonical, pieces[1]), NULL) AS source_technology_name,
           if(len(pieces) = 2, coalesce(t.canonical, pieces[2]), NULL) AS target_technology_name
    FROM cut LEFT JOIN alias_keys s ON s.name_key = {name_key("pieces[1]")}
             LEFT JOIN alias_keys t ON t.name_key = {name_key("pieces[2]")}""",
)

RULE_LAYER_MAPPING = f"""
    SELECT DISTINCT technology_id, technology_name, layer_code, layer_name,
           if(canonical_name IS NULL, 'unresolved', 'resolved_rule') AS resolution_status
    FROM ({TECHNOLOGY_DIMENSION}) LEFT JOIN layer_rules ON canonical_name = technology_name"""

CATEGORY_CLAIM_SUMMARY = f"""
    SELECT category_raw, count(DISTINCT technology_id) AS technology_count, count(*) AS claim_count
    FROM ({SILVER_TECHNOLOGY}) GROUP BY ALL"""

TECHNOLOGY_CHUNKS = f"""
    SELECT {padded_id("CH", "ORDER BY technology_id")} AS chunk_id,
           'Technology: ' || technology_name || ' | Category: ' || coalesce(category_name, 'Unresolved')
               || ' | Architecture: ' || coalesce(layer_name, 'Unresolved') AS content,
           [technology_name] AS technology, [technology_id] AS technology_ids,
           if(category_name IS NULL, [], [category_name]) AS category,
           if(layer_name IS NULL, [], [layer_name]) AS architecture_layer,
           'DIRECT' AS evidence_type, []::VARCHAR[] AS company, source_id
    FROM (SELECT * FROM mart_technology LEFT JOIN layer_rules ON canonical_name = technology_name
          QUALIFY row_number() OVER (PARTITION BY technology_key ORDER BY layer_code, layer_name) = 1)"""

EVIDENCE_HOMOGENEOUS_CHUNKS = f"""
    SELECT {
        padded_id("CH", "ORDER BY technology_id, evidence_type, source_id")
    } AS chunk_id, * EXCLUDE (technology_name),
           'Technology: ' || technology_name || ' | Category: '
               || if(len(category) = 0, 'Unresolved', array_to_string(category, '; '))
               || ' | Evidence: ' || evidence_type AS content
    FROM (SELECT technology_name, technology_id, evidence_type, source_id,
                 list_sort([c FOR c IN list(category_raw) IF c <> '']) AS category, count(*) AS claim_count
          FROM ({SILVER_TECHNOLOGY}) WHERE evidence_type IN ('DIRECT', 'INDIRECT') GROUP BY 1, 2, 3, 4)"""

CONFORMED_DIMENSIONS = """
    SELECT *, row_number() OVER (PARTITION BY dimension_name ORDER BY member_text) AS member_key
    FROM (SELECT 'date' AS dimension_name,
                 unnest(generate_series(min(requested_at AT TIME ZONE 'UTC')::DATE,
                 max(requested_at AT TIME ZONE 'UTC')::DATE,
                                        INTERVAL 1 DAY))::DATE::VARCHAR AS member_text
          FROM ask_log
          UNION SELECT 'source', trim(source_id, ' ') FROM mart_technology
          UNION SELECT 'source', trim(source_id, ' ') FROM mart_relation
          UNION SELECT 'evidence_type', upper(trim(evidence_type, ' ')) FROM mart_relation)
    WHERE member_text <> ''"""

BUILD_SILVER_GOLD = with_ctes(
    f"""
    SELECT 'silver/technology' AS table_name, count(*) AS row_count FROM ({SILVER_TECHNOLOGY})
    UNION ALL SELECT unnest(['silver/category', 'gold/dim_category']), count(*) FROM ({CATEGORY_DIMENSION})
    UNION ALL SELECT 'silver/technology_relation', count(*) FROM arrows WHERE NOT ambiguous
    UNION ALL SELECT 'silver/technology_relation_unresolved', count(*) FROM arrows WHERE ambiguous
    UNION ALL SELECT 'silver/architecture_mapping', count(*) FROM ({RULE_LAYER_MAPPING})
    UNION ALL SELECT unnest(['gold/dim_technology', 'rag/knowledge_chunks']), count(*) FROM ({TECHNOLOGY_DIMENSION})
    UNION ALL SELECT 'gold/fact_technology_relation',
           count(DISTINCT (source_technology_id, target_technology_id, source_id))
              FROM arrows WHERE resolution_status = 'resolved'
    UNION ALL SELECT 'gold/technology_summary', count(*) FROM ({CATEGORY_CLAIM_SUMMARY})
    UNION ALL SELECT 'gold/dim_architecture', 11
    UNION ALL SELECT unnest(['silver/company_technology', 'gold/dim_company', 'gold/fact_company_technology']), 0""",
    arrows=f"SELECT *, resolution_status = 'ambiguous_flow_fragment' AS ambiguous FROM ({SINGLE_ARROW_RELATIONS})",
)

DOCS_TO_MART = with_ctes(
    f"""
    SELECT built.*, count(DISTINCT target_technology_id) AS outgoing_relation_count, 0::BIGINT AS company_count
    FROM ({TECHNOLOGY_DIMENSION}) built LEFT JOIN ({SINGLE_ARROW_RELATIONS}) ON source_technology_id = technology_id
    GROUP BY ALL""",
    bronze_technology=f"SELECT * REPLACE (nullif(category_raw, '') AS category_raw) FROM ({EXTRACT_TECHNOLOGY_CLAIMS})",
    bronze_relation=f"SELECT * FROM ({EXTRACT_FLOW_FRAGMENTS}) SEMI JOIN bronze_technology USING (source_id)",
)

LAKE_RELATION_COUNTS = "SELECT relation_type, evidence_type, count(*) AS relation_count FROM mart_relation GROUP BY ALL"

MERGE_BUILD_INTO_MART = with_ctes(
    """
    SELECT technology_key, technology_id, coalesce(held.technology_name, mapping.technology_name) AS technology_name,
           coalesce(merge_status, 'retained') AS merge_status, built_technology_id,
           (SELECT count(*) FROM inserted WHERE source_technology_id = technology_id) AS inserted_relations
    FROM mart_technology held FULL JOIN mapping USING (technology_key, technology_id)""",
    compared=f"""
    SELECT built.technology_id AS built_technology_id, built.technology_name, min(technology_key) AS held_key,
           arg_min(held.technology_id, technology_key) AS held_id
    FROM ({TECHNOLOGY_DIMENSION}) built
    LEFT JOIN mart_technology held ON trim(held.technology_name, ' ') = built.technology_name GROUP BY ALL""",
    mapping="""
    SELECT *, if(held_key IS NULL, 'inserted', 'matched') AS merge_status,
           coalesce(held_key, last_key + place) AS technology_key,
           coalesce(held_id, printf('T%04d', last_number + place)) AS technology_id
    FROM (SELECT *, row_number() OVER (PARTITION BY held_key ORDER BY technology_name) AS place FROM compared),
         (SELECT coalesce(max(technology_key), 0) AS last_key,
                 coalesce(max(try_cast(regexp_extract(technology_id, '^T([0-9]+)$', 1) AS BIGINT)), 0) AS last_number
          FROM mart_technology)""",
    inserted=f"""
    SELECT s.technology_id AS source_technology_id, t.technology_id AS target, 'flows_to', 'DIRECT', source_id
    FROM ({SINGLE_ARROW_RELATIONS}) edges JOIN mapping s ON s.built_technology_id = edges.source_technology_id
    JOIN mapping t ON t.built_technology_id = edges.target_technology_id
    WHERE s.technology_id <> t.technology_id AND source_id <> ''
    EXCEPT SELECT * EXCLUDE (relation_key, loaded_at) FROM mart_relation""",
)
