"""DuckDB SQL equivalents of the document queries."""

from lorelake.queries.sql_text import (
    SPACE,
    blank_to_null,
    integer,
    padded_id,
    collapse_whitespace,
    strip,
    with_ctes,
    strip_bom,
)


def file_lines_sql(path: str, line_end: str = r"\r\n|\r|\n") -> str:
    return f"""
        SELECT source_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS n
        FROM (SELECT source_id, regexp_split_to_array({strip_bom("content")}, '{line_end}') AS parts
              FROM workspace_files WHERE file_path = '{path}')"""


def csv_cells_sql(path: str) -> str:
    """Build SQL that returns one row per cell of the CSV files at ``path``. The header is record 0."""
    return with_ctes(
        r"""
        SELECT source_id, (dense_rank() OVER (PARTITION BY source_id ORDER BY line) - 1)::INT AS record_number,
               (row_number() OVER (PARTITION BY source_id, line ORDER BY n))::INT AS column_number,
               if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS cell
        FROM (SELECT *, count(*) OVER (PARTITION BY source_id, line) AS width FROM placed)
        WHERE width > 1 OR raw <> ''""",
        tokens=rf"""
        SELECT source_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS n
        FROM (SELECT source_id,
                     regexp_extract_all({strip_bom("content")} || chr(10), '("([^"]|"")*"|[^,\r\n]*)[,\r\n]') AS parts
              FROM workspace_files WHERE file_path = '{path}')""",
        placed="""
        SELECT source_id, n, token[:-2] AS raw,
               count(*) FILTER (token[-1] <> ',')
                   OVER (PARTITION BY source_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
        FROM tokens""",
    )


def _cells_with_headers_sql(path: str, name: str = "cell") -> str:
    return with_ctes(
        "SELECT cells.*, name FROM cells LEFT JOIN headers USING (source_id, column_number) WHERE record_number > 0",
        cells=csv_cells_sql(path),
        headers=f"""
        SELECT source_id, {name} AS name, max(column_number) AS column_number
        FROM cells WHERE record_number = 0 GROUP BY ALL""",
    )


def _cell_by_header(name: str) -> str:
    return f"max(cell) FILTER (name = '{name}')"


def _split_cell_items(cell: str) -> str:
    return f"[{strip('i')} FOR i IN regexp_split_to_array({cell}, '(?i)<br{SPACE}*/?>') IF {strip('i')} <> '']"


_HEADER_KEYWORDS = "['대분류', '직접 확인되는 기술', '흐름', '간접기술']"

# Replace escape sequences with control-character placeholders before splitting a line, then restore them.
_KNOWLEDGE_TABLE_CTES = {
    "split": rf"""
        SELECT *, starts_with({strip("line")}, '|') AS piped,
               [replace(replace({strip("c")}, chr(1), '\\'), chr(2), '\|') FOR c IN string_split(replace(replace(
                   regexp_replace(regexp_replace({strip("line")}, '^\|', ''), '\|$', ''),
                   '\\', chr(1)), '\|', chr(2)), '|')] AS cells
        FROM ({file_lines_sql("source/knowledge.md")})""",
    "header": f"""
        SELECT source_id, n AS header_line, len(cells) AS width, places
        FROM (SELECT *, [[i FOR i IN range(1, len(cells) + 1)
                          IF contains({collapse_whitespace("translate(cells[i], '*_`', '')")}, w)] FOR w IN {_HEADER_KEYWORDS}]
                              AS places
              FROM split WHERE contains(line, '|'))
        WHERE list_min([len(p) FOR p IN places]) > 0
        QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY n) = 1""",
    "body": """
        SELECT *, min(n) FILTER (piped AND len(cells) = width AND list_max(cells) <> '')
                      OVER (PARTITION BY source_id) AS first_row
        FROM split JOIN header USING (source_id)
        WHERE n > header_line
          AND NOT (piped AND list_bool_and([regexp_full_match(replace(c, ' ', ''), ':?-+:?') FOR c IN cells]))""",
    "extent": """
        SELECT * FROM body WHERE n >= first_row
        QUALIFY bool_and(piped) OVER (PARTITION BY source_id ORDER BY n)""",
    "verdict": """
        SELECT source_id, sha256(content) AS source_sha256, header_line,
               CASE WHEN header_line IS NULL THEN 'no_table'
                    WHEN source_id IN (SELECT source_id FROM extent WHERE len(cells) <> width)
                        THEN 'column_count_mismatch'
                    WHEN source_id NOT IN (SELECT source_id FROM extent) THEN 'no_data_rows'
                    WHEN list_max([len(p) FOR p IN places]) > 1 THEN 'ambiguous_column' END AS fault
        FROM workspace_files LEFT JOIN header USING (source_id) WHERE file_path = 'source/knowledge.md'""",
}

MARKDOWN_SOURCE_ROWS = with_ctes(
    """
    SELECT source_id, (row_number() OVER (PARTITION BY source_id ORDER BY n))::INT AS source_row_number,
           n AS source_line_number, sha256(line) AS source_row_sha256, cells[places[1][1]] AS category_raw,
           cells[places[2][1]] AS direct_cell_raw, cells[places[3][1]] AS flow_cell_raw,
           cells[places[4][1]] AS indirect_cell_raw
    FROM extent JOIN verdict USING (source_id) WHERE fault IS NULL AND list_max(cells) <> ''""",
    **_KNOWLEDGE_TABLE_CTES,
)

EXTRACT_TECHNOLOGY_CLAIMS = with_ctes(
    f"""
    SELECT source_id,
           {padded_id("XT", "PARTITION BY source_id ORDER BY source_row_number, kind, item_number", 6)}
               AS extract_record_id,
           source_row_number, source_line_number, source_row_sha256, kind || '_technology' AS source_cell, item_number,
           upper(kind) AS evidence_type, category_raw, technology_raw
    FROM (SELECT *, unnest(items) AS technology_raw, generate_subscripts(items, 1)::INT AS item_number FROM listed)""",
    source_rows=MARKDOWN_SOURCE_ROWS,
    listed=f"""
    SELECT *, 'direct' AS kind, {_split_cell_items("direct_cell_raw")} AS items FROM source_rows
    UNION ALL SELECT *, 'indirect', {_split_cell_items("indirect_cell_raw")} FROM source_rows""",
)

EXTRACT_FLOW_FRAGMENTS = with_ctes(
    f"""
    SELECT source_id,
           {padded_id("XR", "PARTITION BY source_id ORDER BY source_row_number, item_number", 6)} AS extract_record_id,
           source_row_number, source_line_number, source_row_sha256, item_number, category_raw, flow_fragment_raw
    FROM (SELECT *, unnest(items) AS flow_fragment_raw, generate_subscripts(items, 1)::INT AS item_number
           FROM listed)""",
    listed=f"""
    SELECT *, if(len(found) = 0, [flow_cell_raw], found) AS items
    FROM (SELECT *, {_split_cell_items("flow_cell_raw")} AS found FROM ({MARKDOWN_SOURCE_ROWS}) WHERE flow_cell_raw <> '')""",
)

EXTRACT_LANDING_ENTITIES = with_ctes(
    """
    SELECT source_id, status, source_sha256, if(status = 'ok', header_line, NULL) AS header_line,
           if(status = 'ok', data_rows, NULL) AS data_rows, technology_rows,
           if(status = 'ok', coalesce(relation_rows, 0), NULL) AS relation_rows
    FROM counted""",
    **_KNOWLEDGE_TABLE_CTES,
    counted=f"""
    SELECT *, coalesce(fault, if(technology_rows IS NULL, 'no_technology', 'ok')) AS status
    FROM verdict
    LEFT JOIN (SELECT source_id, count(*) AS data_rows FROM ({MARKDOWN_SOURCE_ROWS}) GROUP BY ALL) USING (source_id)
    LEFT JOIN (SELECT source_id, count(*) AS technology_rows FROM ({EXTRACT_TECHNOLOGY_CLAIMS}) GROUP BY ALL)
        USING (source_id)
    LEFT JOIN (SELECT source_id, count(*) AS relation_rows FROM ({EXTRACT_FLOW_FRAGMENTS}) GROUP BY ALL)
        USING (source_id)""",
)

UNRESOLVED_COMPANY_ROWS = with_ctes(
    """
    SELECT printf('XU%05d', source_row_number) AS extract_record_id, COLUMNS(*)::VARCHAR,
           'no_dedicated_company_field' AS resolution_status
    FROM source_rows WHERE source_id IN (SELECT source_id FROM claims)""",
    source_rows=MARKDOWN_SOURCE_ROWS,
    claims=EXTRACT_TECHNOLOGY_CLAIMS,
)


def _registry_rows_sql(name: str, path: str, **headers: str) -> str:
    select_list = ", ".join(
        f"list_reverse(cells)[list_position(list_reverse(names), '{h}')] AS {c}"
        for c, h in headers.items()
    )
    return with_ctes(
        f"""
        SELECT * FROM (SELECT source_id, '{name}' AS registry, n AS line_number, {select_list}
                       FROM body WHERE len(cells) = len(names))
        WHERE concat({", ".join(headers)}) <> ''""",
        split=f"""
        SELECT source_id, n, starts_with({strip("line")}, '|') AS piped,
               lead({strip("line")} LIKE '|%---%') OVER (PARTITION BY source_id ORDER BY n) AS ruled,
               [{strip("c")} FOR c IN string_split(trim({strip("line")}, '|'), '|')] AS cells
        FROM ({file_lines_sql(path)})""",
        header=f"""
        SELECT source_id, min(n) AS top, arg_min(cells, n) AS names
        FROM split WHERE piped AND ruled AND list_has_all(cells, {list(headers.values())}) GROUP BY ALL""",
        body="""
        SELECT * FROM split JOIN header USING (source_id) WHERE n > top + 1
        QUALIFY bool_and(piped) OVER (PARTITION BY source_id ORDER BY n)""",
    )


COMPONENT_ROWS = _registry_rows_sql(
    "component",
    "docs/status.md",
    component_id="Component ID",
    component_name="Component",
    track="Track",
    component_scope="Scope",
    status="Status",
)
EVIDENCE_ROWS = _registry_rows_sql(
    "evidence",
    "docs/evidence.md",
    evidence_id="Evidence ID",
    component_id="Component ID",
    evidence_type="Type",
    evidence_location="Location",
)
REGISTRY_TABLE_ROWS = f"({COMPONENT_ROWS}) UNION ALL BY NAME ({EVIDENCE_ROWS})"

COMPANY_USECASE_SCAN = with_ctes(
    "SELECT * FROM records WHERE company_name IS NOT NULL",
    named=f"""
    SELECT * REPLACE ({blank_to_null("cell")} AS cell)
    FROM ({_cells_with_headers_sql("landing/company_usecase.csv", name=strip("lower(cell)"))})""",
    records=f"""
    SELECT source_id, record_number, coalesce({_cell_by_header("company_name")}, {_cell_by_header("company")}) AS company_name,
           {_cell_by_header("industry")} AS industry,
           coalesce({_cell_by_header("technology_id")}, {_cell_by_header("technologyid")}) AS technology_id,
           {_cell_by_header("use_case")} AS use_case, {_cell_by_header("business_effect")} AS business_effect,
           coalesce({_cell_by_header("evidence_type")}, {_cell_by_header("evidencetype")}) AS evidence_type
    FROM named GROUP BY ALL""",
)

SNAPSHOT_TYPED_IMPORT = with_ctes(
    """
    SELECT source_id, record_number,
           max(whole) FILTER (name = 'RequestKey') AS request_key,
           max(instant) FILTER (name = 'RequestTimestamp') AS request_timestamp,
           nullif(max(cell) FILTER (name = 'Status'), '') AS status,
           max(whole) FILTER (name = 'LatencyMs') AS latency_ms,
           max(whole) FILTER (name = 'RetrievedChunkCount') AS retrieved_chunk_count,
           max(flag) FILTER (name = 'CitationFlag') AS citation_flag,
           max(whole) FILTER (name = 'FeedbackScore') AS feedback_score,
           nullif(max(cell) FILTER (name = 'ModelName'), '') AS model_name,
           (count(*) FILTER (bare <> '' AND CASE
               WHEN name IN ('RequestKey', 'LatencyMs', 'RetrievedChunkCount', 'FeedbackScore') THEN whole IS NULL
               WHEN name = 'RequestTimestamp' THEN instant IS NULL
               WHEN name = 'CitationFlag' THEN flag IS NULL END))::INT AS bad_cells
    FROM typed GROUP BY ALL""",
    typed=rf"""
    SELECT *, {integer("bare", "BIGINT")} AS whole,
           CASE WHEN regexp_full_match(bare, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
                THEN try_cast(bare || '+00' AS TIMESTAMPTZ) END AS instant,
           CASE WHEN lower(bare) IN ('true', '1') THEN true WHEN lower(bare) IN ('false', '0') THEN false END AS flag
    FROM (SELECT *, trim(cell, ' ') AS bare FROM ({_cells_with_headers_sql("snapshot/AIRequestDetail.csv")}))""",
)


def _json_text(field: str) -> str:
    return f"if(json_type(doc, '{field}') = 'VARCHAR', doc ->> '{field}', NULL)"


def _json_list(*fields: str) -> str:
    field_exprs = (
        f"""CASE WHEN json_type(doc, '{field}') = 'ARRAY'
                 THEN [json_extract_string(e, '$') FOR e IN json_extract(doc, '$.{field}[*]')
                     IF json_type(e) = 'VARCHAR']
                 WHEN {strip(_json_text(field))} <> '' THEN [{_json_text(field)}] END"""
        for field in fields
    )
    return f"if(doc IS NULL, NULL, [{strip('t')} FOR t IN coalesce({', '.join(field_exprs)}, []) IF {strip('t')} <> ''])"


CHUNK_JSONL_SCAN = with_ctes(
    f"""
    SELECT source_id, n AS line_number, doc IS NULL AS malformed, {_json_text("chunk_id")} AS chunk_id,
           {_json_list("technology_ids", "technology_id", "technologyIds")} AS technology_ids,
           {_json_list("architecture_layers", "architecture_layer", "architectureLayers", "architectureLayer")}
               AS architecture_layers,
           {_json_list("company_names", "company", "companyNames")} AS companies,
           upper({strip("evidence")}) AS evidence_type
    FROM (SELECT *, coalesce(nullif({_json_text("evidence_type")}, ''), nullif({_json_text("evidenceType")}, ''))
                        AS evidence
          FROM objects)""",
    numbered=file_lines_sql("rag/knowledge_chunks.jsonl", line_end=r"\r?\n"),
    objects=f"""
    SELECT *, CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS doc
    FROM numbered WHERE {strip("line")} <> ''""",
)


def _union_file_tables(query: str) -> str:
    return f"({query}) UNION ALL ({with_ctes(query, workspace_files='FROM case_study_files')})"


def _tokenize(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '(?:\.?[\pL\pN+#])+')"


def _most_common(column: str) -> str:
    return f"""(SELECT {column} FROM records r WHERE r.company_key = c.company_key AND {column} IS NOT NULL
                GROUP BY ALL ORDER BY count(*) DESC, {column} LIMIT 1) AS {column}"""


_COMPANY_CTES = {
    "records": f"""
    SELECT *, trim(regexp_replace(concat(' ', array_to_string({_tokenize("company_name")}, ' ')),
                                  '( (co|corp|inc|ltd))+$', ''), ' ') AS company_key
    FROM ({_union_file_tables(COMPANY_USECASE_SCAN)})""",
    "companies": f"""
    SELECT {padded_id("COM", "ORDER BY company_key")} AS company_id, company_key,
           {_most_common("company_name")}, {_most_common("industry")}
    FROM (SELECT DISTINCT company_key FROM records WHERE company_key <> '') c""",
    "phrases": f"""
    SELECT phrase, min(company_id) AS company,
           if(company IS NULL AND count(DISTINCT technology_id) = 1, min(technology_id), NULL) AS technology
    FROM (SELECT string_split(company_key, ' ') AS phrase, company_id, NULL AS technology_id FROM companies
          UNION ALL SELECT {_tokenize("technology_name")}, NULL, technology_id FROM mart_technology
                    WHERE length({strip("technology_name")}) >= 3
          UNION ALL SELECT {_tokenize("alias_text")}, NULL, technology_id
                    FROM technology_alias JOIN mart_technology ON technology_name = {strip("canonical_name")}
                    WHERE length({strip("alias_text")}) >= 2)
    GROUP BY phrase""",
    "source_rows": f"SELECT row_number() OVER () AS line, * FROM ({_union_file_tables(MARKDOWN_SOURCE_ROWS)})",
    "items": f"""
    SELECT line, source_id, cell, unnest({_split_cell_items("text")}) AS item
    FROM (UNPIVOT source_rows ON COLUMNS('_raw$') INTO NAME cell VALUE text)""",
    "mentions": f"""
    SELECT item, unnest(list_reduce(found, lambda taken, next: if(
               len([t FOR t IN taken IF t.head < next[1].tail AND next[1].head < t.tail]) = 0, taken || next, taken)),
               recursive := true)
    FROM (SELECT item, list([{{head: place, tail: place + len(phrase), company: company, technology: technology}}]
                            ORDER BY len(phrase) DESC, place) AS found
          FROM (SELECT *, generate_subscripts(words, 1) AS place
                FROM (SELECT DISTINCT item, {_tokenize("item")} AS words FROM items))
          JOIN phrases ON words[place] = phrase[1] AND words[place:place + len(phrase) - 1] = phrase GROUP BY item)""",
    "uses": """
    SELECT DISTINCT c.company AS company_id, t.technology AS technology_id, t.source_id,
           if(t.cell = 'indirect_cell_raw', 'INDIRECT', 'DIRECT') AS evidence_type, t.item AS use_case
    FROM (FROM items JOIN mentions USING (item) WHERE company IS NOT NULL) c
    JOIN (FROM items JOIN mentions USING (item) WHERE technology IS NOT NULL) t USING (line)
    WHERE c.cell = 'category_raw' OR c.cell = t.cell AND c.item = t.item""",
}

RESOLVE_COMPANY_USE_CASES = with_ctes(
    "SELECT * EXCLUDE (industry) FROM companies NATURAL JOIN uses", **_COMPANY_CTES
)

LOAD_COMPANY_MART = with_ctes(
    """
    SELECT company_id, company_name, industry, technology_id, count(technology_id) AS fact_count,
           count(*) FILTER (evidence_type = 'DIRECT') AS direct_count,
           count(technology_id) OVER (PARTITION BY technology_id) AS company_count
    FROM companies LEFT JOIN facts USING (company_id) GROUP BY company_id, company_name, industry, technology_id""",
    **_COMPANY_CTES,
    facts="""
    SELECT *, NULL AS business_effect FROM uses
    UNION SELECT company_id, technology_id, source_id, upper(evidence_type), use_case, business_effect
          FROM records JOIN companies USING (company_key) SEMI JOIN mart_technology USING (technology_id)""",
)
