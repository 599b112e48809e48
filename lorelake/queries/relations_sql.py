"""Brute-force DuckDB SQL equivalents of the relation and graph queries."""

from lorelake.queries.sql_text import (
    SPACE,
    keep_characters,
    collapse_whitespace,
    strip,
    with_ctes,
)

_ARROW = "→|->|⇒|➜|⟶|=>|—>"
_FLOW = collapse_whitespace(
    f"regexp_replace(coalesce(flow_fragment_raw, ''), '(?i)<br{SPACE}*/?>', ' ', 'g')"
)


def _normalize_text(text: str) -> str:
    return keep_characters(f"replace(lower({text}), '&', ' and ')", "0-9a-z가-힣")


def _core_words(text: str) -> str:
    return f"""[w FOR w IN string_split({_normalize_text(text)}, ' ')
                IF w NOT IN ('', 'norvane', 'zephrel', 'service', 'services', 'database', 'analytics')]"""


def _normalized_name_columns(text: str) -> str:
    words = _core_words(text)
    core_name = f"array_to_string({words}, ' ')"
    return f"nullif({_normalize_text(text)}, '') AS plain, nullif({core_name}, '') AS core, len({words}) AS words"


_NAMES = f"""
    SELECT name, {_normalized_name_columns("name")}
    FROM (SELECT DISTINCT {strip("technology_name")} AS name FROM mart_technology) WHERE name <> ''"""

HINT_ALIAS_MATCH = with_ctes(
    """
    SELECT alias_text, CASE count(name) WHEN 0 THEN 'none' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
           if(count(name) = 1, min(name), NULL) AS canonical_name, min(score) AS score
    FROM targets LEFT JOIN best USING (alias_text) GROUP BY alias_text""",
    names=_NAMES,
    clues=f"""
    SELECT alias_text, is_hint, {_normalized_name_columns("clue")}
    FROM (SELECT alias_text, false AS is_hint, alias_text AS clue FROM technology_alias WHERE hints IS NOT NULL
          UNION SELECT alias_text, true, unnest(hints) FROM technology_alias)
    WHERE alias_text IS NOT NULL AND (clue <> '' OR NOT is_hint)""",
    targets="SELECT alias_text, first(words ORDER BY is_hint DESC, words) AS target FROM clues GROUP BY ALL",
    scored="""
    SELECT alias_text, name, n.words,
           CASE WHEN n.plain = c.plain THEN 100 WHEN n.core = c.core THEN 95
                WHEN is_hint AND length(c.core) >= 4 AND (contains(n.core, c.core) OR contains(c.core, n.core)) THEN 80
           END AS score
    FROM clues c, names n""",
    best="""
    SELECT DISTINCT alias_text, name, score FROM scored JOIN targets USING (alias_text) WHERE score > 0
    QUALIFY rank() OVER (PARTITION BY alias_text ORDER BY score DESC, abs(words - target), length(name)) = 1""",
)

DERIVE_ALIASES = with_ctes(
    f"""
    SELECT * FROM (
        SELECT {strip("alias_text")} AS alias_text, name AS canonical_name
        FROM technology_alias JOIN names ON name = {strip("canonical_name")} WHERE {strip("alias_text")} <> ''
        UNION SELECT alias_text, canonical_name FROM ({HINT_ALIAS_MATCH})
        UNION SELECT token, min(name) FROM (SELECT token, {_normalized_name_columns("token")} FROM tokens) JOIN names USING (core)
              WHERE length(token) BETWEEN 2 AND 80 AND length(core) >= 3 GROUP BY token HAVING count(*) = 1)
    WHERE alias_text <> canonical_name""",
    names=_NAMES,
    tokens=rf"""
    SELECT DISTINCT trim(regexp_replace({collapse_whitespace("piece")},
                                        '(에\s*공급|저장.?통합|분석\s*구조|분석|운영|연동|통합|활용|기반|처리)$', ''), ' ') AS token
    FROM (SELECT unnest(regexp_split_to_array(flow_fragment_raw, '{_ARROW}|[/·+,|\r\n]')) AS piece
           FROM bronze_relation)""",
)

_FRAGMENTS = f"""
    SELECT row_number() OVER () AS fragment, {strip("coalesce(source_id, '')")} AS source_id,
           {strip("extract_record_id")} AS extract_record_id, {_FLOW} AS flow,
           [trim(p, ' ') FOR p IN regexp_split_to_array(flow, '{_ARROW}') IF trim(p, ' ') <> ''] AS stages
    FROM bronze_relation"""

# Splitting on a term finds the same occurrences as a left-to-right scan. Each is then checked for overlap in order.
FLOW_MENTIONS = with_ctes(
    """
    SELECT stage_text, (row_number() OVER (PARTITION BY stage_text ORDER BY min(start)))::INT AS mention_number,
           technology_id, arg_min(term, start) AS matched_term
    FROM tried JOIN occurrences USING (stage_text, turn) WHERE accepted GROUP BY stage_text, technology_id""",
    terms=f"""
    SELECT lower(term) AS term, min(technology_id) AS technology_id
    FROM (SELECT {strip("technology_name")} AS term, technology_id FROM mart_technology WHERE length(term) >= 3
          UNION ALL SELECT {strip("alias_text")} AS term, technology_id
          FROM technology_alias JOIN mart_technology ON technology_name = {
              strip("canonical_name")
          } WHERE length(term) >= 2)
    GROUP BY ALL""",
    gaps=f"""
    SELECT *, string_split(lower(stage_text), term) AS gap
    FROM (SELECT DISTINCT unnest(stages) AS stage_text FROM ({_FRAGMENTS}))
           JOIN terms ON contains(lower(stage_text), term)""",
    occurrences="""
    SELECT *, range(start, start + length(term)) AS covered,
           row_number() OVER (PARTITION BY stage_text ORDER BY length(term) DESC, term, start) AS turn
    FROM (SELECT stage_text, term, technology_id,
                 unnest([length(array_to_string(gap[:i], '')) + (i - 1) * length(term)
                         FOR i IN range(1, len(gap))]) AS start
          FROM gaps)""",
    tried="""
    WITH RECURSIVE steps AS (
        SELECT stage_text, turn, true AS accepted, covered AS taken FROM occurrences WHERE turn = 1
        UNION ALL
        SELECT o.stage_text, o.turn, NOT list_has_any(taken, covered),
               if(list_has_any(taken, covered), taken, taken || covered)
        FROM steps s JOIN occurrences o ON o.stage_text = s.stage_text AND o.turn = s.turn + 1)
    SELECT * FROM steps""",
)

_EDGE_CTES = {
    "fragments": _FRAGMENTS,
    "placed": f"""
    SELECT * FROM (SELECT fragment, source_id, unnest(stages) AS stage_text, generate_subscripts(stages, 1) AS n
    FROM fragments)
    JOIN ({FLOW_MENTIONS}) USING (stage_text)""",
    "links": """
    SELECT a.fragment, a.technology_id AS source_technology_id, b.technology_id AS target_technology_id, a.source_id
    FROM placed a JOIN placed b ON a.fragment = b.fragment AND b.n = a.n + 1 AND a.technology_id <> b.technology_id""",
}

FLOW_EDGES = with_ctes(
    "SELECT DISTINCT * EXCLUDE (fragment), 'flows_to' AS relation_type, 'DIRECT' AS evidence_type FROM links",
    **_EDGE_CTES,
)

UNRESOLVED_FLOWS = with_ctes(
    """
    SELECT source_id, extract_record_id,
           CASE WHEN flow = '' THEN 'EMPTY_FLOW' WHEN len(stages) < 2 THEN 'NO_EXPLICIT_DIRECTION'
                ELSE 'NO_ADJACENT_TECHNOLOGY_PAIR' END AS reason, flow[:500] AS flow_text
    FROM fragments ANTI JOIN links USING (fragment)""",
    **_EDGE_CTES,
)

FLOW_PATTERN_PROFILE = with_ctes(
    f"""
    SELECT 'all_rows' AS metric, count(*) AS row_count FROM flows
    UNION ALL SELECT mark, count(flow)
              FROM unnest(['→', '->', '⇒', '➜', '⟶', '=>', '—>', '/', '+', ',', '·', '|', '>']) marks(mark)
              LEFT JOIN flows ON contains(flow, mark) GROUP BY mark
    UNION ALL SELECT 'any_arrow', count(*) FROM flows WHERE regexp_matches(flow, '{_ARROW}')
    UNION ALL SELECT 'one_or_more_matches', count(*) FROM flows WHERE flow IN (SELECT flow FROM tried)
    UNION ALL SELECT 'two_or_more_matches', count(*) FROM flows
           WHERE flow IN (SELECT flow FROM tried WHERE len(taken) > 1)""",
    flows=f"SELECT {_FLOW} AS flow FROM bronze_relation",
    occurrences="""
    SELECT flow, instr(lower(flow), name) AS start, range(start, start + length(name)) AS covered,
           row_number() OVER (PARTITION BY flow ORDER BY length(name) DESC, technology_id) AS turn
    FROM (SELECT DISTINCT flow FROM flows)
    JOIN (SELECT technology_id, lower(technology_name) AS name FROM mart_technology WHERE name <> '')
      ON contains(lower(flow), name)""",
    tried="""
    WITH RECURSIVE steps AS (
        SELECT flow, turn, [covered] AS taken FROM occurrences WHERE turn = 1
        UNION ALL
        SELECT o.flow, o.turn, if(list_has_any(flatten(taken), covered), taken, taken || [covered])
        FROM steps s JOIN occurrences o ON o.flow = s.flow AND o.turn = s.turn + 1)
    SELECT * FROM steps""",
)

FLOW_UNMATCHED_TOKENS = with_ctes(
    """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, token))::INT AS token_rank, token, count(*) AS occurrences,
           list_sort(list_distinct([min(flow), max(flow)])) AS example_flows
    FROM tokens WHERE length(token) >= 2 AND lower(token) NOT IN (SELECT lower(technology_name) FROM mart_technology)
    GROUP BY token QUALIFY token_rank <= 40""",
    tokens=f"""
    SELECT flow, trim(unnest(regexp_split_to_array(stage, '[/+,·>|]')), ' ') AS token
    FROM (SELECT flow, unnest(stages) AS stage FROM ({_FRAGMENTS}))""",
)

UNKNOWN_FLOW_EDGES = f"""
    SELECT * FROM ({FLOW_EDGES})
    ANTI JOIN mart_relation USING (source_technology_id, target_technology_id, relation_type, evidence_type, source_id)
    WHERE source_id <> ''"""

RELATION_REPAIR_LOAD = with_ctes(
    """
    SELECT * EXCLUDE (loaded_at), false AS inserted FROM mart_relation
    UNION ALL BY NAME
    SELECT *, true AS inserted, (SELECT coalesce(max(relation_key), 0) FROM mart_relation)
               + row_number() OVER (ORDER BY source_technology_id, target_technology_id, source_id) AS relation_key
    FROM absent""",
    derived=DERIVE_ALIASES,
    absent=with_ctes(UNKNOWN_FLOW_EDGES, technology_alias="SELECT * FROM derived"),
)

_VALID_EDGES = """
    SELECT source_technology_id AS a, target_technology_id AS b, relation_type FROM mart_relation
    WHERE a <> b AND a IN (SELECT technology_id FROM mart_technology)
        AND b IN (SELECT technology_id FROM mart_technology)"""
_FLOW_GRAPH = (
    f"SELECT DISTINCT a, b FROM ({_VALID_EDGES}) WHERE relation_type = 'flows_to'"
)

DOWNSTREAM_REACH = with_ctes(
    """
    WITH RECURSIVE reach(origin_technology_id, technology_id, hops) USING KEY (origin_technology_id, technology_id) AS (
        SELECT technology_id, technology_id, 0 FROM mart_technology
        WHERE technology_name IN (SELECT canonical_name FROM layer_rules WHERE layer_name = 'Source')
        UNION ALL
        SELECT DISTINCT r.origin_technology_id, b, r.hops + 1 FROM reach r JOIN edges ON a = r.technology_id
        WHERE NOT EXISTS (SELECT 1 FROM recurring.reach seen
                          WHERE seen.origin_technology_id = r.origin_technology_id AND seen.technology_id = b))
    SELECT * FROM reach""",
    edges=_FLOW_GRAPH,
)

TECHNOLOGY_CLUSTERS = with_ctes(
    """
    WITH RECURSIVE labels(technology_id, cluster_id) USING KEY (technology_id) AS (
        SELECT technology_id, technology_id FROM mart_technology
        UNION ALL
        SELECT b, min(l.cluster_id)
        FROM labels l JOIN links ON a = l.technology_id JOIN recurring.labels old ON old.technology_id = b
        WHERE l.cluster_id < old.cluster_id GROUP BY b)
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels""",
    links=f"SELECT unnest([a, b]) AS a, unnest([b, a]) AS b FROM ({_VALID_EDGES})",
)


def _pagerank_iteration_sql(scores_cte: str) -> str:
    return f"""
        SELECT s.technology_id, s.degree,
               0.15 / count(*) OVER () + 0.85 * (coalesce(received, 0)
                   + sum(if(s.degree = 0, s.influence, 0)) OVER () / count(*) OVER ()) AS influence
        FROM {scores_cte} s
        LEFT JOIN (SELECT b, sum(influence / degree) AS received FROM edges JOIN {scores_cte} ON a = technology_id
        GROUP BY b)
               ON b = s.technology_id"""


TECHNOLOGY_INFLUENCE = with_ctes(
    "SELECT technology_id, influence FROM scores_20",
    edges=_FLOW_GRAPH,
    scores_0="""
    SELECT technology_id, count(b) AS degree, 1 / count(*) OVER () AS influence
    FROM mart_technology LEFT JOIN edges ON a = technology_id GROUP BY technology_id""",
    **{
        f"scores_{iteration + 1}": _pagerank_iteration_sql(f"scores_{iteration}")
        for iteration in range(20)
    },
)
