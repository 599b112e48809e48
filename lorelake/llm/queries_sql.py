"""Brute-force DuckDB SQL reference implementations of the corpus queries that have an exact expected result."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components: label each of ``nodes(id)`` with the smallest id reachable over symmetric ``links(one, other)``.
_COMPONENTS_CTE = """
reach(id, reached) AS (
    SELECT id, id FROM nodes UNION SELECT reach.id, links.other FROM reach JOIN links ON links.one = reach.reached
),
components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT doc_id AS id, {_WORDS_SQL.format(_LOWER_ASCII_SQL)} AS words FROM documents),
shingles AS (
    SELECT id, unnest(list_distinct([array_to_string(words[i:i + 4], ' ')
                                     FOR i IN range(1, greatest(len(words) - 3, 2))])) AS shingle
    FROM nodes WHERE len(words) > 0
),
sizes AS (SELECT id, count(*) AS n FROM shingles GROUP BY id),
shared AS (
    SELECT a.id AS one, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.id = one JOIN sizes b ON b.id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
),{_COMPONENTS_CTE}
SELECT id AS doc_id, coalesce(n, 0) AS n_shingles, component_id, id = component_id AS kept
FROM components LEFT JOIN sizes USING (id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
originals AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
       first AS refers_to
FROM originals
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, {_WORDS_SQL.format("text")} AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
    FROM parts
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id),
signals AS (
    SELECT doc_id, source, len(words) AS n_words,
           coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           concat_ws(',',
               if(n_words < 10, 'too_short', NULL),
               if(100 * n_repeat_words > 20 * n_words, 'repetitive', NULL),
               if(5 * n_symbols > n_words, 'many_symbols', NULL),
               if(2 * n_dup_lines > len(lines), 'duplicate_lines', NULL),
               if(word_chars BETWEEN 2 * n_words AND 15 * n_words, NULL, 'odd_word_length')) AS failed_rules
    FROM parts LEFT JOIN covered USING (doc_id)
),
hosts AS (
    SELECT source, count(*) AS n, count_if(failed_rules != '') AS failed FROM signals
    WHERE source IS NOT NULL GROUP BY source
),
prior AS (
    SELECT least(greatest(avg(failed / n), 0.001), 0.999) AS mean, avg(1 / n) AS noise,
           (var_samp(failed / n) / (mean * (1 - mean)) - noise) / nullif(1 - noise, 0) AS unexplained,
           if(unexplained IS NULL, 2, greatest(1 / greatest(unexplained, 1 / 101) - 1, 2)) AS strength
    FROM hosts
),
verdicts AS (
    SELECT source, (failed + strength * mean) / (n + strength) AS rate,
           least(failed / n, rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1))) > 0.5 AS blocked
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AND blocked IS NOT TRUE AS kept,
       failed_rules, rate AS host_failure_rate, blocked IS TRUE AS host_blocked
FROM signals LEFT JOIN verdicts USING (source)
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_LOWER_ASCII_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
),
counts AS (
    SELECT lang, phrase, count(*)::HUGEINT AS f
    FROM (SELECT lang, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
                 AS phrase FROM pieces, range(1, 6) sizes(size))
    GROUP BY ALL HAVING count(*) >= 100
),
totals AS (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang),
candidates AS (SELECT lang, phrase, string_split(phrase, ' ') AS words, f AS a FROM counts WHERE phrase LIKE '% %'),
nested AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 6) firsts(i), range(1, 6) lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY ALL
),
cuts AS (
    SELECT lang, phrase, a, cut, array_to_string(words[:cut], ' ') AS head,
           array_to_string(words[cut + 1:], ' ') AS rest
    FROM candidates LEFT JOIN nested USING (lang, phrase), range(1, 5) places(cut)
    WHERE cut < len(words) AND coalesce(longer, 0) < a
),
weakest AS (
    SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r, n, 1000 * a * n // (h.f * t.f) AS score, cut
    FROM cuts c JOIN totals USING (lang)
    JOIN counts h ON h.lang = c.lang AND h.phrase = head JOIN counts t ON t.lang = c.lang AND t.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase,
       a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score, cut
FROM weakest QUALIFY rank <= 2000"""

SOURCE_DIVERGENCE = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
),
uses AS (
    SELECT id, lang, source, unnest(regexp_extract_all({_LOWER_ASCII_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT id) >= 3),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, in_lang, coalesce(used, 0) AS used
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL) USING (lang, source, term)
),
shares AS (
    SELECT lang, source, term, used,
           1 + 1000000000::HUGEINT * (used + 1) // sum(used + 1) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000::HUGEINT * (in_lang + 1) // sum(in_lang + 1) OVER (PARTITION BY lang, source) AS q
    FROM counts
),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE used > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200"""
