"""DuckDB reference SQL for the predefined queries, limited to columns expressible in SQL. Tests compare the results."""

_ASCII_LOWER_TEMPLATE = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"[^\x20\x09-\x0D]+"

LICENSE_MENTIONS_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_TEMPLATE.format("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), ends AS (
    SELECT doc_id, words, unnest(list_filter(range(2, len(words) + 1), lambda i: words[i] = 'license')) AS i FROM split
), mentions AS (
    SELECT doc_id, words[i - 1] AS label, i - 2 AS start FROM ends WHERE words[i - 1] IN ('mit', 'apache')
    UNION ALL
    SELECT doc_id, 'gpl', i - 3 FROM ends WHERE i > 2 AND words[i - 2] = 'general' AND words[i - 1] = 'public'
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id)
GROUP BY ALL
"""

TEXT_COUNTS_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(body, '{_WORD}') AS words,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{_WORD}')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS i,
        unnest(list_transform(range(1, len(words) - 3), lambda j: words[j:j + 4])) AS five
    FROM split
), covered AS (
    SELECT doc_id, unnest(range(i, i + 5)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(DISTINCT place) FROM covered WHERE covered.doc_id = split.doc_id) AS n_repeat_words
FROM split
"""

BALL_TREE_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, sign(len(words)))), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_ASCII_LOWER_TEMPLATE.format("text")}, '{_WORD}') AS words FROM documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

FITTING_URL_RULE_SQL = f"""
WITH parsed AS (
    SELECT page_id, {_ASCII_LOWER_TEMPLATE.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(domain, start) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
GROUP BY ALL
"""
