"""DuckDB reference SQL defining the expected results of the word-level corpus queries."""

_WHITESPACE_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS_SQL = (
    r"regexp_extract_all(coalesce({text}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

BENCHMARK_HITS = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM benchmark),
wanted AS (
    SELECT item_id, least(len(words), 13) AS size,
        array_to_string(words[i : i + 12], ' ') AS content
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS i FROM items)
    WHERE len(words) > 0),
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
windows AS (
    SELECT doc_id, i, size, array_to_string(words[i : i + size - 1], ' ') AS content
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS i
          FROM texts, (SELECT DISTINCT size FROM wanted))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(i, i + size)) AS word
          FROM windows JOIN wanted USING (size, content))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WHITESPACE_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i : i + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS i FROM texts)
    WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS member FROM texts
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one)
SELECT doc_id, n_shingles, min(member) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

WORDS_WITHOUT_REPEATS = f"""
WITH texts AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL.format(text="text")} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER ahead AS content FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
repeated AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
removed AS (SELECT doc_id, unnest(range(i, i + 13)) AS i FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY i) AS text
    FROM places ANTI JOIN removed USING (doc_id, i) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
