"""Brute-force DuckDB reference implementations of the exact corpus queries.

They assume unique ids and are intended for tests on small tables.
"""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_REACHABLE = """
reachable(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON reachable.other = links.id
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)
"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM items
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
      AND len(list_filter(v, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.93
),
{_REACHABLE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id, id = component_id AS kept
FROM components
"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE items AS (SELECT doc_id AS id, {_WORDS.format(_LOWERED)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM items WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_REACHABLE}
SELECT id AS doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.id = components.id) AS n_shingles,
       component_id
FROM components
"""
