"""Brute-force DuckDB SQL for the three deduplication methods, used as a reference in tests.

The queries assume unique ids.
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _connected_components_sql(table: str, key: str) -> str:
    """Build CTEs that find each row's smallest reachable id over symmetric ``links`` (a, b)."""
    return f"""
    reached (id, origin) AS (
        SELECT {key}, {key} FROM {table} UNION SELECT b, origin FROM reached JOIN links ON a = id),
    components AS (SELECT id AS {key}, min(origin) AS component_id FROM reached GROUP BY id)"""


WORDS_IN_REPEATED_PASSAGES = f"""WITH
texts AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
        unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS gram
    FROM texts),
judged AS (
    SELECT *, gram IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY gram) AS repeats
    FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 75 * (x.n + y.n - count(*))),
{_connected_components_sql("documents", "doc_id")}
SELECT doc_id, count(shingle) AS n_shingles, component_id, doc_id = component_id AS kept
FROM components LEFT JOIN shingles USING (doc_id) GROUP BY doc_id, component_id
"""

EMBEDDING_GROUPS = f"""WITH RECURSIVE
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(v) = len([x FOR x IN v IF isfinite(x)]) AND len([x FOR x IN v IF x <> 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x, usable y
    WHERE a <> b AND list_cosine_similarity(x.v, y.v) >= 0.9),
{_connected_components_sql("embeddings", "vec_id")}
SELECT vec_id, count(b) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links ON a = vec_id GROUP BY vec_id, component_id
"""
