"""Brute-force DuckDB SQL reference implementations of the exact corpus jobs, used in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _words(table: str, key: str, text_expr: str, pattern: str) -> str:
    return f"""
        SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
        FROM (SELECT {key}, regexp_extract_all({text_expr}, {pattern}) AS words FROM {table})"""


def _ngram_sql(key: str, size: str) -> str:
    return f"""string_agg(word, ' ') OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING)"""


BENCHMARK_OVERLAP_SQL = f"""
WITH words AS ({_words("documents", "doc_id", _LOWERCASE_TEXT, _ALPHANUMERIC)}),
item_words AS ({_words("benchmark", "item_id", _LOWERCASE_TEXT, _ALPHANUMERIC)}),
windows AS (
    SELECT item_id, least(n, 10) AS size, {_ngram_sql("item_id", "10")} AS phrase
    FROM item_words QUALIFY place + least(n, 10) - 1 <= n),
phrases AS (
    SELECT doc_id, place, size, {_ngram_sql("doc_id, size", "size")} AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM words)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM phrases JOIN windows USING (phrase, size)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC})) AS n_words,
       coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN found USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
WITH words AS ({_words("documents", "doc_id", "text", _NON_SPACE)}),
windows AS (
    SELECT doc_id, place, {_ngram_sql("doc_id", "20")} AS phrase FROM words QUALIFY place + 19 <= n),
later AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), {_NON_SPACE})) AS n_words,
       n_words - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(remainder, '')) AS kept_sha256
FROM documents LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE words AS ({_words("documents", "doc_id", _LOWERCASE_TEXT, _NON_SPACE)}),
shingles AS (
    SELECT DISTINCT doc_id, {_ngram_sql("doc_id", "5")} AS shingle
    FROM words QUALIFY place = 1 OR place + 4 <= n),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id,
       doc_id = min(origin) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""
