"""Brute-force DuckDB reference queries for the retrieval jobs."""

_WORD_PATTERN = r"[^ \t-\r]+"

CHUNKS_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '{_WORD_PATTERN}') AS words FROM documents),
starts AS (SELECT *, unnest(range(0, len(words), 160))::INT AS first_word FROM split)
SELECT doc_id, first_word // 160 AS chunk_no, first_word,
       least(len(words) - first_word, 200)::INT AS word_count,
       array_to_string(words[first_word + 1 : first_word + 200], ' ') AS chunk_text
FROM starts WHERE first_word = 0 OR first_word + 40 < len(words)
"""


def _build_word_sets_sql(key_columns: str, text_col: str, table: str) -> str:
    return f"""
    SELECT {key_columns}, len(words) AS size, unnest(words) AS word FROM (
        SELECT {key_columns}, list_distinct(regexp_extract_all(lower({text_col}), '{_WORD_PATTERN}')) AS words
        FROM {table})
    """


CONTEXTS_SQL = f"""
WITH chunks AS ({CHUNKS_SQL}), hits AS (
    SELECT item_id, doc_id, chunk_no, row_number() OVER (
        PARTITION BY item_id
        ORDER BY round(count(*) / sqrt(q.size * c.size), 6) DESC, doc_id, chunk_no) AS rank
    FROM ({_build_word_sets_sql("item_id", "text", "benchmark")}) q
    JOIN ({_build_word_sets_sql("doc_id, chunk_no", "chunk_text", "chunks")}) c USING (word)
    GROUP BY item_id, doc_id, chunk_no, q.size, c.size QUALIFY rank <= 5
), kept AS (
    FROM hits JOIN chunks USING (doc_id, chunk_no)
    QUALIFY sum(word_count) OVER (PARTITION BY item_id ORDER BY rank) <= 600
)
SELECT item_id, coalesce(list(doc_id ORDER BY rank) FILTER (rank > 0), []) AS doc_ids,
       coalesce(list(chunk_no ORDER BY rank) FILTER (rank > 0), []) AS chunk_nos,
       coalesce(sum(word_count), 0)::INT AS word_count,
       coalesce(string_agg(chunk_text, chr(10) || chr(10) ORDER BY rank), '') AS context
FROM benchmark LEFT JOIN kept USING (item_id) GROUP BY item_id
"""

_TOPIC_HITS_CTE = """
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), means AS (
    SELECT label, place, avg(x) AS mean, count(*) AS members
    FROM (SELECT label, unnest(vector) AS x, generate_subscripts(vector, 1) AS place FROM usable)
    WHERE label IS NOT NULL GROUP BY ALL
), topics AS (
    SELECT label AS query_label, members AS relevant_total, list(mean ORDER BY place) AS query
    FROM means GROUP BY ALL HAVING bool_or(mean <> 0)
), hits AS (
    SELECT query_label, relevant_total, vec_id, label,
           list_cosine_similarity(query, vector) AS similarity,
           (row_number() OVER (
               PARTITION BY query_label ORDER BY round(similarity, 6) DESC, vec_id
           ))::INT AS hit_rank
    FROM topics, usable QUALIFY hit_rank <= 10
)
"""

NEAREST_TO_TOPICS_SQL = f"""
WITH {_TOPIC_HITS_CTE} SELECT query_label, hit_rank, vec_id, similarity FROM hits
"""

RELEVANCE_AT_TEN_SQL = f"""
WITH {_TOPIC_HITS_CTE}
SELECT query_label, relevant_total, count(*) FILTER (label = query_label) AS relevant_hits,
       relevant_hits / 10 AS precision_at_10, relevant_hits / relevant_total AS recall_at_10,
       coalesce(1 / min(hit_rank) FILTER (label = query_label), 0) AS reciprocal_rank,
       avg(reciprocal_rank) OVER () AS mrr
FROM hits GROUP BY query_label, relevant_total
"""
