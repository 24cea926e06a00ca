"""DuckDB reference SQL for the indexing and search queries."""

_BEFORE_FIRST_SYNC = "revised_at < TIMESTAMPTZ '2025-11-01 00:00:00+00'"


def build_live_notes_cte(cte_name: str, condition: str = "true") -> str:
    return f"""
{cte_name} AS (
    SELECT * FROM case_notes WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY doc_name ORDER BY revised_at DESC, revision_id DESC) = 1
        AND change_type <> 'delete')"""


def build_vectors_cte(table: str, key_col: str, text_col: str) -> str:
    """Build the ``<table>_vectors`` CTE with the embedding of each text that has at least one token."""
    return rf"""
{table}_counts AS (
    SELECT {key_col}, ('0x' || md5(lower(token))[:2])::INTEGER AS slot, count(*) AS n
    FROM (SELECT {key_col}, unnest(regexp_extract_all({text_col}, '[\p{{L}}\p{{N}}]+')) AS token FROM {table}) GROUP BY ALL),
{table}_terms AS (SELECT {key_col}, slot, n / sqrt(sum(n * n) OVER (PARTITION BY {key_col})) AS weight FROM {table}_counts),
{table}_vectors AS (
    SELECT {key_col}, list_transform(range(256), lambda i: coalesce(weights[i::INTEGER], 0)) AS embedding
    FROM (SELECT {key_col}, map_from_entries(list((slot, weight))) AS weights FROM {table}_terms GROUP BY {key_col}))"""


def build_policy_hits_cte(table: str, key_col: str, text_col: str) -> str:
    """Build the ``hits`` CTE with the three policies most similar to each text in ``table``."""
    return f"""{build_vectors_cte(table, key_col, text_col)}, {build_vectors_cte("policy_documents", "doc_name", "doc_text")},
pairs AS (
    SELECT {key_col}, doc_name, list_inner_product(asked.embedding, policy.embedding) AS similarity
    FROM {table}_vectors asked, policy_documents_vectors policy),
best AS (
    SELECT *, (row_number() OVER (PARTITION BY {key_col} ORDER BY round(similarity, 9) DESC, doc_name))::INTEGER AS hit_rank
    FROM pairs QUALIFY hit_rank <= 3),
hits AS (
    SELECT {key_col}, hit_rank, doc_name, doc_text AS chunk_text, similarity
    FROM best JOIN policy_documents USING (doc_name))"""


POLICY_INDEX = f"""WITH {build_vectors_cte("policy_documents", "doc_name", "doc_text")}
SELECT doc_name, sha256('0:' || doc_name) AS chunk_id, doc_text AS chunk_text, embedding
FROM policy_documents LEFT JOIN policy_documents_vectors USING (doc_name)"""

NOTE_INDEX_SYNC = f"""WITH {build_live_notes_cte("earlier", _BEFORE_FIRST_SYNC)},
{build_live_notes_cte("notes")}, {build_vectors_cte("notes", "doc_name", "doc_text")}
SELECT doc_name,
       CASE WHEN earlier.doc_name IS NULL THEN 'inserted' WHEN notes.doc_name IS NULL THEN 'deleted'
            WHEN earlier.doc_text IS DISTINCT FROM notes.doc_text THEN 'updated' ELSE 'unchanged' END AS sync_action,
       embedding
FROM earlier FULL JOIN notes USING (doc_name) LEFT JOIN notes_vectors USING (doc_name)"""

NOTE_CHUNKS = rf"""WITH {build_live_notes_cte("notes")},
worded AS (SELECT doc_name, regexp_extract_all(doc_text, '[^ \t\n\v\f\r]+') AS words FROM notes),
numbered AS (SELECT doc_name, generate_subscripts(words, 1) - 1 AS word_no, unnest(words) AS word FROM worded)
SELECT doc_name, (word_no // 200)::INTEGER AS chunk_no, sha256(word_no // 200 || ':' || doc_name) AS chunk_id,
       string_agg(word, ' ' ORDER BY word_no) AS chunk_text, count(*)::INTEGER AS n_words
FROM numbered GROUP BY ALL"""

POLICY_SEARCH = f"WITH {build_policy_hits_cte('analyst_searches', 'search_id', 'query_text')} SELECT * FROM hits"

NOTE_SIMILARITIES = f"""WITH {build_live_notes_cte("notes")}, {build_vectors_cte("notes", "doc_name", "doc_text")},
{build_vectors_cte("analyst_searches", "search_id", "query_text")}
SELECT search_id, doc_name, list_inner_product(asked.embedding, note.embedding) AS similarity
FROM analyst_searches_vectors asked, notes_vectors note"""

DOCUMENT_SIMILARITIES = f"""WITH {build_live_notes_cte("earlier", _BEFORE_FIRST_SYNC)}, {build_live_notes_cte("notes")},
indexed AS MATERIALIZED (
    SELECT *, row_number() OVER () AS entry_no FROM (
        SELECT unnest([1, 2]) AS pass_no, 'policy' AS doc_kind, doc_name, doc_text FROM policy_documents
        UNION ALL SELECT 1, 'note', doc_name, doc_text FROM earlier
        UNION ALL SELECT 2, 'note', doc_name, doc_text FROM notes)),
{build_vectors_cte("indexed", "entry_no", "doc_text")}, {build_vectors_cte("analyst_searches", "search_id", "query_text")}
SELECT pass_no, search_id, doc_kind, doc_name, doc_text AS chunk_text,
       list_inner_product(asked.embedding, entry.embedding) AS similarity,
       (max(similarity, 3) OVER (PARTITION BY pass_no, search_id))[-1] AS third_best
FROM analyst_searches_vectors asked, indexed JOIN indexed_vectors entry USING (entry_no)"""
