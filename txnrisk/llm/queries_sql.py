"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"""
SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents"""

_LINES_SQL = r"""
SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)"""

DEDUPLICATED_LINES = rf"""
WITH lines AS ({_LINES_SQL}),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
windows AS (
    SELECT doc_id, line_no AS first_no, lead(line_no, 2) OVER along AS last_no,
           [content, lead(content, 1) OVER along, lead(content, 2) OVER along] AS contents
    FROM trimmed WHERE content != '' WINDOW along AS (PARTITION BY doc_id ORDER BY line_no)),
later AS (
    SELECT * FROM windows WHERE last_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_no) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(generate_series(first_no, last_no)) AS line_no, true AS gone FROM later),
marked AS (
    SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY line_no) IS NULL AS opens
    FROM lines LEFT JOIN removed USING (doc_id, line_no)),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS text,
           count(gone) AS n_lines_removed, count(*) FILTER (opens) AS n_passages
    FROM marked GROUP BY doc_id)
SELECT doc_id, rebuilt.text, coalesce(n_lines_removed, 0) AS n_lines_removed, coalesce(n_passages, 0) AS n_passages
FROM documents LEFT JOIN rebuilt USING (doc_id)"""

DEDUPLICATED_SUBSTRINGS = f"""
WITH texts AS ({_WORDS_SQL}),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no, len(words) AS n FROM texts),
windows AS (
    SELECT doc_id, word_no, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY word_no + 34 <= n),
repeated AS (SELECT doc_id, word_no AS first_no FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(first_no, first_no + 35)) AS word_no FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS phrase
    FROM words ANTI JOIN removed USING (doc_id, word_no) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(phrase, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""

QUALITY_VERDICTS = rf"""
WITH texts AS ({_WORDS_SQL}),
starts AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM texts),
windows AS (
    SELECT doc_id, word_no, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM starts WINDOW along AS (PARTITION BY doc_id ORDER BY word_no)),
repeated AS (SELECT * FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_in_repeats
    FROM (SELECT doc_id, unnest(range(word_no, word_no + 3)) AS place FROM repeated) GROUP BY doc_id),
lines AS (
    SELECT doc_id, count(*) AS n_worded, count(DISTINCT line) AS n_distinct
    FROM ({_LINES_SQL}) WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_worded - n_distinct, 0) AS n_dup_lines, coalesce(n_in_repeats, 0) AS n_repeat_words,
           coalesce(n_worded, 0) AS n_lines,
           len([word FOR word IN words IF regexp_matches(word, '\pL')]) AS n_letter_words,
           len([word FOR word IN words IF word ~ '\P{{Ll}}*\p{{Lu}}\P{{Ll}}*']) AS n_upper_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND word_chars BETWEEN 3 * n_words AND 12 * n_words
           AND 5 * n_letter_words >= 4 * n_words AND 2 * n_upper_words <= n_words AND 2 * n_dup_lines <= n_lines AS kept
FROM counts"""
