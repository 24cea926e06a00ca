"""DuckDB reference SQL for the ingestion queries."""

from txnrisk.queries.inputs_sql import (
    CLEAN,
    EXPORTS,
    FEED,
    RULE_OUTCOMES,
    VALID,
    VALID_AMOUNT,
)
from txnrisk.queries.rings_sql import CARD_GRAPH

LANDING_TABLE = f"""WITH {EXPORTS}
SELECT * EXCLUDE (file_name),
       TIMESTAMP '2026-01-01' + to_seconds(transaction_dt - max(transaction_dt) OVER ()) AS event_time
FROM exported"""

EXPORT_SCHEMAS = rf"""WITH {EXPORTS},
cells AS (
    SELECT line_id, file_name, line_no, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS cell
    FROM split_lines),
headers AS (
    SELECT * FROM cells WHERE line_no = 1 QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)),
observed AS (
    SELECT file_name, column_no, count(*) AS n_values, CASE
        WHEN bool_and(cell SIMILAR TO '[+-]?\d+' AND TRY_CAST(cell AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN bool_and(cell SIMILAR TO '[+-]?\d+' AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double' END AS numeric_type
    FROM cells WHERE line_no <> 1 AND cell <> '' GROUP BY file_name, column_no)
SELECT file_name, column_no, cell AS column_name, coalesce(numeric_type, 'string') AS inferred_type,
       coalesce(n_values, 0) AS n_values
FROM headers LEFT JOIN observed USING (file_name, column_no)"""

TRANSACTION_PROFILE = """
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM card_transactions) ON COLUMNS(*) INTO NAME name VALUE n)
SELECT name AS column_name, (cid + 1)::INTEGER AS column_no,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
       (SELECT count(*) FROM card_transactions) AS row_count, (count(*) OVER ())::INTEGER AS column_count,
       n AS null_count
FROM pragma_table_info('card_transactions') JOIN nulls USING (name)"""

_CARD_AGGREGATES = "count(*) AS n_rows, count(DISTINCT card1) AS n_cards"
_AMOUNT_AGGREGATES = f"{_CARD_AGGREGATES}, coalesce(sum(transaction_amt) FILTER ({VALID_AMOUNT}), 0) AS total_amt"
_DAY_PARTITION = "'delivery_day=' || delivery_day AS partition_name"

PUBLISHED_PARTITIONS = f"""WITH {CLEAN}, {CARD_GRAPH}
SELECT 'bronze.transactions_raw' AS table_name, {_DAY_PARTITION}, {_AMOUNT_AGGREGATES} FROM card_transactions GROUP BY delivery_day
UNION ALL SELECT 'silver.silver_transactions', {_DAY_PARTITION}, {_AMOUNT_AGGREGATES} FROM clean GROUP BY delivery_day
UNION ALL SELECT 'silver.gold_card_behavior', 'all', {_CARD_AGGREGATES}, NULL FROM behavior
UNION ALL SELECT 'silver.gold_transactions_enriched', {_DAY_PARTITION}, {_AMOUNT_AGGREGATES} FROM enriched GROUP BY delivery_day
UNION ALL SELECT 'gold.card_graph_features', 'all', {_CARD_AGGREGATES}, NULL FROM card_graph
UNION ALL SELECT 'features.txn_features', 'all', {_AMOUNT_AGGREGATES} FROM features
UNION ALL SELECT 'features.txn_labels', 'all', count(*), NULL, NULL FROM clean"""

DECODED_MESSAGES = f"""WITH {FEED}
SELECT message_offset, r.transaction_id IS NOT NULL AS readable, r.* EXCLUDE (message_offset, arrived_at, event_time)
FROM feed_messages LEFT JOIN readable r USING (message_offset)"""

DEDUPLICATED_TRANSACTIONS = f"""WITH {CLEAN}
SELECT * REPLACE (
    if(isnan(transaction_amt), NULL, transaction_amt) AS transaction_amt,
    if(isnan(distance_km), NULL, distance_km) AS distance_km)
FROM firsts
JOIN (SELECT transaction_id, count(*) AS n_copies FROM card_transactions GROUP BY 1) USING (transaction_id)"""

CLEAN_TRANSACTIONS = f"WITH {CLEAN} SELECT * FROM clean"

EXPECTATION_REPORT = f"""WITH {CLEAN}, {RULE_OUTCOMES}
SELECT rule_name, on_failure, count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS failed
FROM (VALUES ('valid_amount', 'drop'), ('valid_card', 'drop'), ('has_email_domain', 'warn'))
    rules(rule_name, on_failure)
LEFT JOIN outcomes USING (rule_name) GROUP BY ALL"""

DROPPED_TRANSACTIONS = f"""WITH {CLEAN}
SELECT transaction_id, ingest_seq, card1, if(isnan(transaction_amt), NULL, transaction_amt) AS transaction_amt,
       list_where(['valid_amount', 'valid_card'], [NOT {VALID_AMOUNT}, card1 IS NULL]) AS failed_rules,
       transaction_id IN (SELECT transaction_id FROM card_transactions WHERE {VALID}) AS hides_valid_copy
FROM firsts WHERE NOT {VALID}"""
