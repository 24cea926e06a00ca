"""DuckDB SQL equivalents of the streaming jobs' final tables, computed as a single batch over the full log."""

from txnrisk.queries.inputs_sql import (
    CARD_STATISTICS,
    CLEAN,
    DECISIONS,
    EVENT_TIME,
    EXPORTS,
    FEED,
    OUTLIER,
    RULE_OUTCOMES,
    VALID,
)
from txnrisk.queries.retrieval_sql import build_live_notes_cte, build_vectors_cte
from txnrisk.queries.review_sql import SUMMARY_OR_NOT_FOUND, cases

_UNSEEN = (
    "unseen AS (SELECT * FROM feed ANTI JOIN card_transactions USING (transaction_id))"
)

LANDED_EXPORTS = f"WITH {EXPORTS} SELECT *, {EVENT_TIME} AS event_time FROM exported"

REFRESHED_TRANSACTIONS = f"WITH {CLEAN} SELECT * FROM enriched"

MERGED_TRANSACTIONS = f"""WITH {FEED},
arrivals AS (
    SELECT *, 'landing' AS source_name, if(delivery_day <= 150, 1, 3) AS run_no FROM card_transactions
    UNION ALL BY NAME SELECT * EXCLUDE (event_time), 'feed' AS source_name, 2 AS run_no FROM readable),
merged AS (
    SELECT * FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_no, ingest_seq, message_offset) = 1 AND {VALID})
SELECT transaction_id, source_name, is_fraud, transaction_dt, transaction_amt, card1, addr1, p_emaildomain,
       merchant_category, device_id, memo, channel, distance_km, {EVENT_TIME} AS event_time, txn_count, avg_amt,
       stddev_amt
FROM merged JOIN (SELECT card1, {CARD_STATISTICS} FROM merged GROUP BY card1) USING (card1)"""

DAILY_QUALITY = f"""WITH {CLEAN}, {RULE_OUTCOMES}
SELECT delivery_day, rule_name, count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS failed
FROM outcomes GROUP BY ALL"""

FEED_TRANSACTIONS = f"WITH {FEED} SELECT * FROM feed"

TIMELY_MESSAGES = f"""WITH {FEED}
SELECT transaction_id, event_time, card1, transaction_amt FROM readable
WHERE abs(epoch_us(arrived_at) - epoch_us(event_time)) <= 3600000000"""

LIVE_CARD_BEHAVIOR = f"""WITH {CLEAN}, {FEED}, {_UNSEEN}
SELECT card1, {CARD_STATISTICS}
FROM (SELECT card1, transaction_amt FROM clean UNION ALL SELECT card1, transaction_amt FROM unseen) GROUP BY card1"""

BURST_ALERTS = f"""WITH {FEED}
SELECT transaction_id, card1, transaction_dt, transaction_amt FROM feed WHERE transaction_amt < 5
QUALIFY count(*) OVER (PARTITION BY card1 ORDER BY transaction_dt RANGE 600 PRECEDING) >= 3"""

TAKEOVER_ALERTS = f"""WITH {CLEAN}, {FEED}, {_UNSEEN}
SELECT transaction_id, card1, transaction_dt, transaction_amt, p_emaildomain, avg_amt, stddev_amt
FROM unseen JOIN behavior USING (card1) ANTI JOIN clean USING (card1, p_emaildomain)
WHERE {OUTLIER} AND p_emaildomain IS NOT NULL"""

TRIGGERED_CASES = f"""WITH triggers AS (
    SELECT * FROM inference_log WHERE transaction_id IS NOT NULL AND isfinite(risk_score) AND risk_score > 0.8
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY inference_id) = 1),
{cases("transaction_id IN (SELECT transaction_id FROM triggers)")}
SELECT transaction_id, inference_id, risk_score, card1 IS NOT NULL AS found, evidence_docs, recommended_action,
       {SUMMARY_OR_NOT_FOUND} AS case_summary
FROM triggers LEFT JOIN cases USING (transaction_id)"""

CURRENT_DECISIONS = f"""WITH {DECISIONS},
submitted AS (SELECT transaction_id, count(DISTINCT decision_seq) AS n_submissions FROM analyst_decisions GROUP BY 1)
SELECT transaction_id, CASE verdict WHEN 1 THEN 'fraud' WHEN 0 THEN 'false positive' ELSE 'pending' END AS status,
       decision_seq, decided_at, analyst_id, n_submissions
FROM decisions JOIN submitted USING (transaction_id)"""

LIVE_NOTE_INDEX = f"""WITH {build_live_notes_cte("notes")}, {build_vectors_cte("notes", "doc_name", "doc_text")}
SELECT doc_name, revision_id, embedding FROM notes LEFT JOIN notes_vectors USING (doc_name)"""
