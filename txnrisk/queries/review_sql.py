"""DuckDB SQL equivalents of the review and investigation queries."""

from txnrisk.queries.inputs_sql import CLEAN, DECISIONS, TWICE_AVERAGE, build_clean_ctes
from txnrisk.queries.patterns_sql import VERDICTS
from txnrisk.queries.retrieval_sql import build_policy_hits_cte
from txnrisk.queries.rings_sql import CARD_GRAPH

_AMOUNT = "round(transaction_amt::DECIMAL(38, 6), 2)"
_MEAN = "round(avg_amt::DECIMAL(38, 6), 2)"

_CURRENT_SCORES = """
scores AS (
    SELECT * FROM inference_log WHERE transaction_id IS NOT NULL AND isfinite(risk_score)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC, inference_id DESC) = 1)"""

SUMMARY_OR_NOT_FOUND = "coalesce(case_summary, 'No transaction found with ID ' || coalesce(transaction_id::VARCHAR, 'null'))"


def cases(condition: str, clean: str = CLEAN) -> str:
    """Build the CTEs defining ``cases``, with one investigation per clean transaction matching ``condition``."""
    return f"""{clean}, {CARD_GRAPH}, {VERDICTS},
opened AS (
    SELECT *, 'transaction amount ' || {_AMOUNT} || ' vs average ' || {_MEAN}
              || ', graph component size ' || component_size AS search_text
    FROM judged WHERE {condition}),
{build_policy_hits_cte("opened", "transaction_id", "search_text")},
evidence AS (
    SELECT transaction_id, list(doc_name ORDER BY hit_rank) AS evidence_docs,
           string_agg('[' || doc_name || ']: ' || chunk_text, e'\\n\\n' ORDER BY hit_rank) AS evidence_block
    FROM hits GROUP BY ALL),
cases AS (
    SELECT * REPLACE (coalesce(evidence_docs, []) AS evidence_docs, coalesce(evidence_block, '') AS evidence_block),
           'Risk factors: ' || CASE WHEN len(risk_factors) > 0 THEN array_to_string(risk_factors, ', ') ELSE 'none' END
           || '. The amount is ' || {_AMOUNT} || ' against a card mean of ' || {_MEAN}
           || ', and the card''s component size is ' || component_size || e'.\\nClosest pattern: ' || closest_pattern
           || e'.\\nRecommended action: ' || recommended_action || '.' AS case_summary
    FROM opened LEFT JOIN evidence USING (transaction_id))"""


REVIEW_QUEUE = f"""WITH {CLEAN}, {CARD_GRAPH}
SELECT (row_number() OVER (ORDER BY round(transaction_amt / avg_amt, 9) DESC, transaction_id))::INTEGER
           AS queue_position,
       transaction_id, card1, transaction_amt, avg_amt, component_size
FROM features WHERE {TWICE_AVERAGE} QUALIFY queue_position <= 50"""

FLAGGED_BY_SCORE = f"""WITH {_CURRENT_SCORES}
SELECT transaction_id, model_version, scored_at, risk_score FROM scores WHERE risk_score > 0.8"""

REVIEW_BACKLOG = f"""WITH {CLEAN}, {DECISIONS}, {_CURRENT_SCORES}
SELECT transaction_id, card1, transaction_amt, risk_score, {TWICE_AVERAGE} AS by_amount,
       coalesce(risk_score > 0.8, false) AS by_score,
       CASE WHEN decision IS NULL THEN 'new' ELSE 'pending' END AS review_state
FROM enriched LEFT JOIN scores USING (transaction_id) LEFT JOIN decisions USING (transaction_id)
WHERE (by_amount OR by_score) AND verdict IS NULL"""

CASE_CONTEXT = f"""WITH {CLEAN}, {CARD_GRAPH}
SELECT DISTINCT transaction_id, card1 IS NOT NULL AS found, card1, transaction_amt, avg_amt, stddev_amt, component_id,
       component_size
FROM analyst_decisions LEFT JOIN features USING (transaction_id)"""

RETRIEVED_EVIDENCE = f"WITH {cases(TWICE_AVERAGE)} SELECT transaction_id, search_text, evidence_block FROM cases"

FLAGGED_CASES = f"""WITH {cases(TWICE_AVERAGE)}
SELECT transaction_id, card1, transaction_amt, avg_amt, component_id, component_size, evidence_docs, risk_factors,
       closest_pattern, recommended_action, case_summary
FROM cases"""

REQUESTED_CASES = f"""WITH queue AS MATERIALIZED ({REVIEW_QUEUE}),
requests AS (
    SELECT transaction_id, 1 AS request_no FROM queue UNION ALL SELECT transaction_id, 2 FROM analyst_decisions
    UNION ALL SELECT transaction_id, 3 FROM queue WHERE queue_position = 1),
named AS (
    SELECT transaction_id, min(request_no) AS first_request, max(request_no) AS last_request FROM requests GROUP BY 1),
{cases("transaction_id IN (SELECT transaction_id FROM named)")}
SELECT named.*, queue_position, cases.card1 IS NOT NULL AS found, evidence_docs, risk_factors, recommended_action,
       {SUMMARY_OR_NOT_FOUND} AS case_summary
FROM named LEFT JOIN queue USING (transaction_id) LEFT JOIN cases USING (transaction_id)"""

_FINDINGS = "transaction_id, avg_amt, component_size, evidence_docs, risk_factors, recommended_action, case_summary"

REVISITED_CASES = f"""WITH {DECISIONS},
first_run AS MATERIALIZED (
    WITH {cases(f"len(risk_factors) > 0 OR {TWICE_AVERAGE}", build_clean_ctes("delivery_day <= 120"))}
    SELECT {_FINDINGS} FROM cases),
second_run AS (WITH {cases("transaction_id IN (SELECT transaction_id FROM first_run)")} SELECT {_FINDINGS} FROM cases),
states AS (
    SELECT transaction_id, verdict IS NOT NULL AS is_closed, recommended_action AS first_action
    FROM first_run LEFT JOIN decisions USING (transaction_id))
SELECT states.*, avg_amt, component_size, evidence_docs, risk_factors, recommended_action,
       recommended_action != first_action AS action_changed, case_summary
FROM states JOIN (SELECT *, true AS is_closed FROM first_run UNION ALL SELECT *, false FROM second_run)
    USING (transaction_id, is_closed)"""

EVALUATED_CASES = f"""WITH {cases("transaction_id IN (SELECT transaction_id FROM eval_cases)")}
SELECT case_id, transaction_id, expected_verdict, recommended_action,
       coalesce(contains(recommended_action, lower(expected_verdict)), false) AS verdict_match,
       {SUMMARY_OR_NOT_FOUND} AS agent_summary
FROM eval_cases LEFT JOIN cases USING (transaction_id)"""

VERDICT_MATCHES = """
WITH latest AS (
    SELECT * FROM summary_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY generated_at DESC, summary_id DESC) = 1)
SELECT case_id, transaction_id, expected_verdict,
       coalesce(contains(lower(summary_text), lower(expected_verdict)), false) AS verdict_match,
       summary_text AS agent_summary
FROM eval_cases LEFT JOIN latest USING (transaction_id)"""

AGREEMENT_RATE = f"""
SELECT count(*) FILTER (verdict_match) AS n_matches, count(*) AS n_cases,
       n_matches / nullif(n_cases, 0) AS agreement_rate
FROM ({VERDICT_MATCHES})"""
