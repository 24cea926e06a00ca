"""DuckDB reference SQL for the fraud pattern queries."""

from txnrisk.queries.inputs_sql import CLEAN, OUTLIER, TWICE_AVERAGE
from txnrisk.queries.rings_sql import CARD_GRAPH

_PAYMENT_COLUMNS = "transaction_id, card1, transaction_dt, transaction_amt"
_PATTERN_NAMES = [
    "ring_escalation",
    "card_testing",
    "account_takeover",
    "probe_then_purchase",
    "shared_address_new_cards",
]

VERDICTS = f"""
bursts AS (
    SELECT {_PAYMENT_COLUMNS}, count(*) OVER (PARTITION BY card1 ORDER BY transaction_dt RANGE 600 PRECEDING) AS small_count
    FROM clean WHERE transaction_amt < 5 QUALIFY small_count >= 3),
card_testing AS (
    SELECT * FROM bursts JOIN card_graph USING (card1) WHERE component_id IN (SELECT component_id FROM large)),
tested AS (SELECT DISTINCT card1, addr1, device_id FROM clean WHERE card1 IN (SELECT card1 FROM card_testing)),
ring_escalation AS (
    SELECT {_PAYMENT_COLUMNS},
        card1 IN (SELECT a.card1 FROM tested a JOIN tested b USING (addr1) WHERE a.card1 <> b.card1) AS shares_address,
        card1 IN (SELECT a.card1 FROM tested a JOIN tested b USING (device_id) WHERE a.card1 <> b.card1)
            AS shares_device
    FROM card_testing WHERE shares_address OR shares_device),
account_takeover AS (
    SELECT {_PAYMENT_COLUMNS}, p_emaildomain, avg_amt, stddev_amt, 'review' AS routing FROM enriched
    QUALIFY {OUTLIER} AND p_emaildomain IS NOT NULL AND transaction_dt > min(transaction_dt) OVER (PARTITION BY card1)
        AND transaction_dt = min(transaction_dt) OVER (PARTITION BY card1, p_emaildomain)),
probe_then_purchase AS (
    SELECT {_PAYMENT_COLUMNS}, min(transaction_dt - burst_dt) AS seconds_since_burst
    FROM clean JOIN (SELECT card1, transaction_dt AS burst_dt FROM bursts) USING (card1)
    WHERE transaction_amt > 100 AND transaction_dt - burst_dt BETWEEN 1 AND 1800 GROUP BY ALL),
early_uses AS (
    SELECT addr1, card1 AS other_card, transaction_dt AS used_at, min(transaction_dt) OVER (PARTITION BY card1) AS born
    FROM clean QUALIFY used_at <= born + 172800),
shared_address_new_cards AS (
    SELECT transaction_id, card1, transaction_dt, addr1, count(DISTINCT other_card) AS n_new_cards
    FROM clean JOIN early_uses USING (addr1)
    WHERE other_card <> card1 AND used_at <= transaction_dt AND born >= transaction_dt - 172800
    GROUP BY ALL HAVING n_new_cards >= 3),
verdicts AS (
    SELECT *,
        list_where({_PATTERN_NAMES}, [{", ".join(f"transaction_id IN (SELECT transaction_id FROM {name})" for name in _PATTERN_NAMES)}])
            AS risk_factors
    FROM features),
judged AS (
    SELECT *, coalesce(risk_factors[1], 'none') AS closest_pattern,
           CASE WHEN list_contains(risk_factors, 'ring_escalation') THEN 'escalate'
                WHEN len(risk_factors) > 0 THEN 'flag' ELSE 'likely false positive' END AS recommended_action
    FROM verdicts)"""

_WITH_PATTERNS = f"WITH {CLEAN}, {CARD_GRAPH}, {VERDICTS}"

SMALL_AMOUNT_BURSTS = f"{_WITH_PATTERNS} SELECT * FROM bursts"
CARD_TESTING = f"{_WITH_PATTERNS} SELECT * FROM card_testing"
RING_ESCALATION = f"{_WITH_PATTERNS} SELECT * FROM ring_escalation"
ACCOUNT_TAKEOVER = f"{_WITH_PATTERNS} SELECT * FROM account_takeover"
PROBE_THEN_PURCHASE = f"{_WITH_PATTERNS} SELECT * FROM probe_then_purchase"
SHARED_ADDRESS_NEW_CARDS = f"{_WITH_PATTERNS} SELECT * FROM shared_address_new_cards"

AMOUNT_OUTLIERS = f"""WITH {CLEAN}
SELECT {_PAYMENT_COLUMNS}, avg_amt, stddev_amt, (transaction_amt - avg_amt) / stddev_amt AS z_score
FROM enriched WHERE {OUTLIER}"""

REPEAT_LARGE_PURCHASES = f"""WITH {CLEAN}
SELECT {_PAYMENT_COLUMNS}, merchant_category, count(*) OVER earlier AS n_earlier,
       transaction_dt - max(transaction_dt) OVER earlier AS seconds_since_last
FROM enriched WHERE {TWICE_AVERAGE} AND merchant_category IS NOT NULL
WINDOW earlier AS (
    PARTITION BY card1, merchant_category ORDER BY transaction_dt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

CASE_VERDICTS = f"""{_WITH_PATTERNS}
SELECT transaction_id, card1, risk_factors, closest_pattern, recommended_action
FROM judged WHERE len(risk_factors) > 0 OR {TWICE_AVERAGE}"""

RULE_BACKTEST = f"""{_WITH_PATTERNS},
flags AS (
    SELECT unnest(risk_factors) AS rule_name, transaction_id, transaction_amt, is_fraud FROM judged
    UNION ALL
    SELECT 'twice_average', transaction_id, transaction_amt, is_fraud FROM enriched WHERE {TWICE_AVERAGE})
SELECT rule_name, count(transaction_id) AS n_flagged, count(*) FILTER (is_fraud IN (0, 1)) AS n_labelled,
       count(*) FILTER (is_fraud = 1) AS n_caught,
       coalesce(sum(transaction_amt) FILTER (is_fraud = 1), 0) AS caught_amt,
       n_caught / nullif(n_labelled, 0) AS rule_precision,
       n_caught / nullif((SELECT count(*) FROM clean WHERE is_fraud = 1), 0) AS rule_recall
FROM (SELECT unnest({["twice_average", *_PATTERN_NAMES]}) AS rule_name) LEFT JOIN flags USING (rule_name) GROUP BY rule_name"""
