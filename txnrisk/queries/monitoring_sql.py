"""DuckDB reference SQL for the model monitoring queries."""

from txnrisk.queries.inputs_sql import CLEAN
from txnrisk.queries.rings_sql import CARD_GRAPH

_SCORED = """
latest AS (
    SELECT * FROM inference_log WHERE isfinite(risk_score)
    QUALIFY row_number() OVER (
        PARTITION BY model_version, transaction_id ORDER BY scored_at DESC, inference_id DESC) = 1),
scored AS (
    SELECT model_version, floor(transaction_dt / 604800)::BIGINT AS week_no, risk_score, is_fraud
    FROM latest JOIN clean USING (transaction_id) WHERE is_fraud IN (0, 1)),
at_or_above AS (
    SELECT *, count(*) OVER falling AS n_flagged, (sum(is_fraud) OVER falling)::BIGINT AS n_caught,
           sum(is_fraud) OVER (PARTITION BY model_version) AS total_fraud
    FROM scored WINDOW falling AS (PARTITION BY model_version ORDER BY risk_score DESC))"""


def _build_auc_sql(group_by: str) -> str:
    """Build SQL that computes ROC AUC from the Mann-Whitney U statistic, using the mid-ranks of the fraud rows."""
    return f"""WITH {CLEAN}, {_SCORED},
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scored WINDOW rising AS (PARTITION BY {group_by} ORDER BY risk_score))
SELECT {group_by}, count(*) FILTER (is_fraud = 1) AS n_fraud, count(*) FILTER (is_fraud = 0) AS n_legit,
       (sum(mid_rank * is_fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0) AS roc_auc
FROM ranked GROUP BY {group_by}"""


ROC_AUC = _build_auc_sql("model_version")

EXACT_WEEKLY_AUC = _build_auc_sql("model_version, week_no")

AVERAGE_PRECISION = f"""WITH {CLEAN}, {_SCORED}
SELECT model_version, count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
       avg(n_caught / n_flagged) FILTER (is_fraud = 1) AS avg_precision
FROM at_or_above GROUP BY ALL"""

PRECISION_RECALL_CURVE = f"""WITH {CLEAN}, {_SCORED}
SELECT DISTINCT model_version, risk_score AS score_threshold, n_flagged, n_caught, n_caught / n_flagged AS precision_at,
       n_caught / nullif(total_fraud, 0) AS recall_at
FROM at_or_above"""

LATENCY_SUMMARY = """
WITH scoped AS (
    SELECT unnest(['all', 'version ' || model_version]) AS scope_name, latency_ms
    FROM (SELECT DISTINCT * FROM scoring_requests WHERE isfinite(latency_ms)))
SELECT scope_name, count(*) AS n_requests, avg(latency_ms) AS mean_ms,
       list_sort(list(latency_ms))[n_requests // 2 + 1] AS p50_ms,
       list_sort(list(latency_ms))[greatest(99 * n_requests // 100, 1)] AS p99_ms
FROM scoped GROUP BY scope_name"""

FEATURE_DRIFT = f"""WITH {CLEAN}, {CARD_GRAPH},
observed AS (
    SELECT CASE WHEN transaction_dt >= 12960000 THEN transaction_dt // 604800 END AS week_no,
           unnest(['transaction_amt', 'avg_amt', 'stddev_amt', 'component_size']) AS feature_name,
           round(unnest([transaction_amt, avg_amt, stddev_amt, component_size]), 6) AS value
    FROM features),
sorted AS (
    SELECT feature_name, list(value ORDER BY value) AS ranked FROM observed
    WHERE week_no IS NULL AND value IS NOT NULL GROUP BY 1),
cuts AS (SELECT feature_name, [ranked[(k * len(ranked) + 9) // 10] FOR k IN range(1, 10)] AS bounds FROM sorted),
counted AS (
    SELECT week_no, feature_name, count(*) AS n,
           if(value IS NULL, 10, coalesce(len([bound FOR bound IN bounds IF bound < value]), 0)) AS bin
    FROM observed LEFT JOIN cuts USING (feature_name) GROUP BY week_no, feature_name, bin),
totals AS (
    SELECT week_no, feature_name, sum(n)::BIGINT AS n_rows, map_from_entries(list((bin, n))) AS counts
    FROM counted GROUP BY ALL),
shares AS (SELECT *, [greatest(coalesce(counts[b], 0) / n_rows, 0.0001) FOR b IN range(11)] AS parts FROM totals)
SELECT p.week_no, feature_name, p.n_rows, coalesce(p.counts[10], 0) AS n_null,
       list_sum([(p.parts[b] - q.parts[b]) * ln(p.parts[b] / q.parts[b]) FOR b IN range(1, 12)]) AS stability_index
FROM shares p LEFT JOIN (SELECT * FROM shares WHERE week_no IS NULL) q USING (feature_name)
WHERE p.week_no IS NOT NULL"""
