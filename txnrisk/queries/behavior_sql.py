"""DuckDB reference SQL for the card behaviour queries."""

from txnrisk.queries.inputs_sql import CLEAN

CARD_BEHAVIOR = f"WITH {CLEAN} SELECT * FROM behavior"

ENRICHED_TRANSACTIONS = f"WITH {CLEAN} SELECT * FROM enriched"

POINT_IN_TIME_FEATURES = f"""WITH {CLEAN}
SELECT transaction_id, card1, transaction_dt, transaction_amt, count(*) OVER history AS prior_count,
       avg(transaction_amt) OVER history AS prior_avg_amt, stddev_samp(transaction_amt) OVER history AS prior_stddev_amt
FROM clean
WINDOW history AS (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

ROLLING_CARD_BEHAVIOR = f"""WITH {CLEAN}
SELECT transaction_id, card1, transaction_dt, transaction_amt,
       count(*) OVER last_day AS day_count, avg(transaction_amt) OVER last_day AS day_avg_amt,
       count(*) OVER last_week AS week_count, avg(transaction_amt) OVER last_week AS week_avg_amt
FROM clean
WINDOW last_day AS (PARTITION BY card1 ORDER BY transaction_dt RANGE 86400 PRECEDING),
       last_week AS (PARTITION BY card1 ORDER BY transaction_dt RANGE 604800 PRECEDING)"""

SEASONAL_SPEND_FEATURES = f"""WITH {CLEAN},
weekly AS (SELECT *, floor(transaction_dt / 604800)::BIGINT AS week_no FROM enriched),
ratios AS (
    SELECT transaction_id, merchant_category, week_no,
           avg(transaction_amt) OVER (PARTITION BY merchant_category, week_no)
               / avg(transaction_amt) OVER (PARTITION BY merchant_category) AS seasonal_index,
           transaction_amt / avg_amt AS amount_ratio
    FROM weekly)
SELECT *, amount_ratio / seasonal_index AS adjusted_ratio FROM ratios"""

ATTRIBUTE_FANOUT = f"""WITH {CLEAN}
SELECT transaction_id, card1, transaction_dt, count(DISTINCT addr1) OVER last_hour AS n_addresses,
       count(DISTINCT p_emaildomain) OVER last_hour AS n_domains,
       count(DISTINCT merchant_category) OVER last_hour AS n_categories
FROM clean WINDOW last_hour AS (PARTITION BY card1 ORDER BY transaction_dt RANGE 3600 PRECEDING)"""

NOVEL_ATTRIBUTES = f"""WITH {CLEAN},
uses AS (
    SELECT transaction_id, unnest(['p_emaildomain', 'addr1']) AS attribute_name,
           unnest([p_emaildomain, addr1::VARCHAR]) AS attribute_value, card1, transaction_dt
    FROM clean)
SELECT * FROM uses
QUALIFY attribute_value IS NOT NULL AND transaction_dt > min(transaction_dt) OVER (PARTITION BY card1)
    AND transaction_dt = min(transaction_dt) OVER (PARTITION BY card1, attribute_name, attribute_value)"""

ATTRIBUTE_REACH = f"""WITH {CLEAN},
uses AS (
    SELECT card1, unnest(['addr1', 'p_emaildomain', 'device_id']) AS attribute_name,
           unnest([addr1::VARCHAR, p_emaildomain, device_id]) AS attribute_value
    FROM clean)
SELECT attribute_name, attribute_value, count(*) AS txn_count, count(DISTINCT card1) AS approx_cards
FROM uses WHERE attribute_value IS NOT NULL GROUP BY ALL"""
