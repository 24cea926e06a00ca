"""DuckDB reference SQL for the scoring queries, excluding the score columns."""

from txnrisk.queries.inputs_sql import CLEAN, FEED
from txnrisk.queries.review_sql import cases

FEED_CASES = f"""WITH {FEED},
unseen AS (SELECT * EXCLUDE (event_time) FROM feed ANTI JOIN card_transactions USING (transaction_id)),
combined AS (SELECT * FROM card_transactions UNION ALL BY NAME SELECT * FROM unseen),
{cases("message_offset IS NOT NULL", CLEAN.replace("FROM card_transactions", "FROM combined"))}
SELECT * FROM cases"""
