"""DuckDB reference SQL for the feature and label queries."""

from txnrisk.queries.inputs_sql import (
    CLEAN,
    CORRECTED_LABELS,
    DECISIONS,
    build_clean_ctes,
)
from txnrisk.queries.rings_sql import CARD_GRAPH

_FEATURE_COLUMNS = (
    "transaction_id, card1, transaction_amt, avg_amt, stddev_amt, component_size"
)


def _build_features_sql(extract_filter: str, run_no: int) -> str:
    return f"WITH {build_clean_ctes(extract_filter)}, {CARD_GRAPH} SELECT {_FEATURE_COLUMNS}, {run_no} AS written_by_run FROM features"


FEATURE_TABLES = (
    f"WITH {CLEAN}, {CARD_GRAPH} SELECT {_FEATURE_COLUMNS}, is_fraud FROM features"
)

UPSERTED_FEATURES = f"""
SELECT *, written_by_run = 2 AS in_label_table
FROM (({_build_features_sql("delivery_day <= 120", 1)}) UNION ALL ({_build_features_sql("delivery_day > 60", 2)}))
QUALIFY written_by_run = max(written_by_run) OVER (PARTITION BY transaction_id)"""

LABELS_WITH_FEEDBACK = (
    f"WITH {CLEAN}, {DECISIONS}, {CORRECTED_LABELS} SELECT * FROM corrected"
)

TRAINING_SET = f"""WITH {CLEAN}, {CARD_GRAPH}, {DECISIONS}, {CORRECTED_LABELS}
SELECT {_FEATURE_COLUMNS}, corrected.is_fraud
FROM corrected LEFT JOIN features USING (transaction_id) WHERE corrected.is_fraud IN (0, 1)"""

BALANCED_WEIGHTS = f"""WITH {CLEAN}
SELECT transaction_id, is_fraud,
       count(*) OVER () / (count(DISTINCT is_fraud) OVER () * count(*) OVER (PARTITION BY is_fraud)) AS row_weight
FROM clean WHERE is_fraud IN (0, 1)"""
