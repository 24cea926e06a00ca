"""DuckDB common table expressions (CTEs) shared by the other ``*_sql`` modules."""

VALID_AMOUNT = "coalesce(isfinite(transaction_amt) AND transaction_amt > 0, false)"
VALID = f"(card1 IS NOT NULL AND {VALID_AMOUNT})"
EVENT_TIME = "TIMESTAMP '2025-07-01' + to_seconds(transaction_dt)"
TWICE_AVERAGE = "transaction_amt > 2 * avg_amt * (1 + 1e-9)"
OUTLIER = "transaction_amt > (avg_amt + 3 * stddev_amt) * (1 + 1e-9)"
CARD_STATISTICS = """count(*) AS txn_count, avg(transaction_amt) AS avg_amt,
    CASE WHEN count(*) > 1 AND min(transaction_amt) = max(transaction_amt) THEN 0
         ELSE stddev_samp(transaction_amt) END AS stddev_amt"""

CLEAN = f"""
firsts AS (
    SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1),
clean AS (SELECT *, {EVENT_TIME} AS event_time FROM firsts WHERE {VALID}),
behavior AS (SELECT card1, {CARD_STATISTICS} FROM clean GROUP BY card1),
enriched AS (SELECT * FROM clean JOIN behavior USING (card1))"""


def build_clean_ctes(condition: str) -> str:
    """Return the ``CLEAN`` CTEs with the raw transactions filtered by ``condition``."""
    return CLEAN.replace(
        "FROM card_transactions", f"FROM card_transactions WHERE {condition}"
    )


RULE_OUTCOMES = f"""
outcomes AS (
    SELECT delivery_day, unnest(['valid_amount', 'valid_card', 'has_email_domain']) AS rule_name,
           unnest([{VALID_AMOUNT}, card1 IS NOT NULL, p_emaildomain IS NOT NULL]) AS passes
    FROM firsts)"""

DECISIONS = """
decisions AS (
    SELECT *, CASE decision WHEN 'Approve as fraud' THEN 1 WHEN 'Dismiss as false positive' THEN 0 END AS verdict
    FROM analyst_decisions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, decision_seq DESC) = 1)"""

CORRECTED_LABELS = """
corrected AS (
    SELECT transaction_id, coalesce(verdict, is_fraud) AS is_fraud,
           CASE WHEN verdict IS NULL THEN 'source' ELSE 'analyst' END AS label_source
    FROM clean FULL JOIN (SELECT * FROM decisions WHERE verdict IS NOT NULL) USING (transaction_id))"""

# Transaction schema in exports and messages, mapping each field name to its SQL type.
_FIELDS = {
    "transaction_id": "BIGINT",
    "is_fraud": "INTEGER",
    "transaction_dt": "BIGINT",
    "transaction_amt": "DOUBLE",
    "card1": "BIGINT",
    "addr1": "BIGINT",
    "p_emaildomain": "VARCHAR",
    "merchant_category": "VARCHAR",
    "device_id": "VARCHAR",
    "memo": "VARCHAR",
}


def _csv_field(position: int, name: str, sql_type: str) -> str:
    value_expr = f"nullif(fields[{position}], '')"
    if sql_type in ("BIGINT", "INTEGER"):
        value_expr = rf"regexp_extract({value_expr}, '^([+-]?\d+)(\.0+)?$', 1)"
    return f"TRY_CAST({value_expr} AS {sql_type}) AS {name}"


def _json_field(name: str, sql_type: str) -> str:
    value_expr = f"(body ->> '$.{name}')"
    json_types = (
        "'VARCHAR'" if sql_type == "VARCHAR" else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    integer_check = (
        f"TRY_CAST({value_expr} AS DOUBLE) % 1 = 0"
        if sql_type in ("BIGINT", "INTEGER")
        else "true"
    )
    type_check = f"json_type(body, '$.{name}') IN ({json_types}) AND {integer_check}"
    return f"CASE WHEN {type_check} THEN TRY_CAST({value_expr} AS {sql_type}) END AS {name}"


EXPORTS = f"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '((?:"[^"]*")+|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM export_lines),
numbered_exports AS (
    SELECT line_id, file_name,
           {", ".join(_csv_field(position, *field) for position, field in enumerate(_FIELDS.items(), 1))}
    FROM split_lines WHERE line_no <> 1 AND trim(line_text) <> ''),
exported AS (SELECT * EXCLUDE (line_id) FROM numbered_exports)"""

FEED = f"""
texts AS (SELECT message_offset, arrived_at, try(decode(payload)) AS content FROM feed_messages),
bodies AS (SELECT *, CASE WHEN json_valid(content) THEN content END AS body FROM texts),
typed AS (
    SELECT {", ".join(_json_field(*field) for field in _FIELDS.items())}, message_offset, arrived_at FROM bodies),
readable AS (
    SELECT *, {EVENT_TIME} AS event_time FROM typed WHERE transaction_id IS NOT NULL AND transaction_dt IS NOT NULL),
feed AS (
    SELECT * EXCLUDE (arrived_at) FROM readable
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_offset) = 1 AND {VALID})"""
