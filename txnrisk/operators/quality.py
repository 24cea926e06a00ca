"""Data quality: deduplication, named validation rules and validation reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.clock import event_time
from txnrisk.operators.records import get_first_per_key, split_unique_rows

ARRIVAL_COLUMNS = ("ingest_seq", "message_offset")


@dataclass(frozen=True)
class Rule:
    """A named SQL condition. A row fails if it evaluates to false or null; ``on_failure`` is ``drop`` or ``warn``."""

    name: str
    condition: str
    on_failure: str = "drop"

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.condition), F.lit(False))


TRANSACTION_RULES = (
    Rule(
        "valid_amount", "transaction_amt > 0 AND transaction_amt < double('infinity')"
    ),
    Rule("valid_card", "card1 IS NOT NULL"),
    Rule("has_email_domain", "p_emaildomain IS NOT NULL", on_failure="warn"),
)
# Rows without an ID match no transaction, so deduplication drops them before the other rules run.
HAS_ID = Rule("has_transaction_id", "transaction_id IS NOT NULL")


def is_valid(rules: Sequence[Rule] = TRANSACTION_RULES) -> Column:
    """Return whether a row passes every ``drop`` rule."""
    valid = F.lit(True)
    for rule in rules:
        if rule.on_failure == "drop":
            valid &= rule.passes()
    return valid


def deduplicate_deliveries(
    deliveries: DataFrame,
    *extra_aggs: Column,
    taken: DataFrame | None = None,
    grouped_by: str | None = None
) -> DataFrame:
    """Return each transaction's first delivery, valid or not, plus ``extra_aggs`` computed over all its deliveries.

    For sources without an arrival order, such as CSV exports, the choice is arbitrary but deterministic. Rows with a
    null ID or an already processed ID (listed in ``taken``) are dropped. For a large file-backed table, only the IDs
    and potential duplicates are shuffled. If the input is clustered by a column, as in a partitioned table, pass it
    as ``grouped_by`` to preserve the clustering.
    """
    arrival_columns = [name for name in ARRIVAL_COLUMNS if name in deliveries.columns]
    order = (
        F.coalesce(*arrival_columns)
        if arrival_columns
        else F.xxhash64(*deliveries.columns)
    )
    rows_with_id = deliveries.filter(F.col("transaction_id").isNotNull())

    def deduplicate(df: DataFrame) -> DataFrame:
        deduplicated = get_first_per_key(df, ["transaction_id"], order, *extra_aggs)
        if taken is not None:
            deduplicated = deduplicated.join(taken, "transaction_id", "left_anti")
        return (
            deduplicated.hint("rebalance", grouped_by) if grouped_by else deduplicated
        )

    if extra_aggs:
        return deduplicate(rows_with_id)
    unique_rows, potential_duplicates = split_unique_rows(
        rows_with_id, "transaction_id", taken
    )
    return unique_rows.unionByName(deduplicate(potential_duplicates))


def filter_valid_transactions(
    transactions: DataFrame, rules: Sequence[Rule] = TRANSACTION_RULES
) -> DataFrame:
    """Remove rows that fail a ``drop`` rule, and add ``event_time`` unless the source provides it."""
    valid_rows = transactions.filter(is_valid(rules))
    timestamp = (
        F.col("event_time").cast("timestamp")
        if "event_time" in valid_rows.columns
        else event_time()
    )
    return valid_rows.withColumn("event_time", timestamp)


def clean_transactions(
    deliveries: DataFrame,
    rules: Sequence[Rule] = TRANSACTION_RULES,
    grouped_by: str | None = None,
) -> DataFrame:
    """Deduplicate, then validate. An invalid first delivery drops the transaction even if a later one is valid."""
    return filter_valid_transactions(
        deduplicate_deliveries(deliveries, grouped_by=grouped_by), rules
    )


def build_expectation_report(
    df: DataFrame,
    rules: Sequence[Rule] = TRANSACTION_RULES,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that pass and fail each rule, evaluating all rules in a single scan."""
    counts = df.groupBy(*group_keys).agg(
        F.count("*").alias("_rows"),
        F.array(*[F.count_if(rule.passes()) for rule in rules]).alias("_passed"),
    )
    rule_results = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.on_failure).alias("on_failure"),
            F.col("_passed")[index].alias("passed"),
            (F.col("_rows") - F.col("_passed")[index]).alias("failed"),
        )
        for index, rule in enumerate(rules)
    ]
    return counts.select(*group_keys, F.inline(F.array(*rule_results)))


def get_dropped_transactions(
    deliveries: DataFrame, rules: Sequence[Rule] = TRANSACTION_RULES
) -> DataFrame:
    """Return invalid first deliveries with ``failed_rules``. ``hides_valid_copy`` flags any with a valid duplicate."""
    failed_rules = [
        F.when(~rule.passes(), rule.name) for rule in rules if rule.on_failure == "drop"
    ]
    deduplicated = deduplicate_deliveries(
        deliveries, F.bool_or(is_valid(rules)).alias("hides_valid_copy")
    )
    return deduplicated.filter(~is_valid(rules)).withColumn(
        "failed_rules", F.sort_array(F.array_compact(F.array(*failed_rules)))
    )
