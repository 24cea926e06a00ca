"""Rule-based fraud pattern detectors over clean transactions. Each returns the transactions that match its pattern."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.clock import HOUR, MINUTE, period_start
from txnrisk.operators.attributes import (
    ATTRIBUTE_KEY,
    unpivot_attributes,
    first_seen_by_card,
    find_first_attribute_uses,
)
from txnrisk.operators.behavior import (
    AMOUNT,
    is_above_average,
    enrich_transactions,
    is_outlier,
)
from txnrisk.operators.rings import find_large_components
from txnrisk.operators.sizing import fits_broadcast, materialize_for_broadcast
from txnrisk.operators.skew import lookup
from txnrisk.operators.timeline import (
    TIME_COLUMN,
    count_active_intervals,
    add_prior_totals,
    add_rolling_sums,
)
from txnrisk.sources.scratch import materialize

PAYMENT_COLUMNS = ["transaction_id", "card1", TIME_COLUMN, AMOUNT]

# A card-testing burst is at least BURST_COUNT payments below SMALL_AMOUNT within BURST_SECONDS.
BURST_COUNT = 3
SMALL_AMOUNT = 5.0
BURST_SECONDS = 10 * MINUTE


def is_small(amount_threshold: float = SMALL_AMOUNT) -> Column:
    return F.col(AMOUNT) < amount_threshold


def detect_small_amount_bursts(
    transactions: DataFrame,
    amount_threshold: float = SMALL_AMOUNT,
    min_count: int = BURST_COUNT,
    seconds: int = BURST_SECONDS,
) -> DataFrame:
    """Return small payments whose card has at least ``min_count`` of them (``small_count``) in the trailing window."""
    small_payments = transactions.filter(is_small(amount_threshold)).select(
        PAYMENT_COLUMNS
    )
    counts_by_time = small_payments.groupBy("card1", TIME_COLUMN).count()
    rolling_counts = add_rolling_sums(
        counts_by_time, ["card1"], seconds, {"small_count": F.col("count")}
    )
    bursts = rolling_counts.filter(F.col("small_count") >= min_count)
    return small_payments.join(bursts, ["card1", TIME_COLUMN]).select(
        *PAYMENT_COLUMNS, "small_count"
    )


def card_testing(
    bursts: DataFrame, card_graph: DataFrame, quantile: float = 0.95
) -> DataFrame:
    """Return burst payments on cards that belong to an unusually large component."""
    large_components = find_large_components(card_graph, quantile)
    suspect_cards = lookup(card_graph, large_components, ["component_id"], "left_semi")
    return lookup(bursts, suspect_cards, ["card1"], "inner")


def ring_escalation(card_tests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return card-testing payments whose card ever shared an address or a device with another tested card."""
    history = lookup(
        transactions, card_tests.select("card1").distinct(), ["card1"], "left_semi"
    )
    card_attributes = materialize_for_broadcast(
        unpivot_attributes(history, ["addr1", "device_id"], "card1").distinct()
    )
    # Subtract each card's unshared values from its total to avoid a skewed join on widely shared values.
    card_counts = card_attributes.groupBy(*ATTRIBUTE_KEY).agg(
        F.count("*").alias("n_cards"), F.max("card1").alias("card1")
    )
    unshared = card_counts.filter("n_cards = 1").select(
        "card1", "attribute_name", F.lit(-1).alias("n")
    )
    count_deltas = card_attributes.select(
        "card1", "attribute_name", F.lit(1).alias("n")
    ).union(unshared)

    def has_shared_value(attribute: str) -> Column:
        return (
            F.sum(F.when(F.col("attribute_name") == attribute, F.col("n")).otherwise(0))
            > 0
        )

    shared_flags = has_shared_value("addr1").alias("shares_address"), has_shared_value(
        "device_id"
    ).alias("shares_device")
    linked_cards = (
        count_deltas.groupBy("card1")
        .agg(*shared_flags)
        .filter("shares_address OR shares_device")
    )
    return lookup(card_tests, linked_cards, ["card1"], "inner").select(
        *PAYMENT_COLUMNS, "shares_address", "shares_device"
    )


def detect_amount_outliers(enriched: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return payments more than ``sigmas`` standard deviations above their card's mean, with their ``z_score``."""
    z_score = F.try_divide(F.col(AMOUNT) - F.col("avg_amt"), F.col("stddev_amt"))
    return enriched.filter(is_outlier(sigmas)).withColumn("z_score", z_score)


def account_takeover(transactions: DataFrame, outliers: DataFrame) -> DataFrame:
    """Return ``detect_amount_outliers`` rows that use a new email domain on a card with prior transactions.

    Holiday shopping produces the same pattern, so ``routing`` is always a review and never a block.
    """
    candidates = materialize_for_broadcast(
        outliers.select(
            *PAYMENT_COLUMNS, "p_emaildomain", "avg_amt", "stddev_amt"
        ).dropna()
    )
    cards = candidates.select("card1").distinct()
    # Without a broadcast, the semi join would shuffle every payment, which costs more than aggregating all cards.
    history = (
        lookup(transactions, cards, ["card1"], "left_semi")
        if fits_broadcast(cards)
        else transactions
    )
    first_uses = materialize_for_broadcast(
        find_first_attribute_uses(history, "p_emaildomain")
    )
    known_card_outliers = lookup(
        candidates, first_seen_by_card(first_uses), ["card1"], "inner"
    ).filter(F.col(TIME_COLUMN) > F.col("born"))
    takeovers = known_card_outliers.join(
        first_uses, ["card1", "p_emaildomain", TIME_COLUMN], "left_semi"
    )
    return takeovers.select(*candidates.columns, F.lit("review").alias("routing"))


def probe_then_purchase(
    transactions: DataFrame,
    bursts: DataFrame,
    amount_threshold: float = 100.0,
    seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Return purchases above ``amount_threshold`` made 1 to ``seconds`` seconds after the same card's burst payment."""
    # With periods of length ``seconds``, a burst can only match purchases in its own period or the next one.
    period = period_start(F.col(TIME_COLUMN), seconds)
    partition_keys = ["card1", "period"]
    candidate_period = F.explode(F.array(period, period + seconds))
    probes = bursts.select(
        "card1",
        candidate_period.alias("period"),
        TIME_COLUMN,
        F.col(TIME_COLUMN).alias("burst_time"),
    ).distinct()
    purchases = transactions.filter(F.col(AMOUNT) > amount_threshold).select(
        *PAYMENT_COLUMNS, period.alias("period")
    )
    purchases = lookup(
        purchases, probes.select(partition_keys).distinct(), partition_keys, "left_semi"
    )

    prior_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(TIME_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col(TIME_COLUMN) - F.max("burst_time").over(prior_window)
    events = purchases.unionByName(probes, allowMissingColumns=True).withColumn(
        "seconds_since_burst", gap
    )
    matched_purchases = events.filter(
        F.isnull("burst_time") & (F.col("seconds_since_burst") <= seconds)
    )
    return matched_purchases.select(*PAYMENT_COLUMNS, "seconds_since_burst")


def shared_address_new_cards(
    transactions: DataFrame, max_age: int = 48 * HOUR, min_cards: int = 3
) -> DataFrame:
    """Return payments at an address already used by at least ``min_cards`` other cards no older than ``max_age``.

    A card counts towards an address from its first payment there until the card's age exceeds ``max_age``.
    """
    first_uses = find_first_attribute_uses(transactions, "addr1")
    interval_ends = first_seen_by_card(first_uses).select(
        "card1", (F.col("born") + max_age).alias("last_second")
    )
    interval_starts = first_uses.dropna().withColumnRenamed(TIME_COLUMN, "first_second")
    intervals = lookup(
        interval_starts, interval_ends, ["card1"], "inner", skewed_like=transactions
    )
    intervals = materialize(intervals.filter("first_second <= last_second"))

    shared_addresses = materialize_for_broadcast(
        intervals.groupBy("addr1").count().filter(F.col("count") >= min_cards)
    )
    payments = transactions.select("transaction_id", "card1", TIME_COLUMN, "addr1")
    payments = materialize(lookup(payments, shared_addresses, ["addr1"], "left_semi"))
    intervals = lookup(intervals, shared_addresses, ["addr1"], "left_semi")
    active_counts = count_active_intervals(
        intervals, payments, ["addr1"], max_age + 1, {"n_open": F.lit(True)}
    )
    own_card_count = F.when(F.col(TIME_COLUMN) <= F.col("last_second"), 1).otherwise(0)
    return (
        lookup(payments, intervals, ["addr1", "card1"])
        .join(
            active_counts.filter(F.col("n_open") >= min_cards), ["addr1", TIME_COLUMN]
        )
        .select(
            "transaction_id",
            "card1",
            TIME_COLUMN,
            "addr1",
            (F.col("n_open") - own_card_count).alias("n_new_cards"),
        )
        .filter(F.col("n_new_cards") >= min_cards)
    )


def detect_repeat_large_purchases(
    transactions: DataFrame, factor: float = 2.0
) -> DataFrame:
    """For each large purchase, count the card's earlier large ones in that category. Repeats make fraud less likely."""
    group_keys = ["card1", "merchant_category"]
    is_large = is_above_average(factor) & F.col("merchant_category").isNotNull()
    large_purchases = materialize(
        enrich_transactions(transactions)
        .filter(is_large)
        .select(*PAYMENT_COLUMNS, "merchant_category")
    )
    aggregations = {
        "n_earlier": (F.sum, F.col("count")),
        "last_time": (F.max, F.col(TIME_COLUMN)),
    }
    history = add_prior_totals(
        large_purchases.groupBy(*group_keys, TIME_COLUMN).count(),
        group_keys,
        aggregations,
    )
    return lookup(large_purchases, history, [*group_keys, TIME_COLUMN]).select(
        *large_purchases.columns,
        F.zeroifnull("n_earlier").alias("n_earlier"),
        (F.col(TIME_COLUMN) - F.col("last_time")).alias("seconds_since_last"),
    )
