"""Tests comparing per-card window computations with brute-force results, on data with many ties and boundary cases."""

import random
import statistics

import pytest

from tests.support import assert_close, make_transactions, collect_sorted_rows
from txnrisk.operators import attributes, behavior, patterns
from txnrisk.sources.scratch import materialize

TIME, AMOUNT = "transaction_dt", "transaction_amt"


def random_rows():
    rng = random.Random(5)
    for transaction_id in range(400):
        card = rng.choice([1, 2, rng.randrange(3, 40)])
        yield {
            "transaction_id": transaction_id,
            "card1": card,
            TIME: rng.randrange(-40, 40) + rng.choice([0, 0, 86_400, 500_000]),
            AMOUNT: (
                0.1 if card == 2 else rng.choice([1.0, 4.999, 5.0, 100.0, 100.5, 900.0])
            ),
            "addr1": rng.choice([None, 1, 2, rng.randrange(3, 30)]),
            "p_emaildomain": rng.choice([None, "", "a", "A", "a "]),
            "merchant_category": rng.choice([None, "books", "fuel"]),
        }


ROWS = list(random_rows())
FIRST_SEEN_BY_CARD = {
    row["card1"]: row[TIME] for row in sorted(ROWS, key=lambda row: -row[TIME])
}

with_and_without_hot_cards = pytest.mark.parametrize("busy_rows", [4, 1000])


@pytest.fixture(scope="module")
def transactions(spark):
    return materialize(make_transactions(spark, ROWS))


def rows_in_window(row, seconds, rows=ROWS):
    return [
        other
        for other in rows
        if other["card1"] == row["card1"] and 0 <= row[TIME] - other[TIME] <= seconds
    ]


def prior_rows(row, rows=ROWS):
    return [
        other
        for other in rows
        if other["card1"] == row["card1"] and other[TIME] < row[TIME]
    ]


def amounts(rows):
    return [row[AMOUNT] for row in rows]


def burst_counts(seconds):
    small_txns = [row for row in ROWS if row[AMOUNT] < 5]
    return {
        row["transaction_id"]: n
        for row in small_txns
        if (n := len(rows_in_window(row, seconds, small_txns))) >= 3
    }


@with_and_without_hot_cards
def test_point_in_time_features(transactions, busy_rows):
    def compute_expected(row):
        prior_amounts = amounts(prior_rows(row))
        return (
            len(prior_amounts),
            statistics.mean(prior_amounts) if prior_amounts else None,
            statistics.stdev(prior_amounts) if prior_amounts[1:] else None,
        )

    result = behavior.point_in_time_features(transactions, busy_rows)
    actual = collect_sorted_rows(
        result, "transaction_id", "prior_count", "prior_avg_amt", "prior_stddev_amt"
    )
    assert_close([row[1:] for row in actual], [compute_expected(row) for row in ROWS])
    assert {row[3] for row in actual if ROWS[row[0]]["card1"] == 2} == {None, 0.0}


@with_and_without_hot_cards
def test_rolling_card_behavior(transactions, busy_rows):
    def compute_expected(row, seconds):
        return len(rows_in_window(row, seconds)), statistics.mean(
            amounts(rows_in_window(row, seconds))
        )

    result = behavior.rolling_card_behavior(
        transactions, {"now": 0, "long": 9}, busy_rows
    )
    actual = collect_sorted_rows(
        result,
        "transaction_id",
        "now_count",
        "now_avg_amt",
        "long_count",
        "long_avg_amt",
    )
    assert_close(
        [row[1:] for row in actual],
        [(*compute_expected(row, 0), *compute_expected(row, 9)) for row in ROWS],
    )


def test_rolling_average_keeps_precision_after_large_amount_leaves_window(spark):
    df = make_transactions(spark, [{TIME: 0, AMOUNT: 1e18}, {TIME: 10, AMOUNT: 0.25}])
    result = behavior.rolling_card_behavior(df, {"w": 9}, busy_rows=0)
    assert collect_sorted_rows(result, TIME, "w_avg_amt") == [(0, 1e18), (10, 0.25)]


@with_and_without_hot_cards
def test_attribute_fanout(transactions, busy_rows):
    def compute_expected(row):
        return [
            len({other[name] for other in rows_in_window(row, 7)} - {None})
            for name in attributes.FANOUT_COUNTS.values()
        ]

    result = attributes.with_attribute_fanout(transactions, 7, busy_rows=busy_rows)
    actual = collect_sorted_rows(result, "transaction_id", *attributes.FANOUT_COUNTS)
    assert actual == [(row["transaction_id"], *compute_expected(row)) for row in ROWS]


def test_novel_attributes(transactions):
    expected = [
        (row["transaction_id"], name, str(row[name]))
        for row in ROWS
        for name in ("addr1", "p_emaildomain")
        if row[name] is not None
        and prior_rows(row)
        and all(other[name] != row[name] for other in prior_rows(row))
    ]
    assert (
        collect_sorted_rows(
            attributes.find_novel_attributes(transactions),
            "transaction_id",
            *attributes.ATTRIBUTE_KEY,
        )
        == expected
    )


def test_merged_moments_match_full_dataset_statistics(transactions):
    first, second = (
        behavior.card_moments(transactions.filter(f"transaction_id % 2 = {parity}"))
        for parity in (0, 1)
    )
    merged = collect_sorted_rows(
        behavior.behavior_from_moments(behavior.merge_moments(first, second))
    )
    amounts_by_card = [
        amounts(row for row in ROWS if row["card1"] == card) for card, *_ in merged
    ]
    expected = [
        (
            len(values),
            statistics.mean(values),
            statistics.stdev(values) if values[1:] else None,
        )
        for values in amounts_by_card
    ]
    assert_close([row[1:] for row in merged], expected)
    assert merged[1][3] == 0.0


def test_small_amount_bursts(transactions, as_if_large):
    actual = collect_sorted_rows(
        patterns.detect_small_amount_bursts(transactions, seconds=6),
        "transaction_id",
        "small_count",
    )
    assert actual == list(burst_counts(6).items())


def test_burst_window_bounds_are_inclusive(spark):
    times = {1: (0, 300, 600), 2: (0, 300, 601), 3: (9, 9, 9)}
    df = make_transactions(
        spark,
        [
            {"card1": card, TIME: time, AMOUNT: 1.0}
            for card in times
            for time in times[card]
        ],
    )
    assert collect_sorted_rows(
        patterns.detect_small_amount_bursts(df), "card1", TIME
    ) == [(1, 600), (3, 9), (3, 9), (3, 9)]


def test_probe_then_purchase(transactions):
    bursts = [ROWS[transaction_id] for transaction_id in burst_counts(6)]
    gaps = {
        row["transaction_id"]: row[TIME]
        - max(burst[TIME] for burst in prior_rows(row, bursts))
        for row in ROWS
        if row[AMOUNT] > 100 and prior_rows(row, bursts)
    }
    probes = patterns.detect_small_amount_bursts(transactions, seconds=6)
    result = patterns.probe_then_purchase(transactions, probes, seconds=4)
    assert {4, 5} <= set(gaps.values())
    assert collect_sorted_rows(result, "transaction_id", "seconds_since_burst") == [
        item for item in gaps.items() if item[1] <= 4
    ]


def test_shared_address_new_cards(transactions):
    def count_new_cards(row):
        cards_at_address = {
            other["card1"]
            for other in ROWS
            if other["addr1"] == row["addr1"] and other[TIME] <= row[TIME]
        }
        return sum(
            row[TIME] - FIRST_SEEN_BY_CARD[card] <= 20
            for card in cards_at_address - {row["card1"]}
        )

    expected = [
        (row["transaction_id"], count_new_cards(row))
        for row in ROWS
        if row["addr1"] and count_new_cards(row) >= 3
    ]
    assert expected
    result = patterns.shared_address_new_cards(transactions, max_age=20)
    assert collect_sorted_rows(result, "transaction_id", "n_new_cards") == expected


def test_repeat_large_purchases(transactions):
    means = {
        card: statistics.mean(amounts(row for row in ROWS if row["card1"] == card))
        for card in FIRST_SEEN_BY_CARD
    }
    large_txns = [
        row
        for row in ROWS
        if row[AMOUNT] > 2 * means[row["card1"]] and row["merchant_category"]
    ]

    def compute_expected(row):
        times = [
            other[TIME]
            for other in prior_rows(row, large_txns)
            if other["merchant_category"] == row["merchant_category"]
        ]
        return (
            row["transaction_id"],
            len(times),
            row[TIME] - max(times) if times else None,
        )

    actual = collect_sorted_rows(
        patterns.detect_repeat_large_purchases(transactions),
        "transaction_id",
        "n_earlier",
        "seconds_since_last",
    )
    assert actual == [compute_expected(row) for row in large_txns]


def test_thresholds_are_exclusive(spark):
    amounts_by_card = {
        1: [10.0] * 9 + [1000.0],
        2: [10.0] * 10 + [1000.0],
        3: [0.1, 0.1, 0.4],
        4: [10.0, 10.0, 41.0],
    }
    df = make_transactions(
        spark,
        [
            {"card1": card, AMOUNT: amount}
            for card in amounts_by_card
            for amount in amounts_by_card[card]
        ],
    )
    enriched = behavior.enrich_transactions(df)
    assert collect_sorted_rows(patterns.detect_amount_outliers(enriched), "card1") == [
        (2,)
    ]
    assert collect_sorted_rows(
        enriched.filter(behavior.is_above_average()), "card1"
    ) == [(1,), (2,), (4,)]


def test_ring_escalation_requires_link_to_another_tested_card(spark):
    card_attributes = [
        (1, 10, None),
        (2, 10, "d"),
        (3, 20, None),
        (4, 20, None),
        (5, None, "d"),
    ]
    df = make_transactions(
        spark,
        [
            {"card1": card, "addr1": address, "device_id": device}
            for card, address, device in card_attributes
        ],
    )
    escalated = patterns.ring_escalation(df.filter("card1 != 4"), df)
    expected = [(1, True, False), (2, True, True), (5, False, True)]
    assert (
        collect_sorted_rows(escalated, "card1", "shares_address", "shares_device")
        == expected
    )
