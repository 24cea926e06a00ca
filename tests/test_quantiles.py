"""Tests for computing exact quantiles without a full sort."""

import bisect
import random

import pytest

from tests.support import collect_sorted_rows
from txnrisk.operators.ordering import compute_quantile_boundaries


@pytest.mark.parametrize("n_parts", [2, 32])
def test_quantile_boundaries_match_full_sort(spark, n_parts):
    rng = random.Random(0)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)
        ],
        "narrow": [1000 + rng.random() for _ in range(500)],
        "tied": [0.0] * 300
        + [-0.0] * 10
        + [float(rng.randrange(-5, 20)) for _ in range(200)],
        "constant": [7.0] * 50,
        "few": [1.0, 1.0001, 3.0],
    }
    expected = {}
    for name, values in groups.items():
        values = sorted(values)
        for value in values:
            expected.setdefault(
                (name, bisect.bisect_left(values, value) * n_parts // len(values)),
                value,
            )

    rows = [(name, value) for name, values in groups.items() for value in values]
    boundaries_df = compute_quantile_boundaries(
        spark.createDataFrame(rows, "name string, x double").coalesce(2),
        ["name"],
        "x",
        n_parts,
    )
    assert collect_sorted_rows(boundaries_df) == sorted(
        (name, bucket, value) for (name, bucket), value in expected.items() if bucket
    )
