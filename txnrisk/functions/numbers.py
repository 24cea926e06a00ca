"""Comparisons and formatting for floating-point amounts and scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinities. Spark orders NaN above infinity, so one comparison is enough."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def exceeds(value: Column, threshold: Column) -> Column:
    """Check whether a value exceeds a positive threshold, with a tolerance for rounding error from summation order."""
    return F.coalesce(value > threshold * (1 + RELATIVE_TOLERANCE), F.lit(False))


def format_amount(amount: Column | str) -> Column:
    """Format an amount to two decimals. Round to six first so floating-point error cannot affect half-cent rounding."""
    return F.format_string("%.2f", F.round(F.round(amount, 6), 2))
