"""Arithmetic that handles nulls, NaN, infinities and zero divisors, with or without ANSI mode."""

import math
from collections.abc import Mapping

from tierline import policy


def double(number: float) -> str:
    """Format a number as a double literal. Without the suffix, Spark parses it as a decimal."""
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, preserving infinities."""
    return f"nanvl({value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if either operand is null or the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clip(value: str, low: float, high: float) -> str:
    """Clip a non-null value to ``[low, high]``."""
    return f"least(greatest({value}, {double(low)}), {double(high)})"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Compute the weighted sum of the named columns."""
    return (
        "("
        + " + ".join(f"{double(weight)} * {name}" for name, weight in weights.items())
        + ")"
    )


def relative_change(value: str, base: str) -> str:
    """Compute ``value / base - 1``, returning null if the base is 0.

    Subtracting first leaves a single rounding step for integers, so a drop from 100 to 95
    matches the threshold -0.05 exactly instead of missing it by a floating-point error.
    """
    return f"try_divide({value} - {base}, {base})"


def trend_change(value: str, base: str) -> str:
    """Compute relative change as a model feature: 0 if undefined, and clipped to policy limits."""
    return clip(
        f"coalesce({nan_to_null(relative_change(value, base))}, 0D)",
        *policy.CHANGE_LIMITS,
    )


def to_cents(amount: str) -> str:
    """Convert an amount to whole cents, so floating-point error does not affect comparisons."""
    return f"rint({amount} * 100)"


def from_cents(exact_cents: str) -> str:
    """Convert an exact decimal number of cents to a monetary amount."""
    return f"(double({exact_cents}) / 100)"


def round_score(score: str) -> str:
    """Round a score to two decimal places using half-even rounding."""
    return f"(rint({score} * 100) / 100)"


def round_half_up(value: str) -> str:
    """Round to the nearest integer, ties toward +infinity. Returns a double to avoid overflow."""
    return f"(rint({value}) + if(({value}) - rint({value}) = 0.5D, 1D, 0D))"


def round_money(amount: str) -> str:
    """Round an amount to the nearest cent, ties toward +infinity."""
    return f"({round_half_up(f'({amount}) * 100')} / 100)"
