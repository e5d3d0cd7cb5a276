"""SQL expressions for the lending policy: points, tiers, terms and advances."""

from collections.abc import Iterable

from tierline import policy
from tierline.functions.numeric import double, is_finite, nan_to_null, round_money


def _case_when(cases: Iterable[tuple[str, str]], otherwise: str) -> str:
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END"


def band_points(band: policy.ScoreBand) -> str:
    """Return the points for the first threshold the metric meets. Null and NaN get floor points."""
    metric = nan_to_null(band.measure)
    operator = ">=" if band.higher_is_better else "<="
    cases = (
        (f"{metric} {operator} {double(threshold)}", double(points))
        for threshold, points in zip(band.edges, policy.THRESHOLD_POINTS, strict=True)
    )
    return _case_when(cases, double(policy.FLOOR_POINTS))


def score_to_tier(score: str) -> str:
    """Map a score to the best tier whose minimum score it meets."""
    cases = (
        (f"{nan_to_null(score)} >= {double(tier.min_score)}", str(tier.number))
        for tier in policy.TIERS[:-1]
    )
    return _case_when(cases, str(policy.WORST_TIER.number))


def tier_to_action(tier_number: str) -> str:
    """Map a tier to its credit action."""
    cases = (
        (f"{tier_number} = {tier.number}", f"'{tier.action}'")
        for tier in policy.TIERS[:-1]
    )
    return _case_when(cases, f"'{policy.WORST_TIER.action}'")


def tier_to_advance_rate(tier_number: str) -> str:
    """Map a tier to its advance rate, as a fraction of six months' revenue."""
    cases = (
        (f"{tier_number} = {tier.number}", double(tier.advance_rate))
        for tier in policy.TIERS[:-1]
    )
    return _case_when(cases, double(policy.WORST_TIER.advance_rate))


def advance_amount(arr: str, rate: str) -> str:
    """Compute ``arr / 2 * rate`` rounded to cents, or 0 unless both are positive and finite."""
    is_valid = " AND ".join(
        f"{value} > 0 AND {is_finite(value)}" for value in (arr, rate)
    )
    return f"if({is_valid}, {round_money(f'{arr} / 2 * {rate}')}, 0D)"


def score_to_colour(score: str) -> str:
    """Map a score to its display colour."""
    cases = (
        (f"{nan_to_null(score)} >= {double(min_score)}", f"'{colour}'")
        for colour, min_score in policy.SCORE_COLOR_THRESHOLDS.items()
    )
    return _case_when(cases, "'red'")
