"""The lending policy: every threshold, weight and rate that a credit decision depends on."""

from typing import NamedTuple


class Tier(NamedTuple):
    """A credit tier and its lending terms."""

    number: int
    min_score: float
    action: str
    advance_rate: float


class ScoreBand(NamedTuple):
    """The three scoring thresholds for a weekly measure, ordered from most to least strict."""

    measure: str
    edges: tuple[float, float, float]
    higher_is_better: bool = True


# Credit tiers, best first. The last is also the fallback for rows that cannot be scored.
TIERS = (
    Tier(1, 85.0, "Advance eligible", 0.875),
    Tier(2, 70.0, "Monitor", 0.75),
    Tier(3, 55.0, "Review", 0.575),
    Tier(4, 0.0, "Declined", 0.0),
)
WORST_TIER = TIERS[-1]

# Points for meeting a band's first, second or third threshold, and for meeting none.
THRESHOLD_POINTS = (92.0, 75.0, 45.0)
FLOOR_POINTS = 18.0

# Score bands for each signal, keyed by output score column.
BANDS = {
    "output_acceptance_score": ScoreBand("acceptance_rate", (0.70, 0.60, 0.45)),
    "engagement_score": ScoreBand("session_duration_change_pct", (0.0, -0.05, -0.20)),
    "sentiment_score": ScoreBand(
        "frustration_score", (5.0, 10.0, 20.0), higher_is_better=False
    ),
    "champion_user_score": ScoreBand("champion_user_rate", (0.40, 0.25, 0.10)),
    "mrr_trend_score": ScoreBand("mrr_change_pct", (0.0, -0.05, -0.20)),
    "concentration_score": ScoreBand(
        "top_customer_concentration", (0.20, 0.35, 0.50), higher_is_better=False
    ),
}

# Composite score weights. The model's share of the blended score is 100 - RULE_WEIGHT_PCT.
RETENTION_WEIGHTS = {"champion_user_score": 0.65, "mrr_trend_score": 0.35}
RULE_SCORE_WEIGHTS = {
    "output_acceptance_score": 0.25,
    "engagement_score": 0.20,
    "retention_score": 0.20,
    "sentiment_score": 0.20,
    "concentration_score": 0.15,
}
RULE_WEIGHT_PCT = 65

# Revenue run rate and trends.
WEEKS_PER_MONTH = 4.345
TREND_WEEKS = 4
CHANGE_LIMITS = (-1.0, 3.0)

# Horizons and thresholds for bad outcome labels, and the minimum MRR for training data.
HORIZONS = (4, 8, 12)
PRIMARY_HORIZON = 8
REVENUE_DECLINE_THRESHOLD = -0.15
CUSTOMER_DECLINE_THRESHOLD = -0.20
CANCELLATION_RATE_THRESHOLD = 0.12
MIN_LABELLED_MRR = 50.0

# Financial pressure: weights of the current stress indicators, and the start and range of the
# revenue decline used to scale the forward-looking component.
PRESSURE_WEIGHTS = {
    "cancellation_rate": 0.45,
    "top_customer_concentration": 0.35,
    "mrr_fall": 0.20,
}
PRESSURE_DECLINE_START = 0.08
PRESSURE_DECLINE_RANGE = 0.35

# Advance rates quoted to an applicant without and with behavioural data.
RATE_WITHOUT_BEHAVIORAL = 0.575
RATE_WITH_BEHAVIORAL = 0.875

# Minimum score for each colour; anything lower is red.
SCORE_COLOR_THRESHOLDS = {"green": 85.0, "amber": 55.0}
