"""Dashboard queries: summaries, recommendations, offers, search results and scorecards."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline import policy
from tierline.functions import credit
from tierline.functions.frames import aggregate, with_columns
from tierline.functions.numeric import double, safe_divide, round_money
from tierline.operators.ranking import with_row_number
from tierline.operators.records import SCORE_SORT_KEY, score_order
from tierline.operators.scoring import DECISION_COLUMNS, RISK

ALL_ACTIONS = "All"
QUEUE_PREVIEW = 5
SIGNAL_PREVIEW = 4
SHORTLIST_SIZE = 12

# The signals in display order: source column, key and label.
SIGNALS = (
    ("output_acceptance_score", "outputAcceptance", "Output acceptance"),
    ("engagement_score", "engagement", "Engagement"),
    ("retention_score", "retention", "Retention"),
    ("concentration_score", "concentration", "Concentration"),
    ("sentiment_score", "sentiment", "Sentiment"),
)

SORT_COLUMNS = {
    "name": "company_name",
    "score": "capital_ready_score",
    "tier": "final_tier",
    "action": "final_credit_action",
    "arr": "arr",
    "mrr": "mrr",
    "risk": RISK,
}
_SEARCHED_COLUMNS = (
    "company_name",
    "company_category",
    "company_id",
    "final_credit_action",
)

_SIGNAL_ARRAY = "array({})".format(
    ", ".join(
        f"struct({column} AS signal_value, {number} AS signal_no,"
        f" '{key}' AS signal_key, '{label}' AS signal_label)"
        for number, (column, key, label) in enumerate(SIGNALS, start=1)
    )
)


def summarise_scores(latest_scores: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate the latest scores into one row of totals and counts by action and tier."""
    action_entries = (
        f"'{t.action}', count_if(final_credit_action = '{t.action}')"
        for t in policy.TIERS
    )
    tier_entries = (
        f"'{t.number}', count_if(final_tier = {t.number})" for t in policy.TIERS
    )
    return aggregate(
        latest_scores,
        company_count="count(*)",
        average_capital_ready_score="coalesce(avg(capital_ready_score), 0D)",
        total_arr="coalesce(sum(arr), 0D)",
        total_mrr="coalesce(sum(mrr), 0D)",
        action_counts=f"map({', '.join(action_entries)})",
        tier_counts=f"map({', '.join(tier_entries)})",
        **extra_aggs,
    )


def count_by_action_and_tier(latest_scores: DataFrame) -> DataFrame:
    """Unpivot the counts from ``summarise_scores`` into rows. Unknown actions are omitted."""
    dimensions = summarise_scores(latest_scores).selectExpr(
        "stack(2, 'action', action_counts, 'tier', tier_counts) AS (dimension, counts)"
    )
    return dimensions.selectExpr(
        "dimension", "explode(counts) AS (label, company_count)"
    )


def explode_signals(latest_scores: DataFrame) -> DataFrame:
    """Explode each score into five labelled rows, one per signal."""
    return latest_scores.selectExpr(
        "row_no", "company_id", f"inline({_SIGNAL_ARRAY})"
    ).selectExpr(
        "row_no",
        "company_id",
        "signal_no",
        "signal_key",
        "signal_label",
        "signal_value",
    )


def with_weakest_signals(latest_scores: DataFrame, count: int = 2) -> DataFrame:
    """Add the ``weakest`` non-null signals (ties in display order) and a recommendation on them."""
    non_null_signals = (
        f"filter({_SIGNAL_ARRAY}, signal -> signal.signal_value IS NOT NULL)"
    )
    branches = " ".join(
        f"WHEN '{label}' THEN '{label.lower()}'" for _, _, label in SIGNALS
    )
    lowercase_labels = (
        f"transform(weakest.signal_label, label -> CASE label {branches} END)"
    )
    joined_labels = f"array_join({lowercase_labels}, ' and ')"
    return with_columns(
        with_columns(
            latest_scores, weakest=f"slice(sort_array({non_null_signals}), 1, {count})"
        ),
        recommendation=f"concat('Improve ', {joined_labels}, ' to move closer to Tier 1 terms.')",
    )


def with_offer(latest_scores: DataFrame) -> DataFrame:
    """Add the advance amount, the potential lift from behavioural data, and the score colour."""
    offers = with_columns(
        latest_scores,
        advance_amount=credit.advance_amount("arr", "final_advance_rate"),
        without_behavioral=credit.advance_amount(
            "arr", double(policy.RATE_WITHOUT_BEHAVIORAL)
        ),
        with_behavioral=credit.advance_amount(
            "arr", double(policy.RATE_WITH_BEHAVIORAL)
        ),
    )
    return with_columns(
        offers,
        lift=round_money("with_behavioral - without_behavioral"),
        score_tone=credit.score_to_colour("capital_ready_score"),
    )


@dataclass(frozen=True)
class Search:
    """Search parameters: case-insensitive query text, credit action filter and sort order."""

    text: str = ""
    action: str = ALL_ACTIONS
    sort_by: str = "score"
    descending: bool = False

    def __post_init__(self) -> None:
        if self.sort_by not in SORT_COLUMNS:
            raise ValueError(
                f"cannot sort by {self.sort_by!r}; use {', '.join(SORT_COLUMNS)}"
            )

    def matches(self) -> Column:
        query = F.lower(F.lit(self.text.strip()))
        text_match = reduce(
            or_, (F.contains(F.lower(name), query) for name in _SEARCHED_COLUMNS)
        )
        if self.action == ALL_ACTIONS:
            return text_match
        return text_match & (F.col("final_credit_action") == self.action)


def run_searches(named_scores: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Run all searches on the latest scores with company names, using one scan and one ranking.

    ``search_no`` and ``result_no`` are 1-based. Ties are broken by ``score_order``.
    """
    indexed_searches = list(enumerate(searches, start=1))
    search_ids = F.array(
        *(F.when(search.matches(), search_no) for search_no, search in indexed_searches)
    )
    output_cols = ["row_no", "company_id", "company_name", "company_category"]
    output_cols += [
        column for column in SORT_COLUMNS.values() if column not in output_cols
    ]
    matches = named_scores.select(
        F.explode(search_ids).alias("search_no"), *output_cols
    ).filter("search_no > 0")

    def sort_key(search_no: int, search: Search) -> Column:
        key = F.expr(
            f"if(search_no = {search_no}, {SORT_COLUMNS[search.sort_by]}, NULL)"
        )
        return key.desc() if search.descending else key

    sort_keys = [
        *(sort_key(search_no, search) for search_no, search in indexed_searches),
        *score_order(),
    ]
    results = with_row_number(matches, "result_no", sort_keys, within="search_no")
    return results.selectExpr("search_no", "result_no", *output_cols)


def build_scorecards(named_scores: DataFrame, history: DataFrame) -> DataFrame:
    """Return each scored company's top-ranked latest record and its history as parallel arrays."""
    fields = ("row_no", "company_name", "company_category", *DECISION_COLUMNS)
    top_records = aggregate(
        named_scores.groupBy("company_id"),
        record=f"min_by(struct({', '.join(fields)}), {SCORE_SORT_KEY})",
    )
    point_sql = (
        "struct(week_start, row_no, week_label, capital_ready_score, risk_percent)"
    )
    trends = aggregate(
        history.groupBy("company_id"), points=f"sort_array(collect_list({point_sql}))"
    )
    return top_records.join(trends, "company_id", "left").selectExpr(
        "company_id",
        "record.*",
        "coalesce(points.week_label, array()) AS trend_weeks",
        "coalesce(points.capital_ready_score, array()) AS trend_scores",
        "coalesce(points.risk_percent, array()) AS trend_risk_percents",
    )


def _first_company_ids(records: DataFrame, count: int) -> Column:
    first_rows = records.select("row_no", "company_id").orderBy("row_no").limit(count)
    ids_sql = "sort_array(collect_list(struct(row_no, company_id))).company_id"
    return first_rows.selectExpr(ids_sql).scalar()


def summarise_applications(
    applications: DataFrame, preview_size: int = QUEUE_PREVIEW
) -> DataFrame:
    """Summarise applications in one row: consent, mean reported ARR and the first applicants."""
    totals = aggregate(
        applications,
        applications="count(*)",
        consenting="count_if(behavioral_consent)",
        consent_rate=safe_divide("count_if(behavioral_consent)", "count(*)"),
        average_arr="coalesce(avg(arr), 0D)",
    )
    return totals.withColumn(
        "first_company_ids", _first_company_ids(applications, preview_size)
    )


def summarise_signals(
    signals: DataFrame, preview_size: int = SIGNAL_PREVIEW
) -> DataFrame:
    """Summarise weekly signals in one row: count, mean acceptance rate and first company IDs."""
    totals = aggregate(
        signals,
        behavioral_rows="count(*)",
        average_acceptance_rate="coalesce(avg(acceptance_rate), 0D)",
    )
    return totals.withColumn(
        "first_company_ids", _first_company_ids(signals, preview_size)
    )


def build_shortlist(applications: DataFrame, size: int = SHORTLIST_SIZE) -> DataFrame:
    """Return the top applicants, each with its latest application and its rank in ``place``."""
    identity_cols = ("row_no", "company_name")
    detail_cols = ("arr", "behavioral_consent", "submission_date")
    decision_cols = ("capital_ready_score", "final_tier", "final_advance_rate")
    applicants = aggregate(
        applications.filter("has_score").groupBy("company_id"),
        **{name: f"max_by({name}, row_no)" for name in identity_cols},
        applications="count(*)",
        **{name: f"max_by({name}, row_no)" for name in (*detail_cols, *decision_cols)},
    )
    sort_key = "struct(final_tier, -capital_ready_score, company_id)"
    top_applicants = applicants.orderBy(F.expr(sort_key)).limit(size)
    entry_sql = f"struct({sort_key}, struct(*) AS row)"
    sorted_entries = aggregate(
        top_applicants, entries=f"sort_array(collect_list({entry_sql}))"
    )
    return sorted_entries.selectExpr("posexplode(entries.row)").selectExpr(
        "pos + 1 AS place", "col.*"
    )
