"""Parsing of the dashboard's raw feeds into typed records with company names.

Rows are never dropped or deduplicated: unparseable values fall back to a safe default.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline import policy
from tierline.functions import cells
from tierline.functions.frames import aggregate, with_columns
from tierline.functions.numeric import round_half_up
from tierline.operators.configs import SIGNAL_COLUMNS
from tierline.operators.lookup import join_lookup
from tierline.operators.portfolio import SCORECARD_COLUMNS
from tierline.operators.ranking import with_row_number
from tierline.operators.scoring import DECISION_COLUMNS, RISK

LATEST_FEED = "latest"
TREND_FEED = "trend"

UNKNOWN_ID = "unknown"
DEFAULT_CATEGORY = "Demo company"

# Ascending sort key that puts a company's top-ranked score record first.
SCORE_SORT_KEY = "struct(-capital_ready_score, row_no)"

_IDENTITY_COLUMNS = (
    "row_no",
    "company_id",
    "company_name",
    "company_category",
    "company_identity_note",
)
_SCORE_FIELDS = (*_IDENTITY_COLUMNS, "scoring_date", *SCORECARD_COLUMNS, "data_sources")
_FINANCE_NUMBERS = (
    "gross_revenue",
    "net_revenue",
    "mrr",
    "arr",
    "mrr_change_pct",
    "cancellation_rate",
    "active_customers",
    "top_customer_concentration",
)

# Parser for each column, shared by all feeds. Missing names and categories stay null.
_COLUMN_PARSERS = {
    **dict.fromkeys(
        (*SCORECARD_COLUMNS, *SIGNAL_COLUMNS, *_FINANCE_NUMBERS), cells.number
    ),
    **dict.fromkeys(
        ("company_identity_note", "scoring_date", "week_start", "submission_date"),
        cells.text,
    ),
    **dict.fromkeys(("company_name", "company_category"), cells.trimmed),
    "company_id": partial(cells.text, absent=UNKNOWN_ID),
    "sentiment_score": cells.number_or_null,
    "final_tier": cells.tier,
    "final_credit_action": cells.action,
    "data_sources": cells.comma_list,
    "behavioral_consent": cells.flag,
}


def parse_feed(feed: DataFrame, /, **extra_exprs: str) -> DataFrame:
    """Parse a feed's columns into typed values. ``extra_exprs`` are evaluated on the raw values."""
    parse_exprs = {
        name: _COLUMN_PARSERS[name](name)
        for name in feed.columns
        if name in _COLUMN_PARSERS
    }
    return with_columns(feed, **(parse_exprs | extra_exprs))


def build_name_lookup(name_feed: DataFrame) -> DataFrame:
    """Return each company's display name and category from its last row with a non-empty name."""
    columns = ("company_id", "company_name", "company_category")
    trimmed = with_columns(name_feed, **{name: cells.trimmed(name) for name in columns})
    valid_rows = trimmed.filter("company_id != '' AND company_name != ''")
    return aggregate(
        valid_rows.groupBy("company_id"),
        company_name="max_by(company_name, row_no)",
        company_category=f"coalesce(max_by(company_category, row_no), '{DEFAULT_CATEGORY}')",
        row_no="max(row_no)",
    )


def with_names(records: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Add the company name and category from the lookup.

    Fall back to the record's own values, then to the company id and the default category.
    """
    aliased_lookup = name_lookup.selectExpr(
        "company_id",
        "company_name AS listed_name",
        "company_category AS listed_category",
    )
    fallback_name, fallback_category = (
        column if column in records.columns else "NULL"
        for column in ("company_name", "company_category")
    )
    return with_columns(
        join_lookup(records, aliased_lookup, ["company_id"], spread_by=["row_no"]),
        company_name=f"coalesce(listed_name, {fallback_name}, company_id)",
        company_category=f"coalesce(listed_category, {fallback_category}, '{DEFAULT_CATEGORY}')",
    )


def parse_latest_scores(score_feed: DataFrame) -> DataFrame:
    """Parse the latest scores, without joining company names."""
    return parse_feed(score_feed.filter(f"feed = '{LATEST_FEED}'"))


def parse_score_history(score_feed: DataFrame) -> DataFrame:
    """Parse the score history and add trend chart columns, without joining company names."""
    history = parse_feed(
        score_feed.filter(f"feed = '{TREND_FEED}'"),
        week_start=cells.text("coalesce(week_start, scoring_date)"),
    )
    return with_columns(
        history,
        week_label="substring(week_start, 6)",
        risk_percent=round_half_up(f"{RISK} * 100"),
    )


def score_order() -> list:
    """Return the sort keys for the latest scores: score descending, ties broken by file order."""
    return [F.desc("capital_ready_score"), "row_no"]


def scores(score_feed: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Build the latest score records with their ``score_rank``."""
    latest_scores = parse_latest_scores(score_feed)
    # Rank only the sort keys, so the other columns are parsed and shuffled just once.
    sort_keys = latest_scores.select("row_no", "capital_ready_score")
    ranks = with_row_number(sort_keys, "score_rank", score_order())
    records = with_names(latest_scores, name_lookup).selectExpr(*_SCORE_FIELDS)
    return records.join(ranks.select("row_no", "score_rank"), "row_no")


def build_trend_records(score_feed: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Build score history records, numbered per company in week order.

    ``company_id`` can be heavily skewed: rows may be duplicated, and all rows without an id share
    ``UNKNOWN_ID``.
    """
    history = parse_score_history(score_feed)
    order_by = ["week_start", "row_no"]
    points = with_row_number(
        history.select("company_id", *order_by), "point_no", order_by, "company_id"
    )
    records = with_names(history, name_lookup).selectExpr(
        *_SCORE_FIELDS, "week_start", "week_label", "risk_percent"
    )
    return records.join(points.select("row_no", "point_no"), "row_no")


def build_application_records(
    application_feed: DataFrame, score_feed: DataFrame, name_lookup: DataFrame
) -> DataFrame:
    """Build application records with the credit terms of each company's highest latest score.

    An application without a company id gets no score, even if some scores also lack an id.
    """
    terms = "struct(capital_ready_score, final_tier, final_advance_rate)"
    best_scores = aggregate(
        parse_latest_scores(score_feed).groupBy("company_id"),
        score=f"min_by({terms}, {SCORE_SORT_KEY})",
    )
    records = with_names(
        parse_feed(
            application_feed, states_company=f"{cells.text('company_id')} != ''"
        ),
        name_lookup,
    )
    joined = join_lookup(records, best_scores, ["company_id"], spread_by=["row_no"])
    return with_columns(joined, score="if(states_company, score, NULL)").selectExpr(
        *_IDENTITY_COLUMNS,
        "arr",
        "behavioral_consent",
        "submission_date",
        "score IS NOT NULL AS has_score",
        "coalesce(score.capital_ready_score, 0D) AS capital_ready_score",
        f"coalesce(score.final_tier, {policy.WORST_TIER.number}) AS final_tier",
        "coalesce(score.final_advance_rate, 0D) AS final_advance_rate",
    )


def build_behavior_records(signal_feed: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Build records of weekly behaviour signals."""
    return with_names(parse_feed(signal_feed), name_lookup).selectExpr(
        *_IDENTITY_COLUMNS, "week_start", *SIGNAL_COLUMNS, "data_sources"
    )


def build_finance_records(finance_feed: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Build records of weekly financial metrics."""
    return with_names(parse_feed(finance_feed), name_lookup).selectExpr(
        *_IDENTITY_COLUMNS, "week_start", *_FINANCE_NUMBERS, *DECISION_COLUMNS
    )
