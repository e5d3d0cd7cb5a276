"""Input table schemas: column names, data types and optional columns."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing all missing required columns, if there are any."""
    available_columns = set(actual_columns)
    missing = [name for name in required_columns if name not in available_columns]
    if missing:
        raise MissingColumnsError(source, missing)


@dataclass(frozen=True)
class Table:
    """An input table's name and schema. Missing optional columns are read as null."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def requiring(self, *names: str) -> "Table":
        """Return a copy with the given optional columns marked as required."""
        return replace(
            self, optional=tuple(name for name in self.optional if name not in names)
        )


def _build_text_table(name: str, *text_columns: str, **metadata_columns: str) -> Table:
    """Build a text file schema with a row number, metadata columns and optional string columns."""
    return Table(
        name,
        {
            "row_no": "bigint",
            **metadata_columns,
            **dict.fromkeys(text_columns, "string"),
        },
        text_columns,
    )


INVOICE_LINES = Table(
    "invoice_lines",
    {
        "invoice_no": "string",
        "company_id": "string",
        "customer_id": "bigint",
        "description": "string",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
        "invoice_date": "string",
        "country": "string",
        "loaded_at": "timestamp_ntz",
    },
    optional=("description", "country", "loaded_at"),
)

# Invoice lines from a single seller, which have no borrower IDs.
LEDGER = replace(INVOICE_LINES, optional=("company_id", "description", "loaded_at"))

PRODUCT_EVENTS = Table(
    "product_events",
    {
        "event_id": "bigint",
        "company_id": "string",
        "user_id": "string",
        "event_name": "string",
        "event_time": "string",
        "duration_seconds": "double",
        "received_at": "timestamp_ntz",
    },
    optional=("event_id", "duration_seconds", "received_at"),
)

VENDOR_EXPORTS = Table(
    "vendor_exports",
    {
        "line_id": "bigint",
        "company_id": "string",
        "vendor": "string",
        "payload": "string",
        "landed_at": "timestamp_ntz",
    },
    optional=("landed_at",),
)

CONNECTOR_CONFIGS = Table(
    "connector_configs",
    {
        "config_id": "bigint",
        "company_id": "string",
        "analytics_sources": "array<string>",
        "mixpanel": (
            "struct<session_start_event: string, session_end_event: string,"
            " accepted_output_events: array<string>, rejected_output_events: array<string>,"
            " duration_property: string>"
        ),
        "amplitude": (
            "struct<active_user_event: string, session_event: string, champion_user_rule: string>"
        ),
        "output_contract": "array<string>",
    },
)

SUPPORT_TICKETS = Table(
    "support_tickets",
    {
        "ticket_id": "bigint",
        "company_id": "string",
        "opened_at": "timestamp_ntz",
        "frustration": "int",
        "subject": "string",
    },
    optional=("subject",),
)

WEEKLY_REPORTS = Table(
    "weekly_reports",
    {
        "company_id": "string",
        "week_start": "date",
        "company_segment": "string",
        "mrr": "double",
        "mrr_change_pct": "double",
        "gross_revenue": "double",
        "net_revenue": "double",
        "cancellation_amount": "double",
        "cancellation_rate": "double",
        "top_customer_concentration": "double",
        "active_customers": "bigint",
        "active_customer_change_pct": "double",
        "invoice_count": "bigint",
        "acceptance_rate": "double",
        "session_count": "bigint",
        "active_users": "bigint",
        "events_per_session": "double",
        "session_duration_change_pct": "double",
        "champion_user_rate": "double",
        "frustration_score": "double",
        "support_ticket_count": "bigint",
        "bad_outcome_4w": "boolean",
        "bad_outcome_8w": "boolean",
        "bad_outcome_12w": "boolean",
    },
)

# Output schema of the dataset jobs: labels are 0 or 1, each with an availability flag. Proxy
# company datasets have no segment or behavioral columns. Of the labels, only 8-week is required.
WEEKLY_DATASET = Table(
    "weekly_dataset",
    {
        **WEEKLY_REPORTS.columns,
        "bad_outcome_4w": "int",
        "bad_outcome_8w": "int",
        "bad_outcome_12w": "int",
        "label_available_4w": "boolean",
        "label_available_8w": "boolean",
        "label_available_12w": "boolean",
    },
    optional=(
        "bad_outcome_4w",
        "bad_outcome_12w",
        "label_available_4w",
        "label_available_12w",
        "company_segment",
        "acceptance_rate",
        "session_count",
        "active_users",
        "events_per_session",
        "session_duration_change_pct",
        "champion_user_rate",
        "frustration_score",
        "support_ticket_count",
    ),
)

MODEL_TERMS = Table(
    "model_terms",
    {
        "term": "string",
        "fill_value": "double",
        "center": "double",
        "spread": "double",
        "weight": "double",
    },
)

COMPANY_NAMES = _build_text_table(
    "company_names",
    "company_id",
    "company_name",
    "company_category",
    "company_segment",
    "note",
)

SCORE_FEED = _build_text_table(
    "score_feed",
    "company_id",
    "company_name",
    "company_category",
    "company_identity_note",
    "scoring_date",
    "week_start",
    "capital_ready_score",
    "final_tier",
    "final_credit_action",
    "final_advance_rate",
    "composite_risk_score_legacy",
    "ml_bad_outcome_probability_8w",
    "output_acceptance_score",
    "engagement_score",
    "retention_score",
    "concentration_score",
    "sentiment_score",
    "arr",
    "mrr",
    "advance_rate_applied",
    "data_sources",
    feed="string",
)

SIGNAL_FEED = _build_text_table(
    "signal_feed",
    "company_id",
    "company_identity_note",
    "week_start",
    "acceptance_rate",
    "session_count",
    "session_duration_change_pct",
    "active_users",
    "events_per_session",
    "champion_user_rate",
    "data_sources",
)

FINANCE_FEED = _build_text_table(
    "finance_feed",
    "company_id",
    "company_identity_note",
    "week_start",
    "gross_revenue",
    "net_revenue",
    "mrr",
    "arr",
    "mrr_change_pct",
    "cancellation_rate",
    "active_customers",
    "top_customer_concentration",
    "capital_ready_score",
    "final_tier",
    "final_credit_action",
    "final_advance_rate",
)

# Tax IDs and emails are deliberately excluded from the schema so no job can pass them downstream.
APPLICATION_FEED = _build_text_table(
    "application_feed",
    "company_id",
    "company_name",
    "company_identity_note",
    "arr",
    "behavioral_consent",
    "submission_date",
)
