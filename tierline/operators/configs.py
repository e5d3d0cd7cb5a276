"""Per-company connector settings: event name mappings and output contracts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tierline.functions.frames import aggregate, with_columns
from tierline.operators.lookup import join_lookup
from tierline.operators.weeks import COMPANY_WEEK

SIGNAL_COLUMNS = (
    "acceptance_rate",
    "session_count",
    "session_duration_change_pct",
    "active_users",
    "events_per_session",
    "champion_user_rate",
)
DELIVERED_FIELDS = (*COMPANY_WEEK, *SIGNAL_COLUMNS)

UNKNOWN_COMPANY = "unknown_company"
_MAX_INT32 = 2**31 - 1


def _string_array_sql(values: Iterable[str]) -> str:
    return (
        "CAST(array("
        + ", ".join(f"'{value}'" for value in values)
        + ") AS array<string>)"
    )


# Defaults used when a company has no config or its config omits a field.
DEFAULTS = {
    "analytics_sources": _string_array_sql([]),
    "session_start_event": "'session_start'",
    "session_end_event": "string(NULL)",
    "accepted_output_events": _string_array_sql([]),
    "rejected_output_events": _string_array_sql([]),
    "duration_property": "'duration_seconds'",
    "active_user_event": "'_active'",
    "champion_min_sessions": "3",
    "output_contract": _string_array_sql(DELIVERED_FIELDS),
}

_RULE_DIGITS = "regexp_extract(amplitude.champion_user_rule, '[0-9]+', 0)"

# SQL expressions that extract each setting from a config; null if it is unset.
_CONFIGURED_SETTINGS = {
    "analytics_sources": "array_compact(analytics_sources)",
    "session_start_event": (
        "coalesce(nullif(mixpanel.session_start_event, ''), nullif(amplitude.session_event, ''))"
    ),
    "session_end_event": "nullif(mixpanel.session_end_event, '')",
    "accepted_output_events": "array_compact(mixpanel.accepted_output_events)",
    "rejected_output_events": "array_compact(mixpanel.rejected_output_events)",
    "duration_property": "mixpanel.duration_property",
    "active_user_event": "amplitude.active_user_event",
    "champion_min_sessions": (
        f"if({_RULE_DIGITS} != '', coalesce(try_cast({_RULE_DIGITS} AS int), {_MAX_INT32}), NULL)"
    ),
    "output_contract": "array_compact(output_contract)",
}

MISSING_FIELDS = f"array_except(output_contract, {_string_array_sql(DELIVERED_FIELDS)})"


def resolve_settings(configs: DataFrame) -> DataFrame:
    """Return one settings row per company from its latest config only, with defaults applied."""
    keyed_configs = with_columns(
        configs, company_id=f"coalesce(company_id, '{UNKNOWN_COMPANY}')"
    )
    latest_configs = aggregate(
        keyed_configs.groupBy("company_id"),
        config="max(struct(config_id, analytics_sources, mixpanel, amplitude, output_contract))",
    )
    return latest_configs.selectExpr("company_id", "config.*").selectExpr(
        "company_id",
        "config_id",
        *(
            f"coalesce({_CONFIGURED_SETTINGS[name]}, {default}) AS {name}"
            for name, default in DEFAULTS.items()
        ),
    )


def resolve_shared_settings(configs: DataFrame) -> DataFrame:
    """Return global settings, without a ``company_id``, from the latest config overall.

    Intended for partners whose companies all share one product and so the same event names.
    """
    return resolve_settings(with_columns(configs, company_id="string(NULL)")).drop(
        "company_id"
    )


def with_settings(
    df: DataFrame,
    settings: DataFrame,
    names: Sequence[str],
    spread_by: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add the named settings for each row's company, falling back to the defaults.

    ``spread_by`` and ``sized_like`` are passed through to ``join_lookup``.
    """
    if "company_id" in settings.columns:
        lookup_df = settings.selectExpr("company_id", *names)
        joined = join_lookup(
            df, lookup_df, ["company_id"], spread_by, sized_like=sized_like
        )
    else:
        joined = df.withColumns(
            {name: settings.select(name).scalar() for name in names}
        )
    return with_columns(
        joined, **{name: f"coalesce({name}, {DEFAULTS[name]})" for name in names}
    )


def find_contract_violations(settings: DataFrame) -> DataFrame:
    """Return one row per company and output contract field that the connector does not deliver."""
    return with_columns(settings, missing_field=f"explode({MISSING_FIELDS})").drop(
        *DEFAULTS
    )
