"""Jobs that transform companies' raw events or vendor exports into the standard weekly signals.

Each company's events are mapped using its latest config. A company whose output contract requires
a field the connector lacks gets no signals, and is listed in ``refused_companies.csv``.

With ``shared_config``, one config applies to every company. Durations then come from session-end
events for all companies or none, and a contract violation fails the job before it writes.

``line_report.json`` records how many lines were read, and how many were skipped and why.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.functions.frames import aggregate, with_columns
from tierline.functions.times import normalize_time_text, truncate_to_week
from tierline.operators import configs, exports, usage
from tierline.operators.configs import SIGNAL_COLUMNS
from tierline.operators.weeks import COMPANY_WEEK
from tierline.plans import inputs
from tierline.sources import schemas
from tierline.sources.connectors import read_configs, read_events, read_exports
from tierline.sources.csv_files import read_written_csv, write_csv
from tierline.sources.feeds import SIGNALS_FILE
from tierline.sources.schemas import MissingColumnsError
from tierline.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

REJECTED_COMPANIES_FILE = "refused_companies.csv"
LINE_REPORT = "line_report.json"

_SIGNAL_LAYOUT = (
    "company_id",
    "company_identity_note",
    "week_start",
    *SIGNAL_COLUMNS,
    "data_sources",
    "behavioral_feature_source",
)


def _validate_shared_config(settings: DataFrame) -> DataFrame:
    if missing := [
        row.missing_field
        for row in configs.find_contract_violations(settings).collect()
    ]:
        raise MissingColumnsError("the connector's output", missing)
    return settings


def _load_settings(
    spark: SparkSession, config_path: str, shared_config: bool
) -> DataFrame:
    raw_configs = read_configs(spark, config_path)
    if shared_config:
        return _validate_shared_config(configs.resolve_shared_settings(raw_configs))
    return configs.resolve_settings(raw_configs)


def _build_signals_and_report(
    user_totals: DataFrame, settings: DataFrame, output_dir: str
) -> DataFrame:
    """Build signals from rows that have a company and a week, and report the rest as skipped."""
    totals = storage.checkpoint(usage.weekly_totals(user_totals))
    is_valid = "company_id IS NOT NULL AND week_start IS NOT NULL"
    count_lines_where = "coalesce(sum(total_events) FILTER (WHERE {}), 0)".format
    report = aggregate(
        totals,
        lines=count_lines_where("true"),
        skipped_lines=count_lines_where(f"NOT ({is_valid})"),
        without_company=count_lines_where("company_id IS NULL"),
        unreadable_time=count_lines_where(
            "company_id IS NOT NULL AND week_start IS NULL"
        ),
        has_ends="count_if(week_start IS NOT NULL AND session_ends > 0) > 0",
    )
    counts = report.first().asDict()
    has_session_ends = counts.pop("has_ends")
    storage.write_json(totals.sparkSession, f"{output_dir}/{LINE_REPORT}", counts)
    level = logging.WARNING if counts["skipped_lines"] else logging.INFO
    logger.log(level, "read %(lines)d lines and skipped %(skipped_lines)d", counts)
    if "company_id" in settings.columns:
        return usage.with_duration_trend(totals.filter(is_valid))
    return usage.with_duration_trend(
        totals.filter(is_valid), use_session_ends=str(has_session_ends)
    )


def _write_signals(
    signals: DataFrame,
    settings: DataFrame,
    output_dir: str,
    identity_note: str,
    *extra_columns: str,
) -> DataFrame:
    write_csv(
        configs.find_contract_violations(settings),
        f"{output_dir}/{REJECTED_COMPANIES_FILE}",
    )
    output_df = usage.select_deliverable_signals(
        signals, settings, identity_note
    ).selectExpr(*_SIGNAL_LAYOUT, *extra_columns)
    write_csv(output_df, f"{output_dir}/{SIGNALS_FILE}")
    return read_written_csv(
        output_df.sparkSession, f"{output_dir}/{SIGNALS_FILE}", output_df.schema
    )


def _run_connector(
    events: DataFrame, settings: DataFrame, output_dir: str, identity_note: str = ""
) -> DataFrame:
    user_totals = usage.aggregate_user_events(
        usage.classify_all_events(events, settings)
    )
    signals = _build_signals_and_report(user_totals, settings, output_dir)
    return _write_signals(signals, settings, output_dir, identity_note)


def connect_events(
    spark: SparkSession,
    config_path: str,
    events_path: str,
    output_dir: str,
    identity_note: str = "",
    shared_config: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Map raw product events, from a table or CSV files, to weekly signals with provenance."""
    settings = _load_settings(spark, config_path, shared_config)
    events = read_events(spark, events_path, settings)
    events = with_columns(
        events, event_time=normalize_time_text("event_time", time_format)
    )
    return _run_connector(events, settings, output_dir, identity_note)


def connect_exports(
    spark: SparkSession,
    config_path: str,
    exports_path: str,
    output_dir: str,
    identity_note: str = "",
    shared_config: bool = False,
) -> DataFrame:
    """Map both vendors' export lines to weekly signals, and report how many failed to parse."""
    settings = _load_settings(spark, config_path, shared_config)
    lines = read_exports(spark, exports_path)
    parsed = exports.parse_lines_with_duration(lines, settings, *usage.USAGE_SETTINGS)
    # Malformed lines are also counted, under a null week, so the JSON is parsed only once.
    classified = usage.with_roles(
        with_columns(parsed, week_start=truncate_to_week("event_time"))
    )
    vendor_counts = {
        f"{vendor}_events": f"count_if(vendor = '{vendor}')"
        for vendor in exports.VENDORS
    }
    user_totals = usage.aggregate_user_events(classified, **vendor_counts)
    active_vendors_sql = ", ".join(
        f"if({vendor}_events > 0, '{vendor}', NULL)" for vendor in exports.VENDORS
    )
    signals = with_columns(
        _build_signals_and_report(user_totals, settings, output_dir),
        vendors=f"concat_ws(',', {active_vendors_sql})",
    )
    written = _write_signals(
        signals, settings, output_dir, identity_note, "total_events", "vendors"
    )
    return written.selectExpr(*COMPANY_WEEK, "total_events", *SIGNAL_COLUMNS, "vendors")


def run_signal_connector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``connect_events`` on the configs and product events in ``data_dir``."""
    return connect_events(
        spark,
        table_path(data_dir, schemas.CONNECTOR_CONFIGS),
        table_path(data_dir, schemas.PRODUCT_EVENTS),
        output_dir or storage.make_unique_path(spark, "signal-connector"),
    )


def run_shared_config_connector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map all product events in ``data_dir`` using the config that has no company ID."""
    shared_settings = inputs.load_connector_settings(spark, data_dir).filter(
        f"company_id = '{configs.UNKNOWN_COMPANY}'"
    )
    return _run_connector(
        read_table(spark, data_dir, schemas.PRODUCT_EVENTS),
        _validate_shared_config(shared_settings.drop("company_id")),
        output_dir or storage.make_unique_path(spark, "shared-connector"),
    )


def run_export_connector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``connect_exports`` on the configs and vendor exports in ``data_dir``."""
    return connect_exports(
        spark,
        table_path(data_dir, schemas.CONNECTOR_CONFIGS),
        table_path(data_dir, schemas.VENDOR_EXPORTS),
        output_dir or storage.make_unique_path(spark, "export-connector"),
    )
