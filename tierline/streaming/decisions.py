"""Maintain credit decisions and downgrade alerts as weekly reports arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline import storage
from tierline.functions.frames import aggregate
from tierline.model.features import with_features
from tierline.operators import portfolio
from tierline.operators.scoring import DECISION_COLUMNS, RISK, with_decision
from tierline.operators.weeks import COMPANY_WEEK
from tierline.plans import inputs
from tierline.sources import schemas
from tierline.sources.incremental import BatchLog
from tierline.sources.tables import ParquetSource, table_source
from tierline.streaming.history import WeeklyHistoryUpdater, create_weekly_table
from tierline.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# The current scores log is compacted after this many batches to remove superseded decisions.
BATCHES_PER_COMPACTION = 64

_CURRENT_SCORES_SCHEMA = """
    company_id string, week_start date, capital_ready_rule_score double,
    ml_bad_outcome_probability_8w double, ml_health_score double, capital_ready_score double,
    final_tier int, final_credit_action string, final_advance_rate double, reports_seen bigint
"""
_TIER_CHANGE_SCHEMA = """
    company_id string, week_start date, previous_week date, previous_tier int,
    previous_score double, capital_ready_score double, final_tier int,
    final_credit_action string, final_advance_rate double
"""


def _build_prediction_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> tuple[DataFrame, list[ParquetSource]]:
    source = table_source(spark, data_dir, schemas.WEEKLY_REPORTS)
    features_df = with_features(source.stream(pace.files_per_batch))
    return inputs.load_stored_model(spark, data_dir).predict(features_df), [source]


def _get_latest_per_company(decisions: DataFrame) -> DataFrame:
    latest_df = aggregate(
        decisions.groupBy("company_id"), row="max_by(struct(*), reports_seen)"
    )
    return latest_df.select("row.*")


def _create_decision_log(output_dir: str) -> BatchLog:
    log_dir = f"{output_dir}/current_scores"
    return BatchLog(log_dir, "0", _get_latest_per_company, BATCHES_PER_COMPACTION)


def current_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """The decisions that ``stream_current_scores`` keeps in a folder, one per company."""
    return _create_decision_log(output_dir).read(
        spark, StructType.fromDDL(_CURRENT_SCORES_SCHEMA)
    )


def stream_current_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each company's report count and the credit decision for its latest report.

    The state is one fixed-size row per company, so it stays in Spark's state store. Each batch
    appends only the updated decisions; ``current_scores`` reads the latest for each company.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "current-scores")
    predictions_df, sources = _build_prediction_stream(spark, data_dir, pace)
    latest_df = aggregate(
        predictions_df.groupBy("company_id"),
        week_start="max(week_start)",
        **{
            name: f"max_by({name}, week_start)"
            for name in ("capital_ready_rule_score", RISK)
        },
        reports_seen="count(*)",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _create_decision_log(output_dir).append(batch_id, batch_df)

    decisions_df = with_decision(latest_df).select(
        StructType.fromDDL(_CURRENT_SCORES_SCHEMA).names
    )
    run_stream(
        decisions_df, sources, process_batch, output_dir, pace, output_mode="update"
    )
    return current_scores(spark, output_dir)


def stream_tier_downgrades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an alert for each report that downgrades a company from its previous tier.

    ``tier_changes`` stores every decision alongside the previous one, and the alerts are the rows
    where the tier got worse. A late-arriving report restates the next report's row, which may
    add, correct or retract that row's alert.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "tier-downgrades")
    table = create_weekly_table(f"{output_dir}/tier_changes", _TIER_CHANGE_SCHEMA)
    history_updater = WeeklyHistoryUpdater(
        table, portfolio.with_previous_decision, reach=1
    )
    predictions_df, sources = _build_prediction_stream(spark, data_dir, pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_updater.restate(batch_id, batch_df)

    decisions_df = with_decision(predictions_df).selectExpr(
        *COMPANY_WEEK, *DECISION_COLUMNS
    )
    run_stream(decisions_df, sources, process_batch, output_dir, pace)
    return table.read(spark).filter("final_tier > previous_tier")
