"""CLI with one subcommand per job, plus ``query`` and ``stream`` for named queries and streams."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.jobs import (
    connectors,
    datasets,
    deliveries,
    refresh,
    replays,
    scoring,
    training,
)
from tierline.jobs.dashboard import load_dashboard
from tierline.model.features import TARGETS
from tierline.model.training import MODEL_KINDS
from tierline.operators.dashboard import SORT_COLUMNS, Search
from tierline.plans import behavior, billing, dashboard, estimates, models, scores
from tierline.session import build_session
from tierline.streaming import decisions, landing, weekly
from tierline.streaming.runner import AVAILABLE_NOW, TriggerConfig

PREVIEW_ROWS = 10

# Options added to any subcommand whose job has a parameter with the matching name.
_SHARED_OPTIONS = {
    "model_path": ("--model", {"help": "saved model or table of terms"}),
    "time_format": (
        "--time-format",
        {"help": "pattern of the times, such as 'M/d/yyyy H:mm'"},
    ),
    "horizons": (
        "--horizons",
        {"type": int, "nargs": "+", "help": "weeks to look ahead"},
    ),
    "min_mrr": (
        "--min-mrr",
        {"type": float, "help": "least mrr that is labelled (default 50)"},
    ),
    "rule_weight_pct": (
        "--rule-weight",
        {
            "type": float,
            "help": "percent of the final score that the rules decide (default 65)",
        },
    ),
}


def _discover_entry_points(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions whose required parameters are exactly ``spark`` and ``data_dir``."""

    def get_required_params(func: Callable) -> list[str]:
        params = inspect.signature(func).parameters.values()
        return [param.name for param in params if param.default is param.empty]

    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and get_required_params(func) == ["spark", "data_dir"]
    }


QUERIES = _discover_entry_points(
    billing, behavior, scores, models, dashboard, estimates
)
STREAMS = _discover_entry_points(weekly, landing, decisions)


def _writes_output(func: Callable) -> bool:
    return "output_dir" in inspect.signature(func).parameters


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a named query and write the result as Parquet if an output directory is given."""
    query = QUERIES[name]
    if output_dir is None:
        return query(spark, data_dir)
    result = (
        query(spark, data_dir, output_dir)
        if _writes_output(query)
        else query(spark, data_dir)
    )
    return storage.write_parquet(result, f"{output_dir}/{name}.parquet")


def run_named_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    files_per_batch: int = AVAILABLE_NOW.files_per_batch,
    interval: str | None = None,
) -> DataFrame:
    """Run a named stream, resuming from any checkpoint in the output directory."""
    return STREAMS[name](
        spark, data_dir, output_dir, TriggerConfig(files_per_batch, interval)
    )


def search(spark: SparkSession, data_dir: str, **options: str | bool) -> DataFrame:
    """Search the latest scores by text, filter by credit action and sort the matches."""
    return dashboard.search_scores(spark, data_dir, [Search(**options)]).orderBy(
        "result_no"
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_delivery(text: str) -> deliveries.Delivery:
    source, number, path, time_format = text.split(",", 3)
    return deliveries.Delivery(source, int(number), path, time_format)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierline", description="Weekly credit scoring on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting, which overrides the library's own",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, input_dest: str, input_help: str, **kwargs
    ) -> Callable:
        """Register a subcommand for a job. Omitted options fall back to the job's defaults."""
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job, command=name)
        add_arg = subparser.add_argument
        add_arg("--input", dest=input_dest, required=True, help=input_help, **kwargs)
        if _writes_output(job):
            add_arg(
                "--output",
                dest="output_dir",
                required=job is not run_query,
                help="a folder",
            )
        else:
            add_arg(
                "--output",
                dest="result_dir",
                help=f"a folder for all rows, as {name}.parquet",
            )
        for param, (flag, arg_kwargs) in _SHARED_OPTIONS.items():
            if param in inspect.signature(job).parameters:
                add_arg(flag, dest=param, **arg_kwargs)
        return add_arg

    data_dir_input = ("data_dir", "data folder")
    add_command("build-dataset", datasets.build_weekly_dataset, *data_dir_input)

    add_command(
        "land",
        deliveries.land_deliveries,
        "deliveries",
        "one delivery, such as 'invoice_lines,1,in/billing,M/d/yyyy H:mm'; may be repeated",
        type=_parse_delivery,
        action="append",
        metavar="SOURCE,NUMBER,PATH,FORMAT",
    )

    add_arg = add_command(
        "build-proxy-dataset",
        datasets.build_ledger_dataset,
        "ledger_path",
        "Parquet or CSV ledger",
    )
    add_arg(
        "--companies",
        dest="company_count",
        type=int,
        help="proxy companies (default 80)",
    )
    add_arg(
        "--method",
        choices=datasets.ASSIGNMENT_METHODS,
        help="placement (default dealt)",
    )

    for name, job, input_spec in (
        (
            "connect-events",
            connectors.connect_events,
            ("events_path", "table or CSV files"),
        ),
        (
            "connect-exports",
            connectors.connect_exports,
            ("exports_path", "table or JSON lines"),
        ),
    ):
        add_arg = add_command(name, job, *input_spec)
        add_arg(
            "--config",
            dest="config_path",
            required=True,
            help="table or JSON documents",
        )
        add_arg(
            "--shared-config",
            action="store_true",
            help="apply one config to every company",
        )
        add_arg("--identity-note", help="text to put on every row")

    add_arg = add_command(
        "train", training.train_from_table, "reports_path", "Parquet or CSV table"
    )
    add_arg(
        "--target",
        choices=TARGETS.values(),
        help="label to learn (default eight weeks)",
    )
    add_arg("--kind", choices=MODEL_KINDS, help="kind of model (default boosted)")

    add_arg = add_command(
        "train-horizons", training.multi_horizon_risk, *data_dir_input
    )
    add_arg("--kind", choices=MODEL_KINDS, help="kind of model (default logistic)")

    add_command("score", scoring.score_connected_companies, *data_dir_input)
    add_command("publish", scoring.publish_handoff_marts, *data_dir_input)

    add_arg = add_command("backtest", replays.backtest_credit_policies, *data_dir_input)
    add_arg(
        "--rule-weights",
        dest="rule_weights_pct",
        type=int,
        nargs="+",
        help="percents to try",
    )
    add_arg("--min-mrrs", type=int, nargs="+", help="revenue floors to try")

    add_arg = add_command("backfill", replays.backfill_score_history, *data_dir_input)
    add_arg(
        "--cut-off-days",
        type=int,
        help="days from a week's Monday to its cut-off (default 8)",
    )

    add_arg = add_command(
        "refresh", refresh.apply_delivery_file, "lines_path", "Parquet or CSV lines"
    )
    add_arg("--delivery", type=int, required=True, help="number of this delivery")

    add_command(
        "load-dashboard",
        load_dashboard,
        "data_dir",
        "folder of feed tables or CSV files",
    )

    add_arg = add_command("search", search, *data_dir_input)
    add_arg("--text", help="part of a name, category, id or action, in any case")
    add_arg("--action", help="the credit action to keep (default all)")
    add_arg(
        "--sort-by", choices=SORT_COLUMNS, help="order of the matches (default score)"
    )
    add_arg("--descending", action="store_true", help="put the greatest first")

    add_arg = add_command("scorecard", dashboard.company_scorecard, *data_dir_input)
    add_arg("--company", dest="company_id", required=True)

    add_arg = add_command("events", behavior.fetch_company_events, *data_dir_input)
    add_arg("--company", dest="company_id", required=True)
    for bound in ("--start", "--end"):
        add_arg(
            bound,
            type=datetime.fromisoformat,
            required=True,
            help="a date or a time, in UTC",
        )

    add_arg = add_command("query", run_query, *data_dir_input)
    add_arg("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))

    add_arg = add_command("stream", run_named_stream, *data_dir_input)
    add_arg("name", choices=STREAMS, metavar="name", help=", ".join(STREAMS))
    add_arg("--files-per-batch", type=int, help="most files that one batch takes")
    add_arg(
        "--interval",
        help='keep running, and look for new files this often, e.g. "5 minutes"',
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, preview its result and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    spark_conf = dict(options.pop("conf"))
    command = options.pop("command")
    result_dir = options.pop("result_dir", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tierline").setLevel(logging.INFO)
    try:
        result = job(spark or build_session(spark_conf), **options)
        if result_dir is not None:
            result = storage.write_parquet(result, f"{result_dir}/{command}.parquet")
        result.show(PREVIEW_ROWS, truncate=False)
    except (ValueError, AnalysisException, SparkRuntimeException) as error:
        print(f"tierline: {error}", file=sys.stderr)
        return 1
    return 0
