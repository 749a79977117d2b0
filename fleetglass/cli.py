"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from fleetglass.functions.dates import utc_now
from fleetglass.operators.privacy import Budget
from fleetglass.plans import (
    census,
    governance,
    releases,
    sessions,
    telemetry,
    training,
    workflow,
)
from fleetglass.schemas import DEVICE_ACTIVITY, LABEL, RUN_TRACKER
from fleetglass.session import get_session
from fleetglass.sources import files
from fleetglass.sources.mixed_csv import ingest_mixed_csv
from fleetglass.sources.models import RegisteredModel
from fleetglass.sources.readers import scan_table
from fleetglass.sources.runs import DEFAULT_VERSION, RUN_MODES, RunStore
from fleetglass.sources.stored_table import StoredTable
from fleetglass.sources.writers import write_parquet

log = logging.getLogger(__name__)

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_TIME = {"type": datetime.fromisoformat, "metavar": "UTC-TIME"}


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            import_module(f"fleetglass.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no job called {name!r}") from error


# Option definitions for all jobs. Options without a default are required.
_OPTIONS = {
    "activity": {"help": "the device activity table"},
    "snapshots": {"help": "the monthly snapshots table"},
    "requests": {"help": "the erasure requests table"},
    "csv": {"help": "headed CSV files, or a .parquet table of their lines"},
    "table": {"help": "a folder of Parquet files"},
    "output": {"help": "the folder to write"},
    "store": {"help": "the folder that holds all stored outputs"},
    "audit": {"help": "a folder for this set of requests' progress and report"},
    "models": {"help": "the folder of saved models"},
    "data": {"help": "the folder that holds each input table as <name>.parquet"},
    "query": {
        "type": _query,
        "help": "module and function, as in devices.subnet_risk_profile",
    },
    "history": {"help": "a table of attempts recorded elsewhere", "default": None},
    "run-mode": {"type": str.lower, "choices": list(RUN_MODES)},
    "version": {"help": "the outputs' version", "default": DEFAULT_VERSION},
    "run-date": {**_DAY, "help": "today in UTC if not given", "default": None},
    "start": {**_DAY, "help": "the first run date"},
    "end": {
        **_DAY,
        "help": "the last run date, today in UTC if not given",
        "default": None,
    },
    "end-date": {**_DAY, "help": "a day in the month after the last one to extract"},
    "months": {
        "type": int,
        "help": "the number of month-ends",
        "default": telemetry.MONTHS,
    },
    "trailing": {
        "action": "store_true",
        "help": "extract 31 days, not one",
        "default": False,
    },
    "grain": {
        "choices": ["day", "month"],
        "help": "how often runs are due",
        "default": "day",
    },
    "since": {
        **_TIME,
        "help": "when the last load ended; none for a first load",
        "default": None,
    },
    "as-of": {**_TIME, "help": "now if not given", "default": None},
    "days": {"type": int, "help": "the days to keep rows", "default": 7},
    "written-at": {
        "help": "the column that says when a row was written",
        "default": "written_at",
    },
    "infer-schema": {
        "action": "store_true",
        "help": "take columns from the files",
        "default": False,
    },
    "keys": {"nargs": "+", "help": "the columns to group by"},
    "epsilon": {"type": float, "help": "the privacy budget", "default": Budget.epsilon},
    "delta": {
        "type": float,
        "help": "the chance of revealing a person",
        "default": Budget.delta,
    },
    "max-groups": {
        "type": int,
        "help": "groups per person",
        "default": Budget.max_groups,
    },
    "train-fraction": {
        "type": float,
        "help": "the share of lines to train on",
        "default": 0.8,
    },
    "label": {"help": "the column to predict", "default": LABEL},
    "seed": {"type": int, "help": "makes the split repeatable", "default": None},
    "name": {"help": "the model's name", "default": training.DEFAULT_MODEL_NAME},
    "model-version": {"type": int, "help": "the newest if not given", "default": None},
}
_STORE_OPTIONS = ("store", "run-mode", "version")
_WORKFLOW_OPTIONS = ("activity", "snapshots", "history", *_STORE_OPTIONS)


def _store(args: Namespace) -> RunStore:
    return RunStore(args.store, args.run_mode, args.version)


def _build_workflow(spark: SparkSession, args: Namespace) -> workflow.TelemetryWorkflow:
    history = scan_table(spark, args.history, RUN_TRACKER) if args.history else None
    return workflow.TelemetryWorkflow(
        spark, args.activity, args.snapshots, _store(args), history
    )


def extract_activity(spark: SparkSession, args: Namespace) -> None:
    """Extract device activity for the day, or the 31 days, before a run date."""
    telemetry.run_activity_extract(
        spark, args.activity, _store(args), args.run_date, args.trailing
    )


def extract_monthly(spark: SparkSession, args: Namespace) -> None:
    """Extract training data from the latest month-end snapshots."""
    telemetry.run_monthly_extract(
        spark, args.snapshots, _store(args), args.end_date, args.months
    )


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Write each device's ten latest IP addresses from the stored extract."""
    telemetry.run_consolidation(spark, _store(args), args.run_date)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run both extracts and the consolidation, skipping completed jobs."""
    workflow.summarize_outputs(
        spark, _build_workflow(spark, args).run(args.run_date)
    ).show()


def resume(spark: SparkSession, args: Namespace) -> None:
    """Run the unfinished jobs of all monthly runs that are due."""
    outputs = _build_workflow(spark, args).resume(args.start, args.end)
    workflow.summarize_outputs(spark, outputs).show(len(outputs))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the extracts of all unfinished runs in one batch."""
    backfilled_runs = _build_workflow(spark, args).backfill(
        args.start, args.end, args.grain
    )
    log.info("Backfilled %d runs", len(backfilled_runs))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rerun the daily extracts that have received rows since the last load."""
    activity = scan_table(spark, args.activity, DEVICE_ACTIVITY)
    until = args.as_of or utc_now()
    rerun_dates = workflow.rerun_late_days(activity, _store(args), args.since, until)
    log.info("Reran %d days with the rows received before %s", len(rerun_dates), until)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the requested devices from every tagged table in a store."""
    requests = scan_table(spark, args.requests)
    report = governance.erase_from_all_tables(spark, args.store, requests, args.audit)
    report.show(report.count(), truncate=False)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Remove the expired rows from a stored table."""
    StoredTable.finish_stopped_rewrite(spark, args.table)
    table = StoredTable.open(spark, args.table)
    removed_count = governance.expire_stored_rows(
        table, args.written_at, args.as_of or utc_now(), args.days
    )
    log.info("Removed %d expired rows", removed_count)


def list_expired(spark: SparkSession, args: Namespace) -> None:
    """List the outputs in a store whose tagged expiry has passed."""
    for output in governance.find_expired_outputs(
        spark, args.store, args.as_of or utc_now()
    ).collect():
        print(files.join(args.store, output.table_name, output.folder))


def expire_outputs(spark: SparkSession, args: Namespace) -> None:
    """Truncate the outputs in a store whose tagged expiry has passed."""
    audit = governance.expire_outputs(spark, args.store, args.as_of or utc_now())
    audit.show(audit.count(), truncate=False)


def cut_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize a stored activity extract and write the usage sessions."""
    sessions.run_sessions(spark, args.table, args.output)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files with arbitrary headers into a typed table, quarantining malformed records."""
    ingest_mixed_csv(spark, args.csv, args.output)


def ingest_census(spark: SparkSession, args: Namespace) -> None:
    """Load census files into a typed table, quarantining malformed lines."""
    schema_options = {"schema": None} if args.infer_schema else {}
    census.ingest_census(spark, args.csv, args.output, **schema_options)


def private_report(spark: SparkSession, args: Namespace) -> None:
    """Write an audit report comparing exact and noisy census counts."""
    census.run_private_count_report(spark, args.csv, args.output, args.epsilon)


def release_census(spark: SparkSession, args: Namespace) -> None:
    """Write differentially private person counts from a census table for publication."""
    budget = Budget(args.epsilon, args.delta, args.max_groups)
    releases.release_census(
        scan_table(spark, args.table), args.output, args.keys, budget
    )


def preprocess(spark: SparkSession, args: Namespace) -> None:
    """Load training files into a typed table, quarantining malformed lines."""
    training.preprocess_csv(spark, args.csv, args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit, evaluate and register a linear model from training files."""
    options = {"label": args.label, "name": args.name, "seed": args.seed}
    report = training.train_and_evaluate(
        spark, args.csv, args.output, args.train_fraction, **options
    )
    report.show(truncate=False, vertical=True)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a table with a saved model and write the predictions."""
    df = scan_table(spark, args.table)
    model = RegisteredModel(spark, args.models, args.name)
    training.score_with_saved_model(df, model, args.output, version=args.model_version)


def example(spark: SparkSession, args: Namespace) -> None:
    """Run a job from fleetglass.queries on a directory of tables and write the result."""
    write_parquet(args.query(spark, args.data), args.output)


_JOBS = {
    extract_activity: ("activity", *_STORE_OPTIONS, "run-date", "trailing"),
    extract_monthly: ("snapshots", *_STORE_OPTIONS, "end-date", "months"),
    consolidate: (*_STORE_OPTIONS, "run-date"),
    run: (*_WORKFLOW_OPTIONS, "run-date"),
    resume: (*_WORKFLOW_OPTIONS, "start", "end"),
    backfill: (*_WORKFLOW_OPTIONS, "start", "end", "grain"),
    refresh: ("activity", *_STORE_OPTIONS, "since", "as-of"),
    erase: ("store", "requests", "audit"),
    expire: ("table", "written-at", "as-of", "days"),
    list_expired: ("store", "as-of"),
    expire_outputs: ("store", "as-of"),
    cut_sessions: ("table", "output"),
    ingest: ("csv", "output"),
    ingest_census: ("csv", "output", "infer-schema"),
    private_report: ("csv", "output", "epsilon"),
    release_census: ("table", "output", "keys", "epsilon", "delta", "max-groups"),
    preprocess: ("csv", "output"),
    train: ("csv", "output", "train-fraction", "label", "name", "seed"),
    score: ("table", "models", "name", "model-version", "output"),
    example: ("query", "data", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="fleetglass")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job, option_names in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        for name in option_names:
            option = dict(_OPTIONS[name])
            if option.get("default"):
                option["help"] += " (default: %(default)s)"
            subparser.add_argument(
                f"--{name}", required="default" not in option, **option
            )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetglass").setLevel(logging.INFO)
    args.job(get_session(), args)
