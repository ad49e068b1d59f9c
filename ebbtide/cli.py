"""Command-line interface. Each job reads an input directory and writes to an output directory."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ebbtide import config
from ebbtide.jobs import publish, upserts
from ebbtide.jobs.backfill import backfill_features
from ebbtide.jobs.dashboard import build_dashboard
from ebbtide.jobs.deliveries import load_delivery
from ebbtide.jobs.end_to_end import train_and_predict
from ebbtide.jobs.inputs import load_inputs
from ebbtide.jobs.monthly import score_monthly
from ebbtide.jobs.predict import predict
from ebbtide.jobs.prepare import prepare
from ebbtide.jobs.refit import refit
from ebbtide.jobs.releases import ReleaseStore
from ebbtide.jobs.train import train
from ebbtide.jobs.tune import tune
from ebbtide.models.classifier import SingleTaskTraining
from ebbtide.operators.datasets import DatasetSpec
from ebbtide.operators.features import DEFAULT_FEATURES
from ebbtide.operators.runs import valid_scores
from ebbtide.plans import catalog
from ebbtide.session import build_session
from ebbtide.sources import schemas
from ebbtide.sources.inspection import FORMATS
from ebbtide.sources.tables import get_file_ingest, read_table
from ebbtide.sources.versions import VersionedFolder
from ebbtide.storage import join_path
from ebbtide.streaming.aggregates import CustomerState, TrailingWindows
from ebbtide.streaming.alerts import InactivityAlerts
from ebbtide.streaming.files import read_file_stream
from ebbtide.streaming.ingest import OrderIngest
from ebbtide.streaming.scoring import RequestScoring

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

INPUT_TABLES = {"orders": schemas.ORDERS, "customers": schemas.CUSTOMERS}
PROFILE_TABLES = {
    "customers": upserts.current_customers,
    "profile-history": upserts.profile_versions,
}
ORDER_STREAMS = {
    "ingest": OrderIngest,
    "customer-state": CustomerState,
    "trailing-windows": TrailingWindows,
    "alerts": InactivityAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ebbtide").setLevel(logging.INFO)
    args.run(build_session(f"ebbtide {args.command}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each command uses its handler's docstring as help text."""
    parser = argparse.ArgumentParser(
        "ebbtide", description="Customer churn analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, epilog: str = "", needs_input: bool = True
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if needs_input:
            subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument("--output", required=True, help="folder to write")
        return subparser.add_argument

    period_opts = {
        "type": int,
        "default": config.CHURN_PERIOD_DAYS,
        "help": "silence that means churn",
    }
    seed_opts = {"type": int, "default": config.SEED}
    timestamp_opts = {"type": datetime.fromisoformat, "metavar": "TIMESTAMP"}
    gate_opts = {
        "type": _parse_quality_gate,
        "action": "append",
        "default": [],
        "metavar": "CHECK=THRESHOLD",
    }
    trigger_opts = {
        "help": "keep running, with a batch this often (such as '5 minutes')"
    }
    block_opts = {
        "type": resolve_name,
        "action": "append",
        "default": [],
        "metavar": "MODULE:FUNCTION",
    }

    def add_training_command(
        name: str, handler: Command
    ) -> Callable[..., argparse.Action]:
        add_arg = add_command(name, handler)
        add_arg("--period-days", **period_opts)
        add_arg("--test-fraction", type=float, default=config.TEST_FRACTION)
        add_arg("--snapshots", type=int, default=config.SNAPSHOT_COUNT)
        add_arg("--snapshot-step-days", type=int, default=config.SNAPSHOT_STEP_DAYS)
        add_arg("--block", **block_opts)
        return add_arg

    add_arg = add_command("prepare", _prepare)
    add_arg("--buckets", type=int, help="default: the session's shuffle partitions")

    add_arg = add_command("tune", _tune)
    add_arg("--block", **block_opts)
    add_arg("--trials", type=int, default=config.TRIAL_COUNT)
    add_arg("--folds", type=int, default=config.FOLD_COUNT)
    add_arg("--period-days", **period_opts)
    add_arg("--seed", **seed_opts)

    add_arg = add_training_command("train", _train)
    add_arg("--gate", **gate_opts)
    add_arg(
        "--one-task",
        action="store_const",
        const=SingleTaskTraining(),
        help=SingleTaskTraining.__doc__,
    )

    add_training_command("refit", _refit)

    add_arg = add_training_command("release", _release)
    add_arg("--gate", **gate_opts)

    add_command("current", _current, needs_input=False)
    add_command("roll-back", _roll_back, needs_input=False)

    add_arg = add_command("superseded", _list_superseded, needs_input=False)
    add_arg("--rollbacks", type=int, default=1, help="how many must stay possible")

    add_arg = add_command("predict", _predict)
    add_arg("--block", **block_opts)
    add_arg(
        "--cutoff",
        **timestamp_opts,
        help="default: one churn period before the latest order",
    )
    add_arg(
        "--model-name",
        default=config.MODEL_NAME,
        help="the run's name in the score log",
    )

    add_arg = add_command("run", _run)
    add_arg("--block", **block_opts)
    add_arg("--period-days", **period_opts)

    add_arg = add_command("dashboard", _dashboard)
    add_arg(
        "--scores", help="folder that holds the score log; default: the input folder"
    )
    add_arg("--period-days", **period_opts)
    add_arg("--gate", **gate_opts)

    add_arg = add_command("backfill", _backfill)
    add_arg("--block", **block_opts)
    add_arg(
        "--cutoff",
        **timestamp_opts,
        action="append",
        help="default: the last twelve month starts",
    )
    add_arg(
        "--redo", action="store_true", help="also replace cutoffs that are complete"
    )

    add_arg = add_command("monthly", _monthly)
    add_arg("--block", **block_opts)
    add_arg("--model", required=True, help="folder of a saved model")
    add_arg("--cutoff", **timestamp_opts, action="append", required=True)
    add_arg("--redo", action="store_true", help="also replace runs that are complete")

    for add_arg in (add_command("load", _load), add_command("intake", _ingest_files)):
        add_arg("table", choices=INPUT_TABLES)
        add_arg("--format", choices=FORMATS, default="parquet")

    add_command("publish", _publish)
    add_command("export", _export)

    add_arg = add_command("merge", _merge)
    add_arg(
        "table",
        choices=["orders", "customers", "profile-history", "risk", "monthly-totals"],
    )

    add_arg = add_command("stream-orders", _stream_orders)
    add_arg("job", choices=ORDER_STREAMS)
    add_arg("--every", **trigger_opts)

    add_arg = add_command("stream-requests", _stream_requests)
    add_arg("--requests", required=True, help="inbox of request files")
    add_arg("--every", **trigger_opts)

    queries = catalog.named_queries()
    query_help = [
        f"  {name}\n      {catalog.summary(query)}" for name, query in queries.items()
    ]
    add_arg = add_command("query", _query, epilog="\n".join(["queries:", *query_help]))
    add_arg("name", choices=queries, metavar="NAME")
    return parser


def _parse_quality_gate(text: str) -> tuple[str, float]:
    name, threshold = text.split("=")
    return name, float(threshold)


def _build_dataset_spec(args: Arguments) -> DatasetSpec:
    snapshot_args = args.snapshots, args.snapshot_step_days
    return DatasetSpec(args.period_days, args.test_fraction, *snapshot_args)


def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Clean orders and customers once and bucket them by customer for downstream jobs."""
    prepare(spark, args.input, args.output, args.buckets)


def _tune(spark: SparkSession, args: Arguments) -> None:
    """Tune hyperparameters with walk-forward validation and save the best for training."""
    spec = DatasetSpec(args.period_days, fold_count=args.folds)
    tune(
        spark, args.input, args.output, spec, args.trials, args.seed, blocks=args.block
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit and save the churn model with its reports and quality gates."""
    train_opts = {
        "thresholds": dict(args.gate),
        "blocks": args.block,
        "method": args.one_task,
    }
    train(spark, args.input, args.output, _build_dataset_spec(args), **train_opts)


def _refit(spark: SparkSession, args: Arguments) -> None:
    """Refit the production model on the full dataset, resuming if interrupted."""
    refit(spark, args.input, args.output, _build_dataset_spec(args), blocks=args.block)


def _release(spark: SparkSession, args: Arguments) -> None:
    """Publish a model with its reports and predictions as one release, resuming if interrupted."""
    inputs = load_inputs(spark, args.input, args.output)
    store = ReleaseStore(spark, args.output)
    store.publish(
        inputs, _build_dataset_spec(args), thresholds=dict(args.gate), blocks=args.block
    )


def _current(spark: SparkSession, args: Arguments) -> None:
    """Print the paths of the current release, or of any versioned folder's current files."""
    for name, path in VersionedFolder(spark, args.output).paths().items():
        print(name, path, sep="\t")


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back to the previous release, or to the previous version of any versioned folder."""
    VersionedFolder(spark, args.output).roll_back()


def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List the superseded parts of a versioned folder that can be expired. Nothing is deleted."""
    for path in VersionedFolder(spark, args.output).superseded(args.rollbacks):
        print(path)


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Score every customer with the saved model and publish the predictions."""
    predict(spark, args.input, args.output, args.cutoff, args.model_name, args.block)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Train and predict from raw CSV files, resuming at scoring if interrupted after training."""
    spec = DatasetSpec(args.period_days)
    train_and_predict(spark, args.input, args.output, spec, blocks=args.block)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Build the dashboard's reports for every run in the score log."""
    build_dashboard(
        spark, args.input, args.output, args.period_days, dict(args.gate), args.scores
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the feature matrix for historical cutoffs."""
    inputs = load_inputs(spark, args.input, args.output)
    spec = DEFAULT_FEATURES.with_blocks(spark, args.block)
    backfill_features(inputs, args.output, args.cutoff, spec, args.redo)


def _monthly(spark: SparkSession, args: Arguments) -> None:
    """Add one scoring run per cutoff to the history, using only orders loaded before that cutoff."""
    score_monthly(
        spark, args.input, args.model, args.output, args.cutoff, args.redo, args.block
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a stored table with the delivered files, unless any file fails validation."""
    load_delivery(spark, args.input, args.format, INPUT_TABLES[args.table], args.output)


def _ingest_files(spark: SparkSession, args: Arguments) -> None:
    """Ingest new and modified files into a stored table, quarantining invalid ones."""
    get_file_ingest(spark, args.output, INPUT_TABLES[args.table]).load(
        args.input, args.format
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish each run in the score log as a CSV directory with risk buckets."""
    scores = valid_scores(read_table(spark, args.input, schemas.SCORE_LOG))
    publish.publish_runs(scores, args.output)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export orders, customers and products as CSV."""
    tables = (read_table(spark, args.input, table) for table in publish.STAR_TABLES)
    publish.export_star_schema(*tables, args.output)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert the batch in the input directory into a stored table."""
    if args.table == "orders":
        batch_df = read_table(spark, args.input, schemas.DELIVERED_ORDERS)
        upserts.current_orders(spark, args.output).merge(batch_df)
    elif args.table in PROFILE_TABLES:
        table = PROFILE_TABLES[args.table](spark, args.output)
        if table.last_number() is None:
            upserts.initialize_customers(
                table, read_table(spark, args.input, schemas.CUSTOMERS)
            )
        upserts.merge_profile_updates(
            table, read_table(spark, args.input, schemas.PROFILE_UPDATES)
        )
    elif args.table == "risk":
        scores = read_table(spark, args.input, schemas.SCORE_LOG)
        upserts.merge_scores(upserts.current_risk(spark, args.output), scores)
    else:
        orders = read_table(spark, args.input, schemas.DELIVERED_ORDERS)
        if high_watermark := orders.agg(F.max("loaded_at")).first()[0]:
            table = upserts.monthly_totals(spark, args.output)
            upserts.update_monthly_totals(table, orders, high_watermark)


def _stream_orders(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on order files arriving in the input directory."""
    orders = read_file_stream(spark, args.input, schemas.DELIVERED_ORDERS)
    ORDER_STREAMS[args.job](spark, args.output).start(
        orders, args.every
    ).awaitTermination()


def _stream_requests(spark: SparkSession, args: Arguments) -> None:
    """Score a stream of requests with the saved model."""
    job = RequestScoring(load_inputs(spark, args.input, args.output), args.output)
    requests = read_file_stream(spark, args.requests, schemas.FEATURE_REQUESTS)
    job.start(requests, args.every).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query and write the result to a new Parquet directory named after it."""
    result_df = catalog.named_queries()[args.name](spark, args.input)
    result_df.write.parquet(join_path(args.output, f"{args.name}.parquet"))
