"""The command line: one subcommand per job, for a scheduler to call and to retry."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from purser.functions.scores import METRIC_COLUMNS
from purser.operators.boosting import TreeSettings, build_gbt_classifier
from purser.operators.csv_records import parse_feed_tables
from purser.operators.ml_pipeline import TabularClassifier
from purser.operators.target_encoding import TargetEncodedTreeEstimator
from purser.plans import challenges, multiclass, release
from purser.plans.end_to_end import train_then_score
from purser.plans.features import (
    build_bucketed_features,
    create_features_from_folders,
    quarantine_lines,
    store_bucketed_sources,
)
from purser.plans.history import HISTORY_TABLE, ScoringHistory, days_between
from purser.plans.loading import create_features_from_records, load_csv_folders
from purser.plans.retraining import retrain_on_drift
from purser.plans.runs import DEFAULT_EXPERIMENT
from purser.plans.scoring import export_pipeline, score_bucketed, score_production
from purser.plans.selection import select_and_promote
from purser.plans.training import (
    TrainingJob,
    continue_training,
    train_and_promote,
    train_candidate,
)
from purser.plans.tuning import adaptive_search, grid_search
from purser.queries import (
    features,
    models,
    monitoring,
    preprocessing,
    registry,
    runs,
    scoring,
    streams,
    training,
)
from purser.queries.inputs import load_passenger_sources
from purser.schemas import (
    FEATURE_TABLE,
    MAIN_MODEL,
    PASSENGER_FEEDS,
    PASSENGER_ROLES,
    PREDICTIONS_TABLE,
    Roles,
)
from purser.session import start_session
from purser.sources.catalog import BucketedTables
from purser.sources.csv_files import read_delivered_lines
from purser.sources.datasets import Dataset
from purser.sources.registry import Registry
from purser.sources.scratch import scratch_scope
from purser.sources.warehouse import Warehouse
from purser.streaming import deliveries

_MAX_DISPLAY_ROWS = 50


def _get_feed_directories(options: argparse.Namespace) -> dict[str, str]:
    return {feed.name: getattr(options, feed.name) for feed in PASSENGER_FEEDS}


def _build_training_job(options: argparse.Namespace, compare: bool) -> TrainingJob:
    settings = TreeSettings(options.trees, options.depth, options.learning_rate)
    return TrainingJob(
        options.model, options.experiment, options.metric, compare, settings
    )


def build_features(store: Registry, options: argparse.Namespace) -> None:
    """Replace the feature table from three CSV feeds, setting bad lines aside."""
    create = (
        create_features_from_records
        if options.multiline
        else create_features_from_folders
    )
    create(store.warehouse, _get_feed_directories(options), options.table)


def load_csv(store: Registry, options: argparse.Namespace) -> DataFrame:
    """Replace the typed source tables from CSV files whose quoted fields may span lines."""
    return (
        load_csv_folders(store.warehouse, _get_feed_directories(options))
        .groupBy("feed", "reason")
        .count()
    )


def build_bucketed(store: Registry, options: argparse.Namespace) -> None:
    """Replace the feature table of a catalog database from its bucketed sources, without a shuffle."""
    tables = BucketedTables(
        store.spark, options.catalog_database, PASSENGER_ROLES.key, options.buckets
    )
    if options.loaded:
        store_bucketed_sources(
            tables, load_passenger_sources(store.spark, options.loaded)
        )
    build_bucketed_features(tables, options.table)
    if options.score:
        score_bucketed(
            store, tables, options.model, options.table, options.predictions_table
        )


def train(store: Registry, options: argparse.Namespace) -> DataFrame:
    """Train on the feature table, register the model and promote it if it is at least as good."""
    job = _build_training_job(options, options.compare)
    if options.pipeline:
        job = replace(
            job,
            estimator=TabularClassifier(build_gbt_classifier(job.settings)).setRoles(
                job.roles
            ),
        )
    elif options.target_encode:
        job = replace(
            job,
            estimator=TargetEncodedTreeEstimator(
                options.target_encode, job.roles, job.settings
            ),
        )
    elif options.estimator:
        job = replace(job, estimator=resolve_name(options.estimator))
    return (train_candidate if options.hold else train_and_promote)(
        store, options.run_key, job, options.table
    )


def select(store: Registry, options: argparse.Namespace) -> DataFrame:
    """Try several estimators, then train and register the best and promote it if it is at least as good."""
    candidates = {name: resolve_name(name) for name in options.estimators}
    job = TrainingJob(
        options.model, options.experiment, options.metric, options.compare
    )
    return select_and_promote(store, options.run_key, candidates, job, options.table)


def add_trees(store: Registry, options: argparse.Namespace) -> DataFrame:
    """Give the Production model further trees, register the result and promote it if it is at least as good."""
    return continue_training(
        store,
        options.run_key,
        _build_training_job(options, options.compare),
        options.table,
    )


def train_multiclass(store: Registry, options: argparse.Namespace) -> DataFrame | None:
    """Train and evaluate a classifier for a label with any number of classes; with --model, release it as well."""
    if bool(options.model) != bool(options.run_key):
        raise SystemExit("train-multiclass takes --model and --run-key together")
    roles = Roles(
        options.key,
        options.label,
        *map(tuple, (options.categorical, options.numeric, options.binary)),
    )
    settings = TreeSettings(options.trees, options.depth, options.learning_rate)
    is_text = (
        dict(store.warehouse.read(options.table).dtypes)[options.label] == "string"
    )
    classes = options.classes if is_text else list(map(int, options.classes))
    if options.model:
        job = replace(
            _build_training_job(options, options.compare), roles=roles, classes=classes
        )
        return train_and_promote(store, options.run_key, job, options.table)
    run, _ = multiclass.train_multiclass(
        store, roles, classes, options.table, settings, options.experiment
    )
    print(f"Run {run.run_id}: {dict(run.metrics)}")
    return None


def export(store: Registry, options: argparse.Namespace) -> None:
    """Write the Production model as an MLlib pipeline, which any Spark application can load."""
    live = export_pipeline(store, options.folder, options.model)
    print(f"Exported version {live.version_no} of {live.model_name}")


def score(store: Registry, options: argparse.Namespace) -> None:
    """Replace the predictions table with the Production model's classes."""
    live = score_production(
        store, options.model, options.table, options.predictions_table, options.check
    )
    print(f"Scored {options.table} with version {live.version_no} of {live.model_name}")


def train_and_score(store: Registry, options: argparse.Namespace) -> None:
    """Build features, put a new model live without comparing, score, and fail on an empty result."""
    lines = read_delivered_lines(store.spark, _get_feed_directories(options))
    quarantine_lines(store.warehouse, lines, options.table)
    job = _build_training_job(options, compare=False)
    train_then_score(
        store,
        options.run_key,
        parse_feed_tables(lines),
        job,
        options.table,
        options.predictions_table,
    )


def refresh(store: Registry, options: argparse.Namespace) -> DataFrame:
    """Merge new CSV files into the feature table, retrain if they have drifted, and score again."""
    lines = read_delivered_lines(store.spark, _get_feed_directories(options))
    job = _build_training_job(options, compare=True)
    loaded = load_passenger_sources(store.spark, options.loaded)
    tables = (options.table, options.predictions_table)
    return retrain_on_drift(
        store, options.run_key, loaded, lines, options.threshold, job, *tables
    )


def score_day(store: Registry, options: argparse.Namespace) -> None:
    """Add one day's predictions to the history, replacing any earlier attempt at that day."""
    history = ScoringHistory(store, options.model, options.history_table)
    run = history.score_unscored if options.only_unscored else history.score_day
    run(store.warehouse.read(options.table), options.date)


def catch_up(store: Registry, options: argparse.Namespace) -> None:
    """Score the days that the history lacks, each with the version that was live when it was due."""
    history = ScoringHistory(store, options.model, options.history_table)
    history.score_missed_days(
        store.warehouse.read(options.table), days_between(options.first, options.last)
    )


def promote(store: Registry, options: argparse.Namespace) -> DataFrame:
    """Register finished runs and decide each model's newest version, or its whole backlog."""
    if options.backlog and not options.run_key:
        raise SystemExit("promote --backlog needs a --run-key")
    release.register_versions(store, store["training_runs"])
    decide = (
        partial(release.clear_backlog, key=options.run_key)
        if options.backlog
        else release.apply_promotion
    )
    return decide(store, metric=options.metric).groupBy("outcome").count()


def challenge(store: Registry, options: argparse.Namespace) -> DataFrame:
    """Register a model's finished runs, and decide the newest by its AUC against Production on a labelled table."""
    own = store.only([options.model])
    rows = store.warehouse.read(options.table)
    release.register_versions(own, own["training_runs"])
    return challenges.promote_by_auc(
        own, rows, f"{options.model}/{options.run_key}", options.min_lead
    )


def roll_back(store: Registry, options: argparse.Namespace) -> DataFrame:
    """Put a model's previous Production version back, if it has one."""
    return release.roll_back(
        store, col("model_name") == options.model, f"{options.model}/{options.run_key}"
    )


def release_runs(store: Registry, options: argparse.Namespace) -> DataFrame:
    """Take runs from a table of their scored rows to logged metrics, versions and decisions."""
    predictions = store.warehouse.read(options.scored_table)
    decisions = release.release_evaluated_runs(
        store, predictions, options.run_key, metric=options.metric
    )
    return decisions.groupBy("outcome").count()


def tune(store: Registry, options: argparse.Namespace) -> DataFrame:
    """Try classifier settings on the feature table and log every trial."""
    return (adaptive_search if options.adaptive else grid_search)(
        store, store.warehouse.read(options.table)
    )


def follow(store: Registry, options: argparse.Namespace) -> None:
    """Load CSV files as they land, and keep typed tables, features and, with --score, classes current."""
    warehouse, every = store.warehouse, options.every
    running = [deliveries.land_files(warehouse, _get_feed_directories(options), every)]
    if not every:
        running[0].awaitTermination()
    lines = warehouse.stream(deliveries.LINES_TABLE)
    running += [
        deliveries.ingest_lines(lines, warehouse, every),
        deliveries.maintain_features(lines, warehouse, every),
    ]
    if options.score:
        running.append(deliveries.score_arrivals(lines, store, options.model, every))
    if every:
        store.spark.streams.awaitAnyTermination()
        return
    for stream in running:
        stream.awaitTermination()


def query(store: Registry, options: argparse.Namespace) -> DataFrame | None:
    """Run a query on a folder of Parquet tables, and show its first rows or store all of them."""
    result = get_available_queries()[options.name](store.spark, options.folder)
    if not options.into:
        return result
    store.warehouse.overwrite(result, options.into)
    return None


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """The queries by name; each takes a session and a folder."""
    return {
        name: function
        for module in (
            features,
            preprocessing,
            training,
            models,
            runs,
            registry,
            scoring,
            monitoring,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    def group(*arguments: tuple[str, dict]) -> argparse.ArgumentParser:
        shared = argparse.ArgumentParser(add_help=False)
        for name, settings in arguments:
            shared.add_argument(name, **settings)
        return shared

    defaults = TreeSettings()
    feeds = group(
        *[
            (f"--{feed.name}", {"required": True, "help": "CSV file or folder"})
            for feed in PASSENGER_FEEDS
        ]
    )
    table = group(("--table", {"default": FEATURE_TABLE, "help": "the feature table"}))
    model = group(
        ("--model", {"default": MAIN_MODEL, "help": "the model's name in the registry"})
    )
    metric = group(
        ("--metric", {"default": release.DEFAULT_METRIC, "choices": METRIC_COLUMNS})
    )
    run_key = group(
        (
            "--run-key",
            {"required": True, "help": "names this launch; retries pass the same key"},
        )
    )
    compare = group(
        ("--compare", {"action": argparse.BooleanOptionalAction, "default": True})
    )
    output = group(("--predictions-table", {"default": PREDICTIONS_TABLE}))
    history = group(("--history-table", {"default": HISTORY_TABLE}))
    fit = group(
        ("--experiment", {"default": DEFAULT_EXPERIMENT}),
        ("--trees", {"type": int, "default": defaults.n_estimators}),
        ("--depth", {"type": int, "default": defaults.max_depth}),
        ("--learning-rate", {"type": float, "default": defaults.learning_rate}),
    )

    parser = argparse.ArgumentParser(
        prog="purser", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder of all stored tables"
    )
    parser.add_argument(
        "--database", help="also register the tables in this catalog database"
    )
    parser.add_argument(
        "--snapshot", help="a folder with the registry's earlier history, read in place"
    )
    commands = parser.add_subparsers(required=True)

    def command(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, parents=parents
        )
        sub.set_defaults(job=job)
        return sub

    sub = command(build_features, feeds, table)
    sub.add_argument(
        "--multiline",
        action="store_true",
        help="quoted fields may span lines, as in load-csv",
    )
    command(load_csv, feeds)
    sub = command(build_bucketed, table, model, output)
    sub.add_argument(
        "--score",
        action="store_true",
        help="also replace the predictions, in the same buckets",
    )
    sub.add_argument("catalog_database")
    sub.add_argument(
        "--buckets",
        type=int,
        required=True,
        help="the same number for all tables of the database",
    )
    sub.add_argument(
        "--loaded",
        help="first replace the bucketed sources by the tables of this folder",
    )
    sub = command(train, table, model, metric, run_key, fit, compare)
    sub.add_argument(
        "--hold",
        action="store_true",
        help="register the version but leave it undecided",
    )
    kinds = sub.add_mutually_exclusive_group()
    kinds.add_argument(
        "--pipeline", action="store_true", help="save the model as an MLlib pipeline"
    )
    kinds.add_argument(
        "--target-encode",
        nargs="+",
        metavar="COLUMN",
        help="inputs with very many categories",
    )
    kinds.add_argument(
        "--estimator",
        metavar="MODULE:NAME",
        help="fit this object instead of the trees",
    )
    command(add_trees, table, model, metric, run_key, fit, compare)
    sub = command(select, table, model, metric, run_key, compare)
    sub.add_argument("--experiment", default=DEFAULT_EXPERIMENT)
    sub.add_argument("estimators", nargs="+", metavar="MODULE:NAME")
    sub = command(train_multiclass, table, metric, fit, compare)
    sub.add_argument(
        "--model",
        help="refit on all rows, register under this name and decide on promotion",
    )
    sub.add_argument(
        "--run-key", help="with --model: names this launch; retries pass the same key"
    )
    sub.add_argument("--key", default=PASSENGER_ROLES.key)
    sub.add_argument("--label", required=True)
    sub.add_argument("--classes", nargs="+", required=True)
    for role in ("categorical", "numeric", "binary"):
        sub.add_argument(f"--{role}", nargs="+", default=[], metavar="COLUMN")
    command(export, model).add_argument("folder", help="a new folder")
    sub = command(score, table, model, output)
    sub.add_argument(
        "--check", action="store_true", help="fail unless the written table holds rows"
    )
    command(train_and_score, feeds, table, model, metric, run_key, fit, output)
    sub = command(refresh, feeds, table, model, metric, run_key, fit, output)
    sub.add_argument(
        "--loaded",
        required=True,
        help="the folder of the source tables that the table was built from",
    )
    sub.add_argument(
        "--threshold",
        type=float,
        default=0.2,
        help="the stability index at which to retrain",
    )
    sub = command(score_day, table, model, history)
    sub.add_argument("--date", type=date.fromisoformat, required=True)
    sub.add_argument(
        "--only-unscored",
        action="store_true",
        help="add only passengers who never had a class",
    )
    sub = command(catch_up, table, model, history)
    sub.add_argument("--first", type=date.fromisoformat, required=True)
    sub.add_argument("--last", type=date.fromisoformat, required=True)
    sub = command(promote, metric)
    sub.add_argument("--backlog", action="store_true")
    sub.add_argument(
        "--run-key", help="with --backlog: names this launch; retries pass the same key"
    )
    sub = command(challenge, table, model, run_key)
    sub.add_argument(
        "--min-lead",
        type=float,
        default=0.0,
        help="the lead that it needs, in standard errors",
    )
    command(roll_back, model, run_key)
    command(release_runs, metric, run_key).add_argument("--scored-table", required=True)
    command(tune, table).add_argument("--adaptive", action="store_true")
    sub = command(follow, feeds, model)
    sub.add_argument("--score", action="store_true")
    sub.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute' instead of catching up once",
    )
    sub = command(query)
    sub.add_argument("name", choices=sorted(get_available_queries()), metavar="name")
    sub.add_argument("folder")
    sub.add_argument("--into", help="store the result as this table")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    spark = start_session()
    snapshot = Dataset(spark, options.snapshot) if options.snapshot else None
    with scratch_scope():
        report = options.job(
            Registry(Warehouse(spark, options.warehouse, options.database), snapshot),
            options,
        )
        if report is not None:
            report.show(_MAX_DISPLAY_ROWS, truncate=False)
