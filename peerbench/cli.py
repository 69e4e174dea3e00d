"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from peerbench.insights import history, learners
from peerbench.jobs import (
    build,
    dashboard,
    profile,
    quality_gate,
    refresh,
    restate,
    uploads,
)
from peerbench.learning import early_warning, pair_estimates, segments, session_domains
from peerbench.operators.frames import create_empty_df, table_row_counts
from peerbench.plans.model import Model
from peerbench.reports.signals import FOLLOW_UP_EXPORT, publish_follow_up_export
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.session import get_session
from peerbench.sources.schemas import SCHEMAS
from peerbench.sources.store import Store
from peerbench.sources.tables import CsvSources, ParquetSources, Sources
from peerbench.streaming.corrections import LatestCorrectionsStream
from peerbench.streaming.events import (
    EventFactStream,
    ProgressionMartStream,
    WeeklyQualityStream,
)
from peerbench.streaming.job import Inbox
from peerbench.streaming.uploads import UploadLedgerStream

_QUERY_PACKAGES = (
    "plans",
    "reports",
    "profiling",
    "stewardship",
    "insights",
    "learning",
    "jobs",
    "streaming",
)
_SOURCE_FORMATS = {"csv": CsvSources, "parquet": ParquetSources}
_EVENT_STREAMS = {
    "fact": EventFactStream,
    "mart": ProgressionMartStream,
    "weekly-quality": WeeklyQualityStream,
}
_PRODUCTS = {
    "monthly-snapshots": history.backfill_snapshots,
    "review-packets": learners.publish_review_packets,
    "early-warnings": early_warning.publish_early_warnings,
    "pair-estimates": pair_estimates.publish_pair_estimates,
    "segments": segments.publish_segments,
    "domain-suggestions": session_domains.publish_suggestions,
}
_MAX_DISPLAY_ROWS = 200


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("peerbench").setLevel(logging.INFO)
    if options.model and options.target and Path(options.model) == Path(options.target):
        raise SystemExit(
            "The result would replace the model; give --target a folder of its own"
        )
    spark = SparkSession.getActiveSession() or get_session(options.master)
    return options.run(spark, options) or 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's `queries` module, by name."""
    modules = [
        import_module(f"peerbench.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the whole model and print each table's rows."""
    store = Store(spark, options.target)
    _show(
        table_row_counts(
            build.build_model(_create_sources(spark, options), store, options.rules)
        )
    )


def _ensure(spark: SparkSession, options: Namespace) -> None:
    """Build the model only if no complete one is stored."""
    store = Store(spark, options.target)
    version, built = build.ensure_model(
        _create_sources(spark, options), store, options.rules
    )
    print(f"Version {version.number} {'was built' if built else 'is complete'}")


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Refresh the dashboard's reports, building the model first if it is absent."""
    stores = Store(spark, options.model), Store(spark, options.target)
    reports = dashboard.refresh_dashboard(
        _create_sources(spark, options), *stores, options.rules
    )
    _show(dashboard.dashboard_metrics(reports))


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the follow-up list of a stored model as CSV and print its folder."""
    mart = _load_stored_model(spark, options).mart
    exported = publish_follow_up_export(mart, Store(spark, options.target))
    print(*exported.folders(FOLLOW_UP_EXPORT))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Derive further tables from a stored model and print each one's rows."""
    publish = _PRODUCTS[options.product]
    _show(
        table_row_counts(
            publish(_load_stored_model(spark, options), Store(spark, options.target))
        )
    )


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Store every finding about the sources and print their counts."""
    findings = profile.profile_sources(
        _create_model(spark, options), Store(spark, options.target)
    )
    _show(profile.profile_metrics(findings))


def _gate(spark: SparkSession, options: Namespace) -> int:
    """Run the data-quality tests; exit with 1 if any fails."""
    outcome = quality_gate.run_quality_gate(
        _create_model(spark, options), Store(spark, options.target)
    )
    _show(outcome.version[quality_gate.RESULTS_TABLE])
    return 0 if outcome.passed else 1


def _uploads(spark: SparkSession, options: Namespace) -> None:
    """Load a Parquet table of uploaded CSV files."""
    files = _read_parquet_or_empty(spark, "assessment_uploads", options.uploads)
    _show(
        table_row_counts(
            uploads.load_assessment_uploads(files, Store(spark, options.target))
        )
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Apply corrections and roster updates to a stored model and count the moves."""
    version = refresh.refresh_mart(
        Store(spark, options.model),
        _read_parquet_or_empty(spark, "assessment_corrections", options.corrections),
        _read_parquet_or_empty(spark, "roster_updates", options.updates),
    )
    _show(refresh.read_status_changes(version).groupBy("change_kind").count())


def _restate(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a stored model with all uploads, corrections and roster updates folded in."""
    deliveries = ParquetSources(spark, options.deliveries)
    version = restate.restate_model(Store(spark, options.model), deliveries)
    _show(version[restate.TOTALS].orderBy("section", "item"))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Take in the files that have arrived in an inbox, once or at an interval."""
    store = Store(spark, options.target)
    if options.job == "corrections":
        job = LatestCorrectionsStream(store)
    elif options.job == "uploads":
        job = UploadLedgerStream(store)
    elif options.model:
        job = _EVENT_STREAMS[options.job](_load_stored_model(spark, options), store)
    else:
        raise SystemExit(
            f"The {options.job} stream takes its roster and links from --model"
        )
    inbox = Inbox(options.inbox, options.format, options.files_per_batch)
    if options.every:
        job.start(inbox, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(inbox)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one query on Parquet sources; write its result, or print the first rows."""
    result = discover_queries()[options.name](spark, options.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the folders of a store that its current version no longer uses."""
    for folder in Store(spark, options.target).superseded_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "peerbench", description="Cohort benchmarking on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    locations = {
        "--sources": "folder of the four source tables",
        "--model": "folder of the stored model",
        "--target": "folder of the store to write",
        "--uploads": "Parquet table of uploads",
        "--deliveries": "folder of the Parquet tables of uploads, corrections and updates",
        "--inbox": "folder into which files arrive",
    }

    def command(run: Callable, *needed: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run, model=None, target=None)
        for name in needed:
            options.add_argument(name, required=True, help=locations[name])
        if "--sources" in needed:
            options.add_argument("--format", choices=_SOURCE_FORMATS, default="csv")
            options.add_argument(
                "--rules", type=_rules, default=DEFAULT_RULES, help="JSON file"
            )
        return options

    for run in (_build, _ensure, _profile, _gate):
        command(run, "--sources", "--target")
    command(_dashboard, "--sources", "--model", "--target")
    command(_export, "--model", "--target")
    command(_publish, "--model", "--target").add_argument("product", choices=_PRODUCTS)
    command(_uploads, "--uploads", "--target")
    command(_restate, "--model", "--deliveries")
    command(_superseded, "--target")

    changes = command(_refresh, "--model")
    changes.add_argument(
        "--corrections", help="Parquet table of assessment corrections"
    )
    changes.add_argument("--updates", help="Parquet table of roster updates")

    stream = command(_stream, "--inbox", "--target")
    stream.add_argument("job", choices=[*_EVENT_STREAMS, "corrections", "uploads"])
    stream.add_argument("--model", help=locations["--model"])
    stream.add_argument("--format", choices=_SOURCE_FORMATS, default="parquet")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query = command(_query)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("folder", help="folder of Parquet sources")
    query.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser


def _rules(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text(encoding="utf-8"))


def _create_sources(spark: SparkSession, options: Namespace) -> Sources:
    return _SOURCE_FORMATS[options.format](spark, options.sources)


def _create_model(spark: SparkSession, options: Namespace) -> Model:
    return Model(_create_sources(spark, options), options.rules)


def _load_stored_model(spark: SparkSession, options: Namespace) -> Model:
    return Model.stored(Store(spark, options.model).current())


def _read_parquet_or_empty(
    spark: SparkSession, table: str, path: str | None
) -> DataFrame:
    schema = SCHEMAS[table]
    return (
        spark.read.schema(schema).parquet(path)
        if path
        else create_empty_df(spark, schema)
    )


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)
