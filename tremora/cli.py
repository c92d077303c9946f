"""Cleaning, analysis and magnitude models for earthquake catalogs on Apache Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tremora import reports
from tremora.errors import InputError
from tremora.operators import history, learning
from tremora.plans.batch import dashboard, documents, etl
from tremora.plans.charts import tiles
from tremora.plans.models import estimates, promotion, validation
from tremora.plans.quality import downloads, records
from tremora.plans.revisions import catalog, events, yearly
from tremora.plans.seismicity import rate_model, scales
from tremora.session import build_session
from tremora.sources import tables
from tremora.sources.store import TableStore
from tremora.sources.versions import VersionedStore
from tremora.streaming import alerts, cleaning, scoring, sequences, totals

log = logging.getLogger(__name__)

# Job name -> (job class, stream reader, optional function that prepares its historical data).
_STREAMS = {
    "recent-clean": (cleaning.RecentEventsCleaner, tables.stream_feed, None),
    "yearly-frequency": (totals.YearlyFrequency, tables.stream_history, None),
    "daily-activity": (totals.DailyActivity, tables.stream_feed, None),
    "depth-profile": (
        totals.LiveDepthProfile,
        tables.stream_feed,
        history.finite_quakes,
    ),
    "strong-event-alerts": (alerts.StrongEventAlerts, tables.stream_feed, None),
    "cell-record-alerts": (
        alerts.CellRecordAlerts,
        tables.stream_feed,
        history.located_quakes,
    ),
    "swarm-sessions": (sequences.SwarmSessions, tables.stream_feed, None),
    "aftershock-watch": (sequences.AftershockWatch, tables.stream_feed, None),
    "magnitude-scoring": (
        scoring.MagnitudeScorer,
        tables.stream_feed,
        history.finite_quakes,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _list_reports()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tremora").setLevel(logging.INFO)
    try:
        args.run(build_session(f"tremora {args.command}"), args)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tremora", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")

    def add_command(
        name: str, handler: Callable, *argument_adders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    defaults = etl.EtlSettings()
    load = add_command("etl", _etl, _add_store_arguments, _add_forest_arguments)
    load.add_argument(
        "--history", required=True, help="the historical CSV file or folder"
    )
    load.add_argument(
        "--recent", required=True, help="the recent-events CSV file or folder"
    )
    load.add_argument("--date-pattern", default=defaults.date_pattern)
    load.add_argument("--prediction-year", type=int, default=defaults.prediction_year)
    load.add_argument(
        "--multiline", action="store_true", help="fields do hold line breaks"
    )
    load.add_argument(
        "--by-year", action="store_true", help="keep quakes in a folder per year"
    )

    charts = add_command("dashboard", _dashboard, _add_store_arguments)
    charts.add_argument("--output", required=True, help="where the datasets go")
    charts.add_argument("--output-format", default="parquet")

    report = add_command("report", _report, _add_data_argument)
    report.add_argument(
        "name", choices=reports.reports(), metavar="NAME", help="see: tremora list"
    )
    report.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are printed"
    )

    ingest = add_command("ingest", _ingest, _add_store_arguments)
    ingest.add_argument(
        "--files", required=True, help="a folder or glob of recent-events CSVs"
    )

    publish = add_command("publish", _publish, _add_data_argument, _add_store_arguments)
    derived_tables = [
        "quarantine",
        "downloads",
        "versions",
        "tiles",
        "scales",
        "triggering",
    ]
    publish.add_argument("table", choices=derived_tables)

    deliver = add_command("deliver", _deliver, _add_data_argument)
    deliver.add_argument("table", choices=["events", "catalog", "yearly"])
    deliver.add_argument(
        "--location", required=True, help="where the table's versions are kept"
    )
    deliver.add_argument(
        "--delivery",
        nargs=2,
        metavar=("LABEL", "PATH"),
        help="one delivery in Parquet; without it, each quarter of the feed is a delivery",
    )

    train = add_command("train", _train, _add_data_argument, _add_forest_arguments)
    train.add_argument("--model", required=True, help="a new folder for the model")
    train.add_argument(
        "--tune", type=int, nargs="+", metavar="DEPTH", help="depths to choose from"
    )

    retrain = add_command(
        "retrain", _retrain, _add_data_argument, _add_forest_arguments
    )
    retrain.add_argument(
        "--location", required=True, help="where models and scores are kept"
    )

    fill = add_command("fill", _fill, _add_data_argument, _add_store_arguments)
    fill.add_argument("--model", required=True, help="a model saved by: tremora train")

    stream = add_command("stream", _stream, _add_data_argument)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--location", required=True, help="where checkpoint and tables are kept"
    )
    stream.add_argument(
        "--every", help="an interval like '5 minutes'; else stop when caught up"
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )
    return parser


def _add_data_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="the folder of the raw Parquet tables"
    )


def _add_store_arguments(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--store", default="", help="the folder of the stored tables")
    target.add_argument(
        "--table-option", help="for a connector, the option that names a table"
    )
    parser.add_argument(
        "--format", default="parquet", help="the store's Spark data source"
    )
    parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    parser.add_argument(
        "--titles", action="store_true", help="fields are like 'AVG Magnitude'"
    )


def _add_forest_arguments(parser: ArgumentParser) -> None:
    defaults = learning.ForestConfig()
    parser.add_argument("--trees", type=int, default=defaults.trees)
    parser.add_argument("--max-depth", type=int, default=defaults.max_depth)
    parser.add_argument("--seed", type=int, default=defaults.seed)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_store(spark: SparkSession, args: Namespace) -> TableStore:
    store_cls = documents.DocumentStore if args.titles else TableStore
    return store_cls(
        spark, args.store, args.format, dict(args.option), args.table_option
    )


def _build_forest(args: Namespace) -> learning.ForestConfig:
    return learning.ForestConfig(args.trees, args.max_depth, args.seed)


def _list_reports() -> None:
    for category in reports.REPORT_MODULES_BY_CATEGORY:
        print(category)
        for name, report in reports.reports(category).items():
            print(f"  {name:32}{reports.get_description(report)}")


def _etl(spark: SparkSession, args: Namespace) -> None:
    """Clean both CSV inputs, train, predict, and overwrite the three stored tables."""
    settings = etl.EtlSettings(
        date_pattern=args.date_pattern,
        multiline=args.multiline,
        forest=_build_forest(args),
        prediction_year=args.prediction_year,
        quake_partitions=("year",) if args.by_year else (),
    )
    etl.run_etl(args.history, args.recent, _build_store(spark, args), settings)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Derive the map, trend and depth datasets from the three stored tables."""
    dashboard.run_dashboard(
        _build_store(spark, args), TableStore(spark, args.output, args.output_format)
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one report on the raw tables."""
    report_df = reports.reports()[args.name](spark, args.data)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Audit and parse CSV downloads with differing headers, quarantining invalid input."""
    downloads.ingest_files(args.files, _build_store(spark, args))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one of the tables that are derived from the raw ones."""
    store = _build_store(spark, args)
    if args.table == "quarantine":
        records.quarantine_records(tables.read_history(spark, args.data), store)
    elif args.table == "downloads":
        downloads.ingest_downloads(tables.read_download_lines(spark, args.data), store)
    elif args.table == "versions":
        events.store_version_history(tables.read_feed(spark, args.data), store)
    elif args.table in ("scales", "triggering"):
        job = (
            scales.convert_magnitudes
            if args.table == "scales"
            else rate_model.store_triggering
        )
        job(history.timed_quakes(tables.read_history(spark, args.data)), store)
    else:
        quakes_df = history.located_quakes(tables.read_history(spark, args.data))
        tiles.store_tile_pyramid(quakes_df, store)


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Apply feed deliveries to a versioned table, skipping labels that were already applied."""
    store = VersionedStore(spark, args.location)
    init_table, apply_batch = {
        "events": (None, events.upsert_delivery),
        "catalog": (catalog.start_catalog, catalog.merge_feed),
        "yearly": (yearly.start_yearly_table, yearly.refresh_yearly_table),
    }[args.table]
    if init_table:
        init_table(store, history.finite_quakes(tables.read_history(spark, args.data)))
    if args.delivery:
        label, path = args.delivery
        batches = [(label, spark.read.schema(tables.FEED_SCHEMA).parquet(path))]
    else:
        batches = events.iter_quarterly_batches(tables.read_feed(spark, args.data))
    for label, batch_df in batches:
        apply_batch(store, label, batch_df)
        log.info("Delivery %s is in %s", label, args.location)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a random forest on the historical catalog and save it."""
    quakes_df = history.finite_quakes(tables.read_history(spark, args.data))
    if args.tune:
        validation.tune_depth(
            quakes_df, args.model, args.tune, forest=_build_forest(args)
        ).show()
    else:
        learning.save_model(
            learning.train_forest(quakes_df, _build_forest(args)), args.model
        )


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a random forest for each new quarter of the feed and promote it if it scores better."""
    registry = promotion.ModelRegistry(VersionedStore(spark, args.location))
    quakes_df = history.finite_quakes(tables.read_history(spark, args.data))
    registry.retrain(quakes_df, tables.read_feed(spark, args.data), _build_forest(args))
    registry.scores().orderBy("version").show()


def _fill(spark: SparkSession, args: Namespace) -> None:
    """Impute missing magnitudes in the historical catalog with a saved random forest."""
    raw_df = tables.read_history(spark, args.data)
    estimates.fill_missing_magnitudes(raw_df, args.model, _build_store(spark, args))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in the data folder."""
    job_cls, read_stream, clean_history = _STREAMS[args.job]
    job_input = (
        clean_history(tables.read_history(spark, args.data)) if clean_history else spark
    )
    options = {"maxFilesPerTrigger": str(args.max_files)} if args.max_files else {}
    job = job_cls(job_input, args.location)
    job.start(read_stream(spark, args.data, **options), args.every).awaitTermination()
