"""Clean, audit and report on retail orders."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.audit import audit_orders, get_deduplicated_rows
from orderlens.plans.current import CurrentOrders
from orderlens.plans.export import export_display_copies
from orderlens.plans.file_loads import clean_exports, load_exports
from orderlens.plans.gate import DeliveryQualityGate
from orderlens.plans.merge import MergedOrders
from orderlens.plans.publish import PublishTarget, require_disjoint_paths, run_pipeline
from orderlens.plans.restate import MonthlySales
from orderlens.plans.reviewed import ReviewedOrders
from orderlens.plans.version_history import VersionHistory
from orderlens.queries.catalog import QUERIES
from orderlens.schema import DECISIONS_SCHEMA, FEED_SCHEMA
from orderlens.settings import ConflictRule, Settings
from orderlens.sources import filesystem
from orderlens.sources.exports import read_export_lines
from orderlens.sources.orders import MissingColumnsError, read_orders
from orderlens.sources.sinks import FORMATS, write_table
from orderlens.sources.tables import read_table
from orderlens.streaming.duplicates import ConflictAlerts, NewOrders
from orderlens.streaming.feed import read_feed
from orderlens.streaming.quality import AuditedFeed, DailyQuality
from orderlens.streaming.sales import NetDailySales, RegionalSales

_FEED_JOBS = {
    "audit": AuditedFeed,
    "daily-quality": DailyQuality,
    "regional-sales": RegionalSales,
    "net-daily-sales": NetDailySales,
}
_HISTORY_JOBS = {"new-orders": NewOrders, "conflict-alerts": ConflictAlerts}


def _settings(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_orders(spark, args.history, settings=_settings(args))


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and audit raw orders, and publish the cleaned table and both reports."""
    target = PublishTarget(spark, args.destination, args.format)
    for row in run_pipeline(
        args.source, target, args.source_format, _settings(args), args.multi_line
    ):
        print(f"{row.Count:>15,}  {row.Metric}")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write display copies of published tables."""
    published = PublishTarget(spark, args.source, args.source_format)
    export_display_copies(
        published, PublishTarget(spark, args.destination, args.format)
    )


def _load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV exports with differing headers, and quarantine what cannot be read."""
    require_disjoint_paths(spark, args.source, args.destination)
    job = clean_exports if args.clean else load_exports
    job(read_export_lines(spark, args.source), args.destination, _settings(args))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge deliveries into a stored cleaned table and restate its monthly sales."""
    orders = MergedOrders(spark, filesystem.join(args.store, "orders"), _settings(args))
    monthly_sales = MonthlySales(
        spark, filesystem.join(args.store, "sales_by_month"), orders
    )
    orders.start_from(_history(spark, args))
    monthly_sales.start()
    for delivery_path in args.deliveries:
        monthly_sales.apply(read_table(spark, delivery_path, FEED_SCHEMA))


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace stored orders by the latest versions in the deliveries."""
    orders = CurrentOrders(spark, args.store, _settings(args))
    orders.start_from(_history(spark, args))
    for delivery_path in args.deliveries:
        orders.upsert(read_table(spark, delivery_path, FEED_SCHEMA))


def _versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep every version of each order with the period in which it held."""
    versions = VersionHistory(spark, args.store, _settings(args))
    versions.start_from(_history(spark, args))
    for delivery_path in args.deliveries:
        versions.apply(read_table(spark, delivery_path, FEED_SCHEMA))


def _run_quality_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Release each source's daily delivery, or hold it if it has far more issues than the history."""
    for source in (args.history, args.feed):
        require_disjoint_paths(spark, source, args.destination)
    gate = DeliveryQualityGate(
        spark, args.destination, args.min_hits, args.rate_factor, _settings(args)
    )
    gate.run(_history(spark, args), read_table(spark, args.feed, FEED_SCHEMA))


def _review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply review decisions to a stored copy of the cleaned orders."""
    orders = ReviewedOrders(spark, args.store)
    orders.start_from(
        get_deduplicated_rows(audit_orders(_history(spark, args), _settings(args)))
    )
    orders.apply(read_table(spark, args.decisions, DECISIONS_SCHEMA))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the order feed."""
    if args.job in _FEED_JOBS:
        job = _FEED_JOBS[args.job](spark, args.store, _settings(args))
    elif args.history:
        job = _HISTORY_JOBS[args.job](
            spark, args.store, _history(spark, args), _settings(args)
        )
    else:
        raise SystemExit(f"{args.job} needs --history")
    job.start(
        read_feed(spark, args.feed, args.files_per_batch), args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, and show its first rows or write all of them."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, args.output, args.name, args.format)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    settings = argparse.ArgumentParser(add_help=False)
    group = settings.add_argument_group("audit settings")
    group.add_argument(
        "--high-discount", type=float, help="flag discounts above this fraction"
    )
    group.add_argument(
        "--mismatch-tolerance",
        type=float,
        help="dollars by which reported amounts may be off",
    )
    group.add_argument(
        "--fill-value", help="stands in for a missing region or ship mode"
    )
    group.add_argument("--conflict-rule", choices=[rule.value for rule in ConflictRule])
    group.add_argument(
        "--date-layout",
        dest="date_layouts",
        action="append",
        help="such as D/M/YYYY; repeatable",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="format of the tables to write",
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--source-format", choices=FORMATS, default="parquet")

    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, path_args: Sequence[str], *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    clean = add_command(
        "clean", _clean, ("source", "destination"), source, output, settings
    )
    clean.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks in quoted CSV cells",
    )
    add_command("export", _export, ("source", "destination"), source, output)
    load = add_command("load-files", _load_files, ("source", "destination"), settings)
    load.add_argument(
        "--clean", action="store_true", help="also write the cleaned orders as CSV"
    )
    add_command("merge", _merge, ("store", "history"), settings).add_argument(
        "deliveries", nargs="*"
    )
    add_command("upsert", _upsert, ("store", "history"), settings).add_argument(
        "deliveries", nargs="*"
    )
    add_command("versions", _versions, ("store", "history"), settings).add_argument(
        "deliveries", nargs="*"
    )
    gate = add_command(
        "gate", _run_quality_gate, ("history", "feed", "destination"), settings
    )
    gate.add_argument(
        "--min-hits",
        type=int,
        default=DeliveryQualityGate.min_hits,
        help="messages that a breach takes",
    )
    gate.add_argument(
        "--rate-factor",
        type=float,
        default=DeliveryQualityGate.rate_factor,
        help="times the usual rate",
    )
    add_command("review", _review, ("store", "history", "decisions"), settings)

    stream = add_command("stream", _stream, (), settings)
    stream.add_argument("job", choices=[*_FEED_JOBS, *_HISTORY_JOBS])
    stream.add_argument("feed")
    stream.add_argument("store")
    stream.add_argument("--history", help="raw orders to compare the feed with")
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; by default the job stops once it has caught up",
    )
    stream.add_argument("--files-per-batch", type=int)

    query = add_command("query", _query, (), output)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="folder in which to write the result, under the query's name"
    )
    query.add_argument("--rows", type=int, default=50, help="rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster settings come from ``spark-submit`` or the Spark defaults."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.builder.appName("orderlens").getOrCreate(), args)
    except MissingColumnsError as error:
        raise SystemExit(str(error)) from error
