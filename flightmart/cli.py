"""Command-line interface. Commands exit with status 1 if a file fails to load or an audit rule fails."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flightmart.catalog import all_queries
from flightmart.cube.requests import CubeRequest, evaluate_request
from flightmart.cube.storage import refresh_cube, refresh_daily_summary
from flightmart.functions.dates import DATE_FORMATS
from flightmart.plans.daily import refresh_warehouse
from flightmart.plans.inputs import SourceFiles, convert_sources, read_lookups
from flightmart.plans.load import LoadOptions, load_from_files, load_from_tables
from flightmart.plans.prepare_weather import prepare_weather
from flightmart.plans.profile_inputs import profile_inputs
from flightmart.plans.publish import publish_warehouse
from flightmart.plans.quarantine import add_missing_airports, replay_quarantine
from flightmart.plans.restate import restate_weather
from flightmart.quality.audit import audit_warehouse
from flightmart.quality.targets import AuditThresholds
from flightmart.session import build_session
from flightmart.sources.database import Database
from flightmart.sources.delimited import read_weather
from flightmart.streaming.load import start_file_load
from flightmart.warehouse.ledger import filter_loaded_flights
from flightmart.warehouse.store import Warehouse
from flightmart.weather.hourly import deduplicate_hours

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightmart").setLevel(logging.INFO)
    return (
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
        or 0
    )


def _create(spark: SparkSession, args: Namespace) -> None:
    """Create any missing warehouse tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.adopt and not warehouse.adopt(args.adopt).dates.exists():
        warehouse.restore_dates()
    warehouse.create()


def _load_tables(spark: SparkSession, args: Namespace) -> int:
    """Load the pending files from a folder of Parquet tables."""
    return int(
        bool(
            load_from_tables(
                spark, args.data_dir, args.warehouse, _build_load_options(args)
            ).failed
        )
    )


def _load_files(spark: SparkSession, args: Namespace) -> int:
    """Load the pending CSV files from a landing folder."""
    return int(
        bool(
            load_from_files(
                spark,
                _build_source_files(args),
                args.warehouse,
                _build_load_options(args),
            ).failed
        )
    )


def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files as they appear in a landing folder."""
    warehouse = Warehouse(spark, args.warehouse)
    start_file_load(
        _build_source_files(args), warehouse, args.every, _build_load_options(args)
    ).awaitTermination()


def _daily(spark: SparkSession, args: Namespace) -> int:
    """Load the pending files from a folder of Parquet tables, audit the warehouse and refresh the cube."""
    result = refresh_warehouse(
        spark, args.data_dir, args.warehouse, args.cube, _build_load_options(args)
    )
    return int(bool(result.load.failed))


def _replay_rejected(spark: SparkSession, args: Namespace) -> None:
    """Add missing airports from a folder of Parquet tables and replay the quarantined flights that reference them."""
    warehouse = Warehouse(spark, args.warehouse)
    lookups = read_lookups(spark, args.data_dir)
    add_missing_airports(warehouse, lookups.airports, lookups.zones)
    replay_quarantine(warehouse, lookups.weather)


def _restate_weather(spark: SparkSession, args: Namespace) -> None:
    """Update the stored facts with hourly observations from a newer weather CSV."""
    restate_weather(
        Warehouse(spark, args.warehouse),
        deduplicate_hours(read_weather(spark, args.weather)),
    )


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert the source text files to a new folder of Parquet tables."""
    convert_sources(spark, _build_source_files(args), args.data_dir)


def _prepare_weather(spark: SparkSession, args: Namespace) -> None:
    """Export the matched airports and the hourly weather from saved responses."""
    prepare_weather(spark, args.data_dir, args.output_dir)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the matched airports and the weather."""
    profile_inputs(spark, args.data_dir, args.report_dir).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _audit(spark: SparkSession, args: Namespace) -> int:
    """Run the 34 audit rules."""
    results = audit_warehouse(
        spark, args.warehouse, AuditThresholds(**args.targets)
    ).toPandas()
    print(results.drop(columns="all_passed").to_string(index=False))
    return int(not results["all_passed"].all())


def _process_cube(spark: SparkSession, args: Namespace) -> None:
    """Materialize or refresh the cube's measures for every combination of dimension members."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_cube(warehouse, warehouse.cube)


def _refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Add newly loaded files to the daily summary."""
    warehouse = Warehouse(spark, args.warehouse)
    loaded_flights = filter_loaded_flights(
        warehouse.facts.read(), warehouse.ledger.read()
    )
    refresh_daily_summary(warehouse.daily_summary, loaded_flights)


def _cube(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a cube request given as JSON."""
    warehouse = Warehouse(spark, args.warehouse)
    star = (
        replace(warehouse.star(), facts=warehouse.cube.read())
        if args.processed
        else warehouse.star()
    )
    _write_or_show(
        evaluate_request(star, CubeRequest.from_dict(json.loads(args.request))),
        args.output,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the warehouse to the SQL database at a JDBC URL."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    publish_warehouse(
        Warehouse(spark, args.warehouse),
        Database(spark, args.url, properties, args.connections),
    )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that are no longer referenced by any table."""
    for folder in Warehouse(spark, args.warehouse).superseded():
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a folder of Parquet tables."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_source_files(args: Namespace) -> SourceFiles:
    return SourceFiles(
        args.flights,
        args.airlines,
        args.airports,
        args.zones,
        args.weather,
        args.pattern,
    )


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(
        stop_at_failure=not args.keep_going,
        date_formats=args.date_format or DATE_FORMATS,
        check_dimensions=args.check_dimensions,
        quarantine=args.quarantine,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="flightmart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    create = add_command("create", _create, "warehouse")
    load_tables = add_command("load-tables", _load_tables, "data_dir", "warehouse")
    load_files = add_command("load-files", _load_files, "warehouse")
    stream_files = add_command("stream-files", _stream_files, "warehouse")
    daily = add_command("daily", _daily, "data_dir", "warehouse")
    add_command("replay-rejected", _replay_rejected, "data_dir", "warehouse")
    add_command("restate-weather", _restate_weather, "weather", "warehouse")
    convert = add_command("convert", _convert, "data_dir")
    add_command("prepare-weather", _prepare_weather, "data_dir", "output_dir")
    add_command("profile", _profile, "data_dir", "report_dir")
    audit = add_command("audit", _audit, "warehouse")
    add_command("process-cube", _process_cube, "warehouse")
    add_command("refresh-summary", _refresh_summary, "warehouse")
    cube = add_command("cube", _cube, "warehouse", "request")
    publish = add_command("publish", _publish, "warehouse", "url")
    add_command("superseded", _superseded, "warehouse")
    query = add_command("query", _query)

    create.add_argument(
        "--adopt",
        metavar="DATA_DIR",
        help="start from the stored tables in this folder",
    )
    for subparser in (load_files, stream_files, convert):
        subparser.add_argument("--flights", required=True, help="the landing folder")
        subparser.add_argument(
            "--pattern", default="*.csv", help="the names of flight files"
        )
        subparser.add_argument(
            "--airlines", required=True, help="the caret-separated airline directory"
        )
        subparser.add_argument(
            "--airports", required=True, help="the airport directory as CSV"
        )
        subparser.add_argument(
            "--zones", required=True, help="time zone polygons as Parquet or .geojsonl"
        )
        subparser.add_argument(
            "--weather", required=subparser is not convert, help="hourly weather as CSV"
        )
    for subparser in (load_tables, load_files, stream_files, daily):
        subparser.add_argument(
            "--date-format", action="append", help="such as dd.MM.yyyy; may be repeated"
        )
        subparser.add_argument(
            "--check-dimensions",
            action="store_true",
            help="refuse one that breaks a constraint",
        )
        subparser.add_argument(
            "--quarantine",
            action="store_true",
            help="keep flights with an unknown airport",
        )
    for subparser in (load_tables, load_files, daily):
        subparser.add_argument(
            "--keep-going",
            action="store_true",
            help="load the files after a faulty one too",
        )
    daily.add_argument(
        "--cube", help="where the processed cube lies, if not inside the warehouse"
    )
    stream_files.set_defaults(keep_going=True)
    stream_files.add_argument(
        "--every", help='such as "1 hour"; without it, load what is there and stop'
    )
    audit.add_argument(
        "--targets",
        type=json.loads,
        default={},
        help='as JSON, such as {"min_facts": 1000}',
    )
    cube.add_argument(
        "--processed",
        action="store_true",
        help="read the processed cube instead of the facts",
    )
    publish.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of JDBC properties, such as credentials",
    )
    publish.add_argument(
        "--connections", type=int, default=8, help="how many tasks may write at once"
    )
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    for subparser in (cube, query):
        subparser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing some",
        )
    return parser
