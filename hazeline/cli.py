"""Command-line interface with one subcommand per job or stream. Run `python -m hazeline --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.jobs import bronze, dashboard, flows, gold, restatement, silver
from hazeline.plans.catalogue import PLANS
from hazeline.session import build_session, scratch_scope
from hazeline.sources.inputs import input_path, read_input, stream_input
from hazeline.sources.lake import BRONZE_SENSORS, BRONZE_STATIONS, Lake, create_layers
from hazeline.sources.paths import SharedPath
from hazeline.streaming import alerts, boards, flow, ingest, layers, monitor
from hazeline.streaming.runner import read_bronze_stream


class Command(NamedTuple):
    """A job with its CLI options and the mappings from its parameters to input tables."""

    job: Callable[..., Any]
    options: Sequence[str] = ()
    tables: Mapping[str, str] = {}
    streams: Mapping[str, str] = {}


# `add_argument` settings for each job keyword argument. Defaults are defined by the jobs.
OPTIONS: dict[str, dict[str, Any]] = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the UTC time of the run (default: now)",
    },
    "breakpoints": {
        "nargs": 6,
        "type": lambda band: tuple(map(float, band.split(","))),
        "metavar": "C_LO,C_HI,I_LO,I_HI",
        "help": "the revised bands (default: those of 2024)",
    },
    "built_at": {
        "type": datetime.fromisoformat,
        "help": "the UTC time of the first Gold",
    },
    "cities": {"nargs": "*", "help": "the cities to show (default: every named city)"},
    "days": {"type": float, "help": "how many days count as recent"},
    "every_seconds": {"type": float, "help": "the time between batches"},
    "export_csv": {
        "action": argparse.BooleanOptionalAction,
        "help": "replace the CSV copy",
    },
    "feed": {"choices": list(bronze.CSV_FEEDS), "required": True},
    "from_csv": {
        "action": "store_true",
        "help": "read the CSV copy instead of the table",
    },
    "load_id": {"help": "a name for the load; repeating it replaces that load"},
    "load_table": {"action": "store_true", "help": "also append to the Bronze table"},
    "lookup": {"choices": ["closed", "ladder"], "help": "how PM2.5 finds its band"},
    "path": {"required": True, "help": "a CSV file, or a folder of them"},
    "recent_days": {"type": float, "help": "summarise only this many days"},
    "sensors_at": {
        "help": "a path or table to read instead of the lake's sensor Bronze"
    },
    "silver_at": {"help": "a path or table to read instead of the lake's Silver"},
    "silver_path": {"help": "a Parquet path to read instead of the lake's Silver"},
    "stations_at": {
        "help": "a path or table to read instead of the lake's station Bronze"
    },
    "table_load": {"choices": ["append", "replace"], "help": "also load the table"},
    "train_before": {
        "type": datetime.fromisoformat,
        "help": "where a model's training data ends",
    },
    "use_gold": {
        "action": argparse.BooleanOptionalAction,
        "help": "rank cities by stored Gold",
    },
}

_CITIES = {"cities": "city_centroids"}
_REGISTRY = {"registry": "sensor_registry"}
_MESSAGES = {"messages": "device_feed"}
_STATION_JSON = {"pages": "station_pages", "responses": "station_responses"}
_SENSORS = {"bronze": "sensor_readings"}
_BOTH_FEEDS = {"sensors": "sensor_readings", "stations": "station_readings"}
_SILVER = {"silver": "silver_history"}
_FROM_BRONZE_OPTIONS = [
    "from_csv",
    "sensors_at",
    "stations_at",
    "export_csv",
    "lookup",
    "as_of",
]
_TRIGGER_OPTIONS = ["every_seconds"]
_ADVISORIES = {"advisories": "health_advisories"}

# Streaming inputs that can also be read from the lake's Bronze tables.
_BRONZE = {layer.name: layer for layer in (BRONZE_SENSORS, BRONZE_STATIONS)}
# Options for the predefined plans, and the subset that has no sensible default.
_PLAN_OPTIONS = ["as_of", "built_at", "cities", "days", "lookup", "train_before"]
_PLAN_DATES = {"built_at", "train_before"}

COMMANDS = {
    "create-layers": Command(create_layers),
    "ingest-sensors": Command(
        ingest.stream_ingest, [*_TRIGGER_OPTIONS, "load_table"], _REGISTRY, _MESSAGES
    ),
    "ingest-stations": Command(
        bronze.ingest_stations, ["export_csv", "table_load"], _STATION_JSON
    ),
    "load-csv": Command(bronze.load_csv_files, ["feed", "path", "load_id"]),
    "silver": Command(
        silver.run_silver, [*_FROM_BRONZE_OPTIONS, "table_load"], _CITIES
    ),
    "upsert-silver": Command(
        silver.upsert_sensor_readings, ["as_of"], _SENSORS | _CITIES
    ),
    "dedupe-silver": Command(silver.remove_reloaded_copies, tables=_SILVER),
    "quarantine": Command(silver.quarantine_rejects, tables=_SENSORS),
    "gold": Command(
        gold.run_gold,
        ["from_csv", "silver_at", "export_csv", "table_load", "recent_days", "as_of"],
    ),
    "rebuild-gold": Command(gold.rebuild_gold, ["silver_at"]),
    "refresh-gold": Command(gold.refresh_gold, ["silver_at"]),
    "bronze-to-gold": Command(
        flows.bronze_to_gold, [*_FROM_BRONZE_OPTIONS, "recent_days"], _CITIES
    ),
    "landed-to-gold": Command(
        flows.landed_to_gold, tables=_MESSAGES | _REGISTRY | _STATION_JSON | _CITIES
    ),
    "warehouse": Command(flows.warehouse_run, tables=_BOTH_FEEDS),
    "restate": Command(restatement.restate_aqi, ["breakpoints"]),
    "compact": Command(flow.compact_lake),
    "dashboard": Command(
        dashboard.refresh_dashboard, ["cities", "silver_path", "use_gold"], _ADVISORIES
    ),
    "gold-to-dashboard": Command(
        flows.gold_to_dashboard,
        ["recent_days", "as_of", "cities", "silver_path"],
        _ADVISORIES,
    ),
    "csv-to-dashboard": Command(
        flows.csv_to_dashboard, ["sensors_at", "stations_at"], _CITIES | _ADVISORIES
    ),
    "count-layers": Command(dashboard.layer_counts, ["from_csv"]),
    "stream-alerts": Command(
        alerts.stream_alerts, _TRIGGER_OPTIONS, _REGISTRY, _MESSAGES
    ),
    "stream-episodes": Command(
        alerts.stream_alert_episodes, _TRIGGER_OPTIONS, streams=_SENSORS
    ),
    "stream-measurements": Command(
        ingest.stream_new_measurements,
        _TRIGGER_OPTIONS,
        streams={"responses": "station_responses"},
    ),
    "stream-sensor-silver": Command(
        layers.stream_sensor_silver, _TRIGGER_OPTIONS, _CITIES, _SENSORS
    ),
    "stream-station-silver": Command(
        layers.stream_station_silver,
        _TRIGGER_OPTIONS,
        _CITIES,
        {"bronze": "station_readings"},
    ),
    "stream-gold": Command(
        layers.stream_bronze_to_gold, _TRIGGER_OPTIONS, _CITIES, _BOTH_FEEDS
    ),
    "stream-city-daily": Command(
        boards.stream_city_daily, _TRIGGER_OPTIONS, streams=_SILVER
    ),
    "stream-city-trend": Command(
        boards.stream_city_trend, _TRIGGER_OPTIONS, streams=_SILVER
    ),
    "stream-sensor-status": Command(
        boards.stream_sensor_status, _TRIGGER_OPTIONS, _REGISTRY, _MESSAGES
    ),
    "stream-monitor": Command(
        monitor.stream_monitor, _TRIGGER_OPTIONS, streams=_SILVER
    ),
    "stream-dashboard": Command(
        flow.stream_landed_to_dashboard,
        _TRIGGER_OPTIONS,
        _REGISTRY | {"pages": "station_pages"} | _CITIES | _ADVISORIES,
        _MESSAGES | {"responses": "station_responses"},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope():
        args.run(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazeline", description="Air-quality analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = command.job.__doc__.splitlines()[0]
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.set_defaults(run=_run_job, command=command)
        job_parser.add_argument("--lake", required=True, help="the folder of the lake")
        job_parser.add_argument(
            "--prefix", default="", help="the prefix of its catalog namespaces"
        )
        if inputs := [*command.tables.values(), *command.streams.values()]:
            job_parser.add_argument(
                "--data", required=True, help=f"the folder of {', '.join(inputs)}"
            )
        _add_options(job_parser, command.options)
        if command.streams:
            job_parser.add_argument(
                "--once", action="store_true", help="stop when no input is left"
            )
            job_parser.add_argument(
                "--files-per-batch", type=int, help="the most to read at a time"
            )
        if _BRONZE.keys() & command.streams.values():
            job_parser.add_argument(
                "--from-lake",
                action=argparse.BooleanOptionalAction,
                help="follow the lake's own Bronze (default: if the data folder has none)",
            )

    plan_parser = subparsers.add_parser(
        "result", help="Compute a ready-made result over a data folder."
    )
    plan_parser.set_defaults(run=_run_plan)
    plan_parser.add_argument(
        "name", choices=sorted(PLANS), metavar="NAME", help="one of: %(choices)s"
    )
    plan_parser.add_argument("--data", required=True, help="the data folder")
    plan_parser.add_argument(
        "--out", help="a new folder for all rows, instead of showing the first"
    )
    _add_options(plan_parser, _PLAN_OPTIONS)
    return parser


def _format_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _add_options(parser: argparse.ArgumentParser, names: Sequence[str]) -> None:
    for name in names:
        parser.add_argument(
            _format_flag(name), default=argparse.SUPPRESS, **OPTIONS[name]
        )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    command: Command = args.command
    lake = Lake(spark, args.lake, args.prefix)
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in command.options
    }
    for parameter, table in command.tables.items():
        job_kwargs[parameter] = read_input(spark, args.data, table)
    for parameter, table in command.streams.items():
        if table in _BRONZE and _should_stream_from_lake(spark, args):
            job_kwargs[parameter] = read_bronze_stream(lake, _BRONZE[table])
        else:
            job_kwargs[parameter] = stream_input(
                spark, args.data, table, args.files_per_batch
            )
    if command.streams and args.once:
        job_kwargs["every_seconds"] = None

    result = command.job(lake=lake, **job_kwargs)
    if isinstance(result, dict):
        result = result.get("headline")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def _should_stream_from_lake(spark: SparkSession, args: argparse.Namespace) -> bool:
    if args.from_lake is not None:
        return args.from_lake
    paths = (input_path(args.data, table) for table in args.command.streams.values())
    return not any(SharedPath(spark, path).exists() for path in paths)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = PLANS[args.name]
    plan_params = inspect.signature(plan).parameters.keys()
    plan_kwargs = {
        name: value for name, value in vars(args).items() if name in _PLAN_OPTIONS
    }
    if unknown := plan_kwargs.keys() - plan_params:
        raise SystemExit(f"{args.name} takes no {_format_flag(min(unknown))}.")
    if missing := (plan_params & _PLAN_DATES) - plan_kwargs.keys():
        raise SystemExit(f"{args.name} needs {_format_flag(min(missing))}.")
    default_kwargs = dict.fromkeys(plan_params & {"as_of"})
    result_df = plan(spark, args.data, **default_kwargs | plan_kwargs)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=False)
