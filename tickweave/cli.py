"""Command-line interface. Run ``python -m tickweave``, or ``spark-submit tickweave/__main__.py`` on a cluster."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from tickweave.folders import Location
from tickweave.jobs.market_load import load_market_files
from tickweave.queries import catalog, jobs
from tickweave.session import build_session
from tickweave.settings import SinkSettings, load_settings
from tickweave.streaming.supervisor import build_stream_starters, supervise

# Options of the ``run`` subcommand, forwarded to queries that accept a parameter of the same name.
QUERY_OPTIONS = {
    "output_dir": {
        "help": "folder for tables, models and progress; give it again to resume or rerun"
    },
    "coin": {"help": "the selected or leading coin"},
    "exchange": {"help": "the subscribed exchange"},
    "dates": {
        "help": "snapshot dates to collect or load (default: all)",
        "type": date.fromisoformat,
        "nargs": "+",
    },
    "now": {
        "help": "the present in UTC (default: the newest row)",
        "type": datetime.fromisoformat,
    },
    "lifetime": {
        "help": "hours to keep data",
        "type": lambda hours: timedelta(hours=float(hours)),
    },
    "target_bytes": {"help": "the size to aim at for the archive's files", "type": int},
    "settings_file": {"help": "the settings of the standing summaries"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickweave").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickweave", description="Coin market data on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser("run", help="run one query on a data folder")
    run_parser.add_argument("query", choices=catalog(), metavar="QUERY")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--where",
        default="true",
        help="a SQL condition on the result, such as base = 'dunmarq'",
    )
    run_parser.add_argument(
        "--result",
        help="write the result here as new Parquet files instead of showing its start",
    )
    for name, kwargs in QUERY_OPTIONS.items():
        run_parser.add_argument(_format_flag(name), **kwargs)
    run_parser.set_defaults(command=_run_query)

    feeds_parser = subparsers.add_parser(
        "feeds", help="run the streams of a settings file side by side"
    )
    feeds_parser.add_argument("settings", help="a .toml or .json file")
    feeds_parser.add_argument(
        "--only",
        nargs="+",
        metavar="STREAM",
        help="streams to run, such as ingest.trades",
    )
    feeds_parser.add_argument(
        "--restarts",
        type=int,
        default=0,
        help="how often each stream restarts after failing",
    )
    feeds_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep all streams running, such as every '5 seconds'",
    )
    feeds_parser.set_defaults(command=_run_feeds)

    load_parser = subparsers.add_parser(
        "load-markets", help="load dated market CSV files into the warehouse"
    )
    load_parser.add_argument("csv_dir", help="folder of YYYY-MM-DD_markets.csv files")
    load_parser.add_argument("--dates", **QUERY_OPTIONS["dates"])
    _add_warehouse_arguments(load_parser)
    load_parser.set_defaults(command=_load_markets)

    catch_up_parser = subparsers.add_parser(
        "catch-up-markets", help="collect and load the days that the warehouse lacks"
    )
    catch_up_parser.add_argument("data_dir", help="folder of the input tables")
    catch_up_parser.add_argument(
        "output_dir",
        help="folder for the collected files and the journal; always give the same",
    )
    _add_warehouse_arguments(catch_up_parser)
    catch_up_parser.set_defaults(command=_catch_up_markets)
    return parser


def _add_warehouse_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "table",
        help="the Parquet table's folder, or the table name that a connector expects",
    )
    command.add_argument(
        "--format", default="parquet", help="a connector, such as bigquery"
    )
    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    command.add_argument(
        "--option",
        metavar=("NAME", "VALUE"),
        help="an option of the connector",
        **pair_kwargs,
    )
    command.add_argument(
        "--column",
        metavar=("NAME", "SQL"),
        help="a column of the connector's table",
        **pair_kwargs,
    )


def _build_warehouse_settings(options: argparse.Namespace) -> SinkSettings:
    return SinkSettings(
        options.format, options.table, dict(options.option), dict(options.column)
    )


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = catalog()[options.query]
    query_kwargs = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unsupported_options := sorted(
        query_kwargs.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{options.query} does not take {', '.join(map(_format_flag, unsupported_options))}."
        )
    result_df = query(
        build_session(options.query), options.data_dir, **query_kwargs
    ).filter(options.where)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _run_feeds(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings)
    if options.every:
        settings = settings.running_every(options.every)
    starters = build_stream_starters(
        build_session("live-feeds", settings.spark), settings
    )
    if unknown_streams := sorted(set(options.only or ()) - starters.keys()):
        raise SystemExit(
            f"No stream {', '.join(unknown_streams)} in the settings; they have {', '.join(starters)}."
        )
    supervise(
        {name: starters[name] for name in options.only or starters}, options.restarts
    )


def _load_markets(options: argparse.Namespace) -> None:
    csv_dir = Location(build_session("load-markets"), options.csv_dir)
    if not load_market_files(
        csv_dir, _build_warehouse_settings(options), options.dates
    ):
        raise SystemExit(f"{options.csv_dir} has no market files to load.")


def _catch_up_markets(options: argparse.Namespace) -> None:
    spark = build_session("catch-up-markets")
    result_df = jobs.market_warehouse_catchup(
        spark, options.data_dir, options.output_dir, _build_warehouse_settings(options)
    )
    result_df.orderBy("snapshot_date", ascending=False).show()
