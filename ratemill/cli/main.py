"""Load, model, test and analyse exchange rates in a warehouse folder."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from datetime import date

from ratemill.cli import commands
from ratemill.cli.catalog import REPORTS, STREAMS
from ratemill.plans.daily_refresh import RETRY_DELAY_SECONDS
from ratemill.plans.export import NAMESPACES
from ratemill.session import build_session
from ratemill.sources.tables import GRAINS
from ratemill.sources.warehouse import DEFAULT_GRAIN, TARGETS, Warehouse

_LANDING_HELP = "folder in which the inputs land"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratemill").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    return args.run(Warehouse(spark, args.warehouse, args.grain), args) or 0


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = ArgumentParser(prog="ratemill", description=__doc__)
    parser.add_argument(
        "-w", "--warehouse", required=True, help="root folder of the stored tables"
    )
    grain_help = f"partitions of new dated tables (default: {DEFAULT_GRAIN})"
    parser.add_argument(
        "--grain", choices=GRAINS, default=DEFAULT_GRAIN, help=grain_help
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    def add_command(
        name: str,
        handler: commands.Command,
        landing: bool = False,
        target: str | None = None,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if landing:
            subparser.add_argument("landing", help=_LANDING_HELP)
        if target:
            subparser.add_argument(
                "--target", choices=TARGETS, default=target, help=f"default: {target}"
            )
        return subparser

    bootstrap = add_command("bootstrap", commands.bootstrap, landing=True)
    bootstrap.add_argument("csv", help="currency list")
    bootstrap.add_argument("folder", help="where the CSV folders go")
    add_command("import", commands.take_over, landing=True)
    add_command("backfill", commands.backfill, landing=True)

    load = add_command("load", commands.load, landing=True)
    daily = add_command("daily", commands.daily, landing=True, target="prod")
    for subparser in (load, daily):
        run_selection = subparser.add_mutually_exclusive_group()
        run_selection.add_argument(
            "--date",
            type=date.fromisoformat,
            help="load the runs for this requested date",
        )
        run_selection.add_argument(
            "--all",
            action="store_true",
            help="load all landed runs again (default: only new ones)",
        )
    daily.add_argument(
        "--currencies",
        metavar="CSV",
        help="currency list (default: the landed currency_csv_lines)",
    )
    daily.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )
    daily.add_argument(
        "--incremental",
        action="store_true",
        help="refresh existing marts instead of rebuilding them",
    )

    add_command("merge", commands.merge, landing=True)
    add_command("mend", commands.mend, landing=True)
    purge = add_command("purge", commands.purge)
    purge.add_argument("base", help="base currency, exactly as it is spelled")
    purge.add_argument(
        "--refresh", choices=TARGETS, help="also bring this target's marts up to date"
    )
    repair = add_command("repair", commands.repair)
    repair.add_argument(
        "--accepted-only",
        action="store_true",
        help="also move bases that the data tests reject",
    )

    currencies = add_command("currencies", commands.currencies)
    currencies.add_argument(
        "csv", help="UTF-8 file with code, name, region, symbol and major flag"
    )
    currencies.add_argument(
        "--merge",
        action="store_true",
        help="keep one row per code, and report what changed",
    )

    build = add_command("build", commands.build, target="dev")
    build.add_argument(
        "--untested", action="store_true", help="publish the marts without testing them"
    )
    add_command("refresh", commands.refresh, target="dev")
    test = add_command("test", commands.test, target="dev")
    test.add_argument(
        "--store-failures",
        action="store_true",
        help="also store the failing values and rows",
    )

    compare = add_command("compare", commands.compare)
    compare.add_argument(
        "--dev", default="dev_marts", metavar="NAMESPACE", help="default: dev_marts"
    )
    compare.add_argument(
        "--prod", default="prod_marts", metavar="NAMESPACE", help="default: prod_marts"
    )
    add_command("document", commands.document, target="dev")

    trend = add_command("trend", commands.trend)
    trend.add_argument("pairs", nargs="+", type=_parse_pair, metavar="BASE/TARGET")
    trend.add_argument(
        "--start",
        type=date.fromisoformat,
        default=date.min,
        help="first date (default: all history)",
    )
    trend.add_argument(
        "--end", type=date.fromisoformat, default=date.max, help="last date"
    )
    trend.add_argument(
        "--csv",
        metavar="FOLDER",
        help="export the whole chart instead of showing its first rows",
    )

    export = add_command("export", commands.export)
    export.add_argument("folder", help="where the CSV folders go")
    export.add_argument(
        "--namespaces",
        nargs="+",
        default=NAMESPACES,
        help="where to look for a mart, first to last",
    )

    report = add_command("report", commands.report, target="dev")
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report.add_argument("--landing", help=f"{_LANDING_HELP}, for reports on them")
    report.add_argument("--csv", metavar="FOLDER", help="also export the report there")

    sql = add_command("sql", commands.sql)
    sql.add_argument("query")
    sql.add_argument(
        "--csv",
        metavar="FOLDER",
        help="export the whole result instead of showing its first rows",
    )

    stream = add_command("stream", commands.stream)
    stream.add_argument(
        "name", choices=STREAMS, metavar="NAME", help=", ".join(STREAMS)
    )
    stream.add_argument("landing", help=_LANDING_HELP)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute' (default: catch up)",
    )

    add_command("superseded", commands.superseded)
    return parser


def _parse_pair(text: str) -> tuple[str, str]:
    base, _, target = text.upper().partition("/")
    if not base or not target:
        raise ArgumentTypeError(f"expected BASE/TARGET, not {text}")
    return base, target


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value
