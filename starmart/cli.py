"""Build a sales warehouse, report on it, update tables incrementally, or run a built-in query on a raw zone."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import get_all_queries
from starmart.plans.build import PHASES, BuildError
from starmart.plans.dashboard import PANELS, panel, refresh
from starmart.plans.exploration import explore
from starmart.plans.merge import merge
from starmart.plans.onboarding import FlatSource
from starmart.plans.publish import publish
from starmart.quality.comparison import compare_warehouses
from starmart.quality.keys import check_key_integrity
from starmart.session import build_session
from starmart.settings import load_build
from starmart.sources.datasets import Dataset
from starmart.sources.errors import UnreadableDatasetError
from starmart.sources.raw_zone import RawZone, ReadOptions
from starmart.streaming.landing import LandedLines
from starmart.streaming.orders import LiveDailyDelivery, LiveOrders
from starmart.warehouse.star import Star

STREAMING_TABLES = {
    "orders": LiveOrders,
    "deliveries": LiveDailyDelivery,
    "lines": LandedLines,
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. The exit status is 1 if an input is missing or a phase or check failed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    handler = _run_warehouse_command if "settings" in args else _run_raw_zone_command
    try:
        result = handler(SparkSession.getActiveSession() or build_session(), args)
    except (BuildError, FileNotFoundError, UnreadableDatasetError) as error:
        log.error("%s", error)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    failed = (
        "warehouse_passed" in result.columns and not result.first().warehouse_passed
    )
    return int(failed)


def _run_warehouse_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    build = load_build(spark, args.settings)
    warehouse = build.zones.warehouse
    match args.command:
        case "build":
            return build.run(args.start, args.stop)
        case "publish":
            return publish(Star.read(spark, warehouse), args.folder, args.database)
        case "dashboard":
            return refresh(build.raw_zone(), warehouse, args.folder, args.year)
        case "panel":
            return panel(Star.read(spark, warehouse, args.year), args.name, args.year)
        case "onboard":
            return FlatSource(spark, warehouse, args.name, args.folder).add(
                Dataset.open(spark, args.export)
            )
        case "keys":
            return check_key_integrity(Star.read(spark, warehouse))
        case "compare":
            return compare_warehouses(
                Star.read(spark, args.earlier), Star.read(spark, warehouse)
            )
        case _:
            return explore(build.raw_zone(), args.folder)


def _run_raw_zone_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a command on a raw zone. A directory with no datasets is treated as a wrong path, not as empty input."""
    raw_zone = RawZone.at(
        spark, args.raw_folder, rules=ReadOptions(args.null_values, args.guess_dates)
    )
    if not raw_zone.names:
        raise FileNotFoundError(f"{args.raw_folder} is not a raw zone")
    match args.command:
        case "merge":
            return merge(raw_zone, args.folder, args.by_source)
        case "catch-up":
            return STREAMING_TABLES[args.name](spark, args.folder).catch_up(raw_zone)
        case _:
            return get_all_queries()[args.name](spark, args.raw_folder)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to print"
    )
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    config_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    config_parser.add_argument(
        "settings", help="TOML file naming the zones and the sources"
    )
    read_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    read_parser.add_argument(
        "--null-values",
        nargs="+",
        default=(),
        metavar="WORD",
        help="texts that mean a missing value",
    )
    read_parser.add_argument(
        "--guess-dates", action="store_true", help="accept order dates in any format"
    )

    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.set_defaults(null_values=(), guess_dates=False)
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "build", parents=[config_parser], help="extract, transform, load and validate"
    )
    command.add_argument(
        "--start", choices=PHASES, default=PHASES[0], help="first phase to run"
    )
    command.add_argument(
        "--stop", choices=PHASES, default=PHASES[-1], help="last phase to run"
    )

    command = commands.add_parser(
        "publish",
        parents=[config_parser],
        help="publish the warehouse as typed SQL tables",
    )
    command.add_argument(
        "folder", help="where the tables and the rejected rows are stored"
    )
    command.add_argument(
        "--database", help="catalog database; by default the current one"
    )

    command = commands.add_parser(
        "dashboard",
        parents=[config_parser],
        help="store every table behind the dashboard",
    )
    command.add_argument("folder", help="where the reports are stored")
    command.add_argument(
        "--year", type=int, required=True, help="year of the monthly revenue cube"
    )

    command = commands.add_parser(
        "panel", parents=[config_parser], help="compute one panel of the dashboard"
    )
    command.add_argument("name", choices=PANELS)
    command.add_argument(
        "--year", type=int, help="one order year; by default all years"
    )

    command = commands.add_parser(
        "onboard", parents=[config_parser], help="add a delivery of a flat text export"
    )
    command.add_argument("name", help="the source that delivered it")
    command.add_argument("export", help="a CSV or Parquet file or folder")
    command.add_argument("folder", help="where the source's own tables are kept")

    commands.add_parser(
        "keys",
        parents=[config_parser],
        help="check the warehouse for null, repeated and orphaned keys",
    )

    command = commands.add_parser(
        "compare",
        parents=[config_parser],
        help="show what changed since an earlier build",
    )
    command.add_argument("earlier", help="folder of the earlier warehouse")

    command = commands.add_parser(
        "explore", parents=[config_parser], help="store every profile of the raw zone"
    )
    command.add_argument("folder", help="where the profiles are stored")

    command = commands.add_parser(
        "merge",
        parents=[read_parser],
        help="merge extracts into stored clients and facts",
    )
    command.add_argument("raw_folder")
    command.add_argument("folder", help="where the two tables are kept")
    command.add_argument(
        "--by-source",
        action="store_true",
        help="keep equal ids of different sources apart",
    )

    command = commands.add_parser(
        "catch-up",
        parents=[read_parser],
        help="feed a live table the files it has not seen",
    )
    command.add_argument("name", choices=STREAMING_TABLES)
    command.add_argument("raw_folder")
    command.add_argument(
        "folder", help="where the table and its stream's checkpoint are kept"
    )

    command = commands.add_parser(
        "query", parents=[output_parser], help="run a ready-made query on a raw zone"
    )
    command.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="a name that the list command prints",
    )
    command.add_argument("raw_folder")

    commands.add_parser("list", help="list the ready-made queries")
    return parser
