"""Command-line interface: ``python -m logkiln --settings logkiln.toml <command>``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logkiln.cli.commands import COMMANDS
from logkiln.operators.quality import ParseLossError
from logkiln.session import session_builder
from logkiln.settings import Settings, parse_assignment
from logkiln.sources.log_files import MissingLogError
from logkiln.sources.warehouse import Warehouse

logger = logging.getLogger("logkiln")

# Maps each per-date status column in a job's result to the SQL predicate that matches failures.
_FAILURE_CONDITIONS = {
    "outcome": "outcome = 'failed'",
    "passed": "NOT passed",
    "identical": "NOT identical",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logkiln", description="Process web access logs."
    )
    parser.add_argument(
        "--settings", default="logkiln.toml", help="default: %(default)s"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=parse_assignment,
        metavar="NAME=VALUE",
        help="override a setting for this command",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for names, kwargs in options:
            subparser.add_argument(*names, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return 1 for a missing file, failed quality gate or archive mismatch."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    settings = Settings.from_file(args.settings, **dict(args.set))
    # Use the Hive metastore so that tables persist after the process exits.
    spark = spark or session_builder(args.local).enableHiveSupport().getOrCreate()
    try:
        result_df = args.action(Warehouse(spark, settings), args)
    except (MissingLogError, ParseLossError) as error:
        logger.error("%s", error)
        return 1
    if result_df is None:
        return 0
    if args.output:
        result_df.write.parquet(args.output, compression="zstd")
    else:
        result_df.show(args.rows, truncate=100)
    return int(_has_failures(result_df))


def _has_failures(df: DataFrame) -> bool:
    failure_dfs = (
        df.filter(_FAILURE_CONDITIONS[name])
        for name in df.columns
        if name in _FAILURE_CONDITIONS
    )
    return not all(failure_df.isEmpty() for failure_df in failure_dfs)
