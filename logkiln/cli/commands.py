"""CLI command handlers. Each takes the warehouse and parsed arguments and may return a DataFrame."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from logkiln import schemas
from logkiln.cli.reports import REPORTS, Period, compute_report
from logkiln.learning import bots, forecast
from logkiln.operators import audit
from logkiln.plans import (
    archiving,
    compaction,
    erasure,
    loading,
    modelling,
    retention,
    runs,
    staging,
)
from logkiln.runtime import written_out
from logkiln.settings import parse_assignment
from logkiln.sources import log_files
from logkiln.sources.audit_trail import AuditTrail, utc_now
from logkiln.sources.warehouse import Warehouse
from logkiln.streaming import ingest, monitors
from logkiln.streaming import marts as live_marts
from logkiln.streaming import runs as live_runs
from logkiln.streaming import sessions as live_sessions

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

LOAD_MODES = {
    "days": loading.replace_days,
    "files": loading.replace_files,
    "append": loading.append_missing,
    "merge": loading.merge,
    "external": loading.deliver,
}

# Maps each stream name to its start function and Parquet input schema. Streams without a
# schema read text files from the log directory.
STREAMS = {
    "stage": (ingest.start_staging, None),
    "load": (ingest.start_loading, None),
    "parse-loss": (monitors.start_parse_loss, None),
    "hourly-mart": (live_marts.start_hourly_mart, None),
    "dedup": (ingest.start_dedup, schemas.STAGED_SCHEMA),
    "error-mart": (live_marts.start_error_mart, schemas.STORED_SCHEMA),
    "alerts": (monitors.start_error_alerts, schemas.STORED_SCHEMA),
    "sessions": (live_sessions.start_sessions, schemas.STORED_SCHEMA),
}


def _option(*names: str, **kwargs) -> tuple[tuple[str, ...], dict]:
    return names, kwargs


def _date_option(name: str, **kwargs) -> tuple[tuple[str, ...], dict]:
    return _option(name, type=dt.date.fromisoformat, **kwargs)


_DATE_RANGE_OPTIONS = (
    _date_option("--first", default=dt.date.min),
    _date_option("--last", default=dt.date.max),
)
_DATES_OPTION = _date_option("--dates", nargs="+", help="default: all")
_INTERVAL_OPTION = _option(
    "--interval", help="such as '5 minutes'; default: take what is there and stop"
)
_FILES_PER_BATCH_OPTION = _option(
    "--files-per-batch", type=int, help="take a backlog in such steps"
)

# Maps each command name to its handler and options. The handler's docstring is the CLI help text.
COMMANDS: dict[str, tuple[Callable, tuple]] = {}


def _command(name: str, *options: tuple) -> Callable[[Callable], Callable]:
    def register(handler: Callable) -> Callable:
        COMMANDS[name] = handler, options
        return handler

    return register


def _get_period(warehouse: Warehouse, args: Arguments) -> Period:
    return Period(warehouse, args.first, args.last)


def _select_staged_dates(warehouse: Warehouse, args: Arguments) -> list[dt.date]:
    """Return the staged dates to process, skipping quality gate failures not in ``--dates``."""
    return (
        warehouse.staged_dates(args.dates)
        if args.dates
        else staging.list_loadable_dates(warehouse)
    )


@_command(
    "run",
    _date_option("date"),
    _option("--wait", type=float, default=0, metavar="SECONDS"),
)
def _run(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run one date from its log files to the marts."""
    return runs.run_day(warehouse, args.date, args.wait)


@_command("backfill", _date_option("first"), _date_option("last"))
def _backfill(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a range of dates again from their log files."""
    return runs.backfill(warehouse, args.first, args.last)


@_command("catch-up")
def _catch_up(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run every date that has a file and hasn't finished."""
    return runs.catch_up(warehouse)


@_command("watch", _INTERVAL_OPTION, _FILES_PER_BATCH_OPTION)
def _watch(warehouse: Warehouse, args: Arguments) -> None:
    """Take each arriving log file through gate, archive and load into the marts."""
    log_dir = warehouse.settings.require("log_dir")
    arrivals_df = log_files.stream_file_arrivals(
        warehouse.spark, log_dir, args.files_per_batch
    )
    live_runs.start_runs(warehouse, arrivals_df, args.interval).awaitTermination()


@_command("resume")
def _resume(warehouse: Warehouse, args: Arguments) -> None:
    """Continue stopped runs from their staged rows."""
    logger.info("Resumed %d date(s)", len(runs.resume(warehouse)))


@_command("restore", _DATES_OPTION)
def _restore(warehouse: Warehouse, args: Arguments) -> None:
    """Load dates from the archive."""
    runs.restore(warehouse, args.dates)


@_command("stage", *_DATE_RANGE_OPTIONS)
def _stage(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Parse log files into the staging area and gate each date."""
    gate_results = staging.stage_and_validate(
        warehouse, _get_period(warehouse, args).files()
    )
    return warehouse.spark.createDataFrame(gate_results, schemas.GATE_RESULTS_SCHEMA)


@_command("stage-streamed", *_DATE_RANGE_OPTIONS)
def _stage_streamed(warehouse: Warehouse, args: Arguments) -> None:
    """Put the rows that the 'stage' stream has parsed into the staging area, without a gate."""
    logger.info(
        "Staged %d date(s)",
        len(ingest.stage_streamed(warehouse, args.first, args.last)),
    )


@_command("quarantine", *_DATE_RANGE_OPTIONS)
def _quarantine(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Store the lines that don't parse, with the reason."""
    return staging.quarantine_unparsed(warehouse, _get_period(warehouse, args).files())


@_command("archive", _DATES_OPTION, _option("--verify", action="store_true"))
def _archive(warehouse: Warehouse, args: Arguments) -> DataFrame | None:
    """Copy staged dates to the archive."""
    dates = _select_staged_dates(warehouse, args)
    archiving.archive_days(warehouse, dates)
    return archiving.verify_archive(warehouse, dates) if args.verify else None


@_command("load", _DATES_OPTION, _option("--mode", choices=LOAD_MODES, default="days"))
def _load(warehouse: Warehouse, args: Arguments) -> None:
    """Load staged dates into the request table."""
    LOAD_MODES[args.mode](warehouse, _select_staged_dates(warehouse, args))


@_command(
    "import",
    _option("folder", nargs="?", help="Parquet files; default: the JDBC table"),
)
def _import(warehouse: Warehouse, args: Arguments) -> None:
    """Take over the requests of an earlier installation."""
    if args.folder:
        loading.import_history(warehouse, warehouse.spark.read.parquet(args.folder))
    else:
        loading.import_history(
            warehouse, written_out(warehouse.external_table().read())
        )


@_command("marts", _DATES_OPTION)
def _marts(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Rebuild the marts, whole or for some days."""
    if args.dates:
        modelling.refresh_marts(warehouse, args.dates)
    else:
        modelling.build_marts(warehouse)
    return modelling.describe_models(warehouse)


@_command(
    "repair-marts", _option("--dry-run", action="store_true", help="only list the days")
)
def _repair_marts(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Recompute the days on which the marts have fallen behind the request table."""
    return (
        modelling.stale_days(warehouse)
        if args.dry_run
        else modelling.repair_marts(warehouse)
    )


@_command("compact-table")
def _compact_table(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Merge small files in the request table."""
    return compaction.compact_requests(warehouse)


@_command("compact", _DATES_OPTION)
def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Rewrite staged dates into few files per hour."""
    staging.compact_by_hour(warehouse, args.dates)


@_command("clean-up")
def _clean_up(warehouse: Warehouse, args: Arguments) -> None:
    """Drop the staged dates whose run has finished."""
    logger.info("Dropped %d staged date(s)", len(staging.clean_up(warehouse)))


@_command("delete-day", _date_option("day"))
def _delete_day(warehouse: Warehouse, args: Arguments) -> None:
    """Take one UTC day out of the request table and the marts."""
    retention.delete_day(warehouse, args.day)
    modelling.refresh_marts(warehouse, [args.day])


@_command("expire", _option("keep_days", type=int), _date_option("--today"))
def _expire(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Drop old days from the request table."""
    return retention.expire_days(
        warehouse, args.today or utc_now().date(), args.keep_days
    )


@_command("erase", _option("addresses", help="text file with one address per line"))
def _erase(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Erase all requests of some addresses, and correct the marts."""
    ips_df = (
        warehouse.spark.read.text(args.addresses)
        .toDF("remote_ip")
        .filter("remote_ip <> ''")
    )
    return erasure.erase_and_report(warehouse, ips_df)


@_command("day", _date_option("day"))
def _day(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Fetch one UTC day of requests."""
    return Period(warehouse, args.day, args.day).requests()


@_command(
    "sql",
    _option("statement", help="Spark SQL, with :name for each parameter"),
    _option(
        "--param",
        action="append",
        default=[],
        type=parse_assignment,
        metavar="NAME=VALUE",
    ),
)
def _sql(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a SQL statement on the warehouse's tables."""
    return warehouse.sql(args.statement, **dict(args.param))


@_command("audit", _date_option("date"))
def _audit_trail(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Show one date's audit trail."""
    return audit.get_audit_trail(AuditTrail(warehouse).read(), args.date)


@_command("report", _option("name", choices=REPORTS), *_DATE_RANGE_OPTIONS)
def _report(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Compute a report."""
    return compute_report(args.name, _get_period(warehouse, args))


@_command(
    "bots",
    _option("labels", help="Parquet folder"),
    _date_option("hold_out_from"),
    *_DATE_RANGE_OPTIONS,
)
def _bots(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Score addresses as automated or not, learning from labelled ones."""
    labels_df = warehouse.spark.read.schema(schemas.LABELS_SCHEMA).parquet(args.labels)
    return bots.classify(
        _get_period(warehouse, args).requests(), labels_df, args.hold_out_from
    )


@_command("forecast", _date_option("cut_off"))
def _forecast(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Forecast a week of hourly requests."""
    return forecast.forecast_week(warehouse.stored_requests(), args.cut_off)


@_command(
    "stream",
    _option("name", choices=STREAMS),
    _option(
        "--source", help="folder to watch; default for text streams: the log folder"
    ),
    _INTERVAL_OPTION,
    _FILES_PER_BATCH_OPTION,
)
def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job."""
    start_query, schema = STREAMS[args.name]
    if schema is None:
        source_dir = args.source or warehouse.settings.require("log_dir")
        stream_df = log_files.stream_log_lines(
            warehouse.spark, source_dir, args.files_per_batch
        )
    elif args.source:
        reader = warehouse.spark.readStream.schema(schema)
        if args.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", args.files_per_batch)
        stream_df = reader.parquet(args.source, recursiveFileLookup=True)
    else:
        raise SystemExit(
            f"The stream '{args.name}' needs --source, a folder of Parquet files"
        )
    start_query(warehouse, stream_df, args.interval).awaitTermination()
