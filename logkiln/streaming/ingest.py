"""Streaming ingestion of log lines and staged rows: parsing, deduplication and loading."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.clock import HOUR, epoch_seconds, collect_event_hours
from logkiln.operators import keys, parsing
from logkiln.operators.quality import split_by_length_limits
from logkiln.plans.loading import insert_missing
from logkiln.plans.staging import stage_rows
from logkiln.runtime import (
    cached,
    run_concurrently,
    collect_distinct_periods,
    ensure_parallelism,
)
from logkiln.schemas import (
    KEY_COLUMNS,
    PARSED_COLUMNS,
    STAGED_COLUMNS,
    STORED_COLUMNS,
    schema_of,
)
from logkiln.sources.dated_folders import (
    list_partition_dates,
    from_partition_layout,
    to_partition_layout,
)
from logkiln.sources.tables import PARQUET_OPTIONS, Table, TableSpec
from logkiln.sources.warehouse import REJECTED_ROWS, UNPARSED_LINES, Warehouse
from logkiln.streaming.runner import start, start_foreach_batch


def _batch_table_spec(name: str, *columns: str) -> TableSpec:
    return TableSpec(name, schema_of(*columns, "batch_id"), ("batch_id",))


DEDUPLICATED_ROWS = _batch_table_spec(
    "live_first_deliveries", "log_date", *STORED_COLUMNS
)
LATE_ROWS = _batch_table_spec("live_late_rows", *STAGED_COLUMNS)
RECENT_KEYS = _batch_table_spec("live_recent_keys", *KEY_COLUMNS)
LIVE_UNPARSED_LINES = _batch_table_spec(
    "live_unparsed_lines", *UNPARSED_LINES.schema.names
)
LIVE_REJECTED_ROWS = _batch_table_spec(
    "live_rejected_rows", *REJECTED_ROWS.schema.names
)

_LIVE_STAGING = "live_staged"


def _write_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Overwrite the partition for ``batch_id`` so that replaying a micro-batch is idempotent."""
    table.replace([batch_id], rows.withColumn("batch_id", lit(batch_id)))


def start_staging(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of lines and write Parquet partitioned by log date.

    Spark's file sink records each batch's files in a metadata log, giving exactly-once output.
    """
    writer = (
        to_partition_layout(parsing.parse(lines))
        .writeStream.format("parquet")
        .options(path=f"{warehouse.location}/{_LIVE_STAGING}", **PARQUET_OPTIONS)
        .partitionBy("date")
    )
    return start(warehouse, _LIVE_STAGING, writer, interval)


def read_live_staged_rows(warehouse: Warehouse) -> DataFrame:
    """Read the rows committed so far by ``start_staging``."""
    reader = warehouse.spark.read.schema(schema_of(*PARSED_COLUMNS, "date"))
    return from_partition_layout(
        reader.parquet(f"{warehouse.location}/{_LIVE_STAGING}")
    )


def stage_streamed(
    warehouse: Warehouse,
    start_date: dt.date = dt.date.min,
    end_date: dt.date = dt.date.max,
) -> list[dt.date]:
    """Stage a date range of committed ``start_staging`` output for the archive and load jobs.

    Overwrites the staging partition of each date found and returns those dates. No quality gate
    is applied.
    """
    if not list_partition_dates(
        warehouse.spark, f"{warehouse.location}/{_LIVE_STAGING}"
    ):
        return []
    df = read_live_staged_rows(warehouse).filter(
        f"log_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    if dates := sorted(collect_distinct_periods(df, "log_date")):
        stage_rows(warehouse, df, dates)
    return dates


def start_dedup(
    warehouse: Warehouse,
    staged: DataFrame,
    interval: str | None = None,
    horizon: int = HOUR,
) -> StreamingQuery:
    """Emit the first row for each key, retaining keys for ``horizon`` seconds of event time.

    Rows more than ``horizon`` behind the maximum event time of earlier batches can't be checked
    for duplicates and go to the late rows table. Spark's built-in watermark would silently drop
    them, so key state is stored in a table instead: one version per batch, retaining the last two.
    """
    output_table, late_table, state_table = map(
        warehouse.table, (DEDUPLICATED_ROWS, LATE_ROWS, RECENT_KEYS)
    )
    event_seconds = epoch_seconds("ts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_keys_df = state_table.read([batch_id - 1]).select(*KEY_COLUMNS)
        previous_max_ts, max_ts = (
            seen_keys_df.select(
                event_seconds.alias("before"), event_seconds.alias("any")
            )
            .unionByName(
                batch_df.select(event_seconds.alias("any")), allowMissingColumns=True
            )
            .agg(F.max("before"), F.max("any"))
            .first()
        )
        is_late = (
            lit(False)
            if previous_max_ts is None
            else event_seconds < previous_max_ts - horizon
        )
        deduplicated_df = keys.get_earliest_per_key(batch_df.filter(~is_late))
        unseen_df = deduplicated_df.join(seen_keys_df, list(KEY_COLUMNS), "left_anti")
        recent_keys_df = seen_keys_df.union(batch_df.select(*KEY_COLUMNS)).filter(
            event_seconds + horizon >= lit(max_ts)
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(_write_batch, output_table, unseen_df, batch_id),
            partial(_write_batch, late_table, batch_df.filter(is_late), batch_id),
            partial(_write_batch, state_table, recent_keys_df.distinct(), batch_id),
        )
        state_table.drop([batch_id - 2])

    return start_foreach_batch(
        warehouse, DEDUPLICATED_ROWS.name, staged, process_batch, interval
    )


def read_deduplicated_rows(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated rows written so far by ``start_dedup``."""
    return warehouse.table(DEDUPLICATED_ROWS).read().drop("batch_id")


def read_late_rows(warehouse: Warehouse) -> DataFrame:
    """Read the late-arriving rows written so far by ``start_dedup``."""
    return warehouse.table(LATE_ROWS).read().drop("batch_id")


def start_loading(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load each line into the request table exactly once, even if it is redelivered or late.

    The table doubles as deduplication state: each batch is checked against the stored keys for
    the hours it covers.
    """
    requests_table = warehouse.requests
    unparsed_table, rejected_table = map(
        warehouse.table, (LIVE_UNPARSED_LINES, LIVE_REJECTED_ROWS)
    )
    is_parsed = col("ts").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamped_df = parsing.extract_timestamps(
            ensure_parallelism(batch_df)
        ).filter("counted")
        df = parsing.with_request_fields(timestamped_df)
        # The raw text is only needed downstream for lines that failed to parse.
        with cached(df.withColumn("line", when(~is_parsed, col("line")))) as df:
            valid_df, rejected_df = split_by_length_limits(
                df.filter(is_parsed).select(*STAGED_COLUMNS)
            )
            unparsed_df = parsing.unparsed(df.select("file_name", "line"), "file_name")
            hours = collect_event_hours(df.filter(is_parsed))
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    insert_missing,
                    requests_table,
                    keys.get_earliest_per_key(valid_df),
                    hours,
                ),
                partial(_write_batch, unparsed_table, unparsed_df, batch_id),
                partial(_write_batch, rejected_table, rejected_df, batch_id),
            )

    return start_foreach_batch(
        warehouse, f"live_{requests_table.spec.name}", lines, process_batch, interval
    )
