"""Streaming monitors for intraday parse loss and server error spikes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.requests import is_server_error
from logkiln.operators.quality import count_lines_by_date, check_parse_loss
from logkiln.schemas import GATE_RESULTS_SCHEMA, schema_of
from logkiln.sources.tables import TableSpec
from logkiln.sources.warehouse import Warehouse
from logkiln.streaming.runner import start_aggregate_sink

PARSE_LOSS = TableSpec("live_parse_loss", GATE_RESULTS_SCHEMA)
ERROR_ALERTS = TableSpec(
    "live_error_alerts",
    schema_of("window_start", "window_end", "requests", "errors_5xx"),
)


def start_parse_loss(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the parse loss quality gate result for each log date in ``live_parse_loss``."""
    results_df = check_parse_loss(
        count_lines_by_date(lines), warehouse.settings.max_loss_pct
    )
    return start_aggregate_sink(warehouse, PARSE_LOSS, results_df, interval)


def start_error_alerts(
    warehouse: Warehouse,
    requests: DataFrame,
    interval: str | None = None,
    min_errors: int = 3,
    min_error_pct: int = 20,
) -> StreamingQuery:
    """Write ten-minute sliding windows that meet both 5xx thresholds to ``live_error_alerts``.

    There is no watermark, so late rows can still trigger or retract an alert.
    """
    error_count = col("errors_5xx")
    alerts_df = (
        requests.groupBy(window("ts", "10 minutes", "5 minutes"))
        .agg(
            count("*").alias("requests"),
            count_if(is_server_error()).alias("errors_5xx"),
        )
        .filter(
            (error_count >= min_errors)
            & (100 * error_count >= min_error_pct * col("requests"))
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return start_aggregate_sink(warehouse, ERROR_ALERTS, alerts_df, interval)
