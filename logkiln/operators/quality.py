"""Data quality and completeness checks for the delivered logs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    greatest,
    lead,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)

from logkiln.functions.clock import event_date
from logkiln.functions.line_format import is_parse_candidate
from logkiln.functions.requests import (
    first_length_violation,
    content_hash,
    fits,
    has_null_required_field,
)
from logkiln.operators.parsing import (
    extract_log_dates,
    extract_timestamps,
    with_request_fields,
)
from logkiln.schemas import KEY_COLUMNS
from logkiln.settings import MAX_LOSS_PCT


class ParseLossError(Exception):
    """Raised when a day's percentage of unparsed lines exceeds the threshold."""


def count_lines_by_date(lines: DataFrame) -> DataFrame:
    """Count parse candidates (``raw_lines``) and parsed lines per log date."""
    return (
        extract_timestamps(lines)
        .groupBy("log_date")
        .agg(count_if("counted").alias("raw_lines"), count("ts").alias("parsed_lines"))
    )


def check_parse_loss(
    line_counts: DataFrame, max_loss_pct: float = MAX_LOSS_PCT
) -> DataFrame:
    """Add ``loss_pct`` and ``passed`` columns to the line counts.

    The comparison uses decimal arithmetic so that a loss exactly at the threshold passes.
    """
    raw_lines = col("raw_lines")
    scaled_loss = 100 * (raw_lines - col("parsed_lines"))
    return line_counts.withColumns(
        {
            "loss_pct": coalesce(try_divide(scaled_loss, raw_lines), lit(0.0)),
            "passed": scaled_loss <= raw_lines * lit(Decimal(str(max_loss_pct))),
        }
    )


def format_loss_message(result: Row, max_loss_pct: float) -> str:
    """Format the error message for a row that failed ``check_parse_loss``."""
    unparsed_count = result.raw_lines - result.parsed_lines
    return (
        f"{result.log_date}: {unparsed_count} of {result.raw_lines} lines didn't parse, "
        f"a loss of {result.loss_pct:.4f}% against a limit of {max_loss_pct}%"
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """Count lines and bytes per rotated log file."""
    is_candidate = is_parse_candidate(col("line"))
    file_stats = lines.groupBy("file_name").agg(
        count("*").alias("all_lines"),
        count_if(is_candidate).alias("counted_lines"),
        F.sum(when(is_candidate, octet_length("line")).otherwise(0)).alias(
            "counted_bytes"
        ),
    )
    return extract_log_dates(file_stats)


def delivery_calendar(inventory: DataFrame) -> DataFrame:
    """Label every date from the first file to the last as 'missing', 'empty' or 'present'."""
    # One row per date, so the window is small. Each date is exploded to fill the gap after it.
    day_before_next = lead("log_date").over(Window.orderBy("log_date")) - 1
    has_file = col("date") == col("log_date")
    return (
        inventory.groupBy("log_date")
        .agg(count("*").alias("files"), F.sum("counted_lines").alias("lines"))
        .withColumn("until", coalesce(day_before_next, "log_date"))
        .withColumn("date", explode(sequence("log_date", "until")))
        .select(
            col("date").alias("log_date"),
            when(has_file, col("files")).otherwise(0).alias("files"),
            when(has_file, col("lines")).otherwise(0).alias("counted_lines"),
            when(~has_file, "missing")
            .when(col("lines") == 0, "empty")
            .otherwise("present")
            .alias("state"),
        )
    )


def funnel(lines: DataFrame) -> DataFrame:
    """Count the lines remaining after each ingestion stage, in a single pass.

    Parsed lines are deduplicated by SHA-256, so 32 bytes are shuffled instead of the full text.
    """
    is_parsed = col("ts").isNotNull()
    counts_by_hash = (
        with_request_fields(extract_timestamps(lines))
        .groupBy(
            "counted",
            when(is_parsed, unhex(sha2("line", 256))).alias("text"),
            (is_parsed & fits()).alias("fits"),
        )
        .agg(count("*").alias("copies"))
    )
    stage_aggs = {
        "lines": F.sum("copies"),
        "raw": F.sum(when(col("counted"), col("copies"))),
        "parsed": F.sum(when(col("text").isNotNull(), col("copies"))),
        "distinct": count("text"),
        "fitting": count_if("fits"),
    }
    totals = counts_by_hash.agg(
        *(coalesce(agg, lit(0)).alias(stage) for stage, agg in stage_aggs.items())
    )
    return totals.unpivot([], list(stage_aggs), "kind", "n")


def split_by_length_limits(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by the request table's length limits into valid rows and rejects with a reason."""
    rejected = df.filter(~fits()).withColumn("_broken", first_length_violation())
    return df.filter(fits()), rejected.select(*df.columns, "_broken.*")


def field_gaps(staged: DataFrame) -> DataFrame:
    """Count the rows with null or empty fields per batch.

    Parsing only rejects a line for its timestamp, so a log format change can pass the parse loss
    check and still leave a field empty. These counts expose that case.
    """
    missing_checks = {
        "no_ip": col("remote_ip") == "",
        "no_method": col("method") == "",
        "no_path": col("path") == "",
        "no_status": col("status").isNull(),
        "no_bytes": col("bytes").isNull(),
        "no_agent": col("user_agent").isNull(),
    }
    return staged.groupBy("log_date").agg(
        count("*").alias("row_count"),
        *(
            count_if(is_missing).alias(name)
            for name, is_missing in missing_checks.items()
        ),
        count_if(~greatest(*missing_checks.values())).alias("complete_rows"),
    )


def table_violations(requests: DataFrame) -> DataFrame:
    """Count daily violations of the request table's constraints, which Parquet can't enforce."""
    return (
        requests.groupBy(event_date())
        .agg(
            count("*").alias("row_count"),
            (count("*") - count_distinct(struct(*KEY_COLUMNS))).alias("repeated_keys"),
            count_if(has_null_required_field()).alias("missing_values"),
            count_if(~fits()).alias("over_limit"),
        )
        .withColumn(
            "sound", greatest("repeated_keys", "missing_values", "over_limit") == 0
        )
    )


def checksum(row_hash: Column) -> Column:
    """Sum 64-bit row hashes into an order-independent checksum that is sensitive to duplicates."""
    return F.sum(row_hash.cast("decimal(28, 0)"))


def compare_checksums(source: DataFrame, target: DataFrame) -> DataFrame:
    """Check per log date whether two sets of staged rows have the same content, ignoring order.

    Each side is aggregated to a count and a sum of row hashes, so no input rows are shuffled.
    """

    def compute_checksums(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("log_date").agg(
            count("*").alias(f"{prefix}_rows"),
            checksum(content_hash()).alias(f"{prefix}_sum"),
        )

    count_cols = ["original_rows", "copy_rows"]
    is_identical = col("original_sum").eqNullSafe(col("copy_sum")) & equal_null(
        *count_cols
    )
    joined = compute_checksums(source, "original").join(
        compute_checksums(target, "copy"), "log_date", "full"
    )
    return joined.select(
        "log_date", *count_cols, is_identical.alias("identical")
    ).fillna(0, count_cols)
