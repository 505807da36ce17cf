"""Parse raw log lines into typed request rows.

The input needs the columns ``file_name`` and ``line``; any others, such as a line id, are passed
through. These transformations never shuffle and also support streaming DataFrames.
"""

from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from logkiln.functions import line_format
from logkiln.schemas import REQUEST_FIELDS, STAGED_COLUMNS


@lru_cache(maxsize=1)
def _line_columns(context: SparkContext) -> dict[str, Column]:
    """Build the parsing expressions. Cached per ``context``, as this takes many JVM calls."""
    line, time_text = col("line"), col("_time")
    return {
        "log_date": line_format.parse_file_date(col("file_name")),
        "counted": line_format.is_parse_candidate(line),
        "_time": line_format.extract_time_text(line),
        "_padded": when(col("counted"), line_format.zero_pad_time(time_text)),
        "_utc": line_format.parse_utc_timestamp(col("_padded")),
        "ts": line_format.null_if_year_out_of_range(col("_utc")),
        "_pieces": line_format.split_on_quotes(line),
        **line_format.parse_request_fields(line, col("_pieces")),
    }


def _with_line_columns(lines: DataFrame, *names: str) -> DataFrame:
    columns = _line_columns(lines.sparkSession.sparkContext)
    return lines.withColumns({name: columns[name] for name in names})


def _with_pushdown_barrier(lines: DataFrame, name: str) -> DataFrame:
    """Add an expensive column and block predicate pushdown for filters on it.

    Catalyst would otherwise inline the whole expression into the filter. It can't push the filter
    through a generator, so exploding a one-element array ensures one evaluation per row.
    """
    return _with_line_columns(lines, name).withColumn(name, explode(array(name)))


def extract_log_dates(lines: DataFrame) -> DataFrame:
    """Add ``log_date`` from the file name, keeping only lines from rotated log files."""
    return _with_pushdown_barrier(lines, "log_date").filter(col("log_date").isNotNull())


def extract_timestamps(lines: DataFrame) -> DataFrame:
    """Return the lines with a log date, adding ``counted`` (the parse candidate flag) and ``ts``.

    A line counts as parsed if and only if its ``ts`` is not null.
    """
    temp_columns = ("_time", "_padded", "_utc")
    with_utc = reduce(
        _with_line_columns,
        temp_columns,
        _with_line_columns(extract_log_dates(lines), "counted"),
    )
    return _with_pushdown_barrier(with_utc, "ts").drop(*temp_columns)


def with_request_fields(lines: DataFrame) -> DataFrame:
    """Add the request fields. Column pruning skips any that a job doesn't select."""
    return _with_line_columns(
        _with_line_columns(lines, "_pieces"), *REQUEST_FIELDS, "line_hash"
    ).drop("_pieces")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Return one row per parse candidate with a valid timestamp, including the raw line."""
    return with_request_fields(
        extract_timestamps(lines).filter(col("ts").isNotNull()).drop("counted")
    )


def parse(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse lines into the staged schema, preceded by the input's ``passthrough_columns``."""
    return parsed_lines(lines).select(*passthrough_columns, *STAGED_COLUMNS)


def unparsed(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the candidate lines that failed to parse, with the rejection reason."""
    timestamped_lines = extract_timestamps(lines)
    has_time_text = line_format.extract_time_text(col("line")) != ""
    return timestamped_lines.filter(col("counted") & col("ts").isNull()).select(
        *passthrough_columns,
        "log_date",
        "line",
        when(has_time_text, "bad_time").otherwise("no_time").alias("reason"),
    )
