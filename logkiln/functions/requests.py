"""Expressions over the columns of a parsed or stored request."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    regexp_extract,
    regexp_replace,
    xxhash64,
)

from logkiln.functions.text import ascii_lower, null_if_empty
from logkiln.schemas import PARSED_COLUMNS

# Defined as SQL strings so that catalog views and DataFrames share one definition.
PATH_CLEAN = "substring_index(path, '?', 1) AS path_clean"
STATUS_CLASS = "concat(CAST(status DIV 100 AS STRING), 'xx') AS status_class"

# Length constraints of the request table, in validation order: (column, length function, limit).
LENGTH_LIMITS = (
    ("remote_ip", "char_length", 45),
    ("method", "char_length", 10),
    ("path", "octet_length", 65_535),
    ("user_agent", "octet_length", 65_535),
)


def path_clean() -> Column:
    """Return the path without its query string."""
    return expr(PATH_CLEAN)


def status_class() -> Column:
    """Return the HTTP status class, such as ``'4xx'`` for 404, or null if the status is null."""
    return expr(STATUS_CLASS)


def route(path: Column) -> Column:
    """Replace each numeric path segment with ``{id}``. Expects a path without a query string."""
    return regexp_replace(path, r"(?<![^/])[0-9]++(?![^/])", "{id}").alias("route")


def agent_product() -> Column:
    """Extract the user agent's first product token, without its version, in ASCII lowercase."""
    product = regexp_extract("user_agent", r"^ *+(?!-(?:[/ ]|\z))([^/ ]+)", 1)
    return ascii_lower(null_if_empty(product)).alias("product")


def content_hash() -> Column:
    """Hash all parsed columns to 64 bits, adding null flags because ``xxhash64`` skips nulls."""
    return xxhash64(*PARSED_COLUMNS, *(isnull(name) for name in PARSED_COLUMNS))


def is_success() -> Column:
    return col("status").between(200, 399)


def is_error() -> Column:
    return col("status") >= 400


def is_client_error() -> Column:
    return col("status").between(400, 499)


def is_server_error() -> Column:
    return col("status").between(500, 599)


def has_null_required_field() -> Column:
    """Test whether any required column of a stored request is null."""
    return expr("line_hash IS NULL OR ts IS NULL OR remote_ip IS NULL")


def first_length_violation() -> Column:
    """Return ``(bad_column, found_length)`` for the first exceeded limit, or null if none is."""
    when_clauses = (
        f"WHEN {length_func}({name}) > {limit} "
        f"THEN struct('{name}' AS bad_column, bigint({length_func}({name})) AS found_length)"
        for name, length_func, limit in LENGTH_LIMITS
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def fits() -> Column:
    return first_length_violation().isNull()
