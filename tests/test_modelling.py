import pytest

from logkiln.operators import marts
from tests.support import (
    march_ts,
    bag,
    make_request,
    make_requests_df,
)

MART_TABLES = ("fct_requests_hourly", "fct_errors_daily")


def test_error_rate_rounds_half_up(spark):
    rows = [
        make_request(f"{n}", march_ts(8, 2), status=500 if n < 23 else None)
        for n in range(4_000)
    ]
    hourly_df = marts.aggregate_hourly_requests(make_requests_df(spark, rows))
    assert hourly_df.collect() == [
        ("2026-03-08 02:00:00", 4_000, 1, 40_000, 23, 0, 0.58)
    ]


def test_overflow_nulls_total_bytes_only_for_affected_hour(spark):
    rows = [
        make_request(f"{n}", march_ts(8, hour), bytes=2**63 - 1)
        for n, hour in enumerate((2, 2, 3))
    ]
    hourly_df = marts.aggregate_hourly_requests(make_requests_df(spark, rows))
    assert set(bag(hourly_df, "requests", "total_bytes")) == {(2, None), (1, 2**63 - 1)}


def test_path_grouping_ignores_only_case_and_accents(spark):
    groups = [
        ["straße", "STRAẞE"],
        ["Ⅷ", "ⅷ"],
        ["\u304c", "\u304b\u3099"],
        ["Café", "cafe\u0301"],
    ]
    groups += [
        ["ΣΟΦΌΣ", "σοφος"],
        ["a b"],
        ["a\u00a0b"],
        ["a-b"],
        ["ab"],
        ["ab/"],
        [""],
        [None],
    ]
    rows = [
        make_request(f"{path}", march_ts(8), path=path, status=404)
        for group in groups
        for path in group
    ]
    errors_df = marts.daily_errors_folded(make_requests_df(spark, rows))
    assert set(bag(errors_df, "path_clean", "error_count")) == {
        (min(g), len(g)) for g in groups
    }
