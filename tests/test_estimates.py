"""Check that each estimate stays within its error bound of the exact result."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from logkiln.reports import estimates, queries
from logkiln.sources import snapshot
from tests import snapshots
from tests.support import march_ts, make_request


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write data too high-cardinality for exact sketches, with counts near the reporting threshold."""
    rng = random.Random(4)
    frequent_paths = (
        ["/just-in"] * 300 + ["/just-out"] * 239 + [""] * 900 + [None] * 900
    )
    rows = [
        make_request(
            f"{n}",
            march_ts(8, n % 3),
            remote_ip="" if n % 3 == 0 else f"ip{rng.randrange(10**5)}",
            path=frequent_paths[n] if n < len(frequent_paths) else f"/{n}",
            bytes=int(rng.lognormvariate(8, 2)),
        )
        for n in range(60_000)
    ]
    rows += [make_request(f"huge{n}", march_ts(9), bytes=2**60 + n) for n in (1, 2, 3)]
    rng.shuffle(rows)
    return snapshots.write(tmp_path_factory.mktemp("crowded"), {"stg_access_log": rows})


@pytest.fixture(scope="module", params=["crowded_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_stored_rows(folder):
    return pq.read_table(f"{folder}/stg_access_log.parquet").to_pylist()


def test_distinct_ip_counts_are_within_five_percent(spark, folder):
    ips_by_period = defaultdict(list)
    for row in read_stored_rows(folder):
        hour = row["ts"].replace(minute=0, second=0)
        midnight = dt.datetime.combine(hour, dt.time())
        for period in (("hour", hour), ("day", midnight), ("all", None)):
            ips_by_period[period].append(row["remote_ip"])

    actual = queries.approx_unique_ips(spark, folder).collect()

    assert Counter(row[:2] for row in actual) == Counter(ips_by_period.keys())
    for row in actual:
        assert row.requests == len(ips_by_period[row[:2]])
        assert row.unique_ips == pytest.approx(
            len(set(ips_by_period[row[:2]])), rel=0.05
        )


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, folder):
    groups = defaultdict(list)
    for row in read_stored_rows(folder):
        if row["bytes"] is not None:
            status_class = (
                None if row["status"] is None else f"{row['status'] // 100}xx"
            )
            groups[row["ts"].date(), status_class].append(row["bytes"])

    actual = queries.approx_bytes_quantiles(spark, folder).collect()

    assert Counter(row[:2] for row in actual) == Counter(groups.keys())
    for row in actual:
        values = sorted(groups[row[:2]])
        assert (row.responses, row.max_bytes) == (len(values), values[-1])
        for quantile, value in (
            (0.5, row.p50_bytes),
            (0.95, row.p95_bytes),
            (0.99, row.p99_bytes),
        ):
            assert value in values
            assert bisect_right(values, value) >= (quantile - 0.005) * len(values)
            assert bisect_left(values, value) <= (quantile + 0.005) * len(values)


def heavy_hitters_of_many_tasks(spark, folder):
    return estimates.heavy_hitters(snapshot.requests(spark, folder).repartition(300))


@pytest.mark.parametrize(
    "query", [queries.approx_heavy_hitters, heavy_hitters_of_many_tasks]
)
def test_heavy_hitters_include_frequent_values_and_exclude_rare_ones(
    spark, folder, query
):
    rows = read_stored_rows(folder)
    exact = Counter(("remote_ip", row["remote_ip"]) for row in rows)
    exact.update(
        ("path", row["path"].partition("?")[0])
        for row in rows
        if row["path"] is not None
    )

    actual = query(spark, folder).collect()

    assert {key for key, n in exact.items() if n >= 0.005 * len(rows)} <= {
        row[:2] for row in actual
    }
    for row in actual:
        assert exact[row[:2]] >= 0.004 * len(rows)
        assert abs(row.est_requests - exact[row[:2]]) <= 0.001 * len(rows)
        assert row.total_requests == len(rows)
