"""Streaming tests that restart each query for every batch and inject mid-batch failures."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException

from logkiln import schemas
from logkiln.functions.clock import collect_event_hours, within_hours
from logkiln.operators import marts as batch_marts
from logkiln.operators import sessions as batch_sessions
from logkiln.plans import archiving, loading
from logkiln.runtime import create_small_df
from logkiln.sources.log_files import stream_file_arrivals, stream_log_lines
from logkiln.streaming import ingest, marts, monitors, runs, sessions
from tests.snapshots import generate_edge_case_tables
from tests.support import (
    march_ts,
    audit_steps,
    bag,
    make_log_line,
    march,
    collect_paths,
    physical_plan,
    make_request,
    make_requests_df,
    rewritten_partitions,
    stage_requests,
    stopping_after_write_to,
    store_requests,
    table_files,
    write_log,
)

# Synthetic test data.
MALFORMED_LINE = "this is no log line"


class StreamHarness:
    """Run a streaming job against a directory of Parquet input batches."""

    def __init__(self, warehouse, folder, job, schema):
        self.warehouse = warehouse
        self.folder = str(folder)
        self.job = job
        self.schema = schema

    def deliver(self, rows, stop_after=None):
        """Append rows as one batch and run the job.

        If ``stop_after`` names a table, fail the first attempt after writing to it, then retry.
        """
        create_small_df(self.warehouse.spark, rows, self.schema).write.parquet(
            self.folder, "append"
        )
        if stop_after:
            with stopping_after_write_to(stop_after), pytest.raises(
                StreamingQueryException
            ):
                self._run()
        self._run()

    def everything(self):
        return self.warehouse.spark.read.parquet(self.folder)

    def _run(self):
        stream_df = self.warehouse.spark.readStream.schema(self.schema).parquet(
            self.folder
        )
        self.job(self.warehouse, stream_df).awaitTermination()


@pytest.fixture
def feed(warehouse, tmp_path):
    return lambda job, schema: StreamHarness(warehouse, tmp_path / "inbox", job, schema)


def make_line_records(*lines, file_name="access.log-20260308"):
    return [{"file_name": file_name, "line": line} for line in lines]


def split_into_three_batches(table_name):
    rows = generate_edge_case_tables()[table_name]
    random.Random(5).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


def test_files_are_staged_once_across_restarts(spark, warehouse, log_dir):
    def run_staging():
        ingest.start_staging(
            warehouse, stream_log_lines(spark, str(log_dir))
        ).awaitTermination()
        return bag(ingest.read_live_staged_rows(warehouse), "log_date", "path")

    write_log(
        log_dir,
        "access.log-20260309.gz",
        [make_log_line(march_ts(9), "/a")] * 2 + [MALFORMED_LINE],
    )
    write_log(log_dir, "access.log", [make_log_line(march_ts(9), "/unrotated")])
    assert run_staging() == {(march(9), "/a"): 2}
    write_log(
        log_dir / "web-2",
        "access.log-20260301",
        [make_log_line(march_ts(1), "/b") + "\r"],
    )
    assert run_staging() == run_staging() == {(march(9), "/a"): 2, (march(1), "/b"): 1}


def test_dedup_retains_one_hour_of_state_and_separates_late_rows(warehouse, feed):
    harness = feed(ingest.start_dedup, schemas.STAGED_SCHEMA)
    latest_row = make_request("newest", march_ts(8, 3, 30))
    boundary_row = make_request("edge", march_ts(8, 2, 30))
    harness.deliver(
        [latest_row, latest_row, boundary_row, make_request("old", march_ts(1))]
    )
    second_batch = [
        boundary_row,
        make_request("in-time", march_ts(8, 2, 30)),
        make_request("late", march_ts(8, 2, 29, 59)),
    ]
    harness.deliver(
        [*second_batch, make_request("later", march_ts(8, 4))],
        stop_after=ingest.RECENT_KEYS.name,
    )
    harness.deliver([latest_row, boundary_row])

    expected_paths = ["/edge", "/in-time", "/later", "/newest", "/old"]
    assert collect_paths(ingest.read_deduplicated_rows(warehouse)) == expected_paths
    assert collect_paths(ingest.read_late_rows(warehouse)) == ["/edge", "/late"]
    state_timestamps = bag(warehouse.table(ingest.RECENT_KEYS).read(), "ts")
    assert set(state_timestamps) == {(march_ts(8, 3, 30),), (march_ts(8, 4),)}


def test_loading_deduplicates_valid_lines_and_quarantines_invalid_lines(
    warehouse, feed
):
    store_requests(warehouse, [make_request("stored", march_ts(8))])
    harness = feed(ingest.start_loading, schemas.LINES_SCHEMA)
    harness.deliver(
        make_line_records(
            make_log_line(march_ts(8), "/a"), make_log_line(march_ts(8), "/a")
        )
    )
    second_batch = make_line_records(
        make_log_line(march_ts(8), "/a"),
        make_log_line(march_ts(1), "/b"),
        make_log_line(march_ts(8), "/c", ip="x" * 46),
        MALFORMED_LINE,
    )
    harness.deliver(second_batch, stop_after="stg_access_log")

    assert collect_paths(warehouse.stored_requests()) == ["/a", "/b", "/stored"]
    assert collect_paths(warehouse.table(ingest.LIVE_REJECTED_ROWS).read()) == ["/c"]
    assert bag(warehouse.table(ingest.LIVE_UNPARSED_LINES).read(), "line") == {
        (MALFORMED_LINE,): 1
    }


def test_date_over_parse_loss_threshold_can_pass_after_later_batch(warehouse, feed):
    harness = feed(monitors.start_parse_loss, schemas.LINES_SCHEMA)
    status_spec = monitors.PARSE_LOSS
    harness.deliver(make_line_records(MALFORMED_LINE))
    assert warehouse.table(status_spec).read().collect() == [
        (march(8), 1, 0, 100.0, False)
    ]

    second_batch = make_line_records(
        *[make_log_line(march_ts(8))] * 999
    ) + make_line_records(None, file_name="access.log-20260309")
    harness.deliver(second_batch, stop_after=status_spec.name)
    expected = [(march(8), 1000, 999, 0.1, True), (march(9), 0, 0, 0.0, True)]
    assert sorted(warehouse.table(status_spec).read().collect()) == expected


def test_late_rows_retract_alert(warehouse, feed):
    harness = feed(monitors.start_error_alerts, schemas.STORED_SCHEMA)
    alerts_spec = monitors.ERROR_ALERTS
    error_rows = [
        make_request(f"e{n}", march_ts(8, 2, 5), status=503) for n in range(3)
    ]
    harness.deliver([*error_rows, make_request("next-day", march_ts(9))])
    assert warehouse.table(alerts_spec).read().count() == 2

    earlier_rows = [
        make_request(f"a{n}", march_ts(8, 2, 0), status=None) for n in range(13)
    ]
    later_rows = [make_request(f"b{n}", march_ts(8, 2, 10)) for n in range(12)]
    harness.deliver(earlier_rows + later_rows, stop_after=alerts_spec.name)
    assert warehouse.table(alerts_spec).read().collect() == [
        (march_ts(8, 2, 5), march_ts(8, 2, 15), 15, 3)
    ]


def test_streaming_hourly_mart_matches_batch(warehouse, feed):
    harness = feed(marts.start_hourly_mart, schemas.LINES_SCHEMA)
    first_batch, second_batch, third_batch = split_into_three_batches("access_lines")
    harness.deliver(first_batch)
    harness.deliver(second_batch + first_batch[:50], stop_after=marts.SEEN_LINES.name)
    harness.deliver(third_batch, stop_after=marts.LIVE_HOURLY_MART.name)
    expected_df = batch_marts.aggregate_hourly_requests(
        batch_marts.deduplicate_hourly_input(harness.everything())
    )
    assert bag(marts.hourly_mart(warehouse)) == bag(expected_df)


def test_streaming_error_mart_matches_batch(warehouse, feed):
    harness = feed(marts.start_error_mart, schemas.STORED_SCHEMA)
    first_batch, second_batch, third_batch = split_into_three_batches("stg_access_log")
    harness.deliver(first_batch)
    harness.deliver(second_batch, stop_after=marts.ERROR_TALLIES.name)
    harness.deliver(third_batch, stop_after=marts.LIVE_ERROR_MART.name)
    assert bag(marts.error_mart(warehouse)) == bag(
        batch_marts.aggregate_daily_errors(harness.everything())
    )


def test_streaming_sessions_match_batch(warehouse, feed):
    harness = feed(sessions.start_sessions, schemas.STORED_SCHEMA)
    first_batch, second_batch, third_batch = split_into_three_batches("stg_access_log")
    harness.deliver(first_batch)
    harness.deliver(second_batch, stop_after=sessions.SESSION_CHANGES.name)
    harness.deliver(third_batch, stop_after=sessions.SESSIONS.name)
    expected = bag(
        batch_sessions.sessions(harness.everything()), *batch_sessions.SESSION_COLUMNS
    )
    assert bag(sessions.read_live_sessions(warehouse)) == expected


def test_late_request_merges_two_sessions_across_midnight(warehouse, feed):
    harness = feed(sessions.start_sessions, schemas.STORED_SCHEMA)
    harness.deliver(
        [
            make_request("a", march_ts(7, 23, 40)),
            make_request("c", march_ts(8, 0, 40), bytes=None),
        ]
    )
    assert sessions.read_live_sessions(warehouse).count() == 2
    harness.deliver([make_request("b", march_ts(8, 0, 10), status=404)])
    merged_session = ("10.0.0.1", march_ts(7, 23, 40), march_ts(8, 0, 40), 3, 1, 20)
    assert sessions.read_live_sessions(warehouse).collect() == [merged_session]


def test_hour_range_filters_are_pushed_down_to_scan(spark, warehouse):
    rows = [make_request(f"{hour}", march_ts(8, hour, 59, 59)) for hour in range(5)]
    store_requests(warehouse, rows)
    filtered_df = loading.read_hours(
        warehouse.requests, collect_event_hours(make_requests_df(spark, rows[::2]))
    )
    assert collect_paths(filtered_df) == ["/0", "/2", "/4"]
    assert "PushedFilters: [Or(" in physical_plan(filtered_df)


def test_hour_filter_covers_many_sparse_hours_with_bounded_range_count(spark):
    timestamps = [
        dt.datetime(1969, 6, 1) + dt.timedelta(hours=n * n) for n in range(500)
    ]
    requests_df = make_requests_df(
        spark, [make_request(f"{ts}", ts) for ts in timestamps]
    )
    condition = within_hours(collect_event_hours(requests_df))
    assert (
        requests_df.filter(condition).count() == 500
        and str(condition).count("ts >=") <= 64
    )


def test_error_mart_compacts_state_across_batches(warehouse, feed, monkeypatch):
    monkeypatch.setattr(marts, "BATCHES_PER_COMPACTION", 2)
    harness = feed(marts.start_error_mart, schemas.STORED_SCHEMA)
    for batch_index, stop_after in enumerate(
        [None, marts.ERROR_ADDRESSES.name, None, None]
    ):
        error_rows = [
            make_request("a", march_ts(8), status=404, remote_ip=f"{ip}")
            for ip in (0, batch_index)
        ]
        harness.deliver(error_rows, stop_after)
    assert marts.error_mart(warehouse).collect() == [(march(8), "/a", 404, 8, 4)]
    for spec in (marts.ERROR_TALLIES, marts.ERROR_ADDRESSES):
        assert len(table_files(warehouse, spec.name)) == 1


def test_late_requests_read_only_candidate_sessions(spark, warehouse, feed):
    long_session_timestamps = [
        march_ts(4, 0) + dt.timedelta(minutes=30 * n) for n in range(100)
    ]
    timestamps = [
        *long_session_timestamps,
        *(march_ts(day, hour) for day in (1, 2, 9) for hour in (3, 15)),
    ]
    harness = feed(sessions.start_sessions, schemas.STORED_SCHEMA)
    harness.deliver([make_request(f"{ts}", ts) for ts in timestamps])
    files_before = table_files(warehouse, sessions.SESSIONS.name)

    late_rows = [
        make_request("stray", dt.datetime(1999, 1, 1)),
        make_request("inside", march_ts(4, 9, 5)),
    ]
    partial_sessions_df = batch_sessions.build_partial_sessions(
        make_requests_df(spark, late_rows)
    )
    candidates_df = sessions.read_candidate_sessions(
        warehouse.table(sessions.SESSIONS), partial_sessions_df
    )
    assert bag(candidates_df, "requests") == {(100,): 1}

    harness.deliver(late_rows)
    assert bag(sessions.read_live_sessions(warehouse), "requests") == {
        (101,): 1,
        (1,): 7,
    }
    assert (
        len(
            rewritten_partitions(
                files_before, table_files(warehouse, sessions.SESSIONS.name)
            )
        )
        == 2
    )


def test_total_bytes_overflow_does_not_fail_session_stream(warehouse, feed):
    max_bytes_rows = [make_request(name, march_ts(8), bytes=2**63 - 1) for name in "ab"]
    feed(sessions.start_sessions, schemas.STORED_SCHEMA).deliver(max_bytes_rows)
    assert bag(sessions.read_live_sessions(warehouse), "requests", "total_bytes") == {
        (2, None): 1
    }


def test_late_file_does_not_overwrite_day_with_missing_source_files(
    spark, warehouse, log_dir
):
    stage_requests(warehouse, [make_request(name, march_ts(8)) for name in "ab"])
    archiving.archive_days(warehouse)
    loading.replace_files(warehouse)
    write_log(
        log_dir, "access.log-20260308", [make_log_line(march_ts(8), "/straggler")]
    )
    runs.start_runs(
        warehouse, stream_file_arrivals(spark, str(log_dir))
    ).awaitTermination()
    for df in (warehouse.stored_requests(), archiving.read_archive(warehouse)):
        assert collect_paths(df) == ["/a", "/b"]
    assert audit_steps(warehouse)[-1] == (8, "dq", "failed")
