import pytest
from logkiln.operators.quality import ParseLossError
from logkiln.plans import archiving, retention, runs
from logkiln.sources.log_files import MissingLogError
from tests.support import (
    SimulatedFailure,
    march_ts,
    audit_steps,
    bag,
    make_log_line,
    march,
    collect_paths,
    record_audit_step,
    make_request,
    stage_requests,
    stopping_after_write_to,
    store_requests,
    write_log,
)

ALL_STEPS = ("parse", "gcs", "mysql", "dbt")


@pytest.fixture(autouse=True)
def logs(log_dir):
    """The 8th and 9th spill into each other, the 10th has a made-up bad line, the 11th is empty."""
    write_log(
        log_dir,
        "access.log-20260308.gz",
        [make_log_line(march_ts(8, 2), "/a", 500), make_log_line(march_ts(9, 0), "/b")],
    )
    write_log(
        log_dir,
        "access.log-20260309",
        [make_log_line(march_ts(8, 23), "/c"), *[make_log_line(march_ts(9), "/d")] * 2],
    )
    write_log(
        log_dir,
        "access.log-20260310",
        [make_log_line(march_ts(10), "/e"), "this is no log line"],
    )
    write_log(log_dir, "access.log-20260311", [])


def test_missing_file_or_failed_quality_gate_leaves_archive_and_table_unchanged(
    warehouse,
):
    store_requests(warehouse, [make_request("old", march_ts(10))])
    with pytest.raises(MissingLogError):
        runs.run_day(warehouse, march(12))
    with pytest.raises(
        ParseLossError, match=r"loss of 50\.0000% against a limit of 0\.1%"
    ):
        runs.run_day(warehouse, march(10))
    assert collect_paths(warehouse.stored_requests()) == ["/old"]
    assert archiving.list_archived_dates(warehouse) == set()
    assert audit_steps(warehouse) == [(10, "dq", "failed")]


def test_settings_relax_loss_threshold_skip_archive_and_keep_staged_rows(
    open_warehouse,
):
    warehouse = open_warehouse(max_loss_pct=50, skip_archive=True, keep_staged=True)
    runs.run_day(warehouse, march(10))
    assert [step for _, step, _ in audit_steps(warehouse)] == ["parse", "mysql", "dbt"]
    assert (warehouse.staged_dates(), archiving.list_archived_dates(warehouse)) == (
        [march(10)],
        set(),
    )


def test_backfill_applies_quality_gate_per_date(warehouse):
    store_requests(
        warehouse, [make_request(f"old{day}", march_ts(day)) for day in (9, 10, 11, 12)]
    )
    assert sorted(runs.backfill(warehouse, march(8), march(12)).collect()) == [
        (march(8), "loaded", 2, 2, 2),
        (march(9), "loaded", 3, 3, 1),
        (march(10), "failed", 2, 1, 1),
        (march(11), "loaded", 0, 0, 0),
    ]
    assert collect_paths(warehouse.stored_requests()) == [
        "/a",
        "/c",
        "/d",
        "/old10",
        "/old12",
    ]


def test_catch_up_skips_completed_dates(warehouse):
    def run_catch_up():
        return [row.outcome for row in sorted(runs.catch_up(warehouse).collect())]

    record_audit_step(warehouse, march(8), "dbt")
    assert run_catch_up() == ["skipped", "loaded", "failed", "loaded"]
    assert run_catch_up() == ["skipped", "skipped", "failed", "skipped"]
    assert collect_paths(warehouse.stored_requests()) == ["/c", "/d"]
    assert warehouse.staged_dates() == [march(10)]


def test_resume_runs_pending_steps_only_for_dates_that_passed_quality_gate(warehouse):
    stage_requests(
        warehouse, [make_request(f"{day}", march_ts(day)) for day in (1, 2, 3, 4)]
    )
    record_audit_step(warehouse, march(1), "parse")
    record_audit_step(warehouse, march(2), "mysql")
    record_audit_step(warehouse, march(3), "dq", "failed")

    assert runs.resume(warehouse) == [march(1), march(2)]

    assert collect_paths(warehouse.stored_requests()) == ["/1"]
    assert archiving.list_archived_dates(warehouse) == {march(1), march(2)}
    assert warehouse.staged_dates() == [march(3), march(4)]


def test_deleted_day_can_be_restored_from_archive(warehouse):
    runs.run_day(warehouse, march(9))
    rows_before = bag(warehouse.stored_requests())
    retention.delete_day(warehouse, march(9))
    with pytest.raises(MissingLogError, match="2026-03-08"):
        runs.restore(warehouse, [march(8), march(9)])
    runs.restore(warehouse, [march(9)])
    assert (bag(warehouse.stored_requests()), warehouse.staged_dates()) == (
        rows_before,
        [],
    )


@pytest.mark.parametrize(
    "trail",
    [
        [("parse", "success"), ("gcs", "success"), ("gcs", "failed")],
        [*((step, "success") for step in ALL_STEPS), ("dq", "success")],
    ],
)
def test_resume_rearchives_despite_stale_success_in_audit_trail(warehouse, trail):
    stage_requests(warehouse, [make_request("a", march_ts(8))])
    for step, status in trail:
        record_audit_step(warehouse, march(8), step, status)
    runs.resume(warehouse)
    assert collect_paths(archiving.read_archive(warehouse)) == ["/a"]
    assert audit_steps(warehouse)[len(trail) :] == [
        (8, step, "success") for step in ALL_STEPS[1:]
    ]


def test_restore_includes_late_arriving_rows_but_not_the_rest_of_their_batch(warehouse):
    runs.backfill(warehouse, march(8), march(9))
    retention.delete_day(warehouse, march(9))
    runs.restore(warehouse, [march(8)])
    assert collect_paths(warehouse.stored_requests()) == ["/a", "/b", "/c"]


def test_resume_after_interrupted_restore_leaves_archive_unchanged(warehouse, log_dir):
    runs.run_day(warehouse, march(8))
    write_log(
        log_dir,
        "access.log-20260308.gz",
        [make_log_line(march_ts(8), "/bad"), "a made-up bad line"],
    )
    with pytest.raises(ParseLossError):
        runs.run_day(warehouse, march(8))
    with stopping_after_write_to("stg_access_log"), pytest.raises(SimulatedFailure):
        runs.restore(warehouse, [march(8)])
    runs.resume(warehouse)
    assert collect_paths(archiving.read_archive(warehouse)) == ["/a", "/b"]
