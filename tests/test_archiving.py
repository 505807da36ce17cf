from pathlib import Path

import pytest

from logkiln.plans import archiving, staging
from logkiln.sources.audit_trail import AuditTrail
from logkiln.sources.dated_folders import to_partition_layout
from logkiln.sources.warehouse import STAGING
from tests.support import (
    SimulatedFailure,
    march_ts,
    audit_steps,
    bag,
    data_files,
    march,
    make_request,
    stage_requests,
    make_staged_df,
    stopping_after_write_to,
)

ROWS = [
    make_request(f"{day}/{code}", march_ts(day), status=code)
    for day in (8, 9)
    for code in (200, 404, None)
]


def sync_and_verify(warehouse):
    """Archive, verify archive and raw Parquet reads match staging, and return written partitions."""
    root = warehouse.settings.archive_root
    before = data_files(root)
    archiving.archive_days(warehouse)
    read_parquet = warehouse.spark.read.parquet
    assert bag(archiving.read_archive(warehouse)) == bag(warehouse.staged_rows())
    assert bag(read_parquet(root)) == bag(read_parquet(warehouse.staging_root))
    return sorted(
        name.rpartition("/")[0] for name, _ in data_files(root).items() - before.items()
    )


@pytest.fixture
def archived(warehouse):
    stage_requests(warehouse, ROWS + ROWS[:1])
    assert len(sync_and_verify(warehouse)) == 6
    return warehouse


def test_rerun_copies_nothing_and_is_audited(archived):
    assert sync_and_verify(archived) == []
    root = archived.settings.archive_root
    expected = {("gcs", f"{root}/date=2026-03-0{day}/"): 2 for day in (8, 9)}
    assert bag(AuditTrail(archived).read(), "step", "gcs_path") == expected


def test_new_file_is_appended_without_rewriting_existing_files(spark, archived):
    before = data_files(archived.settings.archive_root)
    extra_df = make_staged_df(spark, [make_request("extra", march_ts(8), status=None)])
    archived.table(STAGING).append(to_partition_layout(extra_df))
    assert sync_and_verify(archived) == [
        "date=2026-03-08/status=__HIVE_DEFAULT_PARTITION__"
    ]
    assert before.items() < data_files(archived.settings.archive_root).items()


def test_changed_file_overwrites_only_its_partition(spark, archived):
    changed_df = to_partition_layout(
        make_staged_df(spark, [make_request("changed", march_ts(9), status=404)])
    )
    changed_df.select(*STAGING.columns).write.insertInto(
        archived.table(STAGING).name, overwrite=True
    )
    assert sync_and_verify(archived) == ["date=2026-03-09/status=404"]


def test_stale_status_partitions_are_removed(archived):
    stage_requests(archived, [make_request("only", march_ts(8), status=301)])
    assert sync_and_verify(archived) == ["date=2026-03-08/status=301"]


def test_missing_archive_file_is_detected_and_restored(archived):
    next(
        Path(archived.settings.archive_root).glob(
            "date=2026-03-08/status=200/*.parquet"
        )
    ).unlink()
    results = set(bag(archiving.verify_archive(archived)))
    assert results == {(march(8), 4, 2, False), (march(9), 3, 3, True)}
    assert sync_and_verify(archived) == ["date=2026-03-08/status=200"]


def test_restaging_same_rows_copies_nothing(archived):
    stage_requests(archived, ROWS[:1] + ROWS[::-1])
    assert sync_and_verify(archived) == []


def test_files_with_identical_content_are_each_archived_once(spark, archived):
    for _ in range(2):
        archived.table(STAGING).append(
            to_partition_layout(make_staged_df(spark, ROWS[1:2]))
        )
        assert sync_and_verify(archived) == ["date=2026-03-08/status=404"]
    stage_requests(archived, ROWS + ROWS[:1])
    assert sync_and_verify(archived) == ["date=2026-03-08/status=404"]


def test_reverted_content_is_copied_again(archived):
    stage_requests(archived, [make_request("mistake", march_ts(9))])
    sync_and_verify(archived)
    stage_requests(archived, ROWS[3:])
    assert len(sync_and_verify(archived)) == 3


def test_rerun_recovers_from_failure_after_copy(archived):
    stage_requests(archived, [make_request("corrected", march_ts(8))])
    table_name = archiving.archive_table(archived).spec.name
    with stopping_after_write_to(table_name), pytest.raises(SimulatedFailure):
        archiving.archive_days(archived)
    assert sync_and_verify(archived) == []


def test_unchanged_date_is_skipped_without_scanning(archived, monkeypatch):
    monkeypatch.setattr(archiving, "scan_dated_folders", None)
    assert sync_and_verify(archived) == []


def test_changed_date_preserves_other_files_under_root(archived):
    root = Path(archived.settings.archive_root)
    (root / "notes.txt").write_text("kept by hand")
    other_date_files = data_files(root / "date=2026-03-09")
    stage_requests(archived, [make_request("only", march_ts(8), status=301)])
    archiving.archive_days(archived)
    assert (root / "notes.txt").exists() and data_files(
        root / "date=2026-03-09"
    ) == other_date_files


def test_date_dropped_from_staging_stays_archived(archived):
    before = data_files(archived.settings.archive_root)
    staging.drop_staged(archived, [march(8)])
    archiving.archive_days(archived, [march(8)])
    assert data_files(archived.settings.archive_root) == before


def test_skip_archive_makes_job_a_noop(open_warehouse):
    warehouse = open_warehouse(skip_archive=True)
    stage_requests(warehouse, ROWS)
    archiving.archive_days(warehouse)
    assert (data_files(warehouse.settings.archive_root), audit_steps(warehouse)) == (
        {},
        [],
    )
