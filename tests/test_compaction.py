from pathlib import Path

from logkiln.plans.compaction import compact_requests
from tests.support import (
    march_ts,
    bag,
    march,
    make_request,
    rewritten_partitions,
    store_requests,
    table_files,
)


def test_rewrites_only_fragmented_partitions_and_preserves_rows(warehouse):
    store_requests(warehouse, [make_request("tidy", march_ts(7))])
    for index in range(3):
        store_requests(
            warehouse,
            [
                make_request(
                    f"{index}", march_ts(8, 2, 30), status=None, path=None, method=""
                )
            ],
        )
    rows = bag(warehouse.stored_requests())
    before = table_files(warehouse, "stg_access_log")

    report_df = compact_requests(warehouse, max_small_files=2)

    assert report_df.collect() == [(march(8), 3, 3, 3, 1)]
    assert bag(warehouse.stored_requests()) == rows
    after = table_files(warehouse, "stg_access_log")
    assert rewritten_partitions(before, after) == {"event_date=2026-03-08"}

    compact_requests(warehouse, max_small_files=2)
    assert table_files(warehouse, "stg_access_log") == after


def test_empty_table_has_nothing_to_compact(warehouse):
    assert compact_requests(warehouse).isEmpty()


def test_unfragmented_partitions_are_not_read(warehouse):
    for day in (7, 8, 8):
        store_requests(warehouse, [make_request(f"{day}", march_ts(day))])
    # Corrupt the file so that any attempt to read it fails.
    (skipped_file,) = Path(warehouse.settings.warehouse_dir).glob(
        "*/event_date=2026-03-07/*.parquet"
    )
    skipped_file.write_bytes(b"no Parquet")
    assert compact_requests(warehouse, max_small_files=1).collect() == [
        (march(8), 2, 2, 2, 1)
    ]
