import random
from collections import Counter

import pytest

from logkiln.operators.keys import with_merge_action
from logkiln.plans import loading, retention
from logkiln.schemas import STORED_COLUMNS
from logkiln.sources.audit_trail import AuditTrail
from logkiln.sources.warehouse import REJECTED_ROWS
from tests.support import (
    march_ts,
    bag,
    march,
    collect_paths,
    make_request,
    make_requests_df,
    rewritten_partitions,
    stage_requests,
    store_requests,
    table_files,
)

TOO_LONG_METHOD = "M" * 11


def stored_files(warehouse):
    return table_files(warehouse, "stg_access_log")


def simulate_sequential_load(stored_rows, staged_rows):
    table = {(row["line_hash"], row["ts"]): row for row in stored_rows}
    for day in sorted({row["log_date"] for row in staged_rows}):
        table = {key: row for key, row in table.items() if row["ts"].date() != day}
        for row in staged_rows:
            if row["log_date"] == day and row["method"] != TOO_LONG_METHOD:
                table.setdefault((row["line_hash"], row["ts"]), row)
    return Counter(
        tuple(row[name] for name in STORED_COLUMNS) for row in table.values()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_multi_day_load_matches_sequential_load(warehouse, seed):
    rng = random.Random(seed)
    pool = [
        make_request(f"{n}", march_ts(rng.randrange(6, 12), rng.choice([0, 2])))
        for n in range(80)
    ]
    stored_rows = rng.sample(pool, 40)
    staged_rows = [
        row
        | {
            "log_date": march(day),
            "bytes": day,
            "method": rng.choice(["GET", "", TOO_LONG_METHOD]),
        }
        for day in (7, 8, 10)
        for row in rng.sample(pool, 40)
    ]
    store_requests(warehouse, stored_rows)
    stage_requests(warehouse, staged_rows * 2)

    for _ in range(2):
        assert loading.replace_days(warehouse) == set(map(march, range(6, 12)))
        assert bag(warehouse.stored_requests()) == simulate_sequential_load(
            stored_rows, staged_rows
        )
    rejected = bag(warehouse.table(REJECTED_ROWS).read(), "bad_column", "found_length")
    assert rejected == {
        ("method", 11): 2 * sum(row["method"] == TOO_LONG_METHOD for row in staged_rows)
    }
    assert bag(AuditTrail(warehouse).read(), "step", "mysql_rows") == {("mysql", 80): 6}


def test_load_overwrites_own_partition_and_appends_to_others(warehouse):
    store_requests(
        warehouse, [make_request(f"old{day}", march_ts(day)) for day in (6, 7, 8)]
    )
    files_before = stored_files(warehouse)
    stage_requests(
        warehouse,
        [
            make_request("new", march_ts(8)),
            make_request("late", march_ts(7), log_date=march(8)),
        ],
    )
    loading.replace_days(warehouse)
    assert collect_paths(warehouse.stored_requests()) == [
        "/late",
        "/new",
        "/old6",
        "/old7",
    ]
    replaced_files = files_before.items() - stored_files(warehouse).items()
    assert [name.split("/")[0] for name, _ in replaced_files] == [
        "event_date=2026-03-08"
    ]


def test_fully_rejected_batch_empties_partition_until_corrected(warehouse):
    store_requests(warehouse, [make_request("old", march_ts(8))])
    stage_requests(
        warehouse, [make_request("bad", march_ts(8), method=TOO_LONG_METHOD)]
    )
    loading.replace_days(warehouse)
    assert warehouse.stored_requests().isEmpty()

    stage_requests(warehouse, [make_request("mended", march_ts(8))])
    loading.replace_days(warehouse)
    assert warehouse.table(REJECTED_ROWS).read().isEmpty()


@pytest.mark.parametrize("order", [(8, 9, 8), (9, 8)])
def test_replace_files_preserves_cross_day_rows_in_any_load_order(warehouse, order):
    first_batch = [
        make_request("a", march_ts(8)),
        make_request("a", march_ts(8)),
        make_request("b", march_ts(9, 0), log_date=march(8)),
    ]
    second_batch = [
        make_request("c", march_ts(9)),
        make_request("a", march_ts(8), log_date=march(9)),
    ]
    stage_requests(warehouse, first_batch + second_batch)
    for day in order:
        loaded_df = loading.replace_files(warehouse, [march(day)])
    expected = [(march(8), "/a"), (march(8), "/b"), (march(9), "/a"), (march(9), "/c")]
    assert bag(loaded_df, "log_date", "path") == Counter(expected)


def test_append_inserts_earliest_valid_row_and_preserves_existing_rows(warehouse):
    store_requests(warehouse, [make_request("old", march_ts(8))])
    new_rows = [
        make_request("new", march_ts(8), log_date=march(day), bytes=day)
        for day in (9, 10)
    ]
    stage_requests(
        warehouse,
        [
            make_request("old", march_ts(8), bytes=0),
            make_request("new", march_ts(8), method=TOO_LONG_METHOD),
            *new_rows,
        ],
    )
    for _ in range(2):
        loading.append_missing(warehouse)
        actual = bag(warehouse.stored_requests(), "path", "bytes")
        assert actual == {("/old", 10): 1, ("/new", 9): 1}


def test_merge_upserts_rows_and_rewrites_only_updated_partitions(warehouse):
    unchanged_row = make_request("same", march_ts(7))
    updated_row = make_request("fixed", march_ts(8))
    inserted_row = make_request("added", march_ts(7))
    store_requests(
        warehouse, [unchanged_row, updated_row, make_request("other", march_ts(8))]
    )
    files_before = stored_files(warehouse)
    stage_requests(
        warehouse,
        [
            unchanged_row,
            inserted_row,
            updated_row,
            updated_row | {"log_date": march(9), "bytes": None},
        ],
    )

    changes_df = loading.merge(warehouse)

    merged_df = with_merge_action(warehouse.stored_requests(), changes_df)
    assert sorted(bag(merged_df, "path", "bytes", "merge_action").elements()) == [
        ("/added", 10, "inserted"),
        ("/fixed", None, "updated"),
        ("/other", 10, "unchanged"),
        ("/same", 10, "unchanged"),
    ]
    replaced_files = files_before.items() - stored_files(warehouse).items()
    assert [name.split("/")[0] for name, _ in replaced_files] == [
        "event_date=2026-03-08"
    ]
    assert loading.merge(warehouse).isEmpty()


def test_import_history_is_idempotent_and_aborts_on_invalid_rows(spark, warehouse):
    store_requests(warehouse, [make_request("a", march_ts(8))])
    history = [
        make_request("a", march_ts(8), path="/other"),
        *[make_request("b", march_ts(1))] * 2,
    ]
    invalid_rows = [
        make_request("c", march_ts(2), remote_ip=None),
        make_request("d", march_ts(2), method="M" * 11),
    ]
    with pytest.raises(ValueError, match="2 row"):
        loading.import_history(
            warehouse, make_requests_df(spark, history + invalid_rows)
        )
    assert collect_paths(warehouse.stored_requests()) == ["/a"]
    for _ in range(2):
        loading.import_history(warehouse, make_requests_df(spark, history))
        assert collect_paths(warehouse.stored_requests()) == ["/a", "/b"]


def test_delete_day_leaves_other_partitions_unchanged(warehouse):
    timestamps = {
        "before": march_ts(7, 23, 59, 59),
        "first": march_ts(8, 0),
        "last": march_ts(8, 23, 59, 59),
    }
    store_requests(
        warehouse,
        [
            make_request(name, ts)
            for name, ts in (timestamps | {"after": march_ts(9, 0)}).items()
        ],
    )
    files_before = stored_files(warehouse)
    for day in (8, 8, 20):
        retention.delete_day(warehouse, march(day))
    assert collect_paths(warehouse.stored_requests()) == ["/after", "/before"]
    assert rewritten_partitions(files_before, stored_files(warehouse)) == {
        "event_date=2026-03-08"
    }


def test_retention_keeps_cutoff_and_future_partitions(warehouse):
    store_requests(
        warehouse, [make_request(f"{day}", march_ts(day, 0)) for day in (7, 8, 20)]
    )
    files_before = stored_files(warehouse)
    report_df = retention.expire_days(warehouse, today=march(10), keep_days=2)
    assert set(bag(report_df)) == {
        (march(7), 1, 0),
        (march(8), 1, 1),
        (march(20), 1, 1),
    }
    assert rewritten_partitions(files_before, stored_files(warehouse)) == {
        "event_date=2026-03-07"
    }
