"""External database tests using Derby, which ships with Spark and runs embedded in its JVM."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError

from logkiln.plans import loading, retention
from logkiln.settings import JdbcSettings
from logkiln.sources.external import ExternalTable
from logkiln.sources.jdbc import Database
from logkiln.sources.warehouse import ERROR_MART, HOURLY_MART
from tests.support import (
    march_ts,
    bag,
    march,
    collect_paths,
    make_request,
    make_requests_df,
    stage_requests,
)


@pytest.fixture
def jdbc():
    return JdbcSettings(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", batch_rows=2
    )


def test_values_round_trip_and_retry_is_idempotent(spark, open_warehouse, jdbc):
    rows = [
        make_request("skipped-hour", march_ts(8, 2, 30, 59), bytes=2**62),
        make_request(
            "empty", march_ts(8), remote_ip="", method="", path="", user_agent=""
        ),
        make_request(
            "null",
            march_ts(8),
            method=None,
            path=None,
            status=None,
            bytes=None,
            user_agent=None,
        ),
        make_request(
            "wide",
            march_ts(8),
            remote_ip="🌿" * 45,
            method="é ",
            user_agent="a" * 65_535,
        ),
    ]
    warehouse = open_warehouse(jdbc=jdbc)
    stage_requests(
        warehouse,
        [*rows, *rows, make_request("too-long", march_ts(8), method="M" * 11)],
    )
    for _ in range(2):
        assert bag(loading.deliver(warehouse)) == bag(make_requests_df(spark, rows))


def test_task_retry_after_commit_does_not_fail_load(spark, jdbc, monkeypatch):
    df = make_requests_df(spark, [make_request(name, march_ts(8)) for name in "abc"])
    table = ExternalTable(spark, jdbc)
    table.create_if_absent()
    original_insert = table._insert

    def commit_one_row_first(missing_df):
        monkeypatch.undo()
        original_insert(df.filter("path = '/a'"))
        original_insert(df)

    monkeypatch.setattr(table, "_insert", commit_one_row_first)
    table.insert_missing(df)
    assert collect_paths(table.read()) == ["/a", "/b", "/c"]


def test_day_loads_and_deletes_are_mirrored(spark, open_warehouse, jdbc):
    warehouse = open_warehouse(jdbc=jdbc)
    for name in ("first", "second"):
        same_day_rows = [
            make_request(name, march_ts(8, 0)),
            make_request(name, march_ts(8, 23, 59, 59)),
        ]
        stage_requests(
            warehouse,
            [
                *same_day_rows,
                make_request("spilled", march_ts(9, 0), log_date=march(8)),
            ],
        )
        loading.replace_days(warehouse)
    external_df = ExternalTable(spark, jdbc).read()
    assert collect_paths(external_df) == ["/second", "/second", "/spilled"]
    assert bag(external_df) == bag(warehouse.stored_requests())
    retention.delete_day(warehouse, march(8))
    assert collect_paths(ExternalTable(spark, jdbc).read()) == ["/spilled"]


def assert_marts_are_mirrored(warehouse, expected_count):
    for spec in (HOURLY_MART, ERROR_MART):
        external_rows = bag(
            warehouse.external_mart(spec).read(map(march, range(6, 10)))
        )
        assert external_rows == bag(warehouse.table(spec).read(), *spec.schema.names)
        assert external_rows.total() == expected_count


def test_statements_execute_atomically(spark, jdbc):
    database = Database(spark, jdbc)
    database.create_if_absent("totals", ["requests"])
    database.execute("INSERT INTO totals VALUES (1)")
    with pytest.raises(Py4JJavaError):
        database.execute("DELETE FROM totals", "INSERT INTO nowhere VALUES (2)")
    assert database.count("totals") == 1


def test_rejects_unsupported_databases_and_oversized_batches(spark):
    with pytest.raises(ValueError, match="Unsupported database 'other'"):
        ExternalTable(spark, JdbcSettings("jdbc:other://db.example/logs"))
    with pytest.raises(ValueError, match="batch_rows"):
        JdbcSettings("jdbc:mysql://db.example/logs", batch_rows=200_001)


def test_late_row_does_not_fetch_keys_for_intervening_days(spark, jdbc, monkeypatch):
    table = ExternalTable(spark, jdbc)
    table.create_if_absent()
    stored_rows = [make_request(f"{day}", march_ts(day)) for day in range(1, 10)]
    table.insert_missing(make_requests_df(spark, stored_rows))
    fetched_paths, original_read = [], Database.read

    def spy_read(*args):
        fetched_paths.extend(collect_paths(original_read(*args)))
        return original_read(*args)

    with monkeypatch.context() as patch:
        patch.setattr(Database, "read", spy_read)
        table.insert_missing(
            make_requests_df(spark, [stored_rows[0], make_request("new", march_ts(9))])
        )
    assert (fetched_paths, table.read().count()) == (["/1", "/9"], 10)
    Database(spark, jdbc).execute("DROP INDEX stg_access_log_ts")
