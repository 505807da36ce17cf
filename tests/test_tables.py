import pytest
from pyspark.sql.types import StructType

from logkiln.operators import queries
from logkiln.plans import loading
from logkiln.runtime import create_small_df
from logkiln.schemas import AUDIT_SCHEMA, STORED_SCHEMA, schema_of
from logkiln.sources import snapshot, views
from logkiln.sources.tables import IncompatibleTableError, TableSpec
from tests.support import (
    march_ts,
    audit_steps,
    bag,
    march,
    collect_paths,
    physical_plan,
    make_request,
    make_requests_df,
    stage_requests,
    store_requests,
)

TABLE_SPEC = TableSpec(
    "things", schema_of("log_date", "path", "requests"), ("log_date",)
)


def make_things_df(spark, *rows):
    """Build a DataFrame whose column order differs from the table schema."""
    schema = schema_of("requests", "log_date", "path")
    records = (
        {"log_date": march(day), "path": path, "requests": count}
        for day, path, count in rows
    )
    return create_small_df(spark, records, schema)


def collect_rows(table):
    return {
        (row.log_date.day, row.path, row.requests) for row in table.read().collect()
    }


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(TABLE_SPEC)
    table.append(
        make_things_df(spark, (1, "/a", 1), (1, None, 2), (2, "/b", 3), (3, "/c", 4))
    )
    return table


def test_replace_clears_target_partitions_without_new_rows(spark, table):
    table.replace([march(1), march(2)], make_things_df(spark, (1, "/new", 9)))
    assert collect_rows(table) == {(1, "/new", 9), (3, "/c", 4)}


def test_overwrite_with_empty_df_removes_all_rows_and_partitions(spark, table):
    table.overwrite(make_things_df(spark))
    assert (collect_rows(table), table.partitions()) == (set(), set())


def test_upsert_matches_null_keys(spark, table):
    table.upsert([march(1)], make_things_df(spark, (1, None, 7), (1, "", 8)), ["path"])
    assert collect_rows(table) == {
        (1, "/a", 1),
        (1, None, 7),
        (1, "", 8),
        (2, "/b", 3),
        (3, "/c", 4),
    }


def test_failed_write_preserves_existing_rows(table):
    rows_before = collect_rows(table)
    with pytest.raises(Exception, match="broken"):
        table.overwrite(
            table.read().filter("requests < 4 OR raise_error('broken') IS NULL")
        )
    assert collect_rows(table) == rows_before


@pytest.mark.parametrize("partition_by", [(), ("log_date",)])
def test_publish_to_database_overwrites_entire_table(spark, warehouse, partition_by):
    for row in ((1, "/old", 1), (2, None, 2)):
        df = make_things_df(spark, row)
        assert bag(
            snapshot.publish(df, "result", warehouse.database, *partition_by)
        ) == bag(df)
    assert warehouse.sql("SELECT requests FROM result").collect() == [(2,)]


def test_unsafe_sql_identifiers_are_rejected(open_warehouse):
    with pytest.raises(ValueError, match="plain SQL name"):
        open_warehouse(requests_table="a; b").stored_requests()


def test_view_reflects_table_updates(spark, warehouse):
    view_name = f"{warehouse.database}.{views.REQUESTS_VIEW}"
    assert views.define_requests_view(
        spark, view_name, warehouse.requests.name
    ).isEmpty()
    store_requests(warehouse, [make_request("a?b", march_ts(8), status=9)])
    assert set(bag(spark.table(view_name), "path_clean", "status_class")) == {
        ("/a", "0xx")
    }


def test_single_day_read_prunes_partitions(spark, warehouse):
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
    day_df = views.requests_on_day(spark, table=warehouse.requests.name, day=march(8))
    assert collect_paths(day_df) == ["/first", "/last"]
    assert "InMemoryFileIndex(1 paths)" in physical_plan(day_df)
    with pytest.raises(ValueError, match="must be given"):
        views.requests_on_day(spark, table=warehouse.requests.name, day=None)


def build_reversed_ddl(schema):
    return StructType(schema.fields[::-1]).toDDL()


@pytest.mark.parametrize("has_location", [False, True])
def test_load_into_preexisting_tables_preserves_other_days_and_matches_columns_by_name(
    spark, warehouse, tmp_path, has_location
):
    warehouse.sql(
        f"""CREATE TABLE stg_access_log ({build_reversed_ddl(STORED_SCHEMA)}, event_date DATE) USING parquet
        PARTITIONED BY (event_date) {f"LOCATION '{tmp_path}/own'" if has_location else ""}"""
    )
    warehouse.sql(
        f"CREATE TABLE run_audit ({build_reversed_ddl(AUDIT_SCHEMA)}) USING parquet"
    )
    preserved_rows = [make_request(f"{day}", march_ts(day)) for day in (5, 6, 7)]
    new_row = make_request("new", march_ts(8))
    store_requests(warehouse, [*preserved_rows, make_request("replaced", march_ts(8))])
    stage_requests(warehouse, [new_row])
    loading.replace_days(warehouse)
    assert bag(warehouse.stored_requests()) == bag(
        make_requests_df(spark, [*preserved_rows, new_row])
    )
    assert audit_steps(warehouse) == [(8, "mysql", "success")]

    warehouse.requests.drop([march(5)])
    store_requests(warehouse, [make_request("afresh", march_ts(5))])
    assert collect_paths(warehouse.stored_requests()) == ["/6", "/7", "/afresh", "/new"]


@pytest.mark.parametrize(
    ("columns", "rest", "complaint"),
    [
        ("requests BIGINT", "USING parquet", "partitioning"),
        ("requests BIGINT", "USING orc PARTITIONED BY (log_date)", "format"),
        ("requests INT", "USING parquet PARTITIONED BY (log_date)", "columns"),
        ("visits BIGINT", "USING parquet PARTITIONED BY (log_date)", "columns"),
        (
            "requests BIGINT",
            "USING parquet OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY (log_date)",
            "dynamic",
        ),
    ],
)
def test_incompatible_table_is_rejected_before_any_write(
    warehouse, columns, rest, complaint
):
    warehouse.sql(f"CREATE TABLE things (path STRING, {columns}, log_date DATE) {rest}")
    with pytest.raises(IncompatibleTableError, match=complaint):
        warehouse.table(TABLE_SPEC)
