"""Tests for query plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5, when

from logkiln.operators import keys, marts, parsing, sessions
from logkiln.operators import queries as operators
from logkiln.reports import queries as reports
from logkiln.runtime import session_settings
from logkiln.sources import snapshot
from logkiln.sources.tables import Table
from tests.support import march_ts, bag, physical_plan, make_request, make_requests_df

QUERIES = [
    query
    for module in (operators, reports)
    for query in vars(module).values()
    if getattr(query, "__module__", None) == module.__name__
]


@pytest.mark.parametrize("query", QUERIES)
def test_queries_avoid_cartesian_joins_and_python_udfs(spark, empty_dir, query):
    plan = physical_plan(query(spark, empty_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_parsing_avoids_shuffle_and_evaluates_timestamp_once(spark, shop_dir):
    plan = physical_plan(parsing.parse(snapshot.lines(spark, shop_dir)))
    assert "Exchange" not in plan
    assert len([node for node in plan.splitlines() if "find_in_set" in node]) == 1


def test_marts_use_column_pruning_and_predicate_pushdown(spark, shop_dir):
    requests_df = snapshot.requests(spark, shop_dir)
    hourly_plan = physical_plan(marts.aggregate_hourly_requests(requests_df))
    errors_plan = physical_plan(marts.aggregate_daily_errors(requests_df))
    assert (
        "struct<remote_ip:string,ts:timestamp_ntz,status:smallint,bytes:bigint>"
        in hourly_plan
    )
    assert (
        "struct<remote_ip:string,ts:timestamp_ntz,path:string,status:smallint>"
        in errors_plan
    )
    assert "GreaterThanOrEqual(status,400)" in errors_plan


def test_duplicate_lines_are_dropped_before_shuffle(spark, shop_dir):
    plan = physical_plan(keys.get_earliest_per_key(snapshot.staged(spark, shop_dir)))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("words, least_single", [(1, 0), (16, 1), (2**19, 700)])
def test_duplicate_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, least_single
):
    monkeypatch.setattr(keys, "_FILTER_WORDS", words)
    df = spark.range(1_300).select("id", expr("nullif(id % 1000, 0) AS key"))
    unique_rows, duplicate_candidates = map(
        bag, keys.split_duplicate_candidates(df, ["key"])
    )
    assert unique_rows + duplicate_candidates == bag(df)
    assert {key for _, key in unique_rows} <= set(range(300, 1_000))
    assert len(unique_rows) >= least_single


def test_splitting_hot_keys_preserves_page_transitions(spark, odd_dir):
    burst_rows = [
        make_request(f"{n}", march_ts(8, 2, 4, 58 + n % 2), path=f"/{n % 7}")
        for n in range(2_000)
    ]
    requests_df = snapshot.requests(spark, odd_dir).union(
        make_requests_df(spark, burst_rows)
    )
    expected = bag(sessions.extract_page_transitions(requests_df))
    for skew_threshold in (0, 2, 1_000):
        assert (
            bag(sessions.extract_page_transitions(requests_df, skew_threshold))
            == expected
        )

    group_sizes_df = (
        sessions.extract_page_views(requests_df, 1_000)
        .groupBy("remote_ip", "slot", "part")
        .count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] < 20


def test_error_recovery_uses_skew_join_for_hot_key(spark, tmp_path):
    is_hot_key = col("id") % 3 == 0
    spark.range(30_000, numPartitions=8).select(
        md5(col("id").cast("string")).alias("line_hash"),
        when(is_hot_key, "gateway")
        .otherwise(col("id").cast("string"))
        .alias("remote_ip"),
        expr(
            "TIMESTAMP_NTZ '2026-03-08 12:00:00' + make_dt_interval(0, 0, 0, id % 2) AS ts"
        ),
        lit("GET").alias("method"),
        lit("/").alias("path"),
        expr("smallint(if(id % 2 = 0, 503, 200)) AS status"),
    ).write.parquet(snapshot.table_path(str(tmp_path), "stg_access_log"))
    skew_join_settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with session_settings(spark, skew_join_settings):
        recoveries_df = reports.error_recovery(spark, str(tmp_path))
        assert sum(row.wait_seconds == 1 for row in recoveries_df.collect()) == 5_000
    assert re.search(r"Join\(skew=true\).*LeftOuter", physical_plan(recoveries_df))
