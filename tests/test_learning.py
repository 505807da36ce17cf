import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from logkiln import schemas
from logkiln.learning import anomalies, bots, forecast, queries, segments, templates
from logkiln.operators import parsing
from logkiln.operators.expected_sql import UNPARSED_LINES
from logkiln.runtime import create_small_df
from logkiln.sources import snapshot
from tests.snapshots import assert_matches_sql, connect
from tests.support import (
    march_ts,
    bag,
    make_lines_df,
    march,
    make_request,
    make_requests_df,
)

HELD_OUT_LABELS = """
SELECT remote_ip, any_value(is_bot) FROM ip_labels GROUP BY remote_ip
HAVING count(DISTINCT is_bot) = 1 AND min(labelled_on) >= '2026-03-13'"""

ADDRESS_PROFILES = """
SELECT remote_ip, count(*) AS requests,
       count(DISTINCT string_split(path, '?')[1]) AS distinct_paths,
       count(*) FILTER (status >= 400) / requests AS error_share,
       count(*) FILTER (method IS DISTINCT FROM 'GET') / requests AS non_get_share
FROM stg_access_log GROUP BY remote_ip"""


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_bot_classifier_meets_min_auc_on_holdout(spark, data_root, scale, least_area):
    snapshot_dir = str(data_root / scale)
    scores = dict(
        queries.bot_classifier(spark, snapshot_dir)
        .select("remote_ip", "bot_score")
        .collect()
    )
    labels = connect(snapshot_dir).execute(HELD_OUT_LABELS).fetchall()
    bot_scores, human_scores = (
        np.array(
            [scores[ip] for ip, is_bot in labels if is_bot == label and ip in scores]
        )
        for label in (True, False)
    )
    auc = (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2
    assert auc >= least_area


def test_holdout_labels_do_not_leak_into_scores(spark, shop_dir):
    requests_df = snapshot.requests(spark, shop_dir)
    labels_df = snapshot.labels(spark, shop_dir)
    holdout_ips = [
        ip for ip, _ in connect(shop_dir).execute(HELD_OUT_LABELS).fetchall()
    ]
    flipped_df = labels_df.withColumn(
        "is_bot", col("is_bot") != col("remote_ip").isin(holdout_ips)
    )
    baseline = bag(bots.classify(requests_df, labels_df, march(13)))
    assert (
        bag(bots.classify(requests_df.repartition(3), flipped_df, march(13)))
        == baseline
    )


def test_keeps_only_unanimous_labels(spark):
    raw_labels = [
        ("agreed", True),
        ("agreed", None),
        ("split", True),
        ("split", False),
        ("open", None),
    ]
    rows = (
        {"remote_ip": ip, "is_bot": is_bot, "labelled_on": march(1)}
        for ip, is_bot in raw_labels
    )
    labels_df = bots.get_unanimous_labels(
        create_small_df(spark, rows, schemas.LABELS_SCHEMA)
    )
    assert labels_df.collect() == [("agreed", True, march(1))]


def test_every_address_gets_a_bot_score(spark, data_dir):
    scored_df = queries.bot_classifier(spark, data_dir)
    valid_df = scored_df.where(
        "bot_score BETWEEN 0 AND 1 AND predicted_bot = (bot_score >= 0.5)"
    )
    expected_sql = f"SELECT remote_ip, requests FROM ({ADDRESS_PROFILES})"
    assert_matches_sql(valid_df.select("remote_ip", "requests"), expected_sql, data_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, scale):
    forecast_pdf = queries.forecast_hourly_requests(
        spark, str(data_root / scale)
    ).toPandas()

    def rmse(column):
        return np.sqrt(
            ((forecast_pdf[column] - forecast_pdf.actual_requests) ** 2).mean()
        )

    assert rmse("forecast_requests") <= 0.9 * rmse("last_week_requests")


def test_forecast_covers_full_week(spark, data_dir):
    expected_sql = """
    SELECT hour_start,
           count(*) FILTER (date_trunc('hour', ts) = hour_start) AS actual_requests,
           count(*) FILTER (date_trunc('hour', ts) < hour_start) AS last_week_requests
    FROM range(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-09', INTERVAL 1 HOUR) hours(hour_start)
    LEFT JOIN stg_access_log ON date_diff('hour', ts, hour_start) IN (0, 168) GROUP BY hour_start"""
    forecast_df = queries.forecast_hourly_requests(spark, data_dir)
    valid_df = forecast_df.where("forecast_requests BETWEEN 0 AND 1e18").drop(
        "forecast_requests"
    )
    assert_matches_sql(valid_df, expected_sql, data_dir)


def test_forecast_ignores_outages_outliers_and_future_data(spark):
    def baseline_count(hour):
        return (20 if hour.hour < 12 else 40) // (2 if hour.weekday() > 4 else 1)

    history = [march_ts(2, 0) + dt.timedelta(hours=n) for n in range(21 * 24)]
    counts = {
        hour: baseline_count(hour)
        for hour in history
        if hour.day != 10 and hour != march_ts(18, 5)
    }
    counts |= {march_ts(10, 0): 3, dt.datetime(2026, 2, 5): 2, march_ts(24, 3): 500}
    rows = [
        make_request(f"{hour}{n}", hour)
        for hour, count in counts.items()
        for n in range(count)
    ]
    for row in forecast.forecast_week(
        make_requests_df(spark, rows), march(23)
    ).collect():
        assert row.forecast_requests == pytest.approx(
            baseline_count(row.hour_start), rel=0.02
        )


def test_every_address_gets_a_profile_and_a_segment(spark, data_dir):
    segments_df = queries.client_segments(spark, data_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_matches_sql(segments_df.drop("segment"), ADDRESS_PROFILES, data_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, data_root, scale):
    segments_pdf = queries.client_segments(spark, str(data_root / scale)).toPandas()
    features = segments_pdf[["error_share", "non_get_share"]].join(
        np.log1p(segments_pdf[["requests", "distinct_paths"]])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segments_pdf.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.45 * (features**2).to_numpy().sum()


def test_addresses_with_identical_features_share_one_segment(spark):
    rows = [make_request("a", march_ts(8), remote_ip=f"10.0.0.{n}") for n in range(9)]
    actual = segments.segment(make_requests_df(spark, rows)).collect()
    assert [row.segment for row in actual] == [0] * 9


def test_segments_are_independent_of_input_partitioning(spark, shop_dir):
    requests_df = snapshot.requests(spark, shop_dir)
    assert bag(segments.segment(requests_df)) == bag(
        segments.segment(requests_df.repartition(7))
    )


def make_client_requests(day, shared_ip=None):
    """Generate requests for 300 normal clients, each with its own IP unless `shared_ip` is set."""
    rng = random.Random(6)
    return [
        make_request(
            f"{client}/{n}",
            march_ts(day),
            remote_ip=shared_ip or f"ip{client}",
            path=f"/{rng.randrange(9)}",
        )
        for client in range(300)
        for n in range(rng.randrange(1, 30))
    ]


def test_injected_abuse_scores_highest_with_expected_signal(spark):
    rows = make_client_requests(8)
    brute_force_fields = {"remote_ip": "guesser", "path": "/0", "status": 401}
    rows += [
        make_request(f"g{n}", march_ts(8), **brute_force_fields) for n in range(25)
    ]
    scan_fields = {"remote_ip": "scanner", "status": 404}
    rows += [
        make_request(f"s{n}", march_ts(8), path=f"/{n % 9}", **scan_fields)
        for n in range(28)
    ]

    scored_df = anomalies.unusual_clients(make_requests_df(spark, rows))

    top_df = scored_df.orderBy(desc("anomaly_score")).limit(2)
    expected = {("guesser", "denied", 25), ("scanner", "not_found", 28)}
    assert set(bag(top_df, "remote_ip", "main_signal", "main_value")) == expected


def test_gateway_with_normal_traffic_ranks_below_low_volume_attacker(spark):
    rows = make_client_requests(8) + make_client_requests(8, "gateway")
    noise_overrides = [
        {"status": 404},
        {"status": 401},
        {"status": 500},
        {"method": "POST"},
    ]
    for offset, override in enumerate(noise_overrides):
        for row in rows[offset::40]:
            row.update(override)
    brute_force_fields = {
        "remote_ip": "guesser",
        "path": "/0",
        "method": "POST",
        "status": 401,
    }
    rows += [
        make_request(f"g{n}", march_ts(8), **brute_force_fields) for n in range(10)
    ]

    scored_df = anomalies.unusual_clients(make_requests_df(spark, rows))

    assert scored_df.orderBy(desc("anomaly_score")).first().remote_ip == "guesser"
    assert scored_df.where("remote_ip = 'gateway'").first().main_signal == "requests"


def test_novelty_score_reflects_only_new_or_changed_behaviour(spark):
    status_by_day = {7: 404, 8: 404, 9: 401}
    rows = make_client_requests(8) + [
        make_request(f"{n}", march_ts(day), remote_ip="probe", path="/0", status=status)
        for day, status in status_by_day.items()
        for n in range(20)
    ]
    scored_df = anomalies.unusual_clients(make_requests_df(spark, rows))
    first, repeated, changed = sorted(scored_df.where("remote_ip = 'probe'").collect())
    assert first.novelty_score == first.anomaly_score == repeated.anomaly_score
    assert repeated.novelty_score == 0
    assert 5 < changed.novelty_score < changed.anomaly_score


def test_every_address_and_day_gets_an_anomaly_score(spark, data_dir):
    scored_df = queries.anomalous_clients(spark, data_dir).where(
        "anomaly_score BETWEEN 0 AND 1000"
    )
    expected_sql = (
        "SELECT ts::DATE event_date, remote_ip, count(*) requests FROM stg_access_log"
    )
    actual_df = scored_df.select("event_date", "remote_ip", "requests")
    assert_matches_sql(actual_df, f"{expected_sql} GROUP BY ALL", data_dir)


def test_templates_preserve_common_tokens(spark):
    # Synthetic non-access-log lines and malformed lines.
    lines = [
        f"worker {n}: slow reply for {name}"
        for n, name in enumerate(["ann", "bo", "cy"])
    ]
    lines += [
        f'10.0.0.{n} [2026-03-0{n}T01:02:03Z] "GET /{"x" * n}" 200' for n in (1, 2)
    ]
    unparsed_df = parsing.unparsed(make_lines_df(spark, lines))
    assert set(bag(templates.learn_templates(unparsed_df), "template", "lines")) == {
        ("worker #: slow reply for <*>", 3),
        ('#.#.#.# [#-#-#T#:#:#Z] "<*>" #', 2),
    }


def test_few_templates_cover_all_unparsed_lines(spark, data_dir):
    template_rows = queries.learn_line_templates(spark, data_dir).collect()
    unparsed_rows = connect(data_dir).execute(UNPARSED_LINES).fetchall()
    assert sum(row.lines for row in template_rows) == len(unparsed_rows)
    assert len({row.template for row in template_rows}) == len(template_rows) <= 20


def test_formats_with_same_token_count_get_separate_templates(spark):
    # Synthetic non-access-log lines.
    lines = [f"worker {n}: slow reply {['again', 'today'][n % 2]}" for n in range(50)]
    lines += [f"disk sda{n} is nearly full" for n in range(50)]
    lines += [f"disk sda{n} has gone away" for n in range(20)]
    unparsed_df = parsing.unparsed(make_lines_df(spark, lines))
    assert set(bag(templates.learn_templates(unparsed_df), "template", "lines")) == {
        ("worker #: slow reply <*>", 50),
        ("disk sda# is nearly full", 50),
        ("disk sda# has gone away", 20),
    }


def test_forecast_uses_history_of_any_age(spark):
    december_hours = [
        dt.datetime(2025, 12, 1) + dt.timedelta(hours=n) for n in range(28 * 24)
    ]
    rows = [
        make_request(f"{hour}{n}", hour) for hour in december_hours for n in range(3)
    ]
    rows.append(make_request("unset clock", dt.datetime(1, 1, 1)))
    forecast_rows = forecast.forecast_week(
        make_requests_df(spark, rows), march(23)
    ).collect()
    assert [row.forecast_requests for row in forecast_rows] == pytest.approx([3] * 168)


def test_path_cardinality_feature_does_not_saturate(spark):
    rows = [
        make_request(f"{n}", march_ts(8), remote_ip=f"{m}")
        for m in (100, 10_000)
        for n in range(m)
    ]
    for row in bots.build_address_features(make_requests_df(spark, rows)).collect():
        assert np.exp(row.path_variety) == pytest.approx(row.requests, rel=0.25)
