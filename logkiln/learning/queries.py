"""Queries that train and apply each model on a snapshot directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logkiln.learning import anomalies, bots, forecast, segments, templates
from logkiln.operators import parsing
from logkiln.sources import snapshot


def bot_classifier(
    spark: SparkSession, data_dir: str, hold_out_from: dt.date = dt.date(2026, 3, 13)
) -> DataFrame:
    """Predict each address's bot probability with a model trained on earlier labels."""
    requests = snapshot.requests(spark, data_dir)
    labels = snapshot.labels(spark, data_dir)
    return bots.classify(requests, labels, hold_out_from)


def forecast_hourly_requests(
    spark: SparkSession, data_dir: str, cut_off: dt.date = dt.date(2026, 3, 2)
) -> DataFrame:
    """Forecast a week of hourly requests for capacity planning, alongside the actual counts."""
    return forecast.forecast_week(snapshot.requests(spark, data_dir), cut_off)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into five behavioural segments."""
    return segments.segment(snapshot.requests(spark, data_dir))


def anomalous_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per address and day, and report which behaviour deviates."""
    return anomalies.unusual_clients(snapshot.requests(spark, data_dir))


def learn_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from unparsed lines to reveal new log formats or unexpected log sources."""
    return templates.learn_templates(parsing.unparsed(snapshot.lines(spark, data_dir)))
