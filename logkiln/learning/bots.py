"""Classify IP addresses as bots or humans with a model trained on manual labels."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    when,
    xxhash64,
)

from logkiln.functions.clock import DAY, hour_bits, time_bucket
from logkiln.functions.requests import is_client_error, path_clean
from logkiln.runtime import cached, checkpoint

_ASSET_PATTERN = r"\.(?:css|js|png|jpe?g|gif|webp|svg|ico|woff2?)$"
_REGULARISATION = 0.02
_APPROX_DISTINCT_RSD = 0.1
# Floating-point sums depend on task order, so weights are rounded for reproducibility.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class BotModel:
    """A logistic regression over the feature columns from ``build_address_features``."""

    weights: dict[str, float]
    intercept: float

    def score(self) -> Column:
        terms = (weight * col(name) for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def build_address_features(requests: DataFrame) -> DataFrame:
    """Compute each address's request count and behavioural features in one mergeable aggregate."""

    def share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    def log_cardinality(values: Column) -> Column:
        """Return the log of the approximate distinct count, which includes null and is uncapped."""
        return log(approx_count_distinct(xxhash64(values), _APPROX_DISTINCT_RSD))

    page = col("path_clean")
    agent = col("user_agent")
    status = col("status")
    features = {
        "volume": log(count("*")),
        "path_variety": log_cardinality(page),
        "agent_variety": log_cardinality(agent),
        "hour_variety": log(bit_count(hour_bits())),
        "day_variety": log_cardinality(time_bucket("ts", DAY)),
        "asset_share": share(col("is_asset")),
        "fetches_assets": coalesce(bool_or("is_asset").cast("double"), lit(0.0)),
        "home_share": share(page == "/"),
        "robots_share": share(page == "/robots.txt"),
        "query_share": share(col("path").contains("?")),
        "cached_share": share(status == 304),
        "refused_share": share(is_client_error()),
        "non_get_share": share(col("method") != "GET"),
        "no_agent_share": share(agent.isNull() | (agent == "-")),
        "contact_in_agent_share": share(agent.contains("+http")),
        "platform_in_agent_share": share(agent.contains("; ")),
    }
    return (
        requests.select("*", path_clean())
        .withColumn("is_asset", page.rlike(_ASSET_PATTERN))
        .groupBy("remote_ip")
        .agg(
            count("*").alias("requests"),
            *(value.alias(n) for n, value in features.items()),
        )
    )


def get_unanimous_labels(raw_labels: DataFrame) -> DataFrame:
    """Return the addresses whose non-null labels all agree, with their earliest labelling date."""
    return (
        raw_labels.groupBy("remote_ip")
        .agg(
            when(F.min("is_bot") == F.max("is_bot"), F.max("is_bot")).alias("is_bot"),
            F.min("labelled_on").alias("first_labelled_on"),
        )
        .filter(col("is_bot").isNotNull())
    )


def train(features: DataFrame, labels: DataFrame) -> BotModel:
    """Fit the model, falling back to the smoothed base rate if either class has no examples."""
    feature_cols = [
        name for name in features.columns if name not in ("remote_ip", "requests")
    ]
    labelled = features.join(labels, "remote_ip").withColumn(
        "label", col("is_bot").cast("int")
    )
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        labelled
    )
    with cached(vectors.select("features", "label")) as train_df:
        n_bots, n_humans = train_df.agg(
            *(count_if(col("label") == n) for n in (1, 0))
        ).first()
        if not (n_bots and n_humans):
            return BotModel({}, math.log((n_bots + 1) / (n_humans + 2)))
        model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(train_df)
    weights = (round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients)
    intercept = round(model.intercept, _WEIGHT_DECIMALS)
    return BotModel(dict(zip(feature_cols, weights, strict=True)), intercept)


def classify(
    requests: DataFrame, raw_labels: DataFrame, hold_out_from: dt.date
) -> DataFrame:
    """Score every address, training only on those first labelled before ``hold_out_from``."""
    features = checkpoint(build_address_features(requests))
    labels = get_unanimous_labels(raw_labels).filter(
        col("first_labelled_on") < hold_out_from
    )
    scored = features.withColumn("bot_score", train(features, labels).score())
    return scored.select(
        "remote_ip",
        "requests",
        "bot_score",
        (col("bot_score") >= 0.5).alias("predicted_bot"),
    )
