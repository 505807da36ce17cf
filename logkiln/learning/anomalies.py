"""Anomaly scoring per IP address and day.

The baseline is the empirical distribution of several signals over all IP addresses and days.
A score is the sum of each signal's upper-tail surprisal, ``-log2 P(X >= x)``, in bits. This
follows Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution
Functions" (2022). It needs no labels and can identify the signal that contributes the most.

Two adjustments keep known clients from outranking new abuse. Traffic-dependent counts are scored
by their excess over the expected count for that request volume, so a gateway is flagged only for
its volume. A separate novelty score counts only the increase over the address's own history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    floor,
    from_json,
    greatest,
    hour,
    least,
    lit,
    log1p,
    log2,
    octet_length,
    zeroifnull,
)

from logkiln.functions.clock import event_date
from logkiln.functions.requests import is_server_error, path_clean
from logkiln.runtime import checkpoint

_TRAFFIC_DEPENDENT_SIGNALS = (
    "distinct_paths",
    "not_found",
    "denied",
    "malformed",
    "server_errors",
    "writes",
)
SIGNALS = (
    "requests",
    "active_hours",
    "mean_bytes",
    "longest_path",
    *_TRAFFIC_DEPENDENT_SIGNALS,
)

# Log-scale binning covers the whole bigint range with at most 350 bins per signal.
_BINS_PER_LOG_UNIT = 8


@dataclass(frozen=True)
class BaselineModel:
    """Fitted baseline: mean per-request rates, and surprisal in bits for each signal and bin.

    The last entry of each list in ``surprise`` is an overflow bin for values above those observed.
    """

    shares: dict[str, float]
    surprise: dict[str, list[float]]

    def bits(self, signal: str) -> Column:
        bits_by_bin = self.surprise[signal]
        lookup_array = from_json(lit(str(bits_by_bin)), "array<double>")
        return lookup_array[
            least(_signal_bin(signal, self.shares), lit(len(bits_by_bin) - 1))
        ]


def _signal_bin(signal: str, rates: dict[str, float]) -> Column:
    value = col(signal)
    if signal in rates:
        # Treat up to twice the expected count, plus one event, as random noise.
        value = value - (2 * rates[signal] * col("requests") + 1)
    return floor(log1p(greatest(value, lit(0))) * _BINS_PER_LOG_UNIT).cast("int")


def compute_daily_signals(requests: DataFrame) -> DataFrame:
    """Aggregate one column per signal by UTC day and IP address. Higher values suggest abuse."""
    status = col("status")
    hour_bit = call_function("shiftleft", lit(1), hour("ts"))
    aggregations = {
        "requests": count("*"),
        "active_hours": bit_count(bit_or(hour_bit)),
        "mean_bytes": avg("bytes"),
        "longest_path": F.max(octet_length("path")),
        "distinct_paths": count_distinct(path_clean()),
        "not_found": count_if(status.isin(404, 410)),
        "denied": count_if(status.isin(401, 403, 429)),
        "malformed": count_if(status.isin(400, 405, 414) | (col("method") == "")),
        "server_errors": count_if(is_server_error()),
        "writes": count_if(col("method").isin("POST", "PUT", "PATCH", "DELETE")),
    }
    return requests.groupBy(event_date(), "remote_ip").agg(
        *(aggregations[name].try_cast("bigint").alias(name) for name in SIGNALS)
    )


def learn(signals_df: DataFrame) -> BaselineModel:
    """Fit a baseline on ``compute_daily_signals`` rows, weighted equally regardless of traffic."""
    mean_rates_df = signals_df.agg(
        *(
            avg(col(name) / col("requests")).alias(name)
            for name in _TRAFFIC_DEPENDENT_SIGNALS
        )
    )
    # Round for determinism: the last digits of floating-point sums depend on task order.
    rates = {
        name: round(rate or 0, 6)
        for name, rate in mean_rates_df.first().asDict().items()
    }

    tail_count = F.sum("count").over(Window.partitionBy("signal").orderBy(desc("bin")))
    tail_counts_df = (
        signals_df.select(*(_signal_bin(name, rates).alias(name) for name in SIGNALS))
        .unpivot([], list(SIGNALS), "signal", "bin")
        .groupBy("signal", "bin")
        .count()
        .withColumn("tail", tail_count)
    )
    total = F.max("tail").over(Window.partitionBy("signal"))
    surprisal_df = tail_counts_df.select(
        "signal", "bin", log2(total / col("tail")), log2(total + 1)
    )

    surprisal: dict[str, list[float]] = {name: [0.0] for name in SIGNALS}
    for signal, bin_index, bits, overflow_bits in sorted(surprisal_df.collect()):
        filled_bins = surprisal[signal][:-1]
        surprisal[signal] = (
            filled_bins + [bits] * (bin_index + 1 - len(filled_bins)) + [overflow_bits]
        )
    return BaselineModel(rates, surprisal)


def score(signals_df: DataFrame, baseline: BaselineModel) -> DataFrame:
    """Score ``compute_daily_signals`` rows and identify the top contributing signal.

    ``anomaly_score`` is the total surprisal. ``novelty_score`` sums each signal's surprisal in
    excess of its maximum over all previous days for the same IP address.
    """
    surprisal_cols = {f"{name}_bits": baseline.bits(name) for name in SIGNALS}
    # With one row per day, window partitions stay small even for the busiest IP address.
    ip_window = Window.partitionBy("remote_ip").orderBy("event_date")
    history_window = ip_window.rowsBetween(Window.unboundedPreceding, -1)
    deltas = (
        col(name) - zeroifnull(F.max(name).over(history_window))
        for name in surprisal_cols
    )
    top_signal_index = array_position(
        array(*surprisal_cols), greatest(*surprisal_cols)
    ).cast("int")
    return signals_df.withColumns(surprisal_cols).select(
        "event_date",
        "remote_ip",
        "requests",
        sum(map(col, surprisal_cols)).alias("anomaly_score"),
        sum(greatest(delta, lit(0.0)) for delta in deltas).alias("novelty_score"),
        element_at(lit(list(SIGNALS)), top_signal_index).alias("main_signal"),
        element_at(array(*SIGNALS), top_signal_index).alias("main_value"),
    )


def unusual_clients(requests: DataFrame) -> DataFrame:
    """Fit a baseline on ``requests`` and score each IP address and day against it."""
    signals_df = checkpoint(compute_daily_signals(requests))
    return score(signals_df, learn(signals_df))
