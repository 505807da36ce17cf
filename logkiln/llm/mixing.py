"""Weighted source mixing using Poisson resampling.

A source's weight determines the expected number of copies of its documents. Each document's copy
count is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash
of the document. Draws are independent of each other, of partitioning and of task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    explode,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logkiln.llm.frames import KeyedDocuments, broadcast_if_small, deterministic_uniform
from logkiln.runtime import shuffle_partitions, written_out

_MAX_RATE_WITHOUT_SHUFFLE = 16


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Weights need not sum to 1, and unlisted sources get 0."""
    if any(not 0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)), lit(list(named_weights.values()))
    )
    weight = coalesce(weight_map.cast("map<string, double>")[col("source")], lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(weight)


def tempered_weights(exponent: float) -> Column:
    """Weight sources by ``size ** exponent``: 1 preserves their proportions, 0 makes them equal."""
    return F.pow("size", lit(exponent))


def repetition_rates(
    docs: DataFrame, weights: Column, scale_factor: float = 1.0
) -> DataFrame:
    """Return ``(source, size, share, rate)`` for a mixture ``scale_factor`` times the input size.

    ``weights`` is an expression over ``source`` and ``size``. Sizes and shares are measured in
    bytes of text, plus one for the end of each document.
    """
    size = F.sum(zeroifnull(octet_length("text")) + 1).alias("size")
    sources = written_out(
        docs.groupBy("source").agg(size).withColumn("weight", weights)
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / total_weight if total_weight else lit(0.0)
    rate = share * (scale_factor * (total_size or 0)) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space because the first ones underflow for a large mean. The sum is
    truncated where the CDF is indistinguishable from 1 in double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cumulative = acc["cumulative"] + exp(acc["log_term"])
        return make_state(
            acc["log_term"] + log(mean / (count + 1)),
            cumulative,
            acc["passed"] + (cumulative <= probability).cast("int"),
        )

    def make_state(log_term: Column, cumulative: Column, quantile: Column) -> Column:
        return struct(
            log_term.alias("log_term"),
            cumulative.alias("cumulative"),
            quantile.alias("passed"),
        )

    counts = sequence(lit(0), (mean + 9 * sqrt(mean) + 12).cast("int"))
    final_state = aggregate(counts, make_state(-mean, lit(0.0), lit(0)), add_term)
    return when(mean > 0, final_state["passed"]).otherwise(0)


def _replicate_rows(df: DataFrame, max_rate: float) -> DataFrame:
    """Explode to one row per ``copy``, in two stages with a shuffle between them for high rates.

    The shuffle avoids skew: otherwise the few tasks that read a small, heavily upsampled source
    would write all of its output.
    """
    last_copy = col("copies") - 1
    if max_rate <= _MAX_RATE_WITHOUT_SHUFFLE:
        return df.withColumn(
            "copy", explode(when(last_copy >= 0, sequence(lit(0), last_copy)))
        )
    chunk_size = int(max_rate**0.5)
    chunk_starts = when(last_copy >= 0, sequence(lit(0), last_copy, lit(chunk_size)))
    chunks = df.withColumn("first", explode(chunk_starts))
    chunks = chunks.repartition(shuffle_partitions(df.sparkSession), "key", "first")
    chunk_end = least(col("first") + chunk_size - 1, last_copy)
    return chunks.withColumn("copy", explode(sequence("first", chunk_end)))


def mix(
    docs: DataFrame,
    weights: Column,
    scale_factor: float = 1.0,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target weight and shuffle the result.

    The result has the columns of ``docs`` and, if ``numbered``, also ``copy`` (zero-based) and
    ``shuffle_key``, overwriting input columns of those names. It is globally sorted by that key,
    with ties broken by id and copy. A null source is treated as its own source, and a null text as
    empty. Texts are never truncated. Duplicate rows each get the same number of copies. Empty
    input or all-zero weights produce empty output.
    """
    rates = repetition_rates(docs, weights, scale_factor)
    max_rate = rates.agg(F.max("rate")).first()[0] or 0
    rates = broadcast_if_small(
        rates.select(xxhash64("source").alias("source_hash"), "rate")
    )

    keyed_docs = KeyedDocuments(docs)
    draw = deterministic_uniform(lit("copies"), lit(seed), col("key"))
    with_copy_counts = (
        keyed_docs.rows.withColumns(
            {"source_hash": xxhash64(keyed_docs["source"]), "draw": draw}
        )
        .join(rates, "source_hash")
        .withColumn("copies", poisson_quantile(col("draw"), col("rate")))
    )
    copy_index = col("copy")
    shuffle_key = col("shuffle_key")
    replicated = _replicate_rows(with_copy_counts, max_rate).withColumn(
        "shuffle_key",
        deterministic_uniform(lit("order"), lit(seed), col("key"), copy_index),
    )

    # Keys are uniform, so range partition bounds are known without a global sort's sampling pass.
    num_partitions = shuffle_partitions(docs.sparkSession)
    partitioned = replicated.repartitionById(
        num_partitions, (shuffle_key * num_partitions).cast("int")
    )
    ordered = partitioned.sortWithinPartitions(shuffle_key, "key", copy_index)
    extra_columns = {"copy": copy_index, "shuffle_key": shuffle_key} if numbered else {}
    return keyed_docs.restore(ordered, **extra_columns)
