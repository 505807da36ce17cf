import math
import random

from pyspark.sql.functions import col, desc

from logkiln.operators import ranking
from logkiln.runtime import session_settings


def test_global_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(5_000).select((col("id") * 7919 % 5_000).alias("value"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = ranking.with_global_rank(df, [desc("value")], "rank")
    assert ranked_df.rdd.getNumPartitions() > 1
    assert sorted(ranked_df.collect()) == [
        (rank, 5_000 - rank) for rank in range(1, 5_001)
    ]


def test_exact_percentiles_match_nearest_rank_reference(spark):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "ties": [7] * 19 + [8],
        "close": [10**9 + rng.randrange(50) for _ in range(333)],
        "extreme": [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1] * 4,
        None: [int(rng.lognormvariate(8, 3)) for _ in range(1_000)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, value bigint")
    percentiles = {"p1": 1, "p50": 50, "p80": 80, "p95": 95, "p100": 100}

    actual = ranking.exact_percentiles(df, ["name"], "value", percentiles).collect()

    assert {name: values for name, *values in actual} == {
        name: [
            sorted(values)[math.ceil(p * len(values) / 100) - 1]
            for p in percentiles.values()
        ]
        for name, values in groups.items()
    }
