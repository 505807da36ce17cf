import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from logkiln.llm import top_k
from tests.llm.corpora import with_conflicting_columns
from tests.support import bag, physical_plan


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        for rank, (neg_score, candidate_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, candidate_id, -neg_score


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "id long, vector array<long>")
    )


@pytest.mark.parametrize("largest", [1, 300, 5 * 10**8])
def test_tiled_top_k_matches_brute_force_for_small_and_large_scores(spark, largest):
    rng = random.Random(largest)
    rows = [(n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(240)]
    rows += [(n, rows[0][1]) for n in range(240, 360)]
    result_df = top_k.top_k(
        table(spark, rows[::4]), table(spark, rows), 7, 2_000, 1_500
    )
    assert bag(result_df) == Counter(brute_force(rows[::4], rows, 7))
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "NestedLoop" not in physical_plan(result_df)


def test_handles_malformed_and_duplicate_rows_with_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [-3]), (3, []), (4, [0, 5, 7])]
    df = table(spark, [*valid_rows, (None, [9, 9]), (5, None), (6, [None, 9])])
    assert bag(top_k.top_k(df, df, 20)) == Counter(
        brute_force(valid_rows, valid_rows, 20)
    )


def test_query_without_other_candidates_returns_no_rows(spark):
    df = table(spark, [(1, [1])])
    assert (
        top_k.top_k(df, df, 3).isEmpty() and top_k.top_k(df, df.limit(0), 3).isEmpty()
    )


def test_raises_if_scores_could_overflow(spark):
    df = table(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k.top_k(df, df, 1)


def test_tile_emits_only_k_tied_candidates():
    margins = np.zeros((1, 1000), np.int64)
    margins[0, 500] = 4
    assert top_k._select_candidates(margins, np.arange(1000), 3)[2].tolist() == [
        0,
        1,
        2,
        500,
    ]


def test_quantize_rounds_down(spark):
    quantized = top_k.quantize(lit([-0.001, 0.0, 0.0156, 1.0]), 64)
    assert spark.range(1).select(quantized).first()[0] == [-1, 0, 0, 64]
