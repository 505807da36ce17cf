"""Exact top-k search by inner product, with distributed histogram selection.

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is scored by
matrix multiplication. The score matrix is never stored or shuffled. Instead, each pass merges the
tiles' histograms per query and narrows the interval containing its k-th score to one bin, until
the bin width is 1. A final pass emits only the candidates at or above that score.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from logkiln.runtime import written_out

# Block sizes in vector components. The larger the blocks, the fewer times a vector is shuffled.
QUERY_BLOCK = 2**20
CANDIDATE_BLOCK = 2**22

_BIN_BITS = 8
_BINS = 2**_BIN_BITS
_QUERIES_PER_PRODUCT = 32
# Minimum vector width assumed when sizing blocks, which caps the number of rows per block.
_MIN_WIDTH = 32
_MAX_SCORE = 2**61


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null for a null or non-finite vector."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


class _BlockedVectors:
    """Materialized vectors with a ``row`` id, hashed into at least ``min_blocks`` blocks."""

    def __init__(
        self, vectors: DataFrame, block_size: int, min_blocks: int = 1
    ) -> None:
        valid_vectors = vectors.select(
            col("id").cast("long"), col("vector").cast("array<long>")
        ).filter(col("id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
        rows = written_out(
            valid_vectors.withColumn("row", monotonically_increasing_id())
        )
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        padded_size = count("*") * greatest(F.max(size("vector")), lit(_MIN_WIDTH))
        num_components, max_squared_norm = rows.agg(
            padded_size, F.max(squared_norm)
        ).first()
        self.longest = math.sqrt(max_squared_norm or 0)
        self.blocks = max(math.ceil(num_components / block_size), min_blocks)
        self.rows = rows.withColumn(
            "block", pmod(xxhash64("row"), self.blocks).cast("int")
        )


def _to_matrix(vectors: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _compute_margins(
    queries: pa.Table, candidates: pa.Table, score_bound: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query batch's offset and margins (scores minus the query's ``low`` bound).

    Self-matches, where the query and candidate have the same id, get a negative margin.
    """
    # Floating-point products are far faster, and exact as long as every sum fits in 53 bits.
    dtype = np.float64 if score_bound < 2**53 else np.int64
    vector_columns = (queries["vector"], candidates["vector"])
    width = max(
        pc.max(pc.list_value_length(vectors)).as_py() for vectors in vector_columns
    )
    left, right = (_to_matrix(vectors, width, dtype) for vectors in vector_columns)
    query_ids = queries["id"].to_numpy()[:, None]
    lower_bounds = queries["low"].to_numpy()[:, None]
    candidate_ids = candidates["id"].to_numpy()
    for offset in range(0, len(left), _QUERIES_PER_PRODUCT):
        batch = slice(offset, offset + _QUERIES_PER_PRODUCT)
        margins = (left[batch] @ right.T).astype(np.int64) - lower_bounds[batch]
        margins[query_ids[batch] == candidate_ids] = -1
        yield offset, margins


def _top_bins(margins: np.ndarray, k: int, shift: int) -> tuple[np.ndarray, ...]:
    """Return per-query margin histograms as ``(query index, bin lower bound, count)``.

    An overflow bin collects all margins above the interval. Bins below the tile's local k-th score
    are pruned, since the global k-th score cannot be lower.
    """
    stride = _BINS + 2
    bins = np.clip(margins >> shift, -1, _BINS) + (
        1 + stride * np.arange(len(margins))[:, None]
    )
    counts = np.bincount(bins.ravel(), minlength=len(margins) * stride).reshape(
        -1, stride
    )[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < k))
    return query_idx, bin_idx << shift, counts[query_idx, bin_idx]


def _select_candidates(
    margins: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return ``(query index, margin, id)`` for scores above ``low`` and the first ``k`` ties."""
    tied = margins == 0
    query_idx, candidate_idx = np.nonzero(
        (margins > 0) | (tied & (tied.cumsum(1, np.int32) <= k))
    )
    return query_idx, margins[query_idx, candidate_idx], ids[candidate_idx]


class _Tiles:
    """The Cartesian product of query blocks and candidate blocks."""

    def __init__(self, queries: _BlockedVectors, candidates: _BlockedVectors) -> None:
        self._queries = queries
        self._candidates = candidates
        # Cauchy-Schwarz bound, with a tolerance for rounding error in the norms.
        self.score_bound = math.ceil(queries.longest * candidates.longest * (1 + 1e-9))
        if self.score_bound >= _MAX_SCORE:
            raise ValueError(
                "The vectors are so long that scores may not fit into 64 bits"
            )

    def summarize(
        self, queries: DataFrame, summary_fn: Callable, value_column: str
    ) -> DataFrame:
        """Apply ``summary_fn(margins, ascending candidate ids)`` to each tile.

        The result has the columns ``(row, query_id, score, <value_column>)``.
        """
        columns = ["row", "query_id", "score", value_column]
        score_bound = self.score_bound

        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            results = [np.empty((len(columns), 0), np.int64)]
            if query_block.num_rows and candidate_block.num_rows:
                candidate_block = candidate_block.sort_by("id")
                rows, ids, lows = (
                    query_block[name].to_numpy() for name in ("row", "id", "low")
                )
                for offset, margins in _compute_margins(
                    query_block, candidate_block, score_bound
                ):
                    idx, margin, value = summary_fn(
                        margins, candidate_block["id"].to_numpy()
                    )
                    idx += offset
                    results.append(
                        np.stack([rows[idx], ids[idx], lows[idx] + margin, value])
                    )
            return pa.table(list(np.concatenate(results, axis=1)), columns)

        def explode_block_ids(vectors: _BlockedVectors) -> Column:
            return explode(sequence(lit(0), lit(vectors.blocks - 1)))

        left = queries.withColumn("other_block", explode_block_ids(self._candidates))
        right = self._candidates.rows.withColumn(
            "other_block", explode_block_ids(self._queries)
        )
        tiles = left.groupBy("block", "other_block").cogroup(
            right.groupBy("other_block", "block")
        )
        return tiles.applyInArrow(
            score_tile, ", ".join(f"{column} long" for column in columns)
        )


def _narrow_score_bounds(
    tiles: _Tiles, queries: DataFrame, k: int, shift: int
) -> DataFrame:
    """Raise each query's ``low`` bound to the start of the bin containing its k-th score.

    Bins are ``2**shift`` wide. A query with fewer than ``k`` candidates uses its lowest score.
    """
    partial = tiles.summarize(
        queries, lambda margins, _: _top_bins(margins, k, shift), "count"
    )
    histograms = partial.groupBy("row", "score").agg(F.sum("count").alias("count"))
    score_desc_window = Window.partitionBy("row").orderBy(desc("score"))
    lower_bounds = (
        histograms.withColumn(
            "above", F.sum("count").over(score_desc_window) - col("count")
        )
        .filter(col("above") < k)
        .groupBy("row")
        .agg(F.min("score").alias("low"))
    )
    return written_out(queries.drop("low").join(lower_bounds, "row"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int = QUERY_BLOCK,
    candidate_block_size: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, id, score)``.

    Both inputs need an integer ``id`` and a ``vector`` of integers; other columns are ignored.
    Self-matches (equal ids) are excluded, and ties are broken by ascending id. Rows with a null id,
    vector or component are dropped, and shorter or empty vectors are zero-padded. Duplicate
    candidates are ranked separately, and duplicate queries each get their own results. If either
    input is empty, so is the result. Raises ``ValueError`` if the scores could overflow.
    """
    blocked_queries = _BlockedVectors(queries, query_block_size)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    tiles = _Tiles(
        blocked_queries,
        _BlockedVectors(
            candidates,
            candidate_block_size,
            math.ceil(parallelism / blocked_queries.blocks),
        ),
    )
    bounded_queries = blocked_queries.rows.withColumn(
        "low", lit(-tiles.score_bound).cast("long")
    )
    interval_bits = (2 * tiles.score_bound).bit_length()
    while interval_bits:
        interval_bits = max(interval_bits - _BIN_BITS, 0)
        bounded_queries = _narrow_score_bounds(tiles, bounded_queries, k, interval_bits)

    top_candidates = tiles.summarize(
        bounded_queries, lambda margins, ids: _select_candidates(margins, ids, k), "id"
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "id"))
    return top_candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
