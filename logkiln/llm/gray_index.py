"""Hamming-distance similarity join on 64-bit fingerprints, using a Gray-order hierarchical index.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). When sorted by Gray rank, adjacent fingerprints share many bits. Each tree node
stores the bits common to all its descendants as a mask and a pattern. A search accumulates the
differing bits as it descends and prunes a subtree as soon as they exceed the distance threshold.

Spark sorts the fingerprints and splits them into blocks. The levels above the blocks are
DataFrames, traversed with joins to find candidate block pairs. The levels within a block are built
by the task that searches it.

For any two fingerprints, one 32-bit half contains at most half of their differing bits. The index
is therefore built twice, once with each half leading, and allows only half the maximum distance in
the leading half. At distance 3, each block is then compared with about log(blocks) others instead
of log(blocks) cubed, with no false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from logkiln.llm.frames import integer_divide, with_position
from logkiln.runtime import written_out

BLOCK_SIZE = 4096

_UPPER_FAN_OUT = 32
_LOWER_FAN_OUT = 4
_PROBES_PER_SEARCH = 512


def gray_rank(code: Column) -> Column:
    """Return the rank of ``code`` in the reflected Gray sequence, offset for signed sorting."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(2**63))


def _rotate_code(code: Column | str) -> Column:
    """Swap the 32-bit halves of ``code`` for the second index. The operation is its own inverse."""
    swapped = shiftleft(code, 32).bitwiseOR(shiftrightunsigned(code, 32))
    return when(col("turn") == 1, swapped).otherwise(shiftleft(code, 0))


def _build_blocks(
    fingerprints: DataFrame, num_codes: int, block_size: int
) -> DataFrame:
    """Group ``codes`` into Gray-ordered blocks, with masks of their common ``ones``/``zeros``."""
    codes = fingerprints.withColumn("turn", explode(lit([0, 1])))
    codes = codes.select("turn", _rotate_code("fingerprint").alias("code"))
    ordered = with_position(
        codes.withColumn("rank", gray_rank(col("code"))), ["turn", "rank"]
    )
    block = integer_divide(
        col("position") - col("turn").cast("long") * num_codes, block_size
    )
    return ordered.groupBy("turn", block.alias("block")).agg(
        sort_array(collect_list(struct("rank", "code")))["code"].alias("codes"),
        bit_and("code").alias("ones"),
        bit_and(bitwise_not("code")).alias("zeros"),
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, num_blocks: int, max_distance: int
) -> DataFrame:
    """Return ``(turn, probe, block)`` for the block pairs that the upper levels cannot prune."""
    spans = [1]
    while spans[-1] * _UPPER_FAN_OUT < num_blocks:
        spans.append(spans[-1] * _UPPER_FAN_OUT)

    ones = col("ones")
    zeros = col("zeros")
    node = col("node")
    diff_bits = ones.bitwiseAND(col("node_zeros")).bitwiseOR(
        zeros.bitwiseAND(col("node_ones"))
    )
    within_distance = (bit_count(diff_bits) <= max_distance) & (
        bit_count(shiftrightunsigned(diff_bits, 32)) <= max_distance // 2
    )
    probes = blocks.select("turn", col("block").alias("probe"), ones, zeros)
    frontier = probes.withColumn("parent", lit(0))
    for span in reversed(spans):
        nodes = (
            blocks.groupBy("turn", integer_divide("block", span).alias("node"))
            .agg(bit_and(ones).alias("node_ones"), bit_and(zeros).alias("node_zeros"))
            .withColumn("parent", integer_divide(node, _UPPER_FAN_OUT))
        )
        frontier = (
            frontier.join(nodes, ["turn", "parent"])
            .filter((node >= integer_divide("probe", span)) & within_distance)
            .select(*probes.columns, node.alias("parent"))
        )
    return frontier.select("turn", "probe", col("parent").alias("block"))


def build_tree(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the masks and patterns of each level, from the root down to one leaf per code.

    A mask selects the bits shared by all of a node's codes, excluding those an ancestor covers.
    """
    levels, ones, zeros = [], codes, ~codes
    while len(ones) > 1:
        starts = np.arange(0, len(ones), _LOWER_FAN_OUT)
        upper_ones, upper_zeros = (
            np.bitwise_and.reduceat(bits, starts) for bits in (ones, zeros)
        )
        ancestor_mask = np.repeat(upper_ones | upper_zeros, _LOWER_FAN_OUT)[: len(ones)]
        levels.append(((ones | zeros) & ~ancestor_mask, ones & ~ancestor_mask))
        ones, zeros = upper_ones, upper_zeros
    return [(ones | zeros, ones), *reversed(levels)]


def search_tree(
    tree: list[tuple[np.ndarray, np.ndarray]], probes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and code indices of the pairs within ``max_distance`` bits.

    At most ``max_distance // 2`` of the differing bits may be in the upper 32 bits.
    """
    probe = np.arange(len(probes))
    node = np.zeros_like(probe)
    diff_bits = np.zeros_like(probes)
    for masks, patterns in tree:
        children = node[:, None] * _LOWER_FAN_OUT + np.arange(_LOWER_FAN_OUT)
        mask = masks.take(children, mode="clip")
        pattern = patterns.take(children, mode="clip")
        diff_bits = diff_bits[:, None] | ((probes[probe, None] ^ pattern) & mask)
        parent, child = np.nonzero(
            (children < len(masks))
            & (np.bitwise_count(diff_bits) <= max_distance)
            & (np.bitwise_count(diff_bits >> 32) <= max_distance // 2)
        )
        probe = probe[parent]
        node = children[parent, child]
        diff_bits = diff_bits[parent, child]
    return probe, node


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorised union-find in place, pointing each element at its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _find_spanning_edges(
    probes: np.ndarray, codes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return spanning-forest edges for two blocks' matching pairs, at most one from each code."""
    vertices, vertex_ids = np.unique(
        np.concatenate([probes, codes]), return_inverse=True
    )
    tree = build_tree(codes)
    roots = np.arange(len(vertices))
    for start in range(0, len(probes), _PROBES_PER_SEARCH):
        probe, code = search_tree(
            tree, probes[start : start + _PROBES_PER_SEARCH], max_distance
        )
        _union_sets(roots, vertex_ids[start + probe], vertex_ids[len(probes) + code])
    non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
    return vertices[np.stack([non_roots, roots[non_roots]])]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect near-duplicate fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` bits, but a
    dense cluster produces only a few edges per member. ``fingerprints`` must have a ``fingerprint``
    column of type long; duplicates are ignored.
    """
    distinct = written_out(fingerprints.select("fingerprint").distinct())
    num_codes = distinct.count()
    blocks = written_out(_build_blocks(distinct, num_codes, block_size))
    pairs = _find_candidate_block_pairs(
        blocks, math.ceil(num_codes / block_size), max_distance
    )
    block_codes = blocks.select("turn", "block", "codes")
    pairs = pairs.join(block_codes.toDF("turn", "probe", "probes"), ["turn", "probe"])
    pairs = pairs.join(block_codes, ["turn", "block"]).select("turn", "probes", "codes")

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *sides in zip(*batch.columns):
                probes, codes = (
                    side.values.to_numpy().view(np.uint64) for side in sides
                )
                src, dst = _find_spanning_edges(probes, codes, max_distance).view(
                    np.int64
                )
                yield pa.record_batch(
                    {"turn": pa.repeat(rotation, len(src)), "src": src, "dst": dst}
                )

    edges = pairs.mapInArrow(search_block_pairs, "turn int, src long, dst long")
    return edges.select(
        _rotate_code("src").alias("src"), _rotate_code("dst").alias("dst")
    )
