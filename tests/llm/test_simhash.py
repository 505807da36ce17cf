import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import shiftleft

from logkiln.llm import gray_index, queries, simhash
from tests.llm import corpora
from tests.support import bag


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def connected_components(fingerprints, edges):
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(rows):
    fingerprints = [fingerprint(row["text"]) for row in rows]
    components = connected_components(fingerprints, close_pairs(fingerprints, 3))
    min_doc_ids = {}
    members = [(row["doc_id"], value) for row, value in zip(rows, fingerprints)]
    for doc_id, value in sorted(member for member in members if member[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in members
    ]


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def collect_indexed_edges(spark, fingerprints, max_distance, block_size):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(zip(signed), "fingerprint long")
    edges = gray_index.find_near_duplicate_edges(df, max_distance, block_size).collect()
    return [(a % 2**64, b % 2**64) for a, b in edges]


def test_query_matches_brute_force(spark, corpus_dir):
    result_df = queries.near_copies(spark, corpus_dir).filter(
        "kept = (doc_id = component_id)"
    )
    assert bag(result_df.drop("kept")) == Counter(brute_force(corpora.read(corpus_dir)))


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes_df = spark.range(256).select(shiftleft("id", 56).alias("code"))
    ordered = codes_df.orderBy(gray_index.gray_rank(codes_df.code)).collect()
    assert [code % 2**64 for (code,) in ordered] == [
        (n ^ (n >> 1)) << 56 for n in range(256)
    ]


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 1), (3, 13), (3, 4096), (6, 50), (0, 50)]
)
def test_index_components_match_brute_force(spark, max_distance, block_size):
    rng = random.Random(block_size)
    fingerprints = [0, 0, 1, 2**63, 2**64 - 1]
    for _ in range(400):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(3):
            bits = rng.sample(range(64), rng.randint(max_distance, max_distance + 1))
            fingerprints.append(flip_bits(fingerprints[-1], bits))
    edges = collect_indexed_edges(spark, fingerprints, max_distance, block_size)
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, close_pairs(fingerprints, max_distance)
    )


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    fingerprints = [flip_bits(12345, bits) for bits in combinations(range(64), 2)]
    edges = collect_indexed_edges(spark, fingerprints, 3, gray_index.BLOCK_SIZE)
    assert len(edges) < 2 * len(fingerprints)
    assert len(set(connected_components(fingerprints, edges).values())) == 1


def test_tree_stores_each_bit_once_per_path():
    codes = np.sort(np.random.default_rng(1).integers(0, 2**20, 300, np.uint64))
    tree = gray_index.build_tree(codes)
    paths = [
        np.arange(len(codes)) // 4**height for height in reversed(range(len(tree)))
    ]
    assert np.all(
        sum(np.bitwise_count(masks[path]) for (masks, _), path in zip(tree, paths))
        == 64
    )
    assert np.array_equal(
        sum(patterns[path] for (_, patterns), path in zip(tree, paths)), codes
    )
    assert np.bitwise_count(tree[0][0]) == 44


def test_drops_near_duplicates_and_keeps_unrelated_text(spark):
    original = corpora.prose(1, 3_000)
    texts = [
        corpora.prose(2, 3_000),
        original,
        f"{original} extra",
        original.replace(" ", "\n"),
    ]
    deduped_df = simhash.drop_near_duplicates(
        corpora.make_documents_df(spark, corpora.make_documents(texts))
    )
    assert sorted(bag(deduped_df, "doc_id")) == [(0,), (1,)]


def test_keeps_one_unchanged_row_per_component_with_invalid_ids(unruly):
    expected = brute_force(corpora.documents_with_invalid_ids())
    actual = bag(simhash.find_near_duplicates(unruly), "doc_id", "component_id")
    assert actual == Counter((doc_id, component) for doc_id, _, component in expected)
    deduped_df = simhash.drop_near_duplicates(unruly)
    representatives = {
        (doc_id, value) for doc_id, value, component in expected if doc_id == component
    }
    assert bag(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in representatives
    )
    assert deduped_df.columns == unruly.columns and bag(deduped_df) <= bag(unruly)
