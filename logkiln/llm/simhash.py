"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

Texts are read once, and only ids and fingerprints are shuffled. Documents with the same fingerprint
share a single index entry, so a large group of duplicates costs no more than a small one.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from logkiln.llm.frames import document_key, select_kept_documents
from logkiln.llm.gray_index import find_near_duplicate_edges
from logkiln.operators.graphs import connected_components
from logkiln.runtime import written_out

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Shingles are batched so that the per-bit counts fit in uint16.
_SHINGLES_PER_COUNT = 2**15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_COUNT)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half its word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle. Returns 0 if the text is null or has no words.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def _compute_dedup_decisions(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Cluster near-duplicates and mark each cluster's canonical document as ``kept``.

    Both sides of each join are materialized, which lets Spark split skewed partitions.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = written_out(docs.select(document_key(), fingerprint_col))
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    components = written_out(components.toDF("fingerprint", "component"))
    members = written_out(
        fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    nulls_last = struct(col("key.doc_id").isNull(), "key")
    canonical_keys = written_out(
        members.groupBy("component").agg(F.min(nulls_last)["key"].alias("first"))
    )
    return members.join(canonical_keys, "component").withColumn(
        "kept", col("key") == col("first")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept)`` for every row of ``docs``.

    Documents are linked if their full-text fingerprints are within Hamming distance
    ``max_distance``. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. Null and empty texts share the fingerprint 0. Null ids sort last,
    ties in id are broken by the smaller text hash, and duplicate rows get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    return _compute_dedup_decisions(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id"), "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, with all its columns unchanged."""
    return select_kept_documents(
        docs, _compute_dedup_decisions(docs, shingle_words, max_distance)
    )
