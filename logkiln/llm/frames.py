"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StructType

from logkiln.llm.arrays import iter_slices
from logkiln.runtime import create_small_df, written_out

MAX_BROADCAST_ROWS = 1_000_000

# Nullable to match the schema read back from Parquet: casting a join key adds a shuffle.
_KEY = StructType().add("doc_id", LongType()).add("text_hash", LongType())
_RANGE_OFFSETS = (
    StructType().add("range", IntegerType()).add("range_offset", LongType())
)


def document_key() -> Column:
    """Build a composite key that only duplicate rows share, even if ids repeat or are null."""
    return struct("doc_id", xxhash64("text")).cast(_KEY).alias("key")


class KeyedDocuments:
    """Documents as ``rows`` with a ``key``, and their columns aliased to avoid name collisions."""

    def __init__(self, docs: DataFrame) -> None:
        self.aliases = {
            name: f"carried_{index}" for index, name in enumerate(docs.columns)
        }
        self.rows = docs.select(document_key(), "*").toDF("key", *self.aliases.values())

    def __getitem__(self, name: str) -> Column:
        return col(self.aliases[name])

    def restore(self, rows: DataFrame, **columns: Column) -> DataFrame:
        """Restore the original columns. ``columns`` replace matching ones or are appended."""
        restored = [
            columns.pop(name.lower(), self[name]).alias(name) for name in self.aliases
        ]
        return rows.select(
            *restored, *(column.alias(name) for name, column in columns.items())
        )


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``key`` flagged as ``kept``."""
    kept_keys = materialize_for_shuffle_join(
        keep_flags.filter("kept").select("key").distinct()
    )
    keyed_docs = KeyedDocuments(docs)
    return keyed_docs.restore(
        keyed_docs.rows.dropDuplicates(["key"]).join(kept_keys, "key")
    )


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes in ``text`` with U+FFFD, since they would fail a Python task."""
    return make_valid_utf8(text).alias("text")


def deterministic_uniform(*seeds: Column) -> Column:
    """Return a pseudorandom number strictly between 0 and 1 that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(2**52)


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def materialize_for_shuffle_join(rows: DataFrame) -> DataFrame:
    """Materialise a table that grows with the corpus, and hint a sort-merge join at any size.

    Its compressed size is a poor estimate of broadcast memory. Materialising also separates the
    join from the upstream aggregation, which lets Spark split skewed keys on the other side.
    """
    return written_out(rows).hint("merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a narrow numeric DataFrame. Above the row limit, leave it to a shuffle join."""
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def count_features(
    docs: DataFrame, extract_features: Callable[[pa.Array], np.ndarray], n_features: int
) -> np.ndarray:
    """Count how often ``extract_features`` emits each index below ``n_features``, over all texts.

    Each task pre-aggregates, so it outputs at most one row per feature regardless of input size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                np.add.at(counts, extract_features(texts), 1)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"feature": nonzero_idx, "count": counts[nonzero_idx]})

    partial_counts = docs.select(sanitize_utf8()).mapInArrow(
        count_partition, "feature long, count long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(n_features, np.int64)
    counts[totals["feature"].to_numpy()] = totals["count"].to_numpy()
    return counts


def with_position(
    rows: DataFrame, order_by: Sequence[Column | str], size: Column | None = None
) -> DataFrame:
    """Add ``position``: the count, or cumulative ``size``, of the preceding rows by ``order_by``.

    Each window covers a single range partition, so ``order_by`` should end in a unique column.
    The partitions are materialised first so that their totals stay valid across task retries.
    """
    size = lit(1) if size is None else size
    partitioned = rows.repartitionByRange(*order_by)
    partitioned = written_out(partitioned.withColumn("range", spark_partition_id()))
    offsets, total = [], 0
    for partition_id, range_size in sorted(
        partitioned.groupBy("range").agg(F.sum(size)).collect()
    ):
        offsets.append({"range": partition_id, "range_offset": total})
        total += range_size
    offsets_df = broadcast(create_small_df(rows.sparkSession, offsets, _RANGE_OFFSETS))
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = col("range_offset") + F.sum(size).over(running_window) - size
    return partitioned.join(offsets_df, "range").select(
        *rows.columns, position.alias("position")
    )
