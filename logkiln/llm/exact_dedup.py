"""Exact deduplication by Grace hashing.

Records are partitioned into buckets by content hash. A bucket that fits in one open-addressing
hash table is resolved in memory by comparing full contents. Larger buckets are spilled to the
shared scratch directory and repartitioned with a different hash until every bucket fits.

Each hash table merges duplicates into one representative record, the *leader*, and only leaders
continue to the next pass. The initial scan pre-aggregates the same way, so even the largest
duplicate group is shuffled as one record per hash table. When duplicates only need to be dropped,
the leader holds the surviving row as its payload, which avoids a join.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from logkiln.llm.frames import KeyedDocuments, document_key
from logkiln.runtime import shuffle_partitions, written_out

TABLE_BYTES = 32 * 1024 * 1024

# Memory overhead per hash table record, excluding its content.
_RECORD_BYTES = 1024
# Memory overhead per column of a payload row, excluding the value.
_COLUMN_BYTES = 512
_BATCH_BYTES = 4 * 1024 * 1024
_MIN_BUCKETS_PER_PARTITION = 16

# A leader represents `group_size` rows, of which `keep_record` has the largest id. It retains its
# `content` and its `cost` in bytes while unresolved, i.e. while it may have unmerged duplicates.
_RECORD = pa.schema(
    {
        "record": pa.int64(),
        "key": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "text_sha256": pa.string(),
        "leader": pa.int64(),
        "keep_id": pa.int64(),
        "keep_record": pa.int64(),
        "group_size": pa.int64(),
        "content": pa.binary(),
        "cost": pa.int64(),
    }
)
_SETTLED = {"content": None, "cost": None}
_FINDINGS = pa.schema([_RECORD.field("text_sha256"), _RECORD.field("cost")])


class ContentHashTable:
    """An open-addressing hash table with linear probing, holding one record per distinct content.

    The digest only determines the initial slot; records match if their contents are equal.
    """

    def __init__(self) -> None:
        self._slots: list[dict | None] = [None] * 16
        self._count = 0
        self.cost = 0

    def __iter__(self) -> Iterator[dict]:
        return filter(None, self._slots)

    def _slot(self, record: dict) -> int:
        slot = int(record["text_sha256"][:8], 16) % len(self._slots)
        while (entry := self._slots[slot]) and entry["content"] != record["content"]:
            slot = (slot + 1) % len(self._slots)
        return slot

    def find(self, record: dict) -> dict | None:
        return self._slots[self._slot(record)]

    def add(self, record: dict) -> None:
        self._count += 1
        self.cost += record["cost"]
        to_insert = [record]
        if 2 * self._count > len(self._slots):
            to_insert += self
            self._slots = [None] * (2 * len(self._slots))
        for entry in to_insert:
            self._slots[self._slot(entry)] = entry


def _survivor_sort_key(record: dict) -> float:
    return float("-inf") if record["keep_id"] is None else record["keep_id"]


def _assign_leaders(
    records: Iterable[dict], table_bytes: int, whole_bucket: bool
) -> Iterator[dict]:
    """Assign each record a leader. Leaders are resolved if a whole bucket fits in one table."""
    table = ContentHashTable()
    is_resolved = whole_bucket
    for record in records:
        if leader := table.find(record):
            survivor = max(leader, record, key=_survivor_sort_key)
            leader.update(
                keep_id=survivor["keep_id"], keep_record=survivor["keep_record"]
            )
            leader["group_size"] += record["group_size"]
            yield record | _SETTLED | {"leader": leader["record"]}
            continue
        if table.cost and table.cost + record["cost"] > table_bytes:
            yield from table
            table, is_resolved = ContentHashTable(), False
        table.add(record)
    for leader in table:
        yield leader | _SETTLED if is_resolved else leader


def _new_record(row: dict) -> dict:
    content = (row["text"] or b"").lower()
    return {
        "record": row["record"],
        "key": row["key"],
        "text_sha256": hashlib.sha256(content).hexdigest(),
        "leader": row["record"],
        "keep_id": row["key"]["doc_id"],
        "keep_record": row["record"],
        "group_size": 1,
        "content": content,
        "cost": len(content) + _RECORD_BYTES,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _chunk_records(records: Iterable[dict], size_field: str) -> Iterator[list[dict]]:
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        size += record[size_field] or _RECORD_BYTES
        if size >= _BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, _RECORD)
        for chunk in _chunk_records(records, "cost")
    )


def _assign_leaders_by_bucket(
    records: Iterable[dict], table_bytes: int
) -> Iterator[dict]:
    """Assign leaders per bucket. Those with a null ``bucket`` (unpartitioned) stay unresolved."""
    for bucket, bucket_records in groupby(records, itemgetter("bucket")):
        yield from _assign_leaders(
            bucket_records, table_bytes, whole_bucket=bucket is not None
        )


def _partition_by_bucket(
    rows: DataFrame, total_bytes: int, depth: int, table_bytes: int
) -> DataFrame:
    """Repartition and sort by ``bucket``. The average bucket fills at most half a hash table."""
    min_buckets = _MIN_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    n_buckets = max(2 * total_bytes // table_bytes, min_buckets)
    rows = rows.withColumn(
        "bucket", pmod(xxhash64(lit(depth), "text_sha256"), n_buckets)
    )
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def _scan_documents(docs: DataFrame, table_bytes: int) -> DataFrame:
    def merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _assign_leaders(
                map(_new_record, _rows(batches)), table_bytes, whole_bucket=False
            )
        )

    record_id = monotonically_increasing_id()
    text = col("text").cast("binary")
    rows = docs.select(record_id.alias("record"), document_key(), text.alias("text"))
    return rows.mapInArrow(merge_duplicates, from_arrow_schema(_RECORD))


def _partitioned(
    leaders: DataFrame, total_bytes: int, depth: int, table_bytes: int
) -> DataFrame:
    def merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _assign_leaders_by_bucket(_rows(batches), table_bytes)
        )

    rows = _partition_by_bucket(leaders, total_bytes, depth, table_bytes)
    return rows.mapInArrow(merge_duplicates, from_arrow_schema(_RECORD))


def _resolve_leaders(records: DataFrame, table_bytes: int, depth: int = 0) -> DataFrame:
    """Spill ``records``, resolve their leaders recursively, and join on the group aggregates."""
    spill = written_out(records)
    agg_cols = ["keep_id", "keep_record", "group_size"]
    is_unresolved = col("cost").isNotNull()
    groups = spill.where((col("record") == col("leader")) & ~is_unresolved).select(
        "leader", *agg_cols
    )
    if unresolved_bytes := spill.agg(F.sum("cost")).first()[0]:
        repartitioned = _partitioned(
            spill.where(is_unresolved), unresolved_bytes, depth, table_bytes
        )
        groups = groups.union(
            _resolve_leaders(repartitioned, table_bytes, depth + 1).select(
                "record", *agg_cols
            )
        )
    return spill.select("record", "key", "text_sha256", "leader").join(groups, "leader")


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are duplicates if they are identical after lower-casing A-Z, with null treated as empty.
    Exactly one row per group is kept: the one with the largest id. Null ids sort lowest and ties
    are broken arbitrarily. A text larger than ``table_bytes`` gets its own hash table. Other
    columns are ignored, and empty input produces empty output.
    """
    resolved = _resolve_leaders(_scan_documents(docs, table_bytes), table_bytes)
    is_survivor = (col("record") == col("keep_record")).alias("kept")
    return resolved.select(
        "key.doc_id", "keep_id", "group_size", is_survivor, "text_sha256"
    )


def _iter_records_with_payload(
    batches: Iterable[pa.RecordBatch], text_column: str
) -> Iterator[dict]:
    """Yield records with the full row in ``keep_record``, copied so that its batch can be freed."""
    record_ids = count()
    for batch in batches:
        texts = batch[text_column].cast(pa.large_binary())
        fields = zip(batch["key"].to_pylist(), batch["bucket"].to_pylist(), texts)
        for index, (key, bucket, text) in enumerate(fields):
            record = _new_record(
                {"record": next(record_ids), "key": key, "text": text.as_py()}
            )
            row = pa.concat_batches([batch.slice(index, 1)])
            size = (
                record["cost"]
                + row.get_total_buffer_size()
                + _COLUMN_BYTES * row.num_columns
            )
            yield record | {
                "keep_record": row,
                "bucket": bucket,
                "cost": size,
                "size": size,
            }


def _select_surviving_rows(
    rows: DataFrame, text_column: str, table_bytes: int
) -> DataFrame:
    """Return each leader's surviving row with its digest and, if unresolved, its ``cost``."""

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = _assign_leaders_by_bucket(
            _iter_records_with_payload(batches, text_column), table_bytes
        )
        leaders = (record for record in records if record["leader"] == record["record"])
        for chunk in _chunk_records(leaders, "size"):
            batch = pa.concat_batches([leader["keep_record"] for leader in chunk])
            for field in _FINDINGS:
                values = pa.array([leader[field.name] for leader in chunk], field.type)
                batch = batch.append_column(field, values)
            yield batch

    rows = rows.drop(*_FINDINGS.names)
    return rows.mapInArrow(
        deduplicate_partition, StructType([*rows.schema, *from_arrow_schema(_FINDINGS)])
    )


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return the rows that ``exact_copies`` marks as ``kept``, with all their columns unchanged."""
    keyed_docs = KeyedDocuments(docs)
    is_unresolved = col("cost").isNotNull()
    deduplicate = partial(
        _select_surviving_rows,
        text_column=keyed_docs.aliases["text"],
        table_bytes=table_bytes,
    )
    leaders = deduplicate(keyed_docs.rows.withColumn("bucket", lit(None).cast("long")))
    resolved_dfs = []

    # The hash table stores each text twice: the original and a lower-cased copy.
    overhead = _RECORD_BYTES + _COLUMN_BYTES * len(leaders.columns)
    text_bytes = zeroifnull(octet_length("text")).cast("long")
    unresolved_bytes = docs.agg(F.sum(2 * text_bytes + overhead)).first()[0] or overhead
    while unresolved_bytes:
        spill = written_out(
            deduplicate(
                _partition_by_bucket(
                    leaders, unresolved_bytes, len(resolved_dfs), table_bytes
                )
            )
        )
        resolved_dfs.append(spill.where(~is_unresolved))
        leaders = spill.where(is_unresolved)
        unresolved_bytes = spill.agg(F.sum("cost")).first()[0]
    return keyed_docs.restore(reduce(DataFrame.union, resolved_dfs))
