"""Packing documents into training sequences along a space-filling curve.

Documents are sorted by the Hilbert key of their projected token counts, concatenated and split
into sequences. Each sequence therefore holds related documents, and only the last one is short.
Only keys and lengths are sorted; tokens are shuffled once, to join them with their offsets. Until
then ids use the narrowest integer type that fits the vocabulary (two bytes for up to 65,536 ids).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from logkiln.llm.arrays import iter_slices
from logkiln.llm.frames import sanitize_utf8, integer_divide, with_position
from logkiln.llm.hilbert import document_hilbert_keys
from logkiln.llm.tokens import ID_BYTES, NO_IDS, Encoder, resize_ids
from logkiln.runtime import written_out

SEQUENCE_TOKENS = 4096

_SLICE_BYTES = 8 * 1024 * 1024


def _tokenize_documents(
    docs: DataFrame, encoder: Encoder, eos_id: int, id_bytes: int
) -> DataFrame:
    eos = pa.scalar(eos_id.to_bytes(ID_BYTES, "little"), pa.large_binary())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                ids = pc.binary_join_element_wise(encoder(texts), eos, NO_IDS)
                lengths = pc.binary_length(ids).to_numpy() // ID_BYTES
                flat_ids = np.frombuffer(ids.buffers()[2], "<u4", count=lengths.sum())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                        "curve_key": document_hilbert_keys(flat_ids, lengths),
                        "doc_tokens": lengths,
                        "ids": resize_ids(ids, ID_BYTES, id_bytes),
                    }
                )
                row_offset += len(texts)

    sanitized = docs.select(col("doc_id").cast("long"), sanitize_utf8())
    return sanitized.mapInArrow(
        tokenize, "doc_id long, curve_key long, doc_tokens long, ids binary"
    )


def _assign_token_offsets(tokenized: DataFrame) -> DataFrame:
    """Return ``(row, copy, position)`` with each document's start offset in the token stream.

    Duplicate documents share a sort key. To keep them from being adjacent, the stream is ordered
    by copy index and then by curve position: all first copies, then all second copies, and so on.
    """
    sort_key = struct("curve_key", "doc_id", "doc_tokens").alias("spot")
    ranked = written_out(
        with_position(tokenized.select(sort_key, "row"), ["spot", "row"])
    )
    first_positions = written_out(
        ranked.groupBy("spot").agg(F.min("position").alias("first"))
    )
    copies = ranked.join(first_positions, "spot").select(
        "row",
        "spot.doc_tokens",
        "first",
        (col("position") - col("first")).alias("copy"),
    )
    offsets = with_position(copies, ["copy", "first"], col("doc_tokens"))
    return offsets.select("row", "copy", "position")


def _widen_ids(ids: Column, id_bytes: int) -> Column:
    @arrow_udf("binary")
    def widen_ids_udf(batch: pa.Array) -> pa.Array:
        return resize_ids(batch, id_bytes, ID_BYTES)

    return ids if id_bytes == ID_BYTES else widen_ids_udf(ids)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document segment with its token ``ids``.

    Each text is tokenized in full and followed by ``eos_id``, for a total of ``doc_tokens``; a null
    text is treated as empty. A segment covers ``length`` of those tokens from ``start`` and is
    placed at ``offset`` in ``sequence_id``. Duplicate rows are all packed, with a zero-based index
    in ``copy``. Ties in ``curve_key`` are broken by ascending document id, nulls first. Other
    columns are ignored, and empty input produces empty output.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_file)
    id_bytes = np.min_scalar_type(max(encoder.greatest_id, eos_id)).itemsize
    tokenized = _tokenize_documents(docs, encoder, eos_id, id_bytes)
    tokenized = written_out(tokenized.withColumn("row", monotonically_increasing_id()))
    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    sequence_ids = sequence(
        integer_divide(doc_start, sequence_length),
        integer_divide(doc_end - 1, sequence_length),
    )
    segments = tokenized.join(_assign_token_offsets(tokenized), "row").withColumn(
        "sequence_id", explode(sequence_ids)
    )

    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    offset_in_doc = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    first_byte = (offset_in_doc * id_bytes + 1).cast("int")
    byte_count = (length * id_bytes).cast("int")
    return segments.select(
        "doc_id",
        "copy",
        "curve_key",
        "doc_tokens",
        offset_in_doc.alias("start"),
        length.alias("length"),
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        _widen_ids(substring("ids", first_byte, byte_count), id_bytes).alias("ids"),
    )


def assemble(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate segments from ``pack`` into ``(sequence_id, doc_ids, lengths, ids)`` for training.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    segment = struct("offset", "doc_id", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    pad_length = when(bit_count("tokens") == 1, 0).otherwise(
        sequence_length - col("tokens")
    )
    pad_hex = lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    padding = unhex(repeat(pad_hex, pad_length.cast("int")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        concat(concatenated_ids, padding).alias("ids"),
    )
