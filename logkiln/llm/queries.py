"""Queries that run each corpus operator on snapshot tables with its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from logkiln.llm import (
    exact_dedup,
    importance,
    language,
    licenses,
    line_templates,
    mixing,
    packing,
    personal_data,
    simhash,
    top_k,
)
from logkiln.llm.frames import broadcast_if_small
from logkiln.sources.snapshot import table_path

QUALITY_SHARE = 0.8
MIXING_EXPONENT = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COUNTED_KINDS = ("email", "ip", "card", "phone")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[field] for field in fields))
    )
    return array_join(formatted, ",")


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    cleaned = line_templates.drop_recurring_lines(docs)
    num_dropped = size("dropped_lines").cast("long")
    return cleaned.select("doc_id", "text", num_dropped.alias("lines_dropped"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weight and sampling decision, targeting high-quality, non-toxic text."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    target_ids = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    target_docs = docs.join(broadcast_if_small(target_ids), "doc_id", "left_semi")
    return importance.resample(docs, target_docs, QUALITY_SHARE)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same size, weighting sources by the square root of their size."""
    return mixing.mix(
        documents(spark, data_dir), mixing.tempered_weights(MIXING_EXPONENT)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.exact_copies(documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license and the span of each license notice."""
    scanned = licenses.scan_licenses(documents(spark, data_dir))
    return scanned.withColumn(
        "matches", _format_spans(col("matches"), "license", "start", "end")
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and checksum each segment. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack(docs, tokenizer_file, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "curve_key",
        "ids",
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the training sequences."""
    return pack_with_checksums(documents(spark, data_dir)).drop("ids")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in ``COUNTED_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    fields = ("kind", "start", "end")
    return personal_data.find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(_format_spans(filter_spans(*COUNTED_KINDS), *fields), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), *fields).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of every twentieth embedding by quantized inner product."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        col("vec_id").alias("id"), top_k.quantize(col("embedding"), 64).alias("vector")
    )
    neighbors = top_k.top_k(vectors.filter(col("id") % 20 == 0), vectors, k=20)
    return neighbors.withColumnRenamed("id", "vec_id")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from training the language identification model."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the holdout set."""
    docs = documents(spark, data_dir)
    predictions = language.identify(docs, language.train(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the canonical id of its near-duplicate cluster."""
    clustered = simhash.find_near_duplicates(documents(spark, data_dir))
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
