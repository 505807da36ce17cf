"""Small test corpora. All texts, names and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket component content copies count doc draw dropped fingerprint first ids kept key label "
    "leader lines matches number position prediction range rank rate record row score size spans "
    "weight odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "two words",
    "TWO Words",
    "12345 67.8 -- ?!",
    "ÉCLAIR İstanbul straße ΣΟΦΟΣ J̌ café.",
    "éclair İstanbul straße ΣΟΦΟΣ J̌ café.",
    "🌿 日本語のテキスト no break\x1cseparator\x85next \x00nul",
    "it's <|endoftext|> and <|ENDOFTEXT|>, isn't it...?\r\nsecond line\n\n",
    "a" * 30_000,
]


def prose(
    seed,
    words=60,
    syllables=("th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"),
):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 4) for _ in range(words)]
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def make_document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": None if text is None else len(text),
    }


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def edge_case_documents():
    """Return rows with unique ids, null fields, duplicate texts and a text over any chunk size."""
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        prose("long", 60_000),
        *map(prose, range(20)),
        *[prose(0)] * 12,
    ]
    rows = make_documents(texts)
    for row in rows[::7]:
        row.update(lang=None, source=None)
    return [*rows, make_document(-5, prose(1)), make_document(2**62, prose(2).upper())]


def documents_with_invalid_ids():
    """Return ``edge_case_documents`` plus duplicate rows, an id with two texts, and null ids."""
    rows = edge_case_documents()
    extra = [
        make_document(20, prose("other")),
        make_document(None, prose(3)),
        make_document(None, prose("alone")),
    ]
    return [*rows, rows[0], rows[21], rows[21], *extra]


def make_documents_df(spark, rows, partitions=3):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write(folder, **tables):
    """Write a Parquet snapshot. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read(corpus_dir, table="documents"):
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()
