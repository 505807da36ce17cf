import random
import re
from itertools import accumulate

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from logkiln.llm import arrays, expected_sql, frames, queries
from tests.llm import corpora
from tests.support import physical_plan


def test_slices_keep_texts_whole_and_in_order():
    texts = pa.array(["ab", None, "cd", "a longer text", "", "efg", "h"])
    actual = [chunk.to_pylist() for chunk in arrays.iter_slices(texts, max_bytes=4)]
    assert actual == [["ab", "", "cd"], ["a longer text"], ["", "efg", "h"]]
    assert (
        max(map(len, arrays.iter_slices(pa.array([""] * 10_000)))) == arrays.SLICE_ROWS
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAb1 é\n.!🌿İ", max_size=12), min_size=1, max_size=4),
    st.booleans(),
)
def test_tokenization_matches_regex(texts, with_symbols):
    pattern = r"\w+|[^\w\s]+" if with_symbols else r"\w+"
    words = arrays.Words.of(pa.array(texts), with_symbols)
    spans = list(zip(words.text, words.start, words.end))
    assert spans == [
        (n, *m.span()) for n, t in enumerate(texts) for m in re.finditer(pattern, t)
    ]
    tokens = [texts[index][start:end].lower() for index, start, end in spans]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_word_hash_is_independent_of_position_in_long_text():
    assert len(set(arrays.Words.of(pa.array(["one two three " * 50_000])).hashes)) == 3


def test_with_position_computes_global_offsets_with_skewed_key(spark):
    rng = random.Random(1)
    rows = sorted((rng.choice([0, n, -n]), n, rng.randrange(9)) for n in range(900))
    df = spark.createDataFrame(rows, "key long, tie long, size long").repartition(5)
    result_df = frames.with_position(df, ["key", "tie"], col("size"))
    offsets = accumulate((size for *_, size in rows), initial=0)
    assert sorted(result_df.collect()) == [
        (*row, offset) for row, offset in zip(rows, offsets)
    ]
    assert "SinglePartition" not in physical_plan(result_df)


def test_select_kept_documents_shuffles_each_side_once(spark, shop_dir):
    docs_df = queries.documents(spark, shop_dir)
    keep_flags_df = docs_df.select(frames.document_key(), lit(True).alias("kept"))
    assert (
        physical_plan(frames.select_kept_documents(docs_df, keep_flags_df)).count(
            "Exchange"
        )
        == 2
    )


def test_only_small_dataframes_get_broadcast_hint(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)

    def has_broadcast_hint(row_count):
        df = frames.broadcast_if_small(spark.range(row_count))
        return "broadcast" in df._jdf.logicalPlan().toString()

    assert (has_broadcast_hint(10), has_broadcast_hint(11)) == (True, False)


@pytest.mark.parametrize(
    "query",
    [
        queries.without_boilerplate,
        queries.quality_sample,
        queries.exact_copies,
        queries.license_notices,
        queries.packing_manifest,
        queries.personal_data_report,
        queries.predicted_languages,
        queries.near_copies,
    ],
)
def test_query_handles_invalid_utf8(spark, tmp_path, monkeypatch, query):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    text = concat(lit("a stray byte "), lit(b"\xff").cast("string"))
    docs_df = corpora.make_documents_df(
        spark, corpora.make_documents([""] * 3)
    ).withColumn("text", text)
    monkeypatch.setattr(queries, "documents", lambda *_: docs_df)
    rows = query(spark, corpora.write(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == [0, 1, 2]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_copies, expected_sql.EXACT_DUPLICATES, id="exact_copies"
        ),
        pytest.param(
            queries.nearest_embeddings, expected_sql.NEAREST_EMBEDDINGS, id="nearest"
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    connection = duckdb.connect()
    for name in corpora.SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    actual = connection.from_arrow(query(spark, corpus_dir).toArrow())
    expected = connection.sql(sql)
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert sorted(actual.fetchall()) == sorted(expected.fetchall())
