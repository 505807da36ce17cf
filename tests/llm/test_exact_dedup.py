import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from logkiln.llm import exact_dedup
from tests.llm import corpora
from tests.support import bag, physical_plan


def brute_force(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[(row["text"] or "").encode().lower()].append(row["doc_id"])
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                content
            ).hexdigest()


@pytest.fixture
def passes(monkeypatch):
    """Capture the input record count of each partitioning pass."""
    counts = []
    original_partitioned = exact_dedup._partitioned

    def partitioned_spy(records, *args):
        counts.append(records.count())
        return original_partitioned(records, *args)

    monkeypatch.setattr(exact_dedup, "_partitioned", partitioned_spy)
    return counts


def test_matches_brute_force_on_dirty_input(unruly):
    assert bag(exact_dedup.exact_copies(unruly)) == Counter(
        brute_force(corpora.documents_with_invalid_ids())
    )


def test_oversized_buckets_are_repartitioned(spark, passes):
    rows = corpora.make_documents(
        [f"text {n % 300}" for n in range(900)] + ["over a table " * 999] * 2
    )
    actual = exact_dedup.exact_copies(
        corpora.make_documents_df(spark, rows), table_bytes=3_500
    )
    assert bag(actual) == Counter(brute_force(rows))
    assert len(passes) > 1 and passes[1] < passes[0]


def test_hot_key_is_aggregated_before_shuffle(spark, passes):
    docs = spark.range(30_000, numPartitions=3).selectExpr(
        "id AS doc_id", "'same' AS text"
    )
    actual = bag(exact_dedup.exact_copies(docs), "keep_id", "group_size", "kept")
    assert actual == {(29_999, 30_000, True): 1, (29_999, 30_000, False): 29_999}
    assert passes == [3]


def test_hash_table_handles_digest_collisions():
    table = exact_dedup.ContentHashTable()
    records = [
        {"text_sha256": "f" * 64, "content": b"%d" % n, "cost": 1} for n in range(100)
    ]
    for record in records:
        assert table.find(record) is None
        table.add(record)
    assert all(table.find(dict(record)) is record for record in records)


def test_dedup_keeps_one_unchanged_row_per_group(unruly):
    deduplicated = exact_dedup.drop_exact_duplicates(unruly)
    expected = brute_force(corpora.documents_with_invalid_ids())
    assert bag(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id, _, _, is_kept, _ in expected if is_kept
    )
    assert deduplicated.columns == unruly.columns and bag(deduplicated) <= bag(unruly)


@pytest.fixture
def spilled_plans(monkeypatch):
    plans = []
    original_written_out = exact_dedup.written_out

    def capture_plan(df):
        plans.append(physical_plan(df))
        return original_written_out(df)

    monkeypatch.setattr(exact_dedup, "written_out", capture_plan)
    return plans


def test_dedup_uses_one_shuffle_and_no_joins(spark, shop_dir, spilled_plans):
    deduplicated = exact_dedup.drop_exact_duplicates(
        spark.read.parquet(f"{shop_dir}/documents.parquet")
    )
    plans = "".join([*spilled_plans, physical_plan(deduplicated)])
    assert plans.count("Exchange") == 1 and "Join" not in plans
    expected = brute_force(corpora.read(shop_dir))
    assert bag(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id, _, _, is_kept, _ in expected if is_kept
    )


def test_dedup_repartitions_until_wide_rows_fit(spark, spilled_plans):
    rows = corpora.make_documents([f"{'tT'[n % 2]}ext {n % 301}" for n in range(900)])
    docs = corpora.make_documents_df(spark, rows).withColumn("page", lit("-" * 400_000))
    deduplicated = exact_dedup.drop_exact_duplicates(docs, table_bytes=1_000_000)
    assert bag(deduplicated.drop("page")) == bag(
        docs.filter("doc_id >= 599").drop("page")
    )
    assert len(spilled_plans) > 1


def test_dedup_preserves_arbitrary_column_types_and_invalid_utf8(spark):
    docs = spark.range(4).selectExpr(
        "cast(id AS int) AS doc_id",
        # Synthetic text with deliberately invalid UTF-8.
        "concat(cast(x'ff' AS string), id % 2) AS text",
        "map('a', array(id, NULL)) AS cost",
        "timestamp_micros(id) AS seen",
        "cast(id / 3 AS decimal(30, 20)) AS text_sha256",
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    comparison_exprs = [
        "hex(text)",
        "cast(struct(doc_id, cost, seen, text_sha256) AS string)",
    ]
    assert deduplicated.dtypes == docs.dtypes
    assert (
        sorted(deduplicated.selectExpr(*comparison_exprs).collect())
        == docs.selectExpr(*comparison_exprs).collect()[2:]
    )
