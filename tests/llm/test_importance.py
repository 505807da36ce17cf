import math
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, log

from logkiln.llm import importance, queries
from tests.llm import corpora
from tests.support import bag


def tokenize(text):
    return re.findall(r"\w+|[^\w\s]+", (text or "").lower())


def ngrams(text):
    return [*tokenize(text), *pairwise(tokenize(text))]


def ngrams_per_chunk(text):
    """Return the n-grams ending in each contiguous span of words, including the empty span."""
    words = tokenize(text)
    spans = combinations(range(len(words) + 1), 2)
    return [[], *([*words[a:b], *pairwise(words[max(a - 1, 0) : b])] for a, b in spans)]


def test_weights_match_unhashed_likelihood_ratios_without_collisions(spark):
    texts = [
        "The cat sat.",
        "the CAT ran!!",
        "buy now $$$ buy now",
        "é 🌿 ran",
        "",
        None,
    ]
    docs = corpora.make_documents_df(spark, corpora.make_documents(texts))
    result = importance.resample(docs, docs.filter("doc_id < 2"), 0.5).orderBy("doc_id")

    raw, target = (
        Counter(g for text in corpus for g in ngrams(text))
        for corpus in (texts, texts[:2])
    )

    def log_ratio(ngram):
        smoothing = importance.PSEUDO_COUNT / target.total()
        target_prob, raw_prob = (
            model[ngram] / model.total() + smoothing for model in (target, raw)
        )
        return math.log(target_prob / raw_prob)

    means = [np.mean([*map(log_ratio, ngrams(text))] or [0]) for text in texts]
    min_scores = [
        min(sum(map(log_ratio, chunk)) for chunk in ngrams_per_chunk(text))
        for text in texts
    ]
    expected = [
        importance.PASSAGE_NGRAMS * mean + min_score
        for mean, min_score in zip(means, min_scores)
    ]
    assert [row.log_weight for row in result.collect()] == pytest.approx(expected)


def test_spam_sentence_lowers_weight_of_long_document(spark):
    # The spam text is synthetic.
    spam = "buy cheap pills now"
    long = corpora.prose("long", 20_000)
    texts = [f"{corpora.prose(n)} {spam * (n % 4 == 0)}" for n in range(400)]
    docs = corpora.make_documents_df(
        spark, corpora.make_documents([*texts, long, f"{long} {spam}"])
    )
    result = importance.resample(docs, docs.filter(~col("text").contains(spam)), 0.5)
    clean_row, spam_row = result.filter("doc_id >= 400").orderBy("doc_id").collect()
    assert spam_row.log_weight < clean_row.log_weight - 5


def test_small_sample_is_proportional_to_weights(spark):
    weighted = spark.range(60_000).select(
        col("id").alias("key"), log(1 + 2 * (col("id") % 2)).alias("log_weight")
    )
    samples = [
        importance.gumbel_top_k(weighted, 2_000, seed).filter("kept") for seed in (0, 1)
    ]
    first, second = ({row.key for row in sample.collect()} for sample in samples)
    assert len(first) == len(second) == 2_000
    assert np.mean([key % 2 for key in first]) == pytest.approx(0.75, abs=0.03)
    assert len(first & second) < 200


def test_held_out_documents_are_filtered_by_quality(spark, data_root):
    docs = queries.documents(spark, str(data_root / "sf0.1"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    target_labels = labels.filter("doc_id % 2 = 0 AND quality = 1 AND toxic = 0")
    result = importance.resample(
        docs, docs.join(target_labels, "doc_id", "left_semi"), 0.8
    )
    held_out = result.join(labels.filter("doc_id % 2 = 1"), "doc_id").groupBy(
        "quality", "toxic"
    )
    keep_rates = {
        row[:2]: row[2] for row in held_out.agg(avg(col("kept").cast("int"))).collect()
    }
    assert keep_rates[1, 0] >= 0.95 and keep_rates[0, 0] <= 0.05
    # Low-quality documents make up most of the dropped 20%, so not all toxic ones can be dropped.
    assert keep_rates[1, 1] <= 0.6


def test_query_ranks_all_documents_and_keeps_top_fraction(spark, corpus_dir):
    ids = [row["doc_id"] for row in corpora.read(corpus_dir)]
    rows = queries.quality_sample(spark, corpus_dir).orderBy("rank").collect()
    sample_size = round(queries.QUALITY_SHARE * len(ids))
    assert sorted(row.doc_id for row in rows) == sorted(ids)
    assert [(row.rank, row.kept) for row in rows] == [
        (n + 1, n < sample_size) for n in range(len(ids))
    ]


def test_ranks_are_independent_of_partitioning_on_dirty_input(unruly):
    target = unruly.filter("doc_id > 20")
    result = importance.resample(unruly, target, 0.5)
    assert bag(result, "doc_id") == bag(unruly, "doc_id")
    assert bag(result) == bag(importance.resample(unruly.repartition(7), target, 0.5))


def test_sample_documents_matches_ids_kept_by_resample(unruly):
    target = unruly.filter("doc_id > 20")
    sampled = importance.sample_documents(unruly, target, 0.5)
    expected = importance.resample(unruly, target, 0.5).filter("kept")
    assert bag(sampled, "doc_id").keys() == bag(expected, "doc_id").keys()
    assert bag(sampled) <= bag(unruly)


def test_empty_target_gives_uniform_weights(unruly):
    result = importance.resample(unruly, unruly.limit(0), 1).collect()
    assert all(
        row.kept and row.log_weight == pytest.approx(0, abs=1e-9) for row in result
    )
    with pytest.raises(ValueError, match="share"):
        importance.resample(unruly, unruly, 1.5)
