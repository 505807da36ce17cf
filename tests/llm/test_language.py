import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from logkiln.llm import language, queries
from tests.llm import corpora
from tests.support import bag

# Three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("sch", "ung", "ü"),
    "cc": ("да", "не", "ой"),
}


def make_sentence(lang, seed):
    return corpora.prose(seed, 20, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 10
    rows = [
        corpora.make_document(n, make_sentence(lang, n), lang)
        for n, lang in enumerate(langs)
    ]
    return corpora.make_documents_df(spark, rows)


@pytest.fixture(scope="module")
def model(labelled):
    return language.train(labelled)


@pytest.mark.parametrize("window", [1, 4, 1000])
def test_features_count_character_ngrams_per_text(monkeypatch, window):
    monkeypatch.setattr(language, "_WINDOW", window)
    texts = ["Abab é🌿", "", "b"]
    vectors = language._ngram_counts(pa.array(texts))
    for text_index, text in enumerate(f" {text.lower()} " for text in texts):
        ngrams = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(vectors.value[vectors.text == text_index]) == sorted(
            ngrams.values()
        )


def test_held_out_predictions_are_accurate_and_calibrated(spark, shop_dir):
    true_langs = {row["doc_id"]: row["lang"] for row in corpora.read(shop_dir)}
    rows = queries.predicted_languages(spark, shop_dir).filter("held_out").collect()
    accuracy = np.mean([row.lang_pred == true_langs[row.doc_id] for row in rows])
    assert accuracy >= 0.97
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.04)


def test_query_returns_one_prediction_per_document(spark, corpus_dir):
    docs = {row["doc_id"]: row for row in corpora.read(corpus_dir)}
    known_langs = {row["lang"] for row in docs.values()} - {None}
    for row in queries.predicted_languages(spark, corpus_dir).collect():
        has_letter = any(map(str.isalpha, docs.pop(row.doc_id)["text"] or ""))
        assert (
            row.lang_pred in (known_langs if has_letter else {"und"})
            and 0 <= row.score <= 1
        )
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
    assert not docs


def test_held_out_documents_do_not_leak_into_training(spark, shop_dir, tmp_path):
    rows = corpora.read(shop_dir)
    for row in rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
            row.update(text=make_sentence("cc", 1), lang="cc")
    random.Random(1).shuffle(rows)
    original, altered = (
        bag(queries.predicted_languages(spark, folder).filter("NOT held_out"))
        for folder in (shop_dir, corpora.write(tmp_path, documents=rows))
    )
    assert original == altered


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    known_texts = [make_sentence(lang, "new") for lang in SYLLABLES]
    docs = corpora.make_documents_df(
        spark,
        corpora.make_documents(
            [*known_texts, "日本語のテキストです", "123 ?!", "", None]
        ),
    )
    assert set(bag(language.drop_unidentified(docs, model), "text")) == set(
        zip(known_texts)
    )
    rows = language.identify(docs, model).orderBy("doc_id").collect()
    assert [row.language for row in rows[:3]] == list(SYLLABLES)
    assert [row[1:] for row in rows[4:]] == [("und", 0.0)] * 3


def test_long_text_is_not_truncated(spark, model):
    docs = corpora.make_documents_df(
        spark, corpora.make_documents(["0" * 1_000_000 + make_sentence("bb", 1)])
    )
    assert language.identify(docs, model).first().language == "bb"


def test_l1_penalty_increases_sparsity(labelled, model):
    sparse_model = language.train(labelled, language.TrainingConfig(l1=0.3))
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < 0.8 * np.count_nonzero(model.weights)
    )


def test_sample_is_bounded_but_idf_uses_all_rows(labelled, model):
    sample = language._stratified_sample(
        labelled, {"aa": 200, "bb": 30, "cc": 10}, rows=45
    )
    assert bag(sample, "label") == pytest.approx({(0,): 15, (1,): 15, (2,): 10}, abs=6)
    assert (
        language._stratified_sample(
            labelled, {"aa": 1, "bb": 1, "cc": 1}, rows=45
        ).count()
        == 45
    )
    assert np.array_equal(
        language.train(labelled, language.TrainingConfig(sample_rows=6)).idf, model.idf
    )


def test_calibration_recovers_a_known_temperature():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 6, (5_000, 3))
    labels = (logits / 3 + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)
    separable_temperature = language.fit_temperature(
        np.eye(2)[[0, 1] * 4], np.array([0, 1] * 4)
    )
    assert separable_temperature == pytest.approx(1 / math.log(9), rel=0.03)


def test_training_and_prediction_handle_dirty_input(unruly):
    model = language.train(unruly)
    assert bag(language.identify(unruly, model), "doc_id") == bag(unruly, "doc_id")
    with_letters = unruly.filter(col("text").rlike(r"\pL"))
    assert bag(language.drop_unidentified(unruly, model)) == bag(with_letters)


def test_model_trained_without_labels_predicts_undetermined(unruly):
    model = language.train(unruly.filter("lang IS NULL"))
    assert set(bag(language.identify(unruly, model), "language", "score")) == {
        ("und", 0.0)
    }
