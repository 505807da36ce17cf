import os
import random

import pytest

from tests.llm import corpora


def _edge_case_embeddings():
    rng = random.Random(1)
    vectors = [
        [rng.choice([-0.02, 0, 1 / 64, 0.5]) for _ in range(3)] for _ in range(130)
    ]
    vectors[20:26] = [
        None,
        [1, None, 1],
        [float("nan")] * 3,
        [1, float("-inf"), 1],
        [],
        [9.0],
    ]
    vectors[40], vectors[60] = [0, 0, 0], [float("inf"), 0, 0]
    return [{"vec_id": n - 20, "embedding": vector} for n, vector in enumerate(vectors)]


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    labels = [
        {"doc_id": n, "quality": [1, 0, None][n % 3], "toxic": None}
        for n in range(-3, 30)
    ]
    return corpora.write(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=corpora.edge_case_documents(),
        labels=labels,
        embeddings=_edge_case_embeddings(),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["shop_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    """Parametrize a test over the standard, edge-case and empty snapshots."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def unruly(spark):
    """Return ``documents_with_invalid_ids`` plus columns that collide with internal names."""
    return corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, corpora.documents_with_invalid_ids())
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
