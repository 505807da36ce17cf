import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logkiln.llm import hilbert, packing, queries, tokens
from tests.llm import corpora
from tests.support import bag


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"


def encode_texts(tokenizer_file, texts, end=(2,)):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    return [np.array([*encoding.ids, *end], "<u4").tobytes() for encoding in encodings]


def validate_and_sort_segments(segments, sequence_tokens):
    """Return the sorted segments, asserting they are contiguous and fill all but the last sequence."""
    rows = segments.orderBy("sequence_id", "offset").collect()
    position = 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(position, sequence_tokens)
        assert 0 < row.length <= sequence_tokens - row.offset
        position += row.length
    return rows


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert np.all(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_full_text_tokenization(
    spark, tokenizer_dir, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "_MAX_MEMORY_BYTES", 100_000)
    file = f"{tokenizer_dir}/{name}.json"
    rng = random.Random(2)
    encode = tokens.Encoder(spark, file)
    fragments = [
        *"aJTΣİ19  \n\t.,!'-é🌿́̌ \x1c\x00",
        "'s",
        "'LL",
        "<|endoftext|>",
        "The",
    ]
    batches = [
        ["".join(rng.choices(fragments, k=30)) for _ in range(200)] for _ in range(9)
    ]
    for texts in [[""], corpora.EDGE_CASE_TEXTS[1:], *batches]:
        assert encode(pa.array(["cut off", *texts])[1:]).to_pylist() == encode_texts(
            file, texts, end=()
        )
    assert encode.by_word == by_word


def test_query_assigns_each_token_to_exactly_one_segment(
    spark, corpus_dir, tokenizer_file
):
    docs = corpora.read(corpus_dir)
    texts = [doc["text"] or "" for doc in docs]
    ids = dict(
        zip((doc["doc_id"] for doc in docs), encode_texts(tokenizer_file, texts))
    )
    rows = validate_and_sort_segments(queries.packing_manifest(spark, corpus_dir), 4096)
    token_counts = Counter()
    for row in rows:
        assert (row.start, 4 * row.doc_tokens) == (
            token_counts[row.doc_id],
            len(ids[row.doc_id]),
        )
        token_counts[row.doc_id] += row.length
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][4 * row.start : 4 * token_counts[row.doc_id]]
        )
    assert token_counts == {
        doc_id: len(content) // 4 for doc_id, content in ids.items()
    }
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(rows))


def test_dirty_input_round_trips_regardless_of_partitioning(unruly, tokenizer_file):
    segments = packing.pack(unruly, tokenizer_file, 2, 100)
    restored = defaultdict(bytes)
    for row in validate_and_sort_segments(segments, 100):
        restored[row.doc_id, row.curve_key, row.copy] += row.ids
    docs = corpora.documents_with_invalid_ids()
    expected = encode_texts(tokenizer_file, [doc["text"] or "" for doc in docs])
    actual = Counter((doc_id, ids) for (doc_id, *_), ids in restored.items())
    assert actual == Counter(zip((doc["doc_id"] for doc in docs), expected))
    assert bag(segments) == bag(
        packing.pack(unruly.repartition(5), tokenizer_file, 2, 100)
    )


def test_groups_similar_documents_and_separates_duplicates(spark, tokenizer_file):
    topics = [
        ("cat ", "dog ", "bird "),
        ("tax ", "bank ", "loan "),
        ("rain ", "snow ", "wind "),
    ]
    rows = corpora.make_documents(
        corpora.prose(n, 60, topics[n % 3]) for n in range(90)
    )
    segments = packing.pack(
        corpora.make_documents_df(spark, rows * 2), tokenizer_file, 2
    )
    order = [
        row.doc_id
        for row in validate_and_sort_segments(segments, 4096)
        if row.start == 0
    ]
    assert order[:90] == order[90:]
    assert sum(a % 3 != b % 3 for a, b in pairwise(order[:90])) <= 6


@pytest.mark.parametrize(("words", "padding"), [(18, 5), (19, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, words, padding
):
    text = "cat " * words
    segments = packing.pack(
        corpora.make_documents_df(spark, corpora.make_documents([text])),
        tokenizer_file,
        2,
        8,
    )
    rows = packing.assemble(segments, 7, 8).orderBy("sequence_id").collect()
    assert [row.lengths for row in rows] == [[8], [8], [words - 15]]
    (expected,) = encode_texts(tokenizer_file, [text], end=[2] + [7] * padding)
    assert b"".join(row.ids for row in rows) == expected


@pytest.mark.parametrize(("end_id", "id_bytes"), [(65_535, 2), (65_536, 4)])
def test_intermediate_token_ids_use_minimal_byte_width(
    spark, tokenizer_file, monkeypatch, end_id, id_bytes
):
    materialized = []
    original_written_out = packing.written_out

    def capture_output(df):
        materialized.append(original_written_out(df))
        return materialized[-1]

    monkeypatch.setattr(packing, "written_out", capture_output)
    text = f"{corpora.prose(1)} <|endoftext|>"
    segments = packing.pack(
        corpora.make_documents_df(spark, corpora.make_documents([text])),
        tokenizer_file,
        end_id,
        7,
    )
    actual = b"".join(row.ids for row in validate_and_sort_segments(segments, 7))
    assert [actual] == encode_texts(tokenizer_file, [text], end=[end_id])
    (document,) = materialized[0].collect()
    assert len(document.ids) == id_bytes * document.doc_tokens
