"""Text tokenization using a Hugging Face ``tokenizers`` file.

A text's token ids are stored as binary: contiguous little-endian unsigned 32-bit integers.

Most words in a corpus are repeats. A tokenizer that discards whitespace encodes a word the same
way in any context, so each worker encodes a word once and caches its ids. This is several times
faster than encoding whole texts, which is the fallback for other tokenizers.
"""

from collections.abc import Iterable
from struct import pack
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
NO_IDS = pa.scalar(b"", pa.large_binary())

_MAX_MEMORY_BYTES = 48 * 1024 * 1024
_PROBE = (
    "Don't split 3.14, or e.g. THESE words...\n\tunusually  (café, naïve)?! 日本語 a:b "
)

_IS_LETTER = np.array(
    [chr(byte).isascii() and chr(byte).isalpha() for byte in range(256)]
)
_IS_MARK = np.array([chr(byte) in ".,;:!?" for byte in range(256)])


def _pack_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array(
        (pack(f"<{len(ids)}I", *ids) for ids in id_lists), pa.large_binary()
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return _pack_ids(
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode each word. Words of only ASCII letters can bypass the normalizer and pre-tokenizer."""
    model_tokenize = tokenizer.model.tokenize
    return _pack_ids(
        (
            [token.id for token in model_tokenize(word.lower())]
            if word.isascii() and word.isalpha()
            else tokenizer.encode(word, add_special_tokens=False).ids
        )
        for word in pc.ascii_ltrim(words, " ").to_pylist()
    )


def _split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split each text before spaces and line feeds, and before punctuation that follows a letter."""
    texts = pc.replace_substring(texts, "\n", " ")
    text_offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
    data_buffer = texts.buffers()[2]
    data = np.frombuffer(data_buffer, np.uint8, count=text_offsets[-1])
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_MARK[data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words
    )


def _clear_cache(cache: SimpleNamespace) -> None:
    cache.words, cache.ids = pa.array([], pa.large_string()), _pack_ids([])


def _encode_with_word_cache(cache: SimpleNamespace, texts: pa.Array) -> pa.Array:
    if cache.words.nbytes + cache.ids.nbytes > _MAX_MEMORY_BYTES:
        _clear_cache(cache)
    words = _split_words(texts)
    dict_encoded = words.values.dictionary_encode()
    # Look up cached words in the smaller batch dictionary to avoid building a hash table of the cache.
    batch_indices = (
        pc.index_in(cache.words, dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    cache_indices = np.full(len(dict_encoded.dictionary), -1)
    cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
        batch_indices >= 0
    )

    new_words = dict_encoded.dictionary.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cache.words) + np.arange(len(new_words))
    new_ids = _encode_words(cache.tokenizer, new_words)
    cache.words = pa.concat_arrays([cache.words, new_words])
    cache.ids = pa.concat_arrays([cache.ids, new_ids])

    ids = pa.LargeListArray.from_arrays(
        words.offsets, cache.ids.take(cache_indices).take(dict_encoded.indices)
    )
    return pc.binary_join(ids, NO_IDS)


def resize_ids(ids: pa.Array, old_width: int, new_width: int) -> pa.Array:
    """Convert packed ids from ``old_width`` to ``new_width`` bytes each. Values must not be null."""
    ids = ids.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = ids.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        ids.offset : ids.offset + len(ids) + 1
    ]
    values = np.frombuffer(
        data_buffer[offsets[0] : offsets[-1]], f"<u{old_width}"
    ).astype(f"<u{new_width}")
    buffers = [
        None,
        pa.py_buffer((offsets - offsets[0]) // old_width * new_width),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())


class Encoder:
    """Text encoder built once on the driver and called in tasks. Only the driver needs the file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.greatest_id = max(tokenizer.get_vocab().values())
        cache = SimpleNamespace(tokenizer=tokenizer)
        probe = pa.array([_PROBE])
        _clear_cache(cache)
        self.by_word = _encode_with_word_cache(cache, probe).equals(
            _encode_texts(tokenizer, probe)
        )
        # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
        self._memory = spark.sparkContext.broadcast(cache)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as token ids, without adding special tokens."""
        if self.by_word:
            return _encode_with_word_cache(self._memory.value, texts)
        return _encode_texts(self._memory.value.tokenizer, texts)
