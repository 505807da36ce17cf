"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw corpora are each modelled as a bag of hashed unigrams and bigrams, and a document's
importance weight is its likelihood ratio under the two models. Taking the top log weights after
adding Gumbel noise gives a weighted sample without replacement.

The paper scores fixed-length passages. Whole documents would be ranked mostly by length, so each
document's weight is normalised to that of an average passage. Because averaging would hide a single
abusive sentence in a long text, this is multiplied by the weight of the lowest-scoring word span.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    log,
    monotonically_increasing_id,
)

from logkiln.llm.arrays import Words, iter_slices
from logkiln.llm.frames import (
    sanitize_utf8,
    document_key,
    count_features,
    select_kept_documents,
    deterministic_uniform,
    with_position,
)
from logkiln.runtime import written_out

BUCKETS = 2**18
PASSAGE_NGRAMS = 256
PSEUDO_COUNT = 16


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index, and the hash buckets of all unigrams followed by all bigrams.

    A sequence of consecutive symbols counts as one word.
    """
    words = Words.of(texts, with_symbols=True)
    hashes = np.concatenate([words.hashes, words.bigrams().hashes])
    return words.text, (hashes % buckets).astype(np.intp)


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents."""
    return count_features(docs, lambda texts: hash_ngrams(texts, buckets)[1], buckets)


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    Both models are scaled to the target's size and use the same additive smoothing, so buckets too
    rare to estimate reliably from the target have a log ratio near zero.
    """
    scaled_raw = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + PSEUDO_COUNT) / (scaled_raw + PSEUDO_COUNT))


def _log_weights(texts: pa.Array, ratios: np.ndarray) -> Iterator[float]:
    """Yield each text's log weight, summed separately so rounding does not depend on the batch."""
    text_ids, ngrams = hash_ngrams(texts, len(ratios))
    word_scores, bigram_scores = np.split(ratios[ngrams], [len(text_ids)])
    word_scores[1:][text_ids[1:] == text_ids[:-1]] += bigram_scores
    for scores in np.split(
        word_scores, np.searchsorted(text_ids, np.arange(1, len(texts)))
    ):
        prefix_sums = np.cumsum(np.append(0.0, scores))
        mean_passage_score = (
            PASSAGE_NGRAMS * prefix_sums[-1] / max(2 * len(scores) - 1, 1)
        )
        min_span_score = (prefix_sums - np.maximum.accumulate(prefix_sums)).min()
        yield mean_passage_score + min_span_score


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Return a text's sum of ``ratios`` per ``PASSAGE_NGRAMS`` n-grams plus its minimum span sum.

    A span is a contiguous, possibly empty, word sequence. Bigrams count towards their second word.
    """

    @arrow_udf("double")
    def compute_log_weights(batch: pa.Array) -> pa.Array:
        weights = (
            weight
            for texts in iter_slices(batch)
            for weight in _log_weights(texts, ratios)
        )
        return pa.array(weights, pa.float64())

    return compute_log_weights(sanitize_utf8(text))


def gumbel_top_k(weighted: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a 1-based ``rank`` by Gumbel-perturbed ``log_weight``; flag the top ``k`` as ``kept``."""
    noise = -log(-log(deterministic_uniform(lit("gumbel"), lit(seed), col("key"))))
    perturbed = weighted.withColumns(
        {"draw": col("log_weight") + noise, "row": monotonically_increasing_id()}
    )
    ranked = with_position(written_out(perturbed), [desc("draw"), "key", "row"])
    rank = col("position") + 1
    return ranked.select(
        *weighted.columns, rank.alias("rank"), (rank <= k).alias("kept")
    )


def _compute_sampling_decisions(
    raw: DataFrame, target: DataFrame, share: float, buckets: int, seed: int
) -> DataFrame:
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    ratios = log_ratios(bucket_counts(target, buckets), bucket_counts(raw, buckets))
    weighted = raw.select(
        document_key(), log_weight(col("text"), ratios).alias("log_weight")
    )
    return gumbel_top_k(weighted, round(share * raw.count()), seed)


def resample(
    raw: DataFrame,
    target: DataFrame,
    share: float,
    buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, log_weight, rank, kept)`` for every row of ``raw``.

    ``share`` is the fraction of rows to keep. Both models are fitted on the full text of all their
    documents. ``target`` requires only a ``text`` column; other columns are ignored. Null or empty
    texts have log weight 0, and an empty ``target`` gives a uniform sample. Duplicate rows get
    consecutive ranks. Ties are broken by ascending id, nulls first. An empty ``raw`` gives an empty
    result.
    """
    decisions = _compute_sampling_decisions(raw, target, share, buckets, seed)
    return decisions.select("key.doc_id", "log_weight", "rank", "kept")


def sample_documents(
    raw: DataFrame,
    target: DataFrame,
    share: float,
    buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``resample``, deduplicated and with all columns unchanged."""
    return select_kept_documents(
        raw, _compute_sampling_decisions(raw, target, share, buckets, seed)
    )
