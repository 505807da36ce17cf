"""Map documents onto a Hilbert curve so that similar documents tend to have nearby keys."""

import numpy as np

from logkiln.llm.arrays import splitmix64

DIMENSIONS = 4
BITS = 15
HASH_BUCKETS = 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells`` on a grid with side length ``2**bits``.

    Uses the transpose algorithm from Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = np.array(cells.T, np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            should_reflect = (axis >> bit) & 1 == 1
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form the key's Gray code, so decode them while appending.
            keys = (keys << 1) | ((keys ^ (axis >> bit)) & 1)
    return keys


def project_documents(token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return random projections of the documents' unit vectors.

    ``token_ids`` holds the concatenated tokens of all documents. Vectors use the square roots of
    hashed token counts so that frequent tokens do not dominate. Components are rounded to integers
    to make the result independent of summation order.
    """
    buckets = (splitmix64(np.arange(token_ids.max() + 1)) % HASH_BUCKETS).astype(
        np.int32
    )
    flat_indices = np.repeat(
        np.arange(len(lengths), dtype=np.int32) * HASH_BUCKETS, lengths
    )
    flat_indices += buckets[token_ids]
    counts = np.bincount(flat_indices, minlength=len(lengths) * HASH_BUCKETS)
    vectors = np.rint(16 * np.sqrt(counts)).reshape(-1, HASH_BUCKETS)
    signs = 1.0 - 2 * (splitmix64(np.arange(HASH_BUCKETS * DIMENSIONS)) >> 63)
    return (
        vectors
        @ signs.reshape(-1, DIMENSIONS)
        / np.linalg.norm(vectors, axis=1, keepdims=True)
    )


def document_hilbert_keys(token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from only its own tokens. Documents must be non-empty."""
    # Projections are roughly standard normal; this logistic function makes them roughly uniform.
    quantiles = 1 / (1 + np.exp(-1.7 * project_documents(token_ids, lengths)))
    return hilbert_keys((quantiles * (2**BITS - 1)).astype(np.int64), BITS)
