"""Detect licence texts and notices in documents using the Dice coefficient of word bigrams.

Texts are tokenised into lowercase alphanumeric words. A notice is usually a small part of its
document, so templates are compared with passages, both as bags of bigrams. To reach coefficient
``t`` against a template of ``m`` bigrams, a passage must share at least ``m * t / (2 - t)`` bigrams
and contain at most ``m * (2 - t) / t``. The overlap bound prunes most templates at the document
level, and both bounds limit the candidate passages. No shuffle is required.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, get
from pyspark.sql.pandas.types import from_arrow_type

from logkiln.llm.arrays import Words, iter_slices
from logkiln.llm.frames import sanitize_utf8
from logkiln.llm.license_templates import TEMPLATES

MIN_DICE = 0.8
# Cap the total size because templates are serialised with every task.
MAX_TEMPLATE_CHARACTERS = 16_000_000

_ROUNDING_TOLERANCE = 1e-9
_MATCH_FIELDS = {
    "license": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "dice": pa.float64(),
}
_MATCHES_TYPE = pa.list_(pa.struct(_MATCH_FIELDS))


class _Template(NamedTuple):
    """A licence template with its size bounds. ``bag`` maps catalog bigram ids to counts."""

    license: str
    bag: Counter
    size: int
    least_shared: int
    longest_passage: int


class _Passage(NamedTuple):
    """A matched span of a document, from bigram ``first`` to ``last`` inclusive.

    ``evidence`` is the number of shared bigrams multiplied by ``dice``. This score ranks a lightly
    edited licence above a shorter, related licence that it contains verbatim.
    """

    evidence: float
    dice: float
    first: int
    last: int
    license: str


def _find_matching_passages(
    template: _Template, hits: list[tuple[int, int]], min_dice: float
) -> Iterator[_Passage]:
    """Yield the match with the highest ``evidence`` for each start allowed by the size bounds.

    ``hits`` holds ``(position, bigram id)`` for the document's bigrams found in the catalog. An
    optimal passage always starts and ends with a template bigram, so only those are considered.
    """
    hits = [hit for hit in hits if hit[1] in template.bag]
    positions = np.array([position for position, _ in hits])
    window_ends = np.searchsorted(positions, positions + template.longest_passage)
    for start in np.flatnonzero(
        window_ends - np.arange(len(hits)) >= template.least_shared
    ):
        first = hits[start][0]
        remaining = dict(template.bag)
        overlap = 0
        best = ()
        for position, bigram_id in hits[start : window_ends[start]]:
            if remaining[bigram_id]:
                remaining[bigram_id] -= 1
                overlap += 1
                dice = 2 * overlap / (position - first + 1 + template.size)
                if dice >= min_dice:
                    best = max(best, (overlap * dice, dice, first, position))
        if best:
            yield _Passage(*best, template.license)


def _select_non_overlapping(passages: Iterable[_Passage]) -> list[_Passage]:
    """Greedily select non-overlapping passages in descending order of ``evidence``."""
    covered, selected = set(), []
    for passage in sorted(
        passages, key=lambda p: (-p.evidence, -p.dice, p.first, p.license)
    ):
        positions = range(passage.first, passage.last + 1)
        if covered.isdisjoint(positions):
            covered.update(positions)
            selected.append(passage)
    return selected


class _Catalog:
    """Templates with their size bounds, and an inverted index from bigrams to templates."""

    def __init__(self, templates: Mapping[str, Sequence[str]], min_dice: float) -> None:
        named_texts = [
            (name, text) for name, texts in templates.items() for text in texts
        ]
        if not 0 < sum(len(text) for _, text in named_texts) <= MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"Templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters"
            )
        if not 0 < min_dice <= 1:
            raise ValueError(f"min_dice must be over 0 and at most 1, not {min_dice}")
        bigrams = Words.of(pa.array([text for _, text in named_texts])).bigrams()
        self._known, bigram_ids = np.unique(bigrams.hashes, return_inverse=True)
        self._min_dice, self._templates = min_dice, []
        self._users = [[] for _ in self._known]
        ratio = min_dice / (2 - min_dice)
        for index, (name, _) in enumerate(named_texts):
            bag = Counter(bigram_ids[bigrams.text == index].tolist())
            size = bag.total()
            bounds = math.ceil(size * ratio - _ROUNDING_TOLERANCE), math.floor(
                size / ratio + _ROUNDING_TOLERANCE
            )
            self._templates.append(_Template(name, bag, size, *bounds))
            for bigram_id, count in bag.items():
                self._users[bigram_id].append((index, count))

    def _candidates(self, bigram_ids: list[int]) -> list[_Template]:
        """Return the templates that meet their minimum bigram overlap with the whole document."""
        overlaps = Counter()
        for bigram_id, count in Counter(bigram_ids).items():
            for index, template_count in self._users[bigram_id]:
                overlaps[index] += min(count, template_count)
        templates = self._templates
        return [
            templates[i]
            for i, count in overlaps.items()
            if count >= templates[i].least_shared
        ]

    def matches(self, texts: pa.Array) -> Iterator[list[tuple]]:
        bigrams = Words.of(texts).bigrams()
        bigram_ids = (
            pc.index_in(bigrams.hashes, pa.array(self._known)).fill_null(-1).to_numpy()
        )
        hit_positions = np.flatnonzero(bigram_ids >= 0)
        boundaries = np.searchsorted(
            bigrams.text[hit_positions], np.arange(1, len(texts))
        )
        for positions in np.split(hit_positions, boundaries):
            hit_ids = bigram_ids[positions].tolist()
            hits = list(zip(positions.tolist(), hit_ids))
            passages = (
                passage
                for template in self._candidates(hit_ids)
                for passage in _find_matching_passages(template, hits, self._min_dice)
            )
            yield [
                (p.license, bigrams.start[p.first], bigrams.end[p.last], p.dice)
                for p in _select_non_overlapping(passages)
            ]


def license_matches(
    text: Column,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> Column:
    """Return an array of ``(license, start, end, dice)``, best first, with code point offsets."""
    catalog = _Catalog(templates, min_dice)

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_licenses(batch: pa.Array) -> pa.Array:
        results = [
            matches
            for texts in iter_slices(batch)
            for matches in catalog.matches(texts)
        ]
        return pa.array(results, _MATCHES_TYPE)

    return match_licenses(sanitize_utf8(text))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``(doc_id, license, dice, matches)`` with each row's best match and all its matches.

    ``templates`` maps each licence to its text variants. Each document is scanned in full. If
    nothing matches, as with null or empty text, ``license`` and ``dice`` are null and ``matches``
    is empty. Matches are ranked by shared bigram count times ``dice``, with ties broken by higher
    ``dice``, earlier position, then licence name. Rows are scanned independently, so null ids and
    duplicate rows are preserved. Other columns are ignored. Empty input gives an empty result.
    """
    matches = license_matches(col("text"), templates, min_dice).alias("matches")
    best = get("matches", 0)
    return docs.select("doc_id", matches).select(
        "doc_id",
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        "matches",
    )
