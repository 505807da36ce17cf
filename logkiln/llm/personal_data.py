"""Personal data (PII) detection and redaction using anchor expansion.

A single Aho-Corasick pass finds the anchors for all kinds: at-signs, URL schemes, digits and
keywords. A parser then expands each anchor to the boundaries of its candidate and validates it.
No parser scans a candidate twice, so runtime is linear in text length. No shuffle is required.

| Kind | Matches |
| --- | --- |
| ``email`` | a local part, ``@`` and a domain with a dot |
| ``ip`` | four dot-separated numbers up to 255 |
| ``card`` | 14 to 19 digits, with single spaces or hyphens, that pass the Luhn check |
| ``phone`` | ``+`` and 10 to 15 digits, with spaces, hyphens, dots or parentheses |
| ``ipv6`` | a valid IPv6 address of three or more groups |
| ``login`` | the username and optional password between a URL's scheme and its host |
| ``local_phone`` | 7 to 15 digits after a keyword such as ``tel:`` |
| ``iban`` | an account number after ``IBAN`` that passes the mod-97 check |
| ``account`` | 6 to 20 digits after a keyword such as ``account no.`` or ``SSN`` |
| ``secret`` | a value assigned to a name such as ``password`` or ``token`` |
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from logkiln.llm.arrays import iter_slices
from logkiln.llm.frames import sanitize_utf8

# Parsers receive ASCII-lowercased text.
_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_lowercase)
_ALPHANUMERIC = _DIGITS | _LETTERS
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = _DIGITS | set("abcdef:.")
_USER_INFO_CHARS = _ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
_SECRET_CHARS = _ALPHANUMERIC | set("-._~%!$*+/=@#^?")

# Text allowed between a keyword and its value.
_NUMBER_PREFIX_PATTERN = re.compile(r"\.?[ _]?(?:number|no\.?|id)?(?: is)? ?[:=#]? ?")
_ASSIGNMENT_PATTERN = re.compile(r"""["']? {0,3}[:=] {0,3}["']?""")

_IBAN_LENGTHS = range(15, 35)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _Candidate(NamedTuple):
    """A span consumed by a parser. Candidates of the same kind never overlap, even if invalid."""

    start: int
    end: int
    valid: bool


def _scan_right(text: str, pos: int, allowed: frozenset) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, allowed: frozenset, floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _find_group_ends(
    text: str, pos: int, allowed: frozenset, separators: str, most: int | None = None
) -> list[int]:
    """Return the end offsets of ``allowed`` character groups delimited by single ``separators``."""
    ends = []
    while len(ends) != most and (end := _scan_right(text, pos, allowed)) > pos:
        ends.append(end)
        if end == len(text) or text[end] not in separators:
            break
        pos = end + 1
    return ends


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _parse_email(text: str, anchor: range, floor: int) -> _Candidate | None:
    start = _scan_left(text, anchor.start, _LOCAL_PART_CHARS, floor)
    label_ends = _find_group_ends(text, anchor.stop, _DOMAIN_LABEL_CHARS, ".")
    return (
        _Candidate(start, label_ends[-1], True)
        if start < anchor.start and len(label_ends) > 1
        else None
    )


def _parse_ipv4(text: str, anchor: range, floor: int) -> _Candidate | None:
    start = _scan_left(text, anchor.start, _DIGITS, floor)
    ends = _find_group_ends(text, start, _DIGITS, ".", most=4)
    if len(ends) < 4:
        return None
    octets = [octet.lstrip("0") or "0" for octet in text[start : ends[-1]].split(".")]
    return _Candidate(
        start, ends[-1], all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def _parse_card(text: str, anchor: range, floor: int) -> _Candidate:
    end = _find_group_ends(text, anchor.start, _DIGITS, " -")[-1]
    digits = _extract_digits(text[anchor.start : end])
    return _Candidate(
        anchor.start, end, 14 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone_digits(text: str, start: int, least_digits: int) -> _Candidate:
    number = text[start : _scan_right(text, start + 1, _PHONE_CHARS)].rstrip(" ().-")
    return _Candidate(
        start, start + len(number), least_digits <= len(_extract_digits(number)) <= 15
    )


def _parse_phone(text: str, anchor: range, floor: int) -> _Candidate:
    return _parse_phone_digits(text, anchor.start, least_digits=10)


def _parse_ipv6(text: str, anchor: range, floor: int) -> _Candidate:
    start = _scan_left(text, anchor.start, _IPV6_CHARS, floor)
    end = _scan_right(text, anchor.start, _IPV6_CHARS)
    address = text[start:end].rstrip(".")
    inside_word = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    if (
        inside_word
        or len(address.replace(":", " ").split()) < 3
        or _DIGITS.isdisjoint(address)
    ):
        return _Candidate(start, end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return _Candidate(start, end, False)
    return _Candidate(start, start + len(address), True)


def _parse_url_credentials(text: str, anchor: range, floor: int) -> _Candidate | None:
    end = _scan_right(text, anchor.stop, _USER_INFO_CHARS)
    has_credentials = end > anchor.stop and text.startswith("@", end)
    return _Candidate(anchor.stop, end, True) if has_credentials else None


def _make_keyword_parser(
    prefix_pattern: re.Pattern, parse_value: Callable[[str, int], _Candidate | None]
) -> Callable:
    """Build a parser that matches ``prefix_pattern`` after a keyword, then calls ``parse_value``."""

    def parse(text: str, anchor: range, floor: int) -> _Candidate | None:
        inside_word = text[anchor.start - 1 : anchor.start].isalpha()
        prefix_match = None if inside_word else prefix_pattern.match(text, anchor.stop)
        return prefix_match and parse_value(text, prefix_match.end())

    return parse


def _parse_local_phone(text: str, start: int) -> _Candidate | None:
    is_phone_start = text[start : start + 1] in _DIGITS or text.startswith("(", start)
    return _parse_phone_digits(text, start, least_digits=7) if is_phone_start else None


def _parse_iban(text: str, start: int) -> _Candidate | None:
    for end in _find_group_ends(text, start, _ALPHANUMERIC, " ", most=9):
        iban = text[start:end].replace(" ", "")
        if len(iban) > _IBAN_LENGTHS[-1] or not (
            iban[:2].isalpha() and iban[2:4].isdigit()
        ):
            return _Candidate(start, _scan_right(text, start, _ALPHANUMERIC), False)
        number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
        if len(iban) in _IBAN_LENGTHS and int(number) % 97 == 1:
            return _Candidate(start, end, True)
    return None


def _parse_account(text: str, start: int) -> _Candidate | None:
    ends = _find_group_ends(text, start, _DIGITS, " -")
    if not ends:
        return None
    return _Candidate(
        start, ends[-1], 6 <= len(_extract_digits(text[start : ends[-1]])) <= 20
    )


def _parse_secret(text: str, start: int) -> _Candidate:
    value = text[start : _scan_right(text, start, _SECRET_CHARS)].rstrip(".")
    looks_like_secret = text[start - 1] in "\"'=" or not _DIGITS.isdisjoint(value)
    return _Candidate(start, start + len(value), len(value) >= 6 and looks_like_secret)


_SCHEMES = (
    "ftp",
    "http",
    "https",
    "mongodb",
    "mysql",
    "postgres",
    "postgresql",
    "redis",
    "ssh",
)

# Maps each kind to its parser and the anchors that trigger it.
_PARSERS = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ipv4, [f"{digit}." for digit in string.digits]),
    "card": (_parse_card, list(string.digits)),
    "phone": (_parse_phone, [f"+{digit}" for digit in string.digits]),
    "ipv6": (_parse_ipv6, [":"]),
    "login": (_parse_url_credentials, [f"{scheme}://" for scheme in _SCHEMES]),
    "local_phone": (
        _make_keyword_parser(_NUMBER_PREFIX_PATTERN, _parse_local_phone),
        ["fax", "mobile", "phone", "tel"],
    ),
    "iban": (_make_keyword_parser(_NUMBER_PREFIX_PATTERN, _parse_iban), ["iban"]),
    "account": (
        _make_keyword_parser(_NUMBER_PREFIX_PATTERN, _parse_account),
        ["account", "acct", "passport", "ssn"],
    ),
    "secret": (
        _make_keyword_parser(_ASSIGNMENT_PATTERN, _parse_secret),
        ["api-key", "api_key", "apikey", "passwd", "password", "secret", "token"],
    ),
}
KINDS = tuple(_PARSERS)


def build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (parse, anchors) in _PARSERS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (kind, parse, len(anchor)))
    automaton.make_automaton()
    return automaton


def find_spans(
    lower_text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Find ``(kind, start, end)`` spans in ASCII-lowercased text, sorted by start, then ``KINDS``."""
    consumed_until = dict.fromkeys(KINDS, 0)
    spans = []
    for last_index, (kind, parse, length) in automaton.iter(lower_text):
        start = last_index + 1 - length
        floor = consumed_until[kind]
        if start >= floor and (
            candidate := parse(lower_text, range(start, last_index + 1), floor)
        ):
            consumed_until[kind] = candidate.end
            if candidate.valid:
                spans.append((kind, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_spans_in_batch(batch: pa.Array) -> Iterator[list[tuple[str, int, int]]]:
    automaton = build_anchor_automaton()
    for texts in iter_slices(batch):
        for lower_text in pc.ascii_lower(texts).to_pylist():
            yield find_spans(lower_text, automaton)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row; a span is ``(kind, start, end)``, in code points.

    Spans of the same kind are leftmost, non-overlapping matches. Spans of different kinds may
    overlap, with ties in ``start`` broken by ``KINDS`` order. Texts are scanned in full; null and
    empty texts have no spans. Rows are processed independently, so null ids and duplicate rows
    pass through. Other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans_udf(batch: pa.Array) -> pa.Array:
        return pa.array(list(_find_spans_in_batch(batch)), _SPANS_TYPE)

    return docs.select("doc_id", find_spans_udf(sanitize_utf8()).alias("spans"))


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, pos = [], 0
    for kind, start, end in spans:
        if start >= pos:
            parts += [text[pos:start], f"<{kind}>"]
        pos = max(pos, end)
    return "".join([*parts, text[pos:]])


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII span with ``<kind>``. Overlapping spans are merged and use the first kind.

    Null texts and all other columns are unchanged.
    """

    @arrow_udf("string")
    def mask_spans_udf(batch: pa.Array) -> pa.Array:
        texts_with_spans = zip(batch.to_pylist(), _find_spans_in_batch(batch))
        return pa.array(
            [text and _mask_spans(text, spans) for text, spans in texts_with_spans],
            pa.string(),
        )

    return docs.withColumn("text", mask_spans_udf(sanitize_utf8()))
