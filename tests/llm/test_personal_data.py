"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from logkiln.llm import personal_data, queries
from tests.llm import corpora
from tests.support import bag, physical_plan

AUTOMATON = personal_data.build_anchor_automaton()


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_terms = (
        d if n % 2 == 0 else 2 * d - 9 * (d > 4)
        for n, d in enumerate(digits(text)[::-1])
    )
    return 14 <= len(digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def find_spans_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in DEFINITIONS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_spans_by_automaton(text):
    return personal_data.find_spans(text.encode().lower().decode(), AUTOMATON)


def test_anchor_expansion_matches_regex_search():
    fragments = [
        *"@@...++--  ()_:é🌿\n\x00019Ab",
        "255",
        "256",
        "007",
        ".1.2",
        "+1 555",
        "4111 1111",
    ]
    fragments += ["1111-1111", "@x.Y", "5550123"]
    rng, match_counts = random.Random(7), Counter()
    for _ in range(40_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        expected = find_spans_by_regex(text)
        assert [
            span for span in find_spans_by_automaton(text) if span[0] in DEFINITIONS
        ] == expected, text
        match_counts.update(kind for kind, *_ in expected)
    assert all(match_counts[kind] > 100 for kind in DEFINITIONS)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.example@c.example", [("email", "a@b.example")]),
        (
            "1.2.3.4@mail.example",
            [("email", "1.2.3.4@mail.example"), ("ip", "1.2.3.4")],
        ),
        ("999.1.2.3.4 and 4111 1111 1111 1111 2", []),
        ("from 2001:DB8::7:1.", [("ipv6", "2001:DB8::7:1")]),
        ("at 12:30:45, std::face::add, ratio 1:2:3", []),
        ("FTP://ann:pw1@localhost/x", [("login", "ann:pw1")]),
        ("https://shop.example/a@b", []),
        ("Tel.: (020) 555-0123.", [("local_phone", "(020) 555-0123")]),
        ("hotel 5550123", []),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is mine",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83 WEST 1234 5698 7654 32, an iban is long", []),
        ("Account no. 12345678, please", [("account", "12345678")]),
        ("SSN 000-12-3456", [("account", "000-12-3456")]),
        ("an account 12 pages long", []),
        (
            'password=hunter22. token = "abcdefgh"',
            [("secret", "hunter22"), ("secret", "abcdefgh")],
        ),
        ("the secret: patience, a token of thanks, password", []),
    ],
)
def test_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_spans_by_automaton(text)
    ] == expected


@pytest.mark.parametrize("unit", "1 1. a a@ : +1 token= iban ssn1 tel(".split())
def test_adversarial_input_takes_linear_time(unit):
    start_time = time.process_time()
    find_spans_by_automaton(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_query_matches_regex_search_without_shuffle(spark, corpus_dir):
    def build_expected_row(row):
        spans = find_spans_by_regex(row["text"] or "")
        counts = Counter(kind for kind, *_ in spans)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        return row["doc_id"], *(counts[kind] for kind in DEFINITIONS), digest

    result = queries.personal_data_report(spark, corpus_dir)
    assert bag(result.drop("spans")) == Counter(
        map(build_expected_row, corpora.read(corpus_dir))
    )
    assert "Exchange" not in physical_plan(result)


def test_redaction_merges_overlapping_spans_and_covers_full_text(spark):
    filler = "🌿İ " * 100_000
    text = f"{filler}1.2.3.4@mail.example or +1 555 010 0199"
    docs = corpora.make_documents_df(spark, corpora.make_documents([text]))
    assert personal_data.redact(docs).first().text == f"{filler}<email> or <phone>"


def test_dirty_input_passes_through_unchanged(unruly):
    without_pii = personal_data.find_personal_data(unruly).filter("size(spans) = 0")
    assert bag(without_pii, "doc_id") == bag(unruly, "doc_id")
    assert bag(personal_data.redact(unruly)) == bag(unruly)
