import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from logkiln.llm import queries
from logkiln.llm.license_templates import TEMPLATES
from logkiln.llm.licenses import scan_licenses
from tests.llm import corpora
from tests.llm.corpora import prose
from tests.support import bag, physical_plan

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def collect_license_matches(spark, texts, *options):
    docs = corpora.make_documents_df(spark, corpora.make_documents(texts))
    return scan_licenses(docs, *options).orderBy("doc_id").collect()


def best_dice_match(text, templates, min_dice):
    """Return the best match's Dice score over all passage-template pairs, without pruning."""
    words = text.split()
    passage_bigrams = [
        Counter(pairwise(words[a : b + 1]))
        for a, b in combinations(range(len(words)), 2)
    ]
    template_bigrams = [Counter(pairwise(template.split())) for template in templates]
    sizes = (
        ((p & t).total(), p.total() + t.total())
        for p in passage_bigrams
        for t in template_bigrams
    )
    scores = ((overlap, 2 * overlap / total) for overlap, total in sizes)
    matches = [(overlap * dice, dice) for overlap, dice in scores if dice >= min_dice]
    return max(matches)[1] if matches else None


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1])
def test_pruned_search_matches_brute_force(spark, min_dice):
    rng = random.Random(3)
    templates = [" ".join(rng.choices("abcd", k=size)) for size in (1, 5, 7, 10, 16)]
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(30))) for _ in range(150)]
    rows = collect_license_matches(
        spark, texts, {text: [text] for text in templates}, min_dice
    )
    assert [row.dice for row in rows] == [
        best_dice_match(text, templates, min_dice) for text in texts
    ]
    assert any(row.dice for row in rows)


def test_each_embedded_template_matches_only_its_own_license(spark):
    templates = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    rows = collect_license_matches(
        spark, [f"{prose(1)} {text.upper()} {prose(2)}" for _, text in templates]
    )
    actual = [[(match.license, match.dice) for match in row.matches] for row in rows]
    assert actual == [[(name, 1.0)] for name, _ in templates]


def test_identifies_older_license_versions(spark):
    notices = {
        "Text is licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "Licensed under a Creative Commons Attribution-NoDerivs 2.0 License": "CC-BY-ND-2.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989": "GPL-1.0",
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "LGPL-2.0",
        "Released under the Mozilla Public License Version 1.1.": "MPL-1.1",
    }
    assert [row.license for row in collect_license_matches(spark, notices)] == list(
        notices.values()
    )


def test_reflowed_and_edited_text_still_matches(spark):
    edited = TEMPLATES["MIT"][0].replace("Software", "Work").replace("\n", "\r\n * ")
    (row,) = collect_license_matches(spark, [edited])
    assert row.license == "MIT" and 0.8 <= row.dice < 1


def test_edited_license_takes_precedence_over_shorter_contained_license(spark):
    edited = TEMPLATES["BSD-3-Clause"][0].replace("the copyright holder", "Example Ltd")
    (row,) = collect_license_matches(spark, [f"All rights reserved. {edited}"])
    assert row.license == "BSD-3-Clause" and len(row.matches) == 2


def test_reports_offsets_of_all_notices_in_long_text(spark):
    first = "All rights reserved"
    last = "released under the\nMIT license"
    text = f"🌿İ {first}. {prose(1, 80_000)} ({last})"
    (row,) = collect_license_matches(spark, [text])
    assert [text[match.start : match.end] for match in row.matches] == [last, first]


def test_generic_license_mentions_do_not_match(spark):
    texts = [
        "released under the usual terms",
        "all rights and duties are reserved",
        "the license",
    ]
    assert [row.license for row in collect_license_matches(spark, texts)] == [None] * 3


def test_query_finds_notices_without_shuffle(spark, corpus_dir):
    result = queries.license_notices(spark, corpus_dir)
    license_by_id = dict(result.select("doc_id", "license").collect())
    for row in corpora.read(corpus_dir):
        text, name = row["text"] or "", license_by_id.pop(row["doc_id"])
        if expected_licenses := [
            NOTICES[notice] for notice in NOTICES if notice in text
        ]:
            assert name in expected_licenses
        elif "licen" not in text.lower() and "reserved" not in text.lower():
            assert name is None
    assert not license_by_id and "Exchange" not in physical_plan(result)


def test_dirty_input_passes_through_without_matches(unruly):
    result = scan_licenses(unruly).filter(
        "license IS NULL AND dice IS NULL AND size(matches) = 0"
    )
    assert bag(result, "doc_id") == bag(unruly, "doc_id")
    with pytest.raises(ValueError, match="Templates"):
        scan_licenses(unruly, {})
