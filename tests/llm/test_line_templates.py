import re
from collections import Counter, defaultdict
from itertools import combinations

from logkiln.llm import queries
from logkiln.llm.line_templates import drop_recurring_lines, find_recurring_templates
from tests.llm import corpora
from tests.llm.corpora import prose
from tests.support import bag


def enumerate_templates(line):
    """Yield an explicit template for each allowed combination of masked fields in the line."""
    tokens = [
        "<*>" if re.search("[0-9]", t) else t
        for t in re.findall(r"\S+", line, re.ASCII)
    ]
    rest = tokens[2:]
    fields = [
        tuple(rest[len(rest) * n // 5 : len(rest) * (n + 1) // 5]) for n in range(5)
    ]
    for count in range(min(max(len(tokens) - 4, 0), 2) + 1 if tokens else 0):
        for masked_indices in combinations(range(5), count):
            template_fields = (
                None if n in masked_indices else field for n, field in enumerate(fields)
            )
            yield len(tokens), *tokens[:2], *template_fields


def brute_force(rows):
    docs_by_template = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            for template in enumerate_templates(line):
                docs_by_template[template].add((row["doc_id"], row["text"]))
    for row in rows:
        lines = (row["text"] or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if all(len(docs_by_template[t]) < 3 for t in enumerate_templates(line))
        ]
        yield row["doc_id"], row["text"] and "\n".join(retained_lines), len(
            lines
        ) - len(retained_lines)


def clean_texts(spark, texts, **options):
    result = drop_recurring_lines(
        corpora.make_documents_df(spark, corpora.make_documents(texts)), **options
    )
    return [row.text for row in result.orderBy("doc_id").collect()]


def test_query_matches_brute_force(spark, corpus_dir):
    expected = Counter(brute_force(corpora.read(corpus_dir)))
    assert bag(queries.without_boilerplate(spark, corpus_dir)) == expected


def test_drops_boilerplate_with_variable_fields_and_preserves_prose(spark):
    posts = [("ann", "Monday"), ("bo", "Friday"), ("cy", "Sunday")]
    texts = [
        f"Page {n} of 12\n{prose(n)}\n\n  Posted by {name} on {day} at 9:0{n}am\r\nThe end, {name}."
        for n, (name, day) in enumerate(posts)
    ]
    expected = [f"{prose(n)}\n\nThe end, {name}." for n, (name, _) in enumerate(posts)]
    assert clean_texts(spark, texts) == expected
    assert clean_texts(spark, texts, min_documents=4) == texts


def test_recurring_templates_are_reported_with_wildcards(spark):
    posts = [("ann", "Monday"), ("bo", "Friday"), ("cy", "Sunday")]
    texts = [
        f"Page {n}\nPosted by {name} on {day} night"
        for n, (name, day) in enumerate(posts)
    ]
    templates = find_recurring_templates(
        corpora.make_documents_df(
            spark, corpora.make_documents([*texts, "Page 9", None])
        )
    )
    assert sorted(templates.collect()) == [
        ("Page <*>", 4),
        ("Posted by <*> on <*> night", 3),
    ]


def test_lines_with_different_prefix_or_length_are_counted_separately(spark):
    texts = [
        "Read our terms of use here",
        "See our terms of use here",
        "Read our terms of use",
    ]
    assert clean_texts(spark, texts, min_documents=2) == texts


def test_recurrence_uses_document_frequency(spark):
    repeated_in_one_doc = "\n".join(["chorus of the song"] * 5)
    many_lines = "\n".join(["Menu"] * 20_000)
    texts = [repeated_in_one_doc, "Menu", many_lines, "Menu\nkept"]
    assert clean_texts(spark, texts) == [repeated_in_one_doc, "", "", "kept"]


def test_preserves_rows_and_other_columns_on_dirty_input(unruly):
    result = drop_recurring_lines(unruly.withColumnRenamed("dropped", "dropped_lines"))
    actual = result.selectExpr("doc_id", "text", "size(dropped_lines)")
    assert bag(actual) == Counter(brute_force(corpora.documents_with_invalid_ids()))
    assert bag(result.drop("text", "dropped_lines")) == bag(
        unruly.drop("text", "dropped")
    )
