"""Boilerplate line removal using a fixed-depth template tree, as in log parsing.

The tree follows He et al., "Drain" (2017). Tokens containing a digit are masked as ``<*>``, and
each line is routed to a leaf by its token count and leading tokens. A leaf's templates split the
remaining tokens into five fields and allow up to two to vary, so lines that differ in a name and a
weekday share a template. At least four tokens, and more than half of all tokens, stay fixed.

Drain matches each line against previously seen templates, which is order-dependent and requires a
leaf's lines to be co-located. Here each line emits all its candidate templates and an aggregation
counts them, so the result is independent of row order, partitioning and leaf size.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    getbit,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logkiln.llm.frames import (
    KeyedDocuments,
    document_key,
    integer_divide,
    materialize_for_shuffle_join,
)
from logkiln.runtime import written_out

WILDCARD = "<*>"
FIELDS = 5
MAX_VARIABLE_FIELDS = 2
MIN_FIXED_TOKENS = 4

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*"


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``(key, number, line)`` for each non-blank line."""
    exploded_lines = posexplode(split("text", "\n")).alias("number", "line")
    lines = docs.select(document_key(), "text").select("key", exploded_lines)
    return lines.filter(col("line").rlike(r"\S"))


def _tokenize_line(line: Column) -> Column:
    masked = regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    masked = when(line.rlike("[0-9]"), masked).otherwise(line)
    return regexp_extract_all(masked, lit(r"\S+"), 0)


def _split_fields(leading_tokens: int) -> list[Column]:
    """Split the ``tokens`` after the leading ones into ``FIELDS`` slices of near-equal size."""
    num_remaining = greatest(size("tokens") - leading_tokens, lit(0)).cast("long")
    bounds = [
        integer_divide(num_remaining * i, FIELDS).cast("int") for i in range(FIELDS + 1)
    ]
    return [
        F.slice("tokens", leading_tokens + start + 1, end - start)
        for start, end in pairwise(bounds)
    ]


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Tokenize each line and compute its ``leaf`` and ``fields`` hashes."""
    lines = _explode_lines(docs).withColumn("tokens", _tokenize_line(col("line")))
    width = size("tokens")
    return lines.select(
        "key",
        "number",
        width.alias("width"),
        xxhash64(width, F.slice("tokens", 1, leading_tokens)).alias("leaf"),
        array(*map(xxhash64, _split_fields(leading_tokens))).alias("fields"),
    )


def _candidate_templates(num_variable_fields: int) -> Column:
    """Build a line's templates with the given number of variable fields, as (id, ``fixed`` bitmask)."""

    def build_template(fixed_fields: tuple[int, ...]) -> Column:
        fixed_mask = lit(sum(1 << field for field in fixed_fields))
        template_id = xxhash64(
            "leaf", fixed_mask, *(col("fields")[field] for field in fixed_fields)
        )
        return struct(template_id.alias("template"), fixed_mask.alias("fixed"))

    return array(
        *map(build_template, combinations(range(FIELDS), FIELDS - num_variable_fields))
    )


def _templates() -> Column:
    """Return a line's most general templates, which subsume its more specific ones."""
    templates = _candidate_templates(0)
    for num_variable_fields in range(1, MAX_VARIABLE_FIELDS + 1):
        has_enough_tokens = col("width") >= MIN_FIXED_TOKENS + num_variable_fields
        templates = when(
            has_enough_tokens, _candidate_templates(num_variable_fields)
        ).otherwise(templates)
    return templates


def _match_recurring_templates(
    docs: DataFrame, min_documents: int, leading_tokens: int
) -> DataFrame:
    """Return one row per line and matching recurring template, with its ``documents`` count."""
    lines = written_out(_parse_lines(docs, leading_tokens))
    is_frequent = col("count") >= min_documents
    frequent_leaves = materialize_for_shuffle_join(
        lines.groupBy("leaf").count().filter(is_frequent).select("leaf")
    )
    candidates = written_out(lines.join(frequent_leaves, "leaf", "left_semi")).select(
        "key", "number", inline(_templates())
    )
    doc_counts = (
        candidates.select("template", "key").distinct().groupBy("template").count()
    )
    recurring = materialize_for_shuffle_join(
        doc_counts.filter(is_frequent).toDF("template", "documents")
    )
    return candidates.join(recurring, "template")


def find_recurring_templates(
    docs: DataFrame, min_documents: int = 3, leading_tokens: int = 2
) -> DataFrame:
    """Return readable ``(template, documents)`` rows to preview what ``drop_recurring_lines`` drops.

    A line that repeats verbatim is reported under each of its templates.
    """
    examples = (
        _match_recurring_templates(docs, min_documents, leading_tokens)
        .groupBy("template", "fixed", "documents")
        .agg(F.min(struct("key", "number")).alias("example"))
        .groupBy("example.key", "example.number")
        .agg(collect_list(struct("fixed", "documents")).alias("templates"))
    )
    lines = _explode_lines(docs).join(
        materialize_for_shuffle_join(examples), ["key", "number"]
    )
    masked_fields = [
        when(getbit("fixed", lit(i)) == 1, field).otherwise(
            array_repeat(lit(WILDCARD), size(field))
        )
        for i, field in enumerate(_split_fields(leading_tokens))
    ]
    template_text = concat_ws(" ", F.slice("tokens", 1, leading_tokens), *masked_fields)
    tokenized = lines.select(
        _tokenize_line(col("line")).alias("tokens"), inline("templates")
    )
    return tokenized.select(template_text.alias("template"), "documents").distinct()


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 3, leading_tokens: int = 2
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` documents.

    Every row is returned with its ``text`` cleaned and the zero-based numbers of the removed lines
    in ``dropped_lines``, overwriting any input column of that name. Lines are split on line feeds
    and never truncated. Blank lines and null or empty texts are preserved; a text with every line
    removed becomes empty. Rows with the same id and text count as one document, and lines that
    repeat only within one document are kept. Empty input produces empty output.

    Deduplicate first, or every copy of a heavily duplicated text is removed as boilerplate.
    """
    matches_by_doc = _match_recurring_templates(
        docs, min_documents, leading_tokens
    ).groupBy("key")
    recurring = materialize_for_shuffle_join(
        matches_by_doc.agg(sort_array(collect_set("number")).alias("dropped"))
    )
    keyed_docs = KeyedDocuments(docs)
    text = keyed_docs["text"]
    dropped = col("dropped")
    joined = keyed_docs.rows.join(recurring, "key", "left").withColumn(
        "lines", split(text, "\n")
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), dropped)
    cleaned = array_join(transform(kept_indices, lambda i: col("lines")[i]), "\n")
    return keyed_docs.restore(
        joined,
        text=when(dropped.isNull(), text).otherwise(cleaned),
        dropped_lines=coalesce(dropped, array().cast("array<int>")),
    )
