"""Mine log templates from lines that fail to parse.

Lines are tokenised and grouped by a structural signature (``outline``): their sequence of words,
quoted strings and bracketed strings. A group that mixes several log sources is split by its
frequent words. Tokens shared by nearly all lines of a group are kept in the template, and other
positions become ``<*>``. Digit sequences are always masked as ``#``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from logkiln.runtime import written_out

_QUOTED_PATTERN = r'"[^"]*+"'
_BRACKETED_PATTERN = r"\[[^\[\]]*+\]"
_WORD_PATTERN = r'[^\s"\[]++'
_TOKEN_PATTERN = rf"\G\s*+(?:{_QUOTED_PATTERN}|{_BRACKETED_PATTERN}|{_WORD_PATTERN}|\S)"
_WILDCARD = "<*>"
# A word is frequent at a position if it meets both support thresholds within its group.
_MIN_SUPPORT_LINES = 5
_MIN_SUPPORT_SHARE = 0.05


def _token_shape(token: Column) -> Column:
    """Mask a token's content with wildcards.

    Bracketed tokens keep their punctuation because they hold the timestamp, whose format is what
    causes a parse failure.
    """
    return (
        when(token.rlike(r"^\s*\["), regexp_replace(token, r"[#A-Za-z]++", _WILDCARD))
        .when(
            token.rlike(r'^\s*"'),
            regexp_replace(token, _QUOTED_PATTERN, f'"{_WILDCARD}"'),
        )
        .otherwise(regexp_replace(token, _WORD_PATTERN, _WILDCARD))
    )


def _token_counts(lines: DataFrame) -> DataFrame:
    tokens = lines.select("outline", posexplode("tokens").alias("position", "token"))
    return written_out(tokens.groupBy(*tokens.columns).agg(count("*").alias("lines")))


def _find_split_positions(counts: DataFrame, agreement: float) -> DataFrame:
    """Return ``(outline, position, words)`` for each group that appears to mix log sources.

    A position is a split candidate if it has frequent words but none reaches ``agreement``. A
    single candidate is treated as a variable field; with several, the group is split by the
    frequent words of the first.
    """
    line_count, total = col("lines"), col("total")
    totals = (
        counts.filter("position = 0")
        .groupBy("outline")
        .agg(F.sum(line_count).alias("total"))
    )
    candidates = (
        counts.filter(
            (line_count >= _MIN_SUPPORT_LINES) & col("token").rlike(r"^\s*\pL")
        )
        .join(totals, "outline")
        .filter(line_count >= _MIN_SUPPORT_SHARE * total)
        .groupBy("outline", "position")
        .agg(
            collect_list("token").alias("words"),
            F.max(line_count / total).alias("top_share"),
        )
        .filter(col("top_share") < agreement)
    )
    first_candidate = F.min(struct("position", "words")).alias("first")
    splits = candidates.groupBy("outline").agg(
        first_candidate, count("*").alias("positions")
    )
    return written_out(splits.filter("positions > 1").select("outline", "first.*"))


def learn_templates(unparsed: DataFrame, agreement: float = 0.9) -> DataFrame:
    """Return one row per template with its line and ``bad_time`` counts, date range and an example.

    ``agreement`` is the minimum share of a group's lines that must have a token at the same
    position for it to be kept in the template.
    """
    tokens = regexp_extract_all(
        regexp_replace("line", "[0-9]++", "#"), lit(_TOKEN_PATTERN), 0
    )
    lines = written_out(
        unparsed.withColumn("tokens", tokens).withColumn(
            "outline", md5(array_join(transform("tokens", _token_shape), "\n"))
        )
    )
    word = get("tokens", col("position"))
    split_key = when(array_contains("words", word), word).when(word.isNotNull(), "")
    refined_signature = coalesce(md5(concat("outline", split_key)), "outline")
    while not (
        splits := _find_split_positions(counts := _token_counts(lines), agreement)
    ).isEmpty():
        regrouped = lines.join(splits, "outline", "left").withColumn(
            "outline", refined_signature
        )
        lines = written_out(regrouped.select(*lines.columns))

    most_common = F.max(struct("lines", "token"))
    is_constant = most_common["lines"] >= agreement * F.sum("lines")
    text = when(is_constant, most_common["token"]).otherwise(
        _token_shape(most_common["token"])
    )
    # The collected list is bounded by the number of tokens in a single line.
    ordered_tokens = array_sort(collect_list(struct("position", "text")))["text"]
    templates = (
        counts.groupBy("outline", "position")
        .agg(text.alias("text"))
        .groupBy("outline")
        .agg(array_join(ordered_tokens, "").alias("template"))
    )

    occurrences = lines.groupBy("outline").agg(
        count("*").alias("lines"),
        count_if(col("reason") == "bad_time").alias("bad_time_lines"),
        F.min("log_date").alias("first_log_date"),
        F.max("log_date").alias("last_log_date"),
        F.min("line").alias("example"),
    )
    return occurrences.join(templates, "outline", "left").select(
        col("outline").alias("template_id"),
        coalesce("template", lit("")).alias("template"),
        *occurrences.drop("outline").columns,
    )
