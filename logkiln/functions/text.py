"""String helpers for cases where Spark's built-in functions have slightly different semantics."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    java_method,
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    when,
)

# The Unicode Combining Diacritical Marks block.
_ACCENTS_PATTERN = r"[\u0300-\u036f]+"
# Unicode decomposition and case folding, from the ICU library bundled with Spark.
_DECOMPOSE = ("com.ibm.icu.text.Normalizer", "decompose", False)
_FOLD_CASE = ("com.ibm.icu.lang.UCharacter", "foldCase", True)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def byte_substring(text: Column, offset: Column | int, length: int) -> Column:
    """Extract a substring by byte offset, avoiding the scan that character offsets require."""
    return substring(text.cast("binary"), offset + 1, length).cast("string")


def parse_unsigned(text: Column) -> Column:
    """Parse a string starting with a digit as bigint. Return null on invalid input or overflow."""
    return when((text >= "0") & (text < ":"), text.try_cast("bigint"))


def is_word(text: Column) -> Column:
    """Test whether a token already split on spaces is non-empty and has no other whitespace."""
    return (text != "") & ~greatest(*map(text.contains, "\t\n\v\f\r"))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def fold_case_and_accents(text: Column) -> Column:
    """Normalize a string by stripping precomposed and combining accents and folding case.

    A case- and accent-insensitive collation would also equate different whitespace characters and
    ignore control characters, and grouping by one is several times slower.
    """

    def call_java(
        class_name: str, method: str, option: bool, argument: Column
    ) -> Column:
        return java_method(lit(class_name), lit(method), argument, lit(option))

    unaccented = regexp_replace(call_java(*_DECOMPOSE, text), _ACCENTS_PATTERN, "")
    return when(text.isNotNull(), call_java(*_FOLD_CASE, unaccented))
