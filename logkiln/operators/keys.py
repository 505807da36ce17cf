"""Deduplication, merge change detection and diffs on the request key ``(line_hash, ts)``.

Staged rows are reduced per key on the map side before any shuffle or join, so each task emits a
single row even for a line with a million duplicates.
"""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lit,
    min_by,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from logkiln.functions.clock import event_date, is_in_periods
from logkiln.schemas import KEY_COLUMNS, REQUEST_FIELDS, STORED_COLUMNS

# Size of the duplicate-key Bloom filter in 64-bit words: 4 MB, enough for a few million keys.
_FILTER_WORDS = 2**19


def _first_per_key(staged: DataFrame, order_by: Column) -> DataFrame:
    """Return the first row per key. Spark applies the limit before and after the shuffle.

    ``ts`` is the leading sort key: logs are nearly sorted by time already, and files written in
    that order are smaller.
    """
    row_number = F.row_number().over(
        Window.partitionBy("ts", "line_hash").orderBy(order_by)
    )
    return (
        staged.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def get_earliest_per_key(staged: DataFrame) -> DataFrame:
    return _first_per_key(staged, asc("log_date"))


def get_latest_per_key(staged: DataFrame) -> DataFrame:
    return _first_per_key(staged, desc("log_date"))


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a definitely unique ``key`` and deduplication candidates.

    Only key hashes are shuffled. Duplicate hashes are broadcast as a Bloom filter of bounded size.
    The second result contains every row with a duplicate key, plus false positives, which increase
    as the filter fills. ``rows`` is read three times, so it should be a plain scan.
    """
    digest = xxhash64(*key)
    duplicates = rows.groupBy(digest.alias("digest")).count().filter("count > 1")
    word, mask = _bloom_word_and_mask(col("digest"))
    bloom = broadcast(
        duplicates.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )

    word, mask = _bloom_word_and_mask(digest)
    is_candidate = (col("_word") == word) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(bloom, is_candidate, "left_anti"), rows.join(
        bloom, is_candidate, "left_semi"
    )


def _bloom_word_and_mask(digest: Column) -> tuple[Column, Column]:
    """Return a hash's Bloom filter word index (from low bits) and 3-bit mask (from high bits)."""
    positions = (
        shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    first, second, third = (
        call_function("shiftleft", expr("1L"), pos) for pos in positions
    )
    return digest.bitwiseAND(_FILTER_WORDS - 1), first.bitwiseOR(second).bitwiseOR(
        third
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def deliveries(staged: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the earliest batch's row and counting copies and batches."""
    return (
        staged.groupBy(*KEY_COLUMNS)
        .agg(
            min_by(struct(*REQUEST_FIELDS), "log_date").alias("fields"),
            F.min("log_date").alias("first_log_date"),
            count("*").alias("copies"),
            size(collect_set("log_date")).cast("bigint").alias("batches"),
        )
        .select("*", "fields.*")
        .select(*STORED_COLUMNS, "first_log_date", "copies", "batches")
    )


def split_day_loads(
    staged: DataFrame, days: Collection[dt.date]
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into overwrites and appends, as if ``days`` were loaded in ascending order.

    Loading a day deletes that day's rows and then inserts the batch. A loaded day therefore keeps
    only rows from its own batch and later ones, while other days are only appended to. Returns the
    replacement rows for ``days`` and the rows for other days, both deduplicated by key.
    """
    on_loaded_day = is_in_periods("to_date(ts)", days)
    survives_overwrite = col("log_date") >= event_date()
    return (
        get_earliest_per_key(staged.filter(on_loaded_day & survives_overwrite)),
        get_earliest_per_key(staged.filter(~on_loaded_day)),
    )


def _select_key_and_payload(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(*KEY_COLUMNS, struct(*REQUEST_FIELDS).alias(name))


def detect_merge_changes(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest staged row for each new ('inserted') or changed ('updated') key."""
    action = when(col("old").isNull(), "inserted").otherwise("updated")
    return (
        _select_key_and_payload(get_latest_per_key(staged), "new")
        .join(_select_key_and_payload(stored, "old"), list(KEY_COLUMNS), "left")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(*KEY_COLUMNS, "new.*", action.alias("merge_action"))
    )


def with_merge_action(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each row of a merged table with its ``merge_action``."""
    return stored.join(
        changes.select(*KEY_COLUMNS, "merge_action"), list(KEY_COLUMNS), "left"
    ).select(
        *STORED_COLUMNS,
        coalesce("merge_action", lit("unchanged")).alias("merge_action"),
    )


def _affected_days(staged: DataFrame) -> DataFrame:
    """Return the distinct batch and event dates, broadcast since there is only one row per day."""
    days = staged.withColumn("event_date", explode(array("log_date", event_date())))
    has_batch = bool_or(col("event_date") == col("log_date"))
    return broadcast(days.groupBy("event_date").agg(has_batch.alias("has_batch")))


def differences(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between the staged batches and the request table."""
    stored_in_scope = (
        _select_key_and_payload(stored, "old")
        .select("*", event_date())
        .join(_affected_days(staged), "event_date")
    )
    new, old = col("new"), col("old")
    finding = (
        when(old.isNull(), "not_stored")
        .when(new.isNull(), when(col("has_batch"), "not_staged"))
        .when(~new.eqNullSafe(old), "changed")
    )
    changed_columns = concat_ws(
        ",", *(when(~new[name].eqNullSafe(old[name]), name) for name in REQUEST_FIELDS)
    )
    return (
        _select_key_and_payload(get_latest_per_key(staged), "new")
        .join(stored_in_scope, list(KEY_COLUMNS), "full")
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .select(
            *KEY_COLUMNS,
            "finding",
            when(col("finding") == "changed", changed_columns).alias("changed_columns"),
        )
    )


def spillover(staged: DataFrame) -> DataFrame:
    """Count each batch's rows per UTC day, and the keys that a later day's load would delete."""
    per_batch = staged.groupBy(*KEY_COLUMNS, "log_date").agg(count("*").alias("copies"))
    last_batch = F.max("log_date").over(Window.partitionBy(*KEY_COLUMNS))
    at_risk = col("has_batch") & (col("last_batch") < col("event_date"))
    return (
        per_batch.select(
            "log_date", event_date(), "copies", last_batch.alias("last_batch")
        )
        .join(_affected_days(staged), "event_date")
        .groupBy("log_date", "event_date")
        .agg(
            datediff("event_date", "log_date").alias("day_shift"),
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_lines"),
            count_if(at_risk).alias("at_risk"),
        )
    )
