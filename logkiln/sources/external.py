"""Mirrors of the request table and the marts in an external database."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, substring, to_date

from logkiln.runtime import cached, collect_distinct_periods
from logkiln.schemas import KEY_COLUMNS, STORED_SCHEMA, STORED_COLUMNS, schema_of
from logkiln.settings import JdbcSettings
from logkiln.sources.jdbc import Database, RowCountMismatchError, with_retries
from logkiln.sources.tables import TableSpec, validate_identifier

_PREFIX_DIGITS = 4
_HASH_PREFIXES = 16**_PREFIX_DIGITS


class ExternalTable:
    """The external request table, with primary key ``(line_hash, ts)`` and an index on ``ts``.

    Each connection reads or writes a separate key range in key order, to avoid contention on
    index pages.
    """

    def __init__(self, spark: SparkSession, settings: JdbcSettings) -> None:
        self._database = Database(spark, settings)
        self._name = validate_identifier(settings.table)

    def create_if_absent(self) -> None:
        self._database.create_if_absent(
            self._name, STORED_COLUMNS, KEY_COLUMNS, index="ts"
        )

    def delete_days(self, days: Iterable[dt.date]) -> None:
        for day in days:
            day_predicate = _ts_range_predicate(f"{day} 00:00:00", f"{day} 23:59:59")
            self._database.execute(f"DELETE FROM {self._name} WHERE {day_predicate}")

    def read(self) -> DataFrame:
        return self._database.read(
            self._name,
            STORED_SCHEMA,
            _hash_range_predicates(self._database.connections),
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows whose key is not yet in the table. ``df`` must be deduplicated by key.

        Existing keys are fetched per day, so one old row does not force a scan of all days since.
        If a retried task violates the primary key, the next attempt inserts the remaining rows.
        """
        with cached(df.select(*STORED_COLUMNS)) as pending_df:
            min_max_exprs = (
                agg_func("ts").cast("string") for agg_func in (F.min, F.max)
            )
            daily_bounds = (
                pending_df.groupBy(to_date("ts").cast("string"))
                .agg(*min_max_exprs)
                .collect()
            )
            predicates = [
                _ts_range_predicate(min_ts, max_ts)
                for _, min_ts, max_ts in daily_bounds
            ]

            def insert_new_rows() -> None:
                existing_keys = self._database.read(
                    self._name, STORED_SCHEMA, predicates
                ).select(*KEY_COLUMNS)
                coalesced_keys = existing_keys.coalesce(self._database.connections)
                self._insert(
                    pending_df.join(coalesced_keys, list(KEY_COLUMNS), "left_anti")
                )

            if predicates:
                with_retries(insert_new_rows, self._name)

    def _insert(self, df: DataFrame) -> None:
        num_connections = self._database.connections
        hash_prefix = conv(substring("line_hash", 1, _PREFIX_DIGITS), 16, 10).try_cast(
            "int"
        )
        partition_id = (hash_prefix / _HASH_PREFIXES * num_connections).cast("int")
        partitioned_df = df.repartitionById(num_connections, partition_id)
        self._database.append(
            self._name, partitioned_df.sortWithinPartitions(*KEY_COLUMNS)
        )


class ExternalMart:
    """The external mirror of a mart, created if it does not exist.

    New rows are loaded into a staging table and moved to the target in one transaction, so
    readers never see a partial update.
    """

    def __init__(
        self, spark: SparkSession, settings: JdbcSettings, spec: TableSpec
    ) -> None:
        self._database = Database(spark, settings)
        self._spec = spec
        self._incoming = f"{spec.name}_incoming"
        (self._day,) = spec.partition_by
        self._database.create_if_absent(spec.name, spec.schema.names, index=self._day)
        self._database.create_if_absent(self._incoming, spec.schema.names)

    def read(self, days: Iterable[dt.date | str] | None = None) -> DataFrame:
        """Read the rows for the given days, or the whole mart if ``days`` is None."""
        if days is None:
            days_query = f"(SELECT DISTINCT {self._day} FROM {self._spec.name}) held"
            days = collect_distinct_periods(
                self._database.read(days_query, schema_of(self._day), ["1 = 1"]),
                self._day,
            )
        predicates = [self._on_days([day]) for day in days]
        df = self._database.read(self._spec.name, self._spec.schema, predicates)
        return df.coalesce(self._database.connections)

    def replace(self, df: DataFrame, days: Collection[dt.date] | None = None) -> None:
        """Overwrite the given days with ``df``, or the whole mart if ``days`` is None."""
        table = self._spec.name
        columns = ", ".join(self._spec.schema.names)
        expected_count = df.count()

        def load_staging_table() -> None:
            self._database.execute(f"DELETE FROM {self._incoming}")
            self._database.append(
                self._incoming, df.coalesce(self._database.connections)
            )
            if (actual_count := self._database.count(self._incoming)) != expected_count:
                raise RowCountMismatchError(
                    f"{self._incoming} got {actual_count} rows, not {expected_count}"
                )

        with_retries(load_staging_table, table)
        self._database.execute(
            f"DELETE FROM {table} WHERE {'1 = 1' if days is None else self._on_days(days)}",
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {self._incoming}",
            f"DELETE FROM {self._incoming}",
        )

    def _on_days(self, days: Collection[dt.date | str]) -> str:
        day_literals = ", ".join(f"'{day}'" for day in days)
        return f"{self._day} IN ({day_literals})" if days else "1 = 0"


def _ts_range_predicate(min_ts: str, max_ts: str) -> str:
    return f"ts BETWEEN '{min_ts}' AND '{max_ts}'"


def _hash_range_predicates(num_ranges: int) -> list[str]:
    """Build predicates that split the hash space evenly.

    The first and last ranges are unbounded, so every hash is covered.
    """
    bounds = [
        f"'{i * _HASH_PREFIXES // num_ranges:0{_PREFIX_DIGITS}x}'"
        for i in range(1, num_ranges)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"line_hash >= {low} AND line_hash < {high}" for low, high in pairwise(bounds)
    ]
    return [f"line_hash < {bounds[0]}", *inner_ranges, f"line_hash >= {bounds[-1]}"]
