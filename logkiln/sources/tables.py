"""Parquet tables in the Spark catalog, modified only through Spark SQL table commands."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat_ws, lit
from pyspark.sql.types import StructType

from logkiln.functions.clock import is_in_periods
from logkiln.operators.keys import join_null_safe
from logkiln.runtime import (
    collect_distinct_periods,
    rebalance_for_write,
    tune_for_skewed_files,
)

# Small row groups let a file be split across tasks. Dictionary encoding is disabled for hashes
# because their values never repeat.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "100000",
    "parquet.enable.dictionary#line_hash": "false",
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_OVERWRITE_MODE = "partitionOverwriteMode"
# If either setting is enabled, Spark ignores per-statement table options.
_LEGACY_SETTINGS = (
    "spark.sql.legacy.extraOptionsBehavior.enabled",
    "spark.sql.legacy.readFileSourceTableCacheIgnoreOptions",
)

# Identifies a leaf partition: one value per partition column, as it appears in the path.
PartitionValues = tuple[str, ...]


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a valid unquoted SQL identifier, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a plain SQL name of letters, digits and underscores"
        )
    return name


class IncompatibleTableError(Exception):
    """Raised when an existing table's definition makes it unsafe to write to."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Partitions are replaced and dropped by the first partition column.

    If ``location`` is not set, the table is stored under its database's directory.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    location: str | None = None

    @property
    def columns(self) -> list[str]:
        """Column names in catalog order, with partition columns last."""
        data_columns = [
            name for name in self.schema.names if name not in self.partition_by
        ]
        return [*data_columns, *self.partition_by]


class Table:
    """A catalog table, created if it does not exist. Writes resolve columns by name.

    A table created elsewhere may have a different column order. If its format, columns or
    partitioning differ, the constructor raises ``IncompatibleTableError`` before any write.

    Spark commits a write only after all its tasks succeed, so executor loss only causes a retry.
    There is no locking, so concurrent writers are not supported.

    Writes rebalance the data into a few well-sized files. Disable ``rebalance`` if the input is
    already partitioned to match the desired output files.
    """

    def __init__(self, spark: SparkSession, database: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"{validate_identifier(database)}.{validate_identifier(spec.name)}"
        self._write_options = ""
        if spark.catalog.tableExists(self.name):
            self._check_layout()
            self._write_options = self._options_to_keep_other_partitions()
        else:
            self._create()

    @property
    def location(self) -> str:
        return self._description["location"]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Refresh the table and read the given partitions (default: all)."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        return df.filter(is_in_periods(self.spec.partition_by[0], partitions))

    def partitions(self) -> set[str]:
        """Return the first partition column's values as strings, using only catalog metadata."""
        return {leaf[0] for leaf in self.folders()}

    def folders(self, partitions: Collection | None = None) -> set[PartitionValues]:
        """List leaf partitions under ``partitions`` (default: all), using only catalog metadata."""
        if partitions is None:
            return self._list_folders()
        # Streams request one partition per micro-batch, so avoid listing all the earlier ones.
        requested_values = {str(value) for value in partitions}
        leaf_partitions = self._list_folders(
            under=tuple(requested_values) if len(requested_values) == 1 else ()
        )
        return {leaf for leaf in leaf_partitions if leaf[0] in requested_values}

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        self._insert(self._arranged(df, rebalance), overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        if self.spec.partition_by:
            self.replace(self.partitions(), df)
        else:
            self._insert(self._arranged(df), overwrite=True)

    def replace(
        self, partitions: Collection, df: DataFrame, rebalance: bool = True
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Existing rows remain until the write commits."""
        self.replace_folders(self.folders(partitions), df, rebalance)

    def replace_folders(
        self,
        leaf_partitions: Collection[PartitionValues],
        df: DataFrame,
        rebalance: bool = True,
    ) -> None:
        """Like ``replace``, but for individual leaf partitions.

        Dynamic overwrite skips partitions that receive no rows, so those are dropped afterwards.
        """
        df = self._arranged(df, rebalance)
        if leaf_partitions:
            observation = Observation()
            paths_metric = collect_set(_partition_path_column(self.spec)).alias(
                "filled"
            )
            self._insert(df.observe(observation, paths_metric), overwrite=True)
            written_paths = set(observation.get["filled"])
            self.drop_folders(
                [
                    leaf
                    for leaf in leaf_partitions
                    if "/".join(leaf) not in written_paths
                ]
            )
        else:
            self._insert(df, overwrite=True)

    def upsert(
        self,
        partitions: Collection,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        superseded: DataFrame | None = None,
    ) -> None:
        """Upsert ``updates_df`` on ``key_columns`` by rewriting ``partitions``.

        If given, ``superseded`` supplies the keys to delete instead of those in ``updates_df``.
        """
        delete_keys_df = (updates_df if superseded is None else superseded).select(
            *key_columns
        )
        unchanged_df = join_null_safe(
            self.read(partitions), delete_keys_df, key_columns, "left_anti"
        )
        self.replace(
            partitions, unchanged_df.unionByName(updates_df.select(*self.spec.columns))
        )

    def drop(self, partitions: Collection) -> None:
        """Drop only the given partitions, ignoring any that do not exist."""
        self.drop_folders(self.folders(partitions))

    def drop_folders(self, leaf_partitions: Collection[PartitionValues]) -> None:
        """Like ``drop``, but for individual leaf partitions.

        External tables keep a dropped partition's files, so its rows would reappear on the next
        write to that partition. To prevent this, such partitions are truncated first.
        """
        if leaf_partitions and self._description["type"] == "EXTERNAL":
            nulls = ", ".join(
                ["NULL"] * (len(self.spec.schema) - len(self.spec.partition_by))
            )
            empty_query = f"SELECT * FROM VALUES ({nulls}) WHERE false"
            for leaf in leaf_partitions:
                clause = self._clause(leaf, null=f"'{_NULL_PARTITION}'")
                self.spark.sql(f"INSERT OVERWRITE {self.name} {clause} {empty_query}")
        if leaf_partitions:
            clauses = ", ".join(map(self._clause, leaf_partitions))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def _create(self) -> None:
        spec = self.spec
        options = ", ".join(
            f"'{key}' '{value}'" for key, value in PARQUET_OPTIONS.items()
        )
        partition_columns = ", ".join(spec.partition_by)
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        location_clause = "LOCATION :folder" if spec.location else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({spec.schema.toDDL()}) USING parquet "
            f"OPTIONS ({options}, {_OVERWRITE_MODE} 'dynamic') {partition_clause} {location_clause}",
            args={"folder": spec.location},
        )

    @cached_property
    def _description(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def _check_layout(self) -> None:
        def normalize_schema(schema: StructType) -> list[str]:
            return sorted(field.simpleString().lower() for field in schema)

        metadata = self._description
        checks = {
            "format": (metadata.get("provider", metadata["type"]).lower(), "parquet"),
            "columns": (
                normalize_schema(self.spark.table(self.name).schema),
                normalize_schema(self.spec.schema),
            ),
            "partitioning": (
                tuple(metadata.get("partition_columns", ())),
                self.spec.partition_by,
            ),
        }
        for attribute, (actual, expected) in checks.items():
            if actual != expected:
                raise IncompatibleTableError(
                    f"{self.name} has the {attribute} {actual}, not {expected}"
                )

    def _options_to_keep_other_partitions(self) -> str:
        """Return the options clause that enables dynamic partition overwrite, if one is needed.

        Spark's default static mode clears every partition, not just those being written.
        """
        options = self._description.get("storage_properties", {})
        normalized_options = {key.lower(): value for key, value in options.items()}
        mode = normalized_options.get(_OVERWRITE_MODE.lower(), "").lower()
        if mode == "dynamic" or not self.spec.partition_by:
            return ""
        if mode or any(
            self.spark.conf.get(key).lower() == "true" for key in _LEGACY_SETTINGS
        ):
            raise IncompatibleTableError(
                f"{self.name} needs {_OVERWRITE_MODE} set to 'dynamic'"
            )
        return f"WITH ('{_OVERWRITE_MODE}' = 'dynamic')"

    def _arranged(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        df = df.select(*self.spec.columns)
        return rebalance_for_write(df, *self.spec.partition_by) if rebalance else df

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        target = (
            f"{'OVERWRITE' if overwrite else 'INTO'} {self.name} {self._write_options}"
        )
        with (
            tune_for_skewed_files(df.sparkSession)
            if self.spec.partition_by
            else nullcontext()
        ):
            df.sparkSession.sql(
                f"INSERT {target} BY NAME SELECT * FROM {{rows}}", rows=df
            )

    def _list_folders(self, under: PartitionValues = ()) -> set[PartitionValues]:
        partition_clause = self._clause(under) if under else ""
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {partition_clause}"
        ).collect()
        return {
            tuple(part.partition("=")[2] for part in path.split("/"))
            for (path,) in rows
        }

    def _clause(self, partition_values: PartitionValues, null: str = "NULL") -> str:
        literals = (
            null if value == _NULL_PARTITION else f"'{value}'"
            for value in partition_values
        )
        assignments = map("{} = {}".format, self.spec.partition_by, literals)
        return f"PARTITION ({', '.join(assignments)})"


def collect_partitions(df: DataFrame, spec: TableSpec) -> set[PartitionValues]:
    """Return the leaf partitions that ``df`` would be written to."""
    return {
        tuple(path.split("/"))
        for path in collect_distinct_periods(df, _partition_path_column(spec))
    }


def partition_predicate(
    spec: TableSpec, leaf_partitions: Collection[PartitionValues]
) -> Column:
    """Build a predicate on partition columns only, so scans prune all other partitions."""
    return _partition_path_column(spec).isin(
        ["/".join(leaf) for leaf in leaf_partitions]
    )


def _partition_path_column(spec: TableSpec) -> Column:
    string_columns = (col(name).cast("string") for name in spec.partition_by)
    return concat_ws(
        "/", *(coalesce(column, lit(_NULL_PARTITION)) for column in string_columns)
    )
