"""Snapshot I/O. A snapshot is a directory with one ``<table>.parquet`` dataset per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logkiln import schemas
from logkiln.runtime import new_scratch_path, rebalance_for_write
from logkiln.sources.tables import PARQUET_OPTIONS, Table, TableSpec
from logkiln.sources.warehouse import BUILTIN_TABLES


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table_name))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "access_lines", schemas.LINES_SCHEMA)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "staged_rows", schemas.STAGED_SCHEMA)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "stg_access_log", schemas.STORED_SCHEMA)


def read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "run_audit", schemas.AUDIT_SCHEMA)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "ip_labels", schemas.LABELS_SCHEMA)


def register_requests(spark: SparkSession, data_dir: str) -> str:
    """Register the snapshot's requests as a temporary view and return the view name.

    The view references the directory rather than individual files, so it picks up new files.
    """
    view_name = "snapshot_requests"
    escaped_path = table_path(data_dir, "stg_access_log").replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS SELECT * FROM parquet.`{escaped_path}`"
    )
    return view_name


def publish(
    df: DataFrame, table_name: str, database: str | None, *partition_by: str
) -> DataFrame:
    """Overwrite a table in ``database`` with ``df`` and read the result back.

    Built-in warehouse tables use their predefined spec. If no ``database`` is given, the data is
    written to a new directory in the shared scratch space.
    """
    spark = df.sparkSession
    if database:
        default_spec = TableSpec(table_name, df.schema.toNullable(), partition_by)
        target = Table(spark, database, BUILTIN_TABLES.get(table_name, default_spec))
        target.overwrite(df)
        return target.read().select(*df.columns)
    output_dir = new_scratch_path(spark, "output")
    writer = rebalance_for_write(df, *partition_by).write.options(**PARQUET_OPTIONS)
    writer.partitionBy(*partition_by).parquet(table_path(output_dir, table_name))
    return _read_table(spark, output_dir, table_name, df.schema).select(*df.columns)
