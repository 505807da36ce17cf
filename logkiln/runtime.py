"""Spark session helpers: shared scratch space, checkpointing and parallelism."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Partitioning by status or day yields a few large files and many small ones. By default, Spark
# assigns each file a 4 MB open cost, which packs all the large files into one task, and coalesces
# partitions so that a single task writes all the small files.
_SKEWED_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
# With fewer shuffle partitions, several large output partitions would often hash to the same one.
_MIN_FOLDER_PARTITIONS = 64

_TARGET_WRITE_TASKS = 16
_MIN_WRITE_PARTITION_BYTES = 1024 * 1024
_MAX_WRITE_PARTITION_BYTES = 64 * 1024 * 1024
_MAX_COPY_SPLIT_BYTES = 32 * 1024 * 1024


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logkiln-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    root = get_scratch_root(rows.sparkSession)
    checkpoint_dir = urlsplit(sc.getCheckpointDir() or "").path
    if not f"{checkpoint_dir}/".startswith(f"{urlsplit(root).path}/"):
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def written_out(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet to truncate lineage and get accurate size statistics.

    A checkpoint keeps its plan's size estimate, which is squared by each round of self-joins.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _session_defaults(
    spark: SparkSession, values: Mapping[str, str | int]
) -> AbstractContextManager:
    """Like ``session_settings``, but skip keys that are already set on the session."""
    defaults = {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }
    return session_settings(spark, defaults)


def tune_for_skewed_files(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune the session for skewed file sizes."""
    return _session_defaults(spark, _SKEWED_FILE_SETTINGS)


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the input split size for copying Parquet into partitions without a shuffle.

    Each task sorts its input by partition. Once decompressed, a default 128 MB split would spill.
    """
    return _session_defaults(
        spark, {"spark.sql.files.maxPartitionBytes": _MAX_COPY_SPLIT_BYTES}
    )


def tune_for_skewed_write(
    spark: SparkSession, shuffle_bytes: int
) -> AbstractContextManager:
    """Size AQE partitions from the estimated shuffle size to split a hot partition across tasks.

    By default, Spark only splits partitions over 64 MB, so a smaller write would wait on one task.
    """
    target_bytes = min(
        max(shuffle_bytes // _TARGET_WRITE_TASKS, _MIN_WRITE_PARTITION_BYTES),
        _MAX_WRITE_PARTITION_BYTES,
    )
    return _session_defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes}
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs with separate output locations concurrently and return their results.

    This keeps the cluster busy while a job commits or waits on a straggler task. All jobs finish
    before any failure is raised, so none is still writing when a retry begins.
    """
    with tune_for_skewed_files(spark), ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rebalance_for_write(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows before a write to avoid small files and split skewed partitions."""
    if not partition_columns:
        return rows.hint("rebalance")
    num_partitions = max(shuffle_partitions(rows.sparkSession), _MIN_FOLDER_PARTITIONS)
    return rows.hint("rebalance", num_partitions, *partition_columns)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has so few partitions that most cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def collect_distinct_periods(rows: DataFrame, period: Column | str) -> list:
    """Collect the distinct days or hours in ``rows``, used to limit what is read and rewritten."""
    return [value for (value,) in rows.select(period).distinct().collect()]


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
