"""Spark session builder tuned for these jobs. They also run on any other session."""

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles hundreds of codegen classes. These let later dates and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Without Hadoop's native library, each local file and its checksum file spawn a chmod process
# apiece. These settings disable checksum files and reduce process launch overhead.
_LOCAL_CONFIG = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.buffer.pageSize": "4m",
    "spark.driver.memory": "4g",
    "spark.log.level": "ERROR",
}


def session_builder(local_cores: int | None = None) -> SparkSession.Builder:
    """Return a builder for local mode if ``local_cores`` is set, or for the configured master."""
    builder = SparkSession.builder.appName("logkiln").config(map=_COMMON_CONFIG)
    if local_cores is None:
        return builder
    return builder.master(f"local[{local_cores}]").config(
        map={**_LOCAL_CONFIG, "spark.sql.shuffle.partitions": local_cores}
    )
