"""SparkSession builders tuned for these jobs.

Results do not depend on these settings, so the library also works with an externally created session.
"""

from pyspark.sql import SparkSession

_PACKAGE = "org.apache.spark.sql.execution.streaming"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Data can be heavily skewed by file, customer or order id. Split skewed join partitions
    # even if that requires an extra shuffle afterwards.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state is never evicted, so it must be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load plans the same few dozen stages for every micro-batch: cache their generated code, and
    # do not record a Python call site for each expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local files are cheap to open and list, so split small inputs too, write row groups small enough
# to allow that, and list files on the driver. Without its native library, Hadoop spawns a
# process for each file it creates, so checksum files are disabled.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000000",
    "spark.hadoop.parquet.block.size": str(2**20),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": f"{_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with `SETTINGS` applied. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def local_session_builder(
    app_name: str, cores: int, memory: str = "8g"
) -> SparkSession.Builder:
    """Return a builder for local runs. Failed tasks are retried, as on a cluster."""
    resources = {"spark.driver.memory": memory, "spark.sql.shuffle.partitions": cores}
    return (
        session_builder(app_name)
        .master(f"local[{cores},2]")
        .config(map=LOCAL_SETTINGS | resources)
    )
