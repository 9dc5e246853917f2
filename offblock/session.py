"""SparkSession setup with the recommended settings for this package's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column is slow on wide feature projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster there.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep state on disk rather than on the heap, since no watermark can evict it.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "offblock", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Sizing (master, memory, partitions) is left to the cluster.

    The jobs work in any session; the recommended settings do not affect results.
    """
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
