"""Spark session setup and concurrent job submission. None of these settings affect results."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Most models are too small to saturate a cluster, so several are processed concurrently.
CONCURRENT_MODELS = 8

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split partitions skewed by a hot party or contract key, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression makes wide models slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run executes many similar queries, which can reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Streaming queries keep state for every event counted, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    # Even a small table has a file for each of many dates. Avoid writing them all in one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ledgerloom").config(map=COMMON_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


class ModelPool(ThreadPoolExecutor):
    """Thread pool for processing models. Jobs inherit the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession):
        super().__init__(CONCURRENT_MODELS)
        self._spark = spark

    def submit(self, fn: Callable[..., Result], /, *args: object) -> Future[Result]:
        # Create a wrapper per call, because threads sharing a wrapper share its local properties.
        return super().submit(inheritable_thread_target(self._spark)(fn), *args)
