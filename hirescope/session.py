"""Spark session configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A response body can be 200 KB, so the default of 4,096 rows per batch could need a gigabyte.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache the generated code for a full refresh, so later refreshes in the session can reuse it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state holds a key for every record counted, so it would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("hirescope")
    spark = builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
    allow_duplicate_json_keys(spark)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key, so one bad offer cannot invalidate its page."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
