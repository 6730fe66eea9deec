"""SparkSession factory with the library's recommended settings. Any other session works too."""

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run executes dozens of short queries, and streaming repeats them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ui.explainMode": "simple",
    # Streaming state includes every name and attempt, so it is too large for the JVM heap.
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, preserving the deployment's master and SQL settings."""
    builder = SparkSession.builder.appName("linklake").config(
        map=_STARTUP_CONFIG | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
