"""Spark session setup tuned for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Read once, when the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs write a checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations generate identical code; cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a call site for every column costs a dozen calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster's own configuration overrides.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state retains every id seen; use RocksDB so it need not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Small Arrow batches limit Python worker memory and let processing overlap with the scan.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Building ICU case-mapping tables takes seconds per JVM; built-in lowercasing avoids this.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    app_name: str = "castnet", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `settings` take precedence over all other configuration."""
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    active_conf = SparkContext.getOrCreate(conf).getConf()
    defaults = {
        key: value
        for key, value in SQL_DEFAULTS.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()
