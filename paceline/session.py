"""SparkSession builders with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let window functions hold a whole recording in memory instead of in a spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    # Samples compress to about two bytes each, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Streaming state never expires, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming and model jobs repeatedly run the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Precedence is `settings`, then `spark-submit`, then the defaults."""
    overrides = list((settings or {}).items())
    # The launch configuration is only available once the JVM is running.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for name, value in _DEFAULTS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).appName("paceline").getOrCreate()


def local_session(
    cores: int, memory: str = "6g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": (
                "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
            "spark.buffer.pageSize": "2m",
            # The PySpark launcher enables the progress bar, so it needs an explicit override.
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": str(cores),
            **(settings or {}),
        }
    )
