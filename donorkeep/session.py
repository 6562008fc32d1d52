"""SparkSession setup with defaults tuned for this package's jobs."""

import os

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "donorkeep",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Concurrent steps use separate scheduler pools so that short jobs do not queue behind long ones.
    "spark.scheduler.mode": "FAIR",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These tables compress well, so even a few megabytes are worth splitting into several partitions.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Folds and micro-batches rerun the same plans, so keep their compiled code in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs about a dozen JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Loopback TCP adds 40 ms to the end of every Python task, which is half of a boosting pass. Unix domain socket paths
# have a length limit, so this is opt-in on clusters, where temporary directories may be deeply nested.
LOCAL_DEFAULTS = DEFAULTS | {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def start_session() -> SparkSession:
    """Get or create a SparkSession. Settings from ``spark-submit`` or the cluster override ``DEFAULTS``."""
    SparkContext._ensure_initialized()
    conf = SparkConf()
    is_local = conf.get("spark.master", "local").split("[")[0] == "local"
    for key, value in (LOCAL_DEFAULTS if is_local else DEFAULTS).items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
