"""Build a SparkSession tuned for these jobs.

Results do not depend on this configuration, but custom sessions should also enable the adaptive
query execution (AQE) settings to handle skewed keys.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Joins between growing tables rely on AQE to split skewed partitions. An extra shuffle
    # afterwards is cheaper than a straggler task that processes a third of the rows.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches for a few hundred areas and units fit in memory, so avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("shoalbook").config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
