"""A Spark session tuned for the warehouse jobs. The jobs run in any other session as well."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Raw text compresses well and is costly to parse, so even small tables gain from partitioning.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The jobs share most of their generated code. Reuse the codegen cache to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Memory settings for local mode. Clusters supply their own.
_LOCAL_SPARK_CONF = {
    # Parallel GC favours throughput, which suits batch jobs.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
    # Each sort and hash table in a task zeroes at least one memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` to use the one passed to ``spark-submit``."""
    base_conf = _DEFAULT_SPARK_CONF | (
        _LOCAL_SPARK_CONF if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("bankmart").config(
        map={**base_conf, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
