"""SparkSession factories. Jobs accept any session and do not modify its configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_job_session(app_name: str = "shelfline") -> SparkSession:
    """Create a session that takes its master, resources and directories from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS).getOrCreate()


def create_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local session sized for tables of up to tens of millions of rows."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": (
            f"-Xms{memory} -XX:+UseParallelGC "
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
        "spark.sql.shuffle.partitions": "8",
        # Sales compress so well that a file of a few megabytes is worth splitting across tasks.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("shelfline")
    return builder.config(
        map={**_SETTINGS, **local_settings, **(overrides or {})}
    ).getOrCreate()
