"""Spark session setup for the CLI. The library itself works with any session."""

import os

from pyspark.sql import SparkSession

HEADLESS_CONF = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}

# In local mode, much of a job's time goes into query planning and code generation. These settings
# cache generated classes for the whole job and disable Python stack capture for every column.
FAST_PLANNING_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(cores: int, memory: str = "8g", **settings: str) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    sizing_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.appName("meterworks").master(f"local[{cores}]")
    return builder.config(
        map=HEADLESS_CONF | FAST_PLANNING_CONF | sizing_conf | settings
    ).getOrCreate()


def get_or_create_session() -> SparkSession:
    """Return the active session, falling back to the ``spark-submit`` config, then local mode."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # spark-submit starts the JVM first and passes its gateway port to Python in this variable.
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.config(map=HEADLESS_CONF).getOrCreate()
    return local_session(os.cpu_count() or 1)
