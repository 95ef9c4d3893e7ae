"""SparkSession creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static config that cannot be changed after the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Each load or batch runs more plans than the default codegen cache holds, and the next one reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default, this type has column statistics, so timestamp filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``DEFAULT_CONFIG`` applies unless overridden by ``config`` or ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("readmeter")
        .config(map={**STARTUP_CONFIG, **(config or {})})
        .getOrCreate()
    )
    for key, value in unset(spark, DEFAULT_CONFIG).items():
        spark.conf.set(key, value)
    return spark


def unset(spark: SparkSession, config: Mapping[str, str]) -> dict[str, str]:
    """Return the entries of ``config`` whose keys are not explicitly set on the session."""
    return {
        key: value for key, value in config.items() if spark.conf.get(key, None) is None
    }


@contextmanager
def override_config(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in config}
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
