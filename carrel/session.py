"""Recommended Spark session configuration. The library's results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings, which cannot be changed after the session starts.
_STARTUP_CONFIG = {
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A few reports, or one feed batch, would overflow the default 100-entry codegen cache and force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above 2,000 shuffle partitions Spark tracks only average block sizes, which would hide skewed keys.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Spark regenerates the plan description after every stage, which is slow in the more verbose explain modes.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_DEFAULT_CONFIG = {
    # Split skewed join partitions even if that requires an extra shuffle; see carrel.operators.joins.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark measures skew in compressed bytes, and a hot key's rows compress to about five bytes each. With the
    # default thresholds, one task would join 50 million such rows before its partition was split.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Spark estimates table size from compressed files, so the default 10 MB threshold could broadcast millions of ids.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    # JVM case mappings also handle Unicode, and avoid the seconds ICU takes to initialize on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    app_name: str = "carrel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and shared directory are set through ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return apply_default_config(builder.getOrCreate())


def apply_default_config(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a running session without overriding explicitly set values."""
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str | None) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit. A ``value`` of ``None`` skips the override."""
    previous_value = spark.conf.get(name, None)
    if value is not None:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
