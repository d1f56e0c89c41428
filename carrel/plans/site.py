"""Site configuration and snapshot loading shared by the scheduled jobs."""

from datetime import datetime

from pyspark.sql import SparkSession

from carrel.jobs.log_load import EventLogStore
from carrel.session import apply_default_config
from carrel.sources.tables import Tables

# Timestamp of the current snapshot, used as the default reference time for date-dependent jobs.
AS_OF = datetime(2025, 1, 15, 12)

# Vendor import file currently under review.
IMPORT_FILE = "load_07.mrc"

# Material types that are never contributed to the external network.
EXCLUDED_MATERIAL_TYPES = (5, 6, 17, 21, 22)

# Spark config key for the path of an event log store to read instead of the snapshot's two log tables.
LOG_CONFIG_KEY = "spark.carrel.log"


def load_snapshot(spark: SparkSession, folder: str) -> Tables:
    """Load a snapshot for reporting. Each table is validated against its schema on first access."""
    tables = Tables.from_parquet(apply_default_config(spark), folder)
    log_path = spark.conf.get(LOG_CONFIG_KEY, None)
    return EventLogStore(spark, log_path).serve(tables) if log_path else tables
