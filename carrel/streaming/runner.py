"""Read tables as file streams and process their micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from carrel.jobs.log_load import EventLogStore
from carrel.sources.folders import HadoopPath
from carrel.sources.schemas import LOG_TABLES, SCHEMAS, validate_schema
from carrel.sources.tables import read_table, get_table_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a feed. By default, it processes all available data and stops.

    Set ``every`` to an interval such as ``"5 minutes"`` to keep it running. ``max_files`` caps the files per batch.
    """

    every: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamRunner:
    """Runs one feed's streaming query, reading from ``source`` and checkpointing under ``folder``.

    The source is a snapshot or, for the two log tables, an event log store. Every new file is treated as new
    rows, so source tables must be append-only. If one is overwritten, the feed fails to avoid double counting.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        trigger_config: TriggerConfig,
    ):
        self._spark = spark
        self._source = source
        self._folder = folder
        self._pace = trigger_config
        self._log = EventLogStore(spark, source)
        self._streamed: list[str] = []

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a source table as a static DataFrame."""
        return (
            self._log.table(name)
            if self._is_logged(name)
            else read_table(self._spark, self._source, name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a source table as a file stream, first validating the schema of any existing data."""
        self._streamed.append(name)
        # By default, Spark skips files that are more than a week older than the newest one.
        reader = self._spark.readStream.option("maxFileAge", "36500d")
        if self._pace.max_files is not None:
            reader = reader.option("maxFilesPerTrigger", self._pace.max_files)
        if self._is_logged(name):
            return self._log.stream(name, reader)
        path = get_table_path(self._source, name)
        hadoop_path = HadoopPath(self._spark, path)
        if hadoop_path.size():
            validate_schema(name, self._spark.read.parquet(path).schema)
        if hadoop_path.is_file():
            # File streams accept only folders and globs, so convert a single file's path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.schema(SCHEMAS[name]).parquet(path)

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[str, DataFrame], None]
    ) -> None:
        """Run the query, calling ``process_batch`` with the load name and DataFrame of each micro-batch.

        On restart, Spark replays the uncommitted batch with the same rows and load name.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            for name in self._streamed:
                self._check_not_replaced(name)
            process_batch(f"batch-{batch_id}", batch_df)

        trigger = (
            {"availableNow": True}
            if self._pace.every is None
            else {"processingTime": self._pace.every}
        )
        writer = stream_df.writeStream.foreachBatch(handle_batch).option(
            "checkpointLocation", f"{self._folder}/_progress"
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _is_logged(self, name: str) -> bool:
        return name in LOG_TABLES and bool(self._log.loads())

    def _check_not_replaced(self, name: str) -> None:
        """Detect overwrites by recording the path hash of one initial file and raising if that file disappears."""
        marker_folder = f"{self._folder}/_first_files/{name}"
        current_hashes = {
            sha256(path.encode()).hexdigest() for path in self.table(name).inputFiles()
        }
        recorded_hashes = HadoopPath(self._spark, marker_folder).names()
        if not current_hashes.issuperset(recorded_hashes):
            raise ValueError(
                f"{name} was replaced since this feed began; start it again in a new output folder"
            )
        if current_hashes and not recorded_hashes:
            HadoopPath(
                self._spark, f"{marker_folder}/{min(current_hashes)}"
            ).create_empty()
