"""Event log store: headers joined with attributes, validated, partitioned by month and loaded incrementally.

Each load is written to a hidden staging directory and then renamed, so batch and streaming readers see it
atomically and an interrupted job leaves earlier loads intact. Like Spark's streaming checkpoints, this requires
a file system with atomic directory renames. The log supports one writer at a time, and an event's detail rows
must reach the source no later than its header.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from carrel.functions.dates import month_label
from carrel.operators.events import filter_by_period
from carrel.operators.joins import skew_join, near
from carrel.operators.shaping import aggregate, union_by_name
from carrel.periods import Period
from carrel.sources.folders import HadoopPath, OwnedFolder
from carrel.sources.schemas import (
    EVENT_MONTH_COLUMN,
    EVENT_HEADER_COLUMNS,
    LOG_TABLES,
    SCHEMAS,
    column_names,
    conform_to_schema,
    create_empty_df,
)
from carrel.sources.tables import Tables, repartition_for_write

log = logging.getLogger(__name__)

# is_detail is false on the placeholder row of a header without attributes. Besides "loaded" and "quarantine",
# there is a "headers" destination partition, which holds a standalone copy of every header.
_STORED_SCHEMA = f"""
    {SCHEMAS["transaction_headers"]}, transaction_subtype_id bigint, num_value bigint, date_value timestamp_ntz,
    is_detail boolean, reason string, destination string, {EVENT_MONTH_COLUMN} string
"""
_READ_SCHEMA = f"{_STORED_SCHEMA}, load string"
_PARTITION_COLUMNS = ("destination", EVENT_MONTH_COLUMN)

_SNAPSHOT = "snapshot"

_REJECTION_REASON = """
    CASE WHEN has_header IS NULL THEN 'no_header'
         WHEN tran_client_date IS NULL THEN 'no_time'
         WHEN transaction_type_id IS NULL THEN 'no_type' END
"""


class EventLogStore:
    """Event log stored under a directory, with valid and quarantined rows partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder}/transaction_log"

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [folder.partition("-")[2] for folder in self._load_folders()]

    def load(self, tables: Tables) -> None:
        """Append the snapshot's events that are not yet in the log, so reruns never duplicate rows.

        A missing header may arrive late, so only orphan rows from the latest snapshot count as quarantined.
        """
        headers, details = (tables[name] for name in LOG_TABLES)
        self.add(_SNAPSHOT, self.unseen(headers), self.unseen(details))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the header or detail rows whose event is not yet stored."""
        if not self.loads():
            return df
        stored_headers = self.table("transaction_headers").where(
            near(df, "transaction_id").in_spans
        )
        return skew_join(
            df, stored_headers.select("transaction_id"), "transaction_id", "left_anti"
        )

    def add(self, name: str, headers: DataFrame, details: DataFrame) -> None:
        """Append new events as one load, with one row per attribute and one per header without attributes.

        A row is quarantined if it has no header, timestamp or event type; the first failed check is the reason.
        Rows are clustered by month and event type, so the file count depends on data volume rather than task
        count, and a report on one event type can skip the row groups of the others.
        """
        headers = headers.selectExpr(
            *column_names("transaction_headers"),
            "TRUE AS has_header",
            f"{month_label('tran_client_date')} AS {EVENT_MONTH_COLUMN}",
        )
        details = details.selectExpr(
            *column_names("transaction_details"), "TRUE AS is_detail"
        )
        # Spark cannot split a skewed key (a bulk change) in a full outer join, so left-join from placeholder rows.
        unmatched_headers = headers.join(
            details.select("transaction_id").distinct(), "transaction_id", "left_anti"
        )
        placeholders = unmatched_headers.selectExpr(
            "transaction_id", "FALSE AS is_detail"
        )
        joined_df = (
            skew_join(
                union_by_name([details, placeholders]),
                headers,
                "transaction_id",
                "left",
            )
            .selectExpr("*", f"{_REJECTION_REASON} AS reason")
            .selectExpr(
                "*", "if(reason IS NULL, 'loaded', 'quarantine') AS destination"
            )
        )
        output_df = conform_to_schema(
            union_by_name(
                [joined_df, headers.selectExpr("*", "'headers' AS destination")]
            ),
            _STORED_SCHEMA,
        )
        cluster_columns = [*_PARTITION_COLUMNS, "transaction_type_id"]
        clustered_df = repartition_for_write(
            output_df, cluster_columns
        ).sortWithinPartitions(*cluster_columns, "transaction_id")

        staging_dir = OwnedFolder(self._spark, self._path, "_incoming")
        try:
            clustered_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(
                staging_dir.path
            )
            staging_dir.publish(
                HadoopPath(
                    self._spark, f"{self._path}/load={len(self.loads()) + 1:06d}-{name}"
                )
            )
        finally:
            staging_dir.remove()
        log.info("added %s to the log in %s", name, self._path)

    def loaded(self, period: Period | None = None) -> DataFrame:
        """Return the valid rows, reading only the month partitions that overlap ``period``."""
        return filter_by_period(
            self._read().where("destination = 'loaded'"), period
        ).drop("destination", "reason")

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their rejection ``reason``."""
        return self._read().where("destination = 'quarantine'").drop("destination")

    def table(self, name: str) -> DataFrame:
        """Return the headers or details table. Detail rows include their event's type, branch and timestamp."""
        return _to_source_table(self._read(), name)

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Read the headers or details table as a stream of loads, excluding rows that have no header."""
        destination_glob = (
            "headers" if name == "transaction_headers" else "{loaded,quarantine}"
        )
        file_reader = reader.schema(_READ_SCHEMA).option("basePath", self._path)
        stream_df = file_reader.parquet(
            f"{self._path}/load=*/destination={destination_glob}"
        )
        return _to_source_table(
            stream_df.where("reason IS DISTINCT FROM 'no_header'"), name
        )

    def serve(self, tables: Tables) -> Tables:
        """Return ``tables`` with the log tables read from this store.

        Reports can then prune partitions to their period and shuffle only the rows of the events they need.
        """
        if not self.loads():
            raise ValueError(f"there is no stored log in {self._path}")
        log_df = self._read()
        for name in LOG_TABLES:
            tables = tables.replacing(name, _to_source_table(log_df, name))
        return tables

    def summary(self) -> DataFrame:
        """Count transactions and detail rows per outcome and month. Detail counts sum to the source row count."""
        return aggregate(
            self._read().where("destination != 'headers'"),
            "coalesce(reason, 'loaded') AS outcome",
            EVENT_MONTH_COLUMN,
            transactions="count(DISTINCT transaction_id)",
            detail_rows="count_if(is_detail)",
        )

    def summary_by_load(self) -> DataFrame:
        """Return row counts and the range of source write times per load (numbered from 1) and month."""
        return aggregate(
            self._read().where("reason IS DISTINCT FROM 'no_header'"),
            "load_number",
            EVENT_MONTH_COLUMN,
            transactions="count_if(destination = 'headers')",
            detail_rows="count_if(is_detail)",
            first_stored="min(transaction_date)",
            last_stored="max(transaction_date)",
        )

    def _load_folders(self) -> list[str]:
        return [
            name
            for name in HadoopPath(self._spark, self._path).names()
            if name.startswith("load=")
        ]

    def _read(self) -> DataFrame:
        folders = self._load_folders()
        reader = self._spark.read.schema(_READ_SCHEMA)
        raw_df = (
            reader.parquet(self._path)
            if folders
            else create_empty_df(self._spark, _READ_SCHEMA)
        )
        log_df = raw_df.selectExpr(
            "* EXCEPT (load)", "int(substring_index(load, '-', 1)) AS load_number"
        )
        snapshot_load_numbers = [
            load_number
            for load_number, folder in enumerate(folders, 1)
            if folder.endswith(_SNAPSHOT)
        ]
        if len(snapshot_load_numbers) < 2:
            return log_df
        return log_df.where(
            f"reason IS DISTINCT FROM 'no_header' OR load_number >= {snapshot_load_numbers[-1]}"
        )


def _to_source_table(log_df: DataFrame, name: str) -> DataFrame:
    if name == "transaction_headers":
        return log_df.where("destination = 'headers'").select(
            *column_names(name), EVENT_MONTH_COLUMN
        )
    return log_df.where("destination != 'headers' AND is_detail").select(
        *column_names(name), *EVENT_HEADER_COLUMNS
    )
