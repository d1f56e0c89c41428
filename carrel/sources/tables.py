"""Access the consortium's tables from Parquet snapshots, the metastore or DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.sources.folders import HadoopPath
from carrel.sources.schemas import SCHEMAS, validate_schema, conform_to_schema

# Maximum on-disk size of a table that gets a broadcast hint.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024

# Salt buckets per partition, so that even one too small for Spark to split is written by this many tasks.
_WRITERS_PER_PARTITION = 4


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path in a snapshot folder. It may be a single Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a snapshot folder using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


@lru_cache(maxsize=256)
def _validate_stored_schema(
    spark: SparkSession, name: str, path: str, version: tuple[int, int] | None
) -> None:
    """Validate a table's Parquet schema once per session and ``version``, since reading it triggers a Spark job."""
    validate_schema(name, spark.read.parquet(path).schema)


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance rows to limit the files per partition while still splitting large partitions across tasks."""
    salt_expr = f"pmod(hash({rows.columns[0]}), {_WRITERS_PER_PARTITION}) AS _lane"
    return (
        rows.selectExpr("*", salt_expr)
        .hint("rebalance", *partition_by, "_lane")
        .drop("_lane")
    )


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the Parquet table at ``path``.

    Spark completes upstream shuffles before deleting the existing data, so if the plan includes a shuffle, the
    existing table survives a failure to read the input. Raises ``ValueError`` if ``rows`` reads from ``path``.
    """
    if HadoopPath(rows.sparkSession, path).holds_any(rows.inputFiles()):
        raise ValueError(f"{path} cannot be replaced by rows that are read from it")
    rows.write.partitionBy(*partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


class Tables:
    """The input tables for all reports. ``tables["bibs"]`` returns that table as a DataFrame.

    Tables are loaded lazily, so a report requires only the ones it reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        stored_bytes: Callable[[str], int | None] = lambda name: None,
    ):
        self.spark = spark
        self._open_table = cache(open_table)
        self._stored_bytes = cache(stored_bytes)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, *, validate: bool = True
    ) -> Tables:
        """Load tables from a snapshot folder using the declared schemas.

        Spark reads missing Parquet columns as nulls, so each table's schema is validated first.
        Pass ``validate=False`` to skip this for a snapshot that has already been validated.
        """

        def open_table(name: str) -> DataFrame:
            if validate:
                path = get_table_path(folder, name)
                _validate_stored_schema(
                    spark, name, path, HadoopPath(spark, path).version()
                )
            return read_table(spark, folder, name)

        return cls(
            spark,
            open_table,
            lambda name: HadoopPath(spark, get_table_path(folder, name)).size(),
        )

    @classmethod
    def from_metastore(cls, spark: SparkSession, database: str) -> Tables:
        """Load tables or views from a database in the Spark catalog."""

        def open_table(name: str) -> DataFrame:
            df = spark.table(f"{database}.{name}")
            validate_schema(name, df.schema)
            return df

        return cls(spark, open_table)

    @classmethod
    def from_frames(
        cls, spark: SparkSession, frames: Mapping[str, DataFrame]
    ) -> Tables:
        """Wrap existing DataFrames, casting them to the declared schemas."""
        return cls(spark, lambda name: conform_to_schema(frames[name], SCHEMAS[name]))

    def replacing(self, name: str, df: DataFrame) -> Tables:
        """Return a copy with the table ``name`` replaced by ``df``."""
        validate_schema(name, df.schema)
        return Tables(
            self.spark,
            lambda requested_name: (
                df if requested_name == name else self[requested_name]
            ),
            lambda requested_name: (
                None if requested_name == name else self._stored_bytes(requested_name)
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(
                f"unknown table {name!r}; the tables are {', '.join(SCHEMAS)}"
            )
        return self._open_table(name)

    def for_lookup(self, name: str) -> DataFrame:
        """Return a table for a lookup join, with a broadcast hint if its on-disk size is small enough.

        If the table is larger or its size is unknown, Spark chooses the join strategy.
        """
        df = self[name]
        size_bytes = self._stored_bytes(name)
        return (
            F.broadcast(df)
            if size_bytes is not None and size_bytes <= MAX_BROADCAST_BYTES
            else df
        )
