"""Incrementally loaded Parquet tables with atomic, idempotent commits.

Each load is written to its own folder and committed by creating an empty marker file. An interrupted
write therefore leaves the table unchanged, and duplicate loads are detected by name.
Files are never overwritten, and a table supports only one writer at a time.

Small parts are compacted with a later load. A writer deletes its own superseded parts after a grace period
of several loads, so readers can finish. Parts left by earlier writers are listed but never deleted.
"""

import logging
from collections.abc import Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.functions import Sql
from carrel.sources.folders import HadoopPath, OwnedFolder
from carrel.sources.schemas import conform_to_schema, create_empty_df

log = logging.getLogger(__name__)

# Parts up to this size are always compacted with the next load.
SMALL_FOLDER_BYTES = 4 * 1024 * 1024

# Number of subsequent loads for which a superseded part is retained.
GRACE_LOADS = 10


class AppendTable:
    """An append-only table. An instance sees the loads committed before it was created, plus its own."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self.loads: set[str] = set()
        # The table's active data folders, oldest first.
        self.parts: list[str] = []
        # Parts written by this instance, mapped to the load count at which each was last active.
        self._written: dict[OwnedFolder, int] = {}
        for marker in HadoopPath(spark, f"{folder}/_loads").names():
            self._take(marker)

    def read(self) -> DataFrame:
        """Return the table as of the latest committed load, or an empty DataFrame if there is none."""
        df = self._read(self.parts)
        return self._merged(df) if len(self.parts) > 1 else df

    def add(self, load: str, rows: DataFrame) -> None:
        """Write and commit a load, skipping it if a load with the same name is already committed."""
        if load in self.loads:
            log.info("%s already has load %s", self._folder, load)
            return
        num_retained = self._parts_to_keep()
        merged_df = self._merged(
            self._read(self.parts[num_retained:]).unionByName(
                conform_to_schema(rows, self._schema)
            )
        )
        part = OwnedFolder(self._spark, self._folder, f"{len(self.loads):010d}")
        merged_df.write.parquet(part.path)
        marker = f"{part.name}.{num_retained}.{quote(load, safe='')}"
        HadoopPath(self._spark, f"{self._folder}/_loads/{marker}").create_empty()
        self._take(marker)
        self._written[part] = len(self.loads)
        self._retire_parts()
        log.info("%s took load %s", self._folder, load)

    def superseded(self) -> list[str]:
        """List the data folders that are safe to delete because they were compacted or never committed."""
        names = HadoopPath(self._spark, self._folder).names()
        candidates = (
            name
            for name in names
            if name[:10].isdecimal() and int(name[:10]) < len(self.loads)
        )
        return [
            path
            for name in candidates
            if (path := f"{self._folder}/{name}") not in self.parts
        ]

    def _retire_parts(self) -> None:
        for part, last_used in list(self._written.items()):
            if part.path in self.parts:
                self._written[part] = len(self.loads)
            elif len(self.loads) - last_used > GRACE_LOADS:
                part.remove()
                del self._written[part]

    def _take(self, marker: str) -> None:
        part, num_retained, load = marker.split(".", 2)
        self.parts[int(num_retained) :] = [f"{self._folder}/{part}"]
        self.loads.add(unquote(load))

    def _parts_to_keep(self) -> int:
        """Return how many of the oldest parts to retain unchanged. The rest are compacted with the next load.

        A part is compacted once the combined size of the newer parts reaches its own. This keeps the part
        count low, and the amortized cost of a load scales with the load size rather than the table size.
        """
        sizes = [HadoopPath(self._spark, part).size() for part in self.parts]
        compactable_indexes = (
            index
            for index, size in enumerate(sizes)
            if size <= SMALL_FOLDER_BYTES + sum(sizes[index + 1 :])
        )
        return next(compactable_indexes, len(sizes))

    def _read(self, parts: Sequence[str]) -> DataFrame:
        return (
            self._spark.read.schema(self._schema).parquet(*parts)
            if parts
            else create_empty_df(self._spark, self._schema)
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows


class UpsertTable(AppendTable):
    """A table with one row per key, where each load updates existing keys and inserts new ones.

    ``combine`` maps each non-key column to the aggregate that merges its stored and incoming values.
    Aggregates must be commutative and associative, like sum, min and max. Null is treated as a regular
    key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        combine: Mapping[str, Sql],
    ):
        super().__init__(spark, folder, schema)
        self._key = key
        self._combine = combine

    def _merged(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{aggregate} AS {column}")
            for column, aggregate in self._combine.items()
        )
        return conform_to_schema(rows.groupBy(*self._key).agg(*agg_exprs), self._schema)
