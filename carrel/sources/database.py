"""Read the library system's relational database over JDBC, in parallel partitions of similar size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carrel.functions import identifier
from carrel.sources.schemas import LOG_TABLES, SchemaError

_CONNECTION_PREFIX = "spark.carrel.database."
_TABLE_PREFIX = "spark.carrel.table."

_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}

# Number of key ranges counted per target partition. Higher values give more evenly sized partitions.
_RANGES_PER_PARTITION = 8

_RANGE_STATS_EXPRS = ("bigint(low_key)", "bigint(high_key)", "bigint(row_total)")

# Values of the leading key columns.
_Key = tuple[int | None, ...]


class _KeyRange(NamedTuple):
    """Rows whose leading keys equal ``prefix`` and whose next key is between ``low`` and ``high``, or null."""

    prefix: _Key
    low: int | None
    high: int | None
    rows: int

    @property
    def start(self) -> _Key:
        return (*self.prefix, self.low)


@dataclass(frozen=True)
class TimeRange:
    """A ``[start, end)`` filter on one of the two header timestamp columns. Both bounds are optional.

    A range with no start also matches null timestamps, so adjacent ranges cover the whole event log.
    """

    start: datetime | None = None
    end: datetime | None = None
    column: str = "transaction_date"

    def __post_init__(self):
        if self.column not in ("transaction_date", "tran_client_date"):
            raise ValueError(f"{self.column!r} is not one of the header's times")
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the range starts at {self.start}, after its end at {self.end}"
            )

    @property
    def label(self) -> str:
        """The range formatted for use in a file name."""
        bounds = (
            f"{bound:%Y%m%dT%H%M%S.%f}" if bound else "open"
            for bound in (self.start, self.end)
        )
        return "-".join([self.column, *bounds])

    def condition(self, time_column: str) -> str:
        """Return the range as a SQL predicate, relying on the database to implicitly cast string literals."""
        before_end = f"{time_column} < '{self.end}'" if self.end else "1 = 1"
        return (
            f"{time_column} >= '{self.start}' AND {before_end}"
            if self.start
            else f"({time_column} IS NULL OR {before_end})"
        )


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, with overrides for tables that are named differently in the database."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> Database:
        """Create a ``Database`` from Spark configuration, which keeps credentials off the command line.

        ``spark.carrel.database.url`` is required. Other settings under that prefix, such as ``user`` and
        ``password``, become connection properties, and ``spark.carrel.table.NAME`` overrides a table name.
        """

        def get_prefixed_settings(prefix: str) -> dict[str, str]:
            return {
                key.removeprefix(prefix): value
                for key, value in settings.items()
                if key.startswith(prefix)
            }

        properties = get_prefixed_settings(_CONNECTION_PREFIX)
        if "url" not in properties:
            raise ValueError(
                f"set {_CONNECTION_PREFIX}url to the database's JDBC address"
            )
        return cls(
            properties.pop("url"), properties, get_prefixed_settings(_TABLE_PREFIX)
        )

    def read(
        self,
        spark: SparkSession,
        name: str,
        key_columns: Sequence[str] = (),
        slices: int = 8,
    ) -> DataFrame:
        """Read a table in up to ``slices`` range partitions on ``key_columns``, or in one if there are no keys.

        Later keys only split rows that share a skewed value of the earlier keys, such as null or the id of
        a bulk change. String keys are partitioned by their length and their last and first characters.
        Timestamps are fetched as strings, because JDBC would shift them by the time zone of the reading JVM.
        """
        table = self.table_names.get(name, name)
        dtypes = dict(self._query(spark, table).dtypes)
        string_columns = {
            f'"{column}"' for column, dtype in dtypes.items() if dtype == "string"
        }
        key_exprs = [
            expr
            for key in _resolve_quoted_columns(name, dtypes, key_columns)
            for expr in (
                _build_string_key_exprs(key) if key in string_columns else [key]
            )
        ]
        bounds = (
            _compute_partition_bounds(
                self._key_ranges(spark, table, key_exprs, slices), slices
            )
            if key_columns and slices > 1
            else []
        )

        timestamp_columns = [
            column for column, dtype in dtypes.items() if dtype == "timestamp_ntz"
        ]
        custom_schema = ", ".join(
            f"{identifier(column)} string" for column in timestamp_columns
        )
        df = self._query(
            spark,
            table,
            _build_partition_predicates(key_exprs, bounds) if bounds else None,
            customSchema=custom_schema,
        )
        return df.withColumns(
            {column: df[column].cast("timestamp_ntz") for column in timestamp_columns}
        )

    def log_within(self, spark: SparkSession, time_range: TimeRange) -> Database:
        """Return a copy with the log tables filtered to ``time_range``. The filter is pushed down to the database."""
        headers_table, details_table = (
            self.table_names.get(name, name) for name in LOG_TABLES
        )
        header_key, time_column = _resolve_quoted_columns(
            headers_table,
            self._query(spark, headers_table).columns,
            ["transaction_id", time_range.column],
        )
        (detail_key,) = _resolve_quoted_columns(
            details_table, self._query(spark, details_table).columns, ["transaction_id"]
        )
        from_clause = (
            f"FROM {headers_table} h WHERE {time_range.condition(f'h.{time_column}')}"
        )
        subqueries = (
            f"(SELECT h.* {from_clause}) chosen",
            f"(SELECT d.* FROM {details_table} d WHERE d.{detail_key} IN (SELECT h.{header_key} {from_clause})) chosen",
        )
        return replace(
            self, table_names={**self.table_names, **dict(zip(LOG_TABLES, subqueries))}
        )

    def _key_ranges(
        self, spark: SparkSession, table: str, key_exprs: Sequence[str], slices: int
    ) -> list[_KeyRange]:
        """Split the keys into ranges no larger than the target partition size, where key cardinality allows.

        Ids are sparse, and with equal-width ranges one large outlier would put all other rows in the first
        range. Instead, the database counts the rows per range, and oversized ranges are split again.
        """

        def query_range_stats(
            prefix: _Key, parent_range: _KeyRange | None = None
        ) -> list[_KeyRange]:
            column = key_exprs[len(prefix)]
            bucket_expr = f"CASE WHEN {column} IS NULL THEN 0 ELSE 1 END"
            conditions = ["1 = 1", *map(_build_equality_predicate, key_exprs, prefix)]
            if parent_range is not None:
                bucket_width = (parent_range.high - parent_range.low) // (
                    slices * _RANGES_PER_PARTITION
                ) + 1
                bucket_expr = f"CAST({column} / {bucket_width} AS BIGINT)"
                conditions.append(
                    f"{column} BETWEEN {parent_range.low} AND {parent_range.high}"
                )
            bucket_query = f"SELECT {column} AS k, {bucket_expr} AS bucket FROM {table} WHERE {' AND '.join(conditions)}"
            agg_exprs = "MIN(k) AS low_key, MAX(k) AS high_key, SUM(CAST(1 AS BIGINT)) AS row_total"
            stats_df = self._query(
                spark,
                f"(SELECT {agg_exprs} FROM ({bucket_query}) keyed GROUP BY bucket) counted",
            )
            return [
                _KeyRange(prefix, *row)
                for row in stats_df.selectExpr(*_RANGE_STATS_EXPRS).collect()
            ]

        pending, ranges = query_range_stats(()), []
        target_rows = max(1, sum(key_range.rows for key_range in pending) / slices)
        while pending:
            key_range = pending.pop()
            if key_range.rows > target_rows and key_range.low != key_range.high:
                pending += query_range_stats(key_range.prefix, key_range)
            elif (
                key_range.rows > target_rows
                and len(key_range.start) < len(key_exprs)
                and (subranges := query_range_stats(key_range.start))
            ):
                pending += subranges
            else:
                ranges.append(key_range)
        return ranges

    def _query(
        self,
        spark: SparkSession,
        table: str,
        predicates: list[str] | None = None,
        **options: str,
    ) -> DataFrame:
        properties = {**_READ_OPTIONS, **self.properties, **options}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


def _resolve_quoted_columns(
    table: str, columns: Iterable[str], required_columns: Sequence[str]
) -> list[str]:
    """Return the required column names, quoted and in the database's own casing."""
    quoted = {column.lower(): f'"{column}"' for column in columns}
    if missing := [column for column in required_columns if column not in quoted]:
        raise SchemaError(f"table {table}: missing columns: {', '.join(missing)}")
    return [quoted[column] for column in required_columns]


def _build_string_key_exprs(column: str) -> list[str]:
    """Build integer expressions for a string's length and last and first characters, using JDBC escape syntax."""
    length = f"{{fn LENGTH({column})}}"
    padded = f"{{fn CONCAT({{fn CONCAT(' ', {column})}}, ' ')}}"
    characters = (
        f"CAST({{fn SUBSTRING({padded}, {position}, 1)}} AS CHAR(1))"
        for position in (f"{length} + 1", "2")
    )
    return [
        length,
        *(
            f"{{fn LOCATE({character}, '{digits}{ascii_letters}')}}"
            for character in characters
        ),
    ]


def _build_equality_predicate(column: str, value: int | None) -> str:
    return f"{column} IS NULL" if value is None else f"{column} = {value}"


def _compute_partition_bounds(ranges: Sequence[_KeyRange], slices: int) -> list[_Key]:
    """Return the lower bound of each partition after the first."""
    total_rows = sum(key_range.rows for key_range in ranges)
    lower_bounds, cumulative_rows = {}, 0
    for key_range in sorted(
        ranges,
        key=lambda key_range: [(value is not None, value) for value in key_range.start],
    ):
        lower_bounds.setdefault(cumulative_rows * slices // total_rows, key_range.start)
        cumulative_rows += key_range.rows
    return list(lower_bounds.values())[1:]


def _build_partition_predicates(
    key_exprs: Sequence[str], bounds: Sequence[_Key]
) -> list[str]:
    """Build one predicate per partition. The first and last are open-ended, so no key is missed if the table changes."""
    less_than = [_build_less_than_predicate(key_exprs, bound) for bound in bounds]
    return [
        less_than[0],
        *(f"NOT {lower} AND {upper}" for lower, upper in pairwise(less_than)),
        f"NOT {less_than[-1]}",
    ]


def _build_less_than_predicate(key_exprs: Sequence[str], bound: _Key) -> str:
    """Build a predicate for keys that sort before ``bound``, nulls first. It is never null, so it is safe to negate."""
    column, value = key_exprs[0], bound[0]
    less_than = "1 = 0" if value is None else f"{column} IS NULL OR {column} < {value}"
    tiebreaker = (
        f" OR {_build_equality_predicate(column, value)} AND {_build_less_than_predicate(key_exprs[1:], bound[1:])}"
        if bound[1:]
        else ""
    )
    return f"({less_than}{tiebreaker})"
