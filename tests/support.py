"""Test helpers for building small snapshots and comparing results."""

import csv
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carrel.periods import Period
from carrel.plans.site import AS_OF
from carrel.sources.schemas import SCHEMAS
from carrel.sources.tables import get_table_path

JVM_TIME_ZONE = "Asia/Kolkata"

YEAR = Period.previous_year(AS_OF)
HALF_YEAR = Period.previous_half_year(AS_OF)

# Disable automatic broadcast joins and partition coalescing so small tables shuffle across tasks like large ones.
FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

parse_ts = datetime.fromisoformat


@cache
def _ddl_to_arrow_schema(ddl):
    return to_arrow_schema(StructType.fromDDL(ddl))


def write_rows(path, table, rows):
    """Write dict rows to a single Parquet file using the table's declared schema."""
    schema = _ddl_to_arrow_schema(SCHEMAS[table])
    assert {column for row in rows for column in row} <= set(schema.names)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_snapshot(snapshot_dir, **rows):
    """Write every snapshot table and return the directory. Tables with no rows provided are written empty."""
    for table in SCHEMAS:
        write_rows(get_table_path(snapshot_dir, table), table, rows.get(table, []))
    return str(snapshot_dir)


def write_to_database(rows, url, table):
    """Write a DataFrame to a new table, adjusting timestamps to offset JDBC's conversion to the JVM time zone."""
    timestamp_columns = [
        column for column, dtype in rows.dtypes if dtype == "timestamp_ntz"
    ]
    adjusted_columns = {
        column: F.convert_timezone(F.lit(JVM_TIME_ZONE), F.lit("UTC"), column)
        for column in timestamp_columns
    }
    rows.withColumns(adjusted_columns).write.jdbc(url, table)


def create_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = _ddl_to_arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


def header(transaction_id, event_type, time="2024-08-01", **columns):
    """Build a transaction header row whose ingestion time defaults to its event time."""
    event_time = time and parse_ts(time)
    defaults = {
        "organization_id": 3,
        "tran_client_date": event_time,
        "transaction_date": event_time,
    }
    return (
        {"transaction_id": transaction_id, "transaction_type_id": event_type}
        | defaults
        | columns
    )


def details(transaction_id, *attributes):
    """Build the detail rows for one transaction from (subtype, numeric value) pairs."""
    return [
        {
            "transaction_id": transaction_id,
            "transaction_subtype_id": subtype,
            "num_value": value,
        }
        for subtype, value in attributes
    ]


def build_log_tables(*events):
    """Build the transaction header and detail tables. Each event is a type, a time, then (subtype, value) pairs."""
    return {
        "transaction_headers": [
            header(transaction_id, *event[:2])
            for transaction_id, event in enumerate(events)
        ],
        "transaction_details": [
            row
            for transaction_id, event in enumerate(events)
            for row in details(transaction_id, *event[2:])
        ],
    }


def branch(organization_id, name=None, **columns):
    """Build an organization row, which is a branch unless organization_code_id is overridden."""
    return {
        "organization_id": organization_id,
        "organization_code_id": 3,
        "name": name,
    } | columns


def code(code_table, code_id, description=None, scope_id=None):
    """Build a code table row."""
    return {
        "code_table": code_table,
        "code_id": code_id,
        "description": description,
        "scope_id": scope_id,
    }


def collect_tuples(rows, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(
        zip(*(table[column].to_pylist() for column in columns or table.column_names))
    )


def collect_multiset(rows, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(collect_tuples(rows, *columns))


def values(rows, column):
    """Return the sorted values of one column."""
    return sorted(value for (value,) in collect_tuples(rows, column))


def get_physical_plan(rows):
    """Return a DataFrame's physical plan as text. After execution, this is the final AQE plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def spark_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as if the session's only executor had been replaced."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def read_report(output_dir, name):
    """Read a CSV report's rows without Spark, concatenating its part files in filename order."""
    rows = []
    for part_path in sorted(Path(output_dir, name).glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_sql(query, snapshot_dir):
    """Run a DuckDB query against a snapshot and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            path = Path(get_table_path(snapshot_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(rows, query, snapshot_dir):
    """Assert that the column names, types and rows match the query result, ignoring row order."""
    actual = rows if isinstance(rows, pa.Table) else rows.toArrow()
    expected = run_sql(query, snapshot_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = collect_multiset(actual)
    expected_rows = collect_multiset(expected)
    assert (
        not actual_rows - expected_rows
    ), f"unexpected rows: {list(actual_rows - expected_rows)[:5]}"
    assert (
        not expected_rows - actual_rows
    ), f"missing rows: {list(expected_rows - actual_rows)[:5]}"
