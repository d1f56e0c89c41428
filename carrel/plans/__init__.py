"""The consortium's scheduled jobs: reports, batch jobs and streams configured with this site's parameters.

Each job is a function that takes a SparkSession and a snapshot folder and returns a DataFrame. All
site-specific configuration, such as branch IDs, code lists and the reporting calendar, lives in this
package, so another site only needs to replace this package.

Date-dependent jobs also take the run time ``as_of``. "Previous year" and "previous half-year" mean the
last complete calendar year and half-year before that time.

If a job can be expressed in plain SQL, ``sql/`` contains a DuckDB query with the same name. The query
uses none of this library's operators and serves as the reference that the tests compare the job against.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from carrel.plans import (
    administration,
    catalogue,
    circulation,
    lending,
    patrons,
    predictions,
    returns,
    stock,
)


def get_scheduled_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the scheduled job functions, keyed by name."""
    return {
        name: job
        for module in (
            administration,
            catalogue,
            circulation,
            lending,
            patrons,
            predictions,
            returns,
            stock,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
    }


def get_sql_statements() -> dict[str, str]:
    """Return the reference SQL statements, keyed by job name."""
    sql_files = sorted(
        (files(__name__) / "sql").iterdir(), key=lambda sql_file: sql_file.name
    )
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }
