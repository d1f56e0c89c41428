"""Monthly and semiannual CSV exports, and export of any report with a custom layout."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carrel.functions import identifier, literal
from carrel.operators.shaping import aggregate, sort_with_tiebreaker, union_by_name
from carrel.periods import DateLike, Period
from carrel.registry import run_report
from carrel.reports.circulation import checkout_facts
from carrel.reports.counts import (
    bib_counts,
    item_counts,
    patron_counts,
    shelf_location_counts,
)
from carrel.reports.interlibrary import ill_request_facts
from carrel.sources.csv_files import read_csv, write_csv
from carrel.sources.tables import Tables

log = logging.getLogger(__name__)

# Row limit per report in test mode, which is meant for checking the output format.
TEST_MODE_ROWS = 10

# Enough concurrency for one report to use the cores that another leaves idle between stages.
_MAX_CONCURRENT_REPORTS = 4

_COUNT_LABEL_RENAMES = {
    "statistical_code": "label",
    "patron_code": "label",
    "shelf_location": "label",
}


class ExportError(RuntimeError):
    """Raised when at least one report in an export could not be written."""


@dataclass(frozen=True)
class ExportLayout:
    """Column selection (``columns``), header names (``headings``) and sort order (``order``) for an export.

    All three are optional and refer to the report's original column names. Prefix a name in ``order``
    with a minus sign to sort descending.
    """

    columns: Sequence[str] = ()
    headings: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()

    def __call__(self, rows: DataFrame) -> DataFrame:
        sort_keys = [key.removeprefix("-") for key in self.order]
        if unknown_columns := [
            name
            for name in (*self.columns, *self.headings, *sort_keys)
            if name not in rows.columns
        ]:
            raise ValueError(f"the report has no column {', '.join(unknown_columns)}")
        columns = self.columns or rows.columns
        headings = [self.headings.get(column, column) for column in columns]
        if not all(headings) or len({heading.lower() for heading in headings}) < len(
            headings
        ):
            raise ValueError(f"every column needs a heading of its own, got {headings}")
        if self.order:
            rows = sort_with_tiebreaker(
                rows,
                *(
                    F.asc(key) if key in self.order else F.desc(key)
                    for key in sort_keys
                ),
            )
        return rows.select(*map(identifier, columns)).toDF(*headings)


@dataclass(frozen=True)
class ExportResult:
    """Location, schema and row count of an exported report."""

    folder: str
    name: str
    schema: StructType
    rows: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported rows, prepending a ``report`` column with the report name."""
        return read_csv(spark, self.folder, self.name, self.schema).selectExpr(
            f"{literal(self.name)} AS report", "*"
        )


def export_monthly(
    tables: Tables,
    folder: str,
    *,
    as_of: DateLike,
    exclude_branches: Sequence[int] = (),
    headings: Mapping[str, str] | None = None,
    test_mode: bool = False,
) -> list[ExportResult]:
    """Export bib, item, patron and shelf location counts per branch.

    The reports are named after the month before ``as_of`` but reflect the current state of the tables, so
    schedule this job at the start of the month. ``exclude_branches`` applies only to the shelf location count.
    """
    month = Period.previous_month(as_of).label
    log.info("monthly export for %s", month)
    reports = {
        f"Bib_Count_{month}": partial(bib_counts, tables),
        f"Item_Count_{month}": partial(item_counts, tables),
        f"Patron_Count_{month}": partial(patron_counts, tables, as_of=as_of),
        f"ShelfLocation_Count_{month}": partial(
            shelf_location_counts, tables, exclude_branches=exclude_branches
        ),
    }
    return export_reports(
        tables.spark, reports, folder, headings=headings, test_mode=test_mode
    )


def export_semiannual(
    tables: Tables,
    folder: str,
    *,
    as_of: DateLike,
    headings: Mapping[str, str] | None = None,
    test_mode: bool = False,
) -> list[ExportResult]:
    """Export all checkouts and ILL requests for the last complete half-year before ``as_of``."""
    period = Period.previous_half_year(as_of)
    log.info("half-yearly export from %s up to %s", period.start, period.end)
    reports = {
        f"CircTrxStatistics_{period.label}": partial(
            checkout_facts, tables, period=period
        ),
        f"ILLRequestStatistics_{period.label}": partial(
            ill_request_facts, tables, period=period
        ),
    }
    return export_reports(
        tables.spark, reports, folder, headings=headings, test_mode=test_mode
    )


def export_by_name(
    tables: Tables,
    name: str,
    parameters: Mapping[str, Any],
    folder: str,
    layout: ExportLayout = ExportLayout(),
) -> ExportResult:
    """Run a report by name and export it with ``layout``, which is validated before anything is written."""
    return export_report(layout(run_report(name, tables, **parameters)), folder, name)


def export_report(
    rows: DataFrame, folder: str, name: str, *, test_mode: bool = False
) -> ExportResult:
    """Write a report under ``folder``, overwriting its previous output, and log the row count."""
    row_count = write_csv(
        rows.limit(TEST_MODE_ROWS) if test_mode else rows, folder, name
    )
    log.info("%s: %d rows", name, row_count)
    return ExportResult(folder, name, rows.schema, row_count)


def export_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[[], DataFrame]],
    folder: str,
    *,
    headings: Mapping[str, str] | None = None,
    test_mode: bool = False,
) -> list[ExportResult]:
    """Build and export reports concurrently. ``headings`` renames a column in every report that contains it.

    A failed report does not stop the others; ``ExportError`` is raised after all have been attempted.
    """

    def build_and_export(name: str) -> ExportResult:
        df = reports[name]()
        if headings:
            df = ExportLayout(
                headings={column: headings.get(column, column) for column in df.columns}
            )(df)
        return export_report(df, folder, name, test_mode=test_mode)

    with ThreadPoolExecutor(_MAX_CONCURRENT_REPORTS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(build_and_export), name)
            for name in reports
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    for name, error in failures.items():
        log.error("%s failed", name, exc_info=error)
    if failures:
        raise ExportError(f"could not write {', '.join(failures)}") from next(
            iter(failures.values())
        )
    return [future.result() for future in futures.values()]


def read_monthly_counts(
    spark: SparkSession, exports: Sequence[ExportResult]
) -> DataFrame:
    """Union the four monthly count exports. ``label`` holds the code that each report is grouped by."""
    counts_df = union_by_name(
        export.read(spark).withColumnsRenamed(_COUNT_LABEL_RENAMES)
        for export in exports
    )
    return counts_df.selectExpr("report", "branch_id", "branch_name", "label", "total")


def compute_control_totals(
    spark: SparkSession, exports: Sequence[ExportResult]
) -> DataFrame:
    """Compute control totals per branch and patron code to validate the semiannual exports before delivery."""
    group_keys = ["report", "branch_name", "patron_code"]
    exported_df = union_by_name(
        export.read(spark).selectExpr(*group_keys, "event_time") for export in exports
    )
    return aggregate(
        exported_df,
        *group_keys,
        row_count="count(*)",
        first_time="min(event_time)",
        last_time="max(event_time)",
    )


def profile_columns(spark: SparkSession, export: ExportResult) -> DataFrame:
    """Profile each column of an exported report: its CSV header, non-null count and distinct count."""
    exported_df = read_csv(spark, export.folder, export.name)
    profile_exprs = (
        f"struct({position} AS column_position, {literal(heading)} AS heading, count(*) AS row_count,"
        f" count({identifier(heading)}) AS filled, count(DISTINCT {identifier(heading)}) AS distinct_values)"
        for position, heading in enumerate(exported_df.columns, 1)
    )
    return aggregate(
        exported_df, profiles=f"array({', '.join(profile_exprs)})"
    ).selectExpr("inline(profiles)")
