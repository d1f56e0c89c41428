"""Approximate distinct borrower counts for any set of months and branches, using stored sketches.

Distinct counts are not additive, so an exact total requires rescanning the event log. A HyperLogLog sketch per
branch and month takes a few kilobytes, and sketches can be merged into any rollup.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from carrel.codes import Attribute
from carrel.functions.dates import month_label
from carrel.operators.shaping import aggregate, with_subtotals
from carrel.periods import Period
from carrel.reports.circulation import get_checkout_events
from carrel.sources.stored import UpsertTable
from carrel.sources.tables import Tables

# 2 ** 14 registers per sketch gives a standard error of 0.8%.
_SKETCH_LG_K = 14


class ActivePatronSketches:
    """HyperLogLog sketches of borrowers per branch and month, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark,
            f"{folder}/patron_sketches",
            "branch_id bigint, event_month string, sketch binary",
            key=["branch_id", "event_month"],
            combine={"sketch": "hll_union_agg(sketch)"},
        )

    def update(self, tables: Tables, period: Period | None = None) -> None:
        """Merge a period's borrowers into the sketches. Overlapping periods do not double-count patrons."""
        checkouts_df = get_checkout_events(tables, period).where(
            "branch_id IS NOT NULL AND event_time IS NOT NULL"
        )
        sketches_df = aggregate(
            checkouts_df.with_attribute("patron_id", Attribute.PATRON).where(
                "patron_id IS NOT NULL"
            ),
            "branch_id",
            f"{month_label('event_time')} AS event_month",
            sketch=f"hll_sketch_agg(patron_id, {_SKETCH_LG_K})",
        )
        self._table.add(uuid.uuid4().hex, sketches_df)

    def estimates(self) -> DataFrame:
        """Estimate distinct borrowers per branch and month, per branch and overall, using only the sketches."""
        return with_subtotals(
            self._table.read(), patrons="hll_sketch_estimate(hll_union_agg(sketch))"
        )
