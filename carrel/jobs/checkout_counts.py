"""Incremental monthly checkout counts that handle late-arriving events from offline circulation desks."""

from pyspark.sql import DataFrame, SparkSession

from carrel.codes import EventType
from carrel.functions import literal
from carrel.functions.dates import month_label
from carrel.functions.filters import equal_to
from carrel.operators.joins import near
from carrel.sources.stored import AppendTable, UpsertTable


class CheckoutCountStore:
    """Checkout counts per month and branch, stored under ``folder`` and incremented by each load of event headers.

    ``first_load_checkouts`` preserves the count from the initial load, so later corrections are visible.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._counted = AppendTable(
            spark,
            f"{folder}/counted_checkouts",
            "transaction_id bigint, event_month string, branch_id bigint, load string",
        )
        self._table = UpsertTable(
            spark,
            f"{folder}/checkout_counts",
            "event_month string, branch_id bigint, checkouts bigint, first_load_checkouts bigint",
            key=["event_month", "branch_id"],
            combine={
                "checkouts": "sum(checkouts)",
                "first_load_checkouts": "sum(first_load_checkouts)",
            },
        )

    def merge(self, load_id: str, headers_df: DataFrame) -> None:
        """Add checkouts to the counts, deduplicating against earlier loads. Replaying a ``load_id`` is a no-op."""
        if load_id in self._table.loads:
            return
        checkouts_df = headers_df.where(
            f"transaction_type_id = {EventType.CHECKOUT}"
        ).selectExpr(
            "transaction_id",
            f"{month_label('tran_client_date')} AS event_month",
            "organization_id AS branch_id",
            f"{literal(load_id)} AS load",
        )
        if self._counted.loads:
            existing_df = self._counted.read().transform(
                near(checkouts_df, "transaction_id")
            )
            checkouts_df = checkouts_df.join(
                existing_df.select("transaction_id"), "transaction_id", "left_anti"
            )
        self._counted.add(load_id, checkouts_df)
        new_checkouts_df = self._counted.read().where(equal_to("load", load_id))
        is_first_load = int(not self._table.loads)
        self._table.add(
            load_id,
            new_checkouts_df.selectExpr(
                "*", "1 AS checkouts", f"{is_first_load} AS first_load_checkouts"
            ),
        )

    def read(self) -> DataFrame:
        """Return the counts as of the latest completed load."""
        return self._table.read()
