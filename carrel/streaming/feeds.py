"""Streaming feeds. Each reads from the ``source`` folder, writes under ``output`` and returns its output table.

Static tables are reloaded for each micro-batch, so a running feed picks up changes to them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.codes import OVERDUE_NOTICE_TYPES, Attribute, EventType
from carrel.functions.filters import is_in, equal_to
from carrel.operators.events import Events, headers_to_events
from carrel.operators.joins import skew_join, near
from carrel.operators.records import ON_LOAN
from carrel.operators.shaping import aggregate, union_by_name
from carrel.sources.stored import AppendTable, UpsertTable
from carrel.streaming.runner import AVAILABLE_NOW, StreamRunner, TriggerConfig


def feed_daily_event_counts(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Count events per day, branch and type. Late-arriving events count toward the day they occurred.

    ``late_events`` counts those ingested more than 24 hours after their event time.
    """
    folder = f"{output}/daily_event_counts"
    runner = StreamRunner(spark, source, folder, pace)
    counts_table = UpsertTable(
        spark,
        folder,
        "event_day date, branch_id bigint, transaction_type_id bigint, events bigint, late_events bigint",
        key=["event_day", "branch_id", "transaction_type_id"],
        combine={"events": "sum(events)", "late_events": "sum(late_events)"},
    )
    events = headers_to_events(runner.stream("transaction_headers")).selectExpr(
        "date(event_time) AS event_day",
        "branch_id",
        "transaction_type_id",
        "1 AS events",
        "if(transaction_date > event_time + INTERVAL 24 HOURS, 1, 0) AS late_events",
    )
    runner.run(events, counts_table.add)
    return counts_table.read()


def feed_hold_status(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Track the latest event, first event time and event count for each hold.

    The latest event is chosen by event time, so an older event that arrives late never overwrites it.
    An event's detail rows must reach the snapshot no later than its header.
    """
    folder = f"{output}/hold_status"
    runner = StreamRunner(spark, source, folder, pace)
    latest_event_columns = ["last_time", "last_transaction_id", "last_type_id"]
    status_table = UpsertTable(
        spark,
        folder,
        """hold_id bigint, last_transaction_id bigint, last_type_id bigint, last_time timestamp_ntz,
        first_time timestamp_ntz, events bigint""",
        key=["hold_id"],
        combine={
            **{
                column: f"max(struct({', '.join(latest_event_columns)})).{column}"
                for column in latest_event_columns
            },
            "first_time": "min(first_time)",
            "events": "sum(events)",
        },
    )

    def process_batch(load_name: str, headers: DataFrame) -> None:
        details = runner.table("transaction_details").transform(
            near(headers, "transaction_id")
        )
        hold_events = Events(headers, details).with_attribute(
            "hold_id", Attribute.HOLD, distinct=True
        )
        updates = hold_events.where("hold_id IS NOT NULL").selectExpr(
            "hold_id",
            "transaction_id AS last_transaction_id",
            "transaction_type_id AS last_type_id",
            "event_time AS last_time",
            "event_time AS first_time",
            "1 AS events",
        )
        status_table.add(load_name, updates)

    events = headers_to_events(runner.stream("transaction_headers")).where(
        "event_time IS NOT NULL"
    )
    runner.run(
        events.where(is_in("transaction_type_id", EventType.ALL_HOLD)), process_batch
    )
    return status_table.read()


def feed_overdue_notices(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    types: Sequence[int] = OVERDUE_NOTICE_TYPES,
) -> DataFrame:
    """Maintain a call list of overdue loans, deduplicated by loan, notice type and day."""
    folder = f"{output}/overdue_call_list"
    runner = StreamRunner(spark, source, folder, pace)
    call_list_table = AppendTable(
        spark,
        folder,
        """patron_id bigint, item_id bigint, notification_type_id bigint, notice_day date, due_day date,
        days_overdue int""",
    )

    def process_batch(load_name: str, notices: DataFrame) -> None:
        items = runner.table("item_records").where(ON_LOAN)
        loans = items.selectExpr(
            "item_id", "loan_patron_id AS patron_id", "date(loan_due_date) AS due_day"
        )
        calls = skew_join(notices, loans, ["item_id", "patron_id"]).distinct()
        existing_calls = call_list_table.read().where(
            F.col("notice_day") >= aggregate(notices, day="min(notice_day)").scalar()
        )
        new_calls = calls.join(existing_calls, notices.columns, "left_anti")
        call_list_table.add(
            load_name,
            new_calls.selectExpr("*", "datediff(notice_day, due_day) AS days_overdue"),
        )

    notice_stream = runner.stream("notices").where(is_in("notification_type_id", types))
    overdue_notices = notice_stream.selectExpr(
        "patron_id",
        "item_id",
        "notification_type_id",
        "date(creation_date) AS notice_day",
    )
    runner.run(overdue_notices.dropna(), process_batch)
    return call_list_table.read()


def feed_checkout_items(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Join each checkout to its items and their bibs once both the header and detail rows have arrived.

    Headers and details arrive on separate streams, in any order, and are buffered in a staging table.
    Each micro-batch is joined with itself and with previously staged rows that have nearby transaction ids.
    """
    folder = f"{output}/checkout_items"
    runner = StreamRunner(spark, source, folder, pace)
    base_schema = "transaction_id bigint, item_id bigint, event_time timestamp_ntz, branch_id bigint"
    staging_table = AppendTable(
        spark, f"{folder}/arrivals", f"{base_schema}, load string"
    )
    matches_table = AppendTable(
        spark, f"{folder}/matches", f"{base_schema}, bib_id bigint"
    )
    key_columns = ["transaction_id", "item_id"]

    def split_headers_and_details(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.where("item_id IS NULL").drop("item_id"), df.where(
            "item_id IS NOT NULL"
        ).select(*key_columns)

    def process_batch(load_name: str, batch_df: DataFrame) -> None:
        staging_table.add(load_name, batch_df.withColumn("load", F.lit(load_name)))
        staged_df = staging_table.read()
        existing_matches = matches_table.read()
        is_current_load = equal_to("load", load_name)
        headers, item_details = split_headers_and_details(
            staged_df.where(is_current_load)
        )
        if len(staging_table.loads) > 1:
            prune_by_header_ids = near(headers, "transaction_id")
            prune_by_detail_ids = near(item_details, "transaction_id")
            previous_headers, previous_details = split_headers_and_details(
                staged_df.where(f"NOT {is_current_load}")
            )
            headers = union_by_name([headers, prune_by_detail_ids(previous_headers)])
            item_details = union_by_name(
                [item_details, prune_by_header_ids(previous_details)]
            )
            existing_matches = prune_by_detail_ids(existing_matches)
        joined_df = skew_join(
            item_details.transform(near(headers, "transaction_id")),
            headers,
            "transaction_id",
        ).distinct()
        items = runner.table("item_records").select("item_id", "bib_id")
        matches_table.add(
            load_name,
            skew_join(
                joined_df.join(existing_matches, key_columns, "left_anti"),
                items,
                "item_id",
                "left",
            ),
        )

    events = headers_to_events(runner.stream("transaction_headers"))
    checkouts = events.where(f"transaction_type_id = {EventType.CHECKOUT}")
    details = runner.stream("transaction_details")
    item_detail_stream = details.where(f"transaction_subtype_id = {Attribute.ITEM}")
    combined_stream = union_by_name(
        [
            checkouts.selectExpr("transaction_id", "event_time", "branch_id"),
            item_detail_stream.selectExpr(
                "transaction_id", "num_value AS item_id"
            ).dropna(),
        ]
    )
    runner.run(combined_stream, process_batch)
    return matches_table.read()
