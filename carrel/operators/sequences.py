"""Event sequence operators that avoid sorting a key's full history in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from carrel.functions import Sql
from carrel.functions.filters import equal_to
from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate


def with_next_value(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Sql,
    value: Sql,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the next row with the same keys, or null on a key's last row.

    ``order`` must have no ties, and ``block`` must divide it into contiguous, non-null ranges, such as
    hours. One window computes ``lead`` within each block. A second window over each block's first and last
    rows handles the block boundaries, so a task sorts either one block or two rows per block.
    """
    partition_by = ", ".join(keys)
    order_by = ", ".join(order)
    block_window = f"OVER (PARTITION BY {partition_by}, _block ORDER BY {order_by})"
    windowed_df = df.selectExpr("*", f"{block} AS _block").selectExpr(
        "*",
        f"lead({value}) {block_window} AS _next",
        f"lag(_block) {block_window} IS NULL AS _is_first",
        f"lead(_block) {block_window} IS NULL AS _is_last",
    )
    boundary_window = f"OVER (PARTITION BY {partition_by}, if(_is_first OR _is_last, NULL, _block) ORDER BY {order_by})"
    return windowed_df.selectExpr(
        *df.columns, f"if(_is_last, lead({value}) {boundary_window}, _next) AS {name}"
    )


def get_latest_events(events: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the ``event_time``, ``transaction_id`` and given columns of the latest timestamped event per key."""
    valid_df = events.where(f"{key} IS NOT NULL AND event_time IS NOT NULL")
    latest_expr = (
        f"max(struct({', '.join(['event_time', 'transaction_id', *columns])}))"
    )
    return aggregate(valid_df, key, latest=latest_expr).selectExpr(key, "latest.*")


def compute_milestones(
    events: DataFrame, key: str, steps: Mapping[str, int], /, **aggregates: Sql
) -> DataFrame:
    """Compute when each key reached each funnel step. ``steps`` maps column names to event types, in order.

    A step is reached at the earliest ``event_time`` of its type at or after the previous step.
    Returns one row per key that reached the first step, with nulls from the first missed step onwards.
    ``aggregates`` are additional aggregates over all of the key's timestamped events.
    """
    valid_df = events.where(f"{key} IS NOT NULL AND event_time IS NOT NULL")
    (prev_step, first_type), *remaining_steps = steps.items()
    start_time = (
        f"min(if({equal_to('transaction_type_id', first_type)}, event_time, NULL))"
    )
    milestones_df = step_df = aggregate(
        valid_df, key, **{prev_step: start_time}, **aggregates
    ).where(f"{prev_step} IS NOT NULL")
    for step, event_type in remaining_steps:
        candidates_df = valid_df.where(
            equal_to("transaction_type_id", event_type)
        ).select(key, "event_time")
        eligible_df = skew_join(
            candidates_df, step_df.select(key, prev_step), key
        ).where(f"event_time >= {prev_step}")
        step_df = aggregate(eligible_df, key, **{step: "min(event_time)"})
        prev_step = step
        milestones_df = milestones_df.join(step_df, key, "left")
    return milestones_df
