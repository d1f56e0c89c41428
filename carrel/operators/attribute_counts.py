"""Count detail rows per event and attribute.

Nearly every attribute is logged once, so grouping by event and subtype would shuffle the largest table with
almost no map-side reduction. Instead, subtypes that are logged together form a group (the ``family`` column)
whose counts are pivoted into one row, with one slot (the ``lane`` column) per subtype. Any other subtype forms
its own group, so the grouping only affects performance.
"""

from pyspark.sql import DataFrame

from carrel.codes import Attribute
from carrel.functions import map_values
from carrel.operators.events import Events
from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate

# Each group is identified by its first subtype.
_SUBTYPE_GROUPS = (Attribute.OF_CHECKOUTS, Attribute.OF_REQUESTS)
_GROUP_BY_SUBTYPE = {
    subtype: group[0] for group in _SUBTYPE_GROUPS for subtype in group
}
_SLOT_BY_SUBTYPE = {
    subtype: slot for group in _SUBTYPE_GROUPS for slot, subtype in enumerate(group)
}


def count_attributes(events: Events) -> DataFrame:
    """Each event once per ``transaction_subtype_id`` that it logged.

    ``entries`` is the number of its detail rows with that subtype, and ``conflicts`` says whether their
    non-null values differ.
    """
    slotted_details = events.details.where(
        "transaction_subtype_id IS NOT NULL"
    ).selectExpr(
        "transaction_id",
        "num_value",
        f"{map_values('transaction_subtype_id', _GROUP_BY_SUBTYPE, default='transaction_subtype_id')} AS family",
        f"{map_values('transaction_subtype_id', _SLOT_BY_SUBTYPE, default='0')} AS lane",
    )
    aggregates, stack_rows = {}, []
    for slot in range(max(map(len, _SUBTYPE_GROUPS))):
        value = f"if(lane = {slot}, num_value, NULL)"
        aggregates[f"entries_{slot}"] = f"count_if(lane = {slot})"
        aggregates[f"conflicts_{slot}"] = f"min({value}) < max({value}) IS TRUE"
        subtype_by_group = {
            group[0]: group[slot] for group in _SUBTYPE_GROUPS if slot < len(group)
        }
        stack_rows.append(
            f"{map_values('family', subtype_by_group, default='family')}, entries_{slot}, conflicts_{slot}"
        )

    pivoted = skew_join(
        aggregate(slotted_details, "transaction_id", "family", **aggregates),
        events.headers,
        "transaction_id",
    )
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (transaction_subtype_id, entries, conflicts)"
    return pivoted.selectExpr(*events.headers.columns, unpivot_expr).where(
        "entries > 0"
    )
