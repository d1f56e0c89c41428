"""Export the titles that the consortium contributes to the external lending network as nested records."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.codes import ItemStatus
from carrel.functions import literal
from carrel.functions.filters import all_of, is_in, not_in
from carrel.operators.records import IS_FINAL, get_bibs, get_items
from carrel.operators.shaping import aggregate
from carrel.sources.tables import Tables

log = logging.getLogger(__name__)

_JSON_LINES_OPTIONS = {"encoding": "UTF-8", "lineSep": "\n"}


def export_network_catalogue(
    tables: Tables,
    folder: str,
    *,
    statuses: Sequence[int] = ItemStatus.CIRCULATING,
    exclude_material_types: Sequence[int] = (),
) -> DataFrame:
    """Write each final bib with an eligible item as JSON Lines, overwriting previous output, and read it back.

    An item is eligible if it is final, is loanable outside the system, and passes the status and material type
    filters. Each record contains all ``tags`` with their subfields, in tag order, and all eligible ``items``. A
    record is a single row, so a title's eligible items must fit in one task's memory, at about 100 bytes each.
    """
    is_eligible = all_of(
        IS_FINAL,
        "loanable_outside_system",
        is_in("item_status_id", statuses),
        not_in("material_type_id", exclude_material_types),
    )
    item_struct = "struct(item_id, branch_id, barcode, call_number, item_status_id)"
    holdings_df = aggregate(
        get_items(tables).where(is_eligible),
        "bib_id",
        items=f"sort_array(collect_list({item_struct}))",
    )
    tag_struct = "struct(tag_number IS NULL AS unnumbered, struct(tag_number, tag_id, subfields) AS tag)"
    marc_df = aggregate(
        tables["bib_tags"], "bib_id", tags=f"sort_array(collect_list({tag_struct})).tag"
    )
    eligible_bibs_df = (
        get_bibs(tables)
        .where(IS_FINAL)
        .join(holdings_df, "bib_id")
        .join(marc_df, "bib_id", "left")
    )
    records_df = eligible_bibs_df.selectExpr(
        "bib_id", "title", "coalesce(tags, array()) AS tags", "items"
    )

    path = f"{folder}/network_catalogue"
    records_df.write.mode("overwrite").json(
        path, ignoreNullFields=False, **_JSON_LINES_OPTIONS
    )
    log.info("wrote the network catalogue to %s", path)
    return tables.spark.read.json(
        path, records_df.schema, mode="FAILFAST", **_JSON_LINES_OPTIONS
    )


def describe_records(records_df: DataFrame) -> DataFrame:
    """Summarize each exported record for review, with counts and tags as lines such as ``20$a123$qsoft``."""
    subfields_expr = f"transform(tag.subfields, each -> concat_ws('', {literal('$')}, each.subfield, each.data))"
    return records_df.selectExpr(
        "bib_id",
        "title",
        "bigint(size(tags)) AS tag_count",
        "bigint(size(items)) AS copies",
        f"bigint(size(filter(items, item -> item.item_status_id = {ItemStatus.ON_SHELF}))) AS available",
        "bigint(size(array_compact(array_distinct(items.branch_id)))) AS branches",
        rf"concat_ws('\n', transform(tags, tag -> concat_ws('', tag.tag_number, {subfields_expr}))) AS marc_text",
    )
