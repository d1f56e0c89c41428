"""Consistency checks between an item's codes and its bibliographic record.

A *holding* is an item whose bib exists and whose format, material type, collection and shelf location (scoped
to the item's branch) all exist in the lookup tables. Other items are excluded from these checks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.codes import (
    CONTROL_FIELD_TAGS,
    DESCRIPTIVE_TAGS,
    IDENTIFYING_TAGS,
    PHYSICAL_DESCRIPTION_TAG,
)
from carrel.functions.filters import all_of, in_period, equal_to, not_in
from carrel.functions.patterns import matches_pattern
from carrel.functions.text import text_equals
from carrel.operators.joins import skew_join
from carrel.operators.labels import CodeLookup, decode
from carrel.operators.marc import MarcPredicate, filter_marc_fields, filter_missing_tags
from carrel.operators.records import get_bibs, get_items, filter_single_item_bibs
from carrel.operators.shaping import sort_with_tiebreaker
from carrel.periods import DateLike, Period
from carrel.registry import report
from carrel.sources.tables import Tables

_ITEM_ID_COLUMNS = (
    "item_id",
    "branch_id",
    "bib_id",
    "material_type_id",
    "collection_id",
    "shelf_location_id",
)
_LABEL_LOOKUPS = (
    CodeLookup("format", label="format_name"),
    CodeLookup("material_type"),
    CodeLookup("collection"),
    CodeLookup("shelf_location", scope="branch_id"),
)


@report
def marc007_mismatches(
    tables: Tables,
    *,
    pattern: str = "t%",
    exclude_patterns: Sequence[str] = (),
    exclude_material_types: Sequence[int] = (),
) -> DataFrame:
    """Return holdings with an unexpected material type whose bib has a 007 field matching ``pattern``.

    ``exclude_material_types`` lists the expected types. A holding appears once per matching field.
    """
    fields = filter_marc_fields(
        tables["bib_tags"], MarcPredicate(PHYSICAL_DESCRIPTION_TAG, pattern=pattern)
    )
    bibs = skew_join(
        fields.where(f"NOT {matches_pattern('data', exclude_patterns)}"),
        get_bibs(tables),
        "bib_id",
    )
    items = get_items(tables).where(not_in("material_type_id", exclude_material_types))
    return _build_holdings(
        tables, items, bibs, from_bib=["marc_bib_type", "tag_number", "data", "title"]
    )


@report
def single_item_bibs_by_type(
    tables: Tables, *, bib_type: str = "m", branch: int | None = None
) -> DataFrame:
    """Return holdings that are the only item, consortium-wide, of a bib with the given MARC leader type."""
    bibs = filter_single_item_bibs(
        tables, get_bibs(tables).where(text_equals("marc_bib_type", bib_type))
    )
    return _build_holdings(
        tables, get_items(tables, branch), bibs, from_bib=["marc_bib_type", "title"]
    )


@report
def holdings_without_control_fields(
    tables: Tables,
    *,
    tags: Sequence[int] = CONTROL_FIELD_TAGS,
    branch: int | None = None,
) -> DataFrame:
    """Return holdings whose bib has none of ``tags`` (by default the 006 and 007 fields)."""
    return _build_holdings(
        tables,
        get_items(tables, branch),
        filter_missing_tags(tables["bibs"], tables["bib_tags"], tags),
    )


@report
def minimal_cataloguing(
    tables: Tables,
    *,
    tags: Sequence[int] = DESCRIPTIVE_TAGS,
    exclude_material_types: Sequence[int] = (),
    exclude_collections: Sequence[int] = (),
    branch: int | None = None,
) -> DataFrame:
    """Return holdings on brief records: bibs with none of ``tags`` (by default imprint, extent and subject)."""
    predicate = all_of(
        not_in("material_type_id", exclude_material_types),
        not_in("collection_id", exclude_collections),
    )
    brief_bibs = filter_missing_tags(tables["bibs"], tables["bib_tags"], tags)
    return _build_holdings(
        tables,
        get_items(tables, branch).where(predicate),
        brief_bibs,
        from_item=["barcode"],
    )


@report
def single_item_bibs_without_tags(
    tables: Tables, *, tags: Sequence[int] = IDENTIFYING_TAGS, branch: int | None = None
) -> DataFrame:
    """Return holdings on single-item bibs with none of ``tags`` (by default ISBN, author, imprint and extent)."""
    bibs = filter_single_item_bibs(
        tables, filter_missing_tags(get_bibs(tables), tables["bib_tags"], tags)
    )
    return _build_holdings(tables, get_items(tables, branch), bibs, from_bib=["title"])


@report
def format_material_review(
    tables: Tables, *, as_of: DateLike, bib_format: int, material_type: int
) -> DataFrame:
    """Return holdings with the given format and material type, on bibs created in the month up to ``as_of``."""
    is_recent = in_period("creation_date", Period.trailing(as_of, months=1))
    bibs = tables["bibs"].where(all_of(is_recent, equal_to("format_id", bib_format)))
    return _build_holdings(
        tables,
        get_items(tables).where(equal_to("material_type_id", material_type)),
        bibs,
    )


def _build_holdings(
    tables: Tables,
    items: DataFrame,
    bibs: DataFrame,
    from_item: Sequence[str] = (),
    from_bib: Sequence[str] = (),
) -> DataFrame:
    """Join ``items`` to ``bibs`` and decode their codes. ``from_item`` and ``from_bib`` list extra output columns."""
    projected_bibs = bibs.selectExpr("bib_id", "format_id", *from_bib)
    joined = skew_join(
        items.selectExpr(*_ITEM_ID_COLUMNS, *from_item), projected_bibs, "bib_id"
    )
    result = decode(tables, joined, *_LABEL_LOOKUPS).selectExpr(
        "item_id",
        "branch_id",
        "bib_id",
        "format_id",
        "format_name",
        "material_type_id",
        "material_type",
        "collection_id",
        "collection",
        "shelf_location_id",
        "shelf_location",
        *from_item,
        *from_bib,
    )
    return sort_with_tiebreaker(result, "format_name", "bib_id", "item_id")
