"""Item reports: filtering and listing items by code, call number, barcode and block."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from carrel.codes import ITEM_RECORD_SET
from carrel.functions import Sql, identifier, literal
from carrel.functions.filters import all_of, is_in, any_of, in_period, equal_to, not_in
from carrel.functions.patterns import matches_pattern
from carrel.functions.text import has_text, text_equals, text_length
from carrel.operators.joins import skew_join
from carrel.operators.labels import Branch, CodeLookup, decode
from carrel.operators.records import IS_FINAL, get_bibs, get_bib_titles, get_items
from carrel.operators.shaping import (
    explode_selections,
    sort_with_tiebreaker,
    union_by_name,
)
from carrel.periods import Period
from carrel.registry import report
from carrel.sources.tables import Tables

_SHELF_COLUMNS = (
    "item_id",
    "branch_id",
    "collection_id",
    "material_type_id",
    "shelf_location_id",
    "barcode",
    "item_status_id",
    "record_status_id",
    "call_number",
)


@dataclass(frozen=True, kw_only=True)
class ItemFilter:
    """Item filter conditions, combined with AND. Unset fields are ignored.

    ``include`` and ``exclude`` map columns to codes, such as ``{"collection_id": [6, 8]}``; a null code fails
    both. ``missing`` lists columns that must be null, and ``flags`` maps boolean columns to required values.
    At least one ``call_numbers`` pattern must match. ``hold_restricted`` requires holds to be limited to the
    item's own branch or library, and ``import_file`` is the file that its bib was imported from.
    """

    branch: int | None = None
    record_status: int | None = None
    include: Mapping[str, Sequence[int]] = field(default_factory=dict)
    exclude: Mapping[str, Sequence[int]] = field(default_factory=dict)
    missing: Sequence[str] = ()
    flags: Mapping[str, bool] = field(default_factory=dict)
    created: Period | None = None
    call_numbers: Sequence[str] | None = None
    hold_restricted: bool = False
    import_file: str | None = None

    def condition(self) -> Sql:
        """Build the SQL predicate. If ``import_file`` is set, items must include the bib's ``imported_file_name``."""
        conditions = [
            equal_to("branch_id", self.branch),
            equal_to("record_status_id", self.record_status),
            *(
                is_in(identifier(column), codes)
                for column, codes in self.include.items()
            ),
            *(
                not_in(identifier(column), codes)
                for column, codes in self.exclude.items()
            ),
            *(f"{identifier(column)} IS NULL" for column in self.missing),
            *(
                equal_to(identifier(column), value)
                for column, value in self.flags.items()
            ),
            in_period("creation_date", self.created),
            matches_pattern("call_number", self.call_numbers),
            text_equals("imported_file_name", self.import_file),
        ]
        if self.hold_restricted:
            conditions.append(
                "holdable_by_pickup OR holdable_by_branch OR holdable_by_library"
            )
        return all_of(*conditions)


@report
def item_selections(
    tables: Tables,
    *,
    selections: Mapping[str, ItemFilter],
    branch: int | None = None,
    columns: Sequence[str] = ("branch_id",),
) -> DataFrame:
    """Return one row per item and matching named filter (on codes, flags, dates, call number or import file).

    All filters are evaluated in a single scan of the items. ``columns`` are the item columns to output with the id.
    """
    items = get_items(tables, branch)
    if import_files := [
        selection.import_file
        for selection in selections.values()
        if selection.import_file is not None
    ]:
        imported_bibs = tables["bibs"].where(
            any_of(*(text_equals("imported_file_name", name) for name in import_files))
        )
        items = skew_join(
            items,
            imported_bibs.selectExpr("bib_id", "imported_file_name"),
            "bib_id",
            "left",
        )
    conditions = {name: selection.condition() for name, selection in selections.items()}
    return explode_selections(items, conditions).selectExpr(
        "selection", "item_id", *map(identifier, columns)
    )


@report
def bad_length_barcodes(
    tables: Tables, *, length: int = 14, branch: int | None = None
) -> DataFrame:
    """Return items with final status whose barcode is not ``length`` long. Items without a barcode are excluded."""
    items = get_items(tables, branch).where(IS_FINAL)
    barcode_lengths = items.selectExpr(
        "item_id", "branch_id", f"{text_length('barcode')} AS barcode_length"
    )
    return barcode_lengths.where(f"barcode_length != {literal(length)}")


@report
def item_blocks(
    tables: Tables,
    *,
    text: str | None = None,
    pattern: str | None = None,
    status: int | None = None,
    branch: int | None = None,
) -> DataFrame:
    """Return blocked items as a union of up to three selections.

    ``system`` has one row per system block. ``text_equals`` has the items whose free-text block equals
    ``text``, and ``text_contains`` has the items with the given ``status`` whose free-text block matches
    ``pattern``.
    """
    items = get_items(tables, branch)
    item_columns = ["item_id", "branch_id", "barcode"]
    block_ids = items.selectExpr(*item_columns, "explode(system_block_ids) AS block_id")
    system_blocks = decode(
        tables, block_ids, CodeLookup("system_block", "block_id", "block_text")
    )
    dfs = [
        system_blocks.selectExpr(
            "'system' AS selection", *item_columns, "block_id", "block_text"
        )
    ]

    text_conditions = {}
    if text is not None:
        text_conditions["text_equals"] = text_equals("free_text_block", text)
    if pattern is not None:
        text_conditions["text_contains"] = all_of(
            equal_to("item_status_id", status),
            matches_pattern("free_text_block", pattern),
        )
    if text_conditions:
        dfs.append(
            explode_selections(items, text_conditions).selectExpr(
                "selection", *item_columns, "free_text_block AS block_text"
            )
        )
    return union_by_name(dfs)


@report
def shelf_list(
    tables: Tables,
    *,
    shelves: Sequence[int] | None = None,
    record_status: int | None = None,
    branch: int | None = None,
) -> DataFrame:
    """Return the items in the given shelf locations with their codes and call numbers."""
    condition = all_of(
        is_in("shelf_location_id", shelves), equal_to("record_status_id", record_status)
    )
    return get_items(tables, branch).where(condition).selectExpr(*_SHELF_COLUMNS)


@report
def call_number_review(tables: Tables, *, branch: int | None = None) -> DataFrame:
    """Return items with final status that have a cutter number, with their call number components."""
    items = get_items(tables, branch).where(all_of(IS_FINAL, has_text("cutter_number")))
    call_number_columns = [
        "call_number_prefix",
        "classification_number",
        "cutter_number",
        "call_number_suffix",
    ]
    return items.selectExpr(*_SHELF_COLUMNS, *call_number_columns)


@report
def branch_inventory(tables: Tables, *, branch: int | None = None) -> DataFrame:
    """Return all of a branch's items, regardless of status, with title and call number."""
    items_with_titles = skew_join(
        get_items(tables, branch), get_bib_titles(tables), "bib_id"
    )
    return decode(
        tables,
        items_with_titles,
        Branch("branch_id", "branch_display_name", field="display_name"),
    ).selectExpr(
        "branch_id",
        "branch_display_name",
        "bib_id",
        "item_id",
        "barcode",
        "title",
        "call_number",
        "record_status_id",
    )


@report
def record_set_items(
    tables: Tables, *, owners: Sequence[int] | None = None
) -> DataFrame:
    """Return the items in the given organizations' item record sets, with title, codes and last circulation date."""
    organizations = tables.for_lookup("organizations").where(
        is_in("organization_id", owners)
    )
    record_sets = organizations.selectExpr("name AS owner_name", "inline(record_sets)")
    item_sets = record_sets.where(equal_to("object_type_id", ITEM_RECORD_SET))
    memberships = tables["item_records"].selectExpr(
        "*", "explode(array_distinct(record_set_ids)) AS record_set_id"
    )
    bibs = get_bibs(tables).selectExpr(
        "bib_id", "title", "author", "browse_call_no AS bib_call_number"
    )
    members = skew_join(memberships.join(item_sets, "record_set_id"), bibs, "bib_id")
    result = decode(
        tables,
        members,
        CodeLookup("collection"),
        CodeLookup("material_type"),
        CodeLookup("item_status"),
    ).selectExpr(
        "record_set_id",
        "name AS record_set_name",
        "title",
        "owner_name",
        "collection",
        "material_type",
        "author",
        "bib_call_number",
        "volume_number",
        "item_status",
        "barcode",
        "last_circ_transaction_date",
        "item_id",
    )
    return sort_with_tiebreaker(result, "record_set_name", "record_set_id", "item_id")
