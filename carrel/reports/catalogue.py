"""Search and data quality reports for bibliographic records (bibs)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carrel.codes import GENRE_TAG, RecordStatus
from carrel.functions import Sql
from carrel.functions.dates import timestamp_literal
from carrel.functions.filters import all_of, is_in, any_of, in_period, equal_to
from carrel.functions.text import text_equals
from carrel.operators.graphs import connected_components, link_by_shared_value
from carrel.operators.joins import skew_join
from carrel.operators.labels import CodeLookup, decode
from carrel.operators.marc import (
    MarcPredicate,
    flatten_marc_fields,
    filter_marc_fields,
    with_marc_flags,
)
from carrel.operators.records import (
    get_bibs,
    explode_isbns,
    get_items,
    with_item_count,
    filter_single_item_bibs,
)
from carrel.operators.shaping import aggregate, find_duplicate_keys, explode_selections
from carrel.periods import DateLike, Period
from carrel.registry import report
from carrel.sources.tables import Tables

_CREATOR = CodeLookup("staff_user", "creator_id", "creator", required=False)


@dataclass(frozen=True, kw_only=True)
class BibFilter:
    """Filter conditions for bibs, combined with AND. Unset conditions are ignored.

    ``encoding_level`` and ``import_file`` ignore case and trailing spaces. ``marc`` must match at least one of
    the bib's tags, and ``held`` requires at least one item.
    """

    record_status: int | None = None
    created: Period | None = None
    created_after: DateLike | None = None
    not_created_on: DateLike | None = None
    creators: Sequence[int] | None = None
    encoding_level: str | None = None
    imported: Period | None = None
    import_file: str | None = None
    marc: MarcPredicate | None = None
    held: bool = False

    def on_record(self) -> Sql:
        """Build the SQL predicate for the conditions that depend only on bib columns."""
        conditions = [
            equal_to("record_status_id", self.record_status),
            in_period("creation_date", self.created),
            is_in("creator_id", self.creators),
            text_equals("marc_bib_encoding_level", self.encoding_level),
            in_period("imported_date", self.imported),
            text_equals("imported_file_name", self.import_file),
        ]
        if self.created_after is not None:
            conditions.append(
                f"creation_date > {timestamp_literal(self.created_after)}"
            )
        if self.not_created_on is not None:
            conditions.append(
                f"date(creation_date) != date({timestamp_literal(self.not_created_on)})"
            )
        return all_of(*conditions)


@report
def bib_selections(tables: Tables, *, selections: Mapping[str, BibFilter]) -> DataFrame:
    """Return one row per bib and matching named filter (dates, creator, status, import file or MARC content).

    All filters share a single scan of the bibs, plus one scan each of the tags and items if needed.
    """
    conditions, marc_predicates = {}, {}
    for name, bib_filter in selections.items():
        predicates = [bib_filter.on_record()]
        if bib_filter.marc is not None:
            flag_col = f"_meets_test_{len(marc_predicates)}"
            marc_predicates[flag_col] = bib_filter.marc
            predicates.append(flag_col)
        if bib_filter.held:
            predicates.append("item_count > 0")
        conditions[name] = all_of(*predicates)
    bibs = tables["bibs"].where(
        any_of(*(bib_filter.on_record() for bib_filter in selections.values()))
    )
    if marc_predicates:
        bibs = with_marc_flags(bibs, tables["bib_tags"], marc_predicates)
    if any(bib_filter.held for bib_filter in selections.values()):
        bibs = with_item_count(tables, bibs)
    return explode_selections(bibs, conditions).selectExpr("selection", "bib_id")


@report
def marc_fields(tables: Tables) -> DataFrame:
    """Return flattened MARC fields: one row per subfield, or a single row for a tag without subfields."""
    return flatten_marc_fields(tables["bib_tags"]).drop("is_subfield")


@report
def repeated_headings(
    tables: Tables, *, pattern: str, tag: int = GENRE_TAG, subfield: str = "a"
) -> DataFrame:
    """Return bibs with more than one heading matching ``pattern``. Defaults to genre headings."""
    headings = filter_marc_fields(
        tables["bib_tags"], MarcPredicate(tag, subfield, pattern)
    )
    return find_duplicate_keys(headings, "bib_id", name="matches").join(
        tables["bibs"].select("bib_id"), "bib_id"
    )


@report
def duplicate_isbns(tables: Tables) -> DataFrame:
    """Return ISBNs that occur more than once in the catalogue, compared without normalization."""
    return find_duplicate_keys(
        explode_isbns(tables["bibs"]), "isbn", name="occurrences"
    )


@report
def isbn_repeats_within_bib(tables: Tables) -> DataFrame:
    """Return bibs that list the same ISBN more than once."""
    bibs_with_duplicates = tables["bibs"].where(
        "size(isbns) > size(array_distinct(isbns))"
    )
    return find_duplicate_keys(
        explode_isbns(bibs_with_duplicates), "isbn", "bib_id", name="occurrences"
    )


@report
def duplicate_bib_clusters(tables: Tables) -> DataFrame:
    """Cluster bibs into connected components by shared ISBN and select the bib to keep when merging each cluster.

    Placeholder ISBNs (those with no non-zero digit) are ignored. The bib with the most items is kept,
    with ties broken by lowest ``bib_id``.
    """
    non_placeholder_isbns = explode_isbns(tables["bibs"]).where("isbn RLIKE '[1-9]'")
    components = connected_components(
        link_by_shared_value(non_placeholder_isbns, "bib_id", "isbn")
    )
    members = components.selectExpr("node AS bib_id", "component AS cluster_id")
    clusters = aggregate(
        with_item_count(tables, members),
        "cluster_id",
        cluster_size="count(*)",
        keep_bib_id="min_by(bib_id, struct(-item_count, bib_id))",
    )
    return skew_join(members, clusters, "cluster_id")


@report
def bib_item_counts(tables: Tables) -> DataFrame:
    """Count items per bib, including bibs with no items."""
    return with_item_count(tables, tables["bibs"].select("bib_id"))


@report
def bibs_without_items(
    tables: Tables, *, record_status: int | None = None
) -> DataFrame:
    """Return bibs with no items, excluding interlibrary loans and flagging provisional records."""
    bibs = tables["bibs"].where(
        all_of("NOT ill_flag", equal_to("record_status_id", record_status))
    )
    unmatched_bibs = bibs.join(
        tables["item_records"].select("bib_id").distinct(), "bib_id", "left_anti"
    )
    return unmatched_bibs.selectExpr(
        "bib_id", f"record_status_id <=> {RecordStatus.PROVISIONAL} AS provisional"
    )


@report
def single_item_bibs(tables: Tables, *, period: Period) -> DataFrame:
    """Return bibs created in the period that have exactly one item, excluding interlibrary loans."""
    new_bibs = get_bibs(tables).where(
        all_of("NOT ill_flag", in_period("creation_date", period))
    )
    format_lookup = CodeLookup(
        "format", label="format_name", required=False, known="format_found"
    )
    return decode(
        tables, filter_single_item_bibs(tables, new_bibs), _CREATOR, format_lookup
    ).selectExpr(
        "bib_id",
        "creation_date",
        "creator",
        "item_count",
        "format_name",
        "format_found IS TRUE AS format_known",
        "author",
        "title",
    )


@report
def bibs_exclusive_to_branch(tables: Tables, *, branch: int | None = None) -> DataFrame:
    """Return bibs whose items all belong to one branch. Items with a null branch are ignored."""
    branch_stats = aggregate(
        get_items(tables),
        "bib_id",
        lowest="min(branch_id)",
        highest="max(branch_id)",
        item_count="count(branch_id)",
    )
    single_branch_bibs = branch_stats.where(
        all_of("lowest = highest", equal_to("lowest", branch))
    )
    return single_branch_bibs.join(tables["bibs"], "bib_id").selectExpr(
        "bib_id", "lowest AS branch_id", "item_count"
    )


@report
def bib_provenance(tables: Tables, *, bib: int | None = None) -> DataFrame:
    """Return each bib's creator, last modifier, timestamps and import source."""
    bibs = get_bibs(tables).where(equal_to("bib_id", bib))
    return decode(
        tables,
        bibs,
        _CREATOR,
        CodeLookup("staff_user", "modifier_id", "modifier", required=False),
    ).selectExpr(
        "bib_id",
        "modifier_id",
        "modifier",
        "creator_id",
        "creator",
        "title",
        "author",
        "modification_date",
        "creation_date",
        "modified_by_authority_job",
        "imported_date",
        "imported_file_name",
    )
