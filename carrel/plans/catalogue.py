"""Catalogue searches and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from carrel.codes import RecordStatus
from carrel.operators.marc import MarcPredicate
from carrel.periods import DateLike, Period
from carrel.plans.site import AS_OF, IMPORT_FILE, load_snapshot
from carrel.reports import catalogue, holdings, housekeeping, quality
from carrel.reports.catalogue import BibFilter

# Date the catalogue was migrated to the current system.
_MIGRATION_DATE = "2022-08-24"

# Material types and collections that only require a brief record.
_BRIEF_MATERIAL_TYPES = (6, 7, 13, 16, *range(20, 29), *range(30, 35))
_BRIEF_COLLECTIONS = (6, 21)


def bib_selections(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Build six bib worklists, filtered by date, creator, status, encoding level or import file."""
    selections = {
        "created_final": BibFilter(
            record_status=RecordStatus.FINAL, created=Period.previous_year(as_of)
        ),
        "by_creator": BibFilter(creators=[44, 45]),
        "provisional": BibFilter(record_status=RecordStatus.PROVISIONAL),
        "encoding_level": BibFilter(encoding_level="z"),
        "import_file": BibFilter(import_file=IMPORT_FILE),
        "other_day": BibFilter(not_created_on=_MIGRATION_DATE, marc=MarcPredicate()),
    }
    return catalogue.bib_selections(load_snapshot(spark, folder), selections=selections)


def marc_search(spark: SparkSession, folder: str) -> DataFrame:
    """Build six bib worklists, filtered by holding institution (852), ISBN (020) or modifying agency (040)."""
    holder_predicate = MarcPredicate(852, "a", "36")
    spring_import = Period("2024-03-25", "2024-04-10")
    selections = {
        "has_tag": BibFilter(marc=MarcPredicate(852)),
        "has_subfield": BibFilter(marc=MarcPredicate(852, "p")),
        "has_data": BibFilter(marc=holder_predicate),
        "imported": BibFilter(
            marc=holder_predicate,
            record_status=RecordStatus.PROVISIONAL,
            imported=spring_import,
        ),
        "held_with_isbn": BibFilter(marc=MarcPredicate(20, "a", "%"), held=True),
        "held_by_agency": BibFilter(
            marc=MarcPredicate(40, "d", "%ZzAuthX%"),
            held=True,
            created_after="2024-09-01",
        ),
    }
    return catalogue.bib_selections(load_snapshot(spark, folder), selections=selections)


def marc_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return all MARC tags and subfields in the catalogue."""
    return catalogue.marc_fields(load_snapshot(spark, folder))


def repeated_genre_headings(spark: SparkSession, folder: str) -> DataFrame:
    """The bibs that carry the genre heading "Harbour tales" more than once."""
    return catalogue.repeated_headings(
        load_snapshot(spark, folder), pattern="Harbour tales"
    )


def duplicate_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Find ISBNs that occur more than once."""
    return catalogue.duplicate_isbns(load_snapshot(spark, folder))


def isbn_repeats_within_bib(spark: SparkSession, folder: str) -> DataFrame:
    """Find bibs that list the same ISBN more than once."""
    return catalogue.isbn_repeats_within_bib(load_snapshot(spark, folder))


def duplicate_bib_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster bibs by shared ISBNs to identify merge candidates."""
    return catalogue.duplicate_bib_clusters(load_snapshot(spark, folder))


def bib_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count items per bib."""
    return catalogue.bib_item_counts(load_snapshot(spark, folder))


def bibs_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find bibs with no items, regardless of record status."""
    return catalogue.bibs_without_items(load_snapshot(spark, folder))


def single_item_bibs(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Find bibs created in the previous year that have exactly one item."""
    return catalogue.single_item_bibs(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def bibs_exclusive_to_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles held by only one branch, across all branches."""
    return catalogue.bibs_exclusive_to_branch(load_snapshot(spark, folder))


def bib_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the creator, last editor and import details for each bib."""
    return catalogue.bib_provenance(load_snapshot(spark, folder))


def marc007_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find items catalogued as text other than regular or large print, excluding material types 3 and 18."""
    return holdings.marc007_mismatches(
        load_snapshot(spark, folder),
        exclude_patterns=["ta%", "tb%"],
        exclude_material_types=[3, 18],
    )


def single_item_bibs_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Find items on single-item bibs whose MARC leader indicates a computer file."""
    return holdings.single_item_bibs_by_type(load_snapshot(spark, folder))


def holdings_without_control_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find items whose bib has neither a 006 nor a 007 field."""
    return holdings.holdings_without_control_fields(load_snapshot(spark, folder))


def minimal_cataloguing(spark: SparkSession, folder: str) -> DataFrame:
    """Find items that have a brief record but require full cataloguing."""
    return holdings.minimal_cataloguing(
        load_snapshot(spark, folder),
        exclude_material_types=_BRIEF_MATERIAL_TYPES,
        exclude_collections=_BRIEF_COLLECTIONS,
    )


def single_item_bibs_without_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Find items on single-item bibs with no ISBN, author, imprint or extent."""
    return holdings.single_item_bibs_without_tags(load_snapshot(spark, folder))


def format_material_review(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Find items of material type 1 on bibs of format 49 created in the past month."""
    return holdings.format_material_review(
        load_snapshot(spark, folder), as_of=as_of, bib_format=49, material_type=1
    )


def catalogue_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count titles with cataloguing issues per branch."""
    return quality.catalogue_quality_scorecard(load_snapshot(spark, folder))


def malformed_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Find malformed entries in the ISBN index."""
    return housekeeping.malformed_isbns(load_snapshot(spark, folder))
