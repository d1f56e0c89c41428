"""Item inventory lists, counts and valuations."""

from pyspark.sql import DataFrame, SparkSession

from carrel.codes import RecordStatus
from carrel.periods import DateLike, Period
from carrel.plans.site import AS_OF, IMPORT_FILE, load_snapshot
from carrel.reports import housekeeping, items, lookups, stock
from carrel.reports.items import ItemFilter

_FINAL = RecordStatus.FINAL


def item_policy_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find items whose loan period, fine code, statistical code or hold setting violates local policy."""
    selections = {
        "outside_codes": ItemFilter(
            branch=15,
            exclude={
                "collection_id": [6],
                "shelf_location_id": [122],
                "loan_period_code_id": [2],
                "material_type_id": [11],
            },
        ),
        "still_circulating": ItemFilter(
            branch=23, exclude={"loan_period_code_id": [1], "material_type_id": [11]}
        ),
        "period_by_collection": ItemFilter(
            branch=8,
            include={"loan_period_code_id": [3]},
            exclude={"collection_id": [6, 8, 11, 15, 17]},
        ),
        "fine_equals": ItemFilter(branch=8, include={"fine_code_id": [5]}),
        "fine_differs": ItemFilter(branch=20, exclude={"fine_code_id": [1]}),
        "period_differs": ItemFilter(branch=5, exclude={"loan_period_code_id": [7]}),
        "stat_differs": ItemFilter(
            record_status=_FINAL,
            include={"collection_id": [17]},
            exclude={"statistical_code_id": [11]},
        ),
        "holdable_type": ItemFilter(
            include={"material_type_id": [5]}, flags={"holdable": True}
        ),
    }
    return items.item_selections(
        load_snapshot(spark, folder), selections=selections, columns=[]
    )


def item_selections(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Build five item worklists, filtered by shelf location, creation time, hold restriction or import file."""
    year = Period.previous_year(as_of)
    selections = {
        "no_shelf": ItemFilter(record_status=_FINAL, missing=["shelf_location_id"]),
        "on_shelf": ItemFilter(
            record_status=_FINAL, include={"shelf_location_id": [8]}
        ),
        "new_stock": ItemFilter(created=year, flags={"ill_flag": False}),
        "hold_restricted": ItemFilter(created=year, hold_restricted=True),
        "import_file": ItemFilter(import_file=IMPORT_FILE),
    }
    return items.item_selections(load_snapshot(spark, folder), selections=selections)


def items_by_call_number(spark: SparkSession, folder: str) -> DataFrame:
    """Build three lists of children's items, filtered by call number pattern."""
    selections = {
        "prefix": ItemFilter(
            record_status=_FINAL, call_numbers=["JNF%"], flags={"ill_flag": False}
        ),
        "ranged": ItemFilter(record_status=_FINAL, call_numbers=["E [0-9][3-6]%"]),
        "either": ItemFilter(
            record_status=_FINAL,
            call_numbers=["j [0-9][3-9]%", "j b %"],
            include={"collection_id": [3]},
            exclude={"material_type_id": [9]},
        ),
    }
    return items.item_selections(
        load_snapshot(spark, folder),
        selections=selections,
        columns=["branch_id", "call_number"],
    )


def call_number_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return the call number components of all items that have a Cutter number."""
    return items.call_number_review(load_snapshot(spark, folder))


def bad_length_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find items whose barcode is not 14 characters long."""
    return items.bad_length_barcodes(load_snapshot(spark, folder))


def item_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Find items that have a system block, are stored off site, or have status 16 and a warning about a disc."""
    return items.item_blocks(
        load_snapshot(spark, folder),
        text="Network copy: kept off site",
        pattern="%disc%",
        status=16,
    )


def branch_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full item inventory for each branch."""
    return items.branch_inventory(load_snapshot(spark, folder))


def shelf_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return items with final record status in shelf locations 2, 13 and 52."""
    return items.shelf_list(
        load_snapshot(spark, folder), shelves=[2, 13, 52], record_status=_FINAL
    )


def record_set_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the members of all item record sets."""
    return items.record_set_items(load_snapshot(spark, folder))


def key_list_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the records for all staff-supplied record numbers and barcodes."""
    return lookups.key_list_lookup(load_snapshot(spark, folder))


def collection_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the value of each branch's collections."""
    return stock.collection_value(load_snapshot(spark, folder))


def material_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Count items by collection and material type across the consortium."""
    return stock.material_by_collection(load_snapshot(spark, folder))


def shelf_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count items by shelf location ID and by shelf location name."""
    return stock.shelf_usage_counts(load_snapshot(spark, folder))


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price quantiles for each material type."""
    return stock.price_quantiles(load_snapshot(spark, folder))


def shared_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find items with duplicate barcodes."""
    return housekeeping.shared_barcodes(load_snapshot(spark, folder))


def loan_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find items whose status, loan record and history are inconsistent, across all branches."""
    return housekeeping.loan_conflicts(load_snapshot(spark, folder))
