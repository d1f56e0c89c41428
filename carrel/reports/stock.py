"""Reports on stock size and value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions import literal
from carrel.functions.filters import equal_to
from carrel.functions.text import format_currency
from carrel.operators.labels import BRANCH_NAME, CodeLookup, decode
from carrel.operators.records import get_items
from carrel.operators.shaping import aggregate, sort_with_tiebreaker, union_by_name
from carrel.registry import report
from carrel.sources.tables import Tables

_PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Prices below this have at most 15 significant digits, so they round-trip through a double without precision loss.
_LONG_PRICE_THRESHOLD = 10**11


@report
def collection_value(tables: Tables) -> DataFrame:
    """Sum item prices per branch name and collection name, regardless of item status."""
    items = decode(tables, get_items(tables), BRANCH_NAME, CodeLookup("collection"))
    totals = aggregate(
        items,
        "branch_name",
        "collection",
        total_price="sum(price)",
        total_text=format_currency("sum(price)"),
    )
    return sort_with_tiebreaker(totals, "branch_name", "collection")


@report
def material_by_collection(tables: Tables, *, branch: int | None = None) -> DataFrame:
    """Count items per collection name and material type, lowest count first, as rare combinations are often miscoded."""
    items = decode(
        tables,
        get_items(tables, branch),
        CodeLookup("collection"),
        CodeLookup("material_type"),
    )
    counts = aggregate(
        items, "collection", "material_type_id", "material_type", item_count="count(*)"
    )
    return sort_with_tiebreaker(counts, "item_count", "collection", "material_type_id")


@report
def shelf_usage_counts(
    tables: Tables, *, grouped_by: str | None = None, scoped: bool = True
) -> DataFrame:
    """Count items across branches by shelf ``id`` (sorted by id) and by shelf id and ``name`` (lowest count first).

    An item is counted under its own branch's name for the shelf; ``scoped=False`` counts it under every
    branch's name for that id. Set ``grouped_by`` to return only one of the two groupings.
    """
    branch_counts = aggregate(
        get_items(tables), "branch_id", "shelf_location_id", copies="count(*)"
    )
    labelled_counts = decode(
        tables,
        branch_counts,
        CodeLookup("shelf_location", scope="branch_id", any_scope=not scoped),
    )
    combined_counts = union_by_name(
        [
            branch_counts.selectExpr("*", "'id' AS grouped_by"),
            labelled_counts.selectExpr("*", "'name' AS grouped_by"),
        ]
    )
    group_cols = ["grouped_by", "shelf_location_id", "shelf_location"]
    count_sort_key = F.expr("if(grouped_by = 'name', item_count, 0)")
    counts = aggregate(
        combined_counts.where(equal_to("grouped_by", grouped_by)),
        *group_cols,
        item_count="sum(copies)",
    )
    return sort_with_tiebreaker(counts, count_sort_key, *group_cols)


@report
def price_quantiles(tables: Tables, *, accuracy: int = 2_000) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of positive prices per material type.

    The rank error of an estimate is at most the group size divided by ``accuracy``. ``percentile_approx``
    uses floating point, so an estimate that exceeds double precision, such as a barcode scanned
    into the price field, is mapped back to the exact stored price.
    """
    # Wrap the join key in a struct so that the join is null-safe for material type.
    prices = (
        tables["item_records"]
        .where("price > 0")
        .selectExpr("struct(material_type_id) AS material", "price")
    )
    quantiles_sql = ", ".join(map(literal, _PRICE_QUANTILES.values()))
    estimates = aggregate(
        prices,
        "material",
        priced_items="count(*)",
        estimates=f"percentile_approx(double(price), array({quantiles_sql}), {literal(accuracy)})",
    )
    stored_price_exprs = {}
    for index, name in enumerate(_PRICE_QUANTILES):
        estimate = f"estimates[{index}]"
        stored_price_exprs[name] = f"""
            min(CASE WHEN {estimate} < {_LONG_PRICE_THRESHOLD} THEN CAST({estimate} AS decimal(19,4))
                     WHEN {estimate} = double(price) THEN price END)
        """
    large_prices = prices.where(
        f"price >= CAST({_LONG_PRICE_THRESHOLD} AS decimal(19,4))"
    ).distinct()
    candidates = estimates.join(large_prices, "material", "left")
    return aggregate(
        candidates,
        "material.material_type_id AS material_type_id",
        "priced_items",
        **stored_price_exprs,
    )
