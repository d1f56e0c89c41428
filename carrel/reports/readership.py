"""Title similarity based on shared readers, for recommendations and acquisitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.codes import Attribute
from carrel.functions import literal
from carrel.functions.filters import all_of, is_in, not_in
from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate, top_n
from carrel.periods import Period
from carrel.registry import report
from carrel.reports.circulation import get_checkout_events
from carrel.sources.folders import materialize
from carrel.sources.tables import Tables

# Each title's heavy readers are stored as a bitmask in a signed 64-bit integer, one bit per reader.
_READERS_PER_MASK = 63


@report
def also_borrowed(
    tables: Tables,
    *,
    n: int = 10,
    min_shared: int = 3,
    exclude_patron_codes: Sequence[int] = (),
    period: Period | None = None,
) -> DataFrame:
    """Return the ``n`` most similar titles for each title, among those sharing at least ``min_shared`` readers.

    Similarity is the exact Jaccard index of the two titles' reader sets. A checkout is attributed to its
    lowest logged patron id. That patron must exist and have a non-null patron code that is not excluded.

    The number of title pairs per reader is quadratic in the titles they borrowed. No pair can qualify through
    the ``min_shared - 1`` heaviest readers alone, so they are excluded from the self-join and added back to the
    counts using a bitmask. Per-title totals are joined before the self-join, so the pairs are shuffled only
    once before those below ``min_shared`` are filtered out.
    """
    if n < 0 or min_shared < 1:
        raise ValueError(
            "n cannot be negative, and titles must share at least one reader"
        )
    reader_titles = materialize(
        _get_reader_title_pairs(tables, period, exclude_patron_codes)
    )
    titles_per_reader = aggregate(reader_titles, "patron_id", titles="count(*)")
    heavy_readers = top_n(
        titles_per_reader,
        min(min_shared - 1, _READERS_PER_MASK),
        F.desc("titles"),
        "patron_id",
    ).collect()
    bit_exprs = (
        f"if(patron_id = {literal(reader.patron_id)}, {1 << bit_index}L, 0L)"
        for bit_index, reader in enumerate(heavy_readers)
    )
    reader_titles = reader_titles.selectExpr(
        "*", f"{' + '.join(bit_exprs) or '0L'} AS heavy"
    )
    title_stats = aggregate(
        reader_titles, "bib_id", readers="count(*)", heavy="bit_or(heavy)"
    )
    light_reader_titles = skew_join(
        reader_titles.where("heavy = 0").drop("heavy"),
        title_stats.where(f"readers >= {literal(min_shared)}"),
        "bib_id",
    )

    other_titles = light_reader_titles.withColumnsRenamed(
        {column: f"other_{column}" for column in title_stats.columns}
    )
    title_pairs = aggregate(
        skew_join(light_reader_titles, other_titles.hint("merge"), "patron_id").where(
            "bib_id < other_bib_id"
        ),
        "bib_id",
        "other_bib_id",
        shared_readers="count(*) + max(bit_count(heavy & other_heavy))",
        readings="max(readers + other_readers)",
    )
    symmetric_pairs = title_pairs.where(
        f"shared_readers >= {literal(min_shared)}"
    ).selectExpr(
        "stack(2, bib_id, other_bib_id, other_bib_id, bib_id) AS (bib_id, other_bib_id)",
        "shared_readers",
        "shared_readers / (readings - shared_readers) AS similarity",
    )
    rank_expr = "row_number() OVER (PARTITION BY bib_id ORDER BY similarity DESC, other_bib_id) AS rank"
    ranked_pairs = symmetric_pairs.selectExpr(
        "bib_id", "other_bib_id", rank_expr, "shared_readers", "similarity"
    )
    return ranked_pairs.where(f"rank <= {literal(n)}")


def _get_reader_title_pairs(
    tables: Tables, period: Period | None, exclude_patron_codes: Sequence[int]
) -> DataFrame:
    """Return distinct (patron_id, bib_id) pairs for checkouts of existing titles by eligible patrons."""
    checkouts = (
        get_checkout_events(tables, period)
        .keeping()
        .with_each("item_id", Attribute.ITEM, {"patron_id": Attribute.PATRON})
    )
    is_eligible = all_of(
        "patron_code_id IS NOT NULL", not_in("patron_code_id", exclude_patron_codes)
    )
    eligible_checkouts = skew_join(
        checkouts, tables["patrons"].where(is_eligible), "patron_id", "left_semi"
    )
    checkouts_with_bibs = skew_join(
        eligible_checkouts,
        tables["item_records"].select("item_id", "bib_id"),
        "item_id",
    )
    return skew_join(
        checkouts_with_bibs.select("patron_id", "bib_id").distinct(),
        tables["bibs"],
        "bib_id",
        "left_semi",
    )
