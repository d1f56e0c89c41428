"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata, in pure Spark SQL.

Each tree node is split along its widest dimension at the byte-weighted median. Similar documents are therefore
co-located, and a reader filtering on one language or length range can skip the other shards. All nodes at a
level are split together. Medians are computed from histograms, so the data is not sorted and only one row per
node is collected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from carrel.functions import Sql, literal
from carrel.llm.columns import (
    with_pushdown_barrier,
    array_literal,
    restore_columns,
    stash_columns,
)
from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate, alias_expressions
from carrel.sources.folders import materialize

# A row's key along a dimension packs its coordinate, its group hash and its row hash, in that order. This lets a
# split divide the rows of one very large source and, if necessary, one very large group.
_COORDINATE_BITS = 14
_GROUP_BITS = 22
_ID_BITS = 18
_REPEAT_BITS = 8
_TIEBREAK_BITS = _GROUP_BITS + _ID_BITS + _REPEAT_BITS
_KEY_UPPER_BOUND = 1 << (_COORDINATE_BITS + _TIEBREAK_BITS)

_HISTOGRAM_BINS = 2048
_ROWS_PER_RUN, _MIN_RUNS_PER_SHARD = 100_000, 32


@dataclass
class _SplitNode:
    """Split search state for one node.

    ``wanted`` is the left child's target share of ``weight``. ``low`` and ``high`` bound the split point ``cut``.
    """

    axis: int = 0
    weight: int = 0
    wanted: int = 0
    low: int = 0
    high: int = 0
    cut: int | None = _KEY_UPPER_BOUND


def assign_shards(
    docs: DataFrame,
    *,
    size: Sql,
    dimensions: Sequence[Sql],
    target_bytes: int | None = None,
    shards: int | None = None,
    group: Sql | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a contiguous index within that shard.

    Specify either ``target_bytes`` per shard or the number of ``shards``. A node with an odd shard count is
    split proportionally. A split deviates from its target by at most half a row, or half of ``tolerance`` times
    the node's bytes. Numeric ``dimensions`` preserve their order; for other types, equal values are co-located.
    Rows with the same ``group`` use the group's minimum coordinates, and are separated only when a split would
    otherwise exceed that error bound.

    Null or infinite coordinates sort first, null is treated as a regular group, and a size that is null or below
    1 counts as 1. Tied and duplicate rows are distributed like any others and each get their own slot. With few
    rows, or a row larger than the target, some shards stay empty. Input columns are materialized and returned,
    except that ``shard`` and ``slot`` are overwritten; omit the text unless the shards will be written.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and a positive target_bytes or shards but not both"
        )
    points = _build_points(docs, size, dimensions, group)
    totals = aggregate(
        points, rows="count(*)", weight="coalesce(sum(weight), 0)"
    ).first()
    shards = shards or max(1, math.ceil(totals.weight / target_bytes))

    shard_counts = [shards]
    points = points.selectExpr("*", "0 AS node")
    while max(shard_counts) > 1:
        nodes = _choose_split_axes(points, shard_counts, len(dimensions))
        split_key = f"array({_axis_key_columns(len(dimensions))})[{_lookup_by_node([node.axis for node in nodes], 'int')}]"
        keyed_points = points.selectExpr("*", f"{split_key} AS key")
        while any(node.cut is None for node in nodes):
            _refine_split_points(keyed_points, nodes, tolerance)
        child_node = (
            f"2 * node + int(key >= {_lookup_by_node([node.cut for node in nodes])})"
        )
        points = with_pushdown_barrier(
            keyed_points.selectExpr("* EXCEPT (node, key)", f"{child_node} AS node"),
            "node",
        )
        shard_counts = [
            child_count
            for count in shard_counts
            for child_count in (_left_shard_count(count), count // 2)
        ]

    shard_ids = iter(range(shards))
    shard = _lookup_by_node(
        [next(shard_ids) if count else None for count in shard_counts], "int"
    )
    num_buckets = max(_MIN_RUNS_PER_SHARD, totals.rows // (shards * _ROWS_PER_RUN))
    bucket = f"int(pmod(xxhash64(shiftright(tie, {_REPEAT_BITS})), {num_buckets}))"
    sharded = points.selectExpr(
        f"* EXCEPT ({_axis_key_columns(len(dimensions))})",
        f"{shard} AS shard",
        f"{bucket} AS run",
    )
    return restore_columns(_with_slots(materialize(sharded)), docs, "shard", "slot")


def write_shards(
    sharded: DataFrame, path: str, *, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` as a new Parquet table partitioned by shard.

    Large shards are written by multiple tasks. Rows within each file are sorted by slot.
    """
    repartitioned = sharded.repartition(
        "shard", F.expr(f"slot div {literal(rows_per_file)}")
    )
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _build_points(
    docs: DataFrame, size: Sql, dimensions: Sequence[Sql], group: Sql | None
) -> DataFrame:
    """Materialize the rows and add a ``weight`` and one key per dimension, min-max scaled over the corpus."""
    fields = docs.selectExpr(*dimensions).schema.fields
    coordinates = {
        f"x{axis}": _coordinate(dimension, isinstance(field.dataType, NumericType))
        for axis, (dimension, field) in enumerate(zip(dimensions, fields))
    }
    row_hash = (
        f"shiftleft(pmod(xxhash64(doc_id, 1), {1 << _ID_BITS}), {_REPEAT_BITS})"
        f" + pmod(xxhash64(monotonically_increasing_id()), {1 << _REPEAT_BITS})"
    )
    weight = f"greatest(bigint({size}), 1L)"
    group_hash = f"xxhash64({group or 'doc_id'})"
    points = materialize(
        stash_columns(
            docs, weight=weight, kin=group_hash, own_bits=row_hash, **coordinates
        )
    )
    if group:
        group_minimums = aggregate(
            points, "kin", **{name: f"min({name})" for name in coordinates}
        )
        points = materialize(
            skew_join(points.drop(*coordinates), group_minimums, "kin")
        )

    bounds = aggregate(
        points, **{name: f"array(min({name}), max({name}))" for name in coordinates}
    ).first()
    keys = {}
    for axis, (name, (low, high)) in enumerate(zip(coordinates, bounds)):
        scaled = (
            f"({name} - {literal(low)}) / {literal(high - low)}"
            if low != high
            else f"{name} * 0"
        )
        quantized = (
            f"coalesce(1 + bigint({scaled} * {(1 << _COORDINATE_BITS) - 2}), 0L)"
        )
        keys[f"key{axis}"] = f"shiftleft({quantized}, {_TIEBREAK_BITS}) + tie"
    tiebreaker = f"shiftleft(pmod(kin, {1 << _GROUP_BITS}), {_ID_BITS + _REPEAT_BITS}) + own_bits AS tie"
    return (
        points.selectExpr("*", tiebreaker)
        .selectExpr("*", *alias_expressions(keys))
        .drop("kin", "own_bits", *coordinates)
    )


def _coordinate(dimension: Sql, is_numeric: bool) -> Sql:
    if is_numeric:
        return f"if(abs(double({dimension})) < 1e300, double({dimension}), NULL)"
    return f"if(({dimension}) IS NULL, NULL, double(xxhash64({dimension})))"


def _choose_split_axes(
    points: DataFrame, shard_counts: Sequence[int], num_axes: int
) -> list[_SplitNode]:
    """Choose each node's widest axis. Empty and single-shard nodes assign all rows to the left child."""
    spans = ", ".join(
        f"struct(min(key{axis}) AS low, max(key{axis}) AS high)"
        for axis in range(num_axes)
    )
    nodes = [_SplitNode() for _ in shard_counts]
    for stats in aggregate(
        points, "node", weight="sum(weight)", spans=f"array({spans})"
    ).collect():
        if (count := shard_counts[stats.node]) > 1:
            widths = [
                (span.high >> _TIEBREAK_BITS) - (span.low >> _TIEBREAK_BITS)
                for span in stats.spans
            ]
            axis = widths.index(max(widths))
            nodes[stats.node] = _SplitNode(
                axis,
                stats.weight,
                stats.weight * _left_shard_count(count) // count,
                *stats.spans[axis],
                None,
            )
    return nodes


def _refine_split_points(
    keyed_points: DataFrame, nodes: Sequence[_SplitNode], tolerance: float
) -> None:
    """Narrow each unresolved node to its median bin, and split at a bin edge once the bin is within tolerance."""
    for median_bin in _find_median_bins(keyed_points, nodes):
        node = nodes[median_bin.node]
        if node.cut is None:
            node.low, node.high = median_bin.low, median_bin.high
            if (
                median_bin.low == median_bin.high
                or median_bin.weight <= tolerance * node.weight
            ):
                node.cut = (
                    median_bin.low
                    if 2 * (node.wanted - median_bin.before) <= median_bin.weight
                    else median_bin.high + 1
                )


def _find_median_bins(
    keyed_points: DataFrame, nodes: Sequence[_SplitNode]
) -> list[Row]:
    low = _lookup_by_node([node.low for node in nodes])
    high = _lookup_by_node([node.high for node in nodes])
    in_range_bin = f"(key - {low}) div (({high} - {low}) div {_HISTOGRAM_BINS} + 1)"
    bin_number = f"CASE WHEN key < {low} THEN -1 WHEN key > {high} THEN {_HISTOGRAM_BINS} ELSE {in_range_bin} END"
    binned = keyed_points.selectExpr("node", "key", "weight", f"{bin_number} AS bin")
    histogram = aggregate(
        binned, "node", "bin", weight="sum(weight)", low="min(key)", high="max(key)"
    )
    cumulative = histogram.selectExpr(
        "*", "sum(weight) OVER (PARTITION BY node ORDER BY bin) - weight AS before"
    )
    target_weight = _lookup_by_node([node.wanted for node in nodes])
    return cumulative.where(
        f"{target_weight} - before BETWEEN 0 AND weight - 1"
    ).collect()


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Number each shard's rows per hash bucket (``run``), so that no task sorts an entire shard."""
    first_slot = "sum(rows) OVER (PARTITION BY shard ORDER BY run) - rows AS first_slot"
    bucket_offsets = aggregate(sharded, "shard", "run", rows="count(*)").selectExpr(
        "shard", "run", first_slot
    )
    slot = "first_slot + row_number() OVER (PARTITION BY shard, run ORDER BY tie) - 1 AS slot"
    return sharded.join(bucket_offsets, ["shard", "run"]).selectExpr("*", slot)


def _left_shard_count(shards: int) -> int:
    return shards - shards // 2


def _axis_key_columns(num_axes: int) -> Sql:
    return ", ".join(f"key{axis}" for axis in range(num_axes))


def _lookup_by_node(values: Sequence[int | None], element_type: str = "bigint") -> Sql:
    return f"{array_literal(values, element_type)}[node]"
