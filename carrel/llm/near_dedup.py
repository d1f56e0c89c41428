"""Near-duplicate clustering: SuperMinHash signatures, LSH banding, exact Jaccard verification, and union-find.

1. Identical texts are deduplicated into one *node*, with a key for each band of its signature.
2. Nodes that share a key share a bucket, whose lowest node is its *leader*. All buckets with the same leader form
   a *candidate group* (``circles`` in the schema), so texts that collide in many bands are still compared only a
   few times. Candidate pairs are never materialised.
3. A task verifies a group's texts on their full shingle sets and merges the matches.
4. A group too large for one task is *oversized*. It is hash-partitioned into blocks in two independent ways, which
   merges a large cluster of near duplicates in linear time. Of the texts that remain in separate components, those
   sharing too few shingles with other components to match are pruned, which resolves groups caused by a common
   passage. The rest are compared block by block, skipping pairs within the largest component. No possible match
   among the candidates is dropped.
5. The tasks' union-find forests are merged into the final connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carrel.functions import Sql, literal
from carrel.llm.batches import (
    to_list_array,
    iter_chunk_slices,
    split_words,
    with_arrow_column,
)
from carrel.llm.columns import (
    TEXT_OR_EMPTY,
    WORD_PATTERN,
    restore_columns,
    stash_columns,
)
from carrel.llm.lanes import SALT, SALT_BITMASK, salted_left_join
from carrel.llm.linking import Candidate, link_similar_groups
from carrel.llm.signatures import (
    ShingleSets,
    compute_band_keys,
    build_shingle_sets,
    super_min_hash,
)
from carrel.operators.graphs import connected_components
from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate, union_by_name
from carrel.sources.folders import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have at least ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace and ASCII-lowercased, and shingles are compared as 64-bit hashes.
    A signature's ``slots`` are split into the longest bands that keep the false negative probability at most
    ``max_miss`` for a pair at the threshold, and far lower above it: by default 36 bands of five.
    A block holds about ``block_texts`` texts or ``block_shingles`` shingles, whichever limit is reached first.
    """

    shingle_words: int = 5
    percent: int = 80
    slots: int = 180
    max_miss: float = 1e-6
    block_texts: int = 1000
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if min(vars(self).values()) <= 0 or self.percent > 100:
            raise ValueError("every setting must be positive, and percent at most 100")
        if self._miss(1) > self.max_miss:
            raise ValueError(
                f"{self.slots} slots are too few to find pairs of {self.percent} percent that surely"
            )

    @property
    def band_slots(self) -> int:
        """The number of signature slots per band."""
        return max(
            length
            for length in range(1, self.slots + 1)
            if self._miss(length) <= self.max_miss
        )

    @property
    def bands(self) -> int:
        """The number of bands."""
        return self.slots // self.band_slots

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build the shingle sets for a chunk of texts."""
        return build_shingle_sets(
            split_words(pc.ascii_lower(texts)), self.shingle_words
        )

    def _miss(self, band_slots: int) -> float:
        return (1 - (self.percent / 100) ** band_slots) ** (self.slots // band_slots)


def mark_near_copies(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the lowest id in the row's connected component) and ``kept``.

    A row is kept if its id equals ``component_id``. Texts are never truncated. A text that is null or has no words
    has no shingles and matches nothing. ``component_id`` is null only if the component has no non-null id. Rows are
    matched on text alone: duplicate rows get the same result, and sharing an id does not link different texts.
    Input columns are preserved unless an output column has the same name.
    """
    keyed_df = _with_dedup_key(docs)
    clustered_df = salted_left_join(
        keyed_df, _cluster_texts(keyed_df, likeness), ["text_key"]
    )
    return restore_columns(
        clustered_df, docs, "n_shingles", "component_id", kept="doc_id <=> component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one input row per component: the one ``mark_near_copies`` keeps, or one of them on a tie."""
    keyed_df = _with_dedup_key(docs)
    duplicate_keys = (
        _cluster_texts(keyed_df, likeness).where("NOT leads").select("text_key")
    )
    row_number = (
        "row_number() OVER (PARTITION BY text_key ORDER BY doc_id NULLS LAST) AS place"
    )
    return restore_columns(
        keyed_df.selectExpr("*", row_number)
        .where("place = 1")
        .join(duplicate_keys, "text_key", "left_anti"),
        docs,
    )


def _with_dedup_key(docs: DataFrame) -> DataFrame:
    """Add ``text_key``, a hash of the text. Texts without words must not match each other, so they use their id."""
    text_key = f"if(text RLIKE {literal(WORD_PATTERN)}, unhex(md5(text)), binary(concat_ws('', doc_id)))"
    return stash_columns(
        docs,
        doc_id="doc_id",
        lane=SALT,
        text=TEXT_OR_EMPTY,
        text_key=f"coalesce({text_key}, X'')",
    )


def _cluster_texts(keyed_df: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each distinct text's component id and whether it is that component's representative (``leads``)."""
    nodes = materialize(_build_nodes(keyed_df, likeness))
    memberships = materialize(_build_candidate_groups(nodes, likeness))
    texts = materialize(_get_candidate_texts(keyed_df, nodes, memberships))

    tiles = texts.selectExpr("node", "text", "inline(circles)").selectExpr(
        "*",
        f"explode(array_distinct(array({_block_id('blocks', 0)}, {_block_id('blocks', 1)}))) AS tile",
    )
    edges = _verify_candidates(
        tiles.selectExpr("leader", "tile", "0L AS side", "node AS component", "text"),
        likeness,
    )
    components = connected_components(edges)
    if not (oversized := memberships.where("blocks > 1")).isEmpty():
        cross_block_edges = materialize(
            _link_oversized_groups(oversized, components, texts, likeness)
        )
        if not cross_block_edges.isEmpty():
            components = connected_components(
                union_by_name([components.toDF("source", "target"), cross_block_edges])
            )

    members = materialize(
        components.join(nodes.select("node", "text_key", "first_id"), "node")
    )
    representatives = aggregate(
        members,
        "component",
        head="min(struct(first_id IS NULL AS unnamed, first_id, text_key))",
    )
    return nodes.join(
        skew_join(members, representatives, "component").select("node", "head"),
        "node",
        "left",
    ).selectExpr(
        "text_key",
        "lanes",
        "n_shingles",
        "coalesce(head.first_id, first_id) AS component_id",
        "head IS NULL OR head.text_key = text_key AS leads",
    )


def _build_nodes(keyed_df: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id that is only stable once the result is materialised."""
    sketch_type = "struct<n_shingles: bigint, buckets: array<bigint>>"
    sketched = with_arrow_column(
        keyed_df, "sketch", sketch_type, lambda: partial(_compute_lsh_buckets, likeness)
    )
    distinct = aggregate(
        sketched,
        "text_key",
        first_id="min(doc_id)",
        lanes=SALT_BITMASK,
        sketch="first(sketch)",
    )
    return distinct.selectExpr(
        "monotonically_increasing_id() AS node",
        "text_key",
        "first_id",
        "lanes",
        "sketch.*",
    )


def _compute_lsh_buckets(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = likeness.sets(texts)
    band_keys = compute_band_keys(
        super_min_hash(shingle_sets, likeness.bands * likeness.band_slots),
        likeness.bands,
    )
    buckets = to_list_array(
        np.arange(len(texts) + 1) * likeness.bands, band_keys.reshape(-1)
    )
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(shingle_sets.offsets)), buckets], ["n_shingles", "buckets"]
    )


def _build_candidate_groups(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per node and group, with its ``load`` (fraction of a block) and the group's ``blocks`` count."""
    buckets = nodes.where("n_shingles > 0").selectExpr(
        "node", "n_shingles", "explode(buckets) AS bucket"
    )
    shared_buckets = aggregate(
        buckets, "bucket", leader="min(node)", members="count(*)"
    ).where("members > 1")
    memberships = materialize(
        skew_join(buckets, shared_buckets, "bucket")
        .select("leader", "node", "n_shingles")
        .distinct()
    )
    load = f"least(1D, greatest(n_shingles / {likeness.block_shingles}, 1 / {likeness.block_texts}))"
    memberships = memberships.selectExpr("leader", "node", f"{load} AS load")
    return skew_join(
        memberships,
        materialize(aggregate(memberships, "leader", blocks="ceil(sum(load))")),
        "leader",
    )


def _get_candidate_texts(
    keyed_df: DataFrame, nodes: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the text of each candidate node, with its candidate groups (at most one per band) in ``circles``."""
    groups_by_node = aggregate(
        memberships, "node", circles="collect_list(struct(leader, blocks))"
    )
    candidate_nodes = materialize(
        groups_by_node.join(nodes.select("node", "text_key"), "node")
    )
    return (
        aggregate(keyed_df, "text_key", text="first(text)")
        .join(candidate_nodes, "text_key")
        .drop("text_key")
    )


def _link_oversized_groups(
    oversized: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return the edges between components that were missed when oversized groups were split into blocks."""
    memberships = oversized.join(components, "node", "left").selectExpr(
        "leader", "node", "load", "coalesce(component, node) AS component"
    )
    unresolved_groups = aggregate(
        memberships, "leader", is_divided="min(component) != max(component)"
    ).where("is_divided")
    memberships = materialize(
        skew_join(memberships, unresolved_groups, "leader", "left_semi")
    )
    oversized_group_texts = texts.where(
        "exists(circles, circle -> circle.blocks > 1)"
    ).select("node", "text")
    candidates = materialize(
        oversized_group_texts.join(
            memberships.select("node", "component").distinct(), "node"
        )
    )
    memberships = materialize(
        memberships.join(
            _filter_linkable_candidates(candidates, likeness), "node", "left_semi"
        )
    )
    return _verify_candidates(
        _build_block_pairs(
            memberships.join(candidates.drop("component"), "node"), memberships
        ),
        likeness,
    )


def _filter_linkable_candidates(
    candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep nodes that share at least ``percent`` of their shingles with other components, as any match requires."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = likeness.sets(texts)
        return to_list_array(shingle_sets.offsets, shingle_sets.members.view(np.int64))

    shingles = with_arrow_column(
        candidates, "shingles", "array<bigint>", lambda: compute_shingles
    ).selectExpr("node", "component", "explode(shingles) AS shingle")
    common_shingles = aggregate(
        shingles, "shingle", is_common="min(component) != max(component)"
    ).where("is_common")
    flagged = skew_join(shingles, common_shingles, "shingle", "left")
    counts = aggregate(flagged, "node", own="count(*)", common="count(is_common)")
    return counts.where(f"100 * common >= {likeness.percent} * own").select("node")


def _build_block_pairs(texts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Pair each block outside a group's largest component with itself, later such blocks and that component's blocks."""
    loads = aggregate(memberships, "leader", "component", load="sum(load)")
    group_stats = aggregate(
        loads,
        "leader",
        main="max(struct(load, component))",
        total="sum(load)",
        parts="count(*)",
    )
    layout = group_stats.where("parts > 1").selectExpr(
        "leader",
        "main.component AS main",
        "ceil(total - main.load) AS outside",
        "ceil(main.load) AS inside",
    )
    side = f"if(component = main, outside + {_block_id('inside', 2)}, {_block_id('outside', 2)}) AS side"
    opposite = "explode(sequence(0L, if(component = main, outside, outside + inside) - 1)) AS opposite"
    tile = (
        "least(side, opposite) * (outside + inside) + greatest(side, opposite) AS tile"
    )
    replicated = skew_join(texts, materialize(layout), "leader").selectExpr(
        "*", side, opposite
    )
    return replicated.selectExpr("leader", tile, "side", "component", "text")


def _block_id(n_blocks: Sql, seed: int) -> Sql:
    return f"pmod(xxhash64(leader, node, {seed}), {n_blocks})"


def _verify_candidates(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return verified (source, target) edges between components. A task holds one tile's shingle sets at a time."""

    def iter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], Candidate]]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                shingle_sets = likeness.sets(batch["text"][chunk])
                columns = (
                    batch[name][chunk].to_pylist()
                    for name in ("leader", "tile", "component", "side")
                )
                for leader, tile, *candidate in zip(
                    *columns, np.split(shingle_sets.members, shingle_sets.offsets[1:-1])
                ):
                    yield (leader, tile), Candidate(*candidate)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for _, tile in groupby(iter_candidates(batches), itemgetter(0))
            for edge in link_similar_groups(
                [candidate for _, candidate in tile], likeness.percent
            )
        )
        while edge_batch := list(islice(edges, 10_000)):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
                names=["source", "target"],
            )

    sorted_tiles = tiles.repartition("leader", "tile").sortWithinPartitions(
        "leader", "tile", "side"
    )
    return sorted_tiles.mapInArrow(verify_partition, "source bigint, target bigint")
