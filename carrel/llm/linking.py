"""Verification of near-duplicate candidates by exact Jaccard similarity, within one bounded block of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from carrel.llm.batches import lengths_to_offsets, concat_ranges


class Candidate(NamedTuple):
    """A text's current group, its side of the comparison, and its shingles."""

    group: int
    side: int
    shingles: np.ndarray


class UnionFind:
    """Disjoint sets, each rooted at its lowest label. Paths stay fully compressed, so a find is a ``roots`` lookup."""

    def __init__(self, labels: np.ndarray):
        self.labels, self.roots = labels, labels.copy()

    def unite(self, indices: np.ndarray) -> None:
        """Merge the sets containing the elements at these indices."""
        roots_to_merge = self.roots[indices]
        self.roots[np.isin(self.roots, roots_to_merge, kind="sort")] = (
            roots_to_merge.min()
        )

    def links(self) -> set[tuple[int, int]]:
        """Return a (label, root) edge for each non-root label."""
        is_child = self.labels != self.roots
        return set(zip(self.labels[is_child].tolist(), self.roots[is_child].tolist()))


def link_similar_groups(
    candidates: Sequence[Candidate], min_percent: int
) -> set[tuple[int, int]]:
    """Merge groups whose texts have at least ``min_percent`` Jaccard similarity, returning one edge per merged group.

    Candidates must be sorted by side. With two sides, only cross-side pairs are compared; with one, all pairs are.
    Pairs already in the same group are skipped, so a block of near duplicates needs few comparisons. Pairs are
    also pruned if too few of their shingles occur more than once in the block to meet the threshold.
    """
    groups = UnionFind(np.array([candidate.group for candidate in candidates]))
    sides = np.array([candidate.side for candidate in candidates])
    sizes = np.array([len(candidate.shingles) for candidate in candidates])
    all_shingles = np.concatenate([candidate.shingles for candidate in candidates])
    _, shingle_ids, doc_freqs = np.unique(
        all_shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
    shared_counts = np.diff(offsets)

    def meets_threshold(
        overlap: np.ndarray, probe: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (sizes[probe] + sizes[others] - overlap)

    eligible = np.flatnonzero(100 * shared_counts >= min_percent * sizes)
    targets = eligible[sides[eligible] == sides[-1]]
    probe_mask = np.zeros(len(doc_freqs), bool)
    for probe in eligible[sides[eligible] == sides[0]]:
        others = targets[
            (targets > probe) & (groups.roots[targets] != groups.roots[probe])
        ]
        others = others[
            meets_threshold(
                np.minimum(shared_counts[probe], shared_counts[others]), probe, others
            )
        ]
        if not len(others):
            continue
        probe_shingle_ids = shingle_ids[offsets[probe] : offsets[probe + 1]]
        probe_mask[probe_shingle_ids] = True
        in_common = probe_mask[
            shingle_ids[concat_ranges(offsets[others], shared_counts[others])]
        ]
        probe_mask[probe_shingle_ids] = False
        overlaps = np.add.reduceat(
            in_common, lengths_to_offsets(shared_counts[others])[:-1], dtype=np.int64
        )
        if len(matches := others[meets_threshold(overlaps, probe, others)]):
            groups.unite(np.append(matches, probe))
    return groups.links()
