"""Vectorized shingling and SuperMinHash signatures for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from carrel.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_UNSET = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """Set ``i`` is ``members[offsets[i]:offsets[i + 1]]``: distinct 64-bit hashes in ascending order."""

    members: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(tokenized: TokenizedTexts, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles. Shorter texts yield one shingle; empty texts yield none."""
    word_bytes = tokenized.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    lengths = np.diff(tokenized.offsets)
    # Pad each text so that a short text's only shingle does not overlap the next text.
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[tokenized.ids]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        window_hashes ^= window_hashes >> 29
        window_hashes *= np.uint64(_GAMMA)
        window_hashes += padded[shift : shift + len(window_hashes)]

    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    shingles = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(shingles[is_first], lengths_to_offsets(is_first)[offsets])


def random_bits(seeds: np.ndarray, step: int) -> np.ndarray:
    """Return the SplitMix64 output at the zero-based ``step`` for each seed."""
    bits = seeds + np.uint64(_GAMMA * (step + 1) % 2**64)
    bits = (bits ^ bits >> 30) * np.uint64(_FIRST_MULTIPLIER)
    bits = (bits ^ bits >> 27) * np.uint64(_SECOND_MULTIPLIER)
    return bits ^ bits >> 31


def super_min_hash(sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Compute a ``num_slots``-value signature per set. A slot's collision probability is the Jaccard similarity.

    Implements Ertl's SuperMinHash (2017). Each element draws a permutation of the slots and assigns its
    ``rank``-th slot the candidate value ``rank`` plus a random fraction; each slot keeps the minimum. An element
    with a low value in one slot has higher values in the others, which reduces variance. Ranks are processed in
    order for all elements at once. A set exits early once its slots are filled, since later ranks cannot
    produce smaller values.
    """
    signatures = np.full((len(sets.offsets) - 1, num_slots), _UNSET)
    sizes = np.diff(sets.offsets)
    active_sets = np.flatnonzero(sizes)
    seeds = sets.members
    set_indices = offsets_to_parent_indices(sets.offsets)
    for rank in range(num_slots):
        bits = random_bits(seeds, rank)
        swap_indices = rank + ((bits >> 32) * np.uint64(num_slots - rank) >> 32).astype(
            np.intp
        )
        if rank == 0:
            slot = swap_indices
        else:
            slot = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_slots + slot,
            bits & 0xFFFFFFFF | rank << 32,
        )

        has_unset_slot = signatures[active_sets].max(axis=1) == _UNSET
        is_active = np.repeat(has_unset_slot, sizes[active_sets])
        active_sets = active_sets[has_unset_slot]
        seeds = seeds[is_active]
        set_indices = set_indices[is_active]
        if not len(active_sets):
            break
        if rank == 0:
            # Large sets are complete by now, so permutations are only allocated for elements of small sets.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(seeds)
            )
            row_offsets = np.arange(len(seeds)) * num_slots
            permutations[row_offsets + swap_indices[is_active]] = 0
        else:
            row_offsets = row_offsets[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Compute one LSH key per signature and band by hashing the band index and its slot values."""
    keys = np.tile(
        random_bits(np.arange(bands, dtype=np.uint64), 0), (len(signatures), 1)
    )
    for step, values in enumerate(np.hsplit(signatures, signatures.shape[1] // bands)):
        keys = random_bits(keys ^ values, step)
    return keys.view(np.int64)
