"""Fuzzy matching of words against terms, using Levenshtein automata over a trie."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrel.llm.batches import concat_ranges

# The automaton states for each edit count are packed into a 64-bit mask, one bit per character consumed.
MAX_WORD_LENGTH = 62

# A trailing hyphen marks a term as a stem, which matches a suffix of up to MAX_ENDING characters at no edit cost.
OPEN_END, MAX_ENDING = "-", 6

_WORD_BATCH_SIZE = 4096


def is_stem(term: str) -> bool:
    """Return whether the term is a stem, which is matched as a word prefix."""
    return term.endswith(OPEN_END)


def _word_length_bounds(term: str, edits: int) -> tuple[int, int]:
    """Return the minimum and maximum length of a word that can match the term."""
    term_length = len(term.removesuffix(OPEN_END))
    return max(term_length - edits, 1), term_length + edits + MAX_ENDING * is_stem(term)


class FuzzyMatch(NamedTuple):
    """A match between the word at index ``word`` and ``term``, with edit distance ``distance``."""

    word: int
    term: str
    distance: int


class TermTrie:
    """Trie of terms, each with its own maximum edit distance (insertions, deletions and substitutions).

    Nodes are numbered in breadth-first order, so a node's children have contiguous ids.
    """

    def __init__(self, max_edits: Mapping[str, int]):
        for term, edits in max_edits.items():
            if (
                not term.removesuffix(OPEN_END)
                or edits < 0
                or _word_length_bounds(term, edits)[1] > MAX_WORD_LENGTH
            ):
                raise ValueError(
                    f"a term and its edits must come to between 1 and {MAX_WORD_LENGTH} characters"
                )
            if OPEN_END in term[:-1]:
                raise ValueError(
                    f"{term!r} is not one word: a hyphen can only end a stem"
                )
        prefixes = {""} | {
            term[:length] for term in max_edits for length in range(1, len(term) + 1)
        }
        self._prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(self._prefixes)}
        parents = [node_ids[prefix[:-1]] for prefix in self._prefixes[1:]]
        self._first_child = 1 + np.searchsorted(parents, np.arange(len(node_ids) + 1))
        edge_labels = [ord(prefix[-1]) if prefix else -1 for prefix in self._prefixes]
        self._alphabet, self._letter = np.unique(edge_labels, return_inverse=True)
        self._is_open = np.array([is_stem(prefix) for prefix in self._prefixes])

        # Per node: its own term's edit limit (-1 if none), and its subtree's highest limit and word length bounds.
        self._accepts = np.full(len(node_ids), -1)
        self._allows = np.zeros(len(node_ids), int)
        self._shortest = np.full(len(node_ids), MAX_WORD_LENGTH)
        self._longest = np.zeros(len(node_ids), int)
        for term, edits in max_edits.items():
            path = [node_ids[term[:length]] for length in range(len(term) + 1)]
            self._accepts[path[-1]] = edits
            self._allows[path] = np.maximum(self._allows[path], edits)
            min_length, max_length = _word_length_bounds(term, edits)
            self._shortest[path] = np.minimum(self._shortest[path], min_length)
            self._longest[path] = np.maximum(self._longest[path], max_length)

    def search(self, words: pa.Array) -> Iterator[FuzzyMatch]:
        """Yield every (word, term) pair that is within the term's maximum edit distance."""
        lengths = pc.utf8_length(words).to_numpy()
        candidate_indices = np.flatnonzero(
            (lengths >= self._shortest[0]) & (lengths <= self._longest[0])
        )
        for start in range(0, len(candidate_indices), _WORD_BATCH_SIZE):
            batch_indices = candidate_indices[start : start + _WORD_BATCH_SIZE]
            for word_idx, node, distance in self._intersect(
                self._positions(words.take(batch_indices)), lengths[batch_indices]
            ):
                yield FuzzyMatch(
                    int(batch_indices[word_idx]), self._prefixes[node], distance
                )

    def _positions(self, words: pa.Array) -> np.ndarray:
        """Return, per word and alphabet character, a bitmask of the 1-based positions where the character occurs."""
        width = self._longest[0]
        code_points = (
            words.to_numpy(zero_copy_only=False)
            .astype(f"U{width}")
            .view(np.int32)
            .reshape(-1, width)
        )
        char_ids = np.searchsorted(self._alphabet, code_points, side="right") - 1
        char_ids[self._alphabet[char_ids] != code_points] = 0
        position_masks = np.zeros((len(words), len(self._alphabet)), np.uint64)
        for position in range(width):
            position_masks[np.arange(len(words)), char_ids[:, position]] |= np.uint64(
                2 << position
            )
        return position_masks

    def _intersect(
        self, position_masks: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Traverse the trie with all words' automata at once, pruning branches with no active states.

        Bit ``i`` of ``states[e]`` is set if the node's prefix is within ``e`` edits of the word's first ``i`` characters.
        """
        accept_mask = np.uint64(1) << lengths.astype(np.uint64)
        valid_mask = (accept_mask << 1) - 1
        word_idx = np.arange(len(lengths))
        node = np.zeros(len(lengths), int)
        states = np.array(
            [
                valid_mask & np.uint64((2 << edits) - 1)
                for edits in range(self._allows[0] + 1)
            ]
        )
        while len(word_idx):
            child_counts = self._first_child[node + 1] - self._first_child[node]
            parent = np.repeat(np.arange(len(word_idx)), child_counts)
            node = concat_ranges(self._first_child[node], child_counts)
            length = lengths[word_idx[parent]]
            in_bounds = (length >= self._shortest[node]) & (
                length <= self._longest[node]
            )
            parent, node = parent[in_bounds], node[in_bounds]
            word_idx = word_idx[parent]
            prev_states = states.take(parent, axis=1)

            states = prev_states << 1 & position_masks[word_idx, self._letter[node]]
            for edits in range(1, len(states)):
                states[edits] |= (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[edits - 1]) << 1
                )
            # A stem matches its suffix at no edit cost, so set every bit above the lowest set bit.
            stem_indices = np.flatnonzero(self._is_open[node])
            states[:, stem_indices] = (
                prev_states[:, stem_indices] | -prev_states[:, stem_indices]
            )
            states &= valid_mask[word_idx]
            active_indices = np.flatnonzero(
                states[self._allows[node], np.arange(len(word_idx))]
            )
            word_idx = word_idx[active_indices]
            node = node[active_indices]
            states = states.take(active_indices, axis=1)

            terminal_indices = np.flatnonzero(self._accepts[node] >= 0)
            distance = (
                states[:, terminal_indices] & accept_mask[word_idx[terminal_indices]]
                == 0
            ).sum(axis=0)
            is_match = distance <= self._accepts[node[terminal_indices]]
            match_indices = terminal_indices[is_match]
            yield from zip(
                word_idx[match_indices].tolist(),
                node[match_indices].tolist(),
                distance[is_match].tolist(),
            )
