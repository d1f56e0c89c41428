"""SentencePiece text normalisation that tracks the source offset of each output byte."""

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_SPACE_BYTE = ord(" ")

# The meta symbol that SentencePiece uses to represent a space within pieces.
SPACE_SYMBOL = "▁"


class AlignedText(NamedTuple):
    """UTF-8 text with the source offset of each byte, plus one offset for the end of the text."""

    text: bytes
    origins: np.ndarray


class Edit(NamedTuple):
    """A replacement for the byte range ``[start, end)``."""

    start: int
    end: int
    replacement: bytes


class CharacterMap:
    """A precompiled character map, laid out as the trie size, a double-array trie and null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._ends_rule = units & 0x100 != 0
        self._offset = units >> 10 << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = charsmap[4 + trie_size :]

    def longest_rules(self, source: bytes) -> dict[int, Edit]:
        """Return the longest matching rule by start offset. Trie traversal is vectorised over all offsets."""
        # 0xFF never occurs in UTF-8, so this sentinel stops any match at the end of the input.
        data = np.frombuffer(source + b"\xff", np.uint8)
        ends = np.zeros(len(data), np.int64)
        values = np.zeros(len(data), np.int64)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._offset[0])
        depth = 0
        while len(starts):
            next_bytes = data[starts + depth]
            nodes = nodes ^ next_bytes
            has_transition = self._label[nodes] == next_bytes
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._offset[nodes]
            ends[starts[is_terminal]], values[starts[is_terminal]] = (
                starts[is_terminal] + depth,
                self._value[nodes[is_terminal]],
            )
        match_starts = np.flatnonzero(ends)
        return {
            start: Edit(
                start,
                end,
                self._replacements[value : self._replacements.index(0, value)],
            )
            for start, end, value in zip(
                match_starts.tolist(),
                ends[match_starts].tolist(),
                values[match_starts].tolist(),
            )
        }


class Normaliser:
    """Applies a SentencePiece model's normalisation, emitting plain spaces instead of ``SPACE_SYMBOL``."""

    def __init__(self, model):
        spec = model.normalizer_spec
        self._map = (
            CharacterMap(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        )
        self._trims = spec.remove_extra_whitespaces
        self._adds_space = spec.add_dummy_prefix
        self._space_follows = model.trainer_spec.treat_whitespace_as_suffix
        user_symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%b))" % symbol_pattern) if user_symbols else None
        )
        self._space_sign = re.compile(SPACE_SYMBOL.encode())

    def __call__(self, source: bytes) -> AlignedText:
        rules = list(self._longest_prefixes(source))
        result, start = _apply_edits(_identity_alignment(source), rules), 0
        if self._trims:
            result, start = _remove_extra_spaces(result), _skip_leading_spaces(
                source, rules
            )
        is_blank = start == len(source)
        result = _apply_edits(
            result,
            (
                Edit(*match.span(), b" ")
                for match in self._space_sign.finditer(result.text)
            ),
        )
        text, origins = result
        if self._adds_space and not self._space_follows and not is_blank:
            text = b" " + text
            origins = np.concatenate([[start], origins], dtype=np.int32)
        if self._trims:
            text = text.rstrip(b" ")
            origins = origins[: len(text) + 1]
        if self._adds_space and self._space_follows and not is_blank:
            text = text + b" "
            origins = np.concatenate([origins, origins[-1:]])
        return AlignedText(text, origins)

    def _longest_prefixes(self, source: bytes) -> Iterable[Edit]:
        """Yield the leftmost-longest, non-overlapping rule matches. User-defined symbols are left unchanged."""
        rules = self._map.longest_rules(source) if self._map else {}
        if self._protected:
            rules |= {
                match.start(): Edit(*match.span(1), match[1])
                for match in self._protected.finditer(source)
            }
        consumed = 0
        for rule in sorted(rules.values()):
            if rule.start >= consumed:
                consumed = rule.end
                yield rule


def _identity_alignment(source: bytes) -> AlignedText:
    """Align the source with itself, mapping each byte to the start offset of its character."""
    origins = np.arange(len(source) + 1, dtype=np.int32)
    if not source.isascii():
        origins[:-1][np.frombuffer(source, np.uint8) & 0xC0 == 0x80] = 0
        np.maximum.accumulate(origins, out=origins)
    return AlignedText(source, origins)


def _apply_edits(aligned: AlignedText, edits: Iterable[Edit]) -> AlignedText:
    """Apply edits, which must be sorted. Each replacement byte maps to the start of the span it replaces."""
    if not (edits := list(edits)):
        return aligned
    parts = []
    repeats = np.ones(len(aligned.origins), np.int64)
    cursor = 0
    for start, end, replacement in edits:
        parts += aligned.text[cursor:start], replacement
        repeats[start:end], cursor = 0, end
        repeats[start] = len(replacement)
    return AlignedText(
        b"".join([*parts, aligned.text[cursor:]]), np.repeat(aligned.origins, repeats)
    )


def _skip_leading_spaces(source: bytes, rules: Iterable[Edit]) -> int:
    """Return the offset of the first source span that does not normalise to exactly one space."""
    rules_by_start = {rule.start: rule for rule in rules}
    start = 0
    while (
        edit := rules_by_start.get(
            start, Edit(start, start + 1, source[start : start + 1])
        )
    ).replacement == b" ":
        start = edit.end
    return start


def _remove_extra_spaces(aligned: AlignedText) -> AlignedText:
    """Strip leading spaces and collapse consecutive spaces, except within a single rule's replacement."""
    data = np.frombuffer(aligned.text, np.uint8)
    origins = aligned.origins[:-1]
    is_non_space = data != _SPACE_BYTE
    keep_mask = np.append(False, is_non_space)[:-1] | (
        np.maximum.accumulate(np.where(is_non_space, origins, -1)) == origins
    )
    return AlignedText(
        data[keep_mask].tobytes(), aligned.origins[np.append(keep_mask, True)]
    )
