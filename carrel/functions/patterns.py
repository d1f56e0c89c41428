"""Wildcard matching for the LIKE-style patterns used by library staff.

Patterns are case-insensitive and must match the whole value. ``%`` matches any string, ``_`` any single
character, ``[3-6]`` or ``[abc]`` one of the listed characters, and ``[^abc]`` any character not listed.
Everything else is literal; use ``[%]``, ``[_]`` or ``[[]`` to escape the special characters.
"""

import re
from collections.abc import Sequence

from carrel.functions import Sql, literal
from carrel.functions.filters import ALWAYS, any_of

_TOKEN = re.compile(r"\[(?P<negated>\^?)(?P<members>[^\]]+)\]|.", re.DOTALL)
_CLASS_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)


def matches_pattern(text: Sql, patterns: str | Sequence[str] | None) -> Sql:
    """Match text against a pattern, or any of several patterns. ``None`` disables the filter."""
    if patterns is None:
        return ALWAYS
    if isinstance(patterns, str):
        patterns = [patterns]
    return any_of(
        *(_matches_lowercase(f"lower({text})", pattern.lower()) for pattern in patterns)
    )


def _matches_lowercase(text: Sql, pattern: str) -> Sql:
    # Spark optimizes exact, prefix, suffix and contains LIKE patterns into plain string comparisons.
    if re.fullmatch(r"%?[^%_\[\\]*%?", pattern):
        return f"{text} LIKE {literal(pattern)}"
    return f"{text} RLIKE {literal(_to_regex(pattern))}"


def _to_regex(pattern: str) -> str:
    segments = [""]
    for token in _TOKEN.finditer(pattern):
        if token[0] == "%":
            segments.append("")
        elif token["members"]:
            segments[-1] += _build_character_class(
                token["members"], negated=bool(token["negated"])
            )
        else:
            segments[-1] += "." if token[0] == "_" else _escape_regex_char(token[0])
    if len(segments) == 1:
        return rf"(?s)\A{segments[0]}\z"
    # The earliest match of each middle segment is always sufficient, so use atomic groups to prevent
    # backtracking. This keeps matching linear in the text length, regardless of the number of wildcards.
    first, *middle, last = segments
    atomic_groups = "".join(f"(?>.*?{segment})" for segment in middle)
    return rf"(?s)\A{first}{atomic_groups}.*{last}\z"


def _build_character_class(members: str, negated: bool) -> str:
    ranges = [(low, high or low) for low, high in _CLASS_MEMBER.findall(members)]
    if any(high < low for low, high in ranges):
        raise ValueError(f"the range in [{members}] runs backwards")
    class_body = "".join(
        f"{_escape_regex_char(low)}-{_escape_regex_char(high)}" for low, high in ranges
    )
    return f"[^{class_body}]" if negated else f"[{class_body}]"


def _escape_regex_char(character: str) -> str:
    return character if character.isalnum() else rf"\x{{{ord(character):x}}}"
