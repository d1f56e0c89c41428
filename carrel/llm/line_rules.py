"""Line-level document cleaning, rejecting documents with too little text left. Pure Spark SQL, no shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from carrel.functions import Sql, literal
from carrel.llm.columns import (
    TEXT_OR_EMPTY,
    WORD_PATTERN,
    extract_all_matches,
    with_pushdown_barrier,
    restore_columns,
    matched_length,
    stash_columns,
)

# Lower-case regexes for legal, consent and sharing notices.
BOILERPLATE_PATTERNS = (
    "all rights reserved",
    r"(copyright|©|\(c\)) ?(© ?)?\d{4}",
    "(licensed|released|distributed) under (the .*licen[cs]e|cc[ -]by|a creative commons)",
    "privacy policy",
    "terms (of use|of service|and conditions)",
    "(uses?|accept( all)?) cookies",
    "cookie (policy|settings)",
    "enable javascript",
    "(subscribe to|sign up for) our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

# Lower-case regexes for link and button labels that make up a whole line.
NAVIGATION_PATTERNS = (
    "home",
    "menu",
    "search",
    "(log|sign) ?(in|out|up)",
    "(next|previous)( page| post)?",
    r"page \d+ of \d+",
    "(read|learn|show) more",
    "back to top",
    "skip to (main )?content",
    "share( this)?",
)

_SEPARATOR = r"\s[|•·›»>/]\s"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(\s|$)|[。！？।؟]"""
_PUNCTUATION_PATTERN = r"[\p{P}\p{S}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]+"

FAILURE_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Patterns and thresholds for rejecting lines and documents.

    A line is *navigation* if it matches one of the ``controls``, or has two or more separators between entries
    that average at most ``menu_entry_length`` characters. It is *boilerplate* if it contains one of the ``notices``
    and has at most ``notice_length`` characters; a longer line is treated as prose that only mentions one. It fails
    on *punctuation* if it has no sentence terminator, or if it has more than ``free_marks`` punctuation marks and
    symbols and they exceed ``max_mark_share`` of its length.

    A document fails if it has under ``min_words`` words, if over ``max_repeat_percent`` of them are in repeated
    trigrams, or if its failed lines contain over ``max_loss`` of its characters, excluding newlines.
    """

    notices: tuple[str, ...] = BOILERPLATE_PATTERNS
    controls: tuple[str, ...] = NAVIGATION_PATTERNS
    notice_length: int = 160
    menu_entry_length: int = 25
    free_marks: int = 8
    max_mark_share: float = 0.15
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss: float = 0.4


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text`` (the text without its failed lines), the ``kept`` flag, and the underlying metrics.

    The metrics describe the original text: ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the lines with a word that duplicate an earlier line; and ``n_repeat_words``, the words in
    repeated trigrams. ``base_failed`` flags texts that are too short or too repetitive.
    ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count each failed line under the
    first rule it violates, and ``lost_share`` is their fraction of the characters. Blank lines are preserved.

    Rows are evaluated independently, so ids, duplicate rows and other columns have no effect. Output columns
    overwrite input columns of the same name. A null or empty text has zero counts and is not kept. Thresholds
    are inclusive. The cost for a long text is dominated by one sort of its words.
    """
    df = stash_columns(docs, text=TEXT_OR_EMPTY).selectExpr(
        "*",
        f"{extract_all_matches('text', WORD_PATTERN)} AS words",
        r"split(text, '\n', -1) AS lines",
    )
    df = _with_repeated_trigrams(df).selectExpr(
        "*",
        f"transform(lines, line -> struct(line, {_line_failure_reason('line', rules)} AS fault)) AS judged",
    )
    df = df.selectExpr(
        "*", f"filter(lines, line -> line RLIKE {literal(WORD_PATTERN)}) AS worded"
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": matched_length("text", _SYMBOL_PATTERN),
        "n_dup_lines": "size(worded) - size(array_distinct(worded))",
        "n_repeat_words": "size(array_distinct(flatten(transform(repeats, at -> array(at, at + 1, at + 2)))))",
    } | {
        f"n_{reason}_lines": f"size(filter(judged, each -> each.fault = '{reason}'))"
        for reason in FAILURE_REASONS
    }
    removed_chars = "aggregate(judged, 0L, (sum, each) -> sum + if(each.fault IS NULL, 0, length(each.line)))"
    metrics_df = df.selectExpr(
        "*",
        *(f"bigint({count}) AS {name}" for name, count in counts.items()),
        f"{removed_chars} / greatest(length(text) - size(lines) + 1, 1) AS lost_share",
        r"concat_ws('\n', filter(judged, each -> each.fault IS NULL).line) AS clean_text",
    )
    base_failed = f"(n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words)"
    return restore_columns(
        with_pushdown_barrier(metrics_df, *counts, "lost_share"),
        docs,
        *counts,
        "lost_share",
        "clean_text",
        base_failed=base_failed,
        kept=f"NOT {base_failed} AND lost_share <= {literal(rules.max_loss)}",
    )


def _line_failure_reason(line: Sql, rules: LineRules) -> Sql:
    """Return a SQL expression for the first rule a line violates, or null if it passes."""

    def matches_any(template: str, patterns: tuple[str, ...]) -> Sql:
        pattern = literal(template.format("|".join(patterns)))
        return (
            f"length({line}) <= {rules.notice_length} AND lower({line}) RLIKE {pattern}"
            if patterns
            else "FALSE"
        )

    # After an opening guillemet, a closing one ends a quotation and is not a separator.
    is_menu = (
        f"regexp_count({line}, {literal(_SEPARATOR)}) >= greatest(2, length({line}) / {rules.menu_entry_length} - 1)"
        f" AND NOT contains({line}, '«')"
    )
    max_marks = f"greatest({rules.free_marks}, {literal(rules.max_mark_share)} * length({line}))"
    is_control = matches_any(r"^\W*({})\W*$", rules.controls)
    return f"""CASE
        WHEN NOT {line} RLIKE {literal(WORD_PATTERN)} THEN NULL
        WHEN {is_menu} OR {is_control} THEN 'navigation'
        WHEN {matches_any("{}", rules.notices)} THEN 'boilerplate'
        WHEN NOT {line} RLIKE {literal(_SENTENCE_END)} THEN 'punctuation'
        WHEN {matched_length(line, _PUNCTUATION_PATTERN)} > {max_marks} THEN 'punctuation'
    END"""


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of repeated word trigrams, found by sorting so duplicates are adjacent."""
    shifted = ", ".join(f"slice(words, {start}, size(words))" for start in (1, 2, 3))
    df = df.selectExpr(
        "*", f"sort_array(arrays_zip({shifted}, sequence(0, size(words)))) AS runs"
    )
    # Compare the last word first, since that is where adjacent sorted trigrams most often differ.
    equals_next = " AND ".join(
        f"runs[i].`{field}` = get(runs, i + 1).`{field}`" for field in (2, 1, 0)
    )
    duplicate_indices = f"filter(sequence(0, size(words)), i -> {equals_next})"
    return df.selectExpr(
        "*",
        f"flatten(transform({duplicate_indices}, i -> array(runs[i].`3`, runs[i + 1].`3`))) AS repeats",
    )
