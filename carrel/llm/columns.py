"""SQL text expressions, and helpers that prevent name collisions between intermediate and input columns."""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from carrel.functions import Sql, literal
from carrel.operators.shaping import alias_expressions

TEXT_OR_EMPTY: Sql = "coalesce(text, '')"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_all_matches(text: Sql, pattern: str, group: int = 0) -> Sql:
    """Extract the leftmost, non-overlapping matches of a pattern, or one capture group from each."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def matched_length(text: Sql, pattern: str) -> Sql:
    """Count the code points covered by the matches of a pattern."""
    return f"(length({text}) - length(regexp_replace({text}, {literal(pattern)}, '')))"


def fold_ascii(text: Sql) -> Sql:
    """Lowercase A to Z only. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(length({text}) = octet_length({text}), lower({text}), {translated})"


def array_literal(values: Sequence, element_type: str) -> Sql:
    """Build an array literal from one JSON string, since ``array(...)`` creates an expression per element."""
    return f"from_json({literal(json.dumps(list(values)))}, 'array<{element_type}>')"


def stash_columns(docs: DataFrame, /, **temp_columns: Sql) -> DataFrame:
    """Add ``temp_columns`` and rename the input columns to positional aliases to avoid name collisions."""
    stashed_names = [f"_given_{position}" for position in range(len(docs.columns))]
    return docs.selectExpr("*", *alias_expressions(temp_columns)).toDF(
        *stashed_names, *temp_columns
    )


def restore_columns(
    rows: DataFrame, docs: DataFrame, /, *kept: str, **computed: Sql
) -> DataFrame:
    """Restore the stashed columns of ``docs``. Results replace same-named columns in place or are appended."""
    results = {name: name for name in kept} | computed
    remaining, select_exprs = dict(results), []
    for position, name in enumerate(docs.columns):
        if name.lower() not in results:
            select_exprs += alias_expressions({name: f"_given_{position}"})
        elif name.lower() in remaining:
            select_exprs += alias_expressions(
                {name.lower(): remaining.pop(name.lower())}
            )
    return rows.selectExpr(*select_exprs, *alias_expressions(remaining))


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute expensive columns.

    Spark pushes a filter down by inlining its columns' definitions, and a definition inlined into a lambda
    is evaluated once per element. A filter cannot be pushed below the generator that produces its columns.
    """
    column_list = ", ".join(columns)
    return rows.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )
