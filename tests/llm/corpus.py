"""Helpers for building small test corpora. All text, credentials and insults in these tests are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from tests.support import create_df

ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Names that collide with the operators' temporary and output columns.
CONFLICTING_COLUMNS = (
    "lane",
    "words",
    "digest",
    "node",
    "row",
    "_given_0",
    "KEPT",
    "score",
    "a.b",
)


def create_documents_df(spark, rows):
    """Create a DataFrame with three partitions from (doc_id, text) pairs."""
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(docs, *extra_columns):
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return docs.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns])
        ),
    )


def assert_columns_preserved(result_df, *overwritten_columns):
    """Assert that column names are unique and conflicting columns are unchanged, except ``overwritten_columns``."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    row = result_df.first()
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMNS
        if name.lower() not in overwritten_columns
    )


def split_words(text):
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, count):
    """Generate ``count`` words from random syllables."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed, count=80):
    """Generate ``count`` synthetic words grouped into ten-word sentences."""
    words = generate_words(seed, count)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )
