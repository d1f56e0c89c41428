"""Test exact deduplication against a pure-Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from carrel.llm.columns import fold_ascii
from carrel.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies, md5_bytes
from tests.llm.corpus import (
    ASCII_LOWER,
    assert_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_multiset, get_physical_plan

LONG_TEXT = "word " * 400_000
ROWS = [
    *enumerate(
        [
            "Same",
            "sAME",
            "same ",
            "Été",
            "été",
            "ÉTé",
            None,
            "",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT + "A",
        ]
    ),
    *[(20, "repeated row")] * 2,
    *[(21, "one id"), (21, "two texts"), (None, "same"), (None, "no id")],
    *((doc_id, "a frequent text") for doc_id in range(100, 400)),
]


def by_length(text):
    """Return a SQL expression that hashes text by its length to force collisions."""
    return f"binary(string(length({text})))"


def compute_expected_groups(normalise):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[normalise(text or "")].append(doc_id)
    return groups.values()


@pytest.mark.parametrize("digest", [md5_bytes, by_length])
@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_by_byte_equality_regardless_of_hash_collisions(
    spark, digest, keep, choose
):
    expected_marked = Counter()
    expected_deduplicated = Counter()
    for ids in compute_expected_groups(lambda text: text.translate(ASCII_LOWER)):
        canonical_id = choose(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        expected_marked.update(
            (doc_id, canonical_id, len(ids), doc_id == canonical_id) for doc_id in ids
        )
        expected_deduplicated[(canonical_id,)] += 1
    options = {"normalise": fold_ascii, "keep": keep, "digest": digest}
    docs = create_documents_df(spark, ROWS)
    assert (
        collect_multiset(mark_exact_copies(docs, **options).drop("text"))
        == expected_marked
    )
    assert (
        collect_multiset(drop_exact_duplicates(docs, **options), "doc_id")
        == expected_deduplicated
    )


def test_default_is_case_sensitive_and_keeps_smallest_id(spark):
    docs = create_documents_df(spark, [(3, "a"), (2, "a"), (1, "A")])
    assert collect_multiset(drop_exact_duplicates(docs)) == {(1, "A"): 1, (2, "a"): 1}


def test_partially_deduplicates_before_shuffle(spark):
    assert "Partial" in get_physical_plan(
        drop_exact_duplicates(create_documents_df(spark, ROWS[:2]))
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert mark_exact_copies(create_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    docs = with_conflicting_columns(
        create_documents_df(spark, ROWS[:3]), "content", "place", "keep_id"
    )
    assert_columns_preserved(mark_exact_copies(docs), "kept")
    assert drop_exact_duplicates(docs).columns == docs.columns


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError):
        drop_exact_duplicates(create_documents_df(spark, []), keep="first")
