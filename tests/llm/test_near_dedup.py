"""Test near-duplicate clusters against brute-force pairwise comparison, and SuperMinHash against a naive version."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from carrel.llm.batches import lengths_to_offsets
from carrel.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_copies,
)
from carrel.llm.signatures import ShingleSets, random_bits, super_min_hash
from tests.llm.corpus import (
    ASCII_LOWER,
    assert_columns_preserved,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_multiset, collect_tuples, values

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def compute_expected_components(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").translate(ASCII_LOWER))
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, 1))
                if words
            }
        )
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if intersection_size and 100 * intersection_size >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        component_id = min(
            (
                row[0]
                for row, label in zip(rows, labels)
                if label == doc_label and row[0] is not None
            ),
            default=None,
        )
        expected[doc_id, len(shingles), component_id, doc_id == component_id] += 1
    return expected


def generate_near_duplicates(seed, count, length=100, most_edits=5):
    """Yield variants of one text with a few words replaced, so pairs fall on both sides of the similarity threshold."""
    rng = random.Random(seed)
    original = generate_words(seed, length)
    for _ in range(count):
        words = list(original)
        for _ in range(rng.randint(0, most_edits)):
            words[rng.randrange(length)] = rng.choice("xy")
        yield " ".join(words)


def build_sets(hash_arrays):
    return ShingleSets(
        np.concatenate(hash_arrays),
        lengths_to_offsets(np.array([len(hashes) for hashes in hash_arrays])),
    )


def test_components_match_brute_force_comparison(spark):
    chain_words = generate_words(1, 400)
    long_words = generate_words(2, 60_000)
    boundary_words = generate_words(3, 14)
    texts = [
        text for seed in range(10, 16) for text in generate_near_duplicates(seed, 12)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(long_words),
        " ".join(long_words[:-5000]),
        " ".join(long_words[:30_000]),
    ]
    texts += [" ".join(boundary_words[:length]) for length in (7, 8, 6, 14)]
    texts += [None, "", " \n", "One two", "ONE\ttwo ", "one two three", "Été", "été"]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "one two"),
        (None, "no id"),
        (None, None),
        (900, "twice"),
        (900, "twice"),
    ]
    docs = create_documents_df(spark, rows)
    expected = compute_expected_components(rows, 4)
    assert (
        collect_multiset(
            mark_near_copies(docs, SimilarityConfig(shingle_words=4)), *RESULT_COLUMNS
        )
        == expected
    )
    expected_deduplicated = Counter((doc_id,) for doc_id, *_, kept in expected if kept)
    assert (
        collect_multiset(
            drop_near_duplicates(docs, SimilarityConfig(shingle_words=4)), "doc_id"
        )
        == expected_deduplicated
    )


def test_large_candidate_groups_preserve_all_matches(spark):
    shared_prefix = generate_words(4, 100)
    overlapping_docs = [
        shared_prefix + generate_words(100 + i // 2, 14) + [str(i)] for i in range(160)
    ]
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(5, 200, most_edits=6),
                *map(" ".join, overlapping_docs),
            ]
        )
    )
    expected = compute_expected_components(rows, 5)
    assert (
        collect_multiset(
            mark_near_copies(
                create_documents_df(spark, rows), SimilarityConfig(block_texts=2)
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert mark_near_copies(create_documents_df(spark, [])).isEmpty()
    docs = with_conflicting_columns(
        create_documents_df(spark, [(2, "a b"), (1, "A b")]),
        "text_key",
        "sketch",
        "component_id",
    )
    marked_df = mark_near_copies(docs)
    assert_columns_preserved(marked_df, "kept")
    assert values(marked_df, "component_id") == [1, 1]


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_early_stopping_matches_full_permutation_signature():
    rng, num_slots = np.random.default_rng(6), 12
    hash_arrays = [
        rng.integers(0, 2**64, size, np.uint64) for size in (1, 0, 2, 9, 40, 300)
    ]
    for hashes, signature in zip(
        hash_arrays, super_min_hash(build_sets(hash_arrays), num_slots)
    ):
        expected = [2**64 - 1] * num_slots
        for element in hashes:
            permutation = list(range(num_slots))
            for rank in range(num_slots):
                high_bits, fraction = divmod(
                    int(random_bits(np.array([element]), rank)[0]), 2**32
                )
                swap_index = rank + high_bits * (num_slots - rank) // 2**32
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank * 2**32 + fraction
                )
        assert signature.tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    rng, num_slots = np.random.default_rng(7), 128
    unions = rng.integers(0, 2**64, (1000, 40), np.uint64)
    left, right = (
        super_min_hash(build_sets(list(side)), num_slots)
        for side in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / num_slots


def test_lsh_bands_are_derived_from_threshold(spark):
    assert (SimilarityConfig().bands, SimilarityConfig().band_slots) == (36, 5)
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(percent=5)
    # Documents 2n and 2n + 1 share 40 of their 100 distinct words (Jaccard similarity 0.4).
    rows = [
        (n, " ".join(f"{n // 2}-{word_index + n % 2 * 30}" for word_index in range(70)))
        for n in range(100)
    ]
    marked_df = mark_near_copies(
        create_documents_df(spark, rows), SimilarityConfig(shingle_words=1, percent=40)
    )
    assert dict(collect_tuples(marked_df, "doc_id", "component_id")) == {
        n: n - n % 2 for n in range(100)
    }
