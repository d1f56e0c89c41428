"""Language-agnostic text quality features, vectorized over batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrel.llm.batches import offsets_to_parent_indices, split_words
from carrel.llm.signatures import build_shingle_sets

# Each pattern yields one feature: the fraction of a text's words that match it.
_WORD_TYPE_PATTERNS = {
    "ends_sentence": r"\pL[.?。]$",
    "ends_clause": r"\pL[,;:]$",
    "exclaims": "!",
    "has_symbol": r"[#*$%&|<>{}\[\]=\\^~_]",
    "has_digit": r"\d",
    "has_no_letter": r"^\PL+$",
    "overlong": r"^.{30}",
}

_RATIO_FEATURES = (
    *_WORD_TYPE_PATTERNS,
    "plain",
    "capitals",
    "capitalised",
    "echoes",
    "repeated_words",
    "repeated_phrases",
)

# Include the square root of each ratio so that a linear model is sensitive to small values.
FEATURES = (
    "is_blank",
    "log_words",
    "log_word_length",
    *_RATIO_FEATURES,
    *(f"root_{name}" for name in _RATIO_FEATURES),
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``FEATURES``, computed over all words."""
    vocabulary, ids, offsets = tokenized = split_words(texts)
    text_indices = offsets_to_parent_indices(offsets)
    word_counts = np.diff(offsets)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(texts)) / np.maximum(
            word_counts, 1
        )

    def lookup_mean(vocab_values: pa.Array) -> np.ndarray:
        return mean_per_text(vocab_values.to_numpy(zero_copy_only=False)[ids])

    def duplicate_ngram_ratio(width: int) -> np.ndarray:
        ngram_counts = np.maximum(word_counts - width + 1, 1)
        return (word_counts > 0) * (
            1 - np.diff(build_shingle_sets(tokenized, width).offsets) / ngram_counts
        )

    ratios = [
        *(
            lookup_mean(pc.match_substring_regex(vocabulary, pattern))
            for pattern in _WORD_TYPE_PATTERNS.values()
        ),
        lookup_mean(pc.utf8_is_alpha(vocabulary)),
        lookup_mean(pc.utf8_is_upper(vocabulary)),
        lookup_mean(pc.utf8_is_title(vocabulary)),
        mean_per_text(
            (np.diff(ids, prepend=-1) == 0) & (np.diff(text_indices, prepend=-1) == 0)
        ),
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(3),
    ]
    length_features = [
        word_counts == 0,
        np.log1p(word_counts) / 10,
        np.log1p(lookup_mean(pc.utf8_length(vocabulary))) / 3,
    ]
    return np.column_stack([*length_features, *ratios, *np.sqrt(ratios)])
