"""A lexicon of abusive terms, and fitting one from labelled examples in any language."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from carrel.functions import literal
from carrel.llm.automata import MAX_ENDING, OPEN_END, TermTrie, is_stem
from carrel.llm.batches import with_arrow_column
from carrel.llm.columns import extract_all_matches
from carrel.operators.shaping import aggregate, top_n
from carrel.sources.folders import materialize

# A term consists of letters and digits. Symbols used to obfuscate letters are allowed between them.
LETTERS, DISGUISES = r"\pL\pM\pN", "@$!*"
_TERM_PATTERN = f"[{LETTERS}](?:[{LETTERS}{DISGUISES}]*[{LETTERS}])?"
_MAX_TERM_LENGTH = 40

# Minimum number of toxic examples, and minimum precision, for a word to become a candidate.
_MIN_EXAMPLES, _MIN_PRECISION = 2, 0.9

# Target number of terms covering each toxic example, in the shortlist and in the final lexicon.
_SHORTLIST_WITNESSES, _LEXICON_WITNESSES = 6, 2

# Maximum number of words with a single clean occurrence that a term may match, per toxic example it covers.
_BACKGROUND_RATE = 0.002

# Stem thresholds: length range, minimum number of mostly toxic word forms, and minimum precision.
_MIN_STEM_LENGTH = 4
_MAX_STEM_LENGTH = 9
_MIN_FORMS = 3
_MIN_STEM_PRECISION = 0.75

_MAX_WEIGHT = 0.95
_EM_ITERATIONS = 100


class Term(NamedTuple):
    """The probability that an exact match in a neutral context makes a text toxic, and the maximum edit distance."""

    weight: float
    max_edits: int = 1


@dataclass(frozen=True)
class Lexicon:
    """Lower-case terms, an allowlist of similar ``innocent`` words, and the ``background`` score when nothing matches.

    A term that ends in a hyphen is a stem: ``"idiot-"`` also matches "idiots" and "idiotisch".
    """

    terms: Mapping[str, Term]
    innocent: frozenset[str] = frozenset()
    background: float = 0.01


class _TermCoverage(NamedTuple):
    """A term's allowed number of ``edits``, and the statistics of the ``words`` it matches within that distance."""

    edits: int
    words: list[Row]


class _TermEvidence(NamedTuple):
    """A term's toxic example ids (repeated per matching word form), its clean count, and its maximum weight."""

    toxic: list[int]
    clean: int
    ceiling: float


def fit_lexicon(
    examples: DataFrame, *, max_candidates: int = 50_000, max_terms: int = 400
) -> Lexicon:
    """Learn up to ``max_terms`` words, and as many stems, from a bounded table of ``text`` and ``label`` (1: toxic).

    Word occurrences are counted in Spark. Of the words that occur almost only in toxic examples, a few per example
    are shortlisted, which drops the many that only appear in near duplicates of one toxic text. A shortlisted word
    becomes a term if it is statistically significant, or if it is needed to cover some examples.

    Each term gets the largest edit distance that avoids matching clean words seen only once, since those estimate
    the false positive rate on unseen words. The clean words it still matches are added to ``innocent``.

    An inflected term is spread over many forms, each too rare to be significant. Their common prefix becomes a
    stem, which pools their evidence and also matches unseen forms.

    Returns an empty lexicon if there are no toxic examples.
    """
    distinct_words = (
        f"array_distinct({extract_all_matches('lower(text)', _TERM_PATTERN)})"
    )
    words = examples.selectExpr("doc_id", "label", f"explode({distinct_words}) AS word")
    counts = aggregate(words, "word", clean="count_if(label != 1)")
    toxic_ids = aggregate(
        words.where("label = 1"), "word", toxic="collect_list(doc_id)"
    )
    word_stats = materialize(
        counts.join(toxic_ids, "word", "left").withColumn(
            "toxic", F.expr("coalesce(toxic, array())")
        )
    )

    candidates = word_stats.where(
        f"size(toxic) >= greatest({_MIN_EXAMPLES}, {_MIN_PRECISION} * (size(toxic) + clean))"
        f" AND length(word) <= {_MAX_TERM_LENGTH}"
    )
    top_candidates = top_n(
        candidates,
        max_candidates,
        F.size("toxic").desc(),
        "clean",
        F.length("word").desc(),
        "word",
    )
    ids_by_candidate = {row.word: set(row.toxic) for row in top_candidates.collect()}
    shortlist = _greedy_set_cover(ids_by_candidate, _SHORTLIST_WITNESSES, max_terms)

    stems = _select_stems(word_stats, max_terms)
    neighbours = _find_fuzzy_neighbours(word_stats, [*shortlist, *stems])
    coverage = {
        term: _choose_edit_tolerance(term, neighbours[term])
        for term in [*shortlist, *stems]
    }
    ids_by_term = {
        term: _get_toxic_example_ids(coverage[term].words) for term in shortlist
    }
    totals = aggregate(examples, rows="count(*)", toxic="count_if(label = 1)").first()
    # Each additional toxic example multiplies the expected number of spurious candidates by the toxic base rate.
    significant = [
        term
        for term in shortlist
        if len(ids_by_candidate)
        * (totals.toxic / totals.rows) ** (len(ids_by_candidate[term]) - _MIN_EXAMPLES)
        < 1
    ]
    selected = {
        *significant,
        *_greedy_set_cover(ids_by_term, _LEXICON_WITNESSES, max_terms),
        *stems,
    }
    stem_forms = {word.word for stem in stems for word in coverage[stem].words}
    return _build_weighted_lexicon(
        {
            term: coverage[term]
            for term in sorted(selected)
            if coverage[term].edits or term not in stem_forms
        },
        totals,
    )


def _select_stems(word_stats: DataFrame, limit: int) -> list[str]:
    """Return prefixes shared by significantly many mostly toxic words. Of nested ones, keep the most significant."""
    word_counts = word_stats.selectExpr(
        "word", "size(toxic) AS toxic", "clean", "int(size(toxic) > clean) AS leans"
    )
    overall = aggregate(word_counts, words="count(*)", chance="avg(leans)").first()
    if not overall.words or not 0 < overall.chance < 1:
        return []
    lengths = f"sequence({_MIN_STEM_LENGTH}, {_MAX_STEM_LENGTH})"
    prefixes = f"transform(filter({lengths}, n -> length(word) - n BETWEEN 0 AND {MAX_ENDING}), n -> left(word, n))"
    stem_stats = aggregate(
        word_counts.selectExpr("*", f"explode({prefixes}) AS stem"),
        "stem",
        forms="count(*)",
        leaning="sum(leans)",
        toxic_share="sum(toxic) / sum(toxic + clean)",
    ).where(f"leaning >= {_MIN_FORMS} AND toxic_share >= {_MIN_STEM_PRECISION}")
    # By the Chernoff bound, the probability of this many mostly toxic forms by chance is below exp(-surprise).
    expected = f"(forms * {literal(overall.chance)})"
    surprise = (
        f"leaning * ln(leaning / {expected})"
        f" + coalesce((forms - leaning) * ln((forms - leaning) / (forms - {expected})), 0D) AS surprise"
    )
    significant = stem_stats.where(f"leaning > {expected}").selectExpr("stem", surprise)
    significant = significant.where(f"surprise > {literal(math.log(overall.words))}")
    stems = []
    for row in top_n(
        significant, limit, F.desc("surprise"), F.length("stem").desc(), "stem"
    ).collect():
        if not any(
            row.stem.startswith(stem) or stem.startswith(row.stem) for stem in stems
        ):
            stems.append(row.stem)
    return [stem + OPEN_END for stem in stems]


def _build_weighted_lexicon(
    coverage: Mapping[str, _TermCoverage], totals: Row
) -> Lexicon:
    """Build a lexicon from the given terms, capping each weight at the term's smoothed precision."""
    true_positives = {
        term: [word for word in entry.words if not _is_false_positive(word)]
        for term, entry in coverage.items()
    }
    ids_by_term = {
        term: _get_toxic_example_ids(words) for term, words in true_positives.items()
    }
    n_covered = len(set().union(*ids_by_term.values()))
    background = (totals.toxic - n_covered + 0.1) / (totals.rows - n_covered + 1)

    evidence = {}
    for term, words in true_positives.items():
        occurrences = (
            [doc_id for word in words for doc_id in word.toxic]
            if is_stem(term)
            else ids_by_term[term]
        )
        n_toxic = len(ids_by_term[term])
        n_clean = sum(word.clean for word in words)
        evidence[term] = _TermEvidence(
            sorted(occurrences),
            n_clean,
            min(_MAX_WEIGHT, (n_toxic - 1) / (n_toxic + n_clean + 1)),
        )
    terms = {
        term: Term(weight, coverage[term].edits)
        for term, weight in _fit_noisy_or(evidence, background).items()
    }
    matched_words = frozenset(
        word.word for entry in coverage.values() for word in entry.words
    )
    return Lexicon(
        terms,
        matched_words
        - {word.word for words in true_positives.values() for word in words},
        background,
    )


def _fit_noisy_or(
    evidence: Mapping[str, _TermEvidence], background: float
) -> dict[str, float]:
    """Fit noisy-or weights by expectation maximisation, using each term's ``ceiling`` as one pseudo-observation.

    A term that also occurs in clean texts, and in toxic ones only alongside other terms, gets too low a weight to
    flag a text on its own.
    """
    weights = {term: stats.ceiling for term, stats in evidence.items()}
    for _ in range(_EM_ITERATIONS):
        clean_prob = defaultdict(lambda: 1 - background)
        for term, stats in evidence.items():
            for doc_id in stats.toxic:
                clean_prob[doc_id] *= 1 - weights[term]
        for term, stats in evidence.items():
            responsibility = sum(
                weights[term] / (1 - clean_prob[doc_id]) for doc_id in stats.toxic
            )
            weights[term] = min(
                stats.ceiling,
                (responsibility + stats.ceiling) / (len(stats.toxic) + stats.clean + 1),
            )
    return weights


def _greedy_set_cover(
    ids_by_word: Mapping[str, set[int]], target_coverage: int, limit: int
) -> list[str]:
    """Greedily select the words covering the most examples still below ``target_coverage``. Ties keep input order."""
    cover_counts, selected = Counter(), []
    queue = [
        (-len(ids_by_word[word]), index, word) for index, word in enumerate(ids_by_word)
    ]
    heapify(queue)
    while queue and len(selected) < limit:
        priority, index, word = heappop(queue)
        gain = sum(
            cover_counts[doc_id] < target_coverage for doc_id in ids_by_word[word]
        )
        if gain < _MIN_EXAMPLES:
            continue
        if gain < -priority:
            heappush(queue, (-gain, index, word))
        else:
            selected.append(word)
            cover_counts.update(ids_by_word[word])
    return selected


def _max_edit_distance(term: str) -> int:
    return 0 if is_stem(term) else (len(term) >= 4) + (len(term) >= 6)


def _find_fuzzy_neighbours(
    word_stats: DataFrame, terms: Sequence[str]
) -> dict[str, list[Row]]:
    """Return the words within each term's maximum edit distance, with their statistics and ``distance``."""
    trie = TermTrie({term: _max_edit_distance(term) for term in terms})
    match_type = pa.list_(pa.struct({"term": pa.string(), "distance": pa.int32()}))

    def find_matches(words: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(words))]
        for word_index, term, distance in trie.search(words):
            matches[word_index].append((term, distance))
        return pa.array(matches, match_type)

    matched = with_arrow_column(
        word_stats,
        "near",
        "array<struct<term: string, distance: int>>",
        lambda: find_matches,
        source="word",
    )
    neighbours = defaultdict(list)
    for row in matched.selectExpr("word", "toxic", "clean", "inline(near)").collect():
        neighbours[row.term].append(row)
    return neighbours


def _choose_edit_tolerance(term: str, neighbours: Sequence[Row]) -> _TermCoverage:
    """Return the largest edit distance that stays within ``_BACKGROUND_RATE``, and the words it matches."""
    for edits in range(_max_edit_distance(term), 0, -1):
        matches = [word for word in neighbours if word.distance <= edits]
        if sum(word.clean == 1 for word in matches) <= _BACKGROUND_RATE * len(
            _get_toxic_example_ids(matches)
        ):
            return _TermCoverage(edits, matches)
    return _TermCoverage(0, [word for word in neighbours if word.distance == 0])


def _is_false_positive(word: Row) -> bool:
    if is_stem(word.term):
        return word.clean > max(len(word.toxic), 1)
    return word.distance > 0 and len(word.toxic) < _MIN_PRECISION * (
        len(word.toxic) + word.clean
    )


def _get_toxic_example_ids(matches: Sequence[Row]) -> set[int]:
    return {
        doc_id
        for word in matches
        if not _is_false_positive(word)
        for doc_id in word.toxic
    }
