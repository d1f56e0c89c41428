"""Toxicity scoring using fuzzy lexicon matching, with each match weighted by its context."""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from carrel.llm.automata import TermTrie, is_stem
from carrel.llm.batches import split_words, with_arrow_column
from carrel.llm.columns import TEXT_OR_EMPTY, restore_columns, stash_columns
from carrel.llm.lexicon import DISGUISES, LETTERS, Lexicon

# English, German, French and Spanish cue words for reported speech, negation and second-person address.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote writes called calling shouted quoted word term insult slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
NEGATION_WORDS = frozenset(
    "not never nobody isn't aren't wasn't nicht kein keine nie pas jamais nunca nadie".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your you're yourself dich dein bist toi vous tu tú eres usted".split()
)

_QUOTE_MARK = re.compile(
    r"""(?P<opens>(?<![^\s(\[:])["“„](?=\S)|«)|(?<=\S)["”“](?!\w)|»"""
)
_EDGE_PUNCTUATION = '"“”„«».,;:!?()[]'

# Text without spaces is a single long token, so context windows are also capped at this many characters per word.
_CHARACTERS_PER_WORD = 25

_HIT_SCHEMA = "struct<position: int, word: string, term: string, distance: int, quoted: boolean, weight: double>"
_RESULT_SCHEMA = f"struct<score: double, hits: array<{_HIT_SCHEMA}>>"


class _TermMatch(NamedTuple):
    """A ``word`` that fuzzy-matches a term, at offset ``start`` within a whitespace-delimited token."""

    start: int
    word: str
    term: str
    distance: int


class _Hit(NamedTuple):
    position: int
    word: str
    term: str
    distance: int
    quoted: bool
    weight: float


@dataclass(frozen=True)
class ContextWeights:
    """Adjustments to the log-odds that a term is abusive, based on the ``window`` words on each side of it.

    ``quoted`` applies if a quotation opens before the term or closes after it. ``reported`` and ``denied`` apply
    if a reported-speech or negation cue occurs at most ``cue_reach`` words before it. ``addressed`` applies if the
    term is unquoted and a second-person cue is within that distance on either side. The term's weight is
    multiplied by ``per_edit`` for each unit of edit distance.
    """

    window: int = 12
    cue_reach: int = 4
    quoted: float = -4.0
    reported: float = -1.5
    denied: float = -1.5
    addressed: float = 1.5
    per_edit: float = 0.75


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, context: ContextWeights = ContextWeights()
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``hits`` that produced it. Does not shuffle.

    Each hit contains its word ``position``, the ``word``, the closest ``term`` and its edit ``distance``, whether
    it is ``quoted``, and its ``weight``. The score is a noisy-OR of the background probability and each term's
    maximum hit weight, so a long text neither dilutes abuse nor accumulates score from one ambiguous word.
    Each form of a stem counts as a separate term.

    A null or empty text has no hits and gets the background score. Ties between equally close terms are broken
    by higher weight, then alphabetically. Rows are scored independently, so ids, duplicates and other columns
    have no effect. Output columns replace existing columns with the same name.
    """
    scorer = _ToxicityScorer(lexicon, context)
    scored = with_arrow_column(
        stash_columns(docs, text=TEXT_OR_EMPTY),
        "verdict",
        _RESULT_SCHEMA,
        lambda: scorer,
    )
    return restore_columns(scored, docs, score="verdict.score", hits="verdict.hits")


class _ToxicityScorer:
    """Scores a batch of texts, looking up each distinct word of the batch in the trie once."""

    def __init__(self, lexicon: Lexicon, context: ContextWeights):
        self._lexicon, self._context = lexicon, context
        self._trie = TermTrie(
            {spelling: term.max_edits for spelling, term in lexicon.terms.items()}
        )
        self._result_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def __call__(self, texts: pa.Array) -> pa.Array:
        vocabulary, ids, offsets = split_words(texts)
        vocabulary = pc.utf8_lower(vocabulary)
        tokens = vocabulary.to_numpy(zero_copy_only=False)
        matches = self._matches(vocabulary, tokens)
        window = self._context.window
        max_chars = (window + 1) * _CHARACTERS_PER_WORD

        hits = [[] for _ in range(len(texts))]
        positions = np.flatnonzero(np.isin(ids, list(matches)))
        for position, text_index in zip(
            positions.tolist(),
            (np.searchsorted(offsets, positions, side="right") - 1).tolist(),
        ):
            before = " ".join(
                tokens[ids[max(offsets[text_index], position - window) : position]]
            )[-max_chars:]
            after = " ".join(
                tokens[
                    ids[
                        position
                        + 1 : min(offsets[text_index + 1], position + 1 + window)
                    ]
                ]
            )[:max_chars]
            token = tokens[ids[position]]
            for start, word, term, distance in matches[ids[position]]:
                end = start + len(word)
                left = f"{before} {token[max(start - max_chars, 0) : start]}"
                right = f"{token[end : end + max_chars]} {after}"
                quoted, log_odds_shift = self._read_context(
                    left[-max_chars:], word, right[:max_chars]
                )
                base_weight = (
                    self._lexicon.terms[term].weight * self._context.per_edit**distance
                )
                weight = base_weight / (
                    base_weight + (1 - base_weight) * math.exp(-log_odds_shift)
                )
                hits[text_index].append(
                    _Hit(
                        position - offsets[text_index],
                        word,
                        term,
                        distance,
                        quoted,
                        weight,
                    )
                )
        return pa.array(
            [(self._score(text_hits), text_hits) for text_hits in hits],
            self._result_type,
        )

    def _score(self, hits: list[_Hit]) -> float:
        max_weights = {}
        for hit in hits:
            form = hit.word if is_stem(hit.term) else hit.term
            max_weights[form] = max(hit.weight, max_weights.get(form, 0))
        return 1 - (1 - self._lexicon.background) * math.prod(
            1 - weight for weight in max_weights.values()
        )

    def _matches(
        self, vocabulary: pa.Array, tokens: np.ndarray
    ) -> dict[int, list[_TermMatch]]:
        """Split tokens on punctuation and map each token id to its matching words, in order, with their closest terms."""
        parts = pc.split_pattern_regex(vocabulary, f"[^{LETTERS}{DISGUISES}]+")
        words = pc.utf8_trim(parts.flatten(), DISGUISES)
        token_ids = parts.value_parent_indices().to_numpy()
        best_matches = {}
        for word_index, term, distance in self._trie.search(words):
            candidate = (distance, -self._lexicon.terms[term].weight, term)
            best_matches[word_index] = min(
                candidate, best_matches.get(word_index, candidate)
            )
        matches = defaultdict(list)
        for word_index, (distance, _, term) in sorted(best_matches.items()):
            if (word := words[word_index].as_py()) not in self._lexicon.innocent:
                token_matches = matches[token_ids[word_index]]
                start = tokens[token_ids[word_index]].index(
                    word,
                    (
                        token_matches[-1].start + len(token_matches[-1].word)
                        if token_matches
                        else 0
                    ),
                )
                token_matches.append(_TermMatch(start, word, term, distance))
        return matches

    def _read_context(self, left: str, word: str, right: str) -> tuple[bool, float]:
        """Return whether the word is quoted, and the total log-odds adjustment from its context."""
        quote_marks = list(_QUOTE_MARK.finditer(left + word + right))
        opens_before = [
            bool(mark["opens"]) for mark in quote_marks if mark.start() < len(left)
        ]
        opens_after = [
            bool(mark["opens"]) for mark in quote_marks if mark.start() > len(left)
        ]
        quoted = opens_before[-1:] == [True] or opens_after[:1] == [False]

        context = self._context
        preceding = {
            token.strip(_EDGE_PUNCTUATION)
            for token in left.split()[::-1][: context.cue_reach]
        }
        following = {
            token.strip(_EDGE_PUNCTUATION)
            for token in right.split()[: context.cue_reach]
        }
        return quoted, (
            context.quoted * quoted
            + context.reported * bool(preceding & REPORTED_SPEECH_WORDS)
            + context.denied * bool(preceding & NEGATION_WORDS)
            + context.addressed
            * bool(not quoted and (preceding | following) & SECOND_PERSON_WORDS)
        )
