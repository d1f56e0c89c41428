"""Tests for fuzzy matching against a reference edit distance, context scoring and lexicon fitting. Data is synthetic."""

import random

import pyarrow as pa
import pytest

from carrel.llm.automata import MAX_ENDING, TermTrie
from carrel.llm.lexicon import Lexicon, Term, fit_lexicon
from carrel.llm.toxicity import score_toxicity
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_tuples

LEXICON = Lexicon(
    {"nitwit": Term(0.95, 2), "dolt": Term(0.9, 1)},
    innocent=frozenset({"bolt"}),
    background=0.25,
)
EXAMPLES_SCHEMA = "doc_id bigint, text string, label int"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def collect_scores(spark, texts, lexicon=LEXICON):
    return dict(
        collect_tuples(
            score_toxicity(create_documents_df(spark, list(enumerate(texts))), lexicon),
            "text",
            "score",
        )
    )


def test_trie_matches_exactly_the_terms_within_max_edit_distance():
    rng = random.Random(11)
    random_words = [
        "".join(rng.choices("abcé😀", k=rng.randint(1, 8))) for _ in range(5040)
    ]
    terms = {term: rng.randint(0, 3) for term in random_words[:40]}
    words = [*random_words[40:], "xyz", "a" * 100]
    expected = [
        (index, term, distance)
        for index, word in enumerate(words)
        for term, max_edits in terms.items()
        if (distance := edit_distance(word, term)) <= max_edits
    ]
    assert sorted(TermTrie(terms).search(pa.array(words))) == sorted(expected)
    assert not list(TermTrie({}).search(pa.array(words)))


def test_stem_distance_is_minimum_over_word_prefixes():
    rng = random.Random(13)
    stems = {
        "".join(rng.choices("abé", k=rng.randint(1, 5))): rng.randint(0, 2)
        for _ in range(20)
    }
    words = ["".join(rng.choices("abé", k=rng.randint(1, 14))) for _ in range(600)]
    stem_matches = [
        (index, f"{stem}-", distance)
        for index, word in enumerate(words)
        for stem, max_edits in stems.items()
        if len(word) <= len(stem) + max_edits + MAX_ENDING
        and (
            distance := min(
                edit_distance(word[:end], stem) for end in range(len(word) + 1)
            )
        )
        <= max_edits
    ]
    exact_matches = [
        (index, word, 0) for index, word in enumerate(words) if word in stems
    ]
    trie = TermTrie(
        {f"{stem}-": max_edits for stem, max_edits in stems.items()}
        | dict.fromkeys(stems, 0)
    )
    assert sorted(trie.search(pa.array(words))) == sorted(stem_matches + exact_matches)


@pytest.mark.parametrize(
    "terms", [{"": 0}, {"-": 0}, {"half-wit": 0}, {"dolt": -1}, {"a" * 57 + "-": 0}]
)
def test_rejects_unmatchable_terms(terms):
    with pytest.raises(ValueError):
        TermTrie(terms)


def test_flags_misspellings_but_not_quotations_or_allowlisted_words(spark):
    toxic_texts = [
        "what a NITWIT!",
        "such a n1tw!t",
        "go,doolt.now",
        '"Fine," you dolt, "go"',
    ]
    toxic_texts.append(generate_prose(1, 500_000) + " dolt")
    benign_texts = [
        "a bolt of cloth",
        'he wrote "what a nitwit he is" once',
        "le mot « dolt » est rare",
        generate_prose(2),
    ]
    scores = collect_scores(spark, toxic_texts + benign_texts)
    assert {text for text, score in scores.items() if score >= 0.5} == set(toxic_texts)


def test_term_score_depends_on_context(spark):
    ascending_texts = [
        'she said "dolt"',
        'a "dolt"',
        "he is not a dolt",
        "a dolt",
        "a dolt and a nitwit",
    ]
    scores = collect_scores(spark, [*ascending_texts, "you dolt", "a dolt a dolt"])
    assert sorted(ascending_texts[::-1], key=scores.get) == ascending_texts
    assert scores["you dolt"] > scores["a dolt"] == scores["a dolt a dolt"]


def test_hits_include_matched_word_and_nearest_term(spark):
    tied_lexicon = Lexicon(
        {"dole": Term(0.5), "dolt": Term(0.8), "dolts": Term(0.9, 2)}
    )
    [(hits,)] = collect_tuples(
        score_toxicity(create_documents_df(spark, [(1, "a\n(Dolx)")]), tied_lexicon),
        "hits",
    )
    assert [tuple(hit.values()) for hit in hits] == [
        (1, "dolx", "dolt", 1, False, pytest.approx(0.6))
    ]


def test_context_is_evaluated_per_hit_in_text_without_spaces(spark):
    rows = [(1, '"dolt",dolt'), (2, "dolt," * 50_000)]
    hits = dict(
        collect_tuples(
            score_toxicity(create_documents_df(spark, rows), LEXICON), "doc_id", "hits"
        )
    )
    assert [hit["quoted"] for hit in hits[1]] == [True, False]
    assert len(hits[2]) == 50_000


def test_fitted_lexicon_generalizes_to_unseen_texts(spark):
    insults = ["grumwizzle", "snarkhuff", "blëchfop", "quoxjaw"]
    rng = random.Random(12)

    def make_text(seed):
        return " ".join(
            [
                generate_prose(seed),
                *rng.sample(insults, 2 if seed % 4 == 0 else 0),
                "quoxjar",
            ]
        )

    lexicon = fit_lexicon(
        create_df(
            spark,
            EXAMPLES_SCHEMA,
            [(seed, make_text(seed), int(seed % 4 == 0)) for seed in range(400)],
        )
    )
    assert set(insults) <= set(lexicon.terms) and "quoxjar" in lexicon.innocent
    holdout_labels = {make_text(seed): seed % 4 == 0 for seed in range(1000, 1200)} | {
        "a snarkhuuff": True
    }
    assert {
        text: score >= 0.5
        for text, score in collect_scores(spark, holdout_labels, lexicon).items()
    } == holdout_labels


def test_fitted_stem_flags_unseen_forms_but_not_benign_word(spark):
    def make_text(seed):
        forms = [
            f"grumwiz{suffix[:6]}"
            for suffix in generate_words(seed, 2 if seed % 8 == 0 else 0)
        ]
        return " ".join(
            [generate_prose(seed), *forms, *["grumwizard"] * (seed % 100 == 1)]
        )

    lexicon = fit_lexicon(
        create_df(
            spark,
            EXAMPLES_SCHEMA,
            [(seed, make_text(seed), int(seed % 8 == 0)) for seed in range(400)],
        )
    )
    assert [term for term in lexicon.terms if term.endswith("-")] == ["grumwiz-"]
    scores = collect_scores(
        spark, ["a grumwizard", "a grumwizzy", "a grumwizzy grumwizzler"], lexicon
    )
    assert (
        scores["a grumwizard"]
        < 0.5
        <= scores["a grumwizzy"]
        < scores["a grumwizzy grumwizzler"]
    )


def test_word_toxic_only_by_cooccurrence_gets_low_weight(spark):
    examples = (
        [("snarkhuff quoxjaw", 1)] * 40
        + [("snarkhuff", 1)] * 10
        + [("quoxjaw", 0)] * 3
        + [("fine", 0)] * 400
    )
    lexicon = fit_lexicon(
        create_df(
            spark,
            EXAMPLES_SCHEMA,
            [(doc_id, *example) for doc_id, example in enumerate(examples)],
        )
    )
    assert lexicon.terms["quoxjaw"].weight < 0.5 < lexicon.terms["snarkhuff"].weight


def test_handles_nulls_duplicates_empty_input_and_conflicting_columns(spark):
    blank_scores_df = score_toxicity(
        create_documents_df(spark, [(None, None), (1, ""), (1, "")]), LEXICON
    )
    assert collect_multiset(blank_scores_df.selectExpr("score", "size(hits)")) == {
        (0.25, 0): 3
    }
    empty_lexicon = fit_lexicon(create_df(spark, EXAMPLES_SCHEMA, []))
    assert collect_scores(spark, ["dolt"], empty_lexicon)["dolt"] < 0.5
    assert score_toxicity(create_documents_df(spark, []), LEXICON).isEmpty()
    assert_columns_preserved(
        score_toxicity(
            with_conflicting_columns(create_documents_df(spark, [(1, "a")]), "verdict"),
            LEXICON,
        ),
        "score",
    )
