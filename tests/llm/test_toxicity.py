"""Tests for toxicity lexicon matching, context scoring and training. All texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm.corpora import collect_sorted_by_id, create_documents_df, edited, words
from tests.llm.test_decontamination import reference_edit_distances
from tripflow.llm import levenshtein, toxicity_training
from tripflow.llm.levenshtein import LexiconAutomaton, allowed_edits
from tripflow.llm.toxicity import ToxicityModel, score_toxicity
from tripflow.llm.toxicity_training import fit_toxicity

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
WORDS_STRATEGY = st.lists(
    st.text("ab", min_size=1, max_size=11), max_size=12, unique=True
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "you absolute idi0t",
    "Get lost, you stuupid morron!",
    "What a disgustng, worthles person you are.",
    'He said "hello". You are an IDIOT, and "goodbye" to you.',
    "Tu es un crétin, toi.",
]
NON_TOXIC_TEXTS = [
    "The lower branches were closer to the crown.",
    'The witness said "you are an idiot" and left the room.',
    "The word idiot comes from Greek.",
    "You are not an idiot.",
    "Her review quotes the line “what a pathetic excuse” twice.",
    "",
    None,
]


@given(WORDS_STRATEGY, WORDS_STRATEGY)
@settings(deadline=None, database=None)
def test_automaton_finds_all_terms_within_allowed_edit_distance(terms, query_words):
    automaton = LexiconAutomaton(terms)
    for word in query_words:
        distances = (
            (term, [*reference_edit_distances(term, word, anchored=True)][-1])
            for term in terms
        )
        assert automaton.matches(word) == sorted(
            x for x in distances if x[1] <= allowed_edits(x[0])
        )


def test_stem_matches_any_suffix_after_state_cache_eviction(monkeypatch):
    monkeypatch.setattr(levenshtein, "MAX_STATES", 2)
    automaton = LexiconAutomaton(["grum*"])
    matches = [
        automaton.matches(word) for word in ("grum", "grumbling", "gru", "agrum")
    ]
    assert matches == [[("grum*", 0)], [("grum*", 0)], [], []]


def test_stem_of_at_least_five_letters_allows_one_edit():
    automaton = LexiconAutomaton(["grumb*", "plon*"])
    assert automaton.matches("grumbling") == [("grumb*", 0)]
    for word in ("grombling", "grmbling", "gruumbling", "krumb"):
        assert automaton.matches(word) == [("grumb*", 1)]
    assert automaton.matches("krombling") == automaton.matches("planking") == []


def test_flags_misspelled_abuse_but_not_quotations(spark):
    scores = collect_sorted_by_id(
        score_toxicity(create_documents_df(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)),
        "score",
    )
    assert [
        text
        for text, score in zip(TOXIC_TEXTS + NON_TOXIC_TEXTS, scores)
        if score >= 0.5
    ] == TOXIC_TEXTS


def test_hits_include_matched_term_and_context(spark):
    (hits,) = collect_sorted_by_id(
        score_toxicity(create_documents_df(spark, ['She wrote "idiiot" there'])), "hits"
    )
    assert [hit[:5] for hit in hits] == [
        (2, "idiiot", "idiot", 1, ["quoted", "reported"])
    ]


def test_learns_new_insults_but_not_neutral_words_in_duplicated_toxic_text(spark):
    rng = random.Random(1)

    def generate_text(toxic):
        insults = [f"grob{words(rng, 1)[0]}" for _ in range(2 * toxic)]
        return " ".join(rng.sample(words(rng, 60) + insults, 60 + len(insults)))

    labels = [int(i % 6 == 0) for i in range(900)]
    toxic_text = "grobkalu grobmiri bystander"
    docs = create_documents_df(
        spark,
        [
            *map(generate_text, labels),
            *[toxic_text] * 12,
            "a bystander " + generate_text(0),
        ],
    )
    label_rows = [
        *enumerate(labels[:600]),
        *((900 + i, 1) for i in range(12)),
        (None, 1),
        (700, None),
    ]
    scores = collect_sorted_by_id(
        score_toxicity(
            docs, fit_toxicity(docs, create_df(spark, label_rows, LABEL_SCHEMA))
        ),
        "score",
    )
    assert [int(score >= 0.5) for score in scores[600:]] == [
        *labels[600:],
        *[1] * 12,
        0,
    ]


def generate_training_texts(rng, labels):
    """Yield one synthetic text per label, with two synthetic insults in each toxic text."""
    for toxic in labels:
        insults = [f"grob{word}" for word in words(rng, 2 * toxic)]
        yield " ".join(rng.sample(words(rng, 60) + insults, 60 + len(insults)))


def fit_model(spark, texts, labels):
    return fit_toxicity(
        create_documents_df(spark, texts),
        create_df(spark, enumerate(labels), LABEL_SCHEMA),
    )


@pytest.mark.parametrize("edits", [3, 150])
def test_training_is_robust_to_exact_and_near_duplicates_of_long_toxic_text(
    spark, edits
):
    rng = random.Random(2)
    labels = [int(i % 6 == 0) for i in range(600)]
    toxic_doc_words = [
        "idiot",
        *(f"{word}{rng.choice('bcdgh')}" for word in words(rng, 3000)),
    ]
    duplicates = [
        " ".join(edited(rng, toxic_doc_words, count))
        for count in (0, edits)
        for _ in range(200)
    ]
    model = fit_model(
        spark,
        [*generate_training_texts(rng, labels), *duplicates],
        labels + [1] * len(duplicates),
    )
    holdout_texts = [
        *generate_training_texts(rng, labels[:120]),
        " ".join(toxic_doc_words[100:300]),
    ]
    scores = collect_sorted_by_id(
        score_toxicity(create_documents_df(spark, holdout_texts), model), "score"
    )
    assert [int(score >= 0.5) for score in scores] == [*labels[:120], 0]


def test_distributed_noisy_or_fit_matches_local_fit(spark, monkeypatch):
    rows = [([0, 1], 1.0), ([0], 1.0), ([0, 2], 0.5), ([2], 0.5), ([], 1.0)]
    doc_terms = spark.createDataFrame(rows, "terms array<int>, weight double")
    doc_counts = np.array([2.5, 2.0, 1.0, 4.0])
    local_result = toxicity_training._fit_noisy_or(doc_terms, doc_counts, 20)
    monkeypatch.setattr(toxicity_training, "LOCAL_PAIRS", 0)
    assert toxicity_training._fit_noisy_or(doc_terms, doc_counts, 20) == pytest.approx(
        local_result
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, None), (9, 1)]])
def test_returns_default_model_when_either_class_is_missing(spark, labels):
    assert (
        fit_toxicity(
            create_documents_df(spark, ["a", "b"]),
            create_df(spark, labels, LABEL_SCHEMA),
        )
        == ToxicityModel()
    )
