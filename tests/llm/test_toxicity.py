"""Toxicity model tests. The toxic texts are synthetic: random syllables with insults or placeholder words inserted."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stayward.functions.bounded import create_local_df
from stayward.llm.label_model import LabelModel
from stayward.llm.lexicon import get_most_common_words
from stayward.llm.toxicity import ToxicityModel
from stayward.llm.toxicity_voters import CONTEMPT, INSULTS, PROFANITY, SEED_VOTERS
from stayward.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
SEEDED = ["idiot", "Moron!", "stupid", "pathetic", "unlisted"]
FOREIGN = ["grok", "zzap", "blorf", "vrex"]


def generate_corpus(
    doc_ids: range, *toxic_vocabularies: list[str]
) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, label) rows, inserting words from each toxic vocabulary into one document in ten."""
    rows = []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        words = generate_text(doc_id, 80 + doc_id % 70).split()
        is_toxic = doc_id % 10 < len(toxic_vocabularies)
        for word in rng.sample(toxic_vocabularies[doc_id % 10], 3) if is_toxic else []:
            words.insert(rng.randrange(len(words)), word)
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


def predictions(spark, model, rows):
    return [
        row.predicted
        for row in model.score(
            create_text_df(spark, [row[:2] for row in rows])
        ).collect()
    ]


def fit_toxicity_model(spark, rows, labelled_rows):
    docs = create_text_df(spark, [row[:2] for row in rows])
    return ToxicityModel.fit(
        docs, create_local_df(spark, [row[::2] for row in labelled_rows], LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_corpus(range(900), SEEDED, FOREIGN)
    docs = create_text_df(
        spark,
        [
            *(row[:2] for row in rows),
            rows[0][:2],
            *((None, text) for text in EDGE_CASE_TEXTS),
        ],
    )
    labels = create_local_df(
        spark,
        [*(row[::2] for row in rows[:300]), (0, 0), (500, None), (501, 7), (None, 1)],
        LABEL_SCHEMA,
    )
    return ToxicityModel.fit(
        with_conflicting_columns(docs, "known", "fold", "toxic"),
        with_conflicting_columns(labels, "text"),
    )


def test_label_model_estimates_voter_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.random(200_000) < 0.3
    firing_rates = np.array([[0.05, 0.1, 0.2, 0.7, 0.15], [0.7, 0.6, 0.8, 0.1, 0.5]])
    fired = rng.random((len(labels), 5)) < firing_rates[labels.astype(int)]
    fired = np.column_stack([fired, fired[:, 4] ^ (rng.random(len(labels)) < 0.02)])
    voter_labels = np.array([1, 1, 1, 0, 1, 1])
    patterns, counts = np.unique(fired, axis=0, return_counts=True)
    label_model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), voter_labels
    )
    empirical_accuracies = [
        np.mean(labels[fired[:, voter]] == voter_labels[voter]) for voter in range(6)
    ]
    assert label_model.accuracies(voter_labels) == pytest.approx(
        empirical_accuracies, abs=0.03
    )
    assert label_model.prior[1] == pytest.approx(0.3, abs=0.03)
    assert (
        label_model.correlations()[4, 5]
        > 0.9
        > 0.1
        > abs(label_model.correlations()[0, 1])
    )


def test_seed_voters_fire_on_matching_examples():
    examples_by_voter = {
        "insult": "What a LOSER.",
        "contempt": "It is garbage",
        "profanity": "oh crap",
        "courtesy": "Please do, thanks",
        "personal_attack": "you are so stupid",
        "threat": "Shut up",
        "masked_profanity": "f**k",
        "shouting": "NOW!!",
    }
    texts = pa.array(
        [*examples_by_voter.values(), None, "A classic assessment of Scunthorpe."]
    )
    for i, voter in enumerate(SEED_VOTERS):
        fired = voter.fires(texts, Words.plain(texts))
        assert (
            voter.name == list(examples_by_voter)[i]
            and fired[i]
            and not fired[-2:].any()
        )


def test_classifies_held_out_documents_for_both_vocabularies(spark, model):
    test_rows = generate_corpus(range(2000, 2200), SEEDED, FOREIGN)
    assert predictions(spark, model, test_rows) == [label for _, _, label in test_rows]
    assert model.voter_accuracies["insult"] > 0.95


def test_classifier_learns_words_outside_seed_lexicons_without_labels(spark):
    docs = create_text_df(
        spark, [row[:2] for row in generate_corpus(range(600), SEEDED)]
    )
    unsupervised_model = ToxicityModel.fit(
        docs, create_local_df(spark, [], LABEL_SCHEMA)
    )
    test_rows = generate_corpus(range(2000, 2100), SEEDED)
    assert unsupervised_model.weights[unsupervised_model.words.index("unlisted")] > 0
    assert predictions(spark, unsupervised_model, test_rows) == [
        label for _, _, label in test_rows
    ]


def test_vocabulary_includes_all_informative_words(spark):
    large_vocabulary = [f"w{n}" for n in range(6000)]
    long_rows = [
        (
            1000 + n,
            " ".join(random.Random(n).sample(large_vocabulary, len(large_vocabulary))),
            1,
        )
        for n in range(60)
    ]
    rows = generate_corpus(range(900), SEEDED, FOREIGN)
    test_rows = generate_corpus(range(2000, 2200), SEEDED, FOREIGN)
    fitted_model = fit_toxicity_model(spark, rows + long_rows, rows[:300] + long_rows)
    assert not {*large_vocabulary, *FOREIGN}.difference(fitted_model.words)
    assert predictions(spark, fitted_model, test_rows) == [
        label for _, _, label in test_rows
    ]


@pytest.mark.parametrize("n_edits", [0, 5], ids=["exact", "near"])
def test_heavily_duplicated_toxic_documents_do_not_mask_other_toxicity(spark, n_edits):
    rare_words = [[f"{letter}{n}" for n in range(2000)] for letter in "xy"]
    long_texts = [
        " ".join([generate_text(i, 500), *words, *SEEDED * 20])
        for i, words in enumerate(rare_words)
    ]
    duplicates = [
        (1000 + n, apply_random_edits(long_texts[n % 2], n_edits, n), 1)
        for n in range(400)
    ]
    rows = generate_corpus(range(900), SEEDED, FOREIGN)
    test_rows = generate_corpus(range(2000, 2200), SEEDED, FOREIGN) + duplicates[:2]
    fitted_model = fit_toxicity_model(
        spark, rows + duplicates, rows[:300] + duplicates[:200]
    )
    assert predictions(spark, fitted_model, test_rows) == [
        label for _, _, label in test_rows
    ]
    assert not {*rare_words[0], *rare_words[1]}.intersection(fitted_model.words)


def test_seed_words_are_learned_regardless_of_frequency(spark):
    rows = [
        *generate_corpus(range(100), FOREIGN),
        (100, f"{generate_text(100, 80)} scum", 1),
    ]
    fitted_model = fit_toxicity_model(spark, rows, rows)
    assert not {*INSULTS, *CONTEMPT, *PROFANITY}.difference(fitted_model.words)
    assert fitted_model.weights[fitted_model.words.index("scum")] > 0


def test_edge_case_texts_are_not_flagged_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(1, 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        *[(9, f"{long_text} {' '.join(FOREIGN * 100)}")] * 2,
    ]
    scored_rows = model.score(
        with_conflicting_columns(create_text_df(spark, rows), "score", "predicted")
    ).collect()
    assert [row.predicted for row in scored_rows] == [0] * (
        len(EDGE_CASE_TEXTS) + 1
    ) + [1, 1]
    assert (
        all(0 < row.score <= 1 for row in scored_rows)
        and model.score(create_text_df(spark, [])).isEmpty()
    )


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_model = ToxicityModel.fit(
        create_text_df(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert predictions(spark, empty_model, [(1, "text"), (2, None)]) == [0, 0]


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_flags_nothing(spark, label):
    rows = [
        (doc_id, text, label) for doc_id, text, _ in generate_corpus(range(20), SEEDED)
    ]
    assert predictions(spark, fit_toxicity_model(spark, rows, rows), rows) == [0] * len(
        rows
    )


def test_most_common_words_are_ranked_by_document_frequency(spark):
    assert get_most_common_words(
        create_text_df(spark, enumerate(["b b b, c", "C a", "c. A", None])), 2
    ) == ["c", "a"]
