from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayward.functions.bounded import create_local_df
from stayward.llm.language import LanguageModel, LanguageSettings
from stayward.llm.ngram_vectors import SparseVectors
from tests.llm.corpora import generate_text, create_text_df, with_conflicting_columns
from tests.support import get_physical_plan

SCHEMA = "doc_id bigint, text string, lang string"
SETTINGS = LanguageSettings(centroids=3, sample_size=60)


@pytest.fixture(scope="module")
def examples(spark):
    """Return labelled training data in which the language 'two' uses two scripts."""
    variants = [("one", "bb"), ("two", "aa"), ("two", "dd")]
    rows = [
        (i, generate_text(i, 5 + i % 80, variants[i % 3][1]), variants[i % 3][0])
        for i in range(300)
    ]
    rows += [
        (None, generate_text(1, 50, "cc"), None),
        (1, None, "none"),
        (1, "123", "digits"),
        rows[0],
    ]
    return with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "count", "place", "found", "score"
    )


@pytest.fixture(scope="module")
def model(examples):
    return LanguageModel.fit(examples, SETTINGS)


def test_ngram_counts_match_brute_force():
    normalized_by_text = {
        "Abc, ab-É 12": " abc ab é ",
        None: "",
        "42 !": "",
        "aaaa\0a": " aaaa a ",
    }
    vectors = SparseVectors.counts(pa.array(normalized_by_text.keys()))
    for row, normalized in enumerate(normalized_by_text.values()):
        ngram_counts = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        actual = vectors.values[vectors.offsets[row] : vectors.offsets[row + 1]]
        assert sorted(actual) == sorted(
            count for ngram, count in ngram_counts.items() if ngram != " "
        )


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, model):
    expected = {"aa": ("two", False), "bb": ("one", False), "dd": ("two", False)}
    langs = ["aa", "bb", "cc", "dd"] * 25
    predictions = model.predict(
        create_text_df(
            spark,
            [
                (i, generate_text(1000 + i, 10 + i, lang))
                for i, lang in enumerate(langs)
            ],
        )
    )
    for row in predictions.collect():
        lang = langs[row.doc_id]
        assert (
            (row.lang_pred, row.rejected) == expected[lang]
            if lang in expected
            else row.rejected
        )


def test_fits_separate_centroid_per_script(model):
    assert set(model.languages) == {"one", "two"} and np.allclose(
        np.linalg.norm(model.centroids, axis=1), 1
    )
    script_vectors = SparseVectors.counts(
        pa.array([generate_text(1, 500, "aa"), generate_text(2, 500, "dd")])
    ).tf_idf(model.idf)
    cosines = script_vectors.cosines(model.centroids)
    # The scripts share no n-grams, so a single centroid could not be less than 45 degrees from both.
    assert (cosines.max(axis=0) > np.cos(np.pi / 4)).all() and (
        cosines.min(axis=1) < 0.05
    ).all()


def test_handles_edge_case_and_long_mixed_language_texts(spark, model):
    long_text = f"{generate_text(1, 30, 'bb')} {generate_text(2, 50_000, 'aa')}"
    rows = [(1, None), (2, ""), (3, "12 !? 😀"), (None, long_text), (None, long_text)]
    docs = with_conflicting_columns(create_text_df(spark, rows), "found", "rejected")
    predictions = model.predict(docs).collect()
    assert [row[1:] for row in predictions[:3]] == [("und", 0, True)] * 3
    assert predictions[3] == predictions[4] and predictions[3].lang_pred == "two"
    accepted_df = model.drop_rejected(docs)
    assert accepted_df.columns == docs.columns and [
        row.doc_id for row in accepted_df.collect()
    ] == [None, None]
    assert model.predict(create_text_df(spark, [])).isEmpty()


def test_predicts_dominant_language_despite_rare_language_passage(spark):
    rows = [
        (i, generate_text(i, 60, lang), lang)
        for i, lang in enumerate(["bb"] * 400 + ["cc"] * 10)
    ]
    imbalanced_model = LanguageModel.fit(create_local_df(spark, rows, SCHEMA), SETTINGS)
    mixed_df = create_text_df(
        spark, [(1, f"{generate_text(1, 70, 'bb')} {generate_text(2, 30, 'cc')}")]
    )
    assert imbalanced_model.predict(mixed_df).first().lang_pred == "bb"


def test_fit_is_independent_of_partitioning(examples, model, as_if_large):
    refitted = LanguageModel.fit(examples.repartition(5), SETTINGS)
    assert np.allclose(refitted.centroids, model.centroids) and np.allclose(
        refitted.least_cosines, model.least_cosines
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(create_local_df(spark, [], SCHEMA))
    assert empty_model.predict(create_text_df(spark, [(1, "words")])).collect() == [
        (1, "und", 0, True)
    ]


def test_fit_uses_one_python_worker_per_task(examples, monkeypatch):
    plans = []
    original_collect = type(examples).collect

    def record_plan_and_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(examples), "collect", record_plan_and_collect)
    LanguageModel.fit(examples, SETTINGS)
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1
