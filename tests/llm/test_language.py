"""Test language identification on held-out texts."""

from dataclasses import replace
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from aqcast.llm.language import (
    TrainingConfig,
    fit_language_model,
    fit_ftrl,
    identify_languages,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column_by_id,
    make_documents_df,
    make_prose,
    with_extra_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_prose(i, 5 + i % 40, lang), lang)
        for lang in SYLLABLES
        for i in range(120)
    ]
    rows += [rows[0]] * 100 + [(None, "fr"), ("", "fr"), (make_prose(0), None)]
    config = TrainingConfig(max_per_language=100, texts_per_task=100)
    return fit_language_model(
        with_extra_columns(spark.createDataFrame(rows, LABELLED_SCHEMA), "label"),
        config,
    )


def test_predicts_language_of_unseen_texts(spark, model):
    languages = [lang for lang in SYLLABLES for _ in range(50)]
    texts = [make_prose(1000 + i, 4 + i % 30, lang) for i, lang in enumerate(languages)]
    predictions = identify_languages(make_documents_df(spark, texts), model)
    assert model.languages == ("de", "en", "es")
    assert collect_column_by_id(predictions, "lang_pred") == languages
    assert mean(collect_column_by_id(predictions, "score")) > 0.9


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ?"] * 2
    documents = with_extra_columns(
        make_documents_df(spark, texts), "score", "lang_pred"
    )
    for row in identify_languages(documents, model).collect():
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in model.languages
            assert 0.333 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0.0)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        make_prose(1, 30, "en") + " " + make_prose(2, 100_000, "de"),
        "th",
        make_prose(3, 9, "es"),
    ]
    batch_predictions = model.predict(pa.array(texts)).to_pylist()
    assert batch_predictions[0]["lang_pred"] == "de"
    assert batch_predictions == [
        model.predict(pa.array([text]))[0].as_py() for text in texts
    ]


def test_tie_resolves_to_first_language(model):
    [prediction] = (
        replace(model, weights=0 * model.weights).predict(pa.array(["th"])).to_pylist()
    )
    assert prediction == {"lang_pred": "de", "score": pytest.approx(1 / 3)}


def test_unknown_script_gets_low_score(model):
    assert model.predict(pa.array(["語"]))[0]["score"].as_py() < 0.5


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    # Deliberately mislabel 25% of the rows.
    rows = [
        (make_prose(i, 30, lang), wrong_lang if i % 4 == 0 else lang)
        for lang, wrong_lang in (("en", "de"), ("de", "en"))
        for i in range(1000)
    ]
    model = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    predictions = model.predict(
        pa.array([make_prose(5000 + i, 30) for i in range(200)])
    )
    assert predictions.field("score").to_numpy().mean() == pytest.approx(0.72, abs=0.08)


def test_l1_penalty_keeps_uninformative_weights_at_zero():
    values = np.array([0.99, 0.01], np.float32)
    examples = [(np.array([i % 2, 2 + i]), values, i % 2) for i in range(50)]
    sparse, dense = (
        fit_ftrl(examples, (52, 2), TrainingConfig(l1=l1)) for l1 in (0.05, 0.0)
    )
    assert np.flatnonzero(sparse.any(axis=1)).tolist() == [0, 1]
    assert sparse[:2].argmax(axis=1).tolist() == [0, 1]
    assert dense.all()


def test_handles_empty_and_single_row_training_sets(spark):
    documents = make_documents_df(spark, ["rain"])
    for rows, expected in (([], ("und", 0.0)), ([("wind", "en")], ("en", 1.0))):
        model = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
        assert identify_languages(documents, model).first()[2:] == expected
        assert identify_languages(documents.limit(0), model).isEmpty()


def test_rejects_too_many_languages(spark):
    training_df = spark.range(5).selectExpr("'rain' AS text", "id AS lang")
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_language_model(training_df, TrainingConfig(max_languages=3))
