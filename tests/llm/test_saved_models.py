"""Test that classifiers produce the same scores after a save/load round trip. The toxic term is made up."""

import pytest
from pyspark.errors import AnalysisException

from sonolake.llm.language import LanguageModel
from sonolake.llm.quality import QualityModel, document_features
from sonolake.llm.toxicity import ToxicityModel
from sonolake.workspace import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, random_text
from tests.support import assert_same_rows, frame, collect_tuples


@pytest.fixture(scope="module")
def docs(spark):
    latin_rows = [
        (n, f"{random_text(n, 40)} zurxwit", "en", "web") for n in range(0, 60, 2)
    ]
    return frame(
        spark,
        latin_rows
        + [(n, random_text(n, 40, "αβγδεζ"), "el", "books") for n in range(1, 60, 2)],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def labels(spark):
    return frame(
        spark,
        [(n, n % 2, 1 - n % 2) for n in range(60)],
        "doc_id long, quality int, toxic int",
    )


def save_and_reload(spark, model, folder):
    model.save(spark, str(folder))
    return type(model).load(spark, str(folder))


def test_language_model_round_trip_preserves_predictions(spark, tmp_path, docs):
    model = LanguageModel.fit(docs, landmarks=8)
    assert_same_rows(
        save_and_reload(spark, model, tmp_path).predict(docs), model.predict(docs)
    )


def test_toxicity_model_round_trip_preserves_scores(spark, tmp_path, docs, labels):
    model = ToxicityModel.fit(docs, labels)
    assert_same_rows(
        save_and_reload(spark, model, tmp_path).score(docs), model.score(docs)
    )


def test_quality_model_round_trip_preserves_scores(spark, tmp_path, docs, labels):
    features_df = materialize(document_features(docs))
    model = QualityModel.fit(features_df, labels.filter("doc_id < 40"), exchanges=1)
    loaded_model = save_and_reload(spark, model, tmp_path)
    assert loaded_model.exchanged == model.exchanged
    assert_same_rows(loaded_model.score(features_df), model.score(features_df))


def test_save_rejects_overwrite_and_load_rejects_wrong_type_or_missing_path(
    spark, tmp_path, docs
):
    empty_model = save_and_reload(spark, LanguageModel.fit(docs.limit(0)), tmp_path)
    assert set(collect_tuples(empty_model.predict(docs), "lang_pred")) == {("und",)}
    with pytest.raises(AnalysisException, match="already exists"):
        empty_model.save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="holds a language model"):
        ToxicityModel.load(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, f"{tmp_path}/elsewhere")
