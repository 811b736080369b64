import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tripclock.llm import language_id
from tripclock.llm.language_id import (
    LanguageSettings,
    fit_language_classifier,
    identify_languages,
)
from tripclock.llm.queries import document_languages
from tripclock.operators.frames import create_small_frame
from tripclock.sources.inputs import read_table


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (prose(n, 5 + n, language), language)
        for language in SYLLABLES
        for n in range(60)
    ]
    rows += [(None, "en"), ("123", "xx"), (prose(0), None), *rows[:5]]
    return create_small_frame(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def classifier(labelled):
    return fit_language_classifier(
        with_conflicting_columns(labelled, "label", "draw", "size")
    )


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).where("held_out")
    pdf = predictions_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).toPandas()
    assert (pdf.lang == pdf.lang_pred).mean() > 0.99
    assert pdf.accepted[pdf.n_chars > 200].all() and pdf.score.between(0, 1).all()


def test_confidence_matches_accuracy_on_single_words(classifier):
    labels = np.repeat(list(SYLLABLES), 400)
    texts = pa.array([prose(-n, 1, language) for n, language in enumerate(labels)])
    predictions, scores, accepted = (
        np.array(c.to_pylist()) for c in classifier.predict(texts).flatten()
    )
    assert scores.mean() == pytest.approx((predictions == labels).mean(), abs=0.03)
    assert (predictions == labels)[accepted].mean() > 0.97


def test_accepts_clean_texts_despite_label_noise(spark):
    languages = list(SYLLABLES)
    rows = [
        (prose(n, 60, languages[n % 3]), languages[(n + (n % 20 == 0)) % 3])
        for n in range(900)
    ]
    noisy_classifier = fit_language_classifier(
        create_small_frame(spark, rows, "text string, lang string")
    )
    predictions = noisy_classifier.predict(
        pa.array([prose(-n, 60, languages[n % 3]) for n in range(300)])
    )
    assert predictions.field("lang_pred").to_pylist() == languages * 100
    assert all(predictions.field("accepted").to_pylist())


def test_handles_edge_case_texts(spark, classifier):
    mixed_language_text = prose(1, 2000, "en") + " " + prose(1, 300_000, "fi")
    texts = [*EDGE_CASE_TEXTS, "совсем другой язык " * 50, mixed_language_text]
    df = with_conflicting_columns(documents(spark, texts), "score", "lang", "other")
    rows_by_id = collect_by_doc_id(identify_languages(df, classifier))
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.accepted) == ("und", 0, False)
        assert row.other == "mine"
    assert not rows_by_id[len(EDGE_CASE_TEXTS)].accepted
    assert rows_by_id[len(EDGE_CASE_TEXTS) + 1].lang_pred == "fi"


def test_model_is_invariant_to_partitioning_and_duplicates(labelled, classifier):
    refitted = fit_language_classifier(labelled.union(labelled).repartition(5))
    assert refitted.languages == sorted(SYLLABLES)
    assert np.array_equal(refitted.embeddings, classifier.embeddings)


def test_training_sample_is_bounded_and_balanced(labelled):
    settings = LanguageSettings(rows_per_language=9, max_bytes=3000)
    sample = language_id._draw_sample(labelled, settings, "text", "lang")
    assert sum(len(row.text.encode()) for row in sample) <= 3000
    assert {row.label for row in sample} == set(SYLLABLES)


def test_untrained_classifier_rejects_only_texts_without_letters(spark, labelled):
    untrained = fit_language_classifier(labelled.limit(0))
    predictions_df = identify_languages(
        documents(spark, [(1, "word"), (1, "word"), (None, "1")]), untrained
    )
    assert sorted(predictions_df["lang_pred", "accepted"].collect()) == [
        ("und", False),
        *[("und", True)] * 2,
    ]
    assert identify_languages(documents(spark, []), untrained).collect() == []
