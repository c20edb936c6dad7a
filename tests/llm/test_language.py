from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scenevault.llm import plans
from scenevault.llm.char_ngrams import count_ngrams
from scenevault.llm.corpus import Corpus
from scenevault.llm.ftrl import Ftrl, fit_temperature, softmax
from scenevault.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from scenevault.llm.texts import TextBatch
from scenevault.operators.frames import create_local_dataframe
from tests.llm.samples import (
    SYLLABLES,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def labelled(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    class_sizes = dict.fromkeys(SYLLABLES, 40) | {"en": 400}
    rows = [
        (generate_text(n, 5 + n % 40, lang), lang)
        for lang in class_sizes
        for n in range(class_sizes[lang])
    ]
    rows += [rows[0]] * 300 + [(None, "xx"), ("123", "xx"), (generate_text(1, 9), None)]
    return fit_language_model(labelled(spark, rows), max_examples_per_language=100)


def test_batched_ngram_counts_match_per_text_counts():
    texts = ["Abab, Éé!", "", "x", "日本語 日本"]
    counts, has_letter = count_ngrams(TextBatch.of(pa.array(texts)))
    assert has_letter.tolist() == [True, False, True, True]
    for text, (_, values) in zip(texts, counts.rows(), strict=True):
        padded = "  " + "".join(c.lower() if c.isalpha() else " " for c in text) + "  "
        expected = Counter(
            padded[i : i + n] for i in range(len(text) + 2) for n in (1, 2, 3)
        )
        assert sorted(values) == sorted(expected.values())


def test_l1_zeroes_uninformative_weights_and_l2_shrinks_the_rest():
    def fit_weights(l1, l2):
        learner = Ftrl.untrained(3, 2, l1, l2)
        for label in [0, 1] * 50:
            learner.learn(np.array([label, 2]), np.array([1.0, 0.1]), label, 1.0)
        return learner.weights()

    lasso = fit_weights(0.5, 0.0)
    elastic_net = fit_weights(0.5, 10.0)
    assert not lasso[2].any()
    assert lasso[0, 0] > elastic_net[0, 0] > 0 > elastic_net[0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(5_000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    texts = [generate_text(999, 12, lang) for lang in SYLLABLES]
    texts.append(f"{generate_text(1, 300, 'en')} {generate_text(2, 30_000, 'fr')}")
    predictions = identify_languages(
        documents(spark, enumerate(texts)), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [*SYLLABLES, "fr"]
    assert all(0.5 < row.score <= 1 for row in predictions)
    assert model.languages == sorted(SYLLABLES)
    assert 0 < np.count_nonzero(model.weights) < model.weights.size / 20


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    for row, (doc_id, text) in zip(predictions, make_edge_case_rows(), strict=True):
        has_letter = any(character.isalpha() for character in text or "")
        assert (row.doc_id, row.lang_pred != "und", row.score > 0) == (
            doc_id,
            *[has_letter] * 2,
        )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    german_row = (None, generate_text(7, 30, "de"))
    docs_df = documents(
        spark, [german_row, german_row, (2, generate_text(7, 30)), (3, None), (4, "42")]
    )
    assert filter_by_language(docs_df, model).count() == 3
    filtered_df = filter_by_language(docs_df, model, ["de"])
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df.select("doc_id", "text").collect()) == [
        german_row,
        german_row,
    ]


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([("one", "en")], ("en", 1))]
)
def test_handles_insufficient_training_data(spark, rows, answer):
    model = fit_language_model(labelled(spark, rows))
    assert identify_languages(documents(spark, [(1, "word")]), model).collect() == [
        (1, *answer)
    ]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    predictions_df = plans.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(Corpus(spark, sample_dir).documents, "doc_id")
    accuracy, confidence = labelled_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.98
    assert confidence == pytest.approx(accuracy, abs=0.05)
