"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a bounded
sample that stays on the executors: in each epoch, every shard runs FTRL from the global state, and
the resulting states are averaged (McDonald et al., NAACL 2010). Two additional shards are held out
to calibrate the scores into probabilities with temperature scaling.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, inline

from scenevault.llm.char_ngrams import N_FEATURES, SLICE_BYTES, count_ngrams
from scenevault.llm.ftrl import Ftrl, fit_temperature, softmax
from scenevault.llm.runtime import configure_session, share
from scenevault.llm.texts import TextBatch, map_texts, sanitize_text, to_struct_array
from scenevault.operators.frames import create_local_dataframe, aggregate_by

UNDETERMINED = "und"
MAX_EXAMPLES_PER_LANGUAGE = 2_000
MIN_SCORE = 0.5
L1 = 0.02
L2 = 0.05
EPOCHS = 3
TRAINING_SHARDS = 8
CALIBRATION_SHARDS = 2


class LanguageModel(NamedTuple):
    """Language classifier. `weights` has one mostly zero row of `N_FEATURES` per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        counts, has_letter = count_ngrams(texts)
        return (
            counts.tf_idf(self.idf).times(self.weights).astype(np.float64),
            has_letter,
        )

    def predict(self, texts: TextBatch) -> pa.Array:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            logits, has_letter = self.logits(texts)
            probs = softmax(logits[has_letter] / self.temperature)
            labels[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=names.take(labels), score=scores)


def fit_language_model(
    documents: DataFrame,
    max_examples_per_language: int = MAX_EXAMPLES_PER_LANGUAGE,
    l1: float = L1,
    l2: float = L2,
    epochs: int = EPOCHS,
) -> LanguageModel:
    """Train a model on the `text, lang` rows that have a label and at least one letter.

    The weights are fitted on at most `max_examples_per_language` distinct texts per language,
    sampled by hash, with balanced class weights. If no rows qualify, the model has no languages
    and always predicts `und`.
    """
    configure_session(documents.sparkSession)
    labelled = documents.select(
        sanitize_text("text").alias("text"), col("lang").cast("string")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = aggregate_by(
        labelled, ["lang"], n_rows="count(*)", n_texts="approx_count_distinct(text)"
    )
    counts = sorted(counts.collect())
    languages = [row.lang for row in counts]
    idf = _compute_idf(labelled, sum(row.n_rows for row in counts))
    learner = Ftrl.untrained(N_FEATURES, len(languages), l1, l2)
    if not languages:
        return LanguageModel(languages, idf, learner.weights().T)

    n_texts = {row.lang: row.n_texts for row in counts}
    sample = _stratified_sample(
        labelled, n_texts, max_examples_per_language
    ).checkpoint()
    for epoch in range(epochs):
        _train_epoch(sample.filter(f"shard < {TRAINING_SHARDS}"), idf, learner, epoch)
    model = LanguageModel(languages, idf, np.ascontiguousarray(learner.weights().T))
    return _calibrate(model, sample.filter(f"shard >= {TRAINING_SHARDS}"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id, lang_pred, score` for each `doc_id, text` row, without a shuffle.

    `score` is the calibrated probability of `lang_pred`; ties are broken alphabetically. Texts
    that are null or contain no letters get `und` with score 0. Rows are scored independently, so
    null ids and duplicate rows are preserved. Other columns are ignored.
    """
    return documents.select(
        "doc_id", inline(array(_predict_language(documents, model)))
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of `languages` with at least `min_score`, preserving all columns.

    `languages` defaults to all of the model's languages, so texts without letters are dropped.
    """
    prediction = _predict_language(documents, model)
    is_allowed = prediction["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    return documents.filter(is_allowed & (prediction["score"] >= min_score))


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    model_bc = share(documents.sparkSession, model)
    schema = "lang_pred string, score double"
    return map_texts(
        "text", lambda texts: model_bc.value.predict(texts), schema, SLICE_BYTES
    )


def _compute_idf(labelled: DataFrame, n_rows: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for texts in TextBatch.of(batch["text"]).slices(SLICE_BYTES):
                np.add.at(totals, count_ngrams(texts)[0].features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, n long"
    )
    total_counts = aggregate_by(partial_counts, ["feature"], n="sum(n)").toArrow()
    doc_freqs = np.zeros(N_FEATURES)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["n"].to_numpy()
    return (1 + np.log((1 + n_rows) / (1 + doc_freqs))).astype(np.float32)


def _stratified_sample(
    labelled: DataFrame, n_texts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Return `text, label, weight, rank, shard` for each language's texts with the lowest hashes.

    Pre-filtering on a hash threshold limits the shuffle to slightly more than the sample size.
    """
    sample_sizes = {
        lang: min(count, max_per_language) for lang, count in n_texts.items()
    }
    mean_size = sum(sample_sizes.values()) / len(sample_sizes)
    sampling_params = create_local_dataframe(
        labelled.sparkSession,
        [
            (
                lang,
                label,
                mean_size / sample_sizes[lang],
                1.25 * max_per_language / count,
            )
            for label, (lang, count) in enumerate(n_texts.items())
        ],
        "lang string, label int, weight double, share double",
    )
    return (
        labelled.join(broadcast(sampling_params), "lang")
        .filter("xxhash64(text) / pow(2, 64) + 0.5 <= share")
        .select("text", "label", "weight")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY label ORDER BY xxhash64(text)) AS rank",
        )
        .filter(f"rank <= {max_per_language}")
        .selectExpr(
            "*", f"(rank - 1) % {TRAINING_SHARDS + CALIBRATION_SHARDS} AS shard"
        )
    )


def _train_epoch(
    examples: DataFrame, idf: np.ndarray, learner: Ftrl, epoch: int
) -> None:
    """Run one training pass per shard and update `learner` in place with the mean delta."""
    state_bc = share(examples.sparkSession, (idf, learner))

    def train_shard(shard: pa.Table) -> pa.Table:
        idf, global_learner = state_bc.value
        local_learner = global_learner._replace(sums=global_learner.sums.copy())
        shard = shard.sort_by([("rank", "ascending"), ("label", "ascending")])
        shard = shard.take(np.random.default_rng(epoch).permutation(len(shard)))
        vectors = (
            vector
            for texts in TextBatch.of(shard["text"].combine_chunks()).slices(
                SLICE_BYTES
            )
            for vector in count_ngrams(texts)[0].tf_idf(idf).rows()
        )
        labels = shard["label"].to_pylist()
        weights = shard["weight"].to_pylist()
        for vector, label, weight in zip(vectors, labels, weights, strict=True):
            local_learner.learn(*vector, label, weight)
        delta = (local_learner.sums - global_learner.sums).ravel()
        return pa.table(
            {"cells": [np.flatnonzero(delta)], "changes": [delta[delta != 0]]}
        )

    schema = "cells array<long>, changes array<float>"
    updates = examples.groupBy("shard").applyInArrow(train_shard, schema).toArrow()
    total_delta = np.zeros(learner.sums.size)
    for indices, deltas in zip(updates["cells"], updates["changes"], strict=True):
        total_delta[indices.values.to_numpy()] += deltas.values.to_numpy()
    learner.sums[:] += total_delta.reshape(learner.sums.shape) / max(len(updates), 1)
    state_bc.unpersist()


def _calibrate(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    model_bc = share(holdout.sparkSession, model)

    def compute_logits(texts: TextBatch) -> pa.Array:
        return pa.array(model_bc.value.logits(texts)[0].tolist())

    scored = holdout.select(
        "label", map_texts("text", compute_logits, "array<double>", SLICE_BYTES)
    )
    rows = sorted(scored.collect())
    temperature = fit_temperature(
        np.array([logits for _, logits in rows]), np.array([label for label, _ in rows])
    )
    return model._replace(temperature=temperature)
