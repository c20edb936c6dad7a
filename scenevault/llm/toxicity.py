"""Toxic passage detection using maximal-scoring segments and extreme-value statistics.

Each word is scored with log-odds from a trained `Lexicon`, and a linear scan finds all maximal
segments. In `n` words of clean text, the number of segments scoring at least `s` is approximately
Poisson with mean `K n exp(-lambda s)` (Karlin and Altschul, PNAS 1990), so the maximum score follows
a Gumbel distribution. This gives each passage a p-value adjusted for text length. Evidence is
summed across passages, and Platt scaling converts it to the probability that the text is toxic.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr, inline, xxhash64

from scenevault.llm.runtime import configure_session, share
from scenevault.llm.segments import Segment, find_maximal_segments
from scenevault.llm.shingles import shingle_hashes
from scenevault.llm.texts import TextBatch, WordSpans, map_texts, to_struct_array
from scenevault.llm.toxic_lexicon import WORD_CHAR_PATTERN, Lexicon, learn_lexicon
from scenevault.operators.frames import aggregate_by, union_all

MAX_EXAMPLES_PER_CLASS = 10_000
SIGNIFICANCE_LEVEL = 0.05
TOXICITY_THRESHOLD = 0.5
PREDICTION_SCHEMA = "score double, passages array<struct<start: long, end: long, score: double, p_value: double>>"

# Examples are near duplicates if they share any of these MinHash values over five-word shingles.
COPY_SHINGLE_LENGTH = 5
MIN_HASH_MULTIPLIERS = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class ExtremeValueDistribution(NamedTuple):
    """Tail model for clean segment scores: per-word `rate` above `threshold`, exponential `decay`."""

    threshold: float
    rate: float
    decay: float

    @classmethod
    def fit(cls, n_words: int, scores: Sequence[float]) -> Self:
        """Fit an exponential to the peaks over the median, since only the tail is exponential.

        The theoretical decay rate for log-odds is 1. Word burstiness can only lower it, so 1 is
        both the upper bound and the prior, which is added as one pseudo-observation.
        """
        threshold = float(np.median(scores or [0.0]))
        excesses = [score - threshold for score in scores if score >= threshold]
        n_peaks = len(excesses) + 1
        return cls(
            threshold, n_peaks / (n_words + 1), min(n_peaks / (sum(excesses) + 1), 1.0)
        )

    def surprise(self, n_words: int, scores: Sequence[float]) -> np.ndarray:
        """Return each segment's surprisal, `-log(p)`, even when the p-value would underflow."""
        excesses = np.asarray(scores) - self.threshold
        log_expected = np.log(self.rate * max(n_words, 1)) - self.decay * excesses
        clipped = np.maximum(log_expected, -30.0)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def judge(self, texts: TextBatch) -> pa.Array:
        words = texts.words(WORD_CHAR_PATTERN)
        evidence = np.zeros(len(texts))
        significant_segments = []
        for row_index, segments in _segments_by_row(self.lexicon, texts, words):
            word_start, word_end = words.bounds[row_index : row_index + 2]
            surprisals = self.law.surprise(
                word_end - word_start, [segment.score for segment in segments]
            )
            evidence[row_index] = _combine_evidence(surprisals)
            significant_segments += [
                (
                    row_index,
                    words.starts[word_start + start],
                    words.ends[word_start + end - 1],
                    score,
                    surprisal,
                )
                for (start, end, score), surprisal in zip(
                    segments, surprisals, strict=True
                )
                if surprisal >= -np.log(SIGNIFICANCE_LEVEL)
            ]
        *positions, scores, surprisals = np.array(significant_segments).reshape(-1, 5).T
        row_indices, starts, ends = np.array(positions, np.int64)
        text_starts, starts, ends = texts.in_characters(
            np.stack([texts.bounds[row_indices], starts, ends])
        )
        passages = to_struct_array(
            start=starts - text_starts,
            end=ends - text_starts,
            score=scores,
            p_value=np.exp(-surprisals),
        )
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        return to_struct_array(
            score=np.where(
                evidence > 0, _logistic(self.intercept + self.slope * evidence), 0.0
            ),
            passages=pa.ListArray.from_arrays(offsets, passages),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
) -> ToxicityModel:
    """Train a model on the `doc_id, text` documents that have a `doc_id, toxic` label (1 or 0).

    Up to `max_examples_per_class` ids per class are sampled by hash, then near duplicates are
    removed. Label rows with a null id or label are ignored, and an id with conflicting labels is
    treated as toxic. If either class has no examples, the model flags nothing as toxic.
    """
    spark = configure_session(documents.sparkSession)
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labels_by_id = aggregate_by(
        valid_labels, ["doc_id"], toxic="bool_or(boolean(toxic))"
    ).checkpoint()
    examples = _drop_near_duplicates(
        _sample_per_class(documents, labels_by_id, max_examples_per_class)
    )
    lexicon = learn_lexicon(examples)

    scored_examples = examples.select(
        "toxic", inline(array(_segment_scores(spark, lexicon)))
    )
    rows = sorted(scored_examples.collect())
    clean_rows = [row for row in rows if not row.toxic]
    null_distribution = ExtremeValueDistribution.fit(
        sum(row.n_words for row in clean_rows),
        [score for row in clean_rows for score in row.scores],
    )
    if not lexicon.tokens:
        return ToxicityModel(lexicon, null_distribution, 0.0, 0.0)
    evidence = np.array(
        [
            _combine_evidence(null_distribution.surprise(row.n_words, row.scores))
            for row in rows
        ]
    )
    toxic_fraction = labels_by_id.selectExpr("avg(int(toxic))").first()[0]
    coefficients = _fit_platt_scaling(
        evidence, np.array([row.toxic for row in rows]), toxic_fraction
    )
    return ToxicityModel(lexicon, null_distribution, *coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score, passages` for each `doc_id, text` row, without a shuffle.

    `score` is the probability that the text is toxic. `passages` lists every significant segment
    in order, with its zero-based, half-open character range, score and p-value. Text with no toxic
    tokens, including null or empty text, scores 0. Rows are scored independently, so null ids and
    duplicate rows are preserved. Other columns are ignored.
    """
    return documents.select(
        "doc_id", inline(array(_prediction_column(documents, model)))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, preserving all columns."""
    return documents.filter(_prediction_column(documents, model)["score"] < threshold)


def _prediction_column(documents: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = share(documents.sparkSession, model)
    return map_texts(
        "text", lambda texts: broadcast_model.value.judge(texts), PREDICTION_SCHEMA
    )


def _segments_by_row(
    lexicon: Lexicon, texts: TextBatch, words: WordSpans
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield `(row_index, segments)` for texts with a positive word score; others have no segments."""
    scores = lexicon.scores(texts.strings(words))
    row_indices = np.searchsorted(words.bounds, np.flatnonzero(scores > 0), "right") - 1
    for row_index in np.unique(row_indices).tolist():
        yield row_index, find_maximal_segments(
            scores[words.bounds[row_index] : words.bounds[row_index + 1]]
        )


def _segment_scores(spark: SparkSession, lexicon: Lexicon) -> Column:
    broadcast_lexicon = share(spark, lexicon)

    def score_segments(texts: TextBatch) -> pa.Array:
        words = texts.words(WORD_CHAR_PATTERN)
        segments_by_row = dict(_segments_by_row(broadcast_lexicon.value, texts, words))
        scores = [
            [segment.score for segment in segments_by_row.get(row_index, ())]
            for row_index in range(len(texts))
        ]
        return to_struct_array(
            n_words=np.diff(words.bounds),
            scores=pa.array(scores, pa.list_(pa.float64())),
        )

    return map_texts("text", score_segments, "n_words long, scores array<double>")


def _combine_evidence(surprisals: np.ndarray) -> float:
    """Return log1p of the sum of significant surprisals (Fisher's method), or of the max if none."""
    significant = surprisals[surprisals >= -np.log(SIGNIFICANCE_LEVEL)]
    return float(np.log1p(max(significant.sum(), surprisals.max(initial=0.0))))


def _sample_per_class(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    sampled_labels = union_all(
        labels.filter(condition)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate with MinHash; otherwise every word in an often-repeated toxic text looks toxic."""

    def compute_min_hashes(texts: TextBatch) -> pa.Array:
        hashes, shingle_counts = shingle_hashes(texts, COPY_SHINGLE_LENGTH)
        offsets = (np.cumsum(shingle_counts) - shingle_counts)[shingle_counts > 0]
        signatures = np.zeros((len(texts), len(MIN_HASH_MULTIPLIERS)), np.uint64)
        for band, multiplier in enumerate(MIN_HASH_MULTIPLIERS):
            signatures[shingle_counts > 0, band] = np.minimum.reduceat(
                hashes * np.uint64(multiplier), offsets
            )
        return pa.array(signatures.view(np.int64).tolist())

    hashed_examples = examples.select(
        "text",
        "toxic",
        expr("struct(xxhash64(text), monotonically_increasing_id()) AS example"),
        map_texts("text", compute_min_hashes, "array<long>").alias("signature"),
    ).checkpoint()
    bucket_members = hashed_examples.selectExpr(
        "example", "toxic", "posexplode(signature) AS (band, min_hash)"
    )
    first_per_bucket = aggregate_by(
        bucket_members, ["toxic", "band", "min_hash"], example="min(example)"
    )
    retained_keys = (
        first_per_bucket.groupBy("example")
        .count()
        .filter(f"count = {len(MIN_HASH_MULTIPLIERS)}")
    )
    return hashed_examples.join(
        broadcast(retained_keys), "example", "left_semi"
    ).select("text", "toxic")


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray, toxic_fraction: float
) -> tuple[float, float]:
    """Fit Platt scaling on examples with positive evidence, weighted to the true class balance.

    Zero-evidence texts bypass calibration, and mislabelled ones would flatten the curve. One clean
    pseudo-example with zero evidence keeps the slope positive even if no clean text has evidence.
    """
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    class_weights = (
        len(is_toxic) * toxic_fraction / n_toxic,
        len(is_toxic) * (1 - toxic_fraction) / n_clean,
    )
    evidence, is_toxic = np.append(evidence[evidence > 0], 0.0), np.append(
        is_toxic[evidence > 0], False
    )
    weights = np.where(is_toxic, *class_weights)
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([np.ones(len(evidence)), evidence])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _logistic(features @ coefficients)
        hessian = features.T * (
            weights * predicted * (1 - predicted)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - predicted)))
        coefficients += step / max(1.0, np.abs(step).max() / 2)
    return float(coefficients[0]), float(coefficients[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))
