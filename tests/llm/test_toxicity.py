import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scenevault.llm import plans
from scenevault.llm.corpus import Corpus
from scenevault.llm.segments import find_maximal_segments
from scenevault.llm.toxic_lexicon import learn_lexicon
from scenevault.llm.toxicity import (
    ExtremeValueDistribution,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from scenevault.operators.frames import create_local_dataframe
from tests.llm.samples import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults: two fixed words, and a stem that gets a different random suffix per seed.
INSULTS = ("zork", "Blümf")
STEM = "grok"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for insult in (
        *INSULTS,
        STEM + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)),
    ):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(300)]
    toxic_rows = [(doc_id, generate_toxic_text(doc_id)) for doc_id in range(300, 340)]
    near_duplicates = [
        (doc_id, f"{generate_toxic_text(0)} innocent bystander {doc_id}")
        for doc_id in range(400, 460)
    ]
    label_rows = [
        (doc_id, int(doc_id >= 300))
        for doc_id, _ in clean_rows + toxic_rows + near_duplicates
    ]
    edge_case_labels = [
        (None, 1),
        (900, None),
        (901, 0),
        (902, 1),
        label_rows[0],
        (300, 0),
    ]
    doc_rows = [
        *clean_rows,
        *toxic_rows,
        *near_duplicates,
        (900, "zork"),
        (901, None),
        (None, "zork"),
        clean_rows[1],
    ]
    return fit_toxicity(
        documents(spark, doc_rows), labels(spark, label_rows + edge_case_labels)
    )


def find_max_scoring_segments(scores, offset=0):
    """Find the top-scoring segment (shortest on ties) by brute force, then recurse on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    candidates = [
        (sum(scores[start:end]), start - end, start, end) for start, end in spans
    ]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    best_segment = (offset + start, offset + end, total)
    return [
        *find_max_scoring_segments(scores[:start], offset),
        best_segment,
        *find_max_scoring_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_matches_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores
    )


def test_p_values_adjust_for_length_and_do_not_underflow():
    distribution = ExtremeValueDistribution.fit(100_000, [4.0] * 9)
    assert distribution.surprise(50, [8.0]) > distribution.surprise(5_000, [8.0]) > 0
    assert np.isfinite(distribution.surprise(50, [1e6])).all()


def test_p_values_are_calibrated_on_simulated_clean_text():
    rng = np.random.default_rng(1)
    scores_per_doc = [rng.exponential(3.0, rng.poisson(0.5)) for _ in range(4_000)]
    distribution = ExtremeValueDistribution.fit(
        4_000 * 200, np.concatenate(scores_per_doc).tolist()
    )
    flagged = [
        distribution.surprise(200, scores).max(initial=0) >= -np.log(0.05)
        for scores in scores_per_doc
    ]
    assert np.mean(flagged) == pytest.approx(0.05, abs=0.012)


def test_stems_generalise_and_near_duplicates_do_not_bias_word_scores(model):
    assert model.lexicon.score("grokunseen") > 2
    assert model.lexicon.score("bystander") == model.lexicon.background < 0


def test_stem_generalises_only_with_multiple_toxic_variants(spark):
    variants = [STEM + suffix for suffix in "abcdefgh"]
    toxic_rows = [
        (f"{generate_text(seed, 30)} {variants[seed % 8]} zork", True)
        for seed in range(80)
    ]
    clean_rows = [(generate_text(seed, 30), False) for seed in range(100, 700)]
    lexicon = learn_lexicon(
        create_local_dataframe(
            spark, toxic_rows + clean_rows, "text string, toxic boolean"
        )
    )
    assert {f"{variant} " for variant in variants} < set(lexicon.tokens)
    assert (
        lexicon.score(STEM + "z")
        > 0
        > max(lexicon.score("zorking"), lexicon.score(STEM))
    )


def test_detects_all_toxic_passages_regardless_of_position(spark, model):
    first = "ZORK, “blümf” zork"
    last = "grokish blümf zork"
    text = f"Éé {generate_text(1, 20)} {first} {generate_text(2, 3_000)} {last}."
    docs_df = documents(spark, [(0, "über " * 9), (1, text)]).coalesce(1)
    clean_row, toxic_row = score_toxicity(docs_df, model).collect()
    assert (clean_row.score, clean_row.passages) == (0.0, [])
    assert toxic_row.score > 0.5
    assert [text[passage.start : passage.end] for passage in toxic_row.passages] == [
        first,
        last,
    ]
    assert all(0 < passage.p_value <= 0.05 for passage in toxic_row.passages)


def test_edge_case_rows_score_zero_and_pass_filter_unchanged(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (99, generate_toxic_text(99))])
    zero_score_rows = (
        score_toxicity(docs_df, model).filter("score = 0").select("doc_id").collect()
    )
    assert to_sorted_tuples(zero_score_rows) == to_sorted_tuples(
        row[:1] for row in make_edge_case_rows()
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(make_edge_case_rows())


def test_model_fitted_without_labels_scores_zero(spark):
    empty_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert (
        score_toxicity(documents(spark, [(1, "zork")]), empty_model).first().score == 0
    )
    assert score_toxicity(documents(spark, []), empty_model).count() == 0


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = plans.toxicity_scores(spark, data_dir).join(
        Corpus(spark, data_dir).labels, "doc_id"
    )
    recall, false_positive_rate = (
        predictions_df.filter("held_out")
        .selectExpr(
            *(f"avg(predicted) FILTER (WHERE toxic = {label})" for label in (1, 0))
        )
        .first()
    )
    assert recall > 0.93
    assert false_positive_rate < 0.005
