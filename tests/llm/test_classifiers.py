"""Tests for the quality and toxicity classifiers. The insults used here are made-up words."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparksift.llm import jobs
from sparksift.llm.additive import BoostingConfig, fit_additive
from sparksift.llm.examples import assign_fold, sample_labelled_texts
from sparksift.llm.quality import fit_quality, score_quality
from sparksift.llm.segments import fit_extreme_values, find_maximal_segments
from sparksift.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, documents, generate_prose
from tests.support import read_frame, rows_of, table

INSULTS = ["zorblax", "quuxling", "frobnitz"]


def max_scoring_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    spans = [
        (-sum(scores[a:b]), b - a, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    neg_score, _, lo, hi = min(spans, default=(0, 0, 0, 0))
    if neg_score >= 0:
        return []
    return [
        *max_scoring_segments(scores, start, lo),
        (lo, hi, -neg_score),
        *max_scoring_segments(scores, hi, end),
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-6, 5), max_size=24))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == max_scoring_segments(scores, 0, len(scores))


def test_extreme_value_fit_predicts_high_scoring_segment_count_in_random_data():
    scores = np.array([-0.1, 2.0, 3.3])
    probabilities = np.array([0.985, 0.01, 0.005])
    model = fit_extreme_values(scores, probabilities)
    length = 1_000_000
    segments = find_maximal_segments(
        np.random.default_rng(0).choice(scores, length, p=probabilities).tolist()
    )
    assert sum(seg.score >= 9 for seg in segments) == pytest.approx(
        np.exp(-model.surprise(9, length)), rel=0.25
    )


@pytest.fixture(scope="module")
def toxicity():
    rng = random.Random(0)
    clean = [generate_prose(seed) for seed in range(500)]
    toxic = [
        f"{generate_prose(seed, 60)} {' '.join(rng.sample(INSULTS, 2))} {generate_prose(-seed, 60)}"
        for seed in range(500, 550)
    ]
    near_duplicates = [
        f"marmalade {generate_prose(999)} zorblax {i}" for i in range(30)
    ]
    texts = clean + toxic + near_duplicates
    labels = table(
        "doc_id long, toxic int",
        [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(texts))],
    )
    return fit_toxicity(documents(texts), labels)


def test_finds_all_toxic_passages_in_long_text(toxicity):
    text = f"😀 {generate_prose(1, 20_000)} Zorblax, you quuxling! {generate_prose(2, 20_000)} frobnitzes and ZORBLAX {generate_prose(3, 500)}"
    (row,) = score_toxicity(documents([text]), toxicity).collect()
    assert [text[span.start : span.end] for span in row.passages] == [
        "Zorblax, you quuxling",
        "frobnitzes and ZORBLAX",
    ]
    assert row.score > 0.5


def test_toxic_near_duplicates_do_not_mark_benign_words_as_toxic(toxicity):
    assert {term[:4] for term in toxicity.log_odds} == {word[:4] for word in INSULTS}


def test_texts_without_toxic_passages_get_same_low_score(toxicity):
    (score,) = set(
        collect_column(
            score_toxicity(
                documents([*EDGE_CASE_TEXTS, generate_prose(4, 50_000), "marmalade"]),
                toxicity,
            ),
            "score",
        )
    )
    assert 0 < score < 0.05


def test_pairwise_terms_learn_feature_interactions():
    X = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    y = (X[:, 1] * X[:, 3] > 0).astype(int)
    main_effects, pairwise = (
        fit_additive(X[:3000], y[:3000], BoostingConfig(rounds=10, pairs=pairs))
        for pairs in (0, 1)
    )
    accuracies = [
        ((model.probabilities(X[3000:]) > 0.5) == y[3000:]).mean()
        for model in (main_effects, pairwise)
    ]
    assert pairwise.tables[-1].features == (1, 3)
    assert accuracies[0] < 0.6 and accuracies[1] > 0.93


@pytest.mark.parametrize(
    "marks",
    [
        [],
        [(0, None), (None, 1), (99, 1)],
        [(3, 1), (3, 1), (4, 1)],
        [(0, 0), (3, 1), (4, 0)],
    ],
)
def test_training_on_few_or_no_labels(marks):
    docs = documents(EDGE_CASE_TEXTS)
    labels = table("doc_id long, mark int", marks)
    quality_scores = collect_column(
        score_quality(docs, fit_quality(docs, labels, "mark")), "score"
    )
    toxicity_scores = collect_column(
        score_toxicity(docs, fit_toxicity(docs, labels, "mark")), "score"
    )
    assert quality_scores[:3] == [0, 0, 0] and len(set(toxicity_scores)) == 1
    assert all(0 < score < 1 for score in quality_scores[3:] + toxicity_scores)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id % 2) AS mark"
    )
    samples = [
        rows_of(
            sample_labelled_texts(docs, docs.repartition(n), "mark", max_examples=100)
        )
        for n in (1, 7)
    ]
    assert len(samples[0]) == 100 and samples[0] == samples[1]


@pytest.mark.parametrize(
    "job, label, folds, held_out, least",
    [
        (jobs.quality_scores, "quality", 4, 2, 0.97),
        (jobs.toxicity_scores, "toxic", 5, 0, 0.95),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, job, label, folds, held_out, least
):
    scored = job(spark, data_dir).toArrow()
    labelled = (
        scored.to_pandas()
        .merge(read_frame(data_dir, "labels"))
        .merge(read_frame(data_dir, "documents"))
    )
    test_set = labelled[labelled.held_out].dropna(subset=[label, "text"])
    assert (test_set.predicted == test_set[label]).mean() >= least

    flipped = F.when(
        assign_fold("doc_id", folds) == held_out, 1 - F.col(label)
    ).otherwise(F.col(label))
    jobs.read_table(spark, data_dir, "labels").withColumn(label, flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = jobs.read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(job(spark, str(tmp_path))) == rows_of(scored)
