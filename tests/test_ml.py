"""Tests for the ML operators, using synthetic data with known patterns."""

import random
import tracemalloc
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparksift.functions.times import DAY, HOUR, parse_utc
from sparksift.operators.aggregations.histograms import date_histogram
from sparksift.operators.ml import evaluation, language, outliers, training
from sparksift.operators.ml.anomaly_job import (
    AnomalyJob,
    Detector,
    explain_overall_buckets,
    run_anomaly_job,
)
from sparksift.operators.ml.baseline import Baseline, Model, Rule
from sparksift.operators.ml.behavior import detect_unusual_locations
from sparksift.operators.ml.forecast import forecast
from sparksift.operators.ml.trees import TreeEnsemble
from tests.brute_force import nearest_distances
from tests.support import assert_same_rows, rows_of, table

START = parse_utc("2024-03-01")


def hours_after_start(hours: float):
    return START + timedelta(hours=hours)


def make_points(values) -> list[tuple]:
    return [(bucket, value, 1) for bucket, value in enumerate(values)]


def test_resumed_anomaly_job_matches_full_run(tmp_path):
    rng = random.Random(7)
    rows = [
        (hours_after_start(h), "web", rng.random())
        for h in range(120)
        if not 58 <= h < 63
        for _ in range(60 if h == 100 else 6)
    ]
    source = table(
        "ts timestamp, service string, load double",
        [*rows, (None, "web", 1.0), (hours_after_start(90), "late", None)],
    )
    job = AnomalyJob(
        "ts",
        "1h",
        [Detector("count"), Detector("high_mean", "load")],
        ["service"],
        [(hours_after_start(30), hours_after_start(32))],
    )
    full_run = run_anomaly_job(source, job, tmp_path / "once")
    for until in (hours_after_start(60.5), None, None):
        resumed_run = run_anomaly_job(source, job, tmp_path / "parts", until)
    assert_same_rows(resumed_run.read("buckets"), full_run.read("buckets"))
    assert resumed_run.notes == full_run.notes
    assert (
        full_run.notes["processed_records"],
        full_run.notes["invalid_time_records"],
    ) == (len(rows) + 1, 1)
    assert (
        full_run.read("records")
        .filter("detector = 'count'")
        .orderBy(F.desc("score"))
        .first()
        .actual
        == 60
    )


def test_anomaly_job_rejects_invalid_config(destination):
    source = table("ts timestamp, name string", [])
    invalid_overrides = [
        {"detectors": [Detector("mode")]},
        {"detectors": [Detector("mean", "name")]},
        {"calendar": [(hours_after_start(1), START)]},
        {"by": ["x"]},
    ]
    for override in invalid_overrides:
        with pytest.raises(ValueError):
            run_anomaly_job(
                source,
                AnomalyJob(
                    **{
                        "time": "ts",
                        "bucket_span": "1h",
                        "detectors": [Detector("count")],
                        **override,
                    }
                ),
                destination,
            )
    with pytest.raises(ValueError):
        Rule([("actual", "=", 1)])


def test_baseline_ignores_future_and_skipped_buckets():
    def compute_scores(values, **settings):
        return [
            row[-1]
            for row in Baseline(**settings).advance(Model(), make_points(values))
        ]

    noise = np.random.default_rng(8).normal(50, 2, 300).tolist()
    assert (
        compute_scores(noise)[:200] == compute_scores(noise[:200] + [999.0] * 100)[:200]
    )
    spiked = [noise[:100] + [level] * 10 + noise[110:] for level in (500.0, 900.0)]
    event = parse_utc("1970-01-05 04:00"), parse_utc("1970-01-05 14:00")
    for settings in (
        {"calendar": [event]},
        {"rules": [Rule([("actual", ">", 400)], "skip_model_update")]},
    ):
        assert (
            compute_scores(spiked[0], **settings)[110:]
            == compute_scores(spiked[1], **settings)[110:]
        )


@pytest.mark.parametrize("record", [6, 7, 40, 5000])
def test_high_variance_count_scores_high_at_triple_previous_max(record):
    counts = np.random.default_rng(record).choice([0.0, record], 200).tolist() + [
        max(20.0, 3.0 * record + 1)
    ]
    assert (
        list(Baseline(scale="count").advance(Model(), make_points(counts)))[-1][-1]
        >= 75
    )


def test_elevated_large_sample_median_outscores_noisy_small_sample_medians():
    # Deliberately corrupt the durations: some are negative, some are 100x too large.
    rng = np.random.default_rng(3)

    def sample_median(size: int, level: float) -> float:
        durations = level * rng.lognormal(0, 0.5, size)
        return np.median(
            durations * rng.choice([1, -1, 100], size, p=[0.9, 0.05, 0.05])
        )

    sizes = [60 if bucket % 100 == 99 else rng.integers(1, 8) for bucket in range(600)]
    series = [
        (bucket, sample_median(size, 250 if size == 60 else 50), size)
        for bucket, size in enumerate(sizes)
    ]
    scores = [row[-1] for row in Baseline(scale="ratio").advance(Model(), series)]
    assert min(scores[99::100]) > np.quantile(scores, 0.9)


def test_overall_buckets_report_influencers_and_top_contributor():
    records = table(
        "job string, host string, bucket_start timestamp, score double",
        [
            ("a", "x", hours_after_start(2), 80.0),
            ("b", "y", hours_after_start(1), 80.0),
            ("c", "z", hours_after_start(1), 20.0),
            ("a", "x", hours_after_start(30), 0.0),
        ],
    )
    events = table(
        "host string, bucket_start timestamp, user string",
        [("y", hours_after_start(1), user) for user in ("q", "p", None, None)],
    )
    daily_buckets = explain_overall_buckets(
        records, events, DAY, "host", "user", top_n=3
    )
    assert rows_of(
        daily_buckets, "overall_score", "top.entity", "influencers", "top_contributor"
    ) == [
        (0, "x", [], None),
        (60, "y", ["x", "y"], "p"),
    ]


def test_unusual_locations_use_spherical_centroid():
    visits = [
        ("line", 0, 179),
        ("line", 0, -179),
        ("opposite", 0, 0),
        ("opposite", 0, 180),
        (None, 1, 1),
        ("line", None, 1),
    ]
    df = table(
        "id long, user string, at struct<lat:double,lon:double>",
        [
            (n, user, {"lat": lat, "lon": lon})
            for n, (user, lat, lon) in enumerate(visits)
        ],
    )
    assert rows_of(
        detect_unusual_locations(df, "id", "user", "at"), "id", "distance_km"
    ) == [
        (0, 111),
        (1, 111),
        (2, 0),
        (3, 0),
    ]


def test_forecast_extrapolates_trend_and_seasonality_without_lookahead():
    def compute_load(hour):
        return 0.1 * hour + (hour % 24) ** 2

    rows = [
        ("long", hours_after_start(h), compute_load(h) if h < 120 else -1.0)
        for h in range(150)
        if h % 11
    ] + [("short", hours_after_start(1), 1.0)]
    buckets = date_histogram(
        table("host string, ts timestamp, y double", rows),
        "ts",
        HOUR,
        ["host"],
        {"y": F.avg("y")},
    )
    predicted = rows_of(
        forecast(buckets, "y", ["host"], HOUR, hours_after_start(120)),
        "bucket_start",
        "predicted",
    )
    assert [row[1] for row in predicted] == pytest.approx(
        [compute_load(hour) for hour in range(120, 144)]
    )


def test_blocked_knn_approximates_exact_distances_with_many_duplicate_points():
    rng = np.random.default_rng(9)
    points = np.vstack(
        [np.zeros((1500, 3)), rng.lognormal(size=(3000, 3)), [[1e4, 0, 0]]]
    )
    df = table(
        "id long, a double, b double, c double",
        [(n, *point) for n, point in enumerate(points.tolist())],
    )
    scored = outliers.with_knn_distance(
        df, "id", ["a", "b", "c"], standardize=False, block_size=256
    )
    approx = np.array([row[1] for row in rows_of(scored, "id", "knn_distance")])
    exact = nearest_distances(points, 5)[:, -1]
    assert (approx >= exact - 1e-9).all() and (
        approx <= 1.1 * exact + 1e-9
    ).mean() >= 0.95


@pytest.mark.parametrize(
    "values, distances",
    [([None], [None]), ([1, None], [0, None]), ([0, 0, 3], [4.5**0.5] * 3)],
)
def test_outlier_detection_handles_very_few_rows(destination, values, distances):
    df = table(
        "id long, a int, constant int",
        [(n, value, 7) for n, value in enumerate(values)],
    )
    scored = outliers.detect_outliers(df, "id", ["a", "constant"], destination)
    assert [row[1] for row in rows_of(scored, "id", "knn_distance")] == pytest.approx(
        distances
    )


def test_saved_model_streaming_inference_matches_batch(spark, tmp_path, destination):
    rng = random.Random(10)
    offsets = {"it's": 50, "b\\": 0, None: 20}
    rows = [
        (n, x, kind, float((x or 5) + offsets[kind]))
        for n in range(400)
        for x, kind in [(rng.choice([None, *range(1, 10)]), rng.choice(list(offsets)))]
    ]
    source = table(
        "id long, x int, kind string, y double", [*rows, (400, 3, "unseen", None)]
    )
    store = training.train_and_predict(
        source,
        "y",
        ["x", "kind"],
        destination,
        F.col("id") < 300,
        training.BoostingParams(trees=5),
    )
    assert (
        store.notes["held_out"][0]["doc_count"] == 100
        and store.notes["held_out"][0]["r_squared"] > 0.99
    )
    assert (
        store.read("predictions")
        .filter("y > 50 AND top_feature != 'kind' OR predicted_value IS NULL")
        .isEmpty()
    )

    source.write.parquet(str(tmp_path / "in"))
    scored = TreeEnsemble.load(spark, destination, training.MODEL_ID).infer(
        spark.readStream.schema(source.schema).parquet(str(tmp_path / "in"))
    )
    scored.writeStream.trigger(availableNow=True).start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "at")
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        store.read("predictions").select(*scored.columns),
    )
    for label, features in (("kind", ["x"]), ("y", ["nope"]), ("y", ["y"])):
        with pytest.raises(ValueError):
            training.train(source, label, features)


def test_model_fits_high_cardinality_categorical_feature(spark, like_large_tables):
    df = spark.range(6000).selectExpr(
        "id", "string(id % 1000) AS kind", "pmod(hash(id % 1000), 2) = 0 AS y"
    )
    model = training.train(df, "y", ["kind"], training.BoostingParams(trees=2))
    assert model.infer(df).filter("predicted_value != y").isEmpty()


def test_classification_and_regression_metrics():
    df = table(
        "actual boolean, p double",
        [
            (True, 0.9),
            (True, 0.5),
            (False, 0.5),
            (False, 0.1),
            (None, 0.3),
            (True, None),
        ],
    )
    assert rows_of(evaluation.evaluate_classifier(df, "actual", "p", [0.5])) == [
        (0.5, 2, 1, 1, 0, 2 / 3, 1, 0.75, 0.875)
    ]
    single_class_metrics = evaluation.evaluate_classifier(
        df.filter("actual"), "actual", "p", [1.0]
    )
    assert rows_of(single_class_metrics, "precision_score", "auc_roc") == [(None, None)]
    predictions = table("actual int, predicted int", [(1, 1), (1, 2), (2, 2)])
    assert rows_of(evaluation.evaluate_classes(predictions, "actual", "predicted")) == [
        (1, 2, 1, 1, 1, 0.5),
        (2, 1, 2, 1, 0.5, 1),
    ]
    metrics_by_label = evaluation.evaluate_regression_by(
        predictions.withColumn("label", F.col("actual")), "actual", "predicted", "label"
    )
    assert rows_of(metrics_by_label, "scope", "r_squared") == [
        ("all", pytest.approx(-0.5)),
        ("label", None),
        ("label", None),
    ]


def test_language_identification_ignores_case_and_requires_letters():
    samples = [
        ("the cat and the other thing", "en"),
        ("die straße und der große weg", "de"),
        ("это большой дом", "ru"),
        ("123", "xx"),
        (None, "en"),
    ]
    profiles = language.train_language_profiles(
        table("text string, lang string", samples), "text", "lang"
    )
    texts = table(
        "id long, text string",
        enumerate(
            ["große Straße", "GROSSE STRASSE", "ДОМ", "the thing", "1 — 2", "", None]
        ),
    )
    actual = [
        row[1:]
        for row in rows_of(
            language.identify_language(texts, "text", profiles),
            "id",
            "language",
            "confidence",
        )
    ]
    assert [row[0] for row in actual] == ["de", "de", "ru", "en", None, None, None]
    assert actual[0] == actual[1] and actual[-1] == (None, None)


@pytest.mark.parametrize(("more_texts", "longer"), [(8, 1), (1, 8)])
def test_language_trigram_extraction_uses_bounded_memory(more_texts, longer):
    def measure_peak_bytes(texts: pa.Array) -> int:
        tracemalloc.start()
        try:
            for _ in language._iter_trigram_buckets(texts):
                pass
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    text = "the cat and the other thing " * 100_000
    assert measure_peak_bytes(
        pa.array([text * longer] * more_texts)
    ) < 1.5 * measure_peak_bytes(pa.array([text]))


def test_language_trigrams_are_preserved_across_block_boundaries():
    def train_profiles(repeats: int):
        samples = [
            ("Große Straße — " * repeats, "de"),
            ("БОЛЬШОЙ дом " * repeats, "ru"),
            ("大房子𠀀 " * repeats, "zh"),
        ]
        return language.train_language_profiles(
            table("text string, lang string", samples), "text", "lang"
        )

    profiles = train_profiles(1)
    repeats = language._BLOCK_BYTES // 3
    assert_same_rows(
        train_profiles(repeats), profiles.withColumn("count", F.col("count") * repeats)
    )

    # Each padded text is one byte shorter than a block, so block boundaries fall at increasing offsets in the words.
    words = "ßд大 ом"
    padded = words + " " * (language._BLOCK_BYTES - len(words.encode()) - 1)
    similar_samples = table(
        "text string, lang string",
        [(f"{words} {words} ßд", "a"), (f"{words} {words} ом", "b")],
    )
    profiles = language.train_language_profiles(similar_samples, "text", "lang")
    texts = table("text string", [padded, None, ""] * 10 + [words]).coalesce(1)
    [expected] = rows_of(
        language.identify_language(table("text string", [words]), "text", profiles)
    )
    actual = rows_of(
        language.identify_language(texts, "text", profiles), "language", "confidence"
    )
    assert 0.5 < expected[2] < 0.99
    assert actual == [(None, None)] * 20 + [expected[1:]] * 11
