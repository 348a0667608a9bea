"""Check that approximate results stay within their error bounds and models perform well on held-out data."""

import numpy as np
import pandas as pd
import pytest

from sparksift.jobs.aggregations.measures import approx_cardinality, approx_percentiles
from sparksift.jobs.ingest.logs import find_log_structure
from sparksift.jobs.ml import anomalies, models
from sparksift.jobs.search.sorting import random_ranking
from sparksift.jobs.shop import Shop
from sparksift.jobs.streams.feeds import stream_anomalies
from sparksift.operators.ingest.steps import run_steps
from sparksift.operators.ingest.structure import proposed_steps
from sparksift.sources.store import Store
from tests.brute_force import nearest_distances
from tests.support import read_frame


def frame(df, *sort_columns) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


@pytest.fixture(scope="module")
def requests(data_dir):
    rows = read_frame(data_dir, "web_requests").drop_duplicates("request_id")
    return rows.assign(bucket_start=rows["ts"].dt.floor("h"))


def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    rows = read_frame(data_dir, "web_requests").dropna(subset=["ts", "service"])
    periods = pd.concat(
        [
            rows.assign(period=rows["ts"].dt.strftime("%Y-%m-%d")),
            rows.assign(period="all"),
        ]
    )
    exact = periods.groupby(["service", "period"]).agg(
        {"ts": "size", "client_ip": "nunique", "session_id": "nunique"}
    )
    result = frame(approx_cardinality(spark, data_dir), "service", "period")
    assert result["doc_count"].tolist() == exact["ts"].tolist()
    expected = exact[["client_ip", "session_id"]].to_numpy()
    assert (
        abs(result[["clients", "sessions"]].to_numpy() - expected)
        <= np.maximum(0.05 * expected, 2 * (expected > 0))
    ).all()


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    rows = (
        read_frame(data_dir, "web_requests")
        .dropna(subset="duration_ms")
        .fillna({"service": "(none)"})
    )
    for result in approx_percentiles(spark, data_dir).collect():
        values = rows.loc[
            rows["service"] == ("(none)" if result.service is None else result.service),
            "duration_ms",
        ].to_numpy()
        tolerance = 0.005 + 1 / len(values)
        checks = (
            (values, result.p50, 0.5),
            (values, result.p95, 0.95),
            (values, result.p99, 0.99),
            (abs(values - result.p50), result.mad, 0.5),
        )
        for population, estimate, quantile in checks:
            assert (
                (population < estimate).mean() - tolerance
                <= quantile
                <= (population <= estimate).mean() + tolerance
            )
        assert (result.value_count, result.rank_100) == pytest.approx(
            (len(values), 100 * (values <= 100).mean())
        )


def test_random_ranking_is_uniform_and_uncorrelated(spark, data_dir):
    result = frame(random_ranking(spark, data_dir), "seed", "rank")
    scores = result.pivot(index="product_id", columns="seed", values="score")
    size = len(scores)
    for _, rows in result.groupby("seed"):
        assert (
            rows["rank"].tolist() == list(range(1, size + 1))
            and rows["score"].is_monotonic_decreasing
        )
        assert (
            abs(rows["score"] - np.linspace(1, 0, size)).max()
            < 2.5 / size**0.5 - 1 / size
        )
    assert (
        abs(np.corrcoef([scores[1], scores[2], scores.index]) - np.eye(3)).max()
        < 4 / size**0.5
    )


def test_event_rate_detects_bursts_with_low_alert_rate(spark, data_dir, requests):
    result = frame(
        anomalies.anomaly_event_rate(spark, data_dir), "service", "bucket_start"
    )
    counts = (
        requests.dropna(subset="ts")
        .set_index("ts")
        .groupby("service")["request_id"]
        .resample("h")
        .size()
    )
    assert result["actual"].tolist() == counts.tolist()
    assert result["skipped"].equals(
        result["bucket_start"].between(*anomalies.MAINTENANCE_WINDOW, inclusive="left")
    )
    series = result.groupby("service")
    suppressed = (
        result["skipped"]
        | (series.cumcount() < 24)
        | ((result["actual"] < 5) & (result["typical"] < 5))
    )
    assert (result.loc[suppressed, "score"] == 0).all() and (
        result.loc[series.cumcount() >= 24, "typical"] >= 0
    ).all()
    prior_max = series["actual"].transform(lambda actual: actual.cummax().shift())
    bursts = (
        (series.cumcount() >= 168)
        & ~result["skipped"]
        & (result["actual"] >= 20)
        & (result["actual"] > 3 * prior_max)
    )
    assert (result.loc[bursts, "score"] >= 75).all()
    assert (result["score"] >= 75).mean() <= 0.03


def test_metric_detectors_compute_exact_values_and_respect_direction(
    spark, data_dir, requests
):
    result = frame(
        anomalies.anomaly_metrics(spark, data_dir),
        "detector",
        "service",
        "bucket_start",
    )
    hourly_groups = requests.groupby(["service", "bucket_start"])
    durations = hourly_groups["duration_ms"]
    exact = {
        "high_mean": durations.mean(),
        "median": durations.median(),
        "min": durations.min(),
        "max": durations.max(),
        "high_varp": durations.var(ddof=0),
        "non_null_sum": hourly_groups["bytes_sent"].sum(min_count=1),
        "low_distinct_count": hourly_groups["client_ip"].nunique().replace(0, np.nan),
    }
    for name, values in exact.items():
        assert result.loc[
            result["detector"] == name, "actual"
        ].tolist() == pytest.approx(values.dropna().tolist())
    scored = result[result["score"] > 0]
    assert (scored["actual"] > scored["typical"])[
        scored["detector"].str.match("high|max")
    ].all()
    assert (scored["actual"] < scored["typical"])[
        scored["detector"].str.match("low|min")
    ].all()

    medians = result[result["detector"] == "median"].assign(
        size=durations.count().replace(0, np.nan).dropna().to_numpy()
    )
    series = medians.groupby("service")
    is_latency_spike = (
        (series.cumcount() >= 24)
        & (medians["size"] >= 20)
        & (medians["actual"] > 4 * series["actual"].transform("median"))
    )
    assert (
        medians.loc[is_latency_spike, "score"] > medians["score"].quantile(0.9)
    ).all()


def test_stream_anomalies_detects_cpu_spikes(spark, data_dir):
    result = frame(stream_anomalies(spark, data_dir), "host", "bucket_start")
    samples = read_frame(data_dir, "host_metrics").dropna(subset="cpu_pct")
    assert result["actual"].tolist() == pytest.approx(
        samples.groupby(["host", samples["ts"].dt.floor("h")])["cpu_pct"]
        .mean()
        .tolist()
    )
    residual = result["actual"] - result.groupby(
        ["host", result["bucket_start"].dt.hour]
    )["actual"].transform("median")
    bucket_index = result.groupby("host").cumcount()
    is_anomaly = result["score"] >= 75
    assert (result.loc[bucket_index < 24, "score"] == 0).all()
    assert is_anomaly[(bucket_index >= 168) & (residual > 30)].mean() >= 0.8
    assert is_anomaly[(bucket_index >= 168) & (residual.abs() <= 5)].mean() <= 0.02


def test_forecast_outperforms_mean_baseline(spark, data_dir):
    result = frame(anomalies.forecast_series(spark, data_dir), "host").dropna(
        subset="actual"
    )
    samples = read_frame(data_dir, "host_metrics")
    means = (
        samples[samples["ts"] < anomalies.FORECAST_START]
        .groupby("host")["cpu_pct"]
        .mean()
    )
    baseline_mae = (result["actual"] - result["host"].map(means)).abs().mean()
    assert (result["actual"] - result["predicted"]).abs().mean() <= 0.6 * baseline_mae
    assert (
        result["actual"].between(result["lower_bound"], result["upper_bound"]).mean()
        >= 0.85
    )
    assert (result["upper_bound"] - result["lower_bound"]).mean() <= 3.5 * baseline_mae


def assert_tight_upper_bound(estimate, exact):
    assert (estimate >= exact - 1e-9).all()
    assert (estimate <= 1.1 * exact + 1e-9).mean() >= 0.95


def test_account_outliers(spark, data_dir):
    result = frame(models.outlier_detection(spark, data_dir), "account_id")
    usage = read_frame(data_dir, "accounts").sort_values("account_id")[
        list(models.USAGE_FEATURES)
    ]
    assert result["analyzed"].tolist() == usage.notna().all(axis=1).tolist()
    points = usage.dropna().to_numpy()
    scored = result[result["analyzed"]]
    assert_tight_upper_bound(
        scored["knn_distance"].to_numpy(),
        nearest_distances(points / points.std(axis=0), 5)[:, -1],
    )
    assert scored["outlier_score"].tolist() == pytest.approx(
        ((scored["knn_distance"].rank(method="min") - 1) / len(scored)).tolist()
    )


def test_client_outliers(spark, data_dir, requests):
    result = frame(models.client_outliers(spark, data_dir), "client_ip")
    clients = requests.assign(
        failed=requests["status"] >= 400, sent=requests["bytes_sent"].clip(lower=0)
    ).groupby("client_ip")
    usage = clients.agg(
        {"request_id": "size", "url": "nunique", "failed": "sum", "sent": "sum"}
    ).to_numpy()
    assert (
        result[["requests", "urls", "errors", "total_bytes"]].to_numpy() == usage
    ).all()
    assert_tight_upper_bound(
        result["outlier_score"].to_numpy(),
        nearest_distances(np.log1p(usage), 5).mean(axis=1),
    )
    assert (
        result["rank"].tolist()
        == result["outlier_score"].rank(method="first", ascending=False).tolist()
    )


def held_out(predictions: pd.DataFrame) -> pd.DataFrame:
    assert predictions["is_training"].equals(
        predictions["actual"].notna() & (predictions["account_id"] % 5 != 0)
    )
    assert predictions.drop(columns="actual").notna().all(axis=None)
    return predictions[~predictions["is_training"]].dropna(subset="actual")


def test_regression_on_held_out_accounts(spark, data_dir):
    result = frame(models.train_regression(spark, data_dir), "account_id")
    rows = held_out(result)
    train_mean = result.loc[result["is_training"], "actual"].mean()
    assert ((rows["actual"] - rows["predicted"]) ** 2).mean() <= 0.35 * (
        (rows["actual"] - train_mean) ** 2
    ).mean()
    assert set(result["top_feature"]) <= set(models.FEATURES)


def test_classification_on_held_out_accounts(spark, data_dir):
    rows = held_out(frame(models.train_classification(spark, data_dir), "account_id"))
    churn_prob = rows["churn_probability"].to_numpy()
    churned = rows["actual"].to_numpy(bool)
    assert (
        np.sign(np.subtract.outer(churn_prob[churned], churn_prob[~churned])).mean() + 1
    ) / 2 >= 0.8
    assert rows["predicted"].tolist() == (churn_prob > 0.5).tolist()
    assert rows["top_probability"].tolist() == pytest.approx(
        np.maximum(churn_prob, 1 - churn_prob).tolist()
    )


def test_language_identification_on_held_out_documents(spark, data_dir):
    result = frame(models.identify_language(spark, data_dir), "doc_id").merge(
        read_frame(data_dir, "documents")
    )
    has_letter = result["text"].fillna("").map(lambda text: any(map(str.isalpha, text)))
    assert result["predicted_lang"].notna().equals(has_letter) and result[
        "confidence"
    ].between(0, 1).equals(has_letter)
    rows = result[
        ~result["is_training"]
        & result["lang"].notna()
        & (result["text"].str.len() >= 200)
    ]
    assert (rows["predicted_lang"] == rows["lang"]).mean() >= 0.9

    eval_rows = result[~result["is_training"]].dropna(subset=["lang", "predicted_lang"])
    recall = (
        (eval_rows["predicted_lang"] == eval_rows["lang"])
        .groupby(eval_rows["lang"])
        .mean()
    )
    assert frame(models.evaluate_languages(spark, data_dir), "lang")[
        "recall_score"
    ].tolist() == pytest.approx(recall.tolist())


def test_log_anomalies_flag_new_categories_and_bursts_with_few_false_positives(
    spark, data_dir
):
    result = frame(
        anomalies.anomaly_log_categories(spark, data_dir), "category", "bucket_start"
    )
    series = result.groupby("category")
    categories = frame(anomalies.categorize_logs(spark, data_dir), "category")
    assert series["actual"].sum().to_dict() == dict(
        zip(categories["category"], categories["doc_count"])
    )
    prior_max = series["actual"].transform(lambda actual: actual.cummax().shift())
    after_warmup = result["bucket_start"] >= result[
        "bucket_start"
    ].min() + np.timedelta64(168, "h")
    should_alert = after_warmup & (
        prior_max.isna() | (result["actual"] >= 20) & (result["actual"] > 3 * prior_max)
    )
    assert (result.loc[should_alert, "score"] >= 75).all() and (
        result.loc[~should_alert, "score"] >= 75
    ).mean() <= 0.03
    assert (result["typical"] >= 0).all() and result["score"].between(0, 100).all()


def test_inferred_log_structures_parse_source_lines(spark, data_dir, destination):
    find_log_structure(spark, data_dir, destination)
    proposals = {
        row.dataset: row
        for row in Store(spark, destination).read("proposals").collect()
    }
    formats = {
        "access": "text",
        "app": "text",
        "firewall": "key_value",
        "billing": "csv",
        "audit": "json",
    }
    assert {name: proposals[name].format for name in formats} == formats
    assert proposals["access"].time_formats == ["dd/MMM/yyyy:HH:mm:ss Z"]
    assert (
        len(proposals["app"].time_formats) == 3
        and proposals["audit"].time_field == "at"
    )
    for name in formats:
        parsed_df = run_steps(
            Shop(spark, data_dir).log_lines(name),
            proposed_steps(proposals[name], "message"),
        )
        assert (
            parsed_df.where("error IS NULL").count() >= 0.85 * parsed_df.count()
        ), name
