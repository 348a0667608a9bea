"""Streaming results match batch results on synthetic data, regardless of input splits or failure points."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sparksift.functions.times import parse_utc
from sparksift.jobs.shop import SCHEMAS, Shop
from sparksift.jobs.streams import feeds
from sparksift.operators.ingest.enrich import read_lookup
from sparksift.plans.scratch import checkpointed, materialize
from sparksift.sources.files import Location
from sparksift.sources.store import Commit, Store
from sparksift.streaming.feed import Feed
from sparksift.streaming.tables import continuous_transform
from sparksift.streaming.windows import Measures, Timing, time_windows
from tests.support import assert_same_rows, rows_of, run_sql, measure_shuffle_bytes

START = parse_utc("2024-03-17 18:00")


def expected(job, tables_dir):
    return run_sql(
        Path(feeds.__file__)
        .with_name(f"{job.__name__}.sql")
        .read_text(encoding="utf-8"),
        tables_dir,
    )


def make_request_batches() -> list[list[dict]]:
    """Return request batches in arrival order, with late, early and null timestamps and cross-batch duplicates."""
    rng, requests = random.Random(11), []
    for request_id in range(600):
        ts = START + timedelta(minutes=rng.randrange(900))
        requests.append(
            {
                "request_id": request_id,
                "ts": ts if request_id % 50 else None,
                "ingested_at": ts
                + timedelta(
                    minutes=rng.choice([0, 0, 0, 0, 1, 10, 25, 70, 120, 121, -600])
                ),
                "client_ip": rng.choice([None, "hot", "hot", "hot", *"abcdefgh"]),
                "session_id": rng.choice([None, *range(9)]),
                "service": rng.choice([None, "api", "api", "web"]),
                "status": rng.choice([None, 200, 503]),
                "bytes_sent": rng.choice([None, 5, 70]),
                "duration_ms": rng.choice([None, 1.5, 20.0]),
                "url": rng.choice([None, "/health", "/a?b"]),
                "email": rng.choice([None, "a@shop.example"]),
            }
        )
    requests.sort(key=lambda request: request["ingested_at"])
    return [requests[:200] * 2, requests[190:420], requests[410:]]


def fail_next_batch(monkeypatch, fail_after_commit: bool) -> None:
    """Make the next batch fail just before or just after its commit, before Spark marks it as complete."""
    original_publish = Location.publish_text

    def failing_publish(location, text):
        is_batch = "batch" in json.loads(text)["notes"]
        if fail_after_commit or not is_batch:
            original_publish(location, text)
        if is_batch:
            monkeypatch.undo()
            raise OSError("stopped by the test")

    monkeypatch.setattr(Location, "publish_text", failing_publish)


@pytest.mark.parametrize(
    "job, folder",
    [(feeds.stream_sessions, "sessions"), (feeds.stream_rollup, "summary")],
)
def test_open_windows_survive_restarts(spark, shop, destination, job, folder):
    has_open_and_closed = []
    for requests in make_request_batches():
        tables_dir = shop.add("web_requests", requests)
        result_df = job(spark, tables_dir, destination)
        assert_same_rows(result_df, expected(job, tables_dir))
        has_open_and_closed.append(
            0
            < spark.read.parquet(f"{destination}/{folder}").count()
            < result_df.count()
        )
    assert any(Path(destination).rglob("*.changelog")), "state should be kept on disk"
    assert all(
        has_open_and_closed[:-1]
    ), "each restart should meet written and open buckets"


def test_open_windows_map_measures_to_correct_columns_with_decimal_sum(
    spark, shop, destination
):
    base_row = {"ts": START, "ingested_at": START, "status": 503}
    requests = [{**base_row, "service": "api", "bytes_sent": 70}] * 2 + [
        {**base_row, "service": "web"}
    ]
    source_path = f"{shop.add('web_requests', requests)}/web_requests.parquet"
    feed = Feed(
        spark, source_path, SCHEMAS["web_requests"], f"{destination}/checkpoint"
    )
    measures = Measures(
        {"rows": "ts"},
        {"sent": F.col("bytes_sent").cast("decimal(12,2)")},
        maxima={"worst": "status"},
    )
    hourly_windows = time_windows(
        feed, feed.read(), Timing("ts", "ingested_at"), ["service"], measures, "1h"
    )
    hourly_windows.write_closed(f"{destination}/closed")
    actual_rows = rows_of(
        hourly_windows.still_open(), "service", "rows", "sent", "worst"
    )
    assert actual_rows == [("api", 2, 140, 503), ("web", 1, None, 503)]


@pytest.mark.parametrize(
    "job", [feeds.stream_ingest, feeds.continuous_transform, feeds.watch_alerts]
)
def test_writes_exactly_once_on_failure_before_or_after_commit(
    spark, shop, destination, monkeypatch, job
):
    shop.add(
        "accounts",
        [{"account_id": n, "email": "a@shop.example", "tier": f"t{n}"} for n in (2, 1)],
    )
    for requests, fail_after_commit in zip(make_request_batches(), (None, True, False)):
        tables_dir = shop.add("web_requests", requests)
        if fail_after_commit is not None:
            fail_next_batch(monkeypatch, fail_after_commit)
            with pytest.raises(StreamingQueryException):
                job(spark, tables_dir, destination)
        result_df = job(spark, tables_dir, destination)
        assert_same_rows(result_df, expected(job, tables_dir))
    if job is feeds.watch_alerts:
        store = Store(spark, destination)
        assert 0 < store.read("alerts").count() < store.read("history").count()


def test_ingest_deduplicates_across_runs_and_matches_batch_result(
    spark, shop, destination
):
    first_batch, second_batch, _ = make_request_batches()
    shop.add("accounts", [{"account_id": 1, "email": "a@shop.example", "tier": "pro"}])
    for requests in (second_batch, first_batch, second_batch[:50]):
        tables_dir = shop.add("web_requests", requests)
        ingested_df = feeds.stream_ingest(spark, tables_dir, destination)
    batch_df = (
        Shop(spark, tables_dir)
        .table("web_requests")
        .filter("url IS DISTINCT FROM '/health'")
        .distinct()
    )
    assert_same_rows(
        ingested_df,
        feeds.route_requests(
            batch_df, read_lookup(spark, f"{destination}/tiers")
        ).select(*ingested_df.columns),
    )


def test_large_lookup_handles_edge_case_keys_across_restarts(
    spark, shop, destination, monkeypatch, like_large_tables
):
    # The email addresses are synthetic test data.
    accounts = [
        ("a@shop.example", "pro"),
        ("a@shop.example", "free"),
        ("b@shop.example", None),
        (None, "lost"),
    ]
    shop.add(
        "accounts",
        [
            {"account_id": n, "email": email, "tier": tier}
            for n, (email, tier) in enumerate(accounts)
        ],
    )
    request_keys = [
        (None, "a@shop.example"),
        (-1, "b@shop.example"),
        (-2, "A@shop.example"),
        (-3, ""),
        (-4, None),
    ]
    edge_cases = [
        {"request_id": request_id, "ts": START, "email": email}
        for request_id, email in request_keys
    ]
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for requests, fail_after_commit in zip(
        [*make_request_batches()[:2], []], (False, True, None)
    ):
        tables_dir = shop.add("web_requests", requests + edge_cases * 2)
        if fail_after_commit is not None:
            fail_next_batch(monkeypatch, fail_after_commit)
            with pytest.raises(StreamingQueryException):
                feeds.stream_ingest(spark, tables_dir, destination)
        ingested_df = feeds.stream_ingest(spark, tables_dir, destination)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
    assert rows_of(ingested_df, "request_id", "tier")[:5] == [
        (None, "pro"),
        *((n, None) for n in range(-4, 0)),
    ]
    batch_df = (
        Shop(spark, tables_dir)
        .table("web_requests")
        .filter("url IS DISTINCT FROM '/health'")
        .distinct()
    )
    expected_df = feeds.route_requests(
        batch_df, read_lookup(spark, f"{destination}/tiers")
    )
    assert_same_rows(Store(spark, destination).read("lines"), expected_df)


def test_large_lookup_join_does_not_shuffle_full_rows(
    spark, shop, destination, monkeypatch, like_large_tables
):
    shuffle_bytes, original_append = [], Commit.append

    def append_spy(commit, table, df, *args):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return original_append(commit, table, df, *args)

    monkeypatch.setattr(Commit, "append", append_spy)
    # The email address is synthetic test data.
    shop.add("accounts", [{"account_id": 1, "email": "a@shop.example", "tier": "pro"}])
    requests = [
        {"request_id": n, "ts": START, "email": "a@shop.example", "agent": "x" * 1000}
        for n in range(200)
    ]
    assert (
        feeds.stream_ingest(
            spark, shop.add("web_requests", requests), destination
        ).count()
        == 200
    )
    assert 0 < sum(shuffle_bytes) < 200 * 1000


def test_store_rejects_batches_from_different_checkpoint(
    spark, shop, tmp_path, destination
):
    source_path = Shop(spark, shop.add("reviews", [{"review_id": 1}])).path("reviews")

    def copy_reviews(checkpoint):
        feed = Feed(
            spark,
            source_path,
            SCHEMAS["reviews"],
            str(tmp_path / checkpoint),
            files_per_batch=1,
        )
        feed.run_into(
            Store(spark, destination),
            feed.read(),
            lambda df, commit: commit.append("copies", df),
        )

    shop.add("reviews", [{"review_id": 2}])
    copy_reviews("first")
    assert Store(spark, destination).notes["batch"] == 1
    with pytest.raises(StreamingQueryException, match="was made with checkpoint"):
        copy_reviews("second")


def test_out_of_order_rows_are_processed_or_reported(spark, shop, destination):
    for request_id, offset_seconds in enumerate([0, -6, -7200]):
        ts = START + timedelta(seconds=offset_seconds)
        request = {
            "request_id": request_id,
            "ts": ts,
            "ingested_at": ts,
            "client_ip": "a",
        }
        tables_dir = shop.add("web_requests", [request])
        sessions_df = feeds.stream_sessions(spark, tables_dir, destination)
    assert rows_of(sessions_df, "requests") == [(2,)]
    assert (
        Shop(spark, tables_dir).feed("web_requests", destination).rows_out_of_order()
        == 1
    )


def test_batches_clean_up_scratch_tables(spark, shop, destination):
    for review_id in range(5):
        source_path = Shop(spark, shop.add("reviews", [{"review_id": review_id}])).path(
            "reviews"
        )
    feed = Feed(
        spark, source_path, SCHEMAS["reviews"], f"{destination}/at", files_per_batch=1
    )
    scratch_files = []

    def write_batch(df, commit):
        staged_df = checkpointed(materialize(df))
        scratch_files.extend(staged_df.inputFiles())
        commit.append("copies", staged_df)

    feed.run_into(Store(spark, destination), feed.read(), write_batch)
    assert Store(spark, destination).read("copies").count() == len(scratch_files) == 5
    assert not any(Location(spark, file).exists() for file in scratch_files)


def test_upsert_handles_out_of_order_actions(spark, shop, destination):
    rng = random.Random(12)
    shop.add(
        "products",
        [{"product_id": n, "doc_version": 2, "title": "stored"} for n in range(20)],
    )
    actions = [
        {
            "seq_no": n,
            "op": rng.choice(["index", "index", "delete", "update"]),
            "product_id": rng.choice([None, *range(40)]),
            "ext_version": rng.choice([None, -1, 0, 2, 3, 4]),
            "payload": rng.choice([json.dumps({"title": f"t{n}"}), '{"title":7}', "{"]),
        }
        for n in range(200)
    ]
    for _ in range(3):
        tables_dir = shop.add("bulk_actions", rng.sample(actions, 90))
        assert_same_rows(
            feeds.stream_upsert(spark, tables_dir, destination),
            expected(feeds.stream_upsert, tables_dir),
        )


def test_each_notification_is_appended_once(spark, shop, destination):
    shop.add(
        "searches",
        [
            {"search_id": n, "query_text": text}
            for n, text in enumerate(["oak", "OAK oak lamp", "?", None])
        ],
    )
    for start_id in (0, 3):
        bodies = enumerate(["Oak lamp, oak", None, "oaken lamp"], start_id)
        tables_dir = shop.add(
            "reviews",
            [
                {"review_id": n, "product_id": 1, "stars": 1, "body": body}
                for n, body in bodies
            ],
        )
        feeds.stream_percolate(spark, tables_dir, destination)
    assert_same_rows(
        feeds.stream_percolate(spark, tables_dir, destination),
        expected(feeds.stream_percolate, tables_dir),
    )


def test_restarts_do_not_change_anomaly_scores(spark, shop, destination):
    rng = random.Random(13)
    samples = [
        {
            "sample_id": n,
            "host": rng.choice(["a", "b", None]),
            "ts": START + timedelta(minutes=10 * (n // 2)),
            "cpu_pct": rng.uniform(40, 50),
        }
        for n in range(900)
    ]
    for batch in (samples[:301], samples[301:303], samples[303:]):
        tables_dir = shop.add("host_metrics", batch)
        incremental_df = feeds.stream_anomalies(spark, tables_dir, destination)
    assert_same_rows(incremental_df, feeds.stream_anomalies(spark, tables_dir))
    assert not incremental_df.filter("score > 0").isEmpty()


def test_continuous_transform_processes_new_files_while_running(
    spark, shop, destination
):
    tables_dir = shop.add("web_requests", [{"request_id": 1, "service": "api"}])
    feed = Feed(
        spark,
        Shop(spark, tables_dir).path("web_requests"),
        SCHEMAS["web_requests"],
        f"{destination}/at",
        every="200 milliseconds",
    )
    store = Store(spark, destination)
    query = continuous_transform(
        feed,
        feed.read(),
        "request_id",
        ["service"],
        {"requests": F.count("request_id")},
        store,
    )
    try:
        for request_id in (2, 3):
            shop.add(
                "web_requests",
                [{"request_id": n, "service": "api"} for n in (1, request_id)],
            )
            query.processAllAvailable()
            assert rows_of(store.read("entities"), "service", "requests") == [
                ("api", request_id)
            ]
    finally:
        query.stop()
