"""Tests that incremental runs over a growing synthetic table match a single full run."""

import json
from datetime import timedelta

import pytest

from sparksift.functions.times import parse_utc
from sparksift.jobs.aggregations.summaries import rollup_build
from sparksift.jobs.ingest import logs
from sparksift.jobs.ml import anomalies
from sparksift.jobs.search import indexing, saved
from sparksift.sources.store import Store
from tests.support import FakeShop, assert_same_rows, rows_of, collect_values

START = parse_utc("2024-03-11")


def at(hours: float):
    return START + timedelta(hours=hours)


def make_request(
    request_id: int, hour: float, ingest_hour: float | None = None
) -> dict:
    fields = {
        "service": "api",
        "status": 200,
        "duration_ms": float(request_id),
        "bytes_sent": 5,
        "client_ip": "a",
    }
    return {
        "request_id": request_id,
        "ts": at(hour),
        "ingested_at": at(hour if ingest_hour is None else ingest_hour),
        **fields,
    }


def deliveries() -> list[list[dict]]:
    """Return three batches of requests.

    The first ends mid-hour and has a row timestamped a day ahead. The second has a late-arriving row and a duplicate.
    """
    on_time = [make_request(n, n / 3) for n in range(330)]
    return [
        [*on_time[:241], make_request(900, 104, 80)],
        [*on_time[241:300], make_request(901, 60, 99), on_time[5]],
        on_time[300:],
    ]


@pytest.mark.parametrize(
    "job", [rollup_build, anomalies.anomaly_event_rate, anomalies.anomaly_metrics]
)
def test_incremental_request_jobs_match_full_run(spark, shop, destination, job):
    for requests in deliveries():
        tables = shop.add("web_requests", requests)
        resumed = job(spark, tables, destination)
    assert_same_rows(resumed, job(spark, tables))
    assert Store(spark, destination).notes.get("missed_records", 0) == 0


def test_late_row_for_closed_bucket_is_reported_as_missed(spark, shop, destination):
    for requests in (deliveries()[0], [make_request(902, 2)]):
        counts = anomalies.anomaly_event_rate(
            spark, shop.add("web_requests", requests), destination
        )
    store = Store(spark, destination)
    assert (
        sum(collect_values(counts, "actual")) == store.notes["processed_records"] == 242
    )
    assert store.notes["missed_records"] == 1
    assert rows_of(
        store.read("intake").filter("missed > 0"), "processed", "missed"
    ) == [(3, 1)]


def test_log_category_job_resumes_partial_hour_and_flags_new_categories_and_spikes(
    spark, shop, destination
):
    events = [(hour + 0.1, f"disk {hour} checked") for hour in range(200)] + [
        (100, "rare but early")
    ]
    events += [(190, "cache lost")] + [(199.2, "cache lost")] * 21
    lines = [
        {
            "line_id": line_id,
            "dataset": "app",
            "received_at": at(hour),
            "message": message,
        }
        for line_id, (hour, message) in enumerate(events)
    ]
    for batch in (lines[:-15], lines[-20:]):
        tables = shop.add("log_lines", batch)
        resumed = anomalies.anomaly_log_categories(spark, tables, destination)
    assert_same_rows(resumed, anomalies.anomaly_log_categories(spark, tables))
    store = Store(spark, destination)
    flagged = rows_of(store.read("records").filter("score >= 75"), "category", "actual")
    assert flagged == [("cache lost", 1), ("cache lost", 21)]
    assert ("disk checked", "disk 0 checked") in rows_of(
        store.read("categories"), "category", "example"
    )


def test_index_handles_new_and_out_of_order_actions(spark, shop, destination):
    def make_action(seq_no: int, product_id: int, title: str | None) -> dict:
        op = "index" if title else "delete"
        return {
            "seq_no": seq_no,
            "op": op,
            "product_id": product_id,
            "payload": json.dumps({"title": title}),
        }

    shop.add(
        "products",
        [
            {"product_id": 1, "title": "oak lamp"},
            {"product_id": 2, "title": "oak desk"},
        ],
    )
    first_batch = [make_action(10, 3, "steel"), make_action(12, 2, None)]
    second_batch = [
        make_action(13, 1, None),
        make_action(14, 4, "copper"),
        make_action(11, 2, "stale"),
        make_action(9, 5, "straggler"),
    ]
    for actions in (first_batch, second_batch, second_batch):
        terms = indexing.maintain_search_index(
            spark, shop.add("bulk_actions", actions), destination, batches=2
        )
    assert rows_of(terms) == [
        ("copper", 1, 1, 4),
        ("steel", 1, 1, 3),
        ("straggler", 1, 1, 5),
    ]


@pytest.mark.parametrize(
    "indexed, scanning",
    [
        (indexing.indexed_filtered_search, saved.multi_search),
        (indexing.indexed_phrase_search, saved.phrase_search),
    ],
)
def test_search_on_updated_index_matches_full_scan(
    spark, shop, data_dir, destination, indexed, scanning
):
    texts = {
        "title": "oak table lamp steel",
        "description": "stainless steel easy to clean",
    }
    shop.add("searches", [])
    stale_tables = shop.add(
        "products",
        [{"product_id": n, "doc_version": -1, **texts} for n in range(-5, 50)],
    )
    indexed(spark, stale_tables, destination)
    expected = scanning(spark, data_dir).toArrow()
    assert len(expected)
    assert_same_rows(indexed(spark, data_dir, destination), expected)


def test_daily_ingest_preserves_previous_days(spark, tmp_path, destination):
    for day in (11, 12, 12):
        message = (
            f'10.0.0.1 - - [{day}/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "x"'
        )
        lines = [
            {"line_id": day, "dataset": "access", "message": message},
            {"line_id": -day, "dataset": "access"},
        ]
        loaded = logs.ingest_access_logs(
            spark, FakeShop(tmp_path / str(day)).add("log_lines", lines), destination
        )
    assert collect_values(loaded, "target") == [
        "access-2024-03-11",
        "access-2024-03-12",
        "failed",
        "failed",
    ]
