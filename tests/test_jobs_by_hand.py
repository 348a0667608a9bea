"""Test jobs on small synthetic datasets against hand-computed results."""

from datetime import date, datetime
from math import exp, log, log2

from sparksift.functions.times import parse_utc
from sparksift.jobs.aggregations import buckets, trends
from sparksift.jobs.ml import anomalies, models
from sparksift.jobs.search import filters, ranked, saved
from sparksift.jobs.streams import feeds
from tests.support import is_close, rows_of


def make_numbered_rows(id_column: str, columns: str, *rows) -> list[dict]:
    """Build rows with IDs starting at 1, mapping tuples or scalars to the space-separated `columns` in order."""
    tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    return [
        {id_column: row_id, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(tuples, 1)
    ]


def check(actual: list[tuple], expected: list[tuple]) -> None:
    assert is_close(actual, expected), f"{actual} != {expected}"


def march(day_and_time: str):
    return parse_utc(f"2024-03-{day_and_time}")


def test_facets_ignore_post_filter_and_scores_ignore_filters(spark, shop):
    products = make_numbered_rows(
        "product_id",
        "description department price tags",
        ("steel lamp", "home", 10.0),
        ("steel frame", "garden", 200.0),
        ("steel lamp", "home", 50.0, ["clearance"]),
        ("steel pan", "home", 50.0),
    )
    # Every description has the average length, so each term's BM25 score reduces to IDF / 2.2.
    score = (log(1 + 0.5 / 4.5) + log(2)) / 2.2
    facets = [
        ("facet", 1, "garden", 1, None, None),
        ("facet", 2, "home", 1, None, None),
    ]
    result_df = ranked.faceted_search(spark, shop.add("products", products))
    check(rows_of(result_df), [*facets, ("hit", 1, "home", 1, 1, score)])


def test_aggregation_tree_counts_docs_in_omitted_buckets(spark, shop):
    requests = make_numbered_rows(
        "request_id",
        "service url status bytes_sent",
        ("api", "/a", 200, 1),
        ("api", "/a", None, 2),
        ("api", "/once", 200, 90),
        (None, "/a", 200, 5),
    )
    assert rows_of(
        buckets.aggregation_tree(spark, shop.add("web_requests", requests * 2))
    ) == [
        (1, "api", None, None, 1, 3, 93, 0),
        (2, "api", "/a", None, 1, 2, 3, 1),
        (3, "api", "/a", 200, 1, 1, 1, 0),
    ]


def test_dashboard_includes_empty_date_and_range_buckets(spark, shop):
    requests = make_numbered_rows(
        "request_id",
        "ts service status duration_ms bytes_sent client_ip",
        (march("11"), "api", 503, 1.0, 7, "a"),
        (march("11"), "api", 404, 2.0, None, "a"),
        (march("11"), None, 200, 9.0, 8, "b"),
        (march("13"), None),
    )
    day = date(2024, 3, 11)
    empty_metrics = (None, None, None, 0)
    assert rows_of(
        buckets.dashboard_aggregation(spark, shop.add("web_requests", requests))
    ) == [
        (1, day, None, None, 3, 4, 2, 8, 2),
        (1, date(2024, 3, 12), None, None, 0, *empty_metrics),
        (1, date(2024, 3, 13), None, None, 1, *empty_metrics),
        (2, day, "api", None, 2, 1.5, 1.5, 7, 1),
        (3, day, "api", "failed", 2, 1.5, 1.5, 7, 1),
        (3, day, "api", "ok", 0, *empty_metrics),
        (3, day, "api", "server", 1, 1, 1, 7, 1),
    ]


def test_active_sessions_at_hour_boundaries(spark, shop):
    times = [
        (1, "10:00"),
        (1, "12:00"),
        (2, "10:00:00.000001"),
        (2, "11:30"),
        (3, "14:59"),
    ]
    requests = make_numbered_rows(
        "request_id",
        "session_id ts",
        *((session, march(f"11 {time}")) for session, time in times),
    )
    actual = rows_of(buckets.active_sessions(spark, shop.add("web_requests", requests)))
    assert [(start.hour, *counts) for start, *counts in actual] == [
        (10, 2, 0, 1),
        (11, 2, 0, 1),
        (12, 1, 0, 0),
        (13, 0, 0, 0),
        (14, 1, 1, 0),
    ]


def test_has_child_search_scores_parents_by_matching_children(spark, shop):
    shop.add("products", make_numbered_rows("product_id", "title", "kept", "praised"))
    reviews = make_numbered_rows(
        "review_id",
        "product_id stars body",
        (1, 2, "Broken"),
        (1, 1, "broken, refund, refund"),
        (1, 3, "broken"),
        (2, 1, "broken"),
        (2, 5, "perfect"),
        (9, 1, "broken"),
    )
    assert rows_of(filters.has_child_search(spark, shop.add("reviews", reviews))) == [
        (1, 2, 4, 3, 2.0, [2, 1])
    ]


def test_rank_metrics(spark, shop):
    shop.add("products", make_numbered_rows("product_id", "title", "oak", "oak", "oak"))
    shop.add("searches", make_numbered_rows("search_id", "query_text", "oak", "elm"))
    grades = [(2, 1), (2, 2), (3, 0), (9, 3)]
    tables = shop.add(
        "ratings",
        [
            {"search_id": 1, "product_id": product, "grade": grade}
            for product, grade in grades
        ],
    )
    dcg = 3 / log2(3)
    expected = [
        (1, 3, 1, 1 / 3, 0.5, dcg, dcg / (7 + dcg), 3 / 16),
        (2, 0, 0, 0, 0, 0, 0, 0),
    ]
    check(rows_of(saved.rank_eval(spark, tables)), expected)


def test_phrase_suggest_corrects_transposition_with_each_smoothing_model(spark, shop):
    shop.add(
        "products",
        make_numbered_rows("product_id", "title", "oak lamp", "oak lamp", "oak desk"),
    )
    tables = shop.add(
        "searches", make_numbered_rows("search_id", "query_text", "Oak lmap")
    )
    # With six tokens and three distinct terms, the smoothed unigram probability is 4/9 for 'oak' and 3/9 for 'lamp'.
    bigram_probs = {
        "laplace": 3 / 6,
        "linear": 0.7 * 2 / 3.5 + 0.3 * 3 / 9,
        "stupid_backoff": 2 / 3,
    }
    expected = [
        (1, smoothing, "oak lamp", log(4 / 9 * prob), True)
        for smoothing, prob in bigram_probs.items()
    ]
    check(rows_of(saved.phrase_suggest(spark, tables)), expected)


def test_completion_suggest_deduplicates_titles_within_department(spark, shop):
    products = (
        ("Oak  Lamp", "home", 1.0),
        ("oak lamp", "home", 3.0),
        ("oak log", "home"),
        ("oak leg", "garden", 9.0),
    )
    shop.add(
        "products",
        make_numbered_rows("product_id", "title department popularity", *products),
    )
    tables = shop.add(
        "searches",
        make_numbered_rows("search_id", "query_text department", (" OAK\tl", "home")),
    )
    assert rows_of(saved.completion_suggest(spark, tables)) == [
        (1, 1, "oak lamp", 2, 3.0),
        (1, 2, "oak log", 3, 0.0),
    ]


def test_geo_completion_matches_across_antimeridian(spark, shop):
    def make_points(*lons: float) -> list[dict]:
        return [{"lat": 0.0, "lon": lon} for lon in lons]

    products = (
        ("oak", 3.0, make_points(-179.5)),
        ("oak", 2.0, make_points(-179.5, 180.0)),
        ("oak", 9.0, make_points(-178.0, None)),
    )
    shop.add(
        "products",
        make_numbered_rows("product_id", "title popularity ship_area", *products),
    )
    shop.add(
        "zones",
        make_numbered_rows(
            "zone_id",
            "kind center",
            ("circle", *make_points(179.0)),
            ("polygon", *make_points(179.0)),
        ),
    )
    tables = shop.add("searches", make_numbered_rows("search_id", "query_text", "O"))
    assert rows_of(saved.geo_completion(spark, tables)) == [
        (1, 1, 1, 2, "oak", 4.0),
        (1, 1, 2, 1, "oak", 3.0),
    ]


def test_highlights_whole_words_with_five_words_of_context(spark, shop):
    tables = shop.add(
        "reviews",
        make_numbered_rows(
            "review_id", "body", "0 1 2 3 4 5: Battery-LIFE, lifeless!", "unbroken"
        ),
    )
    snippet = "1 2 3 4 5: <em>Battery</em>-<em>LIFE</em>, lifeless"
    assert rows_of(ranked.highlight_hits(spark, tables)) == [
        (1, 2, f"0 {snippet}!", snippet)
    ]


def test_fragments_highlight_phrase_across_sentence_boundary(spark, shop):
    description = " A steel lamp of Steel.\n Frame: cleaner, clean!Unclean. 1.5 steel? "
    tables = shop.add(
        "products",
        make_numbered_rows(
            "product_id", "title description", ("Lamp", description), (None, "lamp")
        ),
    )
    assert rows_of(ranked.highlight_fragments(spark, tables)) == [
        (
            1,
            "description",
            1,
            3,
            "<em>Frame</em>: <em>cleaner</em>, <em>clean</em>!Unclean.",
        ),
        (1, "description", 2, 1, "A steel lamp of <em>Steel</em>."),
        (1, "title", 1, 1, "<em>Lamp</em>"),
    ]


def test_cross_fields_search_blends_document_frequencies(spark, shop):
    products = (None, "oak", "lamp"), (None, "elm", "oak"), (None, "elm", "oak")
    shop.add(
        "products",
        make_numbered_rows("product_id", "title brand description", *products),
    )
    tables = shop.add(
        "searches",
        make_numbered_rows("search_id", "query_text", "oak", "oak lamp", "?"),
    )
    oak_score = log(1 + 1.5 / 2.5) / 2.2
    lamp_score = log(1 + 2.5 / 1.5) / 2.2
    expected = [
        *((1, rank, rank, oak_score, 3) for rank in (1, 2, 3)),
        (2, 1, 1, oak_score + lamp_score, 1),
    ]
    check(rows_of(saved.cross_fields_search(spark, tables)), expected)


def test_proximity_terms_share_slop_and_require_distinct_positions(spark, shop):
    texts = [
        "lamps oak x lamp",
        "lamp oak",
        "lamp " + "x " * 7 + "oak " + "x " * 6 + "lamp",
        "lamp oak lamp oak lamps",
    ]
    shop.add("products", make_numbered_rows("product_id", "description", *texts))
    tables = shop.add(
        "searches",
        make_numbered_rows("search_id", "query_text", "lamp oak lamps", "lamp oak"),
    )
    assert rows_of(saved.proximity_search(spark, tables)) == [
        (1, 1, 1, None, 1, 0),
        (1, 4, 0, 0, 2, 0),
    ]


def test_multiclass_inference_breaks_ties_by_class_order(spark, shop):
    tables = shop.add(
        "accounts",
        make_numbered_rows(
            "account_id", "basket_avg visits yearly_spend", (55.0, 40, None)
        ),
    )
    probability = exp(2) / (2 * exp(2) + 1)
    check(
        rows_of(models.infer_multiclass(spark, tables)),
        [(1, 1, "free", probability), (1, 2, "pro", probability)],
    )


def test_moving_functions_use_only_preceding_buckets(spark, shop):
    loads = [("01:00", 10.0), ("02:00", 10.0), ("02:30", 30.0), ("07:00", 99.0)]
    samples = make_numbered_rows(
        "sample_id",
        "host ts cpu_pct",
        *(("h", march(f"11 {time}"), load) for time, load in loads),
    )
    actual = [
        row[2:]
        for row in rows_of(
            trends.moving_functions(spark, shop.add("host_metrics", samples))
        )
    ]
    one_bucket_stats = (10, 10, 10, 10, 0, 10, 10, 10)
    two_bucket_stats = (10, 20, 30, 15, 5, 50 / 3, 13, 13)
    check(actual, [(10, *[None] * 8), (20, *one_bucket_stats), (99, *two_bucket_stats)])


def test_auto_date_histogram_selects_smallest_interval_within_bucket_limit(spark, shop):
    tables = shop.add(
        "web_requests",
        make_numbered_rows("request_id", "ts", march("11 00:59"), march("11 09:00")),
    )
    bucket_counts_df = (
        buckets.auto_date_histogram(spark, tables)
        .groupBy("budget", "chosen_interval")
        .count()
    )
    assert rows_of(bucket_counts_df) == [
        (10, "1h", 10),
        (100, "5m", 98),
        (1000, "1m", 482),
    ]


def test_categorize_logs_drops_variable_tokens(spark, shop):
    messages = [
        "Mon user_a.. lost 7 of beef-01 UTC\n at x",
        "user_a lost 2x of Sep",
        "404",
    ]
    lines = make_numbered_rows(
        "line_id",
        "dataset received_at message",
        *(("app", march("11"), text) for text in messages),
    )
    result_df = anomalies.categorize_logs(spark, shop.add("log_lines", lines))
    actual = rows_of(
        result_df, "category", "doc_count", "example_line_id", "max_length"
    )
    assert actual == [("", 1, 3, 3), ("user_a lost of", 2, 1, 34)]


def test_row_ingested_just_after_deadline_counts_as_missed(spark, shop):
    times = [("10:00", "10:17"), ("10:14", "10:17:00.5"), ("10:15", "10:20")]
    requests = make_numbered_rows(
        "request_id",
        "ts ingested_at",
        *((march(f"11 {a}"), march(f"11 {b}")) for a, b in times),
    )
    result_df = feeds.delayed_data_check(spark, shop.add("web_requests", requests))
    assert rows_of(result_df) == [(datetime(2024, 3, 11, 10), 1, 2, 1, 121)]
