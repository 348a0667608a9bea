"""Tests for aggregations on small synthetic datasets."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparksift.functions import metrics
from sparksift.functions import significance as heuristics
from sparksift.functions.times import DAY, Interval, parse_utc
from sparksift.operators.aggregations import (
    buckets,
    histograms,
    series,
    significance,
    statistics,
    tree,
)
from sparksift.operators.aggregations.rollup import Rollup, build_rollup, rollup_search
from sparksift.operators.aggregations.transform import transform_pivot
from sparksift.operators.search.paging import SortKey
from sparksift.operators.search.term_level import term
from tests.support import (
    applied,
    assert_same_rows,
    is_close,
    rows_of,
    table,
    collect_values,
)

HOURLY_ROLLUP = Rollup("ts", "1h", ["kind"], metrics={"size": "size"})


@pytest.fixture(scope="module")
def events():
    start = parse_utc("2024-03-30")
    rows = [
        (
            start + timedelta(minutes=25 * n),
            ["a", "b", None][n % 3],
            None if n % 7 == 0 else n,
        )
        for n in range(200)
    ]
    return table("ts timestamp, kind string, size long", [*rows, (None, "a", 1)])


def test_terms_buckets_count_documents_and_fill_missing_values():
    df = table("tags array<string>", [["b", "b", "a"], ["b", "xc"], [], [None], None])
    result_df = buckets.terms_buckets(df, "tags", size=3, missing="n", include="[a-z]")
    assert rows_of(result_df, "rank", "key", "doc_count") == [
        (1, "n", 3),
        (2, "b", 2),
        (3, "a", 1),
    ]


def test_composite_page_resumes_after_last_key(events):
    df = events.withColumn("band", F.col("size") % 4)
    sources = [SortKey("kind", descending=True), SortKey("band", nulls_first=True)]
    pages_df = buckets.composite_pages(df, sources, 4)
    after_key = None
    for page_number in range(1, 6):
        actual = rows_of(
            buckets.composite_page(df, sources, 4, after=after_key),
            "place",
            "kind",
            "band",
            "doc_count",
        )
        assert actual == rows_of(
            pages_df.filter(F.col("page") == page_number).drop("page")
        )
        after_key = actual and actual[-1][1:3]
    assert not actual


def test_histogram_extended_bounds_do_not_filter_buckets():
    df = table("prices array<double>", [[-0.5, -1.0, None], [35.0], None])
    expected = [(-10, 1, 2), (0, 0, 0), (10, 0, 0), (20, 0, 0), (30, 1, 1)]
    assert (
        rows_of(histograms.histogram(df, "prices", 10, extended_bounds=(0, 10)))
        == expected
    )
    assert histograms.histogram(df.limit(0), "prices", 10).count() == 0


def test_date_histogram_fills_long_gaps():
    df = table("ts timestamp", [parse_utc("2024-01-01"), parse_utc("2024-01-04"), None])
    filled = histograms.date_histogram(df, "ts", Interval("1s"))
    assert filled.agg(
        F.count("*"), F.count_distinct("bucket"), F.sum("doc_count")
    ).first()[:] == (259_201, 259_201, 2)


def test_bucket_tree_nests_levels_in_any_order(like_large_tables):
    df = table(
        "id long, tags array<string>, x double",
        [(1, ["a", "b", "a"], 0.3), (2, ["a"], 0.55), (3, None, 0.1)],
    )
    levels = [
        tree.Filters("kind", {"any": F.lit(True), "none": F.lit(False)}),
        tree.Terms("tags", 1, metrics={"middle": tree.Percentile("x", 50)}),
        tree.Histogram(
            "band", "x", tree.NumericInterval(0.1), metrics={"ids": F.sum("id")}
        ),
    ]
    expected = [
        (1, "any", None, None, 3, None, None),
        (1, "none", None, None, 0, None, None),
        (2, "any", "a", None, 2, 0.425, None),
        (3, "any", "a", 0.3, 1, None, 1),
        (3, "any", "a", 0.4, 0, None, None),
        (3, "any", "a", 0.5, 1, None, 2),
    ]
    assert is_close(rows_of(tree.bucket_tree(df, levels)), expected)


def test_rollup_resumes_without_double_counting(events, destination):
    build_rollup(
        events, HOURLY_ROLLUP, destination, until=parse_utc("2024-03-30 10:30")
    )
    build_rollup(
        events.filter(F.col("ts") < parse_utc("2024-03-31 05:30")),
        HOURLY_ROLLUP,
        destination,
    )
    for _ in range(2):
        assert_same_rows(
            build_rollup(events, HOURLY_ROLLUP, destination).read("summary"),
            HOURLY_ROLLUP.summarize(events),
        )
    for incompatible in (
        Rollup("ts", "2h"),
        Rollup("ts", "month"),
        Rollup("ts", "1h", metrics={"kind": "kind"}),
    ):
        with pytest.raises(ValueError):
            build_rollup(events, incompatible, destination)


def test_rollup_search_merges_live_data_and_rejects_unsupported_queries(
    events, destination
):
    cutoff = parse_utc("2024-03-31 12:00")
    store = build_rollup(events, HOURLY_ROLLUP, destination, until=cutoff)
    result_df = rollup_search(
        store,
        DAY,
        metrics=["size"],
        where=F.col("kind") == "a",
        live=events.filter(F.col("ts") >= cutoff),
    )
    expected_df = histograms.date_histogram(
        events.filter("kind = 'a'"), "ts", DAY, metrics={"size_avg": F.avg("size")}
    ).drop("bucket")
    assert_same_rows(result_df.select(*expected_df.columns), expected_df)
    queries = [
        {"interval": Interval("90m")},
        {"by": ["size"]},
        {"metrics": ["other"]},
        {"where": F.col("size") > 1},
    ]
    for query in queries:
        with pytest.raises(ValueError):
            rollup_search(store, **{"interval": DAY, **query})


def test_transform_pivot_validates_config_and_is_idempotent(events, destination):
    for groups, aggregations in (
        ({"kind": "nope"}, {"n": F.count("*")}),
        ({"kind": "kind"}, {"kind": F.count("*")}),
    ):
        with pytest.raises(ValueError):
            transform_pivot(events, groups, aggregations, destination)
    first_run, second_run = (
        rows_of(
            transform_pivot(
                events, {"kind": "kind"}, {"latest": F.max("ts")}, destination
            )
        )
        for _ in range(2)
    )
    assert (
        first_run == second_run
        and len({row[1] for row in first_run}) == len(first_run) == 2
    )


def test_first_and_last_values_break_ties():
    df = table(
        "at int, value string",
        [(1, None), (1, "b"), (1, "c"), (2, "a"), (2, "d"), (None, "z")],
    )
    assert df.agg(
        metrics.first_value("value", "at"), metrics.last_value("value", "at")
    ).first()[:] == ("b", "d")


def test_matrix_stats_handles_constant_field():
    stats_df = statistics.matrix_stats(
        table("a int, b double", [(1, 0.1), (2, 0.1), (3, 0.1), (9, None)]), ["a", "b"]
    )
    assert rows_of(
        stats_df, "field_a", "field_b", "variance", "kurtosis", "correlation"
    )[::3] == [
        ("a", "a", 1, 1.5, 1),
        ("b", "b", 0, None, None),
    ]


def test_scripted_metric_is_independent_of_partitioning(events):
    script = statistics.ScriptedMetric(
        init=list,
        map=lambda state, batch: state.extend(batch["size"].dropna()),
        combine=sum,
        reduce=lambda partial_sums: {"total": sum(partial_sums)},
        schema="total long",
    )
    large_values_df = events.withColumns(
        {"size": F.col("size") + 2**53, "day": DAY.floor("ts")}
    )
    expected_df = large_values_df.groupBy("kind", "day").agg(
        F.sum("size").alias("total")
    )
    for partitions in (1, 5):
        assert_same_rows(
            statistics.scripted_metric(
                large_values_df.repartition(partitions),
                ["size"],
                ["kind", "day"],
                script,
            ),
            expected_df,
        )


def test_cumulative_cardinality_counts_each_value_once():
    visits = [
        (parse_utc(f"2024-03-0{day}"), user)
        for day, users in ((1, "abc"), (2, "abb"), (4, "d"), (5, [None]))
        for user in users
    ]
    daily_df = series.cumulative_cardinality(
        table("ts timestamp, user string", visits), "ts", DAY, "user", []
    )
    assert [
        row[1:] for row in rows_of(daily_df, "bucket_start", "distinct", "total")
    ] == [
        (3, 3),
        (2, 3),
        (0, 3),
        (1, 4),
        (0, 4),
    ]
    assert collect_values(daily_df, "bucket_start")[2] == datetime(2024, 3, 3)


def test_holt_winters_forecasts_seasonality_and_avoids_division_by_zero():
    windows = [
        [1.0, 5.0] * 3,
        [1.0, 5.0] * 3 + [1.0],
        [1.0, 5.0, 1.0],
        None,
        [0.0, 5.0] * 3,
    ]
    for multiplicative, expected_with_zero in ((False, 0), (True, None)):
        predicted = applied(
            lambda values: series.holt_winters(
                values, 2, multiplicative=multiplicative
            ),
            windows,
            "array<double>",
        )
        assert predicted == pytest.approx([1, 5, None, None, expected_with_zero])


@pytest.mark.parametrize(
    "name",
    [
        "share_lift",
        "percentage",
        "frequency",
        "chi_square",
        "mutual_information",
        "normalized_distance",
    ],
)
def test_each_heuristic_finds_significant_term_per_class(name):
    rows = (
        [("good", ["good"])] * 3
        + [("bad", ["bad"])] * 4
        + [(kind, ["good", "bad"]) for kind in ("good", "bad", None)]
    )
    result_df = significance.significant_terms(
        table("kind string, words array<string>", rows),
        "words",
        "kind",
        getattr(heuristics, name),
    )
    assert rows_of(result_df.filter("score > 0"), "kind", "term") == [
        ("bad", "bad"),
        ("good", "good"),
    ]


def test_explore_graph_stops_when_no_new_vertices_are_found():
    df = table(
        "tags array<string>", [["a", "b", "", None], ["b", "c"], *[["x", "y"]] * 4]
    )
    vertices_df, edges_df = significance.explore_graph(
        df, "tags", term("tags", "a"), hops=3, min_doc_count=1
    )
    assert rows_of(vertices_df, "term", "depth") == [("a", 0), ("b", 0), ("c", 1)]
    assert rows_of(edges_df, "source", "target") == [("", "a"), ("", "b"), ("b", "c")]
