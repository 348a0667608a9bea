"""Tests for ingest processors and enrichment. All log lines, card numbers and secrets are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparksift.jobs.ingest import logs
from sparksift.operators.ingest import enrich
from sparksift.operators.ingest import processors as do
from sparksift.operators.ingest.steps import run_steps
from sparksift.operators.ingest.structure import proposed_steps
from sparksift.sources.store import Store
from tests.support import rows_of, table, collect_values

POINT = "struct<lat:double,lon:double>"


def make_messages_df(*messages):
    return table("id long, message string", enumerate(messages))


def log(shop, dataset, *messages):
    return shop.add(
        "log_lines",
        [
            {"line_id": n, "dataset": dataset, "message": text}
            for n, text in enumerate(messages)
        ],
    )


def test_conditional_steps_and_failure_handling():
    steps = [
        do.drop(F.col("message") == "noise"),
        do.convert("message", "int", "n").on_failure(
            do.byte_size("message", "bytes"), do.set_fields(n=F.lit(-1))
        ),
        do.fail(F.col("n") > 100, "too_large"),
        do.url_decode("message").ignoring_failure(),
        do.set_fields(n=F.col("n") * 2).only_if(F.col("n") > 0),
        do.rename("n", "number"),
    ]
    assert rows_of(
        run_steps(make_messages_df("noise", "7", "1kb", "700", None), steps),
        "id",
        "number",
        "error",
        "failed_step",
    ) == [
        (1, 14, None, None),
        (2, -1, None, None),
        (3, None, "too_large", "fail"),
        (4, None, "bad_size", "byte_size:message"),
    ]


def test_grok_uses_first_matching_pattern():
    step = do.grok(
        "message",
        "%{NUMBER:load:double} %{INT:code:int} <%{WORD:note}>",
        "%{IP:host} %{GREEDYDATA:note}",
    )
    parsed_df = run_steps(make_messages_df("1.5 404 <gone>", "::1 up", "what"), [step])
    assert rows_of(parsed_df, "id", "load", "code", "note", "host", "error") == [
        (0, 1.5, 404, "gone", None, None),
        (1, None, None, "up", "::1", None),
        (2, None, None, None, None, "no_match"),
    ]
    with pytest.raises(ValueError, match="refers to itself"):
        do.grok("message", "%{A:a}", definitions={"A": "x%{A}"})


def test_dissect_array_and_html_strip_processors():
    steps = [
        do.dissect("message", "%{items->} %{}|%{rest}"),
        do.split("items", ";", "list"),
        do.sort("list", True),
        do.join("list", "+", "sum"),
        do.html_strip("rest"),
    ]
    assert rows_of(
        run_steps(make_messages_df("a;c;b   skip|<b>x</b>|y"), steps), "sum", "rest"
    ) == [("c+b+a", "x|y")]


def test_json_fields_extracts_typed_columns():
    parsed_df = run_steps(
        make_messages_df('{"n":1,"tags":["a"]}', '{"n":"1"}', "1"),
        [do.json_fields("message", "n int, tags array<string>")],
    )
    assert rows_of(parsed_df, "id", "n", "tags", "error") == [
        (0, 1, ["a"], None),
        (1, None, None, None),
        (2, None, None, "bad_json"),
    ]


def test_access_log_ingest_writes_sorted_daily_partitions_idempotently(
    spark, shop, destination
):
    timestamps = [
        "12/Mar/2024:09:00:00",
        "12/Mar/2024:08:00:00",
        "12/Mar/2024:01:00:00",
        "31/Feb/2024:01:00:00",
    ]
    tables = log(
        shop,
        "access",
        *(
            f'10.0.0.1 - - [{ts} +0530] "GET /a+b HTTP/1.1" 200 - "x"'
            for ts in timestamps
        ),
        None,
    )
    for _ in range(2):
        assert logs.ingest_access_logs(spark, tables, destination).count() == 5
    files = list(Path(destination).glob("lines/*/target=access-2024-03-12/*.parquet"))
    assert files and all(
        pq.ParquetFile(file).read()["line_id"].to_pylist() == [1, 0] for file in files
    )
    quarantine_df = Store(spark, destination).read("quarantine")
    assert rows_of(quarantine_df, "line_id", "failed_step") == [
        (3, "date:time"),
        (4, "grok:message"),
    ]
    assert "31/Feb" in collect_values(quarantine_df, "message")[1]


def test_card_numbers_and_secrets_are_redacted(spark, shop, tmp_path):
    tables = log(
        shop,
        "app",
        "[1710151200000] [info ] [pay] card=1111 declined\n at card=1111",
        "[x] [ Debug] [pay] y",
        "card=1111",
    )
    logs.ingest_app_logs(spark, tables, tmp_path / "app")
    assert "1111" not in str(rows_of(Store(spark, tmp_path / "app").read("lines")))

    log(
        shop,
        "audit",
        '{"actor.name":"al","actor":{"roles":["b",1,"a"]},"secret":"made-up","secret.k":"made-up","x":[{"p.q":1}]}',
        '{"secret.key":"made-up","secret":"made-up"}',
    )
    assert rows_of(
        logs.ingest_audit_json(spark, tables, tmp_path / "audit"), "error", "roles"
    ) == [
        (None, "A,B"),
        ("no_actor", None),
    ]
    [stored_row] = (
        Store(spark, tmp_path / "audit")
        .read("documents")
        .withColumn("document", F.to_json("document"))
        .collect()
    )
    assert json.loads(stored_row.document) == {
        "actor": {"name": "al", "roles": ["b", 1, "a"]},
        "x": [{"p": {"q": 1}}],
    }
    assert "made-up" not in str(
        [stored_row, *Store(spark, tmp_path / "audit").read("quarantine").collect()]
    )


def test_rare_keys_and_continuation_lines_are_reported_and_preserved(
    spark, shop, destination
):
    log(shop, "app", "[a] first\n at second line", *["[a] only"] * 3)
    tables = log(shop, "audit", '{"usual":1,"rare":true}', *['{"usual":2}'] * 199)
    sparse_fields_df = logs.find_log_structure(spark, tables, destination).filter(
        "share < 1"
    )
    assert rows_of(sparse_fields_df, "dataset", "field", "field_type", "share") == [
        ("app", "continuation", "text", 0.25),
        ("audit", "rare", "boolean", 0.005),
    ]
    proposal = (
        Store(spark, destination).read("proposals").filter("dataset = 'audit'").first()
    )
    parsed_df = run_steps(
        make_messages_df('{"usual":1,"rare":true}'), proposed_steps(proposal, "message")
    )
    assert rows_of(parsed_df, "usual_long", "rest") == [(1, '{"rare":true}')]


def test_build_lookup_validates_arguments_and_overwrites_table(spark, destination):
    people_df = table(
        "mail string, id long, note string",
        [("a", 2, "x"), ("a", 1, None), ("a", 3, "y"), (None, 4, "z"), ("b", 5, "")],
    )
    for invalid_kwargs in (
        {"fields": ["nope"]},
        {"fields": ["id"], "max_matches": 129},
    ):
        with pytest.raises(ValueError):
            enrich.build_lookup(
                people_df, "mail", destination=destination, **invalid_kwargs
            )
    enrich.build_lookup(people_df, "mail", ["id"], destination)
    enrich.build_lookup(
        people_df.filter("id < 5"), "mail", ["id", "note"], destination, max_matches=2
    )
    enriched_df = enrich.enrich_match(
        make_messages_df("a", "b", None),
        "id",
        "message",
        enrich.read_lookup(spark, destination),
    )
    assert rows_of(enriched_df, "id", "matches") == [
        (0, [(1, None), (2, "x")]),
        (1, None),
        (2, None),
    ]


@pytest.mark.parametrize("rules_per_page", [1, 200])
def test_user_agent_enrichment_uses_first_valid_matching_rule(
    monkeypatch, rules_per_page
):
    monkeypatch.setattr(enrich, "RULES_PER_PAGE", rules_per_page)
    rules_df = table(
        "rule_id long, pattern string, family string",
        [(1, "(", "Broken"), (3, r"Fox/?(\d*)", "Fox"), (2, "bot", None)],
    )
    enriched_df = enrich.enrich_user_agent(
        make_messages_df("Fox/12", "Fox", "Fox/1 bot", "(", None),
        "id",
        "message",
        rules_df,
    )
    assert [row[2:] for row in rows_of(enriched_df)] == [
        (3, "Fox", "12"),
        (3, "Fox", None),
        (2, None, None),
        (None, "Other", None),
        (None,) * 3,
    ]


def test_user_agent_enrichment_handles_many_rules_and_headers_without_broadcast(
    monkeypatch, like_large_tables
):
    monkeypatch.setattr(enrich, "HEADERS_PER_BLOCK", 40)
    rules_df = table(
        "rule_id long, pattern string, family string",
        [(n, rf"app{n}/(\d+)", f"App {n}") for n in range(1000)],
    )
    headers_df = make_messages_df(
        *(f"app{n + 500}/7 app{n}/{n % 9}" for n in range(300))
    )
    enriched_df = enrich.enrich_user_agent(headers_df, "id", "message", rules_df)
    assert [row[2:] for row in rows_of(enriched_df)] == [
        (n, f"App {n}", str(n % 9)) for n in range(300)
    ]
    assert set(
        collect_values(
            enrich.enrich_user_agent(headers_df, "id", "message", rules_df.limit(0)),
            "family",
        )
    ) == {"Other"}


def test_user_agent_patterns_allow_unterminated_regex_quotes_and_trailing_comments():
    patterns = [None, "open\\", r"(\d)\Q+x", r"\Q(y", "(?x) z z # two of them", "^$"]
    rules_df = table(
        "rule_id long, pattern string, family string",
        [(n, p, "F") for n, p in enumerate(patterns)],
    )
    enriched_df = enrich.enrich_user_agent(
        make_messages_df("4+x", "(y", "zz", "", "open\\E"), "id", "message", rules_df
    )
    actual = [row[1:] for row in rows_of(enriched_df, "id", "rule_id", "major")]
    assert actual == [(2, "4"), (3, None), (4, None), (5, None), (None, None)]


def test_spatial_join_handles_polygon_holes_antimeridian_and_poles(like_large_tables):
    def make_point(lat, lon):
        return {"lat": lat, "lon": lon}

    def make_square(lo, hi):
        return [
            make_point(lo, lo),
            make_point(lo, hi),
            make_point(hi, hi),
            make_point(hi, lo),
            make_point(lo, lo),
        ]

    zones_df = table(
        f"zone long, kind string, rings array<array<{POINT}>>, center {POINT}, radius_m double",
        [
            (1, "polygon", [make_square(0, 40), make_square(10, 20)]),
            (2, "polygon", [make_square(5, 5.0001)]),
            (3, "circle", None, make_point(0, 179.9), 50_000.0),
            (4, "circle", None, make_point(89.9, 0), 50_000.0),
            (5, "polygon", [make_square(0, 40), None]),
            (6, "circle", None, make_point(5, 5), None),
            (7, "oval", [make_square(0, 40)]),
            (8, "polygon", []),
        ],
    )
    cases = {
        (5.00005, 5.00005): [1, 2],
        (40, 40): [1],
        (15, 15): [],
        (10, 15): [1],
        (0, -179.9): [3],
        (0, 180): [3],
        (89.9, 180): [4],
    }
    points_df = table(
        f"at {POINT}",
        [(make_point(*coords),) for coords in [*cases, (None, 5)]] + [(None,)],
    )
    actual = rows_of(enrich.join_points_to_zones(points_df, "at", zones_df, ["zone"]))
    assert actual == sorted(
        (coords, (zone_id,))
        for coords, zone_ids in cases.items()
        for zone_id in zone_ids
    )
