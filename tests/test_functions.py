"""Tests for column functions. All text, addresses and malformed records are synthetic."""

import random
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from sparksift.functions import (
    analysis,
    geo,
    ip,
    normalizers,
    parsing,
    scoring,
    shapes,
    spans,
    vectors,
)
from sparksift.functions import json_values as js
from sparksift.functions.arrays import summarize
from sparksift.functions.edits import deletion_keys, edit_distance
from sparksift.functions.html import strip_html
from sparksift.functions.patterns import fits, wildcard_to_regex
from sparksift.functions.times import Interval, add_utc_months, parse_time, parse_utc
from sparksift.operators.search.spatial import relate_shapes
from tests import brute_force as slow
from tests.support import applied, assert_maps, rows_of, settings, table


def test_standard_analyzer_matches_reference():
    texts = [
        None,
        "",
        " -- ",
        "Crème BRÛLÉE, 2×½ kg",
        "İSTANBUL ΟΔΟΣ.ΑΒ",
        "木の机🔦ＬＥＤ",
        "étude_x",
        "a" * 5000,
    ]
    assert applied(analysis.standard, texts) == [None, *map(slow.tokens, texts[1:])]


def test_term_positions_counts_terms_per_row():
    cases = {"b a b": [("a", 1, [1]), ("b", 2, [0, 2])], "": [], None: None}
    assert_maps(lambda text: analysis.term_positions(analysis.standard(text)), cases)


def test_custom_analyzer():
    analyzer = analysis.custom_analyzer(
        analysis.whitespace,
        [normalizers.mapping({":)": "happy", ":": "-", "happy": "sad"})],
        [normalizers.classic, F.lower],
        ["the"],
    )
    assert_maps(
        analyzer, {"The U.S.A.'s dog :) a:b": [None, "usa", "dog", "happy", "a-b"]}
    )


def test_ngrams_tokenizers_and_normalizers():
    assert_maps(
        lambda term: analysis.ngrams(term, 2, 3),
        {"a🔦bc": ["a🔦", "🔦b", "bc", "a🔦b", "🔦bc"], "a": []},
    )
    assert_maps(
        lambda term: analysis.edge_ngrams(term, 2, 3),
        {"lamp": ["la", "lam"], "a": [], None: []},
    )
    assert_maps(analysis.cjk_bigrams, {"木の机x𠮷野": ["木の", "の机", "𠮷野"]})
    assert_maps(
        analysis.path_ancestors,
        {
            "/help/": ["/help", "/help/"],
            "/": ["/"],
            "a//b": ["a", "a/", "a//b"],
            "": [],
        },
    )
    assert_maps(analysis.word_pieces, {"VeloMax20-XL": ["velo", "max", "20", "xl"]})
    assert_maps(
        analysis.fingerprint,
        {"Straße, café; CAFE Ёж": "cafe strasse ёж", "?": None, None: None},
    )
    assert_maps(normalizers.fold_katakana_width, {"ｶﾀｶﾅ": "カタカナ"})


def test_urls_and_emails_are_single_tokens():
    text = "See (HTTP://a.example/x?to=bo@b.example). Mail Al.B+c@mail.b.example. Not a@b or http://."
    assert_maps(
        analysis.urls, {text: ["http://a.example/x?to=bo@b.example", "http://"]}
    )
    assert_maps(
        analysis.emails,
        {text: ["al.b+c@mail.b.example"], "a@b.c_d@e.f": ["a@b.c", "_d@e.f"]},
    )


def test_min_hash_estimates_jaccard_similarity():
    words = [f"w{n}" for n in range(200)]
    first, second = applied(
        lambda terms: analysis.min_hash(terms, 400),
        [words[:150], words[50:]],
        "array<string>",
    )
    assert sum(a == b for a, b in zip(first, second)) / 400 == pytest.approx(
        0.5, abs=0.08
    )


def test_strip_html():
    cases = {
        "a<B>b</b><br>c<abbr>d": "ab c d",
        "a<!-- <script> -->b<SCRIPT x>'<!--'</script >c<style>never closed": "abc",
        "1 < 2 <3 <a href <p <!-- x": "1 < 2 <3 <a href <p",
        "&amp;lt; &lt;b&gt;&nbsp;&#x1F526;&#65;&#0;&#xD800;&#99999999999;&euro;&amp": (
            "&lt; <b> 🔦A&#0;&#xD800;&#99999999999;&euro;&amp"
        ),
        "": "",
        None: None,
    }
    assert_maps(strip_html, cases)


def test_edit_distance_and_deletion_join_keys():
    rng = random.Random(3)
    words = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab🔦", repeat=length)
    ]
    pairs = rng.sample(list(product(words, words)), 2500)
    pairs += [
        (f"{stem[:pos]}{a}{stem[pos:]}", f"{stem[:pos]}{b}{stem[pos:]}")
        for a, b in pairs[:800]
        for stem, pos in [("abcdefghijk", rng.randrange(11))]
    ]
    pairs += [("abxyzcd", "baxyzdc"), ("ca", "abc")]
    result_df = table("a string, b string", pairs).select(
        "a",
        "b",
        edit_distance("a", "b"),
        *(
            F.arrays_overlap(deletion_keys("a", n), deletion_keys("b", n))
            for n in (1, 2)
        ),
    )
    for a, b, distance, *keys_overlap in rows_of(result_df):
        exact_distance = slow.edit_distance(a, b)
        assert distance == (exact_distance if exact_distance <= 2 else None), (a, b)
        assert all(keys_overlap[max(exact_distance, 1) - 1 :]), (a, b)


def test_ip_address_keys_match_standard_library():
    rng = random.Random(4)
    segments = ["0", "1", "00aB", "ffff", "12345", "", "", "1.2.3.4", "g"]
    texts = [
        ":".join(rng.choices(segments[:4] * 4 + segments, k=rng.randint(2, 9)))
        for _ in range(3000)
    ]
    texts += [
        "::",
        "1.2.3.4",
        "255.255.255.255",
        "256.1.1.1",
        "01.1.1.1",
        "1.2.3.4\n",
        " ::1",
        "1:2:3:4:5:6:7::",
        None,
    ]
    assert applied(ip.address_key, texts) == [
        slow.address(text) and ip.literal_key(text) for text in texts
    ]


def test_json_object_parsing_is_strict():
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1},0]',
        '{"a":1,"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        "[{}]",
        "null",
        "",
        None,
    ]
    assert_maps(
        lambda col: F.to_json(js.parse_object(col)),
        {' {"a":null}\n': '{"a":null}', **dict.fromkeys(invalid)},
    )


@pytest.mark.parametrize(
    "coerce, cases",
    [
        (
            False,
            {
                "7": 7,
                "7.0": None,
                "7e0": None,
                '"7"': None,
                "true": None,
                "2147483648": None,
            },
        ),
        (
            True,
            {
                "-7.9": -7,
                '"-7.9"': -7,
                "1e2": 100,
                '"1e2"': None,
                '" 7"': None,
                "true": None,
                "2147483647.9": 2**31 - 1,
            },
        ),
    ],
)
def test_json_integer_coercion(coerce, cases):
    assert_maps(
        lambda text: js.typed_value(F.parse_json(text), IntegerType(), coerce), cases
    )


def test_csv_fields():
    cases = {
        'a,"b,""c""", d,"extra': ["a", 'b,"c"', " d"],
        '"",x"y': [None, 'x"y', None],
        'a\x1fb,"c\nd"': ["a\x1fb", "c\nd", None],
        None: [None] * 3,
        'a,"open': None,
        '"a"b': None,
    }
    assert_maps(lambda text: parsing.csv_fields(text, 3), cases)


def test_parses_byte_sizes_lists_urls_and_wildcards():
    assert_maps(
        parsing.byte_size,
        {
            "7KB": 7168,
            "8191pb": 2**63 - 2**50,
            "8192pb": None,
            "1.5kb": None,
            "7": None,
        },
    )
    assert_maps(
        lambda text: parsing.split_list(text, ","),
        {"A,,B,,": ["A", "", "B"], ",": [], None: None},
    )
    assert_maps(
        lambda text: parsing.split_list(text, ",", True),
        {"A,,B,,": ["A", "", "B", "", ""]},
    )
    assert_maps(
        parsing.url_decoded, {"a+b%2B%C3%A9": "a b+é", "%+1": None, "50%": None}
    )
    assert_maps(
        lambda text: fits(text, wildcard_to_regex(r"?a*.\*")),
        {"🔦a\n.*": True, "xa.b": False, "a.*": False},
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_time_functions_handle_dst_in_any_session_time_zone(spark, session_zone):
    cases = {
        "31/03/2024 02:30:00": datetime(2024, 3, 31, 1, 30),
        "27/10/2024 02:30:00": datetime(2024, 10, 27, 0, 30),
        "10/03/2024 02:30:00": datetime(2024, 3, 10, 1, 30),
        "2024-03-11T10:00:00.25-01:30": datetime(2024, 3, 11, 11, 30, 0, 250_000),
        "1710151200000": datetime(2024, 3, 11, 10),
        **dict.fromkeys(
            [
                "30/02/2024 10:00:00",
                "1/3/2024 10:00:00",
                "2024-02-30T10:00:00Z",
                "2024-03-11T10:00:00",
            ]
        ),
    }
    bucket_starts = {
        "day": (3, 30, 23),
        "week": (3, 24, 23),
        "month": (2, 29, 23),
        "90m": (3, 31, 21),
    }
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_maps(
            lambda text: parse_time(
                text, ["ISO8601", "UNIX_MS", "dd/MM/yyyy HH:mm:ss"], "Europe/Amsterdam"
            ),
            cases,
        )
        timestamps = [parse_utc("2024-03-31 21:59")]
        for unit, start in bucket_starts.items():
            assert applied(
                Interval(unit, "Europe/Amsterdam").floor, timestamps, "timestamp"
            ) == [datetime(2024, *start)]
        assert applied(
            Interval("quarter", offset="6h").floor, timestamps, "timestamp"
        ) == [datetime(2024, 1, 1, 6)]
        assert applied(lambda ts: add_utc_months(ts, 1), timestamps, "timestamp") == [
            datetime(2024, 4, 30, 21, 59)
        ]


def test_required_matches_for_five_clauses():
    cases = {
        "2": 2,
        "-1": 4,
        "75%": 3,
        "-25%": 4,
        "2<75%": 3,
        "5<1": 5,
        "9": 5,
        "0": 1,
        "-9": 1,
        "x": 1,
        "": 1,
        None: 1,
    }
    assert_maps(lambda spec: scoring.required_matches(spec, F.lit(5)), cases)


@pytest.mark.parametrize(
    "curve, at_two_scales", [("gauss", 0.0625), ("exp", 0.25), ("linear", 0)]
)
def test_decay_curves(curve, at_two_scales):
    scores = applied(
        lambda distance: scoring.decay(distance, 10, offset=2, curve=curve),
        [None, 1.0, -12.0, 22.0],
        "double",
    )
    assert scores == pytest.approx([1, 1, 0.5, at_two_scales])


def test_combine_ignores_null_scores():
    for mode, expected in {
        "first": 2,
        "sum": 5,
        "avg": 2.5,
        "multiply": 6,
        "min": 2,
        "max": 3,
    }.items():
        combined = applied(
            lambda arr: scoring.combine([arr[0], arr[1], arr[2]], mode),
            [[None, 2, 3], [None] * 3],
            "array<int>",
        )
        assert combined == [expected, None]
    assert applied(
        lambda values: summarize(values, "median"),
        [[4, None, 1], [None], [], None],
        "array<int>",
    ) == [
        2.5,
        None,
        None,
        None,
    ]
    assert applied(
        lambda feature: scoring.log_feature(feature, 0), [1.0, None], "double"
    ) == [0, 0]


def test_sparse_vectors_sum_duplicate_dimensions():
    entries = [
        [
            {"dim": d, "weight": w}
            for d, w in [
                (1, 1.0),
                (1, 2.0),
                (2, 1.0),
                (2, -1.0),
                (None, 5.0),
                (3, None),
            ]
        ]
        + [None]
    ]
    assert applied(vectors.sparse, entries, "array<struct<dim:int,weight:float>>") == [
        [(1, 3.0)]
    ]


def test_span_relations():
    def evaluate(span_query):
        return applied(span_query, ["a x b a b x x x a".split()], "array<string>")[0]

    def find(terms, term):
        return spans.term_spans(terms, term)

    assert evaluate(lambda t: spans.near(find(t, "a"), find(t, "b"), 1)) == [
        (0, 3),
        (3, 5),
    ]
    assert evaluate(
        lambda t: spans.minimal_intervals(find(t, "a"), find(t, "x"), 9)
    ) == [(0, 2), (1, 4), (3, 6), (7, 9)]
    assert evaluate(lambda t: spans.excluding(find(t, "a"), find(t, "x"), pre=1)) == [
        (0, 1),
        (3, 4),
    ]
    assert evaluate(
        lambda t: spans.before(spans.after(find(t, "a"), find(t, "b")), find(t, "b"))
    ) == [(3, 4)]


def test_span_relations_in_long_text():
    rng = random.Random(15)
    words = rng.choices("abx", k=20_000)

    def find_spans(terms):
        near_spans = spans.near(
            spans.term_spans(terms, "a"), spans.term_spans(terms, "b"), 2
        )
        return spans.excluding(near_spans, spans.phrase_spans(terms, ["x", "x"]), pre=1)

    text = "".join(words)
    ends = {
        start: text.find("b", start, start + 4) + 1
        for start, word in enumerate(words)
        if word == "a"
    }
    expected = [
        (start, end)
        for start, end in ends.items()
        if end and "xx" not in text[max(start - 2, 0) : end]
    ]
    assert applied(find_spans, [words], "array<string>") == [expected]


def test_geo_distances_and_grid_cells():
    def eval_at(coords, func):
        return applied(lambda _: func(geo.point(*coords)), [""])[0]

    assert eval_at(
        (20, 10), lambda p: geo.distance_m(p, geo.point(30, 20))
    ) == pytest.approx(1_499_101.2889)
    assert eval_at(
        (0, 179.9), lambda p: geo.planar_distance_m(p, geo.point(0, -179.9))
    ) == pytest.approx(22_239, abs=1)
    cases = [
        ((52.374081, 4.91235), geo.Geohash(3), "u17"),
        ((57.64911, 10.40744), geo.Geohash(10), "u4pruydqqv"),
        ((90, 180), geo.Geohash(2), "zz"),
        ((0, 0), geo.Geohash(1), "s"),
        ((52.374081, 4.91235), geo.MapTiles(8), "8/131/84"),
        ((-90, 180), geo.MapTiles(8), "8/255/255"),
        ((90, -180), geo.MapTiles(8), "8/0/0"),
    ]
    for coords, grid, expected in cases:
        assert eval_at(coords, lambda p: grid.name(*grid.cell(p))) == expected


def test_spatial_relations_with_concave_polygon():
    polygon = [(0, 0), (10, 0), (10, 10), (5, 4), (0, 10)]
    cases = {
        "inside": ([(1, 1), (2, 1), (2, 2), (1, 2)], (True, True, False)),
        "corners inside, edge across the notch": (
            [(1, 1), (9, 1), (9, 7), (1, 7)],
            (True, False, False),
        ),
        "only edges cross": (
            [(-1, 1), (11, 1), (11, 2), (-1, 2)],
            (True, False, False),
        ),
        "in the notch": ([(4, 8), (6, 8), (6, 9), (4, 9)], (False, False, False)),
        "its hull": ([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)], (True, False, True)),
        "itself": (polygon[::-1], (True, True, True)),
    }
    rings = [
        (name, [{"lon": x, "lat": y} for x, y in vertices])
        for name, (vertices, _) in cases.items()
    ]
    rings += [("short", rings[0][1][:3]), ("gap", [*rings[0][1], None]), ("none", None)]
    result_df = relate_shapes(
        table("name string, ring array<struct<lat:double,lon:double>>", rings),
        "ring",
        polygon,
    )
    assert rows_of(
        result_df, "name", "intersects", "is_within", "contains_query"
    ) == sorted((name, *relations) for name, (_, relations) in cases.items())
    points = [{"lon": x, "lat": y} for x, y in [(5, 4), (5, 0), (5, 4.001), (2, 4)]]
    assert applied(
        lambda p: shapes.in_literal_polygon(p, polygon),
        points,
        "struct<lat:double,lon:double>",
    ) == [
        True,
        True,
        False,
        True,
    ]
