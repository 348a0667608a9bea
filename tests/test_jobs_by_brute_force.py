"""Test jobs that plain SQL cannot express, using brute-force reference implementations or round-trip checks."""

import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
import regex

from sparksift.jobs.aggregations.buckets import range_buckets
from sparksift.jobs.documents.copies import reindex_products, sliced_export
from sparksift.jobs.documents.writes import delete_by_query
from sparksift.jobs.geo.places import shape_relations
from sparksift.jobs.ingest.enrichment import enrich_ip, traffic_by_country
from sparksift.jobs.ml.models import profile_fields
from sparksift.jobs.search.saved import fuzzy_search, term_suggest
from sparksift.jobs.search.sorting import sort_collated
from tests import brute_force as slow
from tests.support import is_close, read_rows, rows_of

NOON = datetime(2024, 3, 20, 12, tzinfo=UTC)
# All of these values are synthetic, and many are deliberately malformed.
ADDRESSES = [
    *(
        "172.16.0.0",
        "172.31.255.255",
        "172.32.0.0",
        "10.99.255.255",
        "10.100.0.0",
        "203.0.113.9",
        "010.0.0.1",
        "1.2.3",
    ),
    *(
        "2001:DB8:100::",
        "2001:0db8:013f:ffff::1",
        "2001:db8:140::",
        "::ffff:172.16.0.1",
        "::",
        "1::2::3",
        "",
        None,
    ),
]
CIDRS = [
    "0.0.0.0/0",
    "172.16.0.0/12",
    "172.16.9.9/12",
    "172.16.0.0/32",
    "2001:db8:100::/42",
    "::/1",
    "10.0.0.0/33",
    "x/8",
]
TITLES = [
    "Oak lamp",
    'oak, "lamp" ',
    "",
    None,
    "Kao lmap\r\nmap",
    "лампа 🔦",
    "\\N",
    "lamps lamp",
    "Öl",
    "ol'",
    "o l",
    "#",
]
BRANDS = [
    "Ｌ'Öko  & Co",
    "l'oko and co",
    "Straße ٣",
    "",
    None,
    "Ёж",
    "d'l'x",
    "A\tB",
    "𝟗",
    "é",
    "é",
    " x ",
]


@pytest.fixture(params=["given tables", "odd rows"])
def tables(request, data_dir, shop):
    if request.param == "given tables":
        return data_dir
    base_request = {"ts": NOON, "ingested_at": NOON, "service": "checkout"}
    requests = [
        {**base_request, "request_id": n, "client_ip": ip, "bytes_sent": n}
        for n, ip in enumerate(ADDRESSES)
    ]
    shop.add(
        "web_requests",
        [
            *requests,
            requests[0],
            {"request_id": 99, "client_ip": "172.16.0.1", "tags": ["canary"]},
        ],
    )
    shop.add(
        "networks",
        [
            {"network_id": n, "cidr": cidr, "country": f"X{n}"}
            for n, cidr in enumerate(CIDRS)
        ],
    )
    messages = [
        None,
        "src",
        *(f"src={ip}  verdict=Deny src=1.1.1.1" for ip in ADDRESSES),
    ]
    shop.add(
        "log_lines",
        [
            {"line_id": n, "received_at": NOON, "dataset": "firewall", "message": m}
            for n, m in enumerate(messages)
        ],
    )
    base_product = {"doc_version": 3, "price": 20.0, "stock": 1}
    shop.add(
        "products",
        [
            {**base_product, "product_id": n, "title": t, "brand": b}
            for n, (t, b) in enumerate(zip(TITLES, BRANDS))
        ],
    )
    shop.add(
        "searches",
        [
            {"search_id": n, "query_text": q}
            for n, q in enumerate(["oak lamp", "lapm", "лмапа", "?", None])
        ],
    )
    return shop.add(
        "accounts",
        [
            {"account_id": n, "full_name": name}
            for n, name in enumerate([None, *TITLES[8:11], "OL", "o1"])
        ],
    )


def once(rows, key):
    return list({row[key]: row for row in rows}.values())


def test_enrich_ip(spark, tables):
    networks = read_rows(tables, "networks")
    requests = once(read_rows(tables, "web_requests"), "request_id")
    matches = {
        ip: slow.longest_prefix_match(ip, networks)
        for ip in {request["client_ip"] for request in requests}
    }
    expected = [
        (
            r["request_id"],
            *map(matches[r["client_ip"]].get, ("network_id", "country", "city")),
        )
        for r in requests
    ]
    assert rows_of(enrich_ip(spark, tables)) == sorted(expected)


def test_traffic_by_country(spark, tables):
    networks = read_rows(tables, "networks")
    groups = defaultdict(list)
    countries = {}
    for line in once(read_rows(tables, "log_lines"), "line_id"):
        fields = dict(
            token.split("=", 1)
            for token in reversed((line["message"] or "").split(" "))
            if "=" in token
        )
        if line["dataset"] == "firewall" and "src" in fields:
            if fields["src"] not in countries:
                countries[fields["src"]] = (
                    slow.longest_prefix_match(fields["src"], networks).get("country")
                    or "unknown"
                )
            groups[line["received_at"].date(), countries[fields["src"]]].append(fields)
    expected = []
    for (day, country), lines in groups.items():
        ranking = sorted(
            (-len(group), name)
            for (group_day, name), group in groups.items()
            if group_day == day
        )
        denied = sum(
            fields.get("verdict", "").lower() in ("deny", "drop") for fields in lines
        )
        share = -len(lines) / sum(size for size, _ in ranking)
        rank = ranking.index((-len(lines), country)) + 1
        expected.append(
            (
                day,
                country,
                len(lines),
                len({fields["src"] for fields in lines}),
                denied,
                share,
                rank,
            )
        )
    assert is_close(rows_of(traffic_by_country(spark, tables)), sorted(expected))


def test_delete_by_query(spark, tables):
    expected = defaultdict(lambda: np.zeros(4, dtype=int))
    for request in read_rows(tables, "web_requests"):
        is_expired = request["ts"] is not None and request["ts"] < datetime(
            2024, 3, 18, tzinfo=UTC
        )
        in_subnet = any(
            slow.in_network(request["client_ip"], cidr)
            for cidr in ("172.16.0.0/12", "2001:db8:100::/42")
        )
        should_delete = (is_expired or in_subnet) and "canary" not in (
            request["tags"] or []
        )
        expected[request["service"]] += (
            (1, 1, 0, 0) if should_delete else (1, 0, 1, request["bytes_sent"] or 0)
        )
    assert set(rows_of(delete_by_query(spark, tables))) == {
        (service, *counts) for service, counts in expected.items()
    }


def test_range_buckets(spark, tables):
    requests = once(read_rows(tables, "web_requests"), "request_id")
    april_start = datetime(2024, 4, 1, tzinfo=UTC)
    filters = {
        "fast": lambda r: r["duration_ms"] is not None and r["duration_ms"] < 50,
        "medium": lambda r: 50 <= (r["duration_ms"] or 0) < 200,
        "slow": lambda r: (r["duration_ms"] or 0) >= 150,
        "march": lambda r: r["ts"] and r["ts"] < april_start,
        "april": lambda r: r["ts"] and r["ts"] >= april_start,
        "low_net": lambda r: slow.in_network(r["client_ip"], "10.0.0.0/8")
        and int(r["client_ip"].split(".")[1]) < 100,
        "v6_net": lambda r: slow.in_network(r["client_ip"], "2001:db8::/32"),
        "spare_net": lambda r: slow.in_network(r["client_ip"], "203.0.113.0/24"),
        "no_tags": lambda r: all(tag is None for tag in r["tags"] or []),
        "matches": lambda r: True,
    }
    buckets = {
        name: [r for r in requests if r["service"] == "checkout" and pred(r)]
        for name, pred in filters.items()
    }
    expected = []
    for name, rows in {**buckets, "global": requests}.items():
        sizes = [row["bytes_sent"] for row in rows if row["bytes_sent"] is not None]
        expected.append((name, len(rows), sum(sizes) / len(sizes) if sizes else None))
    assert is_close(rows_of(range_buckets(spark, tables)), sorted(expected))


def test_profile_fields(spark, tables):
    requests = read_rows(tables, "web_requests")
    profiles = rows_of(profile_fields(spark, tables))
    assert len(profiles) == 9
    type_checks = {
        "long": regex.compile(r"-?[0-9]{1,18}").fullmatch,
        "ip": slow.address,
        "text": lambda value: " " in value,
    }
    for field, *profile in profiles:
        values = [
            str(request[field]) for request in requests if request[field] is not None
        ]
        counts = Counter(values)
        mode = min(counts, key=lambda value: (-counts[value], value), default=None)
        matching_types = (
            name
            for name, pred in type_checks.items()
            if values and sum(bool(pred(v)) for v in values) >= 0.95 * len(values)
        )
        field_type = next(matching_types, "keyword")
        numbers = [
            int(value)
            for value in values
            if field_type == "long" and type_checks["long"](value)
        ]
        stats = (
            [min(numbers), max(numbers), sum(numbers) / len(numbers)]
            if numbers
            else [None] * 3
        )
        feature_type = (
            "excluded"
            if len(counts) < 2
            else {"long": "numerical"}.get(field_type, "categorical")
        )
        assert is_close(
            profile,
            [
                len(values),
                len(counts),
                mode,
                counts[mode],
                field_type,
                *stats,
                feature_type,
            ],
        ), field


def build_title_index(tables):
    postings = defaultdict(set)
    for product in read_rows(tables, "products"):
        for term in slow.tokens(product["title"]):
            postings[term].add(product["product_id"])
    return dict(postings)


def test_fuzzy_search(spark, tables):
    postings, expected = build_title_index(tables), []

    def get_edit_distances(word):
        max_edits = (len(word) > 2) + (len(word) > 5)
        candidates = sorted(
            (d, -len(postings[term]), term)
            for term, d in slow.terms_within_two_edits(word, postings).items()
            if d <= max_edits
        )
        return {
            product_id: distance
            for distance, _, term in reversed(candidates[:50])
            for product_id in postings[term]
        }

    for search in read_rows(tables, "searches"):
        if word_distances := [
            get_edit_distances(word) for word in set(slow.tokens(search["query_text"]))
        ]:
            hits = sorted(
                (sum(d[p] for d in word_distances), p)
                for p in set.intersection(*map(set, word_distances))
            )
            expected += [
                (search["search_id"], n + 1, p, edits, len(hits))
                for n, (edits, p) in enumerate(hits[:10])
            ]
    assert rows_of(fuzzy_search(spark, tables)) == sorted(expected)


def test_term_suggest(spark, tables):
    doc_freq = Counter(
        {term: len(products) for term, products in build_title_index(tables).items()}
    )
    expected = []
    for word in {
        w
        for search in read_rows(tables, "searches")
        for w in slow.tokens(search["query_text"])
        if len(w) >= 4
    }:
        candidates = sorted(
            (d, -doc_freq[term], term)
            for term, d in slow.terms_within_two_edits(word, doc_freq).items()
            if d and term[0] == word[0]
        )
        modes = {
            "always": candidates,
            "popular": [c for c in candidates if doc_freq[c[2]] > doc_freq[word]],
            "missing": [] if doc_freq[word] else candidates,
        }
        for mode, suggestions in modes.items():
            expected += [
                (mode, word, n + 1, term, distance, doc_freq[term])
                for n, (distance, _, term) in enumerate(suggestions[:5])
            ]
    assert rows_of(term_suggest(spark, tables)) == sorted(expected)


def strip_accents(text):
    bases = (unicodedata.normalize("NFD", char)[0] for char in text)
    return "".join(
        base if base.isascii() else char for base, char in zip(bases, text)
    ).replace("ß", "ss")


def test_sort_collated(spark, tables):
    def sort_key(account):
        normalized_name = strip_accents((account["full_name"] or "").lower()).replace(
            "-", "!"
        )
        return account["full_name"] is None, normalized_name, account["account_id"]

    sorted_accounts = sorted(read_rows(tables, "accounts"), key=sort_key)
    assert rows_of(sort_collated(spark, tables)) == sorted(
        (a["account_id"], a["full_name"], n + 1) for n, a in enumerate(sorted_accounts)
    )


def test_reindex_products(spark, tables):
    reindexed = rows_of(reindex_products(spark, tables))
    expected = []
    for product in read_rows(tables, "products"):
        if (product["stock"] or 0) > 0:
            title = product["title"]
            dimensions = list((product["dims"] or {"width": None}).values())
            text = " ".join(
                product[name]
                for name in ("title", "brand", "description")
                if product[name] is not None
            )
            title_fields = (
                (None, None)
                if title is None
                else (title.lower(), len(slow.tokens(title)))
            )
            area = None if None in dimensions else dimensions[0] * dimensions[1]
            expected.append(
                (
                    product["product_id"],
                    1,
                    product["brand"],
                    text,
                    len(text.encode()),
                    *title_fields,
                    area,
                )
            )
    assert [row[:-1] for row in reindexed] == sorted(expected)
    hashes = {(row[2], row[-1]) for row in reindexed}
    assert len(hashes) == len(dict(hashes)) == len(set(dict(hashes).values()))
    assert all((brand is None) == (digest is None) for brand, digest in hashes)


def test_sliced_export_round_trips(spark, tables):
    exported = rows_of(sliced_export(spark, tables))
    csv_rows, json_rows = (
        [row[1:] for row in exported if row[0] == file_format]
        for file_format in ("csv", "json")
    )
    expected = [
        (
            p["product_id"],
            p["title"],
            p["listed_at"] and f"{p['listed_at']:%Y-%m-%d}",
            p["dims"] and p["dims"]["width"],
        )
        for p in read_rows(tables, "products")
        if (p["price"] or 0) >= 20
    ]
    assert csv_rows == json_rows
    assert [(row[0], *row[2:]) for row in json_rows] == sorted(expected)
    slice_sizes = Counter(row[1] for row in json_rows)
    assert len(expected) < 500 or all(
        0.15 <= slice_sizes[slice_id] / len(expected) <= 0.35 for slice_id in range(4)
    )


def test_shape_relations(spark, data_dir):
    region = [(2, 44), (18, 42), (17, 55), (11, 50), (3, 54)]
    expected = []
    for product in read_rows(data_dir, "products"):
        vertices = [
            (vertex["lon"], vertex["lat"]) if vertex else (None,)
            for vertex in product["ship_area"] or []
        ]
        if len(vertices) >= 4 and not any(None in vertex for vertex in vertices):
            intersects, within, contains = slow.polygon_relations(vertices, region)
            expected.append(
                (product["product_id"], intersects, not intersects, within, contains)
            )
    assert rows_of(shape_relations(spark, data_dir)) == sorted(expected)
