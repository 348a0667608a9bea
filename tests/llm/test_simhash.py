import random
import re
from itertools import combinations

import pytest
import xxhash

from sparksift.llm import jobs
from sparksift.llm.components import find_connected_components
from sparksift.llm.simhash import (
    LONG_CODE,
    SHORT_CODE,
    drop_near_duplicates,
    find_fingerprint_pairs,
    group_near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support import read_rows, rows_of, table

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "max_bits, max_at_home", [(2, 1024), (2, 1), (3, 1024), (0, 1024)]
)
def test_finds_each_pair_within_hamming_distance_once(max_bits, max_at_home):
    rng, fingerprints = random.Random(max_bits), {0, 3 << 62, ALL_BITS}
    for _ in range(20):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), flips % 4))
            for flips in range(24)
        }
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_bits
    ]
    assert (
        rows_of(
            find_fingerprint_pairs(
                table("fingerprint long", signed), max_bits, max_at_home
            )
        )
        == expected
    )


@pytest.mark.parametrize("code", [SHORT_CODE, LONG_CODE])
def test_each_fingerprint_has_exactly_one_anchor_within_radius_one(spark, code):
    fingerprints = spark.range(2000).selectExpr("xxhash64(id) AS fingerprint")
    assert rows_of(code.anchors_within(fingerprints, 1), "fingerprint") == rows_of(
        fingerprints
    )


def test_connected_components_of_path_star_and_random_graphs():
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7, 7),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = rows_of(find_connected_components(table("one long, other long", edges)))
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_simhash_groups_match_brute_force(spark, data_dir, shop, like_large_tables):
    words = generate_prose(0, 2000).split(" ")
    near_duplicates = [
        " ".join(words[:i] + ["edit"] + words[i + 1 :]) for i in range(0, 2000, 50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO words",
        "É",
        "é",
        generate_prose(1, 70_000),
        *near_duplicates,
        *["a third of the rows"] * 30,
    ]
    synthetic_dir = shop.add(
        "documents", [{"doc_id": 50 - i, "text": text} for i, text in enumerate(texts)]
    )
    for input_dir in (synthetic_dir, data_dir):
        fingerprints = {
            row["doc_id"]: reference_fingerprint(row["text"])
            for row in read_rows(input_dir, "documents")
        }
        edges = (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        )
        roots = reference_connected_components(fingerprints, edges)
        expected = sorted(
            (doc_id, f"{value:016x}", roots[doc_id])
            for doc_id, value in fingerprints.items()
        )
        assert rows_of(jobs.simhash_groups(spark, input_dir)) == expected


def test_handles_duplicate_rows_null_ids_and_column_name_collisions():
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (5, "A B C"),
        (None, "a b c"),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    docs = table("doc_id long, text string", rows).selectExpr(
        "*", "1 AS fingerprint", "2 AS id", "3 AS _copy"
    )
    groups = rows_of(group_near_duplicates(docs), "doc_id", "component_id")
    assert groups == [(None, None), (None, 2), (2, 2), (2, 2), (5, 2), (7, 7), (8, 7)]
    expected = [(None, "a b c"), (None, "alone"), (2, "a b c"), (7, None)]
    assert rows_of(drop_near_duplicates(docs)) == [(*row, 1, 2, 3) for row in expected]
