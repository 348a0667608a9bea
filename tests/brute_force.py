"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import ipaddress
from functools import cache
from itertools import product

import numpy as np
import regex


def tokens(text: str | None) -> list[str]:
    return [token.lower() for token in regex.findall(r"[\p{L}\p{N}]+", text or "")]


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    costs = [
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(edit_distance(a[2:], b[2:]) + 1)
    return min(costs)


def terms_within_two_edits(word: str, vocabulary) -> dict[str, int]:
    candidates = (
        term
        for term in vocabulary
        if abs(len(term) - len(word)) <= 2 and len(set(term) ^ set(word)) <= 4
    )
    return {
        term: edit_distance(word, term)
        for term in candidates
        if edit_distance(word, term) <= 2
    }


def phrase_slops(phrase: list[str], terms: list[str]) -> list[int]:
    """Return the slop of every match of the phrase's words to distinct positions in `terms`."""
    positions = [
        [pos for pos, term in enumerate(terms) if term == word] for word in phrase
    ]
    offsets = (
        [pos - i for i, pos in enumerate(match)]
        for match in product(*positions)
        if len(set(match)) == len(match)
    )
    return [max(match_offsets) - min(match_offsets) for match_offsets in offsets]


@cache
def address(text: str | None):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


@cache
def _parse_network(cidr: str):
    try:
        return ipaddress.ip_network(cidr, strict=False)
    except ValueError:
        return ()


def in_network(text: str | None, cidr: str) -> bool:
    return address(text) is not None and address(text) in _parse_network(cidr)


def longest_prefix_match(text: str | None, networks: list[dict]) -> dict:
    matches = (network for network in networks if in_network(text, network["cidr"]))
    return min(
        matches,
        key=lambda network: (
            -_parse_network(network["cidr"]).prefixlen,
            network["network_id"],
        ),
        default={},
    )


def _edges(vertices):
    return [
        edge
        for edge in zip(vertices, [*vertices[1:], vertices[0]])
        if edge[0] != edge[1]
    ]


def in_polygon(point, vertices) -> bool:
    x, y = point
    crossings = (
        x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (x1, y1), (x2, y2) in _edges(vertices)
        if (y1 > y) != (y2 > y)
    )
    return sum(crossings) % 2 == 1


def polygon_relations(first, second) -> tuple[bool, bool, bool]:
    """Return (intersects, within, contains). Does not handle boundaries that touch without crossing."""

    def is_left(edge, point) -> bool:
        (x1, y1), (x2, y2) = edge
        return (x2 - x1) * (point[1] - y1) > (y2 - y1) * (point[0] - x1)

    def separates_endpoints(edge, other) -> bool:
        return is_left(edge, other[0]) != is_left(edge, other[1])

    crosses = any(
        separates_endpoints(a, b) and separates_endpoints(b, a)
        for a, b in product(_edges(first), _edges(second))
    )
    within, contains = (
        not crosses and in_polygon(a[0], b)
        for a, b in ((first, second), (second, first))
    )
    return crosses or within or contains, within, contains


def nearest_distances(points: np.ndarray, k: int) -> np.ndarray:
    """Return the distances from each point to its k nearest neighbors, in ascending order."""
    return np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1 : k + 1] for point in points]
    )
