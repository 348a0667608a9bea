"""Encode IP addresses as canonical, sortable keys.

A key is '4' followed by 8 hex digits (IPv4) or '6' followed by 32 (IPv6). Equivalent notations produce the same key,
the two address families never overlap, and a network is a contiguous key range.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, as_column, let

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOTTED_QUAD = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEXTET = "[0-9A-Fa-f]{1,4}"


def _ipv6_pattern() -> str:
    """Build the RFC 3986 IPv6 regex: eight groups, or fewer around '::'. The last two may be a dotted quad."""
    last_two_groups = f"(?:{_HEXTET}:{_HEXTET}|{_DOTTED_QUAD})"
    alternatives = [f"(?:{_HEXTET}:){{6}}{last_two_groups}"]
    for tail_groups in range(8):
        head = (
            f"(?:(?:{_HEXTET}:){{0,{6 - tail_groups}}}{_HEXTET})?"
            if tail_groups < 7
            else ""
        )
        tail = (
            f"(?:{_HEXTET}:){{{tail_groups - 2}}}{last_two_groups}"
            if tail_groups > 1
            else _HEXTET * tail_groups
        )
        alternatives.append(f"{head}::{tail}")
    return "|".join(alternatives)


IPV4 = _DOTTED_QUAD
IPV6 = f"(?:{_ipv6_pattern()})"


def is_ip_address(text: ColumnLike) -> Column:
    return as_column(text).rlike(rf"\A(?:{IPV4}|{IPV6})\z")


def address_key(text: ColumnLike) -> Column:
    """Return the key for an IP address, or null if the address is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{IPV4}\z"), F.concat(F.lit("4"), _ipv4_to_hex(text))
    ).when(text.rlike(rf"\A{IPV6}\z"), F.concat(F.lit("6"), _ipv6_to_hex(text)))


def _ipv4_to_hex(address: Column) -> Column:
    octets = F.split(address, r"\.").cast("array<int>")
    return F.array_join(
        F.transform(octets, lambda octet: F.lpad(F.hex(octet), 2, "0")), ""
    )


def _ipv6_to_hex(text: Column) -> Column:
    def group_to_hex(group: Column) -> Column:
        return F.when(group.contains("."), _ipv4_to_hex(group)).when(
            group != "", F.lpad(group, 4, "0")
        )

    hex_parts = F.transform(
        F.split(F.translate(text, "abcdef", "ABCDEF"), "::"),
        lambda part: F.array_join(F.transform(F.split(part, ":"), group_to_hex), ""),
    )

    def expand_zeros(parts: Column) -> Column:
        tail = F.concat_ws("", F.get(parts, 1))
        return F.concat(F.rpad(F.get(parts, 0), 32 - F.length(tail), "0"), tail)

    return let(hex_parts, expand_zeros)


def literal_key(address: str) -> str:
    """Compute the key for a literal IP address on the driver."""
    parsed = ipaddress.ip_address(address)
    return f"{parsed.version}{parsed.packed.hex().upper()}"


def in_network(key: ColumnLike, cidr: str) -> Column:
    network = ipaddress.ip_network(cidr, strict=False)
    return as_column(key).between(
        literal_key(str(network[0])), literal_key(str(network[-1]))
    )


def in_address_range(key: ColumnLike, start: str | None, end: str | None) -> Column:
    """Check whether a key is in [`start`, `end`). A missing bound extends to the limit of the address family."""
    family = literal_key(start or end)[0]
    key = as_column(key)
    return (key >= (literal_key(start) if start else family)) & (
        key < (literal_key(end) if end else f"{family}G")
    )


def prefix_length(cidr: ColumnLike) -> Column:
    return F.regexp_extract(cidr, r"\A[^/]+/(\d{1,3})\z", 1).try_cast("int")


def network_prefixes(key: ColumnLike, prefix_bits: ColumnLike) -> Column:
    """Return the key prefixes (at most eight) that cover an address's network at the given CIDR prefix length."""
    key = as_column(key)
    prefix_bits = as_column(prefix_bits)
    common_length = F.floor(prefix_bits / 4).cast("int") + 1
    common_prefix = F.left(key, common_length)
    num_prefixes = F.pow(2, 4 - prefix_bits % 4).cast("int")
    next_digit = F.conv(F.substring(key, common_length + 1, 1), 16, 10).try_cast("int")
    min_digit = next_digit - next_digit % num_prefixes
    prefixes = F.when(prefix_bits % 4 == 0, F.array(common_prefix)).otherwise(
        F.transform(
            F.sequence(min_digit, min_digit + num_prefixes - 1),
            lambda digit: F.concat(common_prefix, F.hex(digit)),
        )
    )
    return F.when(prefix_bits <= (F.length(key) - 1) * 4, prefixes)
