"""Helpers for Java regular expressions."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, as_column, let


def literal(text: str) -> str:
    """Escape `text` so that it matches literally in a regex."""
    return re.escape(text)


def fits(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire text matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def find_all(text: ColumnLike, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def wildcard_to_regex(wildcard: str) -> str:
    """Convert a wildcard to a regex: ? matches one character, * matches zero or more, and a backslash escapes."""
    regex_by_wildcard = {"?": ".", "*": ".*"}
    tokens = re.findall(r"\\.|.", wildcard, re.DOTALL)
    return "(?s)" + "".join(
        regex_by_wildcard.get(token) or literal(token[-1]) for token in tokens
    )


def replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each match with `replacement(match)`. The pattern must not match the empty string."""

    def substitute(value: Column) -> Column:
        replacements = F.transform(
            find_all(value, pattern), lambda match: replacement(match)
        )
        segments = F.zip_with(
            F.split(value, pattern),
            replacements,
            lambda unmatched, replaced: F.concat_ws("", unmatched, replaced),
        )
        return F.array_join(segments, "")

    return let(text, substitute)
