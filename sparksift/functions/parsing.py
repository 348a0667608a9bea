"""Parsers for raw text. Every function returns null for input it cannot parse."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, as_column, let, record
from sparksift.functions.ip import IPV4, IPV6
from sparksift.functions.json_values import PLAIN_NUMBER
from sparksift.functions.patterns import fits, literal

# Built-in grok patterns, referenced as %{NAME} or %{NAME:field}.
NAMED_PATTERNS = {
    "WORD": r"\w+",
    "NOTSPACE": r"\S+",
    "SPACE": r"\s*",
    "DATA": r".*?",
    "GREEDYDATA": r".*",
    "INT": r"[+-]?\d+",
    "NUMBER": r"[+-]?\d+(?:\.\d+)?",
    "QUOTED": r'[^"]*',
    "BRACKETED": r"[^\]]*",
    "IPV4": IPV4,
    "IPV6": IPV6,
    "IP": "%{IPV6}|%{IPV4}",
    "UUID": r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    "LOGLEVEL": "(?i:trace|debug|info|notice|warn(?:ing)?|error|severe|fatal)",
    "TIMESTAMP_ISO8601": r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:?\d\d)?",
    "HTTPDATE": r"\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}",
}
# Byte size units, in increasing powers of 1024.
BYTE_UNITS = ("b", "kb", "mb", "gb", "tb", "pb")

_GROUP_SEPARATOR = "\x1f"
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint", "long")


def extract_groups(text: ColumnLike, pattern: str, num_groups: int) -> Column:
    """Return the capture groups if `text` fully matches the pattern. Unmatched groups are ''."""
    text, anchored = as_column(text), rf"\A(?:{pattern})\z"
    group_indices = range(1, num_groups + 1)
    # A single regexp_replace yields all groups, whereas regexp_extract reruns the match for each one.
    single_pass = F.split(
        F.regexp_replace(
            text,
            anchored,
            _GROUP_SEPARATOR.join(f"${index}" for index in group_indices),
        ),
        _GROUP_SEPARATOR,
    )
    per_group = F.array(
        *(F.regexp_extract(text, anchored, index) for index in group_indices)
    )
    return F.when(
        text.rlike(anchored),
        F.when(text.contains(_GROUP_SEPARATOR), per_group).otherwise(single_pass),
    )


def compile_grok_pattern(
    grok_pattern: str, definitions: Mapping[str, str] | None = None
) -> tuple[str, dict[str, str]]:
    """Compile a grok pattern with %{NAME:field:type} placeholders into a regex and a field-to-type mapping.

    Fields map to capture groups by position, so any other group must be non-capturing.
    """
    all_definitions = {**NAMED_PATTERNS, **(definitions or {})}
    field_types: dict[str, str] = {}

    def expand(text: str, ancestors: tuple[str, ...]) -> str:
        def substitute(match: re.Match) -> str:
            name, field, data_type = match.groups()
            if name not in all_definitions or name in ancestors:
                raise ValueError(f"the pattern {name} is unknown or refers to itself")
            if field in field_types:
                raise ValueError(f"the field {field} is captured twice")
            if field:
                field_types[field] = data_type or "string"
            return f"({'' if field else '?:'}{expand(all_definitions[name], (*ancestors, name))})"

        return re.sub(r"%\{(\w+)(?::(\w+))?(?::(\w+))?\}", substitute, text)

    return expand(grok_pattern, ()), field_types


def compile_dissect_pattern(dissect_pattern: str) -> tuple[str, dict[str, str]]:
    """Like `compile_grok_pattern`, but for %{field} placeholders separated by literal delimiters.

    A field ends at the first occurrence of its delimiter; a trailing field captures the remaining text.
    %{} skips a field, and %{field->} also skips repeated delimiters.
    """
    prefix, *parts = re.split(r"%\{(\w*)(->)?\}", dissect_pattern)
    regex = f"(?s){literal(prefix)}"
    for field, padded, delimiter in zip(parts[::3], parts[1::3], parts[2::3]):
        field_regex = f"({'' if field else '?:'}.*{'?' if delimiter else ''})"
        regex += f"(?>{field_regex}(?:{literal(delimiter)}){'+' if padded else ''})"
    return regex, {field: "string" for field in parts[::3] if field}


def csv_fields(
    text: ColumnLike, num_fields: int, separator: str = ",", quote: str = '"'
) -> Column:
    """Parse the first `num_fields` CSV fields, null where empty or missing. Return null for malformed quoting."""
    sep_regex = literal(separator)
    quote_regex = literal(quote)
    field_regex = f"({quote_regex}(?:[^{quote_regex}]++|{quote_regex}{quote_regex})*+{quote_regex}|(?!{quote_regex})[^{sep_regex}]*+)"
    pattern = (
        f"(?s){field_regex}"
        + f"(?:{sep_regex}{field_regex}" * (num_fields - 1)
        + f"(?:{sep_regex}.*)?"
        + ")?" * (num_fields - 1)
    )

    def unquote(raw: Column) -> Column:
        unescaped = F.replace(
            F.substring(raw, 2, F.length(raw) - 2), F.lit(quote * 2), F.lit(quote)
        )
        return F.when(
            ~raw.isin("", quote * 2),
            F.when(raw.startswith(quote), unescaped).otherwise(raw),
        )

    return F.transform(
        extract_groups(F.concat_ws("", text), pattern, num_fields), unquote
    )


def key_values(
    text: ColumnLike, field_split: str = " ", value_split: str = "="
) -> Column:
    """Parse text into an array of (`key`, `value`) structs. The value is null if an entry has no `value_split`."""
    pairs = F.transform(
        F.array_remove(F.split(text, field_split), ""),
        lambda entry: F.split(entry, value_split, 2),
    )
    return F.transform(
        pairs, lambda pair: record(key=F.get(pair, 0), value=F.get(pair, 1))
    )


def values_for_key(pairs: Column, key: str) -> Column:
    """Return all values for `key` from the output of `key_values`, in order."""
    return F.array_compact(
        F.transform(pairs, lambda pair: F.when(pair["key"] == key, pair["value"]))
    )


def split_list(
    text: ColumnLike, separator: str, preserve_trailing: bool = False
) -> Column:
    """Split on a regex. Trailing empty elements are dropped unless `preserve_trailing` is set."""

    def drop_trailing_empty(parts: Column) -> Column:
        non_empty_positions = F.transform(
            parts, lambda part, index: F.when(part != "", index + 1)
        )
        return F.slice(parts, 1, F.zeroifnull(F.array_max(non_empty_positions)))

    return (
        F.split(text, separator)
        if preserve_trailing
        else let(F.split(text, separator), drop_trailing_empty)
    )


def byte_size(text: ColumnLike, units: Sequence[str] = BYTE_UNITS) -> Column:
    """Parse a size such as '7kb' into bytes; return null on overflow (2^63 or more)."""
    pattern = rf"(?i)\A(\d+)({'|'.join(units)})\z"
    exponent = (
        F.array_position(
            F.lit(list(units)), F.lower(F.regexp_extract(text, pattern, 2))
        )
        - 1
    )
    return F.try_multiply(
        F.regexp_extract(text, pattern, 1).try_cast("long"),
        F.pow(1024, exponent).cast("long"),
    )


def url_decoded(text: ColumnLike) -> Column:
    """Decode %XX as UTF-8 and '+' as a space."""
    return F.when(~as_column(text).rlike(r"%(?!\p{XDigit}{2})"), F.try_url_decode(text))


def strict_cast(text: ColumnLike, data_type: str) -> Column:
    """Cast to `data_type`, accepting only plain decimal notation for numbers and true or false for booleans."""
    patterns_by_type = {
        "boolean": "(?i)true|false",
        "float": PLAIN_NUMBER,
        "double": PLAIN_NUMBER,
    }
    pattern = (
        r"-?\d+" if data_type in _INTEGER_TYPES else patterns_by_type.get(data_type)
    )
    converted = as_column(text).try_cast(data_type)
    return F.when(fits(text, pattern), converted) if pattern else converted
