"""Character filters: text-to-text functions that normalize spelling variants to a common form."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, as_column
from sparksift.functions.patterns import literal, replace_matches

Normalizer = Callable[[Column], Column]

# The Unicode blocks from Latin-1 Supplement to Latin Extended-B, and Latin Extended Additional.
_LATIN_BLOCKS = (range(0xC0, 0x250), range(0x1E00, 0x1F00))
_FULL_WIDTH_FORMS = range(0xFF01, 0xFF5F)
_HALF_WIDTH_KATAKANA = range(0xFF66, 0xFF9E)


def normalize(text: ColumnLike, steps: Sequence[Normalizer]) -> Column:
    """Apply the steps in order. `F.lower`, `F.upper`, `F.trim` and `F.reverse` are also valid steps."""
    return reduce(lambda value, step: step(value), steps, as_column(text))


def fold_accents_to_ascii(text: Column) -> Column:
    """Replace accented Latin letters with their ASCII base letter, and 'ß' with 'ss'."""
    return F.replace(
        F.translate(text, *_accent_translation_table()), F.lit("ß"), F.lit("ss")
    )


def fold_width(text: Column) -> Column:
    """Replace full-width forms with their ASCII equivalents."""
    return _normalize_nfkc(text, _FULL_WIDTH_FORMS)


def fold_katakana_width(text: Column) -> Column:
    """Replace half-width katakana with their full-width equivalents."""
    return _normalize_nfkc(text, _HALF_WIDTH_KATAKANA)


def fold_digits(text: Column) -> Column:
    """Replace Unicode decimal digits with ASCII digits."""
    return F.translate(text, *_digit_translation_table())


def squeeze_spaces(text: Column) -> Column:
    """Collapse consecutive ASCII whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\s{2,}|[^\S ]", " "))


def pattern_replace(pattern: str, replacement: str) -> Normalizer:
    return lambda text: F.regexp_replace(text, pattern, replacement)


def mapping(replacements: Mapping[str, str]) -> Normalizer:
    """Replace literal strings in a single pass, longest match first. Replacements are not rescanned."""
    pattern = "|".join(
        literal(source) for source in sorted(replacements, key=len, reverse=True)
    )

    def replace(text: Column) -> Column:
        lookup = F.create_map(
            *(F.lit(part) for pair in replacements.items() for part in pair)
        )
        return replace_matches(text, pattern, lambda match: F.element_at(lookup, match))

    return replace


def elision(articles: Sequence[str]) -> Normalizer:
    """Remove one leading article with its apostrophe, as in "l'atelier"."""
    return pattern_replace(rf"\A(?:{'|'.join(map(literal, articles))})'", "")


def strip_apostrophe_suffix(text: Column) -> Column:
    return F.substring_index(text, "'", 1)


def classic(text: Column) -> Column:
    """Remove a possessive "'s" and the dots of an acronym."""
    stripped = F.regexp_replace(text, r"'[sS]\z", "")
    return F.when(
        stripped.rlike(r"\A(\p{L}\.){2,}\z"), F.replace(stripped, F.lit("."))
    ).otherwise(stripped)


def strip_punctuation(text: Column) -> Column:
    """Strip leading and trailing non-alphanumeric characters."""
    return F.regexp_extract(text, r"(?s)[\p{L}\p{N}](?:.*[\p{L}\p{N}])?", 0)


def truncate(length: int) -> Normalizer:
    return lambda text: F.substring(text, 1, length)


def _normalize_nfkc(text: Column, code_points: range) -> Column:
    chars = "".join(map(chr, code_points))
    return F.translate(text, chars, unicodedata.normalize("NFKC", chars))


@cache
def _accent_translation_table() -> tuple[str, str]:
    letters = (chr(code_point) for block in _LATIN_BLOCKS for code_point in block)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    ascii_mapping = {
        letter: base for letter, base in base_letters.items() if base.isascii()
    }
    return "".join(ascii_mapping), "".join(ascii_mapping.values())


@cache
def _digit_translation_table() -> tuple[str, str]:
    digits = "".join(filter(str.isdecimal, map(chr, range(0x80, sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
