"""Text quality rules based on repetition counts and compression ratio bands.

Prose has a fairly stable compression ratio for a given length. A much lower ratio indicates repetitive text, and a
much higher one indicates noise or encoded data.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import compress, count, groupby, islice, pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from sparksift.llm.rows import each, sanitize_text, with_computed_columns

_SYMBOLS = b"#*$%&|<>"
_ASCII = bytes(range(0x80))
# UTF-8 lead bytes of three- and four-byte characters.
_WIDE_LEAD_BYTES = bytes(range(0xE0, 0x100))
_CHAR_WIDTHS = (1, 2, 3)
_WINDOW_WORDS = 5
_COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " kept boolean, reason string, ratio double, n_chunks long, n_repetitive_chunks long,"
    " n_incompressible_chunks long"
)

# Each entry holds a length in bytes, the minimum compressed-to-raw size ratio at zstandard level 3, and the maximum
# ratios for scripts with one, two and three bytes per character. Up to 128 bytes, even prose is often incompressible.
PROSE_BANDS = (
    (64, 0.42, 1.05, 1.05, 1.05),
    (128, 0.36, 1.05, 1.05, 1.05),
    (256, 0.30, 0.86, 0.93, 1.00),
    (512, 0.26, 0.77, 0.82, 0.87),
    (1024, 0.22, 0.70, 0.74, 0.80),
    (4096, 0.16, 0.57, 0.63, 0.70),
    (16384, 0.12, 0.53, 0.59, 0.66),
    (65536, 0.10, 0.51, 0.57, 0.64),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a text. Ratio bounds are interpolated by log length between the entries of `bands`."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[float, ...], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    # Maximum fraction of a text's chunks that may fall outside the band for their length.
    max_odd_chunks: float = 0.3
    # Maximum number of consecutive outlier chunks, regardless of text length.
    max_odd_run: int = 3

    def band(self, length: int, char_width: int = 1) -> tuple[float, float]:
        """Return the ratio bounds for `char_width` bytes per character. Wider scripts use the last upper bound."""
        lengths, lows, *highs_by_width = zip(*self.bands)
        highs = highs_by_width[min(char_width, len(highs_by_width)) - 1]
        log_length = math.log(max(length, 1))
        log_lengths = np.log(lengths)
        return float(np.interp(log_length, log_lengths, lows)), float(
            np.interp(log_length, log_lengths, highs)
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics, a `kept` flag and a rejection `reason` to each document.

    Words are split on ASCII whitespace. The base metrics are `n_words`, `word_chars`, `n_symbols` (any of #*$%&|<>),
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in 5-grams that occur
    more than once). `base_failed` flags too few words or too many repeated words, so it is true for null and empty
    texts, whose `ratio` is null.

    Other texts are kept if their compression `ratio` is within the inclusive band for their length and script, and
    both their total and consecutive outlier chunks are within the limits. The chunk checks catch low-quality
    passages that the overall ratio would average out.
    """

    def create_checker():
        return each(_QualityChecker(rules).inspect)

    return with_computed_columns(
        docs, sanitize_text(text).cast("binary"), _COLUMNS, create_checker
    )


class _QualityChecker:
    def __init__(self, rules: QualityRules):
        self._rules = rules
        self._chunk_bands = {
            width: rules.band(rules.chunk_bytes, width) for width in _CHAR_WIDTHS
        }
        self._compress = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        ).compress
        self._frame_bytes = len(self._compress(b""))

    def inspect(self, data: bytes) -> tuple:
        rules, words = self._rules, data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        repeats = count_repeated_words(words)
        too_short = len(words) < rules.min_words
        too_repetitive = 100 * repeats > rules.max_repeat_percent * len(words)

        ratio, (low, high) = self._ratio(data), rules.band(
            len(data), _script_width(data)
        )
        chunk_flags = [
            self._side(data[i : i + rules.chunk_bytes])
            for i in _chunk_starts(len(data), rules.chunk_bytes)
        ]
        below = chunk_flags.count(-1)
        above = chunk_flags.count(1)
        violations = {
            "too_few_words": too_short,
            "repeated_words": too_repetitive,
            "repetitive": ratio is not None and ratio < low,
            "incompressible": ratio is not None and ratio > high,
            "odd_chunks": below + above > rules.max_odd_chunks * len(chunk_flags),
            "odd_run": any(
                outlier and len(list(run)) > rules.max_odd_run
                for outlier, run in groupby(chunk_flags, bool)
            ),
        }
        reason = next((name for name, violated in violations.items() if violated), None)
        counts = (
            len(words),
            len(b"".join(words).decode()),
            len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            repeats,
        )
        return (
            *counts,
            too_short or too_repetitive,
            reason is None,
            reason,
            ratio,
            len(chunk_flags),
            below,
            above,
        )

    def _ratio(self, data: bytes) -> float | None:
        return (
            (len(self._compress(data)) - self._frame_bytes) / len(data)
            if data
            else None
        )

    def _side(self, chunk: bytes) -> int:
        """Return -1 if the chunk's compression ratio is below its band, 1 if above, and 0 otherwise."""
        ratio, (low, high) = self._ratio(chunk), self._chunk_bands[_script_width(chunk)]
        return (ratio > high) - (ratio < low)


def _script_width(data: bytes) -> int:
    """Estimate the bytes per character of the text's script, ignoring occasional accents or typographic symbols."""
    if data.isascii() or 20 * len(data.translate(None, _ASCII)) < len(data):
        return 1
    wide_bytes = 3 * (len(data) - len(data.translate(None, _WIDE_LEAD_BYTES)))
    return 2 if 10 * wide_bytes < len(data) else 3


def _chunk_starts(length: int, chunk_size: int) -> list[int]:
    """Return the offsets of fixed-size chunks covering a text longer than one chunk. The last two may overlap."""
    return (
        [*range(0, length - chunk_size, chunk_size), length - chunk_size]
        if length > chunk_size
        else []
    )


def count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by n-grams that occur more than once, including their first occurrence."""
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(_WINDOW_WORDS)))
    )
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    repeated = {ngram for ngram, frequency in ngram_counts.items() if frequency > 1}
    starts = compress(count(), map(repeated.__contains__, ngrams))
    return _WINDOW_WORDS + sum(
        min(current - previous, _WINDOW_WORDS) for previous, current in pairwise(starts)
    )
