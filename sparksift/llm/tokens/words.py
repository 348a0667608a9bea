"""Streaming pre-tokenization: split text, one chunk at a time, into the words within which BPE merges apply."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# The two published split patterns: one keeps a leading space with each word, the other drops whitespace.
KEEP_SPACES_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DROP_SPACES_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# With either pattern, a match is final once this many characters follow it. A longer match is a run of a single
# character class, so matching can resume this many characters before its end.
_MARGIN = 4
# It is safe to split before these characters, since NFC normalization never crosses that boundary.
_NFC_BOUNDARY = regex.compile(r"(?=\p{ccc=0})\p{NFC_QC=Y}")


class Run(NamedTuple):
    """A span of text: complete `words`, optionally followed by a partial word (`head`) or a `special` token id.

    A word that spans runs consists of the heads since the last complete word plus the first item of `words`.
    """

    words: list[str]
    head: str = ""
    special: int | None = None


class Splitter:
    """Finds special tokens, then normalizes and splits the text between them in chunks of `slice_chars`."""

    def __init__(
        self,
        pattern: str,
        special_tokens: Mapping[str, int],
        compose: bool,
        lower: bool,
        slice_chars: int = 1 << 16,
    ):
        self.slice_chars = slice_chars
        self._specials = dict(special_tokens)
        self._compose = compose
        self._lower = lower
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._word = _compile_bmp_pattern(pattern)
        # Libraries ship different Unicode versions. Chunks that contain newer characters fall back to the slower
        # `tokenizers` library, which is the reference implementation of the file format.
        self._recent = _non_legacy_char_pattern()
        self._composer = normalizers.NFC()
        self._lowerer = normalizers.Lowercase()
        self._cutter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def runs(self, text: str) -> Iterator[Run]:
        start = 0
        for match in self._special.finditer(text):
            yield from self._plain_runs(text, start, match.start())
            yield Run([], special=self._specials[match[0]])
            start = match.end()
        yield from self._plain_runs(text, start, len(text))

    def _plain_runs(self, text: str, start: int, end: int) -> Iterator[Run]:
        carryover = ""
        while start < end:
            boundary = _NFC_BOUNDARY.search(
                text, min(start + self.slice_chars, end), end
            )
            stop = boundary.start() if boundary else end
            chunk = carryover + self._normalized(text[start:stop])
            words = self._words(chunk)
            run, carryover = (
                _split_stable_prefix(chunk, words) if stop < end else (Run(words), "")
            )
            yield run
            start = stop

    def _normalized(self, text: str) -> str:
        needs_fallback = self._recent.search(text)
        if self._compose:
            text = (
                self._composer.normalize_str(text)
                if needs_fallback
                else unicodedata.normalize("NFC", text)
            )
        if self._lower:
            # `tokenizers` lowercases each character independently, so a capital sigma never becomes a final sigma.
            text = (
                self._lowerer.normalize_str(text)
                if needs_fallback
                else text.replace("Σ", "σ").lower()
            )
        return text

    def _words(self, text: str) -> list[str]:
        if self._recent.search(text):
            return [word for word, _ in self._cutter.pre_tokenize_str(text)]
        return self._word.findall(text)


def _split_stable_prefix(chunk: str, words: list[str]) -> tuple[Run, str]:
    """Split a chunk into a prefix that later text cannot change and a short suffix to rescan with the next chunk."""
    stable_end = len(chunk) - _MARGIN
    limit = len(chunk)
    while words:
        start = chunk.rindex(words[-1], 0, limit)
        if start + len(words[-1]) <= stable_end:
            break
        words.pop()
        limit = start
    resume_pos = max(limit, stable_end - _MARGIN)
    return Run(words, chunk[limit:resume_pos]), chunk[resume_pos:]


def _compile_bmp_pattern(pattern: str) -> re.Pattern:
    """Compile a split pattern for the faster `re` module by expanding its Unicode classes into BMP ranges."""
    bmp_chars = "".join(map(chr, range(0x10000)))
    char_class_pattern = re.compile(r"\\p\{\w\}|\\[sS]")

    def expand_class(match: re.Match) -> str:
        return "".join(
            rf"\u{run.start():04x}-\u{run.end() - 1:04x}"
            for run in regex.finditer(f"{match[0]}+", bmp_chars)
        )

    bracketed = re.sub(
        rf"(\[.*?\])|{char_class_pattern.pattern}",
        lambda match: match[1] or f"[{match[0]}]",
        pattern,
    )
    return re.compile(char_class_pattern.sub(expand_class, bracketed))


def _non_legacy_char_pattern() -> re.Pattern:
    """Return a pattern matching any character not assigned in the Basic Multilingual Plane of Unicode 3.2."""
    groups = groupby(
        range(0x10000),
        lambda code: unicodedata.ucd_3_2_0.category(chr(code)) not in ("Cn", "Cs"),
    )
    spans = [list(codes) for is_assigned, codes in groups if is_assigned]
    return re.compile(
        "[^" + "".join(rf"\u{span[0]:04x}-\u{span[-1]:04x}" for span in spans) + "]"
    )
