"""Text analyzers, which convert a text column to an array of terms. A term's position is its array index.

Dropped tokens are replaced with nulls to preserve positions, so the surrounding words do not become adjacent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import (
    ColumnLike,
    as_column,
    inclusive_range,
    let,
    record,
)
from sparksift.functions.normalizers import Normalizer, fold_accents_to_ascii, normalize
from sparksift.functions.patterns import find_all, literal

Analyzer = Callable[[ColumnLike], Column]

WORD_CHARACTER = r"[\p{L}\p{N}]"
SEPARATOR = r"[^\p{L}\p{N}]"
_CJK_CHARACTER = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]"
_URL = r"(?i:https?)://(?:\S*[^\s.,;:!?)])?"
# A match must start at the beginning of a run of local-part characters, or directly after the previous match.
_EMAIL = r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_SUBWORD_BOUNDARY = rf"{SEPARATOR}+|(?<=\p{{Ll}})(?=\p{{Lu}})|(?<=\p{{L}})(?=\p{{N}})|(?<=\p{{N}})(?=\p{{L}})"


def regex_match_analyzer(
    pattern: str, lowercase: bool = False, group: int = 0
) -> Analyzer:
    """Build an analyzer that emits each non-empty regex match, or the given capture group, as a term."""

    def analyze(text: ColumnLike) -> Column:
        terms = F.array_remove(find_all(text, pattern, group), "")
        return F.transform(terms, F.lower) if lowercase else terms

    return analyze


def regex_split_analyzer(pattern: str, lowercase: bool = False) -> Analyzer:
    """Build an analyzer that splits on a regex and drops empty terms."""

    def analyze(text: ColumnLike) -> Column:
        terms = F.array_remove(F.split(text, pattern), "")
        return F.transform(terms, F.lower) if lowercase else terms

    return analyze


def standard(text: ColumnLike) -> Column:
    """Tokenize text into lowercased runs of Unicode letters or numbers. This is the library's default analyzer."""
    return F.transform(find_all(text, f"{WORD_CHARACTER}+"), F.lower)


letter = regex_match_analyzer(r"\p{L}+")
simple = regex_match_analyzer(r"\p{L}+", lowercase=True)
ascii_words = regex_match_analyzer(r"\w+", lowercase=True)
whitespace = regex_match_analyzer(r"\S+")


def keyword(text: ColumnLike) -> Column:
    """Return the entire text as a single term."""
    return F.when(as_column(text) != "", F.array(text))


def char_group(separators: str) -> Analyzer:
    """Build an analyzer that splits on ASCII whitespace and the given characters."""
    return regex_split_analyzer(rf"[\s{literal(separators)}]+")


@dataclass(frozen=True)
class _CustomAnalyzer:
    tokenizer: Analyzer
    char_filters: Sequence[Normalizer]
    term_filters: Sequence[Normalizer]
    stop_words: Sequence[str]

    def __call__(self, text: ColumnLike) -> Column:
        tokens = self.tokenizer(normalize(text, self.char_filters))
        terms = F.transform(tokens, lambda token: normalize(token, self.term_filters))
        return F.transform(
            terms, lambda term: F.when(~term.isin("", *self.stop_words), term)
        )


def custom_analyzer(
    tokenizer: Analyzer = standard,
    char_filters: Sequence[Normalizer] = (),
    term_filters: Sequence[Normalizer] = (),
    stop_words: Sequence[str] = (),
) -> Analyzer:
    """Chain character filters, a tokenizer and term filters. Stop words and empty terms become nulls."""
    return _CustomAnalyzer(tokenizer, char_filters, term_filters, stop_words)


def has_position_gaps(analyzer: Analyzer) -> bool:
    return isinstance(analyzer, _CustomAnalyzer)


def analyzer_name(analyzer: Analyzer) -> str:
    if not has_position_gaps(analyzer):
        return getattr(analyzer, "__qualname__", type(analyzer).__name__).partition(
            "."
        )[0]
    step_names = map(
        analyzer_name,
        [*analyzer.char_filters, analyzer.tokenizer, *analyzer.term_filters],
    )
    return f"custom({', '.join(step_names)}; {' '.join(sorted(analyzer.stop_words))})"


def term_count(terms: ColumnLike) -> Column:
    """Return the number of terms, or 0 for null input."""
    return F.zeroifnull(F.array_size(terms))


def occurrences(terms: ColumnLike, term: str | Column) -> Column:
    return term_count(F.filter(terms, lambda candidate: candidate == term))


def term_counts(terms: ColumnLike) -> Column:
    """Return a (`term`, `tf`) struct for each distinct term. Counting within the row avoids a shuffle."""

    def count_terms(sorted_terms: Column) -> Column:
        return _runs(
            sorted_terms,
            lambda start, size: record(term=F.get(sorted_terms, start), tf=size),
        )

    return let(F.sort_array(terms), count_terms)


def term_positions(terms: ColumnLike) -> Column:
    """Like `term_counts`, but also include each term's `positions` in ascending order."""

    def build_postings(sorted_terms: Column, positions: Column) -> Column:
        def build_posting(start: Column, size: Column) -> Column:
            return record(
                term=F.get(sorted_terms, start),
                tf=size,
                positions=F.slice(positions, start + 1, size),
            )

        return _runs(sorted_terms, build_posting)

    tokens = F.sort_array(
        F.transform(terms, lambda term, pos: record(term=term, pos=pos))
    )
    unzipped = let(
        tokens, lambda pairs: record(terms=pairs["term"], positions=pairs["pos"])
    )
    return let(
        unzipped, lambda arrays: build_postings(arrays["terms"], arrays["positions"])
    )


def _runs(
    sorted_values: Column, build_entry: Callable[[Column, Column], Column]
) -> Column:
    """Return `build_entry(start, size)` for each run of equal elements."""
    run_ends = F.transform(
        sorted_values,
        lambda item, i: F.when(~F.equal_null(item, F.get(sorted_values, i + 1)), i + 1),
    )

    def build_entries(boundaries: Column) -> Column:
        end_offsets = F.slice(boundaries, 2, F.array_size(boundaries))
        return F.transform(
            end_offsets,
            lambda end, i: build_entry(
                F.get(boundaries, i), end - F.get(boundaries, i)
            ),
        )

    return let(F.array_prepend(F.array_compact(run_ends), 0), build_entries)


def tokens_with_widths(text: ColumnLike) -> Column:
    """Return the standard tokens in their original case, each with a `width` that includes preceding separators."""
    return F.transform(
        find_all(text, rf"\G{SEPARATOR}*+{WORD_CHARACTER}+"),
        lambda segment: record(
            token=F.regexp_extract(segment, f"{WORD_CHARACTER}+", 0),
            width=F.length(segment),
        ),
    )


def urls(text: ColumnLike) -> Column:
    """Extract lowercased URLs from free text, excluding trailing punctuation."""
    return F.transform(
        find_all(F.when(F.contains(text, F.lit("://")), as_column(text)), _URL), F.lower
    )


def emails(text: ColumnLike) -> Column:
    """Extract lowercased email addresses from free text, ignoring any inside URLs."""
    text_without_urls = F.when(
        F.contains(text, F.lit("@")), F.regexp_replace(text, _URL, " ")
    )
    return F.transform(find_all(text_without_urls, _EMAIL), F.lower)


def path_ancestors(path: ColumnLike, delimiter: str = "/") -> Column:
    """Return the path itself and every non-empty prefix that ends just before a delimiter."""

    def build_prefixes(parts: Column) -> Column:
        return F.transform(
            parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), delimiter)
        )

    return F.array_remove(let(F.split(path, literal(delimiter)), build_prefixes), "")


def shingles(terms: ColumnLike, size: int) -> Column:
    """Return every window of `size` consecutive terms, joined with spaces, in text order."""

    def build_shingles(words: Column) -> Column:
        def build_shingle(last_word: Column, start: Column) -> Column:
            return F.concat_ws(
                " ",
                *(F.get(words, start + offset) for offset in range(size - 1)),
                last_word,
            )

        return F.transform(F.slice(words, size, F.array_size(words)), build_shingle)

    return let(as_column(terms), build_shingles)


def substrings(term: ColumnLike, length: Column) -> Column:
    """Return all substrings of the given length. Slicing a character array avoids rescanning the bytes for each."""

    def build_substrings(characters: Column) -> Column:
        starts = inclusive_range(1, F.array_size(characters) - length + 1)
        return F.transform(
            starts, lambda start: F.concat_ws("", F.slice(characters, start, length))
        )

    return let(F.split(term, ""), build_substrings)


def ngrams(term: ColumnLike, min_gram: int, max_gram: int) -> Column:
    """Return a term's character n-grams with lengths from `min_gram` to `max_gram`."""
    return F.concat(
        *(
            find_all(term, f"(?s)(?=(.{{{size}}})).", 1)
            for size in range(min_gram, max_gram + 1)
        )
    )


def edge_ngrams(term: ColumnLike, min_gram: int, max_gram: int) -> Column:
    """Return a term's prefixes with lengths from `min_gram` to `max_gram`."""
    lengths = inclusive_range(
        min_gram, F.least(F.zeroifnull(F.length(term)), F.lit(max_gram))
    )
    return F.transform(lengths, lambda length: F.left(term, length))


def cjk_bigrams(term: ColumnLike) -> Column:
    """Return all bigrams of adjacent Han, Hiragana, Katakana or Hangul characters."""
    return find_all(term, f"(?=({_CJK_CHARACTER}{{2}})).", 1)


def word_pieces(word: ColumnLike) -> Column:
    """Split a word into lowercased subwords on punctuation, camelCase boundaries and letter/number transitions."""
    return regex_split_analyzer(_SUBWORD_BOUNDARY, lowercase=True)(word)


def fingerprint(text: ColumnLike) -> Column:
    """Return the distinct accent-folded terms, sorted and joined with spaces, or null if there are none."""
    folded_terms = F.split(
        fold_accents_to_ascii(F.array_join(standard(text), " ")), " "
    )
    return let(
        F.array_join(F.sort_array(F.array_distinct(folded_terms)), " "),
        lambda key: F.nullif(key, F.lit("")),
    )


def min_hash(terms: ColumnLike, num_hashes: int) -> Column:
    """Compute a MinHash signature for estimating the Jaccard similarity of term sets (Broder 1997)."""

    def build_signature(term_hashes: Column) -> Column:
        return F.transform(
            inclusive_range(1, num_hashes),
            lambda seed: F.array_min(
                F.transform(term_hashes, lambda x: F.xxhash64(seed, x))
            ),
        )

    return let(F.transform(terms, lambda term: F.xxhash64(term)), build_signature)
