"""Edit distance between words, and join keys for fuzzy matching without a cross join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, inclusive_range, let, record

MAX_EDITS = 2
# Join keys are built from a prefix of this length, which caps the number of keys per word.
_KEY_LENGTH = 9


def auto_fuzziness(word: ColumnLike) -> Column:
    """Return the allowed edit distance: 0 for up to two characters, 1 for up to five, otherwise 2."""
    length = F.length(word)
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(2)


def deletion_keys(word: ColumnLike, max_edits: int) -> Column:
    """Build join keys by deleting up to `max_edits` characters. Words within that distance always share a key."""

    def expand_deletions(key: Column) -> Column:
        deletions = F.transform(
            inclusive_range(1, F.length(key)),
            lambda pos: F.overlay(key, F.lit(""), pos, 1),
        )
        return F.array_append(deletions, key)

    keys = F.array(F.substring(word, 1, _KEY_LENGTH))
    for _ in range(max_edits):
        keys = F.array_distinct(F.flatten(F.transform(keys, expand_deletions)))
    return keys


def edit_distance(first: ColumnLike, second: ColumnLike) -> Column:
    """Count insertions, deletions, substitutions and adjacent transpositions, returning null above two edits.

    Spark's `levenshtein` counts a transposition as two edits. After stripping the common prefix and suffix,
    two edits must lie at opposite ends of the remainder, so only the ends are checked for transpositions.
    """

    def compute_distance(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        min_length = F.least(F.length(a), F.length(b))
        swap_length = F.lit(2)
        head_swapped, tail_swapped = (
            take(a, swap_length) == F.reverse(take(b, swap_length))
            for take in (F.left, F.right)
        )

        def cost_with_swaps(head: int, tail: int, is_swapped: Column) -> Column:
            remainders = (
                F.substring(word, head + 1, F.length(word) - (head + tail))
                for word in (a, b)
            )
            return F.when(
                is_swapped & (min_length >= head + tail),
                F.levenshtein(*remainders) + (head + tail) // 2,
            )

        costs = (
            cost_with_swaps(2, 0, head_swapped),
            cost_with_swaps(0, 2, tail_swapped),
            cost_with_swaps(2, 2, head_swapped & tail_swapped),
        )
        return let(
            F.least(F.levenshtein(a, b), *costs),
            lambda distance: F.when(distance <= MAX_EDITS, distance),
        )

    stripped_pair = _strip_common_affix(
        _strip_common_affix(record(a=first, b=second), F.left, F.right), F.right, F.left
    )
    return let(stripped_pair, compute_distance)


def _strip_common_affix(words: Column, take_affix, take_rest) -> Column:
    def strip_affix(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        lengths = inclusive_range(1, F.least(F.length(a), F.length(b)))
        return let(
            F.array_size(
                F.filter(
                    lengths,
                    lambda length: take_affix(a, length) == take_affix(b, length),
                )
            ),
            lambda affix_length: record(
                a=take_rest(a, F.length(a) - affix_length),
                b=take_rest(b, F.length(b) - affix_length),
            ),
        )

    return let(words, strip_affix)
