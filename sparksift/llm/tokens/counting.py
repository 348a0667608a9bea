"""Count BPE tokens using a heap and a linked list, without materializing the token sequence."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import pairwise

from pyspark.sql import DataFrame

from sparksift.llm.rows import BoundedCache, each, sanitize_text, with_computed_columns
from sparksift.llm.tokens.vocabulary import Vocabulary

_SENTINEL = -1


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "n_tokens"
) -> DataFrame:
    """Add each text's token count, which is 0 for a null or empty text.

    No BOS or EOS token is added to the count. A special token's string in the text counts as one token.
    """

    def make_batch_fn():
        counter = TokenCounter(vocabulary)
        return each(lambda value: (counter.count(value),))

    return with_computed_columns(
        docs, sanitize_text(text), f"`{into}` long", make_batch_fn
    )


class TokenCounter:
    """Counts the tokens in a text, caching the counts of recent words."""

    def __init__(self, vocabulary: Vocabulary):
        def count_word_tokens(word: str) -> int:
            data = word.encode()
            return len(data) - count_merges(data, vocabulary)

        self._splitter = vocabulary.splitter
        self._counts = BoundedCache(count_word_tokens)

    def count(self, text: str) -> int:
        total, prefix = 0, ""
        for words, partial_word, special_id in self._splitter.runs(text):
            if words:
                words[0], prefix = prefix + words[0], ""
            prefix += partial_word
            total += sum(map(self._counts.__getitem__, words)) + (
                special_id is not None
            )
        return total


def count_merges(word: bytes, vocabulary: Vocabulary) -> int:
    """Count the merges applied to a word of n bytes, in O(n log n) time.

    The heap yields the lowest-ranked adjacent pair, breaking ties by leftmost position. It uses lazy deletion:
    an entry whose symbols have changed since it was pushed is skipped when popped.
    """
    get_rank = vocabulary.ranks.get
    merges = vocabulary.merges
    # One sentinel serves as the neighbour of both ends, since index -1 wraps around to it.
    symbols = [*vocabulary.symbols(word), _SENTINEL]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 1))
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, pos = heappop(heap)
        left, right, merged = merges[rank]
        right_pos = next_links[pos]
        if symbols[pos] != left or symbols[right_pos] != right:
            continue
        num_merges += 1
        symbols[pos], symbols[right_pos] = merged, _SENTINEL
        prev_pos = prev_links[pos]
        next_pos = next_links[right_pos]
        next_links[pos], prev_links[next_pos] = next_pos, pos
        if (rank := get_rank((symbols[prev_pos], merged))) is not None:
            heappush(heap, (rank, prev_pos))
        if (rank := get_rank((merged, symbols[next_pos]))) is not None:
            heappush(heap, (rank, pos))
    return num_merges
