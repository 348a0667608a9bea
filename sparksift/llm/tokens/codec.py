"""BPE encoding by a streaming transducer with bounded lookahead, and incremental decoding.

Appending bytes can change only the last few tokens of a word, within a bound set by the merge list (Berglund and
van der Merwe 2023, "Formalizing BPE Tokenization"), so a word of any length is encoded in constant memory.
"""

from __future__ import annotations

import codecs
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.llm.rows import each, sanitize_text, with_computed_columns
from sparksift.llm.tokens.vocabulary import Vocabulary
from sparksift.llm.tokens.words import Run

_WORDS_AT_ONCE = 100_000
# An encoder clears its word cache once the total length of the cached words reaches this limit.
_REMEMBERED_CHARS = 3_000_000


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "token_ids"
) -> DataFrame:
    """Add each text's token ids. A null or empty text produces an empty array.

    No BOS or EOS token is added. A special token's string in the text is encoded as that token.
    """
    lookahead = sufficient_lookahead(vocabulary)

    def make_batch_fn():
        encoder = Encoder(vocabulary, lookahead)
        return lambda texts: (
            (np.concatenate(list(chunks)),) for chunks in encoder.streams(texts)
        )

    return with_computed_columns(
        docs, sanitize_text(text), f"`{into}` array<int>", make_batch_fn
    )


def decode(
    rows: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    into: str = "decoded",
    readable: bool = False,
) -> DataFrame:
    """Add the decoded text of each id array. A null array gives an empty string; null and unknown ids are skipped.

    If the tokenizer file defines no decoder, token strings are joined with spaces, as the format specifies. With
    `readable`, the result is instead the normalized text, with a space after each word.
    """

    def make_batch_fn():
        decoder = Decoder(vocabulary, readable)
        return each(
            lambda token_ids: (decoder.feed(token_ids or ()) + decoder.finish(),)
        )

    return with_computed_columns(
        rows, F.array_compact(ids), f"`{into}` string", make_batch_fn
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `token_ids` and `decoded`. Equivalent to `encode` followed by `decode`, but in a single pass."""
    lookahead = sufficient_lookahead(vocabulary)

    def make_batch_fn():
        encoder = Encoder(vocabulary, lookahead)
        decoder = Decoder(vocabulary)

        def collect_ids_and_text(
            chunks: Iterable[np.ndarray],
        ) -> tuple[np.ndarray, str]:
            id_chunks, text_chunks = zip(
                *((chunk, decoder.feed(chunk)) for chunk in chunks)
            )
            return np.concatenate(id_chunks), "".join(text_chunks) + decoder.finish()

        return lambda texts: map(collect_ids_and_text, encoder.streams(texts))

    return with_computed_columns(
        docs, sanitize_text(text), "token_ids array<int>, decoded string", make_batch_fn
    )


def token_lengths(vocabulary: Vocabulary) -> dict[int, int]:
    """Return each token's length in bytes. Every merge must create a new token from previously defined ones."""
    lengths = dict.fromkeys(vocabulary.inner_ids + vocabulary.final_ids, 1)
    for left, right, merged in vocabulary.merges:
        if left not in lengths or right not in lengths or merged in lengths:
            raise ValueError(
                f"no lookahead is known: the merge into {vocabulary.spellings[merged]} is out of order"
            )
        lengths[merged] = lengths[left] + lengths[right]
    return lengths


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Return a lookahead, in bytes, after which a token can no longer change.

    Consider encoding a prefix and the whole word in lockstep, rank by rank. The encodings agree up to a boundary,
    initially before the prefix's last byte. A merge can shift the boundary left by the length of its left token,
    but only if its right token immediately follows the boundary. `max_shift` tracks how far the boundary can have
    moved when a given token follows it, so its maximum is the length of the longest chain of dependent merges.
    """
    lengths = token_lengths(vocabulary)
    max_shift = defaultdict(int)
    for left, right, merged in vocabulary.merges:
        max_shift[left] = max_shift[merged] = max(
            max_shift[left], max_shift[right] + lengths[left]
        )
    return max(max_shift.values(), default=0) + 1


class Transducer:
    """Incrementally encodes bytes to token ids, one word at a time. Buffers at most twice the lookahead."""

    def __init__(self, vocabulary: Vocabulary, lookahead: int):
        self._vocabulary = vocabulary
        self._lookahead = lookahead
        self._lengths = token_lengths(vocabulary)
        self._window = lookahead + max(lookahead, *self._lengths.values())
        self._lanes = _BatchMerger(vocabulary)
        self.pending = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the current word and return the tokens that have become stable."""
        data = self.pending + data
        offset = 0
        stable_tokens = []
        while len(data) - offset >= self._window:
            stable_end = offset + self._window - self._lookahead
            for token in self._merged(data[offset : offset + self._window], ends=False):
                if offset + self._lengths[token] > stable_end:
                    break
                stable_tokens.append(token)
                offset += self._lengths[token]
        self.pending = data[offset:]
        return stable_tokens

    def finish(self, data: bytes = b"") -> list[int]:
        """Consume the word's final bytes and return all of its remaining tokens."""
        stable_tokens = self.feed(data)
        remaining, self.pending = self.pending, b""
        return stable_tokens + self._merged(remaining, ends=True)

    def finish_each(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the result of `finish` for each complete word, packed as 32-bit ids.

        Words shorter than the window emit no tokens until they end, so they can be merged as a vectorized batch.
        """
        packed_ids = self._lanes.merged(
            [word if len(word) < self._window else b"" for word in words]
        )
        return [
            ids or np.array(self.finish(word), np.int32).tobytes()
            for word, ids in zip(words, packed_ids)
        ]

    def _merged(self, window: bytes, ends: bool) -> list[int]:
        merges = self._vocabulary.merges
        get_rank = self._vocabulary.ranks.get
        no_merge_rank = len(merges)
        tokens = self._vocabulary.symbols(window, ends)
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while ranks and (rank := min(ranks)) < no_merge_rank:
            pos = ranks.index(rank)
            merged = tokens[pos] = merges[rank][2]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged, tokens[pos + 1]), no_merge_rank)
        return tokens


class _BatchMerger:
    """Applies vectorized BPE merges to the final windows of many words, with one matrix row per word.

    Each step applies the lowest-ranked merge in every row, shortening all rows by one token. Rows with no merge
    left are removed, and windows whose byte length equals the new matrix width are added.
    """

    def __init__(self, vocabulary: Vocabulary):
        left, right, self._joined = (
            np.array(vocabulary.merges, np.int32).reshape(-1, 3).T
        )
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self._inner, self._final = np.array(
            [vocabulary.inner_ids, vocabulary.final_ids], np.int32
        )

    def merged(self, windows: Sequence[bytes]) -> list[bytes]:
        data = np.frombuffer(b"".join(windows), np.uint8)
        sizes = np.fromiter(map(len, windows), np.int64)
        starts = sizes.cumsum() - sizes
        max_width = sizes.max(initial=1)
        packed_ids = np.full(len(windows), b"", object)
        indices, (tokens, ranks) = np.empty(0, np.int64), self._entering(
            np.empty((0, max_width), np.uint8)
        )
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(sizes == width)
            new_rows = new_indices, *self._entering(
                data[starts[new_indices, None] + np.arange(width)]
            )
            indices, tokens, ranks = map(
                np.concatenate, zip((indices, tokens, ranks), new_rows)
            )
            merge_pos = ranks.argmin(axis=1)
            active = ranks[np.arange(len(merge_pos)), merge_pos] < len(self._pairs)
            packed_ids[indices[~active]] = (
                tokens[~active].view(f"V{4 * width}").ravel().astype(object)
            )
            indices, (tokens, ranks) = indices[active], self._step(
                tokens[active], ranks[active], merge_pos[active]
            )
        return packed_ids.tolist()

    def _entering(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial tokens and adjacent-pair merge ranks for rows of bytes. The last column has no merge."""
        tokens = self._inner[windows]
        ranks = np.full(windows.shape, len(self._pairs), np.int32)
        tokens[:, -1] = self._final[windows[:, -1]]
        ranks[:, :-1] = self._ranks(tokens[:, :-1], tokens[:, 1:])
        return tokens, ranks

    def _step(
        self, tokens: np.ndarray, ranks: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(at))
        shape = (len(at), tokens.shape[1] - 1)
        tokens[rows, at + 1] = self._joined[ranks[rows, at]]
        keep_mask = np.arange(tokens.shape[1]) != at[:, None]
        tokens = tokens[keep_mask].reshape(shape)
        ranks = ranks[keep_mask].reshape(shape)
        for positions in (at - 1, at):
            valid_rows = np.flatnonzero((positions >= 0) & (positions < shape[1] - 1))
            left = positions[valid_rows]
            ranks[valid_rows, left] = self._ranks(
                tokens[valid_rows, left], tokens[valid_rows, left + 1]
            )
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = (
            self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
            if left.size
            else left
        )
        return np.where(ranks < 0, len(self._pairs), ranks).reshape(left.shape)


class Encoder:
    """Streams texts through the splitter and the transducer, caching the token ids of recent words."""

    def __init__(self, vocabulary: Vocabulary, lookahead: int):
        self._splitter = vocabulary.splitter
        # Use two transducers, since a partial word may still be pending when the next whole words are cached.
        self._whole_words = Transducer(vocabulary, lookahead)
        self._cut_words = Transducer(vocabulary, lookahead)
        self._ids, self._remembered_chars = {}, 0

    def stream(self, text: str) -> Iterator[np.ndarray]:
        """Return the text's token ids as an iterator of one or more chunks."""
        return next(self.streams([text]))

    def streams(self, texts: Iterable[str]) -> Iterator[Iterator[np.ndarray]]:
        """Yield the `stream` of each text. Each stream must be consumed before advancing to the next."""
        for _, runs in groupby(self._learned_runs(texts), itemgetter(0)):
            yield chain.from_iterable(self._portions(run) for _, run in runs)

    def _learned_runs(self, texts: Iterable[str]) -> Iterator[tuple[int, Run]]:
        """Yield (text index, run) pairs, buffering them so that their words are encoded and cached in batches."""
        buffered_runs, words = [], []
        for text_index, text in enumerate(texts):
            for run in self._splitter.runs(text) if text else [Run([])]:
                buffered_runs.append((text_index, run))
                words += run.words
                if len(words) + len(buffered_runs) >= _WORDS_AT_ONCE or run.head:
                    self._learn(words)
                    yield from buffered_runs
                    buffered_runs, words = [], []
        self._learn(words)
        yield from buffered_runs

    def _learn(self, words: list[str]) -> None:
        if self._remembered_chars >= _REMEMBERED_CHARS:
            self._ids, self._remembered_chars = {}, 0
        uncached_words = list(set(words).difference(self._ids))
        self._ids.update(
            zip(
                uncached_words,
                self._whole_words.finish_each(list(map(str.encode, uncached_words))),
            )
        )
        self._remembered_chars += sum(map(len, uncached_words))

    def _portions(self, run: Run) -> Iterator[np.ndarray]:
        words, partial_word, special_id = run
        if words and self._cut_words.pending:
            yield np.array(self._cut_words.finish(words.pop(0).encode()), np.int32)
        yield np.frombuffer(b"".join(map(self._ids.__getitem__, words)), np.int32)
        if partial_word:
            yield np.array(self._cut_words.feed(partial_word.encode()), np.int32)
        if special_id is not None:
            yield np.array([special_id], np.int32)


class Decoder:
    """Incrementally decodes token ids to text.

    A token may end in the middle of a character, so the decoder buffers incomplete UTF-8 sequences. It also tracks
    whether any output has been written. Invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        as_text = readable or vocabulary.has_decoder
        self._separator = b"" if as_text else b" "
        pieces = (
            vocabulary.contents
            if as_text
            else [token.encode() for token in vocabulary.spellings]
        )
        # Out-of-range ids are clipped to the empty entries at either end.
        self._bytes = np.array(
            [b"", *(piece and self._separator + piece for piece in pieces), b""], object
        )
        self._unfinished, self._begun = b"", False

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Consume more ids and return the characters that are now complete."""
        data = b"".join(
            self._bytes.take(np.asarray(ids, np.int64) + 1, mode="clip").tolist()
        )
        if data and not self._begun:
            data, self._begun = data.removeprefix(self._separator), True
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remaining, self._unfinished, self._begun = self._unfinished, b"", False
        return remaining.decode(errors="replace")
