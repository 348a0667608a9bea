"""Language identification using naive Bayes over byte trigrams (based on Cavnar and Trenkle 1994).

Trigrams are hashed into a fixed number of buckets, so profile size is independent of the amount of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LANGUAGES = 256
_HASH_BITS = 16
_HASH_BUCKETS = 1 << _HASH_BITS
# Log probabilities are stored as fixed-point integers so that identical texts get exactly the same sums.
_FIXED_POINT_SCALE = 1000
# Trigram extraction uses many times the memory of its input, so text is processed in blocks of this size.
_BLOCK_BYTES = 1 << 20


def _blocks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array, bool]]:
    """Split texts into blocks of about `_BLOCK_BYTES` without copying the text data.

    Yields each block's row slice, its text fragments, and whether the last text continues in the next block.
    A text that spans blocks is split on a character boundary.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    start, stop = int(offsets[0]), int(offsets[-1])
    while start < stop:
        end = min(start + _BLOCK_BYTES, stop)
        # Advance past UTF-8 continuation bytes (10xxxxxx) to avoid splitting a character.
        while end < stop and data[end] & 0xC0 == 0x80:
            end += 1
        start_row = offsets.searchsorted(start, "right") - 1
        end_row = offsets.searchsorted(end)
        block_offsets = pa.py_buffer(
            offsets[start_row : end_row + 1].clip(start, end) - start
        )
        fragments = pa.LargeStringArray.from_buffers(
            end_row - start_row, block_offsets, data[start:end]
        )
        yield slice(start_row, end_row), fragments, bool(end < offsets[end_row])
        start = end


def _iter_trigram_buckets(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each block's row slice, a flat array of its trigram hash buckets, and each row's start offset.

    Texts are lowercased and non-letters are treated as spaces. Trigrams centred on a space map to an extra,
    unused bucket: they carry little signal and include those that would span two adjacent texts.
    """
    space = pa.scalar(" ", pa.large_string())
    empty_string = pa.scalar("", pa.large_string())
    letters = np.zeros(2, np.uint32)
    for row_slice, fragments, ends_mid_text in _blocks(texts):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(pc.utf8_upper(fragments)), r"[^\pL\x00-\x7f]", " "
        )
        padded = pc.binary_join_element_wise(
            pc.replace_substring(normalized, "ß", "ss"), space, empty_string
        )
        offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
        codes = np.frombuffer(
            padded.buffers()[2], np.uint8, offsets[-1] - ends_mid_text
        )
        is_letter = (codes >= 128) | ((codes >= ord("a")) & (codes <= ord("z")))
        # To preserve trigrams across blocks, a split text gets no trailing space and the last two bytes carry over.
        letters = np.concatenate([letters[-2:], codes * is_letter])
        trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        buckets = np.where(
            letters[1:-1] > 0,
            trigrams * np.uint32(2654435761) >> (32 - _HASH_BITS),
            _HASH_BUCKETS,
        )
        yield row_slice, buckets, offsets[:-1]


def train_language_profiles(
    rows: DataFrame, text_column: str, label_column: str
) -> DataFrame:
    """Build profiles from labelled texts: a trigram `count` per `language` and hash bucket (`slot`)."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch[label_column].unique():
                counts = np.zeros(_HASH_BUCKETS, np.int64)
                for _, buckets, _ in _iter_trigram_buckets(
                    batch[text_column].filter(pc.equal(batch[label_column], language))
                ):
                    counts += np.bincount(buckets, minlength=_HASH_BUCKETS)[
                        :_HASH_BUCKETS
                    ]
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(nonzero)),
                        "slot": nonzero,
                        "count": counts[nonzero],
                    }
                )

    partial_counts = (
        rows.select(text_column, label_column)
        .dropna()
        .mapInArrow(count_trigrams, "language string, slot long, count long")
    )
    return partial_counts.groupBy("language", "slot").agg(F.sum("count").alias("count"))


def identify_language(
    rows: DataFrame, text_column: str, profiles: DataFrame
) -> DataFrame:
    """Add `language` and `confidence` (0 to 1) to a batch or streaming DataFrame; null for texts without letters."""
    languages = [
        row.language
        for row in profiles.select("language")
        .distinct()
        .orderBy("language")
        .take(MAX_LANGUAGES + 1)
    ]
    if not 0 < len(languages) <= MAX_LANGUAGES:
        raise ValueError(f"profiles must cover 1 to {MAX_LANGUAGES} languages")
    table = profiles.toArrow()
    counts = np.zeros((len(languages), _HASH_BUCKETS + 1))
    counts[
        pc.index_in(table["language"], pa.array(languages)).to_numpy(),
        table["slot"].to_numpy(),
    ] = table["count"]
    # Smooth each profile toward the mean of all profiles so that an unseen trigram does not rule out a language.
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = 0.99 * frequencies + 0.01 * frequencies.mean(axis=0) + 1e-12
    weights = rows.sparkSession.sparkContext.broadcast(
        np.rint(np.log(smoothed) * _FIXED_POINT_SCALE).astype(np.int16)
    )

    @F.arrow_udf("language string, confidence double")
    def classify(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(languages), len(texts)), np.int64)
        for row_slice, buckets, offsets in _iter_trigram_buckets(texts):
            log_likelihoods[:, row_slice] += [
                np.add.reduceat(profile[buckets], offsets, dtype=np.int64)
                for profile in weights.value
            ]
        # Each letter appears in three trigrams, so divide by 3 to avoid overcounting it.
        confidence = 1 / np.exp(
            (log_likelihoods - log_likelihoods.max(axis=0)) / (3 * _FIXED_POINT_SCALE)
        ).sum(axis=0)
        predicted = pa.array(languages).take(log_likelihoods.argmax(axis=0))
        return pa.StructArray.from_arrays(
            [predicted, pa.array(confidence)], ["language", "confidence"]
        )

    classified = rows.withColumn(
        "_found", F.when(F.col(text_column).rlike(r"\p{L}"), classify(text_column))
    )
    return classified.select(*rows.columns, "_found.*")
