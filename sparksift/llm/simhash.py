"""Near-duplicate detection with SimHash fingerprints, using the codewords of a covering code as join keys.

The join keys (anchors) are the codewords of a Hamming code, so every fingerprint is within one bit of its nearest
anchor. Two fingerprints within Hamming distance t are both within 1 + t bits of the first one's nearest anchor.
Fingerprints are therefore bucketed by nearest anchor, and each one probes the buckets of all anchors within 1 + t
bits (Afrati, Das Sarma, Menestrina, Parameswaran and Ullman 2012, "Fuzzy Joins Using MapReduce"). The join has no
false negatives.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksift.functions.columns import sum_of
from sparksift.llm.components import find_connected_components
from sparksift.llm.rows import (
    each,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from sparksift.plans.joins import lookup_join
from sparksift.plans.partitions import repartition_before_fan_out
from sparksift.plans.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_COVERING_RADIUS = 1


def with_fingerprint(
    docs: DataFrame,
    shingle_words: int = 3,
    text: str = "text",
    into: str = "fingerprint",
) -> DataFrame:
    """Add the 64-bit SimHash of each text, as a signed long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each shingle of `shingle_words` words is hashed
    with XXH64, including duplicates; a shorter text forms a single shingle. A bit is set if it is set in more than
    half of the hashes, so ties give 0. Null texts and texts without words have fingerprint 0.
    """

    def make_batch_fn():
        return each(lambda data: (fingerprint(data, shingle_words),))

    return with_computed_columns(
        docs, sanitize_text(text).cast("binary"), f"`{into}` long", make_batch_fn
    )


def fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


@dataclass(frozen=True)
class HammingCode:
    """A perfect code of covering radius 1 on the lowest `2 ** checks - 1` bits of a fingerprint.

    Bit positions are 1-based. A word's syndrome is the XOR of the positions of its set bits. Anchors (codewords)
    have syndrome 0.
    """

    checks: int

    @property
    def length(self) -> int:
        return (1 << self.checks) - 1

    def anchors_within(self, fingerprints: DataFrame, radius: int) -> DataFrame:
        """Pair each `fingerprint` with every `anchor` within Hamming distance `radius`."""
        word = F.col("fingerprint").bitwiseAND((1 << self.length) - 1)
        # Use a single JSON literal, since thousands of separate literals would slow down query planning.
        masks = F.from_json(
            F.lit(str(self._flips_by_syndrome(radius))), "array<array<long>>"
        )
        exploded = fingerprints.select(
            "fingerprint", F.explode(F.get(masks, self._syndrome(word))).alias("flips")
        )
        return exploded.select(
            "fingerprint", word.bitwiseXOR(F.col("flips")).alias("anchor")
        )

    def _syndrome(self, word: Column) -> Column:
        positions = range(1, self.length + 1)
        masks = [
            _bitmask(pos for pos in positions if pos >> check & 1)
            for check in range(self.checks)
        ]
        return sum_of(
            F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << check)
            for check, mask in enumerate(masks)
        )

    def _flips_by_syndrome(self, radius: int) -> list[list[int]]:
        masks: list[list[int]] = [[] for _ in range(self.length + 1)]
        for weight in range(radius + 1):
            for positions in combinations(range(1, self.length + 1), weight):
                masks[reduce(operator.xor, positions, 0)].append(_bitmask(positions))
        return masks


def _bitmask(positions) -> int:
    return sum(1 << (pos - 1) for pos in positions)


# At Hamming distance 2, a fingerprint probes 156 of the short code's 67 million buckets, or 652 of the long
# code's. A bucket of the long code holds at most 128 fingerprints, regardless of the corpus.
SHORT_CODE = HammingCode(5)
LONG_CODE = HammingCode(6)


def find_fingerprint_pairs(
    fingerprints: DataFrame, max_bits: int = 2, max_bucket_size: int = 1024
) -> DataFrame:
    """Return each pair `low` < `high` of distinct `fingerprint` values within Hamming distance `max_bits` once.

    The short code is used unless one of its buckets would hold more than `max_bucket_size` fingerprints. This
    bounds the comparisons per probe; both codes produce the same pairs.
    """
    bucket_sizes = (
        SHORT_CODE.anchors_within(fingerprints, _COVERING_RADIUS)
        .groupBy("anchor")
        .count()
    )
    code = (
        LONG_CODE
        if (bucket_sizes.agg(F.max("count")).first()[0] or 0) > max_bucket_size
        else SHORT_CODE
    )
    buckets = code.anchors_within(fingerprints, _COVERING_RADIUS).toDF("low", "anchor")
    probes = code.anchors_within(
        repartition_before_fan_out(fingerprints, "fingerprint"),
        _COVERING_RADIUS + max_bits,
    )
    candidate_pairs = probes.toDF("high", "anchor").join(
        buckets.hint("shuffle_hash"), "anchor"
    )
    return candidate_pairs.filter(
        f"low < high AND bit_count(low ^ high) <= {max_bits}"
    ).select("low", "high")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, its `fingerprint`, and the minimum id in its connected component as `component_id`.

    Fingerprints are deduplicated before comparison, so exact duplicates add no comparison cost. All null texts and
    texts without words form one group. Rows with a null id are grouped too, but never supply the `component_id`.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    fingerprints = materialize(with_fingerprint(texts, shingle_words).drop("text"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("rows")
        )
    )
    roots = find_connected_components(
        find_fingerprint_pairs(distinct.select("fingerprint"), max_bits)
    ).toDF("fingerprint", "root")

    members = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    groups = (
        members.groupBy("root")
        .agg(F.min("id").alias("least_id"), F.sum("rows").alias("size"))
        .filter("size > 1")
    )
    component_ids = lookup_join(
        members, groups, ["root"], spread_by="fingerprint"
    ).select("fingerprint", "least_id")
    return lookup_join(
        fingerprints, component_ids, ["fingerprint"], "left", spread_by="id"
    ).select(
        F.col("id").alias(id),
        "fingerprint",
        F.coalesce("least_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each group, deduplicating rows that share that id.

    Rows with a null id cannot be identified as duplicates, so they are all kept.
    """
    groups = group_near_duplicates(
        docs.select(id, text).toDF("id", "text"), shingle_words, max_bits, "id"
    )
    canonical_ids = groups.filter("id = component_id").select(F.col("id").alias(id))
    rank_col = unique_column_name(docs, "_copy")
    ranked = docs.filter(F.isnotnull(id)).withColumn(
        rank_col, F.row_number().over(Window.partitionBy(id).orderBy(text))
    )
    deduplicated = (
        ranked.filter(F.col(rank_col) == 1)
        .drop(rank_col)
        .join(canonical_ids.hint("merge"), id, "left_semi")
    )
    return docs.filter(F.isnull(id)).unionByName(deduplicated)
