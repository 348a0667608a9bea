"""Exact top-k search by inner product on a bit-sliced index.

Each bit of each quantized component is stored as a bitmap over a block of rows. A query's scores for the whole
block are summed with bitmap adders, 64 rows per machine word, and the top rows are found by scanning the sum's bit
slices from most to least significant (Rinfret, O'Neil and O'Neil 2001, "Bit-Sliced Index Arithmetic").

Rows and queries are both partitioned into blocks of bounded size, and Spark assigns each pair of blocks to a task.
Neither side is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.plans.partitions import get_shuffle_partition_count
from sparksift.plans.ranking import top_rows
from sparksift.plans.scratch import materialize

# Below this squared norm, the inner product of any two vectors fits in a long.
_MAX_SQUARED_LENGTH = 9e18
# Queries are scored in groups whose bitmaps total this many words, sized for the CPU cache.
_WORDS_AT_ONCE = 1024
_CELLS_PER_TASK = 8


def quantize_vectors(
    vectors: DataFrame, scale: int = 256, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return the `id` and integer `components`, floor(scale * x), of each valid vector.

    Drops rows with a null id or vector, a null or non-finite component, or a norm large enough that a score could
    overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    rows = vectors.select(
        F.col(id).cast("long").alias("id"), scaled.alias("scaled")
    ).filter("id IS NOT NULL")
    # Any null makes this sum null, and NaN compares as greater than every number.
    squared_norm = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid_rows = rows.filter(squared_norm < _MAX_SQUARED_LENGTH)
    return valid_rows.groupBy("id").agg(
        F.min(F.transform("scaled", lambda x: F.floor(x))).alias("components")
    )


def build_index(rows: DataFrame, rows_per_block: int = 32_768) -> DataFrame:
    """Build a bit-sliced index from `quantize_vectors` output, with one row per block. It can be saved and reused."""
    num_blocks = max(1, math.ceil(rows.count() / rows_per_block))
    schema = (
        "block long, ids array<long>, floors array<long>, depth long, bitmaps binary"
    )
    return (
        rows.withColumn("block", _assign_block("id", num_blocks))
        .groupBy("block")
        .applyInArrow(_slice_block, schema)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, queries_per_block: int = 4096
) -> DataFrame:
    """Return the top `k` rows by inner product for each query, as `query_id`, `rank`, `id` and `score`.

    `queries` is the output of `quantize_vectors`. Ties are broken by lowest id. A query never matches the row with
    its own id, and returns all other rows if there are fewer than `k`. If two vectors differ in dimension, the
    shorter one is zero-padded.
    """
    index, num_partitions = materialize(index), get_shuffle_partition_count(
        index.sparkSession
    )
    num_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    num_cores = index.sparkSession.sparkContext.defaultParallelism
    num_batches = max(
        math.ceil(queries.count() / queries_per_block),
        math.ceil(2 * num_cores / num_blocks),
    )

    def replicate_and_group(df: DataFrame, key_col: str, num_copies: int):
        replicated = df.withColumn(
            key_col, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_copies - 1)))
        )
        cells = replicated.repartition(
            max(num_partitions, num_blocks * num_batches // _CELLS_PER_TASK),
            "block",
            "batch",
        )
        return cells.groupBy("block", "batch")

    query_groups = replicate_and_group(
        queries.withColumn("batch", _assign_block("id", num_batches)),
        "block",
        num_blocks,
    )
    candidates = query_groups.cogroup(
        replicate_and_group(index, "batch", num_batches)
    ).applyInArrow(
        lambda batch, block: _search_block(batch, block, k),
        "query_id long, id long, score long",
    )
    return top_rows(candidates, [F.desc("score"), "id"], k, by=["query_id"]).select(
        "query_id", "rank", "id", "score"
    )


def _assign_block(id: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(id), F.lit(num_blocks))


def _to_padded_matrix(lists: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        "<u8"
    )


def _slice_block(rows: pa.Table) -> pa.Table:
    """Bit-slice a block of rows in id order, subtracting each component's minimum so no value is negative."""
    rows = rows.sort_by("id")
    values = _to_padded_matrix(rows["components"])
    minimums = values.min(axis=0)
    deltas = (values - minimums).T
    depth = max(1, int(deltas.max()).bit_length())
    bitmaps = np.stack([_pack_bitmaps(deltas >> bit & 1 == 1) for bit in range(depth)])
    block = {
        "ids": rows["id"].to_numpy(),
        "floors": minimums,
        "depth": depth,
        "bitmaps": bitmaps.tobytes(),
    }
    return pa.Table.from_pylist([{"block": rows["block"][0].as_py(), **block}])


def _search_block(queries: pa.Table, block_table: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(block_table):
        block = _Block.read(block_table)
        ids = queries["id"].to_numpy()
        weights = _to_padded_matrix(queries["components"], len(block.floors))
        step = max(1, _WORDS_AT_ONCE // block.planes.shape[-1])
        for start in range(0, len(ids), step):
            results.append(
                block.best(
                    ids[start : start + step],
                    weights[start : start + step, : len(block.floors)],
                    k,
                )
            )
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


@dataclass(frozen=True)
class _Block:
    ids: np.ndarray
    floors: np.ndarray
    # For each bit: the bitmap of each component, then their complements, then an empty bitmap.
    planes: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> _Block:
        ids, floors = (
            pc.list_flatten(table[name]).to_numpy() for name in ("ids", "floors")
        )
        words = np.frombuffer(table["bitmaps"][0].as_py(), "<u8").reshape(
            table["depth"][0].as_py(), len(floors), -1
        )
        return cls(
            ids,
            floors,
            np.concatenate([words, ~words, np.zeros_like(words[:, :1])], axis=1),
        )

    def best(self, query_ids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top `k` matches as a (3, n) array of query ids, row ids and scores."""
        sums = self._weighted_sums(weights)
        query_idx, row_idx = _top_k_rows(
            sums, _pack_bitmaps(self.ids != query_ids[:, None]), k
        )
        bits = sums[:64, query_idx, row_idx // 64] >> (row_idx % 64).astype(
            np.uint64
        ) & np.uint64(1)
        # Intermediate values may overflow and wrap around, but the final score fits in 64 bits.
        raw_scores = (
            (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
            .sum(axis=0)
            .view(np.int64)
        )
        offsets = weights @ self.floors + np.minimum(weights, 0).sum(axis=1) * (
            (1 << len(self.planes)) - 1
        )
        return np.stack(
            [query_ids[query_idx], self.ids[row_idx], raw_scores + offsets[query_idx]]
        )

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute each query's scores, minus a constant offset, as bitmaps indexed by (bit, query, word).

        Uses shift-and-add multiplication: each set bit of a weight adds the component's slices, shifted by that
        bit's position. Negative weights add the complemented slices instead.
        """
        depth, num_planes, num_words = self.planes.shape
        plane_idx = np.arange(weights.shape[1]) + weights.shape[1] * (weights < 0)
        terms = []
        for shift in range(int(np.abs(weights).max()).bit_length()):
            is_set = np.abs(weights) >> shift & 1 == 1
            terms.append(
                np.sort(np.where(is_set, plane_idx, num_planes - 1))[
                    :, : is_set.sum(axis=1).max()
                ].T
            )

        sums = []
        carries = [np.zeros((1, len(weights), num_words), np.uint64)]
        while carries or len(sums) < depth + len(terms) - 1:
            bit = len(sums)
            shifted = [
                self.planes[bit - shift][term]
                for shift, term in enumerate(terms)
                if 0 <= bit - shift < depth
            ]
            total, carries = _add_bitmaps(np.concatenate(carries + shifted))
            sums.append(total)
        return np.stack(sums)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of the same bit position with full adders, returning the sum bitmap and stacks of carry bitmaps."""
    carries = []
    while len(bitmaps) > 2:
        num_adders = len(bitmaps) // 3
        a = bitmaps[:num_adders]
        b = bitmaps[num_adders : 2 * num_adders]
        c = bitmaps[2 * num_adders : 3 * num_adders]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        bitmaps = bitmaps[2 * num_adders :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def _top_k_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's `k` largest sums.

    Slices are scanned from the most significant bit. `selected` holds rows known to be in the top k, and `tied`
    holds rows that match the k-th score so far. Rows still tied after the last slice have exactly the k-th score
    and fill the remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in sums[::-1]:
        tentative = selected | tied & bitmap
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)

    remaining_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    selected_idx = _set_bit_indices(selected)
    tied_idx = _set_bit_indices(tied)
    tie_rank = np.arange(tied_idx.shape[1]) - np.searchsorted(tied_idx[0], tied_idx[0])
    return tuple(
        np.concatenate(
            [selected_idx, tied_idx[:, tie_rank < remaining_slots[tied_idx[0]]]], axis=1
        )
    )


def _set_bit_indices(bitmaps: np.ndarray) -> np.ndarray:
    """Return the bitmap index and bit position of every set bit as a sorted (2, n) array."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    hit, bit = np.nonzero(
        bitmaps[bitmap_idx, word_idx][:, None] >> np.arange(64, dtype=np.uint64)
        & np.uint64(1)
    )
    return np.stack([bitmap_idx[hit], word_idx[hit] * 64 + bit])
