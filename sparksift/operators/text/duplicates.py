"""Duplicate text detection: fingerprint matches, near-duplicates and repeated passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksift.functions.analysis import fingerprint, shingles
from sparksift.functions.columns import ColumnLike, inclusive_range
from sparksift.operators.text.texts import Texts
from sparksift.plans.joins import lookup_join, salted_join
from sparksift.plans.partitions import repartition_before_fan_out
from sparksift.plans.projection import union_all, with_once
from sparksift.plans.ranking import with_preceding_aggregates
from sparksift.plans.scratch import materialize

_HASH_KEY_COLUMNS = ["_key0", "_key1"]
_EPSILON = 1e-9
# Factor by which the bucket scan depth grows in each iteration of `first_similar`.
_EXPANSION_FACTOR = 8


def _hash_128(value: ColumnLike) -> list[Column]:
    """Return a 128-bit hash as two columns, making collisions negligible even across trillions of values."""
    return [
        F.xxhash64(F.lit(seed), value).alias(name)
        for seed, name in enumerate(_HASH_KEY_COLUMNS)
    ]


def fingerprint_duplicates(rows: DataFrame, id_column: str, field: str) -> DataFrame:
    """Find groups of two or more texts that are equal ignoring case, accents, punctuation and word order."""
    variants = rows.groupBy(field).agg(
        F.count("*").alias("_rows"), F.min(id_column).alias("_first")
    )
    groups = (
        with_once(variants, {"fingerprint": fingerprint(field)})
        .groupBy("fingerprint")
        .agg(
            F.sum("_rows").alias("doc_count"),
            F.count("*").alias("spellings"),
            F.min("_first").alias("first_id"),
        )
    )
    return groups.filter("fingerprint IS NOT NULL AND doc_count > 1")


def find_repeated_positions(
    texts: Texts, ngram_size: int = 6, within_text: bool = True
) -> DataFrame:
    """Return each text's sorted token positions covered by a repeated n-gram, as `repeated`.

    An n-gram is repeated if it also occurs in a text with a lower id or, with `within_text`, earlier in the same
    text. Texts without repeats are omitted.
    """
    starts = texts.analyzed().select(
        "*",
        F.explode(inclusive_range(0, F.array_size("terms") - ngram_size)).alias("pos"),
    )
    ngrams = materialize(
        starts.select(
            texts.id, "pos", *_hash_128(F.slice("terms", F.col("pos") + 1, ngram_size))
        )
    )
    ngram_stats = ngrams.groupBy(*_HASH_KEY_COLUMNS).agg(
        F.min(texts.id).alias("_origin"), F.count("*").alias("_runs")
    )
    first_seen = ngram_stats.filter("_runs > 1").drop("_runs")
    occurrences = lookup_join(
        ngrams, first_seen, _HASH_KEY_COLUMNS, spread_by=texts.id
    ).repartition(texts.id)

    is_repeat = F.col(texts.id) > F.col("_origin")
    if within_text:
        is_repeat |= (
            F.row_number().over(
                Window.partitionBy(texts.id, *_HASH_KEY_COLUMNS).orderBy("pos")
            )
            > 1
        )
    spans = F.transform(
        F.collect_list("pos"), lambda start: F.sequence(start, start + (ngram_size - 1))
    )
    repeats = occurrences.withColumn("_is_repeat", is_repeat).filter("_is_repeat")
    return repeats.groupBy(texts.id).agg(
        F.sort_array(F.array_distinct(F.flatten(spans))).alias("repeated")
    )


def find_near_duplicate_groups(
    texts: Texts, threshold: float = 0.8, shingle_size: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Find near-duplicates, keeping the output size linear in the number of exact duplicates.

    Texts with the same shingle set form a group, identified by its lowest id. The first DataFrame has each
    text's `group` and the group size, `copies`. The second has every `left_group`, `right_group` pair whose
    `jaccard` similarity is at least `threshold`, with no false negatives.
    """
    members, groups = _group_exact_duplicates(texts, shingle_size)
    return members, _verified(
        _find_candidate_pairs(groups, threshold), groups, threshold
    )


def first_similar(
    texts: Texts, threshold: float = 0.8, shingle_size: int = 3
) -> DataFrame:
    """Return the lowest similar id for each text, with `group` and `copies` as in `find_near_duplicate_groups`.

    Only one match per group is needed, so the cost stays linear in the size of a near-duplicate cluster. Each
    group's signature buckets are scanned in ascending id order, in batches that grow with each iteration. A scan
    stops once the bucket cannot contain a lower id than the best match so far.
    """
    members, groups = _group_exact_duplicates(texts, shingle_size)
    ranked = materialize(
        with_preceding_aggregates(
            _build_prefix_signatures(groups, threshold),
            ["_shingle"],
            ["group"],
            {"place": F.lit(1)},
        )
    )
    postings = ranked.toDF(
        "_shingle", "right_group", "right_size", "right_rest", "right_place"
    )
    probes = ranked.toDF(
        "_shingle", "left_group", "left_size", "left_rest", "left_place"
    ).filter("left_place > 0")
    probes = probes.withColumn("best", F.col("left_group"))
    results = []
    start = 0
    end = 2
    has_lower_id = F.expr("right_group < best")
    while not results or not probes.isEmpty():
        batch = postings.filter(F.col("right_place").between(start, end - 1))
        candidates = lookup_join(
            probes,
            batch,
            ["_shingle"],
            spread_by="left_group",
            where=has_lower_id & _passes_positional_filter(threshold),
        )
        matches = _verified(
            candidates.select("left_group", "right_group").distinct(), groups, threshold
        )
        results.append(
            materialize(
                matches.groupBy("left_group").agg(F.min("right_group").alias("lowest"))
            )
        )

        next_postings = postings.filter(F.col("right_place") == end).select(
            "_shingle", "right_group"
        )
        probes = probes.filter(F.col("left_place") > end).join(
            results[-1], "left_group", "left"
        )
        probes = probes.withColumn("best", F.least("best", "lowest")).drop("lowest")
        probes = materialize(
            lookup_join(
                probes,
                next_postings,
                ["_shingle"],
                "left_semi",
                spread_by="left_group",
                where=has_lower_id,
            )
        )
        start, end = end, end * _EXPANSION_FACTOR
    lowest_ids = (
        union_all(results)
        .groupBy(F.col("left_group").alias("group"))
        .agg(F.min("lowest").alias("lowest"))
    )
    joined = lookup_join(members, lowest_ids, ["group"], "left", spread_by=texts.id)
    return joined.select(
        texts.id,
        "group",
        "copies",
        F.coalesce("lowest", "group").alias("first_similar"),
    )


def _group_exact_duplicates(
    texts: Texts, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    shingle_hashes = F.transform(
        shingles(texts.terms, shingle_size), lambda shingle: F.xxhash64(shingle)
    )
    with_sets = with_once(
        texts.rows, {"_set": F.sort_array(F.array_distinct(shingle_hashes))}
    )
    shingle_sets = materialize(
        with_sets.filter("array_size(_set) > 0").select(
            texts.id, "_set", *_hash_128("_set")
        )
    )
    groups = materialize(
        shingle_sets.groupBy(*_HASH_KEY_COLUMNS).agg(
            F.min(texts.id).alias("group"),
            F.count("*").alias("copies"),
            F.first("_set").alias("_set"),
        )
    )
    return (
        lookup_join(
            shingle_sets.drop("_set"),
            groups.drop("_set"),
            _HASH_KEY_COLUMNS,
            spread_by=texts.id,
        ).drop(*_HASH_KEY_COLUMNS),
        groups,
    )


def _verified(pairs: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    for side, other_side in (("left", "right"), ("right", "left")):
        shingle_sets = groups.selectExpr(f"group AS {side}_group", f"_set AS _{side}")
        pairs = salted_join(
            pairs, shingle_sets, [f"{side}_group"], spread_by=f"{other_side}_group"
        )
    overlaps = with_once(
        pairs, {"_shared": F.array_size(F.array_intersect("_left", "_right"))}
    )
    jaccard = F.expr("_shared / (array_size(_left) + array_size(_right) - _shared)")
    return overlaps.select(
        "left_group", "right_group", jaccard.alias("jaccard")
    ).filter(F.col("jaccard") >= threshold)


def _build_prefix_signatures(groups: DataFrame, threshold: float) -> DataFrame:
    """Build prefix-filter signatures, which overlap for any two similar groups (Bayardo, Ma and Srikant 2007).

    As in MinHash, a signature consists of a set's lowest-ranked shingles. Here they are ordered by frequency across
    sets and then by hash, so boilerplate sorts last and never puts unrelated texts in the same bucket. `rest` is
    the number of shingles remaining in the set, including the current one.
    """
    group_shingles = groups.selectExpr(
        "group", "array_size(_set) AS size", "_set"
    ).selectExpr("group", "size", "explode(_set) AS _shingle")
    shared_shingles = materialize(
        group_shingles.groupBy("_shingle").count().filter("count > 1")
    )
    descending_window = Window.partitionBy("group").orderBy(
        F.desc("count"), F.desc("_shingle")
    )
    return materialize(
        lookup_join(
            group_shingles,
            shared_shingles,
            ["_shingle"],
            spread_by="group",
            counts=shared_shingles,
        )
        .select(
            "_shingle",
            "group",
            "size",
            F.row_number().over(descending_window).alias("rest"),
        )
        .filter(F.col("rest") >= F.col("size") * (threshold - _EPSILON))
    )


def _passes_positional_filter(threshold: float) -> Column:
    """Check that enough shingles remain from the first shared one to reach `threshold` (Xiao et al. 2008)."""
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    return (
        F.least("left_rest", "right_rest")
        >= (F.col("left_size") + F.col("right_size")) * min_overlap_ratio
    )


def _find_candidate_pairs(groups: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of groups with overlapping signatures. A shorter prefix suffices for the smaller set of a pair."""
    signatures = _build_prefix_signatures(groups, threshold)
    larger = signatures.toDF("_shingle", "left_group", "left_size", "left_rest")
    smaller = signatures.filter(
        F.col("rest") >= F.col("size") * (2 * threshold / (1 + threshold) - _EPSILON)
    )
    is_smaller = F.expr(
        "right_size < left_size OR right_size = left_size AND right_group < left_group"
    )
    candidates = lookup_join(
        repartition_before_fan_out(larger, "left_group"),
        smaller.toDF("_shingle", "right_group", "right_size", "right_rest"),
        ["_shingle"],
        spread_by="left_group",
        where=is_smaller & _passes_positional_filter(threshold),
    )
    return candidates.select("left_group", "right_group").distinct()


def find_near_duplicate_pairs(
    texts: Texts, threshold: float = 0.8, shingle_size: int = 3
) -> DataFrame:
    """Return every pair of similar texts (`left_id` < `right_id`) with its `jaccard` similarity.

    Exact duplicates are compared once as a group and expanded into pairs at the end. The output is still quadratic
    in group size, so prefer `find_near_duplicate_groups` for heavily duplicated data.
    """
    members, edges = find_near_duplicate_groups(texts, threshold, shingle_size)
    representatives = members.filter(
        (F.col("copies") > 1) & (F.col(texts.id) == F.col("group"))
    )
    edges = edges.unionByName(
        representatives.selectExpr(
            "group AS left_group", "group AS right_group", "1D AS jaccard"
        )
    )

    def alias_members(side: str) -> DataFrame:
        return members.select(
            F.col(texts.id).alias(f"_{side}"), F.col("group").alias(f"{side}_group")
        )

    left_expanded = lookup_join(
        alias_members("left"), edges, ["left_group"], spread_by="_left"
    )
    is_unique_pair = F.expr("left_group != right_group OR _left < _right")
    pairs = lookup_join(
        repartition_before_fan_out(left_expanded, "_left"),
        alias_members("right"),
        ["right_group"],
        spread_by="_left",
        where=is_unique_pair,
    )
    return pairs.selectExpr(
        "least(_left, _right) AS left_id",
        "greatest(_left, _right) AS right_id",
        "jaccard",
    )
