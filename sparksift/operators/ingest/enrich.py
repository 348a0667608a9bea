"""Enrich rows from lookup tables by exact key, CIDR block, regex pattern or location.

Every enrichment preserves the row count. Expensive ones are computed once per distinct value and joined back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions import geo, ip, shapes
from sparksift.functions.columns import inclusive_range, record
from sparksift.operators.search.expansion import join_on_prefix
from sparksift.plans.joins import join_on, lookup_join
from sparksift.plans.projection import with_once
from sparksift.plans.ranking import top_rows
from sparksift.plans.scratch import checkpointed, materialize
from sparksift.sources.store import Store

MAX_MATCHES = 128
RULES_PER_PAGE = 200
HEADERS_PER_BLOCK = 500
# Never-matching alternatives that add a capture group. The newline ends any trailing comment in the pattern.
_FALLBACK_GROUP = "|(?!)\n|(?!)()"
_CLIENT_SCHEMA = "struct<rule_id:long,family:string,major:string>"
# The finest grid for zones has cells of 360 / 2^24 degrees, a few metres.
_MAX_GRID_LEVEL = 24


def build_lookup(
    source: DataFrame,
    match_field: str,
    fields: Sequence[str],
    destination: str,
    max_matches: int = 1,
) -> DataFrame:
    """Write and return a lookup table of `key` and `matches`, overwriting any existing table.

    The matches are structs of `fields` from the first `max_matches` rows per key, ordered by those fields.
    """
    if missing := sorted({match_field, *fields} - set(source.columns)):
        raise ValueError(f"the lookup source lacks {missing}")
    if not 1 <= max_matches <= MAX_MATCHES:
        raise ValueError(f"max_matches must be from 1 to {MAX_MATCHES}")
    keyed = source.select(
        F.col(match_field).alias("key"), F.struct(*fields).alias("_match")
    ).dropna(subset="key")
    top_matches = top_rows(keyed, ["_match"], max_matches, ["key"])
    lookup = top_matches.groupBy("key").agg(
        F.sort_array(F.collect_list("_match")).alias("matches")
    )
    return Store(source.sparkSession, destination).save(
        "lookup", lookup, match_field=match_field
    )


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read("lookup")


def enrich_match(
    rows: DataFrame, id_column: str, field: str, lookup: DataFrame
) -> DataFrame:
    """Add `matches` from a `build_lookup` table by exact match on `field`. Unmatched rows get null."""
    return lookup_join(
        rows,
        lookup.withColumnRenamed("key", field),
        [field],
        "left",
        spread_by=id_column,
    )


def enrich_match_by_id(
    rows: DataFrame, id_column: str, field: str, lookup: DataFrame
) -> DataFrame:
    """Apply `enrich_match` to wide rows that are persisted and partitioned by a unique id.

    Avoids shuffling the wide rows: only ids and join keys are shuffled, and only matches are joined back.
    """
    join_keys = rows.select(id_column, field).filter(F.isnotnull(field))
    matches = materialize(
        enrich_match(join_keys, id_column, field, lookup)
        .drop(field)
        .filter(F.isnotnull("matches"))
    )
    # A null-safe join cannot reuse the partitioning, so handle the null-id row (at most one) separately.
    null_id_matches = matches.filter(F.isnull(id_column)).select("matches").scalar()
    joined = join_on(rows, matches.hint("merge"), [id_column], "left")
    return joined.withColumn(
        "matches",
        F.when(F.isnull(id_column), null_id_matches).otherwise(F.col("matches")),
    )


def locate_addresses(
    addresses: DataFrame, field: str, networks: DataFrame
) -> DataFrame:
    """Return each distinct address within a CIDR block, with its longest-prefix match as the struct `network`.

    `networks` must have a `cidr` column; its first other column breaks ties between equal blocks. Blocks are
    expanded to address key prefixes, which turns the range join into an equi-join.
    """
    detail_columns = [name for name in networks.columns if name != "cidr"]
    parsed = with_once(
        networks,
        {
            "_key": ip.address_key(F.substring_index("cidr", "/", 1)),
            "_bits": ip.prefix_length("cidr"),
        },
    )
    blocks = parsed.select(
        F.explode(ip.network_prefixes("_key", "_bits")).alias("prefix"),
        record(width=-F.col("_bits"), network=F.struct(*detail_columns)).alias(
            "_block"
        ),
    )
    keyed = with_once(
        addresses.select(field).distinct(), {"_key": ip.address_key(field)}
    )
    return (
        join_on_prefix(keyed, "_key", blocks, field)
        .groupBy(field)
        .agg(F.min("_block")["network"].alias("network"))
    )


def enrich_ip(
    rows: DataFrame, id_column: str, field: str, networks: DataFrame
) -> DataFrame:
    """Add the `network` struct matched by `locate_addresses`."""
    counts = materialize(rows.groupBy(field).count())
    matches = locate_addresses(counts, field, networks)
    return lookup_join(
        rows, matches, [field], "left", spread_by=id_column, counts=counts
    )


def enrich_user_agent(
    rows: DataFrame, id_column: str, field: str, rules: DataFrame
) -> DataFrame:
    """Add `rule_id`, `family` and `major` from the first rule whose pattern is found in the User-Agent header.

    `rules` has `rule_id`, `pattern` and `family`. The first capture group is the major version, and invalid
    patterns match nothing. Blocks of distinct headers are cross-joined with pages of rules, so each pattern is
    compiled once per block and neither side has to fit on one machine.
    """
    counts = materialize(rows.groupBy(field).count())
    valid_rules = checkpointed(_filter_valid_rules(rules))
    block_count = counts.count() // HEADERS_PER_BLOCK + 1
    page_count = valid_rules.count() // RULES_PER_PAGE + 1
    header_blocks = (
        counts.groupBy(F.pmod(F.xxhash64(field), F.lit(block_count)).alias("_block"))
        .agg(F.collect_list(field).alias("headers"))
        .withColumn("_page", F.explode(inclusive_range(0, page_count - 1)))
    )
    rule_pages = valid_rules.groupBy(
        F.pmod(F.hash("rule_id"), F.lit(page_count)).alias("_page")
    ).agg(F.sort_array(F.collect_list(F.struct(*valid_rules.columns))).alias("rules"))
    pairs = lookup_join(header_blocks, rule_pages, ["_page"], spread_by="_block")
    matches = pairs.select(
        F.inline(_first_matches(F.col("headers"), F.col("rules")))
    ).filter("client IS NOT NULL")
    clients = matches.groupBy(F.col("header").alias(field)).agg(
        F.min("client").alias("_client")
    )
    default_client = F.when(
        F.isnotnull(field),
        F.struct(F.lit(None), F.lit("Other"), F.lit(None)).cast(_CLIENT_SCHEMA),
    )
    joined = lookup_join(
        rows, clients, [field], "left", spread_by=id_column, counts=counts
    )
    return joined.withColumn("_client", F.coalesce("_client", default_client)).select(
        *rows.columns, "_client.*"
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Keep rules whose pattern compiles, adding an equivalent `grouped` pattern with at least one capture group."""

    def try_compile(pattern: Column) -> Column:
        return F.try_reflect(
            F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
        )

    valid_rules = rules.select(
        "rule_id", try_compile(F.col("pattern")).alias("pattern"), "family"
    ).dropna(subset="pattern")
    terminated_pattern = F.coalesce(
        try_compile(F.concat("pattern", F.lit(r"\E"))), "pattern"
    )
    return valid_rules.withColumn(
        "grouped", F.concat(terminated_pattern, F.lit(_FALLBACK_GROUP))
    )


def _first_matches(headers: Column, rules: Column) -> Column:
    """Pair each `header` with the `client` from its first matching rule. Each rule scans all headers in turn."""

    def apply_rule(entry: Column, rule: Column) -> Column:
        major = F.call_function("regexp_extract", entry.header, rule.grouped, F.lit(1))
        client = F.struct(rule.rule_id, rule.family, F.when(major != "", major)).cast(
            _CLIENT_SCHEMA
        )
        matched = F.when(F.regexp_instr(entry.header, rule.pattern) > 0, client)
        return record(header=entry.header, client=F.coalesce(entry.client, matched))

    unmatched = F.transform(
        headers,
        lambda header: record(header=header, client=F.lit(None).cast(_CLIENT_SCHEMA)),
    )
    return F.aggregate(
        rules,
        unmatched,
        lambda acc, rule: F.transform(acc, lambda entry: apply_rule(entry, rule)),
    )


def join_points_to_zones(
    points: DataFrame, field: str, zones: DataFrame, detail_columns: Sequence[str]
) -> DataFrame:
    """Return one row per distinct point and containing zone, with `detail_columns` as the struct `zone`.

    A zone's `kind` is 'polygon', with `rings` (the exterior ring, then holes), or 'circle', with `center` and
    `radius_m`. Each zone is indexed at the grid level whose cells are about a quarter of its extent, so it covers
    few cells regardless of size. Points are joined on their cell at each level in use, then tested for exact
    containment.
    """
    geometries = checkpointed(_prepare_zone_geometry(zones, detail_columns))
    lat, lon = geo.coordinates(field)
    bbox, level = F.col("_box"), F.col("_level")

    def to_cell(degrees: Column) -> Column:
        return F.floor(degrees / 360 * F.pow(2, level))

    def wrap_cell(cell_x: Column) -> Column:
        return F.pmod(cell_x, F.pow(2, level).cast("long"))

    x_cells = F.array_distinct(
        F.transform(
            F.sequence(to_cell(bbox["left"]), to_cell(bbox["right"])), wrap_cell
        )
    )
    zone_cells = geometries.withColumn("_x", F.explode(x_cells)).withColumn(
        "_y", F.explode(F.sequence(to_cell(bbox["bottom"]), to_cell(bbox["top"])))
    )
    point_cells = (
        points.select(field)
        .filter(geo.is_complete(field))
        .distinct()
        .withColumn("_levels", geometries.agg(F.collect_set(level)).scalar())
        .select(field, F.explode("_levels").alias("_level"))
        .withColumns({"_x": wrap_cell(to_cell(lon)), "_y": to_cell(lat)})
    )
    in_polygon = lon.between(bbox["left"], bbox["right"]) & shapes.in_polygon(
        field, "_outline", "_holes"
    )
    in_circle = geo.distance_m(field, "center") <= F.col("radius_m")
    in_zone = lat.between(bbox["bottom"], bbox["top"]) & F.when(
        F.isnull("_outline"), in_circle
    ).otherwise(in_polygon)
    return lookup_join(
        point_cells, zone_cells, ["_level", "_x", "_y"], spread_by=field, where=in_zone
    ).select(field, "zone")


def _prepare_zone_geometry(
    zones: DataFrame, detail_columns: Sequence[str]
) -> DataFrame:
    """Keep zones with complete geometry and compute their edges, bounding box and grid level."""
    rings, (lat, lon) = F.col("rings"), geo.coordinates("center")
    is_polygon = (
        (F.col("kind") == "polygon")
        & (F.array_size(rings) > 0)
        & F.forall(rings, shapes.is_ring)
    )
    is_circle = (
        (F.col("kind") == "circle")
        & geo.is_complete("center")
        & (F.col("radius_m") >= 0)
    )

    angle = F.least(F.col("radius_m") / geo.EARTH_RADIUS_M + 1e-9, F.lit(math.pi))
    lat_delta = F.degrees(angle)
    lon_delta = F.when(
        F.abs(lat) + lat_delta < 90,
        F.degrees(F.asin(F.sin(angle) / F.cos(F.radians(lat)))),
    ).otherwise(180.0)
    circle_bbox = record(
        left=lon - lon_delta,
        right=lon + lon_delta,
        bottom=lat - lat_delta,
        top=lat + lat_delta,
    )

    def get_grid_level(bbox: Column) -> Column:
        extent = F.greatest(
            bbox["right"] - bbox["left"], bbox["top"] - bbox["bottom"], F.lit(1e-9)
        )
        return F.least(F.floor(F.log2(4 * 360 / extent)), F.lit(_MAX_GRID_LEVEL))

    return (
        zones.filter(is_polygon | is_circle)
        .select(
            F.struct(*detail_columns).alias("zone"),
            "center",
            "radius_m",
            F.when(is_polygon, shapes.outline(rings[0])).alias("_outline"),
            F.when(
                is_polygon,
                F.transform(F.slice(rings, 2, F.array_size(rings)), shapes.outline),
            ).alias("_holes"),
            F.when(is_polygon, shapes.envelope(rings[0]))
            .otherwise(circle_bbox)
            .alias("_box"),
        )
        .withColumn("_level", get_grid_level(F.col("_box")))
    )


def enrich_geo(
    rows: DataFrame,
    id_column: str,
    field: str,
    zones: DataFrame,
    detail_columns: Sequence[str],
) -> DataFrame:
    """Add `zone_count` and a `zone` struct holding the first containing zone, ordered by `detail_columns`."""
    counts = materialize(rows.groupBy(field).count())
    zones_by_point = join_points_to_zones(counts, field, zones, detail_columns).groupBy(
        field
    )
    summary = zones_by_point.agg(
        F.count("*").cast("int").alias("zone_count"), F.min("zone").alias("zone")
    )
    return lookup_join(
        rows, summary, [field], "left", spread_by=id_column, counts=counts
    ).fillna({"zone_count": 0})
