"""Deduplicate locations that refer to the same place but have different spellings or bad coordinates.

Neither address nor coordinates are sufficient alone: different streets can be one letter apart, and different
addresses can share default coordinates. Two locations are therefore merged when

* they are close together and have the same words in any order, except for one misspelled or abbreviated word;
* one has no usable coordinates, and the other is the most used location with its address, or else a fuzzy match; or
* one has no address, and the other is the most used location with exactly the same coordinates.

Candidate pairs are generated by blocking on similar spellings. Locations with the same spelling within a few metres
share one representative, so block size doesn't grow with the number of reports or of slightly different coordinates.
For a location with coordinates, variants of a word are only generated if a nearby location shares all its other words.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    length,
    min_by,
    split,
    trim,
    when,
)

from tidystar.functions import geo
from tidystar.functions.text import (
    sql_literals,
    normalize_code,
    missing_to_null,
    missing_to_null_sql,
)
from tidystar.models.crime import INCIDENT, LOCATION, LOCATION_KEY
from tidystar.operators.columns import union_all, with_column_no_inline
from tidystar.operators.components import connected_components
from tidystar.operators.joins import join_dimension
from tidystar.operators.ordering import number_rows
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources.store import TableStore

NEAR_M = 30.0
MAX_EDITS = 2
_CELL_EDGE_M, _SPOT_EDGE_M = 120.0, 10.0
_LONGEST_MISSPELT_WORD = 40

# Standard abbreviations for address words.
SHORT_FORMS = {
    "AV": "AVE",
    "AVENUE": "AVE",
    "BLOCK": "BLK",
    "BOULEVARD": "BLVD",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PLACE": "PL",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
}


def normalize_address(name: str) -> Column:
    """Uppercase and abbreviate an address, strip its punctuation, and sort its words and roads."""
    words = r"array_remove(regexp_extract_all(road, r'[\p{L}\p{N}]+', 0), 'OF')"
    abbreviations = (
        f"map({sql_literals(word for entry in SHORT_FORMS.items() for word in entry)})"
    )
    road = f"array_join(sort_array(transform({words}, word -> coalesce({abbreviations}[word], word))), ' ')"
    roads = f"transform(split(upper({missing_to_null_sql(name)}), '[/&]| AND '), road -> {road})"
    return expr(f"nullif(array_join(sort_array(array_remove({roads}, '')), ' / '), '')")


def _is_plausible_point(latitude: str, longitude: str) -> Column:
    """Check that coordinates are plausible for an address. Values exactly on a range limit are treated as clamped."""
    return (
        geo.is_valid_point(latitude, longitude)
        & (F.abs(latitude) < 90)
        & (F.abs(longitude) < 180)
    )


def _repaired_position() -> Column:
    """Return the location's position, swapping latitude and longitude if they are only plausible when swapped."""
    return when(
        _is_plausible_point("latitude", "longitude"),
        geo.position("latitude", "longitude"),
    ).when(
        _is_plausible_point("longitude", "latitude"),
        geo.position("longitude", "latitude"),
    )


def _rank_locations(locations: DataFrame, incidents: DataFrame) -> DataFrame:
    """Normalize locations for matching and ``rank`` them by completeness, then incident count. Lowest is best."""
    incident_counts = incidents.groupBy("location_id").agg(count("*").alias("uses"))
    members = locations.join(incident_counts, "location_id", "left").select(
        "location_id",
        "uses",
        normalize_address("address").alias("standard"),
        _repaired_position().alias("point"),
        normalize_code("pd_district").alias("district"),
        missing_to_null("address").isNotNull().alias("has_address"),
        _is_plausible_point("latitude", "longitude").alias("has_point"),
        isnotnull("pd_district").alias("has_district"),
        length(trim("address")).alias("spelt_out"),
    )
    ranking_cols = ("has_address", "has_point", "has_district", "uses", "spelt_out")
    return number_rows(members, [*map(desc, ranking_cols), "location_id"], "rank").drop(
        *ranking_cols
    )


def _build_address_stems(members: DataFrame, *keep: str) -> DataFrame:
    """Return a row per ``word`` that may vary, with the other words hashed as ``stem``, plus one for the full address.

    An address's hash is the XOR of its word hashes, so removing a word takes constant time. Words containing
    a digit must match exactly.
    """
    fuzzy_words = "array_distinct(filter(words, word -> word NOT RLIKE '[0-9/]'))"
    hashed = with_column_no_inline(members, "words", split("standard", " "))
    hashed = with_column_no_inline(
        hashed,
        "whole",
        expr("reduce(words, 0L, (so_far, word) -> so_far ^ xxhash64(word))"),
    )
    by_word = hashed.selectExpr(
        *keep, "whole", f"explode(array_append({fuzzy_words}, string(NULL))) AS word"
    )
    return by_word.selectExpr(
        *keep, "word", "if(word IS NULL, whole, whole ^ xxhash64(word)) AS stem"
    )


def _build_blocking_keys(stems: DataFrame, *extra_variants: str) -> DataFrame:
    """Return a row per blocking key (``block``): a stem hashed with its word, intact or with one character deleted.

    ``extra_variants`` are SQL expressions for additional variants of ``word``.
    """
    positions = (
        f"sequence(0, if(length(word) > {_LONGEST_MISSPELT_WORD}, 0, length(word)))"
    )
    deletions = (
        f"transform({positions}, at -> left(word, at - 1) || substring(word, at + 1))"
    )
    variants = f"{deletions} || array({', '.join(extra_variants)})"
    blocks = f"if(word IS NULL, array(stem), array_distinct(transform({variants}, form -> xxhash64(stem, form))))"
    return stems.selectExpr("*", f"explode({blocks}) AS block").drop("word", "stem")


def _join_anchors(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct pairs with ``anchor_rank < rank``, adding the member's columns and an ``anchor`` struct."""
    pairs = materialize(
        pairs.filter("anchor_rank < rank").select("rank", "anchor_rank").distinct()
    )
    anchors = members.selectExpr(
        "rank AS anchor_rank", "struct(standard, point, district) AS anchor"
    )
    return join_dimension(
        pairs, anchors, "anchor_rank", how="inner", spread_by="rank"
    ).join(members, "rank")


def _is_fuzzy_address_match() -> Column:
    """Check that a member's address matches its anchor's except for one word. At most an eighth may be misspelled."""
    member_words = "split(standard, ' ')"
    anchor_words = "split(anchor.standard, ' ')"
    is_typo = (
        f"levenshtein(a, b, {MAX_EDITS}) BETWEEN 0 AND length(anchor.standard) div 8"
    )
    is_prefix = (
        "least(length(a), length(b)) > 2 AND (startswith(a, b) OR startswith(b, a))"
    )
    differing_words = f"array_except({member_words}, {anchor_words}), array_except({anchor_words}, {member_words})"
    word_matches = f"zip_with({differing_words}, (a, b) -> concat(a, b) NOT RLIKE '[0-9]' AND ({is_typo} OR {is_prefix}))"
    return expr(f"standard = anchor.standard OR {word_matches} = array(true)")


def _select_anchors(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(F.min("rank").alias("anchor_rank"))


def _match_with_coordinates(members: DataFrame) -> DataFrame:
    """Link members to the best-ranked one with the same address and fine grid cell, then match nearby anchors."""
    geocoded = members.filter("standard IS NOT NULL AND point IS NOT NULL")
    geocoded = geocoded.withColumn(
        "spot", geo.cells_within("point", _SPOT_EDGE_M, 0.0)[0]
    )
    anchors = materialize(_select_anchors(geocoded, "standard", "spot"))
    exact_matches = join_dimension(
        geocoded, anchors, ["standard", "spot"], spread_by="rank"
    ).select("rank", "anchor_rank")

    candidates = geocoded.join(anchors.selectExpr("anchor_rank AS rank"), "rank")
    candidates = candidates.withColumn(
        "cell", explode(geo.cells_within("point", _CELL_EDGE_M, NEAR_M / 2))
    )
    stems = _build_address_stems(candidates, "rank", "cell").selectExpr(
        "rank", "word", "xxhash64(cell, stem) AS stem"
    )
    shared_stems = stems.withColumn(
        "sharers", count("*").over(Window.partitionBy("stem"))
    ).filter("sharers > 1")
    blocks = materialize(
        _build_blocking_keys(
            shared_stems.drop("sharers"), "left(word, 3)", "right(word, 3)"
        )
    )
    pairs = _join_anchors(
        blocks.join(blocks.toDF("anchor_rank", "block"), "block"), members
    )
    nearby_matches = pairs.filter(
        (geo.distance_m("point", "anchor.point") <= NEAR_M) & _is_fuzzy_address_match()
    )
    return exact_matches.union(nearby_matches.select("rank", "anchor_rank"))


def _match_without_coordinates(members: DataFrame) -> DataFrame:
    """Link each member without coordinates to its single best match, so it never bridges two distinct places."""
    with_address = members.filter("standard IS NOT NULL")
    district_anchors = _select_anchors(
        with_address.filter("district IS NOT NULL"), "standard", "district"
    ).drop("district")
    anchor_blocks = _build_blocking_keys(
        _build_address_stems(
            _select_anchors(with_address, "standard")
            .union(district_anchors)
            .distinct(),
            "anchor_rank",
        )
    )
    missing_coords = with_address.filter("point IS NULL").select("rank", "standard")
    # Look up each spelling once to keep blocks small. Hint a merge join: size estimates ignore the block fan-out.
    lookup_blocks = _build_blocking_keys(
        _build_address_stems(missing_coords.select("standard").distinct(), "standard")
    ).hint("merge")
    candidates = (
        lookup_blocks.join(anchor_blocks, "block")
        .select("standard", "anchor_rank")
        .distinct()
    )
    pairs = _join_anchors(
        join_dimension(
            missing_coords, candidates, "standard", how="inner", spread_by="rank"
        ),
        members,
    )
    is_compatible = "coalesce(district = anchor.district, true) AND (standard = anchor.standard OR anchor.point IS NOT NULL)"
    best_anchor = expr(
        "min_by(anchor_rank, struct(standard != anchor.standard, anchor_rank))"
    )
    return (
        pairs.filter(expr(is_compatible) & _is_fuzzy_address_match())
        .groupBy("rank")
        .agg(best_anchor)
    )


def _match_without_address(members: DataFrame) -> DataFrame:
    geocoded = members.filter("point IS NOT NULL")
    matches = join_dimension(
        geocoded.filter("standard IS NULL"),
        _select_anchors(geocoded, "point"),
        "point",
        spread_by="rank",
    )
    return matches.select("rank", "anchor_rank")


def find_survivors(locations: DataFrame, incidents: DataFrame) -> DataFrame:
    """Map each duplicate location to a ``survivor_id``: the most complete, then most used, member of its cluster."""
    members = _rank_locations(locations, incidents)
    matchers = (
        _match_with_coordinates,
        _match_without_coordinates,
        _match_without_address,
    )
    matches = run_concurrently(
        members.sparkSession, *(partial(matcher, members) for matcher in matchers)
    )
    edges = materialize(union_all(df.toDF("a", "b") for df in matches).filter("a != b"))
    clusters = (
        connected_components(edges)
        .withColumnRenamed("node", "rank")
        .join(members, "rank")
    )
    survivors = clusters.groupBy("component").agg(
        min_by("location_id", "rank").alias("survivor_id")
    )
    merged = join_dimension(clusters, survivors, "component", spread_by="location_id")
    return materialize(
        merged.filter("location_id != survivor_id").select("location_id", "survivor_id")
    )


def merge_stored_locations(store: TableStore) -> None:
    """Merge a stored crime model's locations, remapping incidents and deleting the duplicates in one commit."""
    with store.transaction() as tx:
        incident_table = tx.declaration(INCIDENT.name)
        survivors = find_survivors(tx.read(LOCATION), tx.read(incident_table))
        duplicate_ids = survivors.select("location_id")
        remapped = join_dimension(
            tx.delete(incident_table, duplicate_ids),
            survivors,
            "location_id",
            spread_by="incident_id",
        )
        tx.append(
            incident_table,
            remapped.withColumn("location_id", col("survivor_id")).drop("survivor_id"),
        )
        tx.delete(LOCATION, duplicate_ids)


def merge_locations(
    locations: DataFrame, incidents: DataFrame, incident_key: str
) -> DataFrame:
    """Remap incidents to their surviving location and add that location's columns.

    ``original_location_id`` holds the previous location id, and ``moved`` flags whether it changed.
    """
    remapped = join_dimension(
        incidents,
        find_survivors(locations, incidents),
        "location_id",
        spread_by=incident_key,
    )
    remapped = remapped.withColumnRenamed(
        "location_id", "original_location_id"
    ).withColumns(
        {
            "location_id": coalesce("survivor_id", "original_location_id"),
            "moved": isnotnull("survivor_id"),
        }
    )
    location_dim = locations.select("location_id", *LOCATION_KEY)
    return join_dimension(
        remapped.drop("survivor_id"),
        location_dim,
        "location_id",
        spread_by=incident_key,
    )
