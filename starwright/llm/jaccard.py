"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

Similar pairs are found with count-vector R-trees. A single tree over the corpus would not fit in one task, so prefix
filtering first groups the sets into overlapping *neighbourhoods* such that every similar pair shares one. Each prefix
token maps to a *hub*, the smallest set that has it as a leading token, and a set is assigned to the neighbourhood of
each of its prefix tokens' hubs. A neighbourhood that is too large for one tree is partitioned into *tiles*.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    some,
    struct,
    to_json,
    when,
    xxhash64,
)

from starwright.llm.arrays import unpack_binary
from starwright.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    build_key_prefilter,
    exclude_documents,
    working_space,
)
from starwright.llm.count_rtree import is_similar, merge_similar_sets
from starwright.llm.shingles import find_candidate_sets, profile_shingle_sets
from starwright.operators.components import connected_components
from starwright.operators.joins import lookup
from starwright.sources.workspace import materialize


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Configuration for the Jaccard self-join. Only ``shingle_words`` and ``similarity`` affect the result.

    Attributes:
        shingle_words: Number of words per shingle.
        similarity: Minimum Jaccard similarity for two documents to be linked.
        groups: Number of dimensions in a count vector.
        tile_weight: Approximate maximum number of values (tokens plus coordinates) in one tree.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    groups: int = 251
    tile_weight: int = 2**21

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The similarity must lie in (0, 1], and a shingle needs at least one word"
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)


def _build_neighbourhoods(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return ``(hub, key, size, n_shared, leads, weight)`` per member, where ``weight`` is the neighbourhood total."""
    member_cols = ("key", "size", "n_shared")
    prefixes = sets.select(
        *member_cols, "n_leading", posexplode("prefix").alias("rank", "token")
    ).select("token", *member_cols, (col("rank") < col("n_leading")).alias("leads"))
    hubs = prefixes.filter("leads").groupBy("token").agg(F.min("key").alias("hub"))
    members = (
        lookup(prefixes, hubs, ["token"], "inner")
        .groupBy("hub", *member_cols)
        .agg(some("leads").alias("leads"))
    )
    members = materialize(members, "neighbours")
    totals = (
        members.groupBy("hub")
        .agg(_sum_weights(config), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return lookup(members, totals.drop("members"), ["hub"], "inner")


def _sum_weights(config: JaccardJoinConfig) -> Column:
    return F.sum(col("n_shared") + config.groups).alias("weight")


def _random_tile(config: JaccardJoinConfig, seed: int) -> Column:
    """Hash ``key`` to a tile number, using enough tiles that each is about half full."""
    return pmod(
        xxhash64(lit(seed), "key"), ceil(2 * col("weight") / config.tile_weight)
    )


def _assign_overlapping_tiles(
    members: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return ``(hub, tree, key, component)``: one tree per neighbourhood, or two random trees per member if oversized.

    The overlap links the trees together, so a large cluster of near-duplicates is connected in linear time.
    """
    two_tiles = array_distinct(array(_random_tile(config, 0), _random_tile(config, 1)))
    trees = when(col("weight") > config.tile_weight, two_tiles).otherwise(array(lit(0)))
    return members.select(
        "hub", explode(trees).alias("tree"), "key", col("key").alias("component")
    )


def _assign_remaining_tile_pairs(
    members: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return ``(hub, tree, key, component)`` with one tree per tile pair that may still contain a cross-component edge.

    Such an edge has an endpoint outside the neighbourhood's largest component and an endpoint with ``leads`` set.
    """
    component_sizes = members.groupBy("hub", "component").count()
    largest = component_sizes.groupBy("hub").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    flagged = lookup(members.drop("weight"), largest, ["hub"], "inner")
    flagged = flagged.withColumn("outside", col("component") != col("largest"))
    group_keys = ["hub", "outside", "leads"]
    tile = struct("outside", "leads", _random_tile(config, 2).alias("number"))
    tiled = lookup(
        flagged,
        flagged.groupBy(*group_keys).agg(_sum_weights(config)),
        group_keys,
        "inner",
    ).withColumn("tile", tile)
    tiled = materialize(tiled, "tiles")

    tile_stats = tiled.groupBy("hub", "tile").agg(
        F.min("size").alias("size"), F.max("n_shared").alias("n_shared")
    )
    tiles_a, tiles_b = (
        tile_stats.select("hub", struct("tile", "size", "n_shared").alias(side))
        for side in "ab"
    )
    pairs = lookup(tiles_b, tiles_a.filter("a.tile.outside"), ["hub"], "inner").filter(
        (col("a.tile") >= col("b.tile"))
        & (col("a.tile.leads") | col("b.tile.leads"))
        & is_similar(
            least("a.n_shared", "b.n_shared"),
            col("a.size") + col("b.size"),
            config.threshold,
        )
    )
    tile_pair = array_distinct(array("a.tile", "b.tile"))
    tree_tiles = pairs.select(
        "hub", to_json(tile_pair).alias("tree"), explode(tile_pair).alias("tile")
    )
    return lookup(tiled, tree_tiles, ["hub", "tile"], "inner").select(
        "hub", "tree", "key", "component"
    )


def _find_similarity_edges(
    assignments: DataFrame, sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return ``(source, target)`` edges that connect the components of similar sets in each tree, one per merge."""
    threshold = config.threshold
    groups = config.groups

    def find_tree_edges(members: pa.Table) -> pa.Table:
        tokens, bounds = unpack_binary(members["shared"], np.int64)
        component_keys, old_labels = np.unique(
            members["component"].to_numpy(), return_inverse=True
        )
        new_labels = merge_similar_sets(
            np.split(tokens, bounds[1:-1]),
            members["size"].to_numpy(),
            old_labels,
            threshold,
            groups,
        )
        endpoints = {"source": old_labels, "target": new_labels}
        return pa.table(
            {
                name: pa.array(
                    component_keys[labels[old_labels != new_labels]], pa.binary()
                )
                for name, labels in endpoints.items()
            }
        )

    with_tokens = lookup(
        assignments, sets.select("key", "size", "shared"), ["key"], "inner"
    ).drop("key")
    return with_tokens.groupBy("hub", "tree").applyInArrow(
        find_tree_edges, "source binary, target binary"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``key``, defaulting to the key itself for sets with no edges."""
    joined = lookup(df, components.toDF("key", "component"), ["key"])
    return joined.withColumn("component", coalesce("component", "key"))


def _cluster_similar_sets(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return ``(node, component)`` for each set that is similar to at least one other set."""
    members = _build_neighbourhoods(sets, config)
    components = connected_components(
        _find_similarity_edges(_assign_overlapping_tiles(members, config), sets, config)
    )
    oversized = members.filter(col("weight") > config.tile_weight)
    if oversized.isEmpty():
        return components
    components = materialize(components, "components")
    missed_edges = _find_similarity_edges(
        _assign_remaining_tile_pairs(_with_component(oversized, components), config),
        sets,
        config,
    )
    return connected_components(missed_edges.union(components))


def find_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``(doc_id, text_key, n_shingles, component_id, component_size, is_first)`` for each row of ``docs``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``config.similarity``, and ``component_id`` is the smallest id in the
    connected component. There are no false negatives, though pairs within a cluster are not enumerated. Shingles are
    compared by 64-bit hash. ``is_first`` marks the document with the smallest id in each cluster, with ties broken by
    text hash.

    A text shorter than one shingle counts as a single shingle. A null or blank text has no shingles and is never
    linked. Texts are never truncated. Duplicate rows produce duplicate results, and different texts with the same id
    are separate documents. Null ids sort last. Other columns are ignored, and an empty input gives an empty result.
    """
    with working_space(docs.sparkSession) as persist_result:
        profiles, hot_tokens = profile_shingle_sets(docs, config.shingle_words)
        token_count = profiles.agg(F.sum("size")).first()[0] or 0
        sets = materialize(
            find_candidate_sets(
                docs, config.shingle_words, config.threshold, hot_tokens, token_count
            ),
            "shingle-sets",
        )
        sort_key = struct(isnull("doc_id").alias("unnumbered"), *DOCUMENT_KEY)
        cluster_key = struct(
            "component", when(col("size") == 0, sort_key).alias("alone")
        )
        clustered = _with_component(
            profiles, _cluster_similar_sets(sets, config)
        ).select(*DOCUMENT_KEY, "size", cluster_key.alias("group"))
        clustered = materialize(clustered, "grouped-documents")
        cluster_stats = clustered.groupBy("group").agg(
            F.min(sort_key).alias("first"), count("*").alias("component_size")
        )
        result = lookup(clustered, cluster_stats, ["group"], "inner").select(
            *DOCUMENT_KEY,
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
            "component_size",
            (sort_key == col("first")).alias("is_first"),
        )
        return persist_result(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged copy of the first row in each :func:`find_near_duplicates` cluster."""
    duplicates = find_near_duplicates(docs, config).filter(col("component_size") > 1)
    key_counts = duplicates.groupBy(*DOCUMENT_KEY, "is_first").count()
    affected_keys = materialize(
        key_counts.filter(~col("is_first") | (col("count") > 1)), "redundant-documents"
    )
    unaffected_docs = exclude_documents(docs, affected_keys)
    repeated_keys = affected_keys.filter("is_first").select(*DOCUMENT_KEY)
    if repeated_keys.isEmpty():
        return unaffected_docs
    exact_duplicates = join_on_document_key(
        docs.filter(build_key_prefilter(repeated_keys)), repeated_keys, "left_semi"
    )
    return unaffected_docs.union(
        exact_duplicates.dropDuplicates(DOCUMENT_KEY).select("row.*")
    )
