"""Exact near-duplicate detection using a Jaccard similarity join with adaptive prefix filtering.

When shingle sets are sorted by ascending frequency, two similar sets must share a shingle within a
short prefix of each. If the prefixes are extended by m - 1, they must share m. Each document uses
the m that minimizes its candidate cost, and only pairs with that many matches are verified.

Groups are never expanded into all their pairs. Identical sets are deduplicated before the join.
Documents are first compared with one leader per shingle, which connects most of any large group,
and the full join then considers only pairs that are still in different components.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from aqcast.llm.batches import sanitize_text
from aqcast.llm.components import connected_components
from aqcast.llm.sharing import materialize_lookup_table, stored
from aqcast.llm.shingles import ShingleSet, map_shingle_sets
from aqcast.operators.keyed import keep_first_per_key, keep_last

# ``shared`` holds the shingles that also occur in another document, or null if there are too few to
# meet the threshold. ``reaches`` holds, per prefix shingle, the largest set size it can help match.
_SETS_SCHEMA = """
    id long, size long, digest binary, shared binary,
    prefix array<long>, reaches array<long>, matches int, typicality float
"""
_SETS_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "reaches": pa.list_(pa.int64()),
        "matches": pa.int32(),
        "typicality": pa.float32(),
    }
)
# Cost model: verifying this many shingles of a pair costs about as much as one prefix match.
_SHINGLES_PER_MATCH = 20
# Leader rounds continue while the full join would exceed this many matches per prefix entry and
# the last round left at most this fraction of the matches.
_AFFORDABLE_MATCHES = 10
_MAX_REMAINING_RATIO = 0.8


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for treating two documents as near-duplicates.

    Attributes:
        n_words: Number of words per shingle.
        percent: Minimum Jaccard similarity of the shingle sets, as a percentage (inclusive).
        max_matches: Maximum number of prefix matches a document may require. Affects performance
            only, not results.
    """

    n_words: int = 5
    percent: int = 80
    max_matches: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its group).

    Shingles are computed from untruncated texts by ``map_shingle_sets``. Texts that are null or have
    no words match nothing. Rows with the same id belong to the same group, and each gets its own
    output row. Rows with a null id are dropped, and empty input returns an empty result. The
    similarity threshold is inclusive, and other columns are ignored.
    """
    sets = _materialize_shingle_sets(documents, similarity, id_column, text_column)
    distinct_sets, duplicate_edges = _split_exact_duplicates(sets)
    edges = _find_spanning_edges(distinct_sets, similarity.percent)
    components = connected_components(edges.union(duplicate_edges))
    return sets.join(materialize_lookup_table(components), "id", "left").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all similar pairs as (first_id, second_id, jaccard), with the smaller id first.

    Documents with identical shingle sets are represented by their smallest id, and the others are
    paired only with that id. Every similar pair of distinct sets is returned, so n near-duplicates
    produce up to n^2/2 rows. ``find_near_duplicate_groups`` avoids this quadratic output and handles
    edge cases in the same way.
    """
    sets, duplicate_edges = _split_exact_duplicates(
        _materialize_shingle_sets(documents, similarity, id_column, text_column)
    )
    probes = _explode_prefixes(sets).withColumn("component", col("id"))
    matches = probes.join(
        _alias_as_other(probes.where(_is_indexed())), "shingle"
    ).where(_is_ordered_pair())
    edges = _verify_pairs(_find_candidate_pairs(matches), sets, similarity.percent)
    return (
        edges.union(duplicate_edges.withColumn("jaccard", lit(1.0)))
        .select(least("id", "other_id"), greatest("id", "other_id"), "jaccard")
        .toDF("first_id", "second_id", "jaccard")
        .distinct()
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, with ties broken by text. Rows with a null id and texts
    without words match nothing, so they are retained.
    """
    groups = find_near_duplicate_groups(documents, similarity, id_column, text_column)
    id_counts = (
        groups.toDF("id", "size", "component").groupBy("id", "component").count()
    )
    is_canonical = col("id") == col("component")
    duplicate_ids = materialize_lookup_table(
        id_counts.where(~is_canonical | (col("count") > 1))
    )
    keyed_df = documents.select(col(id_column).alias("id"), struct("*").alias("row"))
    deduplicated_df = keyed_df.join(duplicate_ids, "id", "left_anti")
    if not duplicate_ids.where(is_canonical).isEmpty():
        repeated_id_df = keyed_df.join(
            duplicate_ids.where(is_canonical), "id", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            keep_first_per_key(repeated_id_df, ["id"], [col("row")[text_column], "id"])
        )
    return deduplicated_df.select("row.*")


def choose_prefix_match_count(
    frequencies: np.ndarray, similarity: SimilarityConfig
) -> int:
    """Choose how many prefix matches a set requires, given its ascending shingle frequencies.

    Each additional match extends the prefix by one shingle, which adds a join match for every other
    document containing that shingle. In return, a candidate needs m matches, so at most one pair is
    verified per m matches. Costs are estimated assuming the other set has the same size.
    """
    size = len(frequencies)
    percent = similarity.percent
    min_overlap = -(-2 * percent * size // (100 + percent))
    match_counts = np.arange(
        1, min(similarity.max_matches, -(-percent * size // 100)) + 1
    )
    n_join_rows = np.cumsum(frequencies - 1)[size - min_overlap + match_counts - 1]
    return int(
        match_counts[
            np.argmin(n_join_rows * (1 + size / _SHINGLES_PER_MATCH / match_counts))
        ]
    )


def _materialize_shingle_sets(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    texts = documents.select(
        col(id_column).cast("long"), sanitize_text(text_column)
    ).toDF("id", "text")
    build_table = partial(_build_sets_table, similarity=similarity)
    return stored(
        map_shingle_sets(
            texts.dropna(subset="id"), similarity.n_words, build_table, _SETS_SCHEMA
        )
    )


def _split_exact_duplicates(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the matchable sets into distinct sets and (id, canonical id) edges for the duplicates."""
    matchable = sets.where(col("digest").isNotNull())
    canonical_ids = materialize_lookup_table(
        matchable.groupBy("digest").agg(F.min("id").alias("first"))
    )
    matchable = matchable.join(canonical_ids, "digest")
    is_canonical = col("id") == col("first")
    distinct_sets = stored(matchable.where(is_canonical).drop("digest", "first"))
    return distinct_sets, matchable.where(~is_canonical).select("id", "first")


def _build_sets_table(
    sets: Iterable[ShingleSet], similarity: SimilarityConfig
) -> pa.Table:
    rows, percent = [], similarity.percent
    for id_, shingles, frequencies in sets:
        size = len(shingles)
        shared = shingles[frequencies > 1]
        rows.append({"id": id_, "size": size})
        if not size or 100 * len(shared) < percent * size:
            continue
        order = np.argsort(frequencies, kind="stable")
        required_matches = choose_prefix_match_count(frequencies[order], similarity)
        positions = np.arange(
            size - len(shared), size * (100 - percent) // 100 + required_matches
        )
        max_overlaps = np.minimum(size - positions + required_matches - 1, len(shared))
        rows[-1] |= {
            "digest": xxhash.xxh3_128_digest(shingles),
            "shared": shared.tobytes(),
            "prefix": shingles[order[positions]].view(np.int64),
            "reaches": max_overlaps * (100 + percent) // percent - size,
            "matches": required_matches,
            "typicality": np.log(frequencies).mean(),
        }
    return pa.Table.from_pylist(rows, _SETS_ARROW_SCHEMA)


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    entry = inline(arrays_zip("prefix", "reaches")).alias("shingle", "reach")
    return sets.select("id", "size", "matches", "typicality", entry)


def _is_indexed() -> Column:
    """Return the filter for indexed prefix entries, which cover all matches of a pair's smaller set."""
    return col("reach") >= col("size")


def _is_ordered_pair() -> Column:
    return struct("other_size", "other_id") < struct("size", "id")


def _find_spanning_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Return id pairs with the same connected components as the full similarity graph."""
    entries = _explode_prefixes(sets)
    match_budget = _AFFORDABLE_MATCHES * (
        sets.agg(F.sum(F.size("reaches"))).first()[0] or 0
    )
    components = sets.select("id", col("id").alias("component")).limit(0)
    probes = entries.withColumn("component", col("id"))
    n_remaining = math.inf
    for iteration in count():
        priority = xxhash64("id", lit(iteration)) if iteration else col("typicality")
        leaders = stored(
            keep_last(probes.where(_is_indexed()), ["shingle"], [priority, "id"])
        )
        edges = _verify_pairs(
            _find_candidate_pairs(probes.join(_alias_as_other(leaders), "shingle")),
            sets,
            percent,
        )
        components = materialize_lookup_table(
            connected_components(components.union(edges.drop("jaccard")))
        )
        probes = entries.join(components, "id", "left")
        probes = probes.withColumn("component", coalesce("component", "id"))
        n_previous = n_remaining
        n_remaining = _count_cross_component_matches(probes.where(_is_indexed()))
        if (
            n_remaining <= match_budget
            or n_remaining > _MAX_REMAINING_RATIO * n_previous
        ):
            break

    index = _alias_as_other(probes.where(_is_indexed()))
    matches = _cross_component_probes(probes, index).join(
        index, ["shingle", "other_component"]
    )
    edges = _verify_pairs(
        _find_candidate_pairs(matches.where(_is_ordered_pair())), sets, percent
    )
    return components.union(edges.drop("jaccard"))


def _count_cross_component_matches(entries: DataFrame) -> float:
    """Count the cross-component matches among these entries without running the self-join."""
    n_entries = col("count").cast("double")
    n_pairs = (F.sum(n_entries) ** 2 - F.sum(n_entries**2)) / 2
    by_shingle = entries.groupBy("shingle", "component").count().groupBy("shingle")
    return (
        by_shingle.agg(n_pairs.alias("n_pairs")).agg(F.sum("n_pairs")).first()[0] or 0.0
    )


def _alias_as_other(entries: DataFrame) -> DataFrame:
    columns = ("id", "size", "matches", "reach", "component")
    return entries.select(
        "shingle", *(col(name).alias(f"other_{name}") for name in columns)
    )


def _cross_component_probes(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per prefix entry and other component that may contain a match for it.

    Each component is aggregated to one row per shingle regardless of its size, so pairs within a
    component are never generated.
    """
    component_stats = index.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_reach").alias("widest_reach"),
        F.count("*").alias("n_others"),
    )
    return stored(
        probes.join(component_stats, "shingle")
        .where(col("component") != col("other_component"))
        .where(col("least_size") <= least("reach", "size"))
        .where(col("size") <= col("widest_reach"))
    )


def _find_candidate_pairs(matches: DataFrame) -> DataFrame:
    """Return cross-component pairs that meet the lower of their two required prefix match counts."""
    return (
        matches.where(col("component") != col("other_component"))
        .where(
            (col("other_size") <= col("reach")) & (col("size") <= col("other_reach"))
        )
        .groupBy("id", "other_id")
        .agg(
            (F.count("*") >= F.min(least("matches", "other_matches"))).alias(
                "has_enough"
            )
        )
        .where("has_enough")
        .drop("has_enough")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    shared_shingles = sets.select("id", "size", "shared")
    pair_overlaps = stored(
        materialize_lookup_table(pairs)
        .join(shared_shingles, "id")
        .join(
            shared_shingles.toDF("other_id", "other_size", "other_shared"), "other_id"
        )
        .withColumn("overlap", _intersection_size(col("shared"), col("other_shared")))
        .drop("shared", "other_shared")
    )
    overlap = col("overlap")
    union_size = col("size") + col("other_size") - col("overlap")
    edges = pair_overlaps.where(100 * overlap >= percent * union_size)
    return edges.select("id", "other_id", (overlap / union_size).alias("jaccard"))


def _intersection_size(left: Column, right: Column) -> Column:
    """Count the shingles common to two binary-packed sets."""

    def count_common(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        concatenated = (
            np.frombuffer(a.as_py() + b.as_py(), np.uint64)
            for a, b in zip(left_sets, right_sets)
        )
        merged = (np.sort(shingles, kind="stable") for shingles in concatenated)
        return pa.array(
            [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in merged],
            pa.int64(),
        )

    return arrow_udf(count_common, "long")(left, right)
