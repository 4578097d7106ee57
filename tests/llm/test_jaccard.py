"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from aqcast.llm.components import connected_components
from aqcast.llm.jaccard import (
    SimilarityConfig,
    choose_prefix_match_count,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    make_prose,
    with_extra_columns,
)


def make_shingle_sets(texts: list[str | None], n: int) -> list[set]:
    tokenised = [(text or "").encode().lower().split() for text in texts]
    return [
        {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1)) if w}
        for w in tokenised
    ]


def brute_force_clusters(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    sets = make_shingle_sets(texts, similarity.n_words)
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return list(zip(range(len(texts)), map(len, sets), labels))


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate chains of edited copies above and below any similarity threshold.

    Many of the texts also share a common passage.
    """
    rng, texts = random.Random(seed), []
    for chain_id in range(25):
        shared_passage = make_prose(99, 40).split() * (chain_id % 2)
        versions = [make_prose(chain_id, rng.randint(1, 120)).split() + shared_passage]
        for _ in range(rng.choice([1, 3, 10, 40])):
            words = list(rng.choice(versions))
            pos = rng.randrange(len(versions[0]))
            words[pos : pos + rng.randint(0, 8)] = make_prose(
                rng.randrange(9), rng.randint(0, 8)
            ).split()
            versions.append(words)
        texts += map(" ".join, versions)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(2, 55, max_matches=30),
        SimilarityConfig(3, 90, max_matches=1),
    ],
)
def test_groups_match_brute_force(spark, similarity):
    long_text = make_prose(50, 20_000)
    texts = [
        *make_near_duplicate_texts(similarity.percent),
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text[900:],
    ]
    groups = find_near_duplicate_groups(make_documents_df(spark, texts), similarity)
    assert sorted(map(tuple, groups.collect())) == brute_force_clusters(
        texts, similarity
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(1, 40, max_matches=20)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    texts = [*make_near_duplicate_texts(2), *EDGE_CASE_TEXTS * 2]
    sets = make_shingle_sets(texts, similarity.n_words)
    canonical_ids = [sets.index(shingles) for shingles in sets]
    expected = [
        (canonical_id, i, 1.0)
        for i, canonical_id in enumerate(canonical_ids)
        if canonical_id < i and sets[i]
    ]
    for i, j in combinations(sorted(set(canonical_ids)), 2):
        overlap = len(sets[i] & sets[j])
        union = len(sets[i] | sets[j])
        if 100 * overlap >= similarity.percent * union:
            expected.append((i, j, overlap / union))
    pairs = find_similar_pairs(make_documents_df(spark, texts), similarity)
    assert sorted(map(tuple, pairs.collect())) == sorted(expected)


def test_groups_match_brute_force_with_many_buckets_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr("aqcast.llm.shingles._BLOCK_BYTES", 20_000)
    monkeypatch.setattr("aqcast.llm.sharing.BROADCAST_ROWS", -1)
    monkeypatch.setattr("aqcast.llm.jaccard._AFFORDABLE_MATCHES", 0)
    texts = make_near_duplicate_texts(1) + [
        f"{make_prose(70)} page {i}" for i in range(200)
    ]
    groups = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert sorted(map(tuple, groups.collect())) == brute_force_clusters(
        texts, SimilarityConfig()
    )


def test_threshold_is_inclusive_and_normalisation_is_ascii_only(spark):
    texts = [
        "a b c d e f g h",
        "A\tB\nC  d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts += ["école x", "École x", "école\u00a0x", "école X", "", ""]
    groups = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert collect_column_by_id(groups, "n_shingles") == [4, 5, 3, 4, 1, 1, 1, 1, 0, 0]
    assert collect_column_by_id(groups, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        4,
        8,
        9,
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, make_prose(1)),
        (3, make_prose(1) + " more"),
        (4, make_prose(2)),
        (4, make_prose(2)),
    ]
    rows += [(6, None), (7, None), (None, make_prose(1))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents = with_extra_columns(documents, "id", "row", "count", "component_id")
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_column_by_id(deduplicated, "doc_id") == [None, 3, 4, 6, 7]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_prefix_extension_stops_before_frequent_shingles():
    def get_match_count(n_rare: int) -> int:
        return choose_prefix_match_count(
            np.repeat([3, 50_000], [n_rare, 180 - n_rare]), SimilarityConfig()
        )

    assert [get_match_count(n_rare) for n_rare in (21, 24, 100)] == [1, 4, 8]


def test_long_shuffled_path_forms_one_component(spark):
    path = random.Random(0).sample(range(10, 110), 100)
    edges = spark.createDataFrame(
        [*zip(path, path[1:]), (2, 1), (1, 2), (7, 7)], "a long, b long"
    )
    expected = {2: 1} | dict.fromkeys(range(11, 110), 10)
    assert sorted(connected_components(edges).collect()) == sorted(expected.items())
