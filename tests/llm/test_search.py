"""Test BM25 search against brute-force scoring of every document."""

import math
from collections import Counter

import numpy as np
import pytest
import regex

from aqcast.llm.batches import sizes_to_offsets
from aqcast.llm.search import SearchIndex, build_index, search
from aqcast.llm.wand import BlockMaxWand
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_extra_columns,
)


def brute_force_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def count_terms(text):
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    term_freqs = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)

    def score_bm25(query, tf):
        saturation = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        idf = {
            t: math.log((len(term_freqs) + 1) / (doc_freqs[t] + 0.5))
            for t in query & tf
        }
        return sum(query[t] * idf[t] * 2.2 * tf[t] / (tf[t] + saturation) for t in idf)

    hits = []
    for query_id, text in queries:
        query = count_terms(text)
        ranked = sorted(
            (-round(score_bm25(query, tf), 6), id_)
            for id_, tf in term_freqs
            if query & tf
        )
        for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1):
            hits.append((query_id, rank, doc_id, pytest.approx(-neg_score)))
    return hits


@pytest.mark.parametrize("shard_bytes", [6_000, 2**24])
def test_ranking_matches_brute_force_for_any_shard_size(spark, shard_bytes):
    texts = [make_prose(i, 1 + i % 90, ("en", "de")[i % 3 == 0]) for i in range(400)]
    texts += [make_prose(7, 30)] * 200 + EDGE_CASE_TEXTS + [make_prose(0, 20_000)]
    rows = list(enumerate(texts))
    queries = [*rows[::45], *rows[600:], (900, "unheard of"), (901, "TH")]
    index = build_index(make_documents_df(spark, texts), shard_bytes=shard_bytes)
    queries_df = spark.createDataFrame(queries, "doc_id long, text string")
    hits = search(index, queries_df, k=7, block_bytes=50_000)
    assert sorted(map(tuple, hits.collect())) == brute_force_search(rows, queries, 7)


def test_separately_built_shards_use_global_statistics(spark):
    documents = make_documents_df(spark, [make_prose(i) for i in range(40)])
    shard_dfs = [
        build_index(documents.where(f"doc_id % 2 = {parity}")).shards
        for parity in (0, 1)
    ]
    hits = search(
        SearchIndex.of(shard_dfs[0].union(shard_dfs[1])), documents.where("doc_id = 3")
    )
    rows = sorted(map(tuple, documents.collect()))
    assert sorted(map(tuple, hits.collect())) == brute_force_search(rows, rows[3:4], 10)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [(1, "rain wind"), (1, "rain wind"), (2, "rain"), (None, "rain")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents = with_extra_columns(
        documents, "id", "terms", "score", "rank", "query_id"
    )
    hits = search(build_index(documents), documents)
    assert sorted(map(tuple, hits.collect())) == brute_force_search(
        rows[:3], rows[1:3], 10
    )


@pytest.mark.parametrize("texts", [[], [None, "", "?!"]])
def test_returns_no_hits_when_index_or_queries_have_no_terms(spark, texts):
    no_terms_df = make_documents_df(spark, texts)
    with_terms_df = make_documents_df(spark, ["rain"])
    assert search(build_index(no_terms_df), with_terms_df).isEmpty()
    assert search(build_index(with_terms_df), no_terms_df).isEmpty()


def test_wand_prunes_most_documents_and_returns_exact_top_k():
    rng = np.random.default_rng(0)
    doc_freq_ratios = np.array([0.9, 0.6, 0.3, 0.05, 0.01, 0.01])
    impacts = rng.uniform(0.5, 2, (6, 5000)) * (
        rng.random((6, 5000)) < doc_freq_ratios[:, None]
    )
    term_ids, doc_ids = impacts.nonzero()
    posting_offsets = sizes_to_offsets(np.bincount(term_ids))
    wand = BlockMaxWand(
        np.arange(5000), posting_offsets, doc_ids, impacts[term_ids, doc_ids]
    )
    top_ids, _ = wand.top(np.arange(6), -np.log(doc_freq_ratios), 10)
    assert (
        top_ids.tolist() == np.argsort(np.log(doc_freq_ratios) @ impacts)[:10].tolist()
    )
    assert wand.n_scored < 500
