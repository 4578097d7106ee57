"""Test importance weights against a reference calculation, and sampling against its probabilities."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from aqcast.llm.importance import (
    ResamplingConfig,
    ngram_buckets,
    resample,
    score_importance,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    make_prose,
    with_extra_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_spam_text(seed: int) -> str:
    """Generate synthetic spam: all-caps text, one repeated word, or a keyword list."""
    words = make_prose(seed).split()
    return ["!! ".join(words).upper(), f"offer{seed} " * 60, " | ".join(words)][
        seed % 3
    ]


def test_log_weights_match_target_to_raw_likelihood_ratio(spark):
    texts = [
        *(make_prose(i) for i in range(20)),
        make_spam_text(0),
        make_spam_text(1),
        make_prose(9, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    labels = spark.createDataFrame([(i, 1) for i in range(10)], LABEL_SCHEMA)
    scores = score_importance(
        make_documents_df(spark, texts), labels, ResamplingConfig(n_buckets=101)
    )

    doc_counts = [
        Counter(ngram_buckets(pa.array([text or ""]), 101)[0].tolist())
        for text in texts
    ]
    raw_counts = sum(doc_counts, Counter())
    target_counts = sum(doc_counts[:10], Counter())

    def log_ratio(bucket: int) -> float:
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + 101)
        return math.log(
            (target_counts[bucket] + 101 * raw_prob)
            / (target_counts.total() + 101)
            / raw_prob
        )

    for log_weight, counts in zip(
        collect_column_by_id(scores, "log_weight"), doc_counts, strict=True
    ):
        expected = sum(n * log_ratio(bucket) for bucket, n in counts.items())
        assert log_weight == (
            pytest.approx(expected, abs=1e-6 * counts.total()) if counts else None
        )


def test_drops_unlabelled_spam_and_keeps_unlabelled_prose(spark):
    texts = [make_spam_text(i) if i % 4 == 0 else make_prose(i) for i in range(2000)]
    documents = with_extra_columns(
        make_documents_df(spark, texts), "id", "log_weight", "is_target", "quality"
    )
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(1000)], LABEL_SCHEMA
    )
    resampled = resample(documents, labels)
    assert resampled.columns == documents.columns
    selected_ids = collect_column_by_id(resampled, "doc_id")
    assert {i for i in range(2000) if i % 4} <= set(selected_ids)
    assert len(selected_ids) < 1560
    assert selected_ids == collect_column_by_id(
        score_importance(documents, labels).where("selected"), "doc_id"
    )


def test_samples_exactly_k_rows_in_proportion_to_weights(spark):
    documents = make_documents_df(spark, ["rain", "wind"] * 20_000)
    labels = documents.where("doc_id % 6 IN (0, 1, 2, 4)").selectExpr(
        "doc_id", "1 AS quality"
    )
    scores = score_importance(documents, labels, ResamplingConfig(share=1 / 32))
    counts_by_weight = Counter(
        collect_column_by_id(scores.where("selected"), "log_weight")
    )
    (low_log_weight, n_low), (high_log_weight, n_high) = sorted(
        counts_by_weight.items()
    )
    assert n_low + n_high == 1250
    assert (
        3
        < n_high / n_low
        == pytest.approx(math.exp(high_log_weight - low_log_weight), rel=0.2)
    )


@pytest.mark.parametrize("tolerance", [0.0, 0.5])
def test_threshold_uses_all_labels_when_target_set_is_capped(spark, tolerance):
    documents = make_documents_df(
        spark, [make_prose(i) if i % 4 else make_spam_text(i) for i in range(400)]
    )
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(400)], LABEL_SCHEMA
    )
    config = ResamplingConfig(tolerance=tolerance, max_labelled=7)
    rows = score_importance(documents, labels, config).collect()
    selected_ids = [row.doc_id for row in rows if row.selected]
    if tolerance:
        assert sum(doc_id % 4 == 0 for doc_id in selected_ids) == 50
    else:
        assert len(selected_ids) == 300


def test_duplicate_rows_tie_and_invalid_labels_define_no_target(spark):
    rows = [(1, "rain")] * 3 + [(2, None), (3, " ")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(
        [(1, 1), (1, 0), (2, None), (None, 1), (99, 1)], LABEL_SCHEMA
    )
    scores = score_importance(documents, labels, ResamplingConfig(share=0.1))
    assert collect_column_by_id(scores, "log_weight") == [0, 0, 0, None, None]
    assert collect_column_by_id(scores, "selected") == [True, True, True, False, False]


def test_keeps_all_texts_without_labels_and_handles_empty_input(spark):
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    documents = spark.createDataFrame(
        [(None, "rain"), (1, make_spam_text(0))], "doc_id long, text string"
    )
    assert resample(documents, empty_labels).count() == 2
    assert resample(make_documents_df(spark, []), empty_labels).isEmpty()
