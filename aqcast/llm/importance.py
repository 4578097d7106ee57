"""Select documents that resemble a target distribution using importance resampling.

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams.
A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, with probability
proportional to weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from aqcast.llm.batches import (
    sanitize_text,
    strings_to_bytes,
    iter_chunk_slices,
    iter_with_memory_release,
    row_sums,
    make_text_udf,
)
from aqcast.llm.sharing import (
    CELLS_SCHEMA,
    to_sparse_cells,
    broadcast_model,
    stored,
    sum_sparse_cells,
)
from aqcast.llm.words import HASH_MULTIPLIER, classify_bytes, hash_words, split_runs
from aqcast.operators.keyed import union_by_name
from aqcast.operators.ordering import get_values_at_ranks

# Sentinel hashes for the start of a text and for a token that repeats the previous one.
_START, _REPEAT = np.uint64(1), np.uint64(2)
# Log ratios are quantized to this step so that sums are exact regardless of summation order.
_RATIO_STEP = 2.0**-20


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for importance resampling.

    Attributes:
        share: Fraction of rows to sample. Defaults to the fraction of labelled documents that are
            positive, increased for as long as the sample stays within ``tolerance``.
        tolerance: Fraction of negative-labelled documents that the enlarged sample may include.
            This prevents random variation in the labels from discarding good text.
        n_buckets: Number of hash buckets in each model.
        smoothing: Average pseudo-count per bucket added to the target model, distributed according
            to the raw model.
        max_labelled: Maximum number of labelled documents used to fit the target model, sampled by
            id hash. The raw model always uses every row, and the sample size uses all labels.
        seed: Seed for the Gumbel noise, which otherwise depends only on the row id.
    """

    share: float | None = None
    tolerance: float = 0.03
    n_buckets: int = 10_007
    smoothing: float = 1.0
    max_labelled: int = 500_000
    seed: int = 0


def score_importance(
    documents: DataFrame,
    labels: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``log_weight``, noisy ``sampling_key`` and ``selected`` flag.

    ``labels`` contains the id column and ``quality``; documents with quality 1 form the target. Null
    labels are ignored, and conflicting labels for an id resolve to the lowest. If the target is
    empty, all weights are 1. Texts without tokens, including null texts, get a null weight and are
    never selected. Rows tied at the selection threshold, such as duplicates, are all selected. Empty
    input returns an empty result. Texts are scored without truncation, and other columns are ignored.
    """
    plan = _build_sampling_plan(documents, labels, config, id_column, text_column)
    return plan.keys.withColumn("selected", plan.takes(col("sampling_key")))


def resample(
    documents: DataFrame,
    labels: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows selected by ``score_importance``, with all their columns.

    Weights are recomputed in the filter, which avoids a join and a shuffle of the texts.
    """
    plan = _build_sampling_plan(documents, labels, config, id_column, text_column)
    return documents.where(plan.takes(plan.key_of_row))


def ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and per-text offsets.

    Tokens are case-sensitive words and runs of symbols. A token that repeats the previous one is
    replaced with a sentinel, so keyword stuffing maps to the same few buckets for any word.
    """
    data, offsets = strings_to_bytes(texts)
    words, offsets = split_runs(data, offsets, classify_bytes(data))
    start_indices = offsets[:-1][np.diff(offsets) > 0]

    def lag_tokens(tokens: np.ndarray) -> np.ndarray:
        previous = np.roll(tokens, 1)
        previous[start_indices] = _START
        return previous

    tokens = hash_words(words)
    tokens = np.where(tokens == lag_tokens(tokens), _REPEAT, tokens)
    ngrams = np.column_stack([tokens, lag_tokens(tokens) * HASH_MULTIPLIER + tokens])
    return (ngrams.ravel() % np.uint64(n_buckets)).astype(np.int64), 2 * offsets


@dataclass(frozen=True)
class _SamplingPlan:
    """The sampling key expression, the materialized keys of all rows, and the selection threshold."""

    key_of_row: Column
    keys: DataFrame
    least_key: float | None

    def takes(self, key: Column) -> Column:
        return coalesce(key >= lit(self.least_key), lit(False))


def _build_sampling_plan(
    documents: DataFrame,
    labels: DataFrame,
    config: ResamplingConfig,
    id_column: str,
    text_column: str,
) -> _SamplingPlan:
    texts = documents.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    target_flags = labels.select(
        col(id_column).alias("id"), (col("quality") == 1).alias("is_target")
    )
    target_flags = stored(
        target_flags.dropna()
        .groupBy("id")
        .agg(F.min("is_target").alias("is_target"))
        .join(texts.select("id").distinct(), "id")
    )
    sample = stored(
        target_flags.orderBy(xxhash64("id"), "id").limit(config.max_labelled)
    )
    flagged_texts = texts.join(broadcast(sample), "id", "left").fillna(
        {"is_target": False}
    )
    raw_counts, target_counts = _count_buckets(
        flagged_texts.select("text", "is_target"), config.n_buckets
    )
    get_log_ratios = broadcast_model(
        documents.sparkSession,
        _compute_log_ratios(raw_counts, target_counts, config.smoothing),
    )

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        buckets, offsets = ngram_buckets(texts, config.n_buckets)
        return pa.array(
            row_sums(get_log_ratios()[buckets], offsets), mask=np.diff(offsets) == 0
        )

    log_weight = make_text_udf(compute_log_weights, "double")(
        sanitize_text(text_column)
    )
    noise = _gumbel_noise(id_column, config.seed)
    weights = stored(documents.select(id_column, log_weight.alias("log_weight")))
    keys = weights.withColumn("sampling_key", col("log_weight") + noise)
    threshold = _find_key_threshold(
        keys.toDF("id", "log_weight", "key"), target_flags, config
    )
    return _SamplingPlan(log_weight + noise, keys, threshold)


def _count_buckets(flagged_texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the occurrences of each bucket in all texts (row 0) and in target texts (row 1)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_buckets), np.int64)
        for batch in iter_with_memory_release(batches):
            is_target = batch["is_target"].to_numpy(zero_copy_only=False)
            for chunk in iter_chunk_slices(batch["text"]):
                buckets, offsets = ngram_buckets(batch["text"][chunk], n_buckets)
                target_mask = np.repeat(is_target[chunk], np.diff(offsets))
                counts[0] += np.bincount(buckets, minlength=n_buckets)
                counts[1] += np.bincount(buckets[target_mask], minlength=n_buckets)
        yield to_sparse_cells(counts)

    return sum_sparse_cells(
        flagged_texts.mapInArrow(count_partition, CELLS_SCHEMA), (2, n_buckets)
    )


def _compute_log_ratios(
    raw_counts: np.ndarray, target_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed = target_counts + smoothing * len(raw_counts) * raw_probs
    return (
        np.rint(np.log(smoothed / smoothed.sum() / raw_probs) / _RATIO_STEP)
        * _RATIO_STEP
    )


def _gumbel_noise(id_column: str, seed: int) -> Column:
    """Derive Gumbel noise from a hash of the id, so it is deterministic across task retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed), id_column), 12)
    return -log(-log((bits + 0.5) / 2.0**52))


def _find_key_threshold(
    keys: DataFrame, target_flags: DataFrame, config: ResamplingConfig
) -> float | None:
    """Return the k-th largest key, using distributed selection because k grows with the corpus."""
    keys = keys.dropna(subset="key")
    if config.share is None:
        # Without positive labels there is no signal to rank rows by, so select them all.
        positive_rate = (
            target_flags.agg(avg(col("is_target").cast("int"))).first()[0] or 1.0
        )
        negative_keys = stored(
            keys.join(target_flags.where("NOT is_target"), "id", "left_semi")
        )
        pools = {"all": (keys, positive_rate), "bad": (negative_keys, config.tolerance)}
    else:
        pools = {"all": (keys, config.share)}
    pool_dfs = [
        df.select("key", lit(name).alias("pool"), lit(fraction).alias("share"))
        for name, (df, fraction) in pools.items()
    ]
    pool_thresholds = get_values_at_ranks(
        union_by_name(*pool_dfs),
        ["pool", "share"],
        col("key"),
        least=lambda n_keys: n_keys - ceil(n_keys * col("share")) + 1,
    )
    return pool_thresholds.agg(F.min("least")).first()[0]
