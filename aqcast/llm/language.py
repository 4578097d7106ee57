"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as TF-IDF vectors of hashed n-grams. The weights are trained with follow-the-
regularised-leader (FTRL-Proximal) under an elastic-net penalty, whose L1 term zeroes most of them.
The probabilities are then calibrated by temperature scaling on a held-out set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from aqcast.functions.arrays import literal_array
from aqcast.llm.batches import (
    MAX_CHUNK_ROWS,
    sanitize_text,
    to_code_points,
    unique_counts,
    iter_chunk_slices,
    iter_with_memory_release,
    offsets_to_row_indices,
    row_sums,
    make_text_metric_udf,
)
from aqcast.llm.sharing import (
    CELLS_SCHEMA,
    to_sparse_cells,
    broadcast_model,
    stored,
    sum_sparse_cells,
)

UNDETERMINED = "und"

# An odd 32-bit constant with well-mixed bits, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each byte of text yields several n-grams, so keep chunks small enough to fit in the CPU cache.
_MAX_CHUNK_BYTES = 2**17
_CALIBRATION_MODULUS = 5
_TEMPERATURES = np.geomspace(0.02, 20, 301)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters of the language identification model.

    Attributes:
        longest_ngram: Maximum n-gram length in characters; the minimum is 1.
        feature_bits: N-grams are hashed into ``2**feature_bits`` features. At most 20.
        max_per_language: Approximate cap on the texts per language used for training and
            calibration. Larger languages are downsampled; document frequencies use all rows.
        max_languages: Maximum number of distinct labels, to bound the model size. Exceeding it
            raises an error.
        texts_per_task: Number of texts each task runs FTRL on. Weights are averaged across tasks.
        epochs: Number of passes each task makes over its texts.
        alpha: FTRL learning rate.
        beta: Smoothing term that damps the learning rate for rarely seen features.
        l1: L1 regularisation strength, which makes the weights sparse.
        l2: L2 regularisation strength, which keeps the weights small.
    """

    longest_ngram: int = 4
    feature_bits: int = 18
    max_per_language: int = 2500
    max_languages: int = 200
    texts_per_task: int = 2000
    epochs: int = 3
    alpha: float = 0.1
    beta: float = 0.02
    l1: float = 0.01
    l2: float = 0.1

    def __post_init__(self):
        if MAX_CHUNK_ROWS << self.feature_bits > 2**32:
            raise ValueError("feature_bits can be at most 20")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its size depends on the config and languages, not on the corpus size.

    ``weights`` has one column per language and one row per feature with a non-zero weight.
    ``weight_rows`` maps each feature to its row index, or to -1 if it has no row.
    """

    training: TrainingConfig
    languages: tuple[str, ...]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated score of each language for each text."""
        features, values, offsets = _tf_idf(texts, self.idf, self.training)
        row_indices = self.weight_rows[features]
        active = np.flatnonzero(row_indices >= 0)
        terms = self.weights.take(row_indices[active], axis=0) * values[active, None]
        return row_sums(terms, np.searchsorted(active, offsets)).astype(np.float64)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its calibrated probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probs = np.exp(
                _log_softmax(self.logits(texts.filter(has_letter)) / self.temperature)
            )
            labels[has_letter] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[has_letter] = probs.max(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    labelled_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the full text of the rows that have a label and non-empty text.

    The training sample is deduplicated by text. If no rows qualify, the model has no languages.
    """
    df = labelled_df.select(
        sanitize_text(text_column), col(label_column).cast("string")
    )
    df = df.toDF("text", "lang").where(col("lang").isNotNull() & (col("text") != ""))
    lang_counts = dict(
        df.groupBy("lang").count().orderBy("lang").take(config.max_languages + 1)
    )
    if len(lang_counts) > config.max_languages:
        raise ValueError(
            f"{label_column} holds more than {config.max_languages} languages"
        )
    if not lang_counts:
        return LanguageModel(config, (), np.empty(0), np.empty(0), np.empty((0, 0)))

    doc_freqs = _document_frequencies(df, config)
    idf = (1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_freqs))).astype(
        np.float32
    )
    sample_df = stored(_sample_per_language(df, lang_counts, config.max_per_language))
    is_holdout = col("calibrates")
    weights = _fit_averaged_weights(
        sample_df.where(~is_holdout), idf, len(lang_counts), config
    )
    has_weight = weights.any(axis=1)
    weight_rows = np.where(has_weight, np.cumsum(has_weight) - 1, -1).astype(np.int32)
    model = LanguageModel(
        config, tuple(lang_counts), idf, weight_rows, weights[has_weight]
    )
    return replace(
        model, temperature=_fit_temperature(sample_df.where(is_holdout), model)
    )


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. Duplicate rows get identical results, and
    empty input gives empty output. Existing ``lang_pred`` and ``score`` columns are overwritten;
    all other columns pass through.
    """
    get_model = broadcast_model(documents_df.sparkSession, model)
    predict_udf = make_text_metric_udf(
        lambda texts: get_model().predict(texts),
        "lang_pred string, score double",
        _MAX_CHUNK_BYTES,
    )
    prediction = predict_udf(sanitize_text(text_column))
    return documents_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _term_counts(texts: pa.Array, config: TrainingConfig) -> tuple[np.ndarray, ...]:
    """Return each text's hashed n-gram counts in CSR form: (features, counts, offsets)."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    code_points, offsets = to_code_points(padded)
    code_points = np.maximum(code_points, ord(" "))
    bits = config.feature_bits
    text_keys = offsets_to_row_indices(offsets, np.uint32) << bits
    keys = np.empty((config.longest_ngram, len(code_points)), np.uint32)
    prefix_hashes = np.zeros_like(code_points)
    for ngram_keys in keys:
        hashes = (prefix_hashes + code_points) * _HASH_MULTIPLIER
        np.bitwise_or(text_keys, hashes >> (32 - bits), out=ngram_keys)
        prefix_hashes[1:] = hashes[:-1]
        prefix_hashes[offsets[:-1]] = 0
    keys, counts = unique_counts(keys.ravel())
    starts = np.searchsorted(keys, text_keys[offsets[:-1]])
    return (keys & (2**bits - 1)).astype(np.int64), counts, np.append(starts, len(keys))


def _tf_idf(
    texts: pa.Array, idf: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised, sublinear TF-IDF vectors in CSR form: (features, values, offsets)."""
    features, counts, offsets = _term_counts(texts, config)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(row_sums(np.square(values), offsets))
    return features, values / np.repeat(norms, np.diff(offsets)), offsets


def _document_frequencies(df: DataFrame, config: TrainingConfig) -> np.ndarray:
    n_features = 2**config.feature_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(n_features, np.int64)
        for batch in iter_with_memory_release(batches):
            for chunk in iter_chunk_slices(batch["text"], _MAX_CHUNK_BYTES):
                np.add.at(doc_freqs, _term_counts(batch["text"][chunk], config)[0], 1)
        yield to_sparse_cells(doc_freqs)

    return sum_sparse_cells(
        df.select("text").mapInArrow(count_partition, CELLS_SCHEMA), (n_features,)
    )


def _sample_per_language(
    df: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to about ``limit`` distinct texts per language, using a hash of the text.

    ``label`` is the language index, and ``calibrates`` flags rows held out for calibration.
    Languages with very few texts have no held-out rows.
    """
    label = array_position(lit(list(lang_counts)), col("lang")).cast("int") - 1
    lang_count = get(literal_array(list(lang_counts.values()), "bigint"), col("label"))
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    is_holdout = pmod(xxhash64("draw", "label"), _CALIBRATION_MODULUS) == 0
    return (
        df.select("text", label.alias("label"), uniform_hash.alias("draw"))
        .where(col("draw") * lang_count < limit)
        .dropDuplicates(["label", "draw"])
        .withColumn("calibrates", is_holdout & (lang_count >= 2 * _CALIBRATION_MODULUS))
    )


def _fit_averaged_weights(
    train_df: DataFrame, idf: np.ndarray, n_languages: int, config: TrainingConfig
) -> np.ndarray:
    """Run FTRL on shards of the training sample in parallel and average the resulting weights."""
    n_shards = max(1, math.ceil(train_df.count() / config.texts_per_task))
    shape = (len(idf), n_languages)

    def train_shard(shard: pa.Table) -> pa.Table:
        texts = shard["text"].combine_chunks()
        vectors = []
        for chunk in iter_chunk_slices(texts, _MAX_CHUNK_BYTES):
            features, values, offsets = _tf_idf(texts[chunk], idf, config)
            vectors += [(features[a:b], values[a:b]) for a, b in pairwise(offsets)]
        labels = shard["label"].to_numpy()
        order = np.lexsort((labels, shard["draw"].to_numpy()))
        weights = fit_ftrl([(*vectors[i], labels[i]) for i in order], shape, config)
        return pa.Table.from_batches([to_sparse_cells(weights / n_shards)])

    shards = train_df.withColumn("part", pmod(xxhash64("draw"), n_shards)).groupBy(
        "part"
    )
    return sum_sparse_cells(
        shards.applyInArrow(train_shard, CELLS_SCHEMA), shape
    ).astype(np.float32)


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    shape: tuple[int, int],
    config: TrainingConfig,
) -> np.ndarray:
    """Fit weights to (features, values, label) examples with FTRL-Proximal on the softmax loss."""
    # The per-coordinate accumulators of FTRL: z sums adjusted gradients, n sums squared gradients.
    z_accum = np.zeros(shape, np.float32)
    n_accum = np.zeros(shape, np.float32)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        denominator = (config.beta + sqrt_n) / config.alpha + config.l2
        return (np.clip(z, -config.l1, config.l1) - z) / denominator

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for index in rng.permutation(len(examples)):
            features, values, label = examples[index]
            z, n = z_accum.take(features, axis=0), n_accum.take(features, axis=0)
            sqrt_n = np.sqrt(n)
            weights = compute_weights(z, sqrt_n)
            errors = np.exp(_log_softmax(values @ weights))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            n += np.square(gradient)
            z_accum[features] = (
                z + gradient - (np.sqrt(n) - sqrt_n) / config.alpha * weights
            )
            n_accum[features] = n
    return compute_weights(z_accum, np.sqrt(n_accum))


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises cross-entropy on the size-capped held-out set.

    Label smoothing adds one pseudo-error. Without it, a perfectly classified sample would drive
    the temperature to zero.
    """
    get_model = broadcast_model(holdout_df.sparkSession, model)
    logits_udf = make_text_metric_udf(
        lambda texts: pa.array(list(get_model().logits(texts))),
        "array<double>",
        _MAX_CHUNK_BYTES,
    )
    table = holdout_df.select(
        "label", logits_udf(col("text")).alias("logits")
    ).toArrow()
    if not len(table):
        return 1.0
    logits = np.stack(table["logits"].to_numpy())
    smoothing = 1 / (len(table) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(table)), table["label"].to_numpy()] += 1 - smoothing
    return float(
        max(_TEMPERATURES, key=lambda t: (targets * _log_softmax(logits / t)).sum())
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
