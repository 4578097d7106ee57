"""Out-of-distribution filtering for language identification.

A classifier spreads all probability over the languages it was trained on, so it cannot reject an
unknown one. The *familiarity* score fills that gap: it is the fraction of a text's character
n-grams that are common in the labelled texts. Typical scores depend on the script, so each language
has its own threshold.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, when

from aqcast.llm.batches import (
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
    sum_sparse_cells,
)

_NGRAM, _BITS = 4, 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_CHUNK_BYTES = 2**17
_IS_LETTER = np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))
# An n-gram is common if its document frequency exceeds this fraction of the smallest language's
# document count. Presence alone is a weak signal, since a large corpus fills every hash bucket.
_COMMON_SHARE = 0.01
# Each language's threshold is a fraction of a low quantile of its own texts' familiarity scores.
_BAR_PART, _BAR_QUANTILE = 0.75, 0.05


def fit_familiarity_filter(
    labelled_df: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> Callable[[str, str], Column]:
    """Fit per-language familiarity thresholds and return a predicate that applies them.

    The predicate takes the names of a text column and a language column. Fitting uses all rows with
    a label and non-empty text. A score may fall one standard error below the threshold, which makes
    the filter more lenient on short texts. Unknown languages always pass.
    """
    train_df = labelled_df.select(
        sanitize_text(text_column), col(label_column).cast("string")
    )
    train_df = train_df.toDF("text", "lang").where(
        col("lang").isNotNull() & (col("text") != "")
    )
    min_lang_count = (
        train_df.groupBy("lang").count().agg(F.min("count")).first()[0] or 0
    )
    doc_freqs = sum_sparse_cells(
        train_df.select("text").mapInArrow(_count_document_frequencies, CELLS_SCHEMA),
        (2**_BITS,),
    )

    def score_familiarity(column: str, doc_counts: np.ndarray, margin: float) -> Column:
        get_common_mask = broadcast_model(
            train_df.sparkSession, doc_counts > _COMMON_SHARE * min_lang_count
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            buckets, offsets = _ngram_buckets(texts)
            n_ngrams = np.maximum(np.diff(offsets), 1)
            n_common = row_sums(
                get_common_mask().take(buckets).astype(np.int32), offsets
            )
            return pa.array(n_common / n_ngrams + margin / np.sqrt(n_ngrams))

        return make_text_metric_udf(score_batch, "double", _MAX_CHUNK_BYTES)(
            sanitize_text(column)
        )

    # Leave-one-out: counting a text towards its own score would inflate the threshold.
    train_score = F.round(score_familiarity("text", doc_freqs - 1, margin=0.0), 2)
    by_language = train_df.select("lang", train_score.alias("share")).groupBy("lang")
    thresholds = by_language.agg(
        _BAR_PART * percentile("share", _BAR_QUANTILE)
    ).collect()

    def is_familiar(text: str, language: str) -> Column:
        threshold = coalesce(
            *(when(col(language) == lang, value) for lang, value in thresholds),
            lit(0.0)
        )
        return score_familiarity(text, doc_freqs, margin=0.5) >= threshold

    return is_familiar


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram ending at each letter, and the per-text offsets."""
    code_points, offsets = to_code_points(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    code_points = np.maximum(code_points, ord(" "))
    prefix_hashes = np.zeros_like(code_points)
    for _ in range(_NGRAM):
        hashes = (prefix_hashes + code_points) * _HASH_MULTIPLIER
        prefix_hashes[1:] = hashes[:-1]
        prefix_hashes[offsets[:-1]] = 0
    letter_indices = np.flatnonzero(_IS_LETTER.take(code_points))
    return hashes.take(letter_indices) >> (32 - _BITS), np.searchsorted(
        letter_indices, offsets
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the document frequency of each hash bucket within one partition."""
    doc_freqs = np.zeros(2**_BITS, np.int64)
    for batch in iter_with_memory_release(batches):
        for chunk in iter_chunk_slices(batch["text"], _MAX_CHUNK_BYTES):
            buckets, offsets = _ngram_buckets(batch["text"][chunk])
            doc_bucket_keys, _ = unique_counts(
                offsets_to_row_indices(offsets, np.uint32) << _BITS | buckets
            )
            np.add.at(doc_freqs, doc_bucket_keys & (2**_BITS - 1), 1)
    yield to_sparse_cells(doc_freqs)
