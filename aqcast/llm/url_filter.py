"""URL filtering with allow/block rules, falling back to two character-level language models.

One variable-order Markov model with Witten-Bell smoothing is trained on the URLs the rules accept,
and another on those they reject. A URL's score is its per-character log-likelihood ratio. Platt
scaling, fitted on held-out URLs, converts the score to a block probability.

The n-gram counts grow with the input, so they are kept in a DataFrame. URLs are scored in blocks,
each joined to the counts for its own distinct n-grams and contexts.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    exp,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    translate,
    when,
    xxhash64,
)

from aqcast.llm.batches import (
    sanitize_text,
    unique_counts,
    strings_to_bytes,
    iter_chunk_slices,
    row_sums,
)
from aqcast.llm.sharing import count_required_blocks, stored

ALLOW, BLOCK = "allow", "block"

# A character is encoded as its byte value plus one; _EDGE marks the start and end of a URL. An
# n-gram is bit-packed into one integer, so shifting out the last character gives its context.
_EDGE, _CHARACTER_BITS = 257, 9
_CALIBRATION_MODULUS = 5
# Limits task memory: each byte in a block can pull in the counts for one n-gram of every length.
_BLOCK_BYTES = 2**18
_CLASS_LABELS = ("accepted", "rejected")
_TOTALS, _KINDS = (
    [f"{label}_{stat}" for label in _CLASS_LABELS] for stat in ("total", "kinds")
)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class _Counts:
    """Lookup table of count rows, indexed by sorted keys."""

    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, *columns: str) -> "_Counts":
        keys, *count_columns = table.select(["key", *columns]).sort_by("key").columns
        rows = np.column_stack(
            [np.append(column.to_numpy(), 0.0) for column in count_columns]
        )
        return cls(np.append(keys.to_numpy(), np.iinfo(np.int64).max), rows)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Return the row for each key, or zeros if the key is missing."""
        indices = np.searchsorted(self.keys, keys)
        return self.rows[np.where(self.keys[indices] == keys, indices, -1)]


@dataclass(frozen=True)
class UrlModel:
    """Markov models of accepted and rejected URLs, with their calibration parameters.

    Attributes:
        counts: One row per packed character sequence (``key``). For each class, holds its count
            as an n-gram, its count as a context, and the number of distinct characters that
            follow it.
        slope: Log-odds of blocking per unit of score.
        intercept: Log-odds of blocking at a score of 0.
    """

    order: int
    counts: DataFrame
    slope: float = 1.0
    intercept: float = 0.0

    def scores(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        """Return each distinct ``url`` with its ``score``, treating null URLs as empty.

        The score is the per-character log-likelihood under the rejected model minus that under
        the accepted model.
        """
        order = self.order

        def extract_lookup_keys(block: pa.Table) -> pa.Table:
            ngrams = unique_counts(
                _ngrams(block["url"].combine_chunks(), order)[0].ravel()
            )[0]
            keys = unique_counts(np.concatenate([ngrams, ngrams >> _CHARACTER_BITS]))[0]
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(keys)), "key": keys}
            )

        def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
            urls = block["url"].combine_chunks()
            return pa.table({"url": urls, "score": _score_urls(urls, counts, order)})

        urls = stored(pages.select(sanitize_text(url_column).alias("url")).distinct())
        n_blocks = count_required_blocks(urls, octet_length("url") + 1, _BLOCK_BYTES)
        # Salt the hash, because the unsalted hash already selects the calibration split.
        block_id = pmod(xxhash64(lit("block"), "url"), n_blocks)
        blocks = urls.withColumn("block", block_id).groupBy("block")
        block_counts = blocks.applyInArrow(
            extract_lookup_keys, "block long, key long"
        ).join(self.counts, "key")
        cogrouped = blocks.cogroup(block_counts.groupBy("block"))
        return stored(cogrouped.applyInArrow(score_block, "url string, score double"))


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add the ``apply_rules`` columns and ``block_probability``, and assign every row a verdict.

    If no rule matches, a URL is blocked when its probability is strictly above ``block_threshold``.
    Null URLs are treated as empty. If ``model`` is omitted, one is fitted on all URLs that match a
    rule; if none match, every probability is 0.5. URLs are never truncated for scoring, duplicates
    count once in training, and empty input gives empty output. Existing columns are preserved
    unless they share a name with a new column, in which case they are overwritten.
    """
    labelled_df = apply_rules(pages, rules, url_column)
    if model is None:
        model = fit_url_model(labelled_df, url_column=url_column)
    scores = model.scores(labelled_df, url_column).alias("scored")
    log_odds = model.slope * col("scored.score") + model.intercept
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    scored_df = (
        labelled_df.drop("block_probability")
        .alias("ruled")
        .join(scores, sanitize_text(f"ruled.{url_column}") == col("scored.url"), "left")
        .select("ruled.*", (1 / (1 + exp(-log_odds))).alias("block_probability"))
    )
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))


def apply_rules(
    pages: DataFrame, rules: Mapping[str, str], url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, and the matching ``rule`` with its ``verdict``.

    ``rules`` is a hand-written mapping such as ``{"org/": "allow", "example.org/es/": "block"}``.
    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins, with ties broken by the longer host. ``rule`` and ``verdict`` are null if no
    rule matches. A URL that is null or lacks ``://`` has an empty host and path.
    """
    if unknown := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {', '.join(sorted(unknown))}"
        )
    host, path = (
        regexp_extract(sanitize_text(url_column), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)

    def matches_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(f".{domain.lower()}")
        return in_domain & col("path").startswith(slash + path_prefix)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    matched_rule = coalesce(
        *(when(matches_rule(rule), rule) for rule in sorted_rules), lit(None)
    )
    is_blocked = col("rule").isin([rule for rule in rules if rules[rule] == BLOCK])
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", matched_rule.cast("string"))
        .withColumn(
            "verdict", when(is_blocked, BLOCK).when(col("rule").isNotNull(), ALLOW)
        )
    )


def fit_url_model(
    labelled_df: DataFrame,
    order: int = 6,
    url_column: str = "url",
    verdict_column: str = "verdict",
) -> UrlModel:
    """Fit a model on the distinct URLs that have a verdict, holding out 20% for calibration.

    Each character is predicted from up to ``order - 1`` preceding characters (at most 6). Rare
    n-grams and contexts are not pruned.
    """
    if not 1 <= order * _CHARACTER_BITS < 64:
        raise ValueError("order must be from 1 to 7")
    urls = labelled_df.select(
        sanitize_text(url_column), col(verdict_column) == BLOCK
    ).toDF("url", "blocked")
    urls = stored(urls.dropna().distinct())
    is_held_out = pmod(xxhash64("url"), _CALIBRATION_MODULUS) == 0
    ngrams = stored(_count_ngrams(urls.where(~is_held_out), order))
    contexts = ngrams.groupBy(shiftright("ngram", _CHARACTER_BITS).alias("key")).agg(
        *(
            F.sum(label).alias(total_column)
            for label, total_column in zip(_CLASS_LABELS, _TOTALS)
        ),
        *(
            count_if(col(label) > 0).alias(distinct_column)
            for label, distinct_column in zip(_CLASS_LABELS, _KINDS)
        ),
    )
    counts = (
        ngrams.withColumnRenamed("ngram", "key").join(contexts, "key", "full").fillna(0)
    )
    model = UrlModel(order, stored(counts))

    # Score magnitudes are at most in the tens, so a 0.01-bin histogram is small enough to collect.
    held_out = urls.where(is_held_out)
    scored_df = held_out.join(model.scores(held_out), "url").select(
        F.round("score", 2).alias("score"), col("blocked").cast("int")
    )
    histogram = sorted(scored_df.groupBy("score", "blocked").count().collect())
    slope, intercept = _fit_platt_scaling(*np.array(histogram, float).reshape(-1, 3).T)
    return replace(model, slope=slope, intercept=intercept)


def _score_urls(urls: pa.Array, counts: pa.Table, order: int) -> np.ndarray:
    """Score URLs, given the model's counts for all of their n-grams and contexts."""
    ngram_counts = _Counts.of(counts, *_CLASS_LABELS)
    context_counts = _Counts.of(counts, *_TOTALS, *_KINDS)
    ngrams, offsets = _ngrams(urls, order)
    _, first_indices, inverse = np.unique(
        ngrams[-1], return_index=True, return_inverse=True
    )
    probs = np.full((len(first_indices), 2), 1 / _EDGE)
    for keys in ngrams[:, first_indices]:
        totals, n_distinct = np.hsplit(context_counts[keys >> _CHARACTER_BITS], 2)
        smoothed = (ngram_counts[keys] + n_distinct * probs) / np.maximum(
            totals + n_distinct, 1
        )
        probs = np.where(totals > 0, smoothed, probs)
    return row_sums(np.log(probs[:, 1] / probs[:, 0])[inverse], offsets) / np.diff(
        offsets
    )


def _ngrams(urls: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1- to ``order``-grams ending at each character or end marker, and URL offsets."""
    data, offsets = strings_to_bytes(urls)
    characters = np.insert(data.astype(np.int64) + 1, offsets[1:], _EDGE)
    offsets = offsets + np.arange(len(offsets))
    ngrams, start_context = [characters], 0
    for _ in range(1, order):
        start_context = start_context << _CHARACTER_BITS | _EDGE
        contexts = np.roll(ngrams[-1], 1)
        contexts[offsets[:-1]] = start_context
        ngrams.append(contexts << _CHARACTER_BITS | characters)
    return np.stack(ngrams), offsets


def _count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["url"]):
                ngrams, offsets = _ngrams(batch["url"][chunk], order)
                blocked = batch["blocked"][chunk].to_numpy(zero_copy_only=False)
                labels = np.repeat(blocked, np.diff(offsets))
                for label in (0, 1):
                    keys, n = unique_counts(ngrams[:, labels == label].ravel())
                    yield pa.record_batch(
                        {
                            "ngram": keys,
                            "accepted": n * (1 - label),
                            "rejected": n * label,
                        }
                    )

    counts = urls.mapInArrow(
        count_partition, "ngram long, accepted long, rejected long"
    )
    return counts.groupBy("ngram").agg(
        *(F.sum(label).alias(label) for label in _CLASS_LABELS)
    )


def _fit_platt_scaling(
    scores: np.ndarray, blocked: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps. Empty input gives slope 1 and intercept 0."""
    n_blocked = counts @ blocked
    n_allowed = counts @ (1 - blocked)
    targets = np.where(blocked, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2))
    features = np.column_stack([scores, np.ones_like(scores)])
    prior = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        log_odds = features @ params
        log_loss = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + np.square(params - prior).sum() / 2

    params = prior
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ params))
        gradient = features.T @ (counts * (probs - targets)) + params - prior
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = min((params - step / 2**halvings for halvings in range(20)), key=loss)
    return float(params[0]), float(params[1])
