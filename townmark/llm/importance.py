"""Quality selection by importance resampling (Xie et al., 2023).

Two hashed bag-of-n-grams models with the same buckets are fitted to the target text and the raw
corpus. A document's importance weight is the ratio of its probabilities under the two models.
Adding Gumbel noise to the log weights and taking the top k samples k documents, without
replacement, in proportion to their weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from townmark.llm.arrays import Ragged, make_struct_array, text_slices
from townmark.llm.batches import batch_udf, limit_batch_size
from townmark.llm.words import hash_words, mix_hashes
from townmark.operators.ordering import with_row_number
from townmark.sources.scratch import materialize

N_BUCKETS = 1 << 14

# Log weights grow with document length, so sampling normalizes them to this many n-grams.
PASSAGE_NGRAMS = 256

# Repeated-token bigrams such as "buy buy" are individually too rare to affect their hash buckets,
# so they all share this reserved bucket.
_REPETITION_BUCKET = 0


def ngram_buckets(texts: pa.Array, n_buckets: int) -> Ragged:
    """Return two hash buckets per token: its unigram and the bigram it ends. Case-sensitive."""
    tokens = hash_words(texts, part_punctuation=True)
    prev_tokens = np.roll(tokens.values, 1)
    prev_tokens[tokens.offsets[:-1][tokens.lengths > 0]] = 0
    hashes = np.stack([tokens.values, mix_hashes(~prev_tokens) + tokens.values], axis=1)
    buckets = 1 + (
        (hashes >> np.uint64(32)) * np.uint64(n_buckets - 1) >> np.uint64(32)
    )
    buckets[prev_tokens == tokens.values, 1] = _REPETITION_BUCKET
    return Ragged(buckets.ravel().view(np.int64), 2 * tokens.offsets)


def count_ngrams(documents: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count n-grams per bucket across all texts. Only bucket totals are collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in text_slices(batch["text"] for batch in batches):
            counts += np.bincount(
                ngram_buckets(texts, n_buckets).values, minlength=n_buckets
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "ngrams": counts[nonzero_buckets]}
        )

    limit_batch_size(documents.sparkSession)
    subtotals = documents.select("text").mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    totals = subtotals.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    counts = np.zeros(n_buckets)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, prior_count: float
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target model is smoothed towards the raw model, so low-count buckets have little effect on
    a document's weight.
    """
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + prior_count) / (expected_counts + prior_count))


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from a hash of the document, so task retries are deterministic."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    return -log(-log((bits + 0.5) / 2**52))


def _gumbel_key(weight: Column, noise: Column) -> Column:
    return (
        weight["log_weight"] / greatest(weight["n_ngrams"], lit(1)) * PASSAGE_NGRAMS
        + noise
    )


def _compute_log_weights(ratios: np.ndarray) -> Column:
    @batch_udf("log_weight double, n_ngrams long")
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            buckets = ngram_buckets(texts, len(ratios))
            weights = pa.array(buckets.sums(ratios), mask=buckets.lengths == 0)
            yield make_struct_array(log_weight=weights, n_ngrams=buckets.lengths)

    return compute_weights("text")


def _kth_largest_key(weighted: DataFrame, k: int) -> float:
    keys = weighted.select("gumbel_key").dropna()
    ranked = with_row_number(keys, "position", [desc("gumbel_key")])
    (cutoff,) = ranked.filter(col("position") <= k).agg(F.min("gumbel_key")).first()
    return math.inf if cutoff is None else cutoff


@dataclass(frozen=True)
class ResamplingResult:
    """A sample of a corpus. A document is selected if its Gumbel key is at least the cutoff.

    ``verdicts`` has one row per document: doc_id, n_ngrams, log_weight, gumbel_key and kept.
    """

    verdicts: DataFrame
    ratios: np.ndarray
    cutoff: float
    seed: int

    def keep_drawn(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns. Recomputes weights to avoid a shuffle."""
        key = _gumbel_key(_compute_log_weights(self.ratios), _gumbel_noise(self.seed))
        return documents.filter(key >= self.cutoff)


def resample(
    documents: DataFrame,
    target: DataFrame,
    k: int | None = None,
    tolerance: float = 0.25,
    n_buckets: int = N_BUCKETS,
    prior_count: float = 10.0,
    seed: int = 0,
) -> ResamplingResult:
    """Sample k documents (doc_id, text) to approximate the target's text distribution.

    If k is None, it defaults to the number of documents whose log weight per n-gram is at least
    ``-tolerance``. A clean corpus is then kept in full, and a noisy one shrinks by its fraction of
    low-quality documents.

    Null or blank texts have a null weight and are never sampled. Rows with the same id and text
    get the same key and outcome, so a tie at the cutoff can select more than k rows. Null ids get
    no special treatment. An empty target gives all texts the same weight, an empty corpus returns
    no rows, and other columns are not read.
    """
    counts = count_ngrams(target, n_buckets), count_ngrams(documents, n_buckets)
    ratios = log_ratios(*counts, prior_count)
    weight = _compute_log_weights(ratios).alias("weight")
    noise = _gumbel_noise(seed).alias("noise")
    key = _gumbel_key(col("weight"), col("noise")).alias("gumbel_key")
    weighted = materialize(
        documents.select("doc_id", weight, noise).select(
            "doc_id", "weight.n_ngrams", "weight.log_weight", key
        )
    )
    if k is None:
        k = weighted.filter(col("log_weight") >= -tolerance * col("n_ngrams")).count()
    cutoff = _kth_largest_key(weighted, k)
    is_selected = coalesce(col("gumbel_key") >= cutoff, lit(False))
    return ResamplingResult(
        weighted.withColumn("kept", is_selected), ratios, cutoff, seed
    )
