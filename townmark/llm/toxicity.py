"""A bag-of-subwords toxicity classifier (based on Joulin et al., 2016; Bojanowski et al., 2017).

Each text is represented as a bag of the hashed character n-grams of its words. Their embeddings are
mean-pooled and fed to a linear softmax layer, and both are trained jointly. A misspelling unseen in
training still shares n-grams, and therefore embeddings, with the correctly spelled word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from townmark.llm.arrays import (
    SLICE_BYTES,
    Ragged,
    as_objects,
    lengths_to_offsets,
    text_slices,
)
from townmark.llm.batches import batch_udf
from townmark.llm.optimizer import Adam
from townmark.llm.sharing import share
from townmark.llm.words import ngram_hashes, mix_hashes, split_words
from townmark.operators.ordering import with_running_total
from townmark.sources.scratch import materialize

NGRAM_LENGTHS = (3, 4, 5, 6)

# Cap each word's count at one plus this fraction of the text's words, so repeats cannot dominate.
MAX_WORD_SHARE = 0.01

# Per-row overhead charged to the sample budget, so that the number of short texts is also bounded.
_ROW_BYTES = 64
_SIDES = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_bytes`` caps the sample; ``sparsity`` is the embedding L1 penalty."""

    max_bytes: int = 16 << 20
    n_buckets: int = 1 << 22
    dimensions: int = 4
    steps: int = 150
    learning_rate: float = 0.3
    sparsity: float = 5e-6
    seed: int = 0


class Model(NamedTuple):
    """Embeddings for the active hash ``buckets``, and a softmax layer over (non-toxic, toxic)."""

    n_buckets: int
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class _BagsOfWords(NamedTuple):
    """Distinct (text, word) pairs. ``share`` is the mean-pooling weight of the word's subwords."""

    text: np.ndarray
    word: np.ndarray
    share: np.ndarray
    vocabulary: pa.Array


def _build_bags_of_words(texts: pa.Array) -> _BagsOfWords:
    words, vocabulary = split_words(pc.utf8_lower(texts), part_punctuation=True)
    vocabulary = vocabulary.cast(pa.large_string())
    padded_lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    n_subwords = sum(
        np.maximum(padded_lengths - length + 1, 0) for length in NGRAM_LENGTHS
    )
    pairs, counts = np.unique(words.owners() << 32 | words.values, return_counts=True)
    text_ids, word_ids = np.divmod(pairs, 1 << 32)
    capped_counts = np.minimum(counts, 1 + MAX_WORD_SHARE * words.lengths[text_ids])
    return _BagsOfWords(
        text_ids, word_ids, capped_counts / words.sums(n_subwords)[text_ids], vocabulary
    )


def _build_bags_of_words_batched(texts: pa.Array) -> _BagsOfWords:
    """Run ``_build_bags_of_words`` in batches, for inputs too large to tokenize at once."""
    batches = list(text_slices([texts])) or [texts]
    batch_bags = list(map(_build_bags_of_words, batches))
    words = pa.concat_arrays(
        [bags.vocabulary for bags in batch_bags]
    ).dictionary_encode()
    word_id_maps = Ragged(
        words.indices.to_numpy(),
        lengths_to_offsets([len(b.vocabulary) for b in batch_bags]),
    )
    text_offsets = lengths_to_offsets(list(map(len, batches)))[:-1]
    reindexed = [
        (bags.text + offset, word_id_map[bags.word], bags.share)
        for bags, offset, word_id_map in zip(
            batch_bags, text_offsets, word_id_maps.rows(), strict=True
        )
    ]
    return _BagsOfWords(
        *map(np.concatenate, zip(*reindexed, strict=True)), words.dictionary
    )


def _iter_subword_buckets(
    vocabulary: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (word ids, hash buckets) for the n-grams of the space-padded words."""
    offset = 0
    for words in text_slices([vocabulary], SLICE_BYTES // 8):
        padded = [f" {word} " for word in as_objects(words)]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        characters = Ragged(
            code_points.astype(np.uint64), lengths_to_offsets(list(map(len, padded)))
        )
        for length in NGRAM_LENGTHS:
            ngrams = ngram_hashes(characters, length)
            buckets = mix_hashes(ngrams.values) % np.uint64(n_buckets)
            yield offset + ngrams.owners(), buckets.view(np.int64)
        offset += len(words)


def _index_subwords(
    vocabulary: pa.Array, buckets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return a 2 x N array of (word id, index into ``buckets``) for the n-grams in those buckets."""
    bucket_to_index = np.full(n_buckets, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    matches = [np.empty((2, 0), np.int64)]
    for word_ids, ngram_buckets in _iter_subword_buckets(vocabulary, n_buckets):
        indices = bucket_to_index[ngram_buckets]
        matches.append(np.stack([word_ids[indices >= 0], indices[indices >= 0]]))
    return np.concatenate(matches, axis=1)


def _find_toxic_buckets(
    bags: _BagsOfWords, signed_weights: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the buckets that are over 1.5 times as frequent in toxic texts as in non-toxic ones."""
    scaled_weights = np.where(signed_weights > 0, 1.0, 1.5) * signed_weights
    word_scores = np.bincount(
        bags.word, bags.share * scaled_weights[bags.text], len(bags.vocabulary)
    )
    bucket_scores = np.zeros(n_buckets)
    for word_ids, ngram_buckets in _iter_subword_buckets(bags.vocabulary, n_buckets):
        np.add.at(bucket_scores, ngram_buckets, word_scores[word_ids])
    return np.flatnonzero(bucket_scores > 0)


def _compute_logit_margins(
    bags: _BagsOfWords, subwords: np.ndarray, model: Model, n_texts: int
) -> np.ndarray:
    """Return the toxic minus the non-toxic logit. Projecting before pooling gives the same result."""
    projected = model.embeddings @ (model.weights @ _SIDES)
    word_margins = np.bincount(
        subwords[0], projected[subwords[1]], len(bags.vocabulary)
    )
    return (
        np.bincount(bags.text, bags.share * word_margins[bags.word], n_texts)
        + model.bias @ _SIDES
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> Model:
    """Fit the embeddings and softmax by full-batch gradient descent with balanced class weights.

    Embeddings are sparse and non-negative, so that noise from hundreds of ordinary words cannot
    outweigh a few insults. With no toxic examples, every text is classified as non-toxic.
    """
    bags = _build_bags_of_words_batched(texts)
    sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels]
    buckets = _find_toxic_buckets(
        bags, sample_weights * _SIDES[labels], training.n_buckets
    )
    subwords = _index_subwords(bags.vocabulary, buckets, training.n_buckets)
    scales = np.random.default_rng(training.seed).uniform(5, 25, training.dimensions)
    embeddings = np.zeros((len(buckets), training.dimensions))
    weights = np.outer(scales, _SIDES)
    model = Model(training.n_buckets, buckets, embeddings, weights, bias=-_SIDES)
    optimizer = Adam([embeddings, weights, model.bias])
    for step in range(training.steps):
        errors = (
            _sigmoid(_compute_logit_margins(bags, subwords, model, len(labels)))
            - labels
        ) * sample_weights
        word_grads = np.bincount(
            bags.word, bags.share * errors[bags.text], len(bags.vocabulary)
        )
        bucket_grads = np.bincount(subwords[1], word_grads[subwords[0]], len(buckets))
        gradients = (
            np.outer(bucket_grads, weights @ _SIDES) + training.sparsity,
            np.outer(bucket_grads @ embeddings, _SIDES),
            errors.sum() * _SIDES,
        )
        optimizer.step(
            gradients, training.learning_rate * min(1, 2 * (1 - step / training.steps))
        )
        np.maximum(embeddings, 0, out=embeddings)
    is_nonzero = embeddings.any(axis=1)
    return model._replace(
        buckets=buckets[is_nonzero], embeddings=embeddings[is_nonzero]
    )


def predict(texts: pa.Array, model: Model) -> np.ndarray:
    """Return the probability that each text is toxic."""
    bags = _build_bags_of_words(texts)
    subwords = _index_subwords(bags.vocabulary, model.buckets, model.n_buckets)
    return _sigmoid(_compute_logit_margins(bags, subwords, model, len(texts)))


def train(examples: DataFrame, training: TrainingConfig = TrainingConfig()) -> Model:
    """Fit a model on a sample of up to ``max_bytes`` of the examples (text, label of 0 or 1).

    Whole texts are sampled by hash, with a higher rate for the minority class. Rows with a null
    text or label are dropped, and examples are deduplicated.
    """
    row_hash = xxhash64("text", "label").alias("lot")
    hashed = examples.select(
        make_valid_utf8("text").alias("text"), "label", row_hash
    ).dropna()
    sizes = hashed.select("lot", "label", octet_length("text").alias("bytes"))
    sizes = materialize(sizes.distinct())
    class_counts = dict(sizes.groupBy("label").count().collect())
    sqrt_class_count = lit([class_counts.get(label, 0) ** 0.5 for label in (0, 1)])[
        col("label")
    ]
    prioritized = sizes.withColumn(
        "turn", shiftrightunsigned("lot", 12) * sqrt_class_count
    )
    prioritized = with_running_total(
        prioritized, "total", col("bytes") + _ROW_BYTES, ["turn", "lot"]
    )
    sampled_hashes = prioritized.filter(col("total") <= training.max_bytes).select(
        "lot"
    )
    sample = (
        hashed.join(broadcast(sampled_hashes), "lot")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), training)


def score(spark: SparkSession, text: Column | str, model: Model) -> Column:
    """Return a toxicity probability column. Texts of any length are scored independently, in full.

    A null or blank text maps to the zero vector, so its score is the softmax of the bias. Duplicate
    rows get the same score, an empty table yields no scores, and other columns are unaffected.
    """
    get_model = share(spark, model)

    @batch_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted_model = get_model()
        return (
            pa.array(predict(texts, fitted_model)) for texts in text_slices(batches)
        )

    return score_texts.asNondeterministic()(make_valid_utf8(text))
