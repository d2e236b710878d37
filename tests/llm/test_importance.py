"""Tests for importance resampling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_text,
    table,
    with_conflicting_columns,
    words,
)
from townmark.llm import importance, jobs
from townmark.llm.samples import labelled_sample

CLEAN_TEXTS = [random_text(150, seed) for seed in range(60)]
# Deliberately low-quality text: excess symbols, all caps and repeated words.
JUNK = [
    *("### ".join(words(150, seed)) for seed in range(100, 104)),
    *("!! ".join(words(150, seed)).upper() for seed in range(104, 108)),
    *(f"{word} " * 150 for word in words(4, 108)),
]


@pytest.fixture(scope="module")
def target(spark):
    return documents(spark, [random_text(150, seed) for seed in range(200, 260)])


def test_resample_keeps_clean_text_and_drops_junk(spark, target):
    corpus_df = with_conflicting_columns(
        documents(spark, CLEAN_TEXTS + JUNK), "weight", "noise", "kept", "position"
    )
    result = importance.resample(corpus_df, target)
    assert values(result.verdicts.filter("kept"), "doc_id") == list(
        range(len(CLEAN_TEXTS))
    )
    assert_same_rows(
        result.keep_drawn(corpus_df), corpus_df.filter(col("doc_id") < len(CLEAN_TEXTS))
    )


def test_log_weight_is_sum_of_ngram_log_ratios(spark, target):
    result = importance.resample(
        documents(spark, CLEAN_TEXTS + JUNK), target, n_buckets=64, prior_count=0
    )

    def count_ngrams(texts: list[str]) -> np.ndarray:
        return np.bincount(
            importance.ngram_buckets(pa.array(texts), 64).values, minlength=64
        )

    target_counts = count_ngrams(values(target, "text"))
    raw_counts = count_ngrams(CLEAN_TEXTS + JUNK)
    log_ratios = np.log(target_counts / target_counts.sum()) - np.log(
        raw_counts / raw_counts.sum()
    )
    log_weights = [
        weight for _, weight in values(result.verdicts, "doc_id", "log_weight")
    ]
    assert log_weights == pytest.approx(
        [count_ngrams([text]) @ log_ratios for text in CLEAN_TEXTS + JUNK]
    )


def test_selects_top_k_keys_regardless_of_partitioning(spark, target):
    corpus_df = documents(spark, CLEAN_TEXTS + JUNK)
    decisions_df = importance.resample(corpus_df, target, k=7).verdicts
    assert [kept for _, kept in values(decisions_df, "gumbel_key", "kept")] == [
        False
    ] * 65 + [True] * 7
    assert_same_rows(
        importance.resample(corpus_df.repartition(5), target, k=7).verdicts,
        decisions_df,
    )


def test_keys_are_standard_gumbel_noise_when_target_is_empty(spark):
    result = importance.resample(
        documents(spark, ["same"] * 4000), documents(spark, []), seed=3
    )
    keys = np.array(values(result.verdicts.filter("kept"), "gumbel_key"))
    assert len(keys) == 4000
    assert (keys.mean(), keys.var()) == pytest.approx(
        (np.euler_gamma, np.pi**2 / 6), rel=0.12
    )


def test_drops_blank_texts_and_samples_duplicate_rows_together(spark, target):
    rows = [
        (1, None),
        (2, " \n"),
        (None, CLEAN_TEXTS[0]),
        (3, random_text(400_000, 1)),
        *[(4, CLEAN_TEXTS[1])] * 2,
    ]
    corpus_df = table(spark, "doc_id long, text string", rows)
    result = importance.resample(corpus_df, target)
    assert values(result.keep_drawn(corpus_df), "doc_id") == [3, 4, 4, None]
    assert values(result.verdicts.filter("NOT kept"), "doc_id", "log_weight") == [
        (1, None),
        (2, None),
    ]
    tied_result = importance.resample(corpus_df.filter("doc_id = 4"), target, k=1)
    assert values(tied_result.verdicts, "kept") == [True, True]


def test_empty_corpus_returns_no_rows(spark, target):
    result = importance.resample(documents(spark, []), target)
    assert (
        result.verdicts.isEmpty() and result.keep_drawn(documents(spark, [])).isEmpty()
    )


def test_labelled_sample_respects_limit_and_skips_null_or_conflicting_labels(spark):
    rows = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 1), (3, 0)]
    corpus_df = documents(spark, CLEAN_TEXTS)
    labels_df = table(spark, "doc_id long, good int", rows)
    assert values(
        labelled_sample(corpus_df, labels_df, "good", 9), "doc_id", "label"
    ) == [(0, 1), (3, 0)]
    assert labelled_sample(corpus_df, labels_df, "good", 1).count() == 1


def test_resample_agrees_with_held_out_labels(spark, sample_dir):
    corpus_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    result = jobs.resample_by_quality(corpus_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = result.verdicts.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
