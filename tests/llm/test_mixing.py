"""Tests for cube-method balanced sampling and its use in source mixing."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from townmark.llm import cube, jobs, mixing

COLUMNS = "doc_id long, source string, text string"


def draw_balanced_sample(
    probabilities: np.ndarray, sizes: np.ndarray, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return cube.run_landing_phase(
        cube.run_flight_phase(probabilities, sizes, rng), sizes, rng
    )


def skewed_sizes(count: int) -> np.ndarray:
    return np.ceil(np.random.default_rng(0).lognormal(3, 1, count))


@pytest.mark.parametrize(
    "sizes", [skewed_sizes(5000), np.full(5000, 7.0)], ids=["skewed", "tied"]
)
def test_flight_phase_preserves_totals_and_landing_phase_is_within_tolerance(sizes):
    initial_probs = np.full(len(sizes), 0.37)
    flight_probs = cube.run_flight_phase(initial_probs, sizes, np.random.default_rng(0))
    assert ((flight_probs > 0) & (flight_probs < 1)).sum() <= cube.RESERVE
    assert (flight_probs @ sizes, flight_probs.sum()) == pytest.approx(
        (initial_probs @ sizes, initial_probs.sum())
    )
    selected = draw_balanced_sample(initial_probs, sizes, 0)
    assert set(selected) == {0, 1}
    assert (
        abs((selected - initial_probs) @ sizes) <= 10
        and abs((selected - initial_probs).sum()) <= 3
    )


def test_sampling_frequencies_match_inclusion_probabilities():
    sizes = skewed_sizes(200)
    probabilities = np.linspace(0.05, 0.95, 200)
    frequencies = np.mean(
        [draw_balanced_sample(probabilities, sizes, seed) for seed in range(250)],
        axis=0,
    )
    assert abs(frequencies - probabilities).mean() < 0.035


@pytest.mark.parametrize("probability", [0.1, 0.9])
def test_token_total_is_within_tolerance_with_size_outlier(probability):
    sizes = np.append(skewed_sizes(60), 2000)
    probabilities = np.full(len(sizes), probability)
    for seed in range(10):
        assert draw_balanced_sample(
            probabilities, sizes, seed
        ) @ sizes == pytest.approx(probabilities @ sizes, rel=0.03)


@pytest.mark.parametrize("probability", [2e-16, 1 - 1e-16])
def test_probabilities_within_epsilon_of_zero_or_one_are_rounded(probability):
    for count in range(1, 70):
        selected = draw_balanced_sample(
            np.full(count, probability), skewed_sizes(count), count
        )
        assert set(selected) == {round(probability)}


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    sizes = {"B": 10, "a": 50, "é": 440, None: 500}
    rows = [
        (n, source, "w " * 10)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    plan = mixing.plan_mix(
        table(spark, COLUMNS, rows), mixing.cyclic_weights([5, 2, 1])
    )
    by_source = values(plan.groupBy("source", "source_size", "target").sum("taken"))
    assert by_source == [
        ("B", 10, 30, 30),
        ("a", 50, 150, 150),
        ("é", 440, pytest.approx(820 / 6), 140),
        (None, 500, pytest.approx(820 * 5 / 6), 680),
    ]


def test_skewed_source_is_balanced_across_blocks_deterministically(spark, as_if_large):
    sizes = skewed_sizes(3000).astype(int)
    rows = [(n, "hot" if n % 4 else None, "w " * size) for n, size in enumerate(sizes)]
    corpus = table(spark, COLUMNS, rows)
    weights = mixing.named_weights({"hot": 1}, default=1)
    plan = mixing.plan_mix(corpus, weights, block_documents=300)
    expected_documents = F.sum(col("target") / col("source_size"))
    totals = plan.groupBy("source", "target").agg(
        F.sum("taken"), expected_documents, F.sum("copies")
    )
    for _, target, taken, expected, copies in totals.collect():
        assert abs(taken - target) <= 10 and abs(copies - expected) <= 5
    assert_same_rows(
        mixing.plan_mix(corpus.repartition(7), weights, block_documents=300), plan
    )


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " "),
        (None, "a", "x " * 150_000),
        (4, "c", "unwanted"),
    ]
    corpus = table(spark, COLUMNS, rows + [(3, "b", "y " * 30)] * 5000)
    corpus = with_conflicting_columns(
        corpus, "size", "key", "copies", "document", "fingerprint"
    )
    plan = mixing.plan_mix(corpus, mixing.named_weights({"a": 4, "b": 1}), share=1.25)
    mixed = mixing.apply_mix(corpus, plan)
    assert plan.count() == 5004 and mixed.columns == corpus.columns
    assert values(mixed.groupBy("doc_id").count()) == [(3, 2500), (None, 2)]
    assert values(plan.filter("doc_id < 3"), "size", "taken") == [(0, 0), (0, 0)]


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]], ids=["no rows", "no words"])
def test_corpus_without_tokens_produces_empty_mix(spark, rows):
    corpus = table(spark, COLUMNS, rows)
    plan = jobs.plan_source_mix(corpus)
    assert values(plan, "target", "taken") == [(0, 0)] * len(rows)
    assert mixing.apply_mix(corpus, plan).isEmpty()


def test_source_totals_are_close_to_targets_on_sample_data(spark, sample_dir):
    plan = jobs.balanced_source_mix(spark, sample_dir)
    for _, target, taken in plan.groupBy("source", "target").sum("taken").collect():
        assert taken == pytest.approx(target, rel=0.005)
    assert plan.filter("taken > 3 * size").isEmpty()
