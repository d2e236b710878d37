"""Tests for exact top-k search against a brute-force reference."""

import math
from random import Random

import pytest

from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_sql, table, with_conflicting_columns
from townmark.llm import jobs, jobs_sql
from townmark.llm.top_k import quantize, top_k

COLUMNS = "id long, vector array<long>"


def brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        eligible = [
            (candidate_id, vector)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        ranked = sorted(
            (-sum(map(int.__mul__, query, vector)), candidate_id)
            for candidate_id, vector in eligible
        )
        results += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def search(spark, queries, candidates, k, **options) -> list[tuple]:
    input_dfs = (
        with_conflicting_columns(table(spark, COLUMNS, rows), "key", "row")
        for rows in (queries, candidates)
    )
    return values(top_k(*input_dfs, k, **options))


@pytest.mark.parametrize(("largest", "bins"), [(1, 2), (60, 16), (2**28, 4096)])
def test_top_k_matches_brute_force_across_tiles(spark, largest, bins):
    rng = Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(-50, 150)
    ]
    rows += [(n, [largest] * 4) for n in range(200, 300)]
    actual = search(spark, rows[::3], rows, 7, block_rows=64, bins=bins)
    assert actual == brute_force(rows[::3], rows, 7)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [-3]), (3, []), (4, [5, 5, 5])]
    rows = [*valid_rows, (None, [9, 9]), (5, None), (6, [1, None]), (7, [2**40, 1])]
    assert search(spark, rows, rows, 20, block_rows=2) == brute_force(
        valid_rows, valid_rows, 20
    )


@pytest.mark.parametrize(("queries", "candidates"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_for_empty_input_or_self_match(spark, queries, candidates):
    assert search(spark, [(1, [1])] * queries, [(1, [1])] * candidates, 3) == []


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    df = table(spark, "id long, x array<float>", list(enumerate(vectors)))
    actual = [vector for _, vector in values(df.select("id", quantize("x", 64)))]
    assert actual == [[32, -1, 0], [], *[None] * 5]


def test_nearest_embeddings_match_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.NEAREST_EMBEDDINGS)
    assert_same_rows(jobs.nearest_embeddings(spark, sample_dir), expected)
