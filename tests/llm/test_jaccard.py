"""Tests for the Jaccard similarity join and connected components, checked against brute force."""

from itertools import combinations
from random import Random

import pytest

from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
    words,
)
from townmark.llm import jaccard, jobs, jobs_sql
from townmark.llm.cliques import find_cliques
from townmark.llm.components import connected_components
from townmark.llm.shingles import Similarity

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force(texts: list[str | None], similarity: Similarity) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        width = similarity.shingle_words
        starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
        return {tuple(tokens[start : start + width]) for start in starts}

    sets, link_counts, components = (
        list(map(build_shingles, texts)),
        [0] * len(texts),
        list(range(len(texts))),
    )
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(
            sets[a] | sets[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(
        zip(range(len(texts)), map(len, sets), components, link_counts, strict=True)
    )


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate clusters of edited copies, a sliding-window chain and texts sharing a prefix."""
    rng = Random(seed)

    def apply_random_edits(original: list[str], edit_count: int) -> list[str]:
        edited = list(original)
        for _ in range(edit_count):
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randint(0, 2)] = words(
                rng.randint(0, 2), rng.randrange(30)
            )
        return edited

    texts = [None, "", " \n", "Aé", "aÉ", "a\té", "A é"]
    for cluster_id, (length, copy_count) in enumerate(
        [(2, 15), (7, 30), (25, 40), (90, 120), (600, 15)]
    ):
        original = words(length, seed + cluster_id)
        texts += [
            " ".join(apply_random_edits(original, rng.randint(0, 2 + length // 50)))
            for _ in range(copy_count)
        ]
    chain_words = words(300, seed + 10)
    shared_prefix = random_text(60, seed + 11)
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 200, 5)]
    texts += [
        f"{shared_prefix} {random_text(rng.randint(0, 25), 100 + i)}" for i in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [
        (Similarity(4, 85), 16),
        (Similarity(5, 80), jaccard.BLOCK_SETS),
        (Similarity(1, 40), 50),
    ],
)
def test_join_matches_brute_force(spark, monkeypatch, similarity, block_sets):
    monkeypatch.setattr(jaccard, "SHELF_BLOCKS", 3)
    texts = generate_near_duplicates(similarity.percent)
    joined_df = jaccard.jaccard_join(documents(spark, texts), similarity, block_sets)
    assert values(joined_df, *RESULT_COLUMNS) == brute_force(texts, similarity)


def test_join_matches_brute_force_with_broadcast_disabled(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard, "SHELF_BLOCKS", 1)
    texts = generate_near_duplicates(1)[:120] + [random_text(40, 0)] * 60
    joined_df = jaccard.jaccard_join(documents(spark, texts), block_sets=32)
    assert values(joined_df, *RESULT_COLUMNS) == brute_force(texts, Similarity())


def test_links_near_duplicate_clique_without_pairwise_comparison(spark, monkeypatch):
    original, clique_dfs = words(200, 0), []
    texts = [
        " ".join([*original[:n], f"edit{n}", *original[n + 1 :]]) for n in range(200)
    ]
    texts += [
        texts[0],
        *(" ".join(original[offset:]) for offset in (20, 25, 30, 45, 90)),
    ]

    def find_and_record_cliques(*args):
        clique_dfs.append(find_cliques(*args))
        return clique_dfs[-1]

    monkeypatch.setattr(jaccard, "find_cliques", find_and_record_cliques)
    joined_df = jaccard.jaccard_join(
        documents(spark, texts), Similarity(4, 85), block_sets=16
    )
    assert values(joined_df, *RESULT_COLUMNS) == brute_force(texts, Similarity(4, 85))
    assert values(clique_dfs[0].groupBy("clique").count(), "count") == [200]


def test_similarity_threshold_is_inclusive(spark):
    base_docs = [[f"w{cluster_id}x{n}" for n in range(20)] for cluster_id in range(100)]
    texts = [" ".join(tokens[:size]) for tokens in base_docs for size in (20, 17)]
    texts += [" ".join(tokens[4:]) for tokens in base_docs]
    joined_df = jaccard.jaccard_join(documents(spark, texts), Similarity(1, 85))
    assert [n_links for _, n_links in values(joined_df, "doc_id", "n_links")] == [
        1
    ] * 200 + [0] * 100


def test_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    long_text = random_text(300_000, 0)
    short_text = random_text(30, 1)
    rows = [
        (9, long_text),
        (5, f"{long_text} more"),
        (None, short_text),
        (7, short_text),
        (7, short_text),
        (8, short_text.upper()),
    ]
    rows += [
        (1, None),
        (2, None),
        (3, ""),
        (None, "alone"),
        (6, short_text.replace(" ", "\n") + " x" * 9),
    ]
    corpus_df = table(spark, "doc_id long, text string", rows)
    corpus_df = with_conflicting_columns(
        corpus_df, "row_key", "set", "size", "document", "is_first"
    )
    deduplicated_df = jaccard.drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert values(deduplicated_df, "doc_id") == [1, 2, 3, 5, 6, 8, None]


def test_deduplicates_identical_rows(spark):
    corpus_df = table(
        spark,
        "doc_id long, text string",
        [(None, "a b"), (None, "a b"), *[(1, "c")] * 3],
    )
    assert values(jaccard.drop_near_duplicates(corpus_df)) == [(1, "c"), (None, "a b")]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_join(documents(spark, [])).isEmpty()


def test_join_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.NGRAM_JACCARD_JOIN)
    assert_same_rows(jobs.ngram_jaccard_join(spark, sample_dir), expected)


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, n) for n in range(500, 900)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(table(spark, "a long, b long", edges * 2)).collect()
    )
    assert roots == dict.fromkeys(range(-99, 200), -100) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )
