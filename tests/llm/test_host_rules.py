"""Tests for document quality rules and host-level filtering."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit

from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
)
from townmark.llm import host_rules, jobs, jobs_sql

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def run_host_rules(spark, rows):
    corpus_df = table(spark, "doc_id long, site string, text string", rows)
    corpus_df = with_conflicting_columns(
        corpus_df, "host", "words", "lines", "kept", "n_words"
    )
    return host_rules.apply_host_rules(corpus_df, col("site"))


def test_text_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \t\n\n\v": (0, 0, 0, 0, 0),
        "é😀\xa0x <b>|": (2, 8, 3, 0, 0),
        "a\n \na\n \na\r\na": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e x y a b c\nd e z": (13, 13, 0, 0, 10),
        "a b c d e A b c d e": (10, 10, 0, 0, 0),
        "to and fro " * 100_000: (300_000, 800_000, 0, 0, 300_000),
    }
    metrics_df = host_rules.compute_text_metrics(
        documents(spark, list(cases)), lit("one")
    )
    assert [row[1:] for row in values(metrics_df, "doc_id", *COUNT_COLUMNS)] == list(
        cases.values()
    )


def test_text_metrics_match_reference_sql(spark, sample_dir):
    result_df = jobs.host_quality_rules(spark, sample_dir)
    expected = run_sql(sample_dir, jobs_sql.RULE_COUNTS)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_base_rules_at_threshold_boundaries(spark):
    repeated_ngram = "a b c d e a b c d e "
    texts = [
        random_text(9, 0),
        random_text(10, 0),
        repeated_ngram + random_text(39, 0),
        repeated_ngram + random_text(40, 0),
    ]
    result_df = run_host_rules(
        spark, [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    assert values(result_df.filter("base_failed"), "doc_id") == [0, 2]
    assert values(result_df.filter("kept"), "doc_id") == [1, 3]


@pytest.mark.parametrize("large", [False, True])
def test_blocks_high_failure_host_unless_sample_is_small(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    host_stats = {f"good{n}": (4, 40) for n in range(20)} | {
        "bad": (32, 40),
        "small": (2, 3),
    }
    rows = [
        (doc_id, host, "short" if doc_id < failure_count else random_text(30, doc_id))
        for host, (failure_count, doc_count) in (host_stats | {None: (39, 40)}).items()
        for doc_id in range(doc_count)
    ]
    result_df = run_host_rules(spark, rows)
    kept_counts = dict(result_df.groupBy("host").agg(count_if("kept")).collect())
    assert (
        kept_counts["good0"],
        kept_counts["bad"],
        kept_counts["small"],
        kept_counts[None],
    ) == (36, 0, 1, 1)
    (small_host_rate,) = set(
        values(result_df.filter("host = 'small'"), "host_failure_rate")
    )
    assert 0.14 < small_host_rate < 0.5 and result_df.count() == len(rows)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 80, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = table(
        spark,
        "documents long, failures long",
        list(zip(doc_counts, failure_counts, strict=True)),
    )
    assert host_rules.fit_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.1)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, "one", random_text(20, 0))] * 2
    assert (
        values(run_host_rules(spark, rows), "doc_id", "kept", "host_failure_rate")
        == [(None, True, 0)] * 2
    )
    assert run_host_rules(spark, []).isEmpty()


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    host_rules.compute_text_metrics(
        jobs.read_table(spark, sample_dir, "documents"), col("source")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1
