"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import values
from tests.llm.corpus import documents, random_text, table, with_conflicting_columns
from townmark.llm import jobs, pii, spans, tagger
from townmark.llm.pii_examples import generate_synthetic_examples
from townmark.llm.pii_patterns import CARD, EMAIL, IP, KINDS, PHONE, find_pattern_spans
from townmark.llm.spans import Span

REFERENCE_PATTERNS = {
    EMAIL: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    IP: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    CARD: r"[0-9]([\x20-]?[0-9])+",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[Span]:
    def is_valid_match(kind: int, match: str) -> bool:
        digits = [
            int(character) for character in reversed(match) if character.isdigit()
        ]
        checksum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == IP:
            return max(map(int, match.split("."))) <= 255
        if kind == CARD:
            return 14 <= len(digits) <= 19 and checksum % 10 == 0
        return kind == EMAIL or 10 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    valid_spans = [
        Span(*match.span(), kind)
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: (span.start, span.kind))


@pytest.fixture(scope="module")
def network(spark):
    return pii.train_on_corpus(
        documents(spark, [None, "", *(random_text(90, n) for n in range(300))])
    )


@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._-+ (é", "@b.c", ".1", "256", "007", "+1", "4242", "42424242"]
        )
    )
)
def test_linear_time_search_matches_reference_patterns(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_substrings_of_invalid_match_are_not_retried():
    assert find_pattern_spans("999.1.2.3.4 and 4242424242424242 1") == []
    assert find_pattern_spans("😀a@b.c_d@e.f") == [
        Span(1, 6, EMAIL),
        Span(6, 12, EMAIL),
    ]


def test_very_long_runs_take_linear_time():
    assert find_pattern_spans("a" * 1_000_000 + "@ " + "1" * 1_000_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = tagger.Network(
        *(param.astype(np.float64) for param in tagger.init_network(2, 3, 4, rng))
    )
    model.gates[:] *= 2
    symbols = rng.integers(40, 60, (5, 3))
    tags = np.array([[0, 1, 2, 0, 3]] * 3).T
    _, gradients = tagger.loss_and_gradients(model, symbols, tags)
    for name, gradient in gradients._asdict().items():
        delta, param = rng.normal(0, 1e-6, gradient.shape), getattr(model, name)
        model_plus, model_minus = (
            model._replace(**{name: param + step}) for step in (delta, -delta)
        )
        losses = [
            tagger.loss_and_gradients(perturbed, symbols, tags)[0]
            for perturbed in (model_plus, model_minus)
        ]
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


@pytest.mark.parametrize("outside_lead", [0, 3, 6])
def test_viterbi_finds_highest_scoring_path(outside_lead):
    rng = np.random.default_rng(outside_lead)
    scores = rng.normal(0, 1, (5, 3, 60))
    transitions = rng.normal(0, 1.5, (3, 3))
    scores[:, 0] += outside_lead
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = scores[np.arange(5), paths].sum(axis=1)
    path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1, keepdims=True)
    assert (
        tagger.viterbi(scores, transitions) == paths[path_scores.argmax(axis=0)].T
    ).all()


def test_resolve_overlaps_merges_same_kind_spans_and_maximizes_total_score():
    scored_spans = [
        (Span(0, 6, 0), 2),
        (Span(4, 10, 0), 3),
        (Span(8, 22, 1), 4),
        (Span(20, 30, 2), 3),
    ]
    assert spans.resolve_overlaps(scored_spans) == [Span(0, 10, 0), Span(20, 30, 2)]


def test_tagger_exact_match_precision_and_recall_on_held_out_spans(network):
    examples = generate_synthetic_examples(
        [random_text(90, n) for n in range(500, 600)], 500, seed=9
    )
    predictions = spans.find_spans(network, [example.text for example in examples])
    true_positives = sum(
        len({*predicted} & {*example.spans})
        for predicted, example in zip(predictions, examples, strict=True)
    )
    assert true_positives >= 0.93 * sum(len(example.spans) for example in examples)
    assert true_positives >= 0.93 * sum(map(len, predictions))


def test_full_span_is_detected_across_window_boundaries(network):
    filler = random_text(100, 0)
    phone_number = "+44 20 7946 0958"
    starts = range(1, 2 * spans.WINDOW)
    texts = [f"{filler[: start - 1]} {phone_number} {filler}" for start in starts]
    expected = [[Span(start, start + len(phone_number), PHONE)] for start in starts]
    assert spans.find_spans(network, texts) == expected


def test_tagger_detects_pii_missed_by_patterns(spark, network):
    text = "😀 kale mino@example.com, (555) 010-4477 or rase.tivo [at] example [dot] org bade"
    (detected,) = documents(spark, [text]).select(pii.detect("text", network)).first()
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern) for span in detected
    ] == [
        ("email", "mino@example.com", True),
        ("phone", "(555) 010-4477", False),
        ("email", "rase.tivo [at] example [dot] org", False),
    ]


def test_redact_handles_edge_cases_and_preserves_text_without_pii(spark, network):
    long_text = random_text(400_000, 1)
    clean_text = "v1.22.3 cost $1,299.00 on 2026-01-15, order 1234567812345678"
    cases = [
        (None, None),
        ("", ""),
        (clean_text, clean_text),
        *[("kale 192.0.2.17 4242424242424242 mino", "kale [IP] [CARD] mino")] * 2,
        ("kale +1 (555) 010-4477 4242424242424242 mino", "kale [PHONE] [CARD] mino"),
        (f"{long_text} a@example.com", f"{long_text} [EMAIL]"),
    ]
    corpus = with_conflicting_columns(
        documents(spark, [text for text, _ in cases]), "found", "lot"
    )
    redacted = values(corpus.select("doc_id", pii.redact("text", network)))
    assert [text for _, text in redacted] == [expected for _, expected in cases]


def test_training_on_annotations_and_on_empty_corpus(spark):
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    rows = [(f"call ##{n:04d}## now", [("phone", 5, 13)]) for n in range(0, 9999, 97)]
    config = spans.TrainingConfig(steps=60)
    model = pii.train_on_spans(
        table(spark, schema, [*rows, (None, None)]), training=config
    )
    assert spans.find_spans(model, ["call ##1234## now"]) == [[Span(5, 13, PHONE)]]
    empty_df = documents(spark, [])
    assert (
        empty_df.select(
            pii.detect("text", pii.train_on_corpus(empty_df, training=config))
        ).collect()
        == []
    )


def test_pii_spans_match_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = reference_spans(texts[row.doc_id])
        serialized = [
            f"{KINDS[kind]}:{start}:{end}" for start, end, kind in expected_spans
        ]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in expected_spans) for kind in range(4)
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or row.spans == ""
