"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level BiLSTM-CRF also scans the text and adds
what they miss, such as obfuscated addresses, national phone numbers or two adjacent numbers.

``detect`` and ``redact`` return one value per row, identical for duplicate rows, and leave other
columns unchanged. If the corpus is empty, the tagger is trained on synthetic spans alone.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from townmark.llm import spans
from townmark.llm.arrays import as_objects, text_slices
from townmark.llm.batches import batch_udf
from townmark.llm.pii_examples import generate_synthetic_examples
from townmark.llm.pii_patterns import (
    KINDS,
    sort_spans,
    is_plausible,
    find_pattern_spans,
)
from townmark.llm.samples import sample_by_hash
from townmark.llm.spans import Example, Span, TrainingConfig
from townmark.llm.tagger import Network

# The shortest identifying value is an IP address such as 1.1.1.1.
MIN_TAGGED_CHARS = 7

_PASSAGE_CHARS = 400
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def train_on_spans(
    labelled_df: DataFrame,
    max_examples: int = 10_000,
    training: TrainingConfig = TrainingConfig(),
) -> Network:
    """Train a tagger on up to ``max_examples`` rows of text and (kind, start, end) spans."""
    valid_df = labelled_df.select("text", "spans").dropna()
    sample_df = sample_by_hash(
        valid_df, xxhash64("text", "spans"), max_examples, labelled_df.count()
    )
    examples = [
        Example(
            text,
            [
                Span(span.start, span.end, KINDS.index(span.kind))
                for span in annotations
            ],
        )
        for text, annotations in sample_df.collect()
    ]
    return spans.train(examples, len(KINDS), training)


def train_on_corpus(
    documents: DataFrame,
    max_passages: int = 2_000,
    n_examples: int = 8_000,
    training: TrainingConfig = TrainingConfig(),
) -> Network:
    """Train a tagger on synthetic PII injected into up to ``max_passages`` unlabelled passages."""
    row_hash = xxhash64("doc_id", "text")
    start = 1 + pmod(row_hash, greatest(length("text") - _PASSAGE_CHARS, lit(1)))
    passage = substring("text", start.cast("int"), _PASSAGE_CHARS)
    candidates_df = documents.filter(col("text") != "").select(
        row_hash.alias("lot"), passage
    )
    sample_df = sample_by_hash(
        candidates_df, col("lot"), max_passages, documents.count()
    )
    passages = [text for _, text in sample_df.collect()]
    return spans.train(
        generate_synthetic_examples(passages, n_examples, training.seed),
        len(KINDS),
        training,
    )


def _additional_spans(text: str, tagged: list[Span], matched: list[Span]) -> list[Span]:
    """Return plausible tagged spans with at least ``MIN_TAGGED_CHARS`` outside regex matches."""
    unmatched = bytearray([1]) * len(text)
    for start, end, _ in matched:
        unmatched[start:end] = bytes(end - start)
    return [
        Span(start, end, kind)
        for start, end, kind in tagged
        if unmatched.count(1, start, end) >= MIN_TAGGED_CHARS
        and is_plausible(kind, text[start:end])
    ]


def _scan(
    texts: pa.Array, network: Network
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield each text with its regex matches and the additional spans found by the tagger."""
    strings = as_objects(texts)
    for text, tagged in zip(strings, spans.find_spans(network, strings), strict=True):
        matched = find_pattern_spans(text)
        yield text, matched, _additional_spans(text, tagged, matched)


def _to_span_records(matched: list[Span], additional: list[Span]) -> list[tuple]:
    pattern_spans = set(matched)
    sorted_spans = sort_spans(matched + additional)
    return [
        (KINDS[span.kind], span.start, span.end, span in pattern_spans)
        for span in sorted_spans
    ]


def _redact_text(text: str, pii_spans: list[Span]) -> str:
    """Replace spans with placeholders and rescan, since redacting one number can expose another."""
    while pii_spans:
        parts, cursor = [], 0
        for start, end, kind in sort_spans(pii_spans):
            if end > cursor:
                parts += [text[cursor:start], f"[{KINDS[kind].upper()}]"]
                cursor = end
        text = "".join(parts) + text[cursor:]
        pii_spans = find_pattern_spans(text)
    return text


def detect(text: Column | str, network: Network) -> Column:
    """Detect PII in the full text and return an array of (kind, start, end, by_pattern).

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then kind. Null
    or empty text has no spans, and each result is independent of other rows.
    """

    @batch_udf("array<struct<kind string, start int, end int, by_pattern boolean>>")
    def find_personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            records = [
                _to_span_records(matched, additional)
                for _, matched, additional in _scan(texts, network)
            ]
            yield pa.array(records, pa.list_(_SPAN))

    # Mark as nondeterministic so the optimizer does not rerun the UDF for each expression using it.
    return find_personal_data.asNondeterministic()(make_valid_utf8(text))


def redact(text: Column | str, network: Network) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls are preserved."""

    @batch_udf("string")
    def redact_personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            # Return null for text without PII to avoid sending the JVM a value it already has.
            redacted = [
                (
                    _redact_text(text, matched + additional)
                    if matched or additional
                    else None
                )
                for text, matched, additional in _scan(texts, network)
            ]
            yield pa.array(redacted, pa.string())

    return coalesce(
        redact_personal_data.asNondeterministic()(make_valid_utf8(text)), text
    )
