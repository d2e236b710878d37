"""Tests for the corpus pipeline. The email address and corrupted texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.building import values
from tests.llm.corpus import random_text, table, with_conflicting_columns, words
from townmark.sources.scratch import materialize

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    """Run the stages in order and return the input documents and each stage's output by name."""
    texts = {doc_id: random_text(120, doc_id) for doc_id in range(60)}
    texts |= {60: texts[0], 61: f"{texts[1]} more", 62: None, 63: " "}
    texts |= {doc_id: "$$$ ".join(words(120, doc_id)) for doc_id in range(64, 70)}
    texts[2] += " mino@example.com"
    rows = [(n, text, "xx", ("a", "b", None)[n % 3], 0) for n, text in texts.items()]
    rows += [rows[3], (None, random_text(120, 99), None, "b", None)]
    input_dir = tmp_path_factory.mktemp("corpus")
    labels = table(
        spark, LABELS, [(doc_id, 1, 0) for doc_id in range(0, 60, 2)] + [(64, 0, None)]
    )
    labels.write.parquet(str(input_dir / "labels.parquet"))
    docs = with_conflicting_columns(
        table(spark, COLUMNS, rows), "kept", "size", "token_ids"
    )
    results = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, str(input_dir)))
    return results


def test_all_stages_except_last_preserve_schema(outputs):
    *dfs, _ = outputs.values()
    assert {tuple(df.dtypes) for df in dfs} == {tuple(outputs["documents"].dtypes)}


def test_filters_low_quality_documents_then_deduplicates(outputs):
    assert values(outputs["quality_classifier"], "doc_id") == [
        *sorted([*range(62), 3]),
        None,
    ]
    assert values(outputs["jaccard_join"], "doc_id") == [*range(60), None]


def test_redaction_changes_only_pii(outputs):
    before, after = (
        dict(values(outputs[n], "doc_id", "text")) for n in ("jaccard_join", "pii")
    )
    assert after == before | {2: before[2].replace("mino@example.com", "[EMAIL]")}
    assert outputs["pii"].filter("n_chars <> length(text)").isEmpty()


def test_mix_proportions_match_source_weights(outputs):
    counts = Counter(values(outputs["source_mixing"], "source"))
    assert counts == pytest.approx(
        {"a": 61 * 5 / 8, "b": 61 * 2 / 8, None: 61 / 8}, abs=1
    )


def test_token_ids_decode_to_mixed_corpus_text(outputs, tokenizer):
    decoded = outputs["bpe_encoding"].select(
        "doc_id", tokenizer.decode("token_ids").cast("string")
    )
    assert values(decoded) == values(outputs["source_mixing"], "doc_id", "text")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, COLUMNS, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, LABELS, []).write.parquet(str(tmp_path / "labels.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert tokens.isEmpty()
