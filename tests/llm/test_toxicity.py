"""Tests for the toxicity classifier. The insults are made-up nonsense words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, random_text, table, with_conflicting_columns
from townmark.llm import jobs, toxicity

INSULTS = ("snarkwomble", "grubthistle", "blatherquonk")
COLUMNS = "text string, label int"
EXAMPLES = [
    (
        (f"{random_text(40, n)} {INSULTS[n % 3]}", 1)
        if n % 5 == 0
        else (random_text(40, n), 0)
    )
    for n in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    examples = table(
        spark, COLUMNS, [*EXAMPLES, *EXAMPLES[:9], (None, 1), ("unlabelled", None)]
    )
    return toxicity.train(with_conflicting_columns(examples, "lot", "bytes", "total"))


def test_subword_features_detect_unseen_misspellings(model):
    suffixes = ["Snarkwombel!", "grubthissle", "BLATHERQUONKS", "walrus", "kettle", ""]
    scores = toxicity.predict(
        pa.array([f"{random_text(15, 999)} {word}" for word in suffixes]), model
    )
    assert (scores >= 0.5).tolist() == [True] * 3 + [False] * 3


def test_embeddings_and_softmax_are_both_trained(model):
    texts = pa.array([text for text, _ in EXAMPLES])
    labels = np.array([y for _, y in EXAMPLES])
    untrained = toxicity.fit(texts, labels, toxicity.TrainingConfig(steps=0))
    assert len(model.embeddings) > len(untrained.embeddings) == 0
    assert (model.weights != untrained.weights).all() and (
        model.bias != untrained.bias
    ).all()


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    long_text = random_text(400_000, 0)
    texts = [
        None,
        "",
        " \n",
        long_text,
        f"{long_text} {' '.join(INSULTS * 4000)}",
        *[INSULTS[0]] * 2,
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*texts, "x" * 1_000_000]), "score"
    )
    scores = [
        s
        for _, s in values(
            corpus.select("doc_id", toxicity.score(spark, "text", model))
        )
    ]
    assert scores[0] == scores[1] == scores[2] and scores[5] == scores[6]
    assert [0.5 <= score <= 1 for score in scores] == [False] * 4 + [True] * 3 + [False]


@pytest.mark.parametrize(
    "examples", [[], EXAMPLES[1:5]], ids=["no examples", "none toxic"]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, examples):
    classifier = toxicity.train(table(spark, COLUMNS, examples))
    assert 0 < toxicity.predict(pa.array(INSULTS[:1]), classifier)[0] < 0.5
    assert (
        documents(spark, []).select(toxicity.score(spark, "text", classifier)).collect()
        == []
    )


def test_training_sample_respects_max_bytes_and_favours_minority_class(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels, _: (texts, labels))
    texts, labels = toxicity.train(
        table(spark, COLUMNS, EXAMPLES), toxicity.TrainingConfig(max_bytes=40_000)
    )
    assert 20_000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 40_000
    assert labels.mean() > 0.25


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored = jobs.toxicity_scores(spark, sample_dir)
    labels = jobs.read_table(spark, sample_dir, "labels")
    rows = scored.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.toxic == label
        ]
        assert np.mean(is_correct) >= min_recall

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_labels = labels.withColumn(
        "toxic", F.abs(col("toxic") - is_held_out.cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    assert_same_rows(jobs.toxicity_scores(spark, tmp_path), scored)
