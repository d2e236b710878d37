"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.

All stages process texts without truncation, treat a null id, language or source as a regular value,
and return empty output for empty input. Extra columns pass through every stage except the last,
regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from townmark.llm import bpe, jaccard, jobs, mixing, pii
from townmark.sources.scratch import materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling. Null and blank texts are dropped.

    Duplicate rows are either all kept or all dropped.
    """
    return jobs.resample_by_quality(
        docs, jobs.read_table(spark, sf_dir, "labels")
    ).keep_drawn(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8).

    The smallest id is kept, once even if its row is duplicated. All null and blank texts are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Preserves all rows and null texts."""
    redacted_df = docs.withColumn("text", pii.redact("text", pii.train_on_corpus(docs)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source's share of the words matches its weight.

    Null and blank texts are dropped. Duplicate rows are sampled independently.
    """
    return mixing.apply_mix(docs, jobs.plan_source_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, lang, source, token_ids and n_tokens per row. A null text has no tokens."""
    token_ids = bpe.Tokenizer(spark, bpe.load_vocabulary()).encode("text")
    encoded_df = docs.select("doc_id", "lang", "source", token_ids.alias("token_ids"))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", select_by_quality),
    ("jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
