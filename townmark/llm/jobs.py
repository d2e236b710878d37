"""Jobs that run each operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    sha2,
    size,
    transform,
)

from townmark.llm import (
    bpe,
    extraction,
    host_rules,
    importance,
    jaccard,
    mixing,
    pii,
    top_k,
    toxicity,
)
from townmark.llm.samples import labelled_sample
from townmark.llm.shingles import Similarity

# Maximum number of labelled documents used to train a classifier.
MAX_LABELLED_DOCUMENTS = 50_000

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def resample_by_quality(
    documents: DataFrame, labels: DataFrame
) -> importance.ResamplingResult:
    """Resample the documents, using those labelled as high quality as the target."""
    sample = labelled_sample(documents, labels, "quality", MAX_LABELLED_DOCUMENTS)
    return importance.resample(documents, target=sample.filter(col("label") == 1))


def plan_source_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix the size of the corpus, assigning source weights 5, 2 and 1 round-robin."""
    return mixing.plan_mix(documents, mixing.cyclic_weights(SOURCE_WEIGHTS))


def importance_resampling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's importance weight for the high-quality target and ``kept`` flag."""
    documents, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    return resample_by_quality(documents, labels).verdicts


def host_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's counts, failed rules and host status, using its source as the host."""
    documents = read_table(spark, input_dir, "documents")
    return host_rules.apply_host_rules(documents, host=col("source")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_failure_rate", "host_blocked"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def balanced_source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its word count in the mix."""
    plan = plan_source_mix(read_table(spark, input_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer(spark, bpe.load_vocabulary())
    documents = read_table(spark, input_dir, "documents")
    return documents.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's component and link count at 85% similarity of four-word shingles."""
    documents = read_table(spark, input_dir, "documents")
    joined = jaccard.jaccard_join(documents, Similarity(shingle_words=4, percent=85))
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's pattern match counts and digest, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_matches, lambda span: span.kind == kind)).cast(
            "long"
        )

    documents = read_table(spark, input_dir, "documents")
    model = pii.train_on_corpus(documents)
    detections = documents.select("doc_id", pii.detect("text", model).alias("found"))
    pattern_matches = F.filter("found", lambda span: span.by_pattern)
    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def article_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's main text, its length and the path it was extracted from."""
    articles = extraction.extract_articles(read_table(spark, input_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "path")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` 20% of ids."""
    documents, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    held_out = ifnull(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    examples = labelled_sample(
        documents, labels.filter(~held_out), "toxic", MAX_LABELLED_DOCUMENTS
    )
    score = toxicity.score(spark, "text", toxicity.train(examples))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by quantized inner product for every twentieth id."""
    vectors = read_table(spark, input_dir, "embeddings").select(
        col("vec_id").alias("id"), top_k.quantize("embedding", 64).alias("vector")
    )
    neighbours = top_k.top_k(vectors.filter(col("id") % 20 == 0), vectors, k=20)
    return neighbours.withColumnRenamed("id", "vec_id")
