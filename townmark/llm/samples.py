"""Bounded-size sampling for classifier training. Results are independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64


def sample_by_hash(
    df: DataFrame, hash_col: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest hashes, out of about ``total_rows``.

    Rows are first filtered by a hash threshold. With a plain top-k, every task would send
    ``max_rows`` rows to be merged in a single partition.
    """
    sort_key = shiftrightunsigned(hash_col, 12)
    fraction = 1.25 * (max_rows + 50) / max(total_rows, 1)
    return (
        df.filter(sort_key < fraction * 2**52)
        .distinct()
        .orderBy(sort_key)
        .limit(max_rows)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return doc_id, text and label for up to ``max_documents`` labelled ids.

    The limit allows the ids to be broadcast, which avoids shuffling the corpus. Null ids, null
    labels and ids with conflicting labels are excluded.
    """
    non_null_df = labels.dropna(subset=["doc_id", label_col])
    consistent_df = (
        non_null_df.groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )
    sample_df = sample_by_hash(
        consistent_df, xxhash64("doc_id"), max_documents, non_null_df.count()
    )
    return documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
