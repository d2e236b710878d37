"""Find cliques of near-duplicates that are guaranteed to match, to skip pairwise comparison.

Jaccard distance satisfies the triangle inequality. Sets within half the distance threshold of a
centroid are therefore within the threshold of each other, for any choice of centroid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    max_by,
    size,
    sort_array,
    struct,
)

from townmark.operators.joins import join_many_to_one
from townmark.sources.scratch import materialize

# A near-duplicate missing its bucket's anchor is keyed by one of the centroid's next lowest shingles.
_SPARE_ANCHORS = 16


def _compute_centroids(sets_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Return the largest candidate bucket for each anchor, with its centroid as ``centre``.

    A centroid holds the shingles found in a majority of the bucket's sets, so it is at most twice
    their mean size.
    """
    members_df = join_many_to_one(
        sets_df.select("anchor", "shingles"), buckets_df, ["anchor"], "inner"
    )
    centroids_df = (
        members_df.select("anchor", "members", explode("shingles").alias("shingle"))
        .groupBy(col("anchor").alias("clique"), "members", "shingle")
        .count()
        .filter(2 * col("count") > col("members"))
        .groupBy("members", "clique")
        .agg(sort_array(collect_list("shingle")).alias("centre"))
    )
    anchors_df = centroids_df.withColumn(
        "anchor", explode(F.slice("centre", 1, _SPARE_ANCHORS))
    )
    largest = max_by(struct("clique", "centre"), struct("members", "clique")).alias(
        "largest"
    )
    return anchors_df.groupBy("anchor").agg(largest).select("anchor", "largest.*")


def find_cliques(
    sets_df: DataFrame, buckets_df: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return set_id, copies and clique for sets near the centroid of a bucket (anchor, members)."""
    overlap = size(array_intersect("shingles", "centre")).cast("long")
    is_near = 200 * overlap >= (100 + threshold_percent) * (
        col("size") + size("centre") - overlap
    )
    candidates_df = join_many_to_one(
        sets_df,
        _compute_centroids(sets_df, materialize(buckets_df)),
        ["anchor"],
        "inner",
    )
    return candidates_df.filter(is_near).select("set_id", "copies", "clique")


def intra_clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return each set's clique root and link count.

    ``root`` is the clique's minimum set_id, and ``links`` counts the documents in its other sets.
    """
    totals_df = cliques_df.groupBy("clique").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("all")
    )
    link_count = (col("all") - col("copies")).alias("links")
    return join_many_to_one(cliques_df, totals_df, ["clique"]).select(
        "set_id", "root", link_count
    )
