"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets.
2. Prefilter on each set's lowest hashes, which rules out a match for most sets.
3. Sort the remaining sets' shingles by ascending frequency. Two sets can match only if their
   prefixes in that order overlap. Sets with the same size and prefix form a group.
4. Pack groups into bounded blocks, keeping similar groups together. A group is sent to the tile
   (block pair) of its own block and another only if the other contains one of its prefix shingles
   at a compatible set size.
5. Within each tile, filter the candidate group pairs, then expand and verify their members.
6. Compute connected components from the tiles' spanning edges.

Near-duplicate clusters larger than a block are first searched for a clique, whose members are
guaranteed to match and skip pairwise comparison. No limits are placed on candidates or matches.
Shingles, sets and rows are identified by 64-bit hashes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    ifnull,
    isnull,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from townmark.llm.cliques import find_cliques, intra_clique_links
from townmark.llm.components import connected_components
from townmark.llm.prefix_tiles import LINKS_SCHEMA, NO_CLIQUE, join_tile
from townmark.llm.shingles import Similarity, shingle
from townmark.operators.joins import join_many_to_many, join_many_to_one, salted_join
from townmark.operators.ordering import with_running_total
from townmark.operators.sizing import force_shuffle_join
from townmark.settings import lent
from townmark.sources.scratch import materialize

# Maximum sets per block. Blocks hold fewer when sets have more than _USUAL_SHINGLES shingles.
BLOCK_SETS = 1024
_USUAL_SHINGLES = 256

# Blocks per bucket (the "shelf" column). Bucketing keeps block lists bounded as the corpus grows.
SHELF_BLOCKS = 256

_PLACED_GROUP = ["group_id", "clique", "block"]

# Each step materializes its output, so its shuffle files can be cleaned up afterwards.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _assign_set_ids(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each row to the id of its shingle set."""
    set_metadata = shingle("text", similarity, np.zeros_like).alias("set")
    keyed = documents.select("doc_id", _row_key(), set_metadata)
    return keyed.select("doc_id", "row_key", "set.set_id", "set.size", "set.allowance")


def _distinct_sets(
    documents: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each distinct non-empty set with its ``copies``, ``first`` row and ``may_link`` flag.

    The heads (each set's lowest hashes) are computed from the texts and shuffled directly, because
    materializing them would take half the size of the corpus.
    """
    heads = documents.select(
        shingle("text", similarity, similarity.head_length).alias("set")
    )
    postings = heads.select("set.set_id", explode("set.shingles").alias("shingle"))
    by_shingle = postings.groupBy("shingle")
    unshared_counts = (
        by_shingle.agg(
            F.min("set_id").alias("set_id"), F.max("set_id").alias("last_holder")
        )
        .filter(col("set_id") == col("last_holder"))
        .groupBy("set_id")
        .agg(count("*").alias("private"))
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    sets = (
        members.filter(col("size") > 0)
        .groupBy("set_id", "size", "allowance")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    may_link = ifnull("private", lit(0)) <= col("allowance")
    joined = sets.join(unshared_counts, "set_id", "left")
    return joined.select(
        "set_id", "size", "copies", "first", may_link.alias("may_link")
    )


def _grouped_sets(
    documents: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the given sets with their ``shingles`` (rarest first), prefix and group id.

    A shingle unique to one set cannot match. It counts towards the prefix length but is omitted
    from the arrays, so near duplicates that differ only in such shingles share a group.
    """
    first_rows = join_many_to_one(
        documents.select(_row_key(), "text"),
        sets.select("first.row_key"),
        ["row_key"],
        "inner",
    )
    full_sets = first_rows.select(
        shingle("text", similarity, lambda sizes: sizes).alias("set")
    )
    full_sets = materialize(full_sets.select("set.set_id", "set.shingles"))
    postings = full_sets.select("set_id", explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(count("*").alias("holders"))
    shared_shingles = materialize(shingle_counts.filter(col("holders") > 1))
    sorted_sets = (
        salted_join(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("set_id")
        .agg(sort_array(collect_set(struct("holders", "shingle"))).alias("ordered"))
        .join(sets, "set_id")
    )
    entries = col("ordered")
    n_shared = size("ordered")
    min_overlap = floor((col("size") * similarity.percent + 99) / 100)
    prefix_length = (n_shared - min_overlap + 1).cast("int")
    prefix = F.slice(entries["shingle"], 1, prefix_length)
    # The anchor hash ignores rare shingles, so near duplicates usually share it.
    median_frequency = entries[shiftright(n_shared, 1)]["holders"]
    frequent_entries = F.filter(
        entries, lambda entry: 2 * entry["holders"] >= median_frequency
    )
    return sorted_sets.filter(prefix_length > 0).select(
        *("set_id", "size", "copies"),
        entries["shingle"].alias("shingles"),
        prefix.alias("prefix"),
        xxhash64("size", prefix).alias("group_id"),
        array_min(frequent_entries["shingle"]).alias("anchor"),
    )


def _set_weight() -> Column:
    """Return the block capacity that a set uses, in shingles."""
    return greatest("size", lit(_USUAL_SHINGLES))


def _assign_blocks(
    grouped: DataFrame, cliques: DataFrame, block_sets: int
) -> DataFrame:
    """Return set_id, group_id, clique and block for each set. Large groups span several blocks."""
    sort_cols = ["neighbourhood", "clique", "size", "group_id", "set_id"]
    sets = grouped.join(cliques.drop("copies"), "set_id", "left").withColumns(
        {
            "neighbourhood": ifnull("clique", "anchor"),
            "clique": ifnull("clique", lit(NO_CLIQUE)),
        }
    )
    with_offsets = with_running_total(
        sets.select(*sort_cols), "end", _set_weight(), sort_cols
    )
    block = floor((col("end") - _set_weight()) / (block_sets * _USUAL_SHINGLES))
    return with_offsets.select("set_id", "group_id", "clique", block.alias("block"))


def _block_bucket() -> Column:
    return floor(col("block") / SHELF_BLOCKS).alias("shelf")


def _build_inverted_index(postings: DataFrame) -> DataFrame:
    """Map prefix shingles to their blocks and size ranges (``homes``), per clique and block bucket.

    Shingles that occur in only one block yield no cross-block candidates and are dropped.
    """
    index = (
        postings.groupBy("shingle", col("clique").alias("holder"), "block")
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
        .groupBy("shingle", "holder", _block_bucket())
        .agg(
            sort_array(collect_list(struct("block", "smallest", "largest"))).alias(
                "homes"
            )
        )
    )
    spans = postings.groupBy("shingle").agg(
        (F.min("block") < F.max("block")).alias("is_spread")
    )
    return index.join(
        force_shuffle_join(spans.filter("is_spread")), "shingle", "left_semi"
    )


def _find_candidate_blocks(
    grouped: DataFrame, blocks: DataFrame, percent: int
) -> DataFrame:
    """List the candidate blocks (``to_meet``) for each group, block and block bucket.

    Candidates are the group's own block and any block that may contain a match. Shingles are joined
    to cliques first, so a group never looks up the blocks of its own clique.
    """
    groups = grouped.select("group_id", "size", "prefix").dropDuplicates(["group_id"])
    group_blocks = materialize(
        groups.join(blocks.select(*_PLACED_GROUP).distinct(), "group_id")
    )
    postings = group_blocks.select(
        *_PLACED_GROUP, "size", explode("prefix").alias("shingle")
    )
    index = materialize(_build_inverted_index(postings))

    def passes_size_filter(entry: Column) -> Column:
        large_enough = 100 * entry["largest"] >= percent * col("size")
        return large_enough & (percent * entry["smallest"] <= 100 * col("size"))

    join_keys = ["shingle", "holder"]
    is_outside_clique = (col("holder") != col("clique")) | (col("clique") == NO_CLIQUE)
    candidates = join_many_to_many(
        postings, index.select(*join_keys).distinct(), ["shingle"]
    )
    matched_blocks = join_many_to_many(
        candidates.filter(is_outside_clique), index, join_keys
    ).select(
        *_PLACED_GROUP,
        "shelf",
        F.filter("homes", passes_size_filter)["block"].alias("to_meet"),
    )
    own_blocks = group_blocks.select(
        *_PLACED_GROUP, _block_bucket(), array("block").alias("to_meet")
    )
    return (
        matched_blocks.unionByName(own_blocks)
        .groupBy(*_PLACED_GROUP, "shelf")
        .agg(array_distinct(flatten(collect_set("to_meet"))).alias("to_meet"))
    )


def _find_links(
    grouped: DataFrame, similarity: Similarity, block_sets: int
) -> DataFrame:
    """Return rows of set_id, a ``root`` it is connected to, and a partial ``links`` count."""
    clusters = grouped.groupBy("anchor").agg(
        count("*").alias("members"), F.sum(_set_weight()).alias("weight")
    )
    clusters = clusters.filter(col("weight") > block_sets * _USUAL_SHINGLES).drop(
        "weight"
    )
    cliques = materialize(find_cliques(grouped, clusters, similarity.percent))
    blocks = materialize(_assign_blocks(grouped, cliques, block_sets))
    routes = blocks.join(
        _find_candidate_blocks(grouped, blocks, similarity.percent), _PLACED_GROUP
    )
    replicated = grouped.join(routes.drop("group_id"), "set_id").withColumn(
        "other", explode("to_meet")
    )
    tiles = replicated.select(
        *("set_id", "size", "copies", "shingles", *_PLACED_GROUP),
        size("prefix").alias("prefix_length"),
        least("block", "other").alias("low_block"),
        greatest("block", "other").alias("high_block"),
    ).groupBy("low_block", "high_block")
    tile_links = tiles.applyInArrow(
        lambda sets: join_tile(sets, similarity), LINKS_SCHEMA
    )
    return tile_links.unionByName(intra_clique_links(cliques))


def _assign_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``n_links`` and the component's ``first`` row for each set with linked documents."""
    roots = connected_components(edges.select("set_id", "root")).toDF("set_id", "root")
    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    n_links = col("copies") - 1 + ifnull("links", lit(0))
    linked = materialize(
        sets.join(link_counts, "set_id", "left")
        .filter(n_links > 0)
        .join(roots, "set_id", "left")
        .withColumn("root", ifnull("root", "set_id"))
        .select("set_id", "first", "root", n_links.alias("n_links"))
    )
    first_rows = linked.groupBy("root").agg(F.min("first").alias("first"))
    return join_many_to_one(linked.drop("first"), first_rows, ["root"]).drop("root")


def jaccard_join(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Link similar documents (doc_id, text) and return one row per document.

    The output has doc_id, n_shingles, component_id (the smallest id in the connected component),
    n_links (the number of directly linked documents), row_key (a hash of id and text) and is_first
    (whether the row is its component's representative).

    Null or blank texts have no shingles and no links. Each row is a separate document, so
    duplicate rows link to each other and are all returned. Null ids sort last. An empty input
    returns no rows, and other columns are not read.
    """
    with lent(documents.sparkSession, _FREE_SHUFFLE_FILES):
        members = materialize(_assign_set_ids(documents, similarity))
        sets = materialize(_distinct_sets(documents, members, similarity))
        grouped = materialize(
            _grouped_sets(documents, sets.filter("may_link"), similarity)
        )
        linked = _assign_components(
            sets, materialize(_find_links(grouped, similarity, block_sets))
        )
    return join_many_to_one(members, linked, ["set_id"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        ifnull("first.doc_id", "doc_id").alias("component_id"),
        ifnull("n_links", lit(0)).alias("n_links"),
        "row_key",
        (ifnull("first.row_key", "row_key") == col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Rows with the same id and text are deduplicated. Null and blank texts are always kept.
    """
    linked = jaccard_join(documents, similarity).filter(col("n_links") > 0)
    dup_keys = linked.groupBy("row_key", "is_first").count()
    dup_keys = materialize(
        dup_keys.filter(~col("is_first") | (col("count") > 1)).drop("count")
    )
    keyed = documents.select(_row_key(), struct("*").alias("document"))
    deduplicated = join_many_to_one(keyed, dup_keys, ["row_key"], "left_anti")
    if not (exact_dup_keys := dup_keys.filter("is_first")).isEmpty():
        exact_dups = join_many_to_one(keyed, exact_dup_keys, ["row_key"], "left_semi")
        deduplicated = deduplicated.unionByName(exact_dups.dropDuplicates(["row_key"]))
    return deduplicated.select("document.*")
