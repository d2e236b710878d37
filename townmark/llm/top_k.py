"""Exact top-k search by integer inner product, using histograms to find the k-th score.

Queries and candidates are partitioned into blocks, and each tile (a query block paired with a
candidate block) is scored as a matrix product. The full score matrices are never shuffled. Instead,
each tile computes score histograms, Spark aggregates them, and each query's score interval narrows
to the bin containing its k-th score. Once every interval is a single value, a final pass emits only
scores at or above that threshold.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from townmark.llm.arrays import Ragged, concat_ranges
from townmark.sources.scratch import materialize

BLOCK_ROWS = 4096
BINS = 256

# Above this squared norm, a vector's score range would overflow a long.
MAX_SQUARED_NORM = float(2**60)

_QUERIES_PER_BATCH = 64


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x).

    Returns null if any scaled component is null, non-finite or too large for a long.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: F.abs(x) < float(2**62))
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = Ragged.from_lists(table["vector"])
    matrix = np.zeros((vectors.n_rows, vectors.lengths.max(initial=0)), np.int64)
    matrix[vectors.owners(), concat_ranges(0 * vectors.lengths, vectors.lengths)] = (
        vectors.values
    )
    return matrix


def _score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their scores. Self-matches are masked to below the score interval."""
    left = _to_matrix(queries)
    right = _to_matrix(candidates)
    n_dims = min(left.shape[1], right.shape[1])
    # Doubles are much faster, and exact as long as every sum fits in their 53 bits of precision.
    max_abs_sum = (
        int(abs(left).max(initial=0)) * int(abs(right).max(initial=0)) * n_dims
    )
    dtype = np.float64 if max_abs_sum < 2**53 else np.int64
    left = left[:, :n_dims].astype(dtype)
    right = right[:, :n_dims].T.astype(dtype)
    candidate_ids = candidates["id"].to_numpy()
    for start in range(0, max(len(left), 1), _QUERIES_PER_BATCH):
        batch = queries.slice(start, _QUERIES_PER_BATCH)
        scores = (left[start : start + _QUERIES_PER_BATCH] @ right).astype(np.int64)
        is_self_match = batch["id"].to_numpy()[:, None] == candidate_ids
        np.copyto(scores, batch["low"].to_numpy()[:, None] - 1, where=is_self_match)
        yield batch, scores


def _score_histograms(
    queries: pa.Table, candidates: pa.Table, bins: int
) -> Iterator[pa.Table]:
    """Yield counts per query and bin, from the top bin down until the tile has ``wanted`` scores."""
    for batch, scores in _score_batches(queries, candidates):
        low, shift, wanted = (
            batch[name].to_numpy()[:, None] for name in ("low", "shift", "wanted")
        )
        # Each query has an underflow bin and an overflow bin for scores outside its interval.
        bin_indices = np.clip((scores - low) >> shift, -1, bins)
        bin_indices += 1 + (bins + 2) * np.arange(len(batch))[:, None]
        counts = np.bincount(bin_indices.ravel(), minlength=len(batch) * (bins + 2))
        counts = counts.reshape(-1, bins + 2)[:, 1:-1]
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, top_bins = np.nonzero((counts > 0) & (counts_above < wanted))
        yield pa.table(
            {
                "key": batch["key"].take(rows),
                "bin": top_bins,
                "hits": counts[rows, top_bins],
            }
        )


def _select_top_k(queries: pa.Table, candidates: pa.Table) -> Iterator[pa.Table]:
    """Yield the scores above the k-th score, plus up to ``wanted`` ties with the smallest ids."""
    candidates = candidates.sort_by("id")
    for batch, scores in _score_batches(queries, candidates):
        rows, columns = np.nonzero(scores >= batch["low"].to_numpy()[:, None])
        top_scores = scores[rows, columns]
        is_tie = top_scores == batch["low"].to_numpy()[rows]
        tie_rank = np.cumsum(is_tie) - is_tie
        tie_rank -= tie_rank[np.searchsorted(rows, rows)]
        matches = {
            "key": batch["key"].take(rows),
            "query_id": batch["id"].take(rows),
            "id": candidates["id"].take(columns),
            "score": top_scores,
        }
        yield pa.table(matches).filter(
            ~is_tie | (tie_rank < batch["wanted"].to_numpy()[rows])
        )


class _BlockedVectors:
    """The valid vectors of one input, materialized with a unique ``key`` that is hashed to a block."""

    def __init__(self, vectors: DataFrame, block_rows: int):
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        typed_cols = col("id").cast("long"), col("vector").cast("array<long>")
        valid_vectors = vectors.select(
            *typed_cols, squared_norm.alias("squares")
        ).filter(col("id").isNotNull() & (col("squares") <= MAX_SQUARED_NORM))
        self.rows = materialize(
            valid_vectors.withColumn("key", monotonically_increasing_id())
        )
        n_rows, max_squared_norm = self.rows.agg(count("*"), F.max("squares")).first()
        self.n_blocks = max(math.ceil(n_rows / block_rows), 1)
        self.longest = math.sqrt(max_squared_norm or 0)

    def own_block(self) -> Column:
        return pmod(xxhash64("key"), lit(self.n_blocks)).cast("int")

    def every_block(self) -> Column:
        return explode(sequence(lit(0), lit(self.n_blocks - 1)))


def _narrow_score_intervals(
    intervals: DataFrame, histograms: DataFrame, bits: int
) -> DataFrame:
    """Narrow each interval to the bin of its k-th score, or its lowest if it has fewer than k."""
    descending_bins = Window.partitionBy("key").orderBy(desc("bin"))
    threshold_bins = (
        histograms.groupBy("key", "bin")
        .agg(F.sum("hits").alias("hits"))
        .withColumn("higher", F.sum("hits").over(descending_bins) - col("hits"))
        .join(intervals.select("key", "wanted"), "key")
        .filter(col("higher") < col("wanted"))
        .groupBy("key")
        .agg(F.min("bin").alias("bin"), F.max("higher").alias("higher"))
    )
    updated_cols = {
        "low": col("low") + expr("shiftleft(bin, shift)"),
        "shift": col("shift") - bits,
        "wanted": col("wanted") - col("higher"),
    }
    return (
        intervals.join(threshold_bins, "key")
        .withColumns(updated_cols)
        .select(*intervals.columns)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    bins: int = BINS,
) -> DataFrame:
    """Return the top k candidates for each query as query_id, rank (1-based), id and score.

    Both inputs have an id and an integer vector. Ties are broken by ascending id, and a candidate
    with the query's id is never returned. ``bins`` must be a power of two.

    Rows are dropped if the id or vector is null, the vector contains a null, or its squared norm
    exceeds ``MAX_SQUARED_NORM``. Shorter vectors are treated as zero-padded. Neither queries nor
    candidates are deduplicated. The result is empty if either input is empty, and other columns
    are ignored.
    """
    bits = bins.bit_length() - 1
    if bins < 2 or bins != 1 << bits:
        raise ValueError("the number of bins must be a power of two")
    query_blocks = _BlockedVectors(queries, block_rows)
    candidate_blocks = _BlockedVectors(candidates, block_rows)
    candidates_by_tile = candidate_blocks.rows.select(
        "id",
        "vector",
        query_blocks.every_block().alias("row"),
        candidate_blocks.own_block().alias("column"),
    ).groupBy("row", "column")

    def apply_per_tile(intervals: DataFrame, func: Callable, schema: str) -> DataFrame:
        tile_cols = query_blocks.own_block().alias(
            "row"
        ), candidate_blocks.every_block().alias("column")
        tiles = (
            intervals.select("*", *tile_cols)
            .groupBy("row", "column")
            .cogroup(candidates_by_tile)
        )
        return tiles.applyInArrow(
            lambda left, right: pa.concat_tables(func(left, right)), schema
        )

    # Scores are bounded by the product of the two norms. An interval is `bins << shift` wide.
    score_bound = math.ceil(
        query_blocks.longest * candidate_blocks.longest * (1 + 1e-9)
    )
    n_passes = max(math.ceil((2 * score_bound).bit_length() / bits), 1)
    intervals = query_blocks.rows.select(
        *("key", "id", "vector"),
        lit(-score_bound).cast("long").alias("low"),
        lit((n_passes - 1) * bits).alias("shift"),
        lit(k).cast("long").alias("wanted"),
    )
    for _ in range(n_passes):
        histograms = apply_per_tile(
            intervals,
            lambda *tile: _score_histograms(*tile, bins),
            "key long, bin long, hits long",
        )
        intervals = materialize(_narrow_score_intervals(intervals, histograms, bits))

    top_matches = apply_per_tile(
        intervals, _select_top_k, "key long, query_id long, id long, score long"
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("score"), "id"))
    return top_matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
