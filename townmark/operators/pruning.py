"""Build a data-skipping filter for reading a small batch of IDs from a table sorted by ID."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

# IDs are grouped into up to about NUM_ID_BUCKETS buckets, then merged into at most MAX_RANGES ranges.
NUM_ID_BUCKETS = 1024
MAX_RANGES = 64


def _build_range_predicate(column: Column, ranges: list[tuple[int, int]]) -> Column:
    """Build a binary search predicate that Parquet can also check against page min/max stats."""
    if len(ranges) == 1:
        return column.between(*ranges[0])
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower = (column < upper[0][0]) & _build_range_predicate(column, lower)
    return in_lower | ((column >= upper[0][0]) & _build_range_predicate(column, upper))


def build_id_pruning_filter(batch: DataFrame, id_col: str) -> Column:
    """Build a cheap range predicate that matches every ID in the batch, and possibly others."""
    column = col(id_col)
    ids = batch.select(id_col).dropna()
    min_id, max_id = ids.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(column, ((max_id - min_id) // NUM_ID_BUCKETS).bit_length())
    bucket_rows = ids.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    buckets = sorted(tuple(row) for row in bucket_rows)
    gaps = [
        (prev[2], curr[1]) for prev, curr in pairwise(buckets) if curr[0] > prev[0] + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = [min_id, *(bound for gap in sorted(widest_gaps) for bound in gap), max_id]
    return _build_range_predicate(
        column, list(zip(bounds[::2], bounds[1::2], strict=True))
    )
