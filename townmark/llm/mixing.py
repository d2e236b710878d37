"""Mix sources to target weights using balanced sampling.

If a source's target is 2.4 times its size, each document gets two copies, plus a third with
probability 0.4. The cube method samples these extra copies so that the source's token and document
totals almost exactly match their targets. Its flight phase runs on bounded blocks, and the few
undecided documents are merged into fewer blocks each round, so no source has to fit in one task.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    ifnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from townmark.llm import cube
from townmark.llm.words import WORD_PATTERN
from townmark.operators.joins import join_many_to_one
from townmark.operators.ordering import with_row_number
from townmark.sources.scratch import materialize

BLOCK_DOCUMENTS = 1024

# Takes one row per source (source, source_size, source_documents) and adds a weight column.
Weighting = Callable[[DataFrame], DataFrame]


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by name, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, "position", [asc_nulls_last("source")])
        index = ((col("position") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", lit(list(map(float, weights)))[index]).drop(
            "position"
        )

    return assign_weights


def named_weights(weights: dict[str, float], default: float = 0.0) -> Weighting:
    """Look up weights by source name. Unlisted and null sources get the default."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    weight = coalesce(try_element_at(weight_map, col("source")), lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def _source_key() -> Column:
    """Return a null-safe join key for the source."""
    return struct("source").alias("source_key")


def with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its weighted share of the budget, up to ``max_epochs`` epochs.

    The excess from capped sources is redistributed until no target exceeds its cap.
    """
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = (share * total - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by(
        [(name, "ascending") for name in ("lot", "size", "doc_id", "chance")]
    )
    rng = np.random.default_rng(block["lot"][0].as_py() % 2**64)
    sizes = block["size"].to_numpy().astype(np.float64)
    probs = cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if block["blocks"][0].as_py() == 1:
        probs = cube.run_landing_phase(probs, sizes, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )


def _draw_balanced_sample(
    df: DataFrame, max_blocks: int, block_documents: int
) -> DataFrame:
    """Resolve each inclusion probability (``chance``) to 0 or 1.

    A source's landing phase runs once its ``blocks`` count has been reduced to one.
    """
    blocked = df.withColumn("block", pmod("lot", "blocks"))
    schema = blocked.schema.toNullable()
    after_flight = materialize(
        blocked.groupBy("source", "block").applyInArrow(_run_block_flight_phase, schema)
    )
    if max_blocks <= 1:
        return after_flight
    fan_in = max(block_documents // cube.RESERVE, 2)
    is_decided = col("chance").isin(0.0, 1.0)
    undecided = after_flight.filter(~is_decided).withColumns(
        {"blocks": ceil(col("blocks") / fan_in), "lot": xxhash64("lot")}
    )
    resolved = _draw_balanced_sample(
        undecided, math.ceil(max_blocks / fan_in), block_documents
    )
    return after_flight.filter(is_decided).unionByName(resolved)


def _with_random_keys(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Explode ``repeats`` into one row per document, each with its own pseudo-random ``lot``."""
    chunk_size = 1 << 12
    chunk_starts = explode(sequence(lit(1), "repeats", lit(chunk_size)))
    chunk = sequence(
        "run_start", least(col("run_start") + chunk_size - 1, col("repeats"))
    )
    exploded = doc_sizes.withColumn("run_start", chunk_starts).withColumn(
        "repeat", explode(chunk)
    )
    random_key = xxhash64(lit(seed), "fingerprint", "repeat")
    return exploded.withColumn("lot", random_key).drop("repeats", "run_start", "repeat")


def _fingerprint() -> Column:
    return xxhash64("doc_id", "source", "text")


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 3.0,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document (doc_id, source, text) to include in the mix.

    The mix has ``share`` times the word count of the corpus, with at most ``max_epochs`` epochs of
    any source. The output has doc_id, source, fingerprint, size (word count), source_size, target,
    copies and taken (size times copies). Sampling is deterministic given the rows and the seed.

    Null or blank texts have size 0 and no copies. Null sources and ids are treated as ordinary
    values. Duplicate rows are sampled separately and all returned. An empty input returns no rows,
    and other columns are not read.
    """
    size = ifnull(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    group_cols = (
        "doc_id",
        "source",
        _fingerprint().alias("fingerprint"),
        size.alias("size"),
    )
    doc_sizes = materialize(
        documents.groupBy(*group_cols).agg(count("*").alias("repeats"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum(col("size") * col("repeats")).alias("source_size"),
        F.sum("repeats").alias("source_documents"),
    )
    sources = with_targets(
        materialize(weighting(materialize(sources))), share, max_epochs
    )
    n_blocks = ceil(col("source_documents") / block_documents).alias("blocks")
    sources = sources.select(_source_key(), "source_size", "target", n_blocks)

    df = _with_random_keys(doc_sizes, seed).select("*", _source_key())
    df = join_many_to_one(df, sources, ["source_key"]).drop("source_key")
    epochs = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    df = df.withColumns({"certain": floor(epochs), "chance": epochs - floor(epochs)})
    sampled = _draw_balanced_sample(
        df, sources.agg(F.max("blocks")).first()[0] or 1, block_documents
    )
    copies = col("certain") + col("chance").cast("long")
    return sampled.select(
        *("doc_id", "source", "fingerprint", "size", "source_size", "target"),
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, as many times as the plan specifies.

    Rows with the same id, source and text are first deduplicated to one representative row. The
    texts are shuffled once, which also interleaves the sources.
    """
    # Plain, non-null key columns let the join reuse the partitioning from dropDuplicates.
    join_keys = ["fingerprint", "identity"]
    id_hash = xxhash64("source", "doc_id").alias("identity")
    selected = plan.filter(col("copies") > 0).select("fingerprint", id_hash, "copies")
    row_struct = struct("*").alias("document")
    keyed = documents.select(_fingerprint().alias("fingerprint"), id_hash, row_struct)
    joined = keyed.dropDuplicates(join_keys).join(selected, join_keys)
    return joined.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )
