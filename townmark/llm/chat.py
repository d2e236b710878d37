"""Tokenize conversations into sequences with loss masks, and audit them by decoding."""

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    floor,
    ifnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from townmark.llm import chat_template
from townmark.llm.arrays import (
    SLICE_BYTES,
    Ragged,
    as_objects,
    split_by_size,
    lengths_to_offsets,
    make_struct_array,
)
from townmark.llm.batches import batch_udf
from townmark.llm.bpe import Tokenizer, encode_slices
from townmark.operators.joins import join_many_to_one

MAX_SEQUENCE_TURNS = 512

_ROWS_PER_BATCH = 1000


def _group_into_sequences(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Group turns into sequences of at most ``max_turns``.

    Longer conversations are bucketed by turn number range to distribute them across tasks. A
    bucket with more than ``max_turns`` rows overflows into additional sequences.
    """
    keyed_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        "turn",
        *(
            ifnull(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    count = F.count("*")
    span = F.max("turn").cast("double") - F.min("turn") + 1
    bucket_widths_df = (
        keyed_df.groupBy("conversation")
        .agg(
            when(count > max_turns, ifnull(span, lit(1)) * max_turns / count).alias(
                "width"
            )
        )
        .dropna()
    )
    bucketed_df = join_many_to_one(
        keyed_df, bucket_widths_df, ["conversation"]
    ).withColumns(
        {"is_whole": isnull("width"), "stretch": floor(col("turn") / col("width"))}
    )
    bucket_keys = "conversation", "is_whole", "stretch"
    turn_window = Window.partitionBy(*bucket_keys).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    sequences_df = (
        bucketed_df.withColumn("number", row_number().over(turn_window) - 1)
        .groupBy(*bucket_keys, floor(col("number") / max_turns).alias("overflow"))
        .agg(sort_array(collect_list(struct("number", "role", "text"))).alias("turns"))
    )
    part = struct(isnull("stretch").alias("unnumbered"), "stretch", "overflow").alias(
        "part"
    )
    return sequences_df.select("conversation.conv_id", "is_whole", part, "turns")


def _iter_layouts(batches: Iterable[pa.Array]) -> Iterator[chat_template.Layout]:
    for batch in batches:
        n_turns = pc.list_value_length(batch).to_numpy()
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch.flatten().field("text")).to_numpy()
        )
        for rows in split_by_size(
            np.diff(byte_offsets[lengths_to_offsets(n_turns)]), SLICE_BYTES
        ):
            flat = batch[rows].flatten()
            turns = zip(
                as_objects(flat.field("role")),
                as_objects(flat.field("text")),
                strict=True,
            )
            yield chat_template.build_layout(
                [list(islice(turns, count)) for count in n_turns[rows]]
            )


def _encode_turns(turns: Column, tokenizer: Tokenizer, train_on_end: bool) -> Column:
    vocabulary = tokenizer.vocabulary
    pattern = tokenizer.pattern
    first_reserved_id = tokenizer.size

    @batch_udf("input_ids array<int>, loss_mask array<boolean>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pending_layouts = deque()

        def iter_segments() -> Iterator[list[str]]:
            for layout in _iter_layouts(batches):
                pending_layouts.append(layout._replace(segments=[]))
                yield layout.segments

        for segment_ids in encode_slices(iter_segments(), vocabulary(), pattern):
            layout = pending_layouts.popleft()
            ids, mask = chat_template.assemble(
                layout, segment_ids, first_reserved_id, train_on_end
            )
            yield make_struct_array(input_ids=ids.to_lists(), loss_mask=mask.to_lists())

    return encode_batches.asNondeterministic()(turns)


def format_conversations(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    train_on_end: bool = False,
    max_turns: int = MAX_SEQUENCE_TURNS,
) -> DataFrame:
    """Tokenize (conv_id, turn, role, text) into (conv_id, is_whole, part, input_ids, loss_mask).

    The loss mask covers assistant text, plus its end token if ``train_on_end`` is set. Each
    conversation produces one row, or several rows ordered by ``part`` if it exceeds
    ``max_turns``. Text is never truncated.

    A null text or role is treated as an empty string, and rows with a null conv_id form one
    conversation. Null turn numbers sort last. Rows with duplicate turn numbers are all kept,
    ordered by role and text. Empty input returns no rows, and other columns are not read.
    """
    tokens = _encode_turns(col("turns"), tokenizer, train_on_end).alias("tokens")
    encoded_df = _group_into_sequences(turns_df, max_turns).select(
        "conv_id", "is_whole", "part", tokens
    )
    return encoded_df.select("conv_id", "is_whole", "part", "tokens.*")


def _decode_slice(
    input_ids: pa.Array, loss_mask: pa.Array, token_bytes: Ragged
) -> pa.Array:
    ids = Ragged.from_lists(input_ids)
    mask = Ragged.from_lists(loss_mask).values
    loss_ids = Ragged(ids.values[mask], lengths_to_offsets(mask)[ids.offsets])
    formatted_texts, loss_texts = (
        rows.expand(token_bytes).to_binary().cast("string") for rows in (ids, loss_ids)
    )
    sequences = [
        list(chat_template.parse(text)) for text in as_objects(formatted_texts)
    ]
    transcripts = (
        "".join(f"{role}\n{text}\n" for role, text in turns) for turns in sequences
    )
    return make_struct_array(
        n_turns=pa.array(map(len, sequences), pa.int64()),
        transcript=pa.array(transcripts, pa.string()),
        trained=pa.array(
            map(chat_template.unescape, as_objects(loss_texts)), pa.string()
        ),
        formatted_chars=pc.utf8_length(formatted_texts).cast(pa.int64()),
    )


def decode_sequence(tokenizer: Tokenizer) -> Column:
    """Decode a sequence using only its ``input_ids`` and ``loss_mask``.

    Returns a struct of n_turns, transcript (each role and text, each followed by a newline),
    trained (the unescaped text covered by the loss mask) and formatted_chars.
    """
    vocabulary = tokenizer.vocabulary

    @batch_udf("n_turns long, transcript string, trained string, formatted_chars long")
    def decode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        token_bytes = chat_template.spellings(vocabulary())
        for ids, mask in batches:
            for rows in split_by_size(
                pc.list_value_length(ids).to_numpy(), SLICE_BYTES // 4
            ):
                yield _decode_slice(ids[rows], mask[rows], token_bytes)

    return decode_batches.asNondeterministic()("input_ids", "loss_mask")


def _merge_part_audits(parts: Iterable[dict]) -> dict:
    """Merge a conversation's per-part audits, summing counts and hashing texts incrementally."""
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    digests = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
    for part in parts:
        if part["texts"] is None:
            return part
        totals = {name: total + part[name] for name, total in totals.items()}
        for digest, text in zip(digests.values(), part["texts"], strict=True):
            digest.update(text.encode())
    return (
        part | totals | {name: digest.hexdigest() for name, digest in digests.items()}
    )


def audit_conversations(formatted_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute counts and checksums of the ``decode_sequence`` output for each conversation.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars. Text is
    shuffled only for multi-part conversations, and is streamed so it need not fit in memory.
    """
    decoded_df = formatted_df.withColumn("read", decode_sequence(tokenizer))
    audits_df = decoded_df.select(
        "conv_id",
        "read.n_turns",
        sha2("read.transcript", 256).alias("turns_sha256"),
        length("read.trained").cast("long").alias("loss_chars"),
        sha2("read.trained", 256).alias("loss_sha256"),
        "read.formatted_chars",
        "part",
        when(~col("is_whole"), array("read.transcript", "read.trained")).alias("texts"),
    )
    schema = audits_df.drop("part", "texts").schema
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        merged = (
            _merge_part_audits(group)
            for _, group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(merged, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_df = audits_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.drop("part").mapInArrow(merge_parts, schema)
