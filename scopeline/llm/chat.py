"""Chat formatting for training, with escaping to prevent message text from injecting turns."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scopeline.llm.blocks import MEGABYTE, map_partitions, sanitize_text
from scopeline.llm.chat_grammar import CLOSE, OPEN, parse, render, unescape
from scopeline.llm.corpus import materialize_for_join
from scopeline.operators.joins import join_on
from scopeline.operators.ordering import with_window_columns

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start long, end long>>"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def _collect_turns(turns: DataFrame, whole: bool) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    return (
        turns.groupBy("conv_id", "part")
        .agg(sorted_turns)
        .withColumn("whole", F.lit(whole))
    )


def _split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Collect turns per conversation, splitting oversized conversations first so no task holds one in full."""
    turn_bytes = (
        F.octet_length("role").cast("long")
        + F.octet_length("text")
        + len(f"{OPEN}\n{CLOSE}\n")
    )
    conv_sizes = turns.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    long_ids = materialize_for_join(
        conv_sizes.where(F.col("size") > part_bytes).select("conv_id")
    )
    first_part = F.lit(0).cast("long")
    if long_ids.isEmpty():
        return _collect_turns(turns.withColumn("part", first_part), whole=True)
    short_convs, long_convs = (
        join_on(turns, long_ids, ["conv_id"], how, null_safe=True)
        for how in ("left_anti", "left_semi")
    )
    with_offsets = with_window_columns(
        long_convs, ["conv_id"], _TURN_ORDER, running={"reached": turn_bytes}
    )
    split_convs = _collect_turns(
        with_offsets.withColumn(
            "part", F.floor((F.col("reached") - turn_bytes) / part_bytes)
        ),
        whole=False,
    )
    return _collect_turns(
        short_convs.withColumn("part", first_part), whole=True
    ).unionByName(split_convs)


def format_chats(
    conversations: DataFrame,
    target_role: str = "assistant",
    part_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Render conversations as ChatML, returning ``conv_id``, ``part``, ``whole``, ``text`` and ``loss_spans``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are sorted by ``turn`` (nulls
    last), then by role and text; duplicates are kept. A null role or text is treated as empty, and rows with
    a null ``conv_id`` form one conversation. Loss spans cover the text of ``target_role`` turns as zero-based,
    end-exclusive code point offsets. A conversation larger than ``part_bytes`` is split at turn boundaries
    and has ``whole`` set to false; concatenating its rows in ``part`` order gives the full text.
    """
    rendered_type = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_type = to_arrow_type(rendered_type)

    def format_part(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        chat, parsed_turns = render([(turn["role"], turn["text"]) for turn in turns])
        return chat, [
            (turn.start, turn.end) for turn in parsed_turns if turn.role == target_role
        ]

    @F.arrow_udf(rendered_type)
    def format_parts(parts: pa.Array) -> pa.Array:
        return pa.array(map(format_part, parts.to_pylist()), arrow_type)

    turn_is_null = F.isnull("turn").alias("unnumbered")
    role = sanitize_text("role").alias("role")
    parts = _split_conversations(
        conversations.select("conv_id", turn_is_null, "turn", role, sanitize_text()),
        part_bytes,
    )
    return parts.withColumn("chat", format_parts("turns")).select(
        "conv_id", "part", "whole", "chat.*"
    )


def _audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for turn in parse(part["text"]):
                n_turns += 1
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def audit_chats(chats: DataFrame) -> DataFrame:
    """Parse formatted chats and compute per-conversation checksums for validation against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. Hashing is sequential, so the parts of a
    split conversation stream through a single task, one at a time. Unsplit conversations are not shuffled.
    """

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            list(zip(*rows, strict=True))
            for rows in batched(_audit_partition(batches), 10_000)
        )

    split_chats = (
        chats.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    metrics_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = f"conv_id {chats.schema['conv_id'].dataType.simpleString()}, {metrics_ddl}"
    return map_partitions(chats.where("whole"), audit_batches, schema).union(
        map_partitions(split_chats, audit_batches, schema)
    )
