"""Format conversations for training with a loss mask, and parse the formatted output.

Message content cannot inject a turn or terminate one early: see :mod:`chat_template`. A typical
conversation becomes one row. A longer one is split into parts that are formatted in separate
tasks; concatenating their texts in order gives the full conversation.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, lower
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscreen.llm.chat_template import ChatTemplate, Turn
from cardscreen.llm.documents import clean_text
from cardscreen.llm.workers import prepare_session

_PART_FIELDS = (
    "part struct<block: long, piece: int>, whole boolean, text string,"
    " loss_spans array<struct<start: long, end: long>>, n_turns long, n_escaped long"
)
_DIGEST_FIELD = (
    "digest struct<n_turns: long, turns_sha256: binary, loss_chars: long, loss_sha256: binary,"
    " formatted_chars: long>"
)
_LAST_BLOCK = 2**63 - 1
_BATCH_ROWS = 2048
_BATCH_CHARS = 4 << 20


@dataclass(frozen=True)
class ChatFormat:
    """Configuration for formatting conversations.

    Attributes:
        template: The chat template that delimits turns.
        trained_roles: The roles whose text contributes to the training loss.
        part_turns: The maximum range of turn numbers in one part.
        part_chars: A part ends with the turn that brings it to this many characters.
    """

    template: ChatTemplate = field(default_factory=ChatTemplate)
    trained_roles: tuple[str, ...] = ("assistant",)
    part_turns: int = 256
    part_chars: int = 1 << 20


def format_conversations(
    turns: DataFrame, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ordered by ``turn``.

    Returns ``conv_id``, ``part`` (a struct sort key within the conversation), ``whole`` (true if
    the conversation is known to be unsplit), ``text``, ``loss_spans`` (code point offsets into
    ``text``, end exclusive), ``n_turns`` and ``n_escaped``.

    A null role or text is treated as empty, and a single turn is never split. Null turns sort last,
    ties are broken by role and then text, and duplicate rows are kept. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    prepare_session(turns.sparkSession)
    block = coalesce(expr(f"turn DIV {config.part_turns}"), lit(_LAST_BLOCK)).alias(
        "block"
    )
    df = turns.select(
        "conv_id",
        block,
        "turn",
        clean_text("role").alias("role"),
        clean_text().alias("text"),
    )
    # A null sentinel row sorts first in block 0 and signals that the conversation has other blocks.
    sentinels = df.where("block != 0").selectExpr("conv_id", "0L AS block").distinct()
    df = df.unionByName(sentinels, allowMissingColumns=True)
    df = (
        df.repartition("conv_id", "block").sortWithinPartitions(df.columns).drop("turn")
    )
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(_PART_FIELDS)])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, block), group in groupby(
            _iter_rows(batches), key=itemgetter(0, 1)
        ):
            block_turns = (Turn(*row[2:]) for row in group)
            first = next(block_turns)
            is_sentinel = first.text is None
            block_turns = block_turns if is_sentinel else chain([first], block_turns)
            parts = chain(
                _chunk_rows(block_turns, config.part_turns, config.part_chars), [None]
            )
            for part_idx, (part, next_part) in enumerate(pairwise(parts)):
                is_unsplit = (
                    (block, part_idx) == (0, 0)
                    and next_part is None
                    and not is_sentinel
                )
                text, parsed, n_escaped = config.template.render(part)
                mask = [
                    (p.start, p.end)
                    for p in parsed
                    if p.turn.role in config.trained_roles
                ]
                yield conv_id, (block, part_idx), is_unsplit, text, mask, len(
                    part
                ), n_escaped

    return df.mapInArrow(
        lambda batches: _to_record_batches(render(batches), schema), schema
    )


def conversation_digests(
    parts: DataFrame, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Parse the output of :func:`format_conversations` and compute counts and checksums.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256`` over every role and text, each followed
    by a newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and
    ``formatted_chars``.

    Unsplit conversations are hashed map-side to avoid shuffling their text again. SHA-256 is
    sequential, so each split conversation is streamed through a single task, one batch at a time.
    """
    df = _digest_unsplit_conversations(parts, config.template)
    df = df.repartition("conv_id").sortWithinPartitions("conv_id", "part").drop("part")
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(_DIGEST_FIELD)])

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, digest), group in groupby(
            _iter_rows(batches), key=itemgetter(0, 3)
        ):
            yield conv_id, digest or _compute_digest(
                (row[1:3] for row in group), config.template
            )

    digests = df.mapInArrow(
        lambda batches: _to_record_batches(hash_parts(batches), schema), schema
    )
    hex_columns = {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    return digests.select("conv_id", "digest.*").withColumns(hex_columns)


def _digest_unsplit_conversations(
    parts: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Replace the text and mask of unsplit conversations with a ``digest``; keep other parts."""
    df = parts.select("conv_id", "part", "text", "loss_spans", "whole")
    schema = StructType([*df.drop("whole").schema, *StructType.fromDDL(_DIGEST_FIELD)])

    def hash_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, part, text, loss_spans, is_unsplit in _iter_rows(batches):
            if is_unsplit:
                yield conv_id, None, None, None, _compute_digest(
                    [(text, loss_spans)], template
                )
            else:
                yield conv_id, part, text, loss_spans, None

    return df.mapInArrow(
        lambda batches: _to_record_batches(hash_unsplit(batches), schema), schema
    )


def _compute_digest(
    parts: Iterable[tuple[str, list[dict]]], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, loss_spans in parts:
        formatted_chars += len(text)
        for turn, _, _ in template.parse(text):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in loss_spans:
            loss_text = template.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.digest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.digest(),
        "formatted_chars": formatted_chars,
    }


def _chunk_rows(rows: Iterable[tuple], max_rows: int, max_chars: int) -> Iterator[list]:
    chunk, n_chars = [], 0
    for row in rows:
        chunk.append(row)
        n_chars += sum(len(value) for value in row if isinstance(value, str))
        if len(chunk) >= max_rows or n_chars >= max_chars:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterable[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_rows(rows, _BATCH_ROWS, _BATCH_CHARS):
        yield pa.record_batch(list(zip(*chunk)), to_arrow_schema(schema))
