"""Rebuild conversations from event logs and render them for training, with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: What an event does: add a message, append to the last one, replace a message's text, or replace
#: the last assistant message and drop what follows it.
KINDS = ("message", "delta", "edit", "regenerate")


@dataclass(frozen=True)
class Template:
    """Marks around turns, and control strings of other templates that texts must not contain.

    In texts, a backslash after the first character of each control string hides it; where
    backslashes stand there already, one is added, so reading back restores every text.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

    def _inner(self, backslashes: str) -> re.Pattern:
        controls = (self.turn, self.text, self.end, *self.others)
        return re.compile("|".join(rf"(?<={re.escape(c[0])}){backslashes}(?=\\*{re.escape(c[1:])})" for c in controls))

    def escape(self, text: str) -> str:
        return self._inner("").sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._inner(r"\\").sub("", text)

    def render(self, messages: list[tuple[str, str]]) -> tuple[str, list[int]]:
        """The formatted conversation and the start and end of every assistant text in it."""
        parts, spans, at = [], [], 0
        for role, text in messages:
            head, body = f"{self.turn}{self.escape(role)}{self.text}", self.escape(text)
            if role == "assistant":
                spans += [at + len(head), at + len(head) + len(body)]
            parts += [head, body, self.end]
            at += len(head) + len(body) + len(self.end)
        return "".join(parts), spans

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Roles and texts of a formatted conversation."""
        turns = (t.removesuffix(self.end).split(self.text) for t in formatted.split(self.turn)[1:])
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def fold(messages: list[list], kind: str, role: str, text: str, target: int | None) -> None:
    """Apply one event to the messages (``[sequence number, role, text parts]``) built so far."""
    if kind == "delta" and messages:
        messages[-1][2].append(text)
    elif kind == "edit":
        for m in messages:
            if m[0] == target:
                m[2] = [text]
    elif kind == "regenerate" and any(m[1] == "assistant" for m in messages):
        last = max(i for i, m in enumerate(messages) if m[1] == "assistant")
        messages[last][2] = [text]
        del messages[last + 1 :]
    else:
        messages.append([target, role, [text]])


def format_conversations(events: DataFrame, template: Template = Template()) -> DataFrame:
    """Fold each conversation's events in order and render it: ``conv_id``, ``formatted``, ``loss_spans``.

    ``events`` has ``conv_id``, ``seq``, ``role``, ``text`` and optionally ``kind`` (see ``KINDS``; null
    or absent: message) and ``target`` (the ``seq`` of the message an edit changes; edits of unknown
    messages change nothing). Null roles and texts are empty. Events that share a ``seq`` follow in
    the order of role and text, and repeated rows are turns of their own. Rows are sorted by Spark
    and streamed, so a task holds no more than the conversation at hand, which must fit in one value.
    """
    has = {c.lower() for c in events.columns}
    rows = events.select(
        "conv_id",
        F.col("seq").cast("long").alias("seq"),
        F.coalesce(F.col("kind") if "kind" in has else F.lit(None), F.lit(KINDS[0])).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (F.col("target").cast("long") if "target" in has else F.lit(None).cast("long")).alias("target"),
    )
    schema = StructType([StructField("conv_id", rows.schema["conv_id"].dataType), StructField("formatted", StringType()), StructField("loss_spans", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        now, messages, chars = None, [], 0
        for batch in batches:
            for conv, seq, kind, role, text, target in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or conv != now[0]:
                    if now is not None:
                        done.append((now[0], *template.render([(r, "".join(t)) for _, r, t in messages])))
                        chars += len(done[-1][1])
                    now, messages = (conv,), []
                    if chars > 1 << 22:
                        yield _batch(done, batch.schema.field(0).type)
                        done, chars = [], 0
                fold(messages, kind, role, text, target if kind == "edit" else seq)
        if now is not None:
            done.append((now[0], *template.render([(r, "".join(t)) for _, r, t in messages])))
            yield _batch(done, batch.schema.field(0).type)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text").mapInArrow(run, schema)


def _batch(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, formatted, spans = zip(*done, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(formatted, pa.string()), pa.array(spans, pa.list_(pa.int64()))], ["conv_id", "formatted", "loss_spans"])


def read_back(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted conversations: ``conv_id``, ``turns`` (role and text), ``loss_text``, ``formatted_chars``.

    ``loss_text`` is all text under the loss mask, unescaped, with nothing between the spans.
    """
    turn = StructType([StructField("role", StringType()), StructField("text", StringType())])
    schema = StructType(
        [conversations.schema["conv_id"], StructField("turns", ArrayType(turn)), StructField("loss_text", StringType()), StructField("formatted_chars", LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                formatted, spans = part.column(1).to_pylist(), part.column(2).to_pylist()
                turns = [[{"role": r, "text": t} for r, t in template.read(f)] for f in formatted]
                loss = ["".join(template.unescape(f[a:b]) for a, b in zip(s[::2], s[1::2], strict=True)) for f, s in zip(formatted, spans, strict=True)]
                arrow_turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(turns, arrow_turn), pa.array(loss, pa.string()), pa.array(map(len, formatted), pa.int64())], schema.names)

    return conversations.select("conv_id", "formatted", "loss_spans").mapInArrow(run, schema)
