"""Chat conversations as training examples, one for each assistant reply.

An example holds all turns before a reply as context, and the reply, which alone is trained on. Turns behind
the last reply form a closing example with nothing to train on, so that the examples hold every turn. The
size of a conversation's examples grows with the square of its turns: that is what this form asks for. They are
written one by one, so a task holds no more than the turns so far and a few examples.

A turn is written as ``[INST] role``, a line break, the text and ``[/INST]``; replies are written as ``<s>``,
the text and ``</s>``. Control strings inside a text get a backslash behind their first character, and one more
if they had some before, so reading an example back gives the texts exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.rows import BATCH_BYTES, limit_batches

REPLY = "assistant"
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(.*?)</s>|\[INST\] (.*?)\n(.*?)\[/INST\]", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def write_turn(role: str, text: str) -> str:
    return f"<s>{escape(text)}</s>" if role == REPLY else f"[INST] {_role(role)}\n{escape(text)}[/INST]"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of an example."""
    turns = []
    for found in _TURN.finditer(formatted):
        reply, role, text = found.groups()
        if reply is not None:
            turns.append((REPLY, unescape(reply)))
        else:
            turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)))
    return turns


def chat_examples(conversations: DataFrame) -> DataFrame:
    """conv_id, example (from 1), formatted, loss_start, loss_end and closing, for each example.

    Characters loss_start to loss_end (excluded) of ``formatted`` are trained on; both are 0 if none are.
    ``closing`` marks a conversation's last example, which holds all its turns. Turns are put in order by
    number, then role and text; null numbers come first, null roles and texts count as empty, repeated rows
    stay. Rows with a null conv_id form one conversation.
    """

    limit_batches(conversations.sparkSession)
    names = ["conv_id", "example", "formatted", "loss_start", "loss_end", "closing"]
    types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]

    def examples(turns: Iterator[tuple]) -> Iterator[tuple]:
        context, number = "", 0
        for (conv_id, role, text), behind in pairwise(chain(turns, [None])):
            written = write_turn(role, text)
            last = behind is None or behind[0] != conv_id
            if role == REPLY:
                number += 1
                start = len(context) + len("<s>")
                yield conv_id, number, context + written, start, start + len(written) - len("<s></s>"), last
            elif last:
                yield conv_id, number + 1, context + written, 0, 0, True
            context, number = ("", 0) if last else (context + written, number)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        id_type = first.schema.field("conv_id").type
        columns = (zip(*(b[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True) for b in chain([first], batches))
        rows, size = [], 0
        for row in examples(chain.from_iterable(columns)):
            rows.append(row)
            size += len(row[2])
            if size >= BATCH_BYTES:
                yield batch_of(rows, id_type)
                rows, size = [], 0
        if rows:
            yield batch_of(rows, id_type)

    def batch_of(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [id_type, *types], strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names)

    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.select("conv_id", "turn", *text).repartition("conv_id")
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return turns.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        write, f"conv_id {id_type}, example int, formatted string, loss_start long, loss_end long, closing boolean"
    )


def read_back(examples: DataFrame) -> DataFrame:
    """conv_id, turns (role and text), replies and formatted_chars, read from formatted examples alone.

    ``turns`` come from the closing example; ``replies`` are the texts under the loss masks, in order.
    """

    @F.pandas_udf("turns array<struct<role:string,text:string>>, reply string")
    def read(formatted: pd.Series, start: pd.Series, end: pd.Series, closing: pd.Series) -> pd.DataFrame:
        rows = list(zip(formatted, start, end, closing, strict=True))
        turns = [[{"role": r, "text": x} for r, x in read_turns(f)] if last else None for f, _, _, last in rows]
        return pd.DataFrame({"turns": turns, "reply": [unescape(f[a:b]) if a else None for f, a, b, _ in rows]})

    one = examples.select(
        "conv_id", "example", F.length("formatted").alias("chars"), read("formatted", "loss_start", "loss_end", "closing").alias("r")
    )
    replies = F.array_sort(F.collect_list(F.when(F.col("r.reply").isNotNull(), F.struct("example", "r.reply"))))
    return one.groupBy("conv_id").agg(
        F.first("r.turns", ignorenulls=True).alias("turns"),
        F.transform(replies, lambda x: x["reply"]).alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )
