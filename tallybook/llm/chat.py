"""Format conversations for training, with a mask over what the model should learn to say.

A turn becomes ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break. Texts can't forge these marks: in every ``<``, backslashes, ``|`` of a
text one backslash is added, which reading takes away again. Line breaks and
backslashes in roles are escaped too.

Each batch of turns is assembled column by column. numpy works out where each
header and text belongs, and copies all bytes into one buffer that becomes the
Arrow column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNT = "assistant"

c = F.col


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_escaped(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_unescaped(role: Column) -> Column:
    parts = F.split(unescaped(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def assemble(columns: list[pa.Array], groups: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Join the strings of each row of ``columns`` and then the rows of each group.

    ``groups`` holds the first row of each group and the number of rows. Also
    returns the byte at which each string starts, (rows, columns), in its group's result.
    """
    rows = len(columns[0])
    sources, begins, sizes = [], np.zeros((rows, len(columns)), np.int64), np.zeros((rows, len(columns)), np.int64)
    before = 0
    for k, column in enumerate(columns):
        column = column.cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
        begins[:, k], sizes[:, k] = offsets[:-1] - offsets[0] + before, np.diff(offsets)
        sources.append(data)
        before += len(data)
    source, sizes_flat = np.concatenate(sources), sizes.ravel()
    ends = np.cumsum(sizes_flat)
    starts = ends - sizes_flat
    total = int(ends[-1]) if len(ends) else 0
    out = np.empty(total, np.uint8)
    np.take(source, np.repeat(begins.ravel() - starts, sizes_flat) + np.arange(total), out=out)
    edges = np.append(starts, total)[groups * len(columns)]
    text = pa.Array.from_buffers(pa.large_string(), len(groups) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out)])
    group = np.repeat(np.arange(len(groups) - 1), np.diff(groups))
    return text, starts.reshape(rows, -1) - edges[group][:, None]


def format_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(id, formatted, mask): one row per conversation.

    ``mask`` lists (from_byte, bytes) of the assistant texts within
    ``formatted``, in order. Turns are ordered by turn number, nulls first;
    rows that repeat a number follow in order of role and text. A null text or
    role is empty. Rows with a null id form one conversation. An empty table gives an empty result.
    """
    rows = turns.select(c(id).alias("id"), c(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .select("id", F.concat(F.lit(START), _role_escaped(c("role")), F.lit("\n")).alias("header"), escaped(c("text")).alias("text"), (c("role") == LEARNT).alias("learnt")))

    def build(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        ids, headers, texts, learnt = (pa.concat_arrays(x.chunks) for x in table.columns)
        name, known = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
        new = np.flatnonzero((name[1:] != name[:-1]) | (known[1:] != known[:-1])) + 1
        groups = np.concatenate(([0], new, [len(ids)]))
        formatted, starts = assemble([headers, texts, pa.array([END] * len(ids))], groups)
        mine = learnt.to_numpy(zero_copy_only=False)
        spans = pa.StructArray.from_arrays([pa.array(starts[mine, 1]), pa.array((starts[:, 2] - starts[:, 1])[mine])], ["from_byte", "bytes"])
        bounds = np.concatenate(([0], np.cumsum(mine)))[groups]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(groups[:-1])), formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)], ["id", "formatted", "mask"])

    def form(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch.column(0)[len(batch) - 1]
            at = len(batch)
            while at and batch.column(0)[at - 1].equals(last):
                at -= 1
            if held and (at or not held[-1].column(0)[len(held[-1]) - 1].equals(last)):
                yield build(pa.Table.from_batches([*held, batch.slice(0, at)]))
                held = []
            elif at:
                yield build(pa.Table.from_batches([batch.slice(0, at)]))
            held.append(batch.slice(at))
        if held:
            yield build(pa.Table.from_batches(held))

    return rows.mapInArrow(form, f"id {turns.schema[id].dataType.simpleString()}, formatted string, mask array<struct<from_byte:long,bytes:long>>").withColumnRenamed("id", id)


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, 1 << 30)
    turn = lambda b: F.struct(_role_unescaped(F.substring_index(b, "\n", 1)).alias("role"),
                              unescaped(F.substring(b, F.instr(b, "\n") + 1, F.length(b) - F.instr(b, "\n") - len(END))).alias("text"))
    return F.transform(blocks, turn)


def learnt_texts(formatted: Column, mask: Column) -> Column:
    """The texts under the mask, unescaped."""
    data = formatted.cast("binary")
    return F.transform(mask, lambda m: unescaped(F.substring(data, m["from_byte"].cast("int") + 1, m["bytes"].cast("int")).cast("string")))


def conversation_digests(turns: DataFrame, id: str = "conv_id", **columns) -> DataFrame:
    """Check sums of every formatted conversation, read back from the output: turns, learnt text and lengths."""
    read = format_conversations(turns, id, **columns).withColumn("turns", read_turns(c("formatted"))).withColumn("learnt", F.array_join(learnt_texts(c("formatted"), c("mask")), ""))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(id, F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
                       F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
