"""Conversations as training texts with a template's markers and a loss mask.

Turns are sorted and put together column by column: the lengths of all markers, roles and
texts give every segment's place, and numpy copies the bytes of a whole block into one
Arrow buffer.  Marker strings inside roles and texts are escaped and can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ship_package

#: Bytes of text that are put together at once, and that one output row holds at most (but for a longer turn).
BLOCK, LONGEST = 4_000_000, 64_000_000
#: Turn numbers in one part of a conversation.
TURNS = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Strings before and after the text of each role; other roles are written out by name.

    A marker is a word in brackets, such as ``[INST]`` or ``</s>``.  Where a role or text holds one, a
    backslash goes in after its first bracket, and one more where backslashes stand there already.
    """

    around: dict[str, tuple[str, str]] = field(default_factory=lambda: {"user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>"), "system": ("[SYS] ", " [/SYS]")})
    other: tuple[str, str, str] = ("[ROLE] ", "[TEXT] ", " [/ROLE]")
    also_escaped: tuple[str, ...] = ("<s>",)
    learned: str = "assistant"

    def markers(self) -> list[str]:
        """All marker strings, without the spaces that set them off."""
        every = [x for pair in self.around.values() for x in pair] + [*self.other, *self.also_escaped]
        return sorted({x.strip() for x in every} - {""})

    def _inside(self) -> str:
        return "|".join(re.escape(m[1:]) for m in self.markers())

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, rf"([\[<])(\\*(?:{self._inside()}))", r"\1\\\2")

    def restore(self, text: str) -> str:
        """Inverse of :meth:`escape`."""
        return re.sub(rf"([\[<])\\(\\*(?:{self._inside()}))", r"\1\2", text) if "\\" in text else text


def _segments(table: pa.Table, template: ChatTemplate) -> tuple[pa.Buffer, np.ndarray]:
    """Bytes of all turns, each as opening, role, divider, text and closing, and where each of the five starts."""
    roles = list(template.around)
    pieces = [("", "", "")] + [(a, "", b) for a, b in template.around.values()] + [template.other]
    fixed = [x.encode() for piece in pieces[1:] for x in piece]
    role = table.column("role").combine_chunks()
    kind = pc.fill_null(pc.index_in(role, pa.array(roles, pa.string())), len(roles)).to_numpy(zero_copy_only=False).astype(np.int64)
    named = pc.if_else(pa.array(kind == len(roles)), template.escape(role), "")
    columns = [pa.array(fixed, pa.binary()), *(x.cast(pa.binary()) for x in (named, template.escape(table.column("text").combine_chunks())))]
    source, starts, sizes = [], [], []
    at = 0
    for column in columns:
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
        source.append(np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]])
        starts.append(offsets[:-1] - offsets[0] + at)
        sizes.append(np.diff(offsets))
        at += int(offsets[-1] - offsets[0])
    pick = np.stack([kind * 3, kind * 3 + 1, kind * 3 + 2])
    start = np.stack([starts[0][pick[0]], starts[1], starts[0][pick[1]], starts[2], starts[0][pick[2]]], axis=1).ravel()
    size = np.stack([sizes[0][pick[0]], sizes[1], sizes[0][pick[1]], sizes[2], sizes[0][pick[2]]], axis=1).ravel()
    ends = np.concatenate([[0], np.cumsum(size)])
    buffer = pa.allocate_buffer(int(ends[-1]))
    np.take(np.concatenate(source), np.repeat(start - ends[:-1], size) + np.arange(ends[-1]), out=np.frombuffer(buffer, np.uint8), mode="clip")
    return buffer, ends


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole parts of conversations, cut only where a part is longer than a row may be."""
    held, size = [], 0
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            held.append(batch.slice(low, 256))
            size += held[-1].column("text").nbytes
            if size < BLOCK:
                continue
            table = pa.Table.from_batches(held)
            last = [table.column(c)[-1] for c in ("conv_id", "block")]
            same = np.ones(table.num_rows, bool)
            for column, value in zip(("conv_id", "block"), last, strict=True):
                same &= (pc.is_null(table.column(column)) if not value.is_valid else pc.fill_null(pc.equal(table.column(column), value), False)).to_numpy()
            cut = int(np.argmax(same))  # the last part may go on
            if cut == 0 and size >= LONGEST:
                cut = table.num_rows
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            size = sum(b.column("text").nbytes for b in held)
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss`` of every conversation.

    ``loss`` lists the byte ranges of ``formatted`` to learn from: the escaped texts of the template's learned role.
    Turns are ordered by ``turn`` (null first), equal ones by role and text; repeated rows are turns of their own.
    Null role or text counts as empty.  Rows without a conversation id form one conversation.  An empty table gives
    no rows.  Conversations have one part, but for those of more than 4096 turns or 64 MB; parts go on in their order.
    """
    ship_package(turns.sparkSession)
    template = template or ChatTemplate()
    said = {name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in (("role", role), ("text", text))}
    block = F.coalesce(F.greatest(F.floor(F.col(turn) / TURNS), F.lit(0)), F.lit(0)).cast("long")
    rows = turns.select(F.col(conv_id).alias("conv_id"), block.alias("block"), F.col(turn).alias("turn"), *said.values())

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, piece = None, 0
        for table in _cut(batches):
            buffer, ends = _segments(table, template)
            ids, blocks = table.column("conv_id").to_pylist(), table.column("block").to_pylist()
            heads = [k for k in range(len(ids)) if k == 0 or (ids[k], blocks[k]) != (ids[k - 1], blocks[k - 1])]
            piece = piece + 1 if (ids[0], blocks[0]) == before else 0
            before = (ids[-1], blocks[-1])
            cuts = np.array([*heads, len(ids)])
            learned = np.flatnonzero(pc.equal(table.column("role"), template.learned).to_numpy())
            base = np.repeat(ends[cuts[:-1] * 5], np.diff(cuts))[learned]
            low, high = ends[learned * 5 + 3] - base, ends[learned * 5 + 4] - base
            spans = pa.StructArray.from_arrays([pa.array(low), pa.array(high)], ["start", "end"])
            formatted = pa.StringArray.from_buffers(len(heads), pa.py_buffer(ends[cuts * 5].astype(np.int32)), buffer)
            yield pa.RecordBatch.from_pydict({
                "conv_id": table.column("conv_id").combine_chunks().take(pa.array(heads)), "part": pa.array([(blocks[k] << 20) + (piece if k == 0 else 0) for k in heads], pa.int64()),
                "n_turns": pa.array(np.diff(cuts)), "formatted": formatted,
                "loss": pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, cuts), pa.int32()), spans)})

    kind = rows.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text").drop("turn")
            .mapInArrow(put_together, f"conv_id {kind}, part long, n_turns long, formatted string, loss array<struct<start: long, end: long>>"))


def read_turns(formatted: str, template: ChatTemplate | None = None) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text, by its markers alone."""
    template = template or ChatTemplate()
    marked = [(r, a, b) for r, (a, b) in template.around.items() if a.strip()]
    bare = next(((r, a, b) for r, (a, b) in template.around.items() if not a.strip()), None)  # only its end is marked
    name, divider, close = template.other
    out, at = [], 0
    while at < len(formatted):
        if formatted.startswith(name, at):
            to = formatted.index(divider, at)
            role, at, end = template.restore(formatted[at + len(name):to]), to + len(divider), close
        else:
            role, start, end = next((x for x in marked if formatted.startswith(x[1], at)), bare)
            at += len(start)
        to = formatted.index(end.strip(), at) - (len(end) - len(end.lstrip()))
        out.append((role, template.restore(formatted[at:to])))
        at = to + len(end)
    return out


def digest_conversations(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Each conversation as read back from its formatted text, as digests, to compare with its source.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text and line end of each turn), loss_chars and
    loss_sha256 (all text under the loss mask, without escapes) and formatted_chars.
    """
    template = template or ChatTemplate()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        open_, row = False, []
        said, learned = hashlib.sha256(), hashlib.sha256()

        def batch_of(done: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({n: pa.array([r[k] for r in done], id_type if k == 0 else pa.string() if n.endswith("sha256") else pa.int64())
                                               for k, n in enumerate(names)})

        for batch in batches:
            id_type, done = batch.schema.field("conv_id").type, []
            for k in range(batch.num_rows):
                number, text, spans = (batch.column(c)[k].as_py() for c in ("conv_id", "formatted", "loss"))
                if not open_ or row[0] != number:
                    if open_:
                        done.append([*row[:2], said.hexdigest(), row[3], learned.hexdigest(), row[5]])
                    open_, row, said, learned = True, [number, 0, None, 0, None, 0], hashlib.sha256(), hashlib.sha256()
                turns, data = read_turns(text, template), text.encode()
                said.update("".join(f"{r}\n{t}\n" for r, t in turns).encode())
                masked = "".join(template.restore(data[s["start"]:s["end"]].decode()) for s in spans)
                learned.update(masked.encode())
                row[1], row[3], row[5] = row[1] + len(turns), row[3] + len(masked), row[5] + len(text)
            yield batch_of(done)
        if open_:
            yield batch_of([[*row[:2], said.hexdigest(), row[3], learned.hexdigest(), row[5]]])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.select("conv_id", "part", "formatted", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
