"""Texts rearranged for fill-in-the-middle training: a middle part moves behind its surroundings.

Each text is cut at two hashed places into prefix, middle and suffix.  The forms are
``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain`` (the text
as it is).  The cutting runs in Arrow on whole batches of characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import slices

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string"


def _characters(texts: pa.StringArray) -> pa.ListArray:
    """Every text as the list of its code points, which share the memory of the texts."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = data or pa.py_buffer(b"")
    starts = np.flatnonzero((np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] & 0xC0) != 0x80) + offsets[0]
    bounds = np.append(starts, offsets[-1]).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets).astype(np.int32)), units)


def _cut(texts: pa.StringArray, first: np.ndarray, second: np.ndarray) -> tuple[list[pa.Array], np.ndarray]:
    """The three parts of every text and their sizes; the cuts are drawn from all places between code points."""
    units = _characters(texts)
    sizes = pc.list_value_length(units).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.sort([first % (sizes + 1), second % (sizes + 1)], axis=0)
    parent = pc.list_parent_indices(units).to_numpy()
    ordinal = np.arange(len(parent)) - (np.cumsum(sizes) - sizes)[parent]
    role = (ordinal >= cuts[0][parent]).astype(np.int8) + (ordinal >= cuts[1][parent])
    flat = pc.list_flatten(units)
    lengths = np.diff([np.zeros_like(sizes), *cuts, sizes], axis=0)
    parts = []
    for number, length in enumerate(lengths):
        ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
        parts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), flat.filter(pa.array(role == number))), ""))
    return parts, lengths


def _rearrange(rows: pa.RecordBatch, plain_percent: int, spm_percent: int, marks: tuple[str, str, str]) -> list[pa.Array]:
    texts = rows.column("text")
    draws = [rows.column(f"h{i}").to_numpy() for i in range(1, 5)]
    (prefix, middle, suffix), lengths = _cut(texts, draws[0], draws[1])
    plain = pc.equal(pc.binary_length(texts), 0)
    for mark in marks:
        plain = pc.or_(plain, pc.match_substring(texts, mark))
    plain = pc.or_(plain, pa.array(draws[2] % 100 >= 100 - plain_percent))
    spm = pa.array(draws[3] % 100 < spm_percent)
    p, s, m = marks
    moved = pc.if_else(
        spm,
        pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, ""),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, ""),
    )
    hidden = pa.scalar(None, pa.int64())
    return [
        pa.array(lengths.sum(axis=0)),
        pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        pc.if_else(plain, hidden, pa.array(lengths[0])),
        pc.if_else(plain, hidden, pa.array(lengths[1])),
        pc.if_else(plain, texts, moved),
    ]


def move_middles(
    docs: DataFrame, seed: str = "1", plain_percent: int = 10, spm_percent: int = 20,
    marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every text in its drawn form: (id, n, form, prefix_chars, middle_chars, output).

    The draws depend on ``seed`` and the id alone, so a rerun gives the same rows, and
    repeated rows equal ones; a null id draws like an empty one.  A text that is empty,
    null or holds one of ``marks`` stays plain, so ``restored`` is exact; so do
    ``plain_percent`` of the others.  ``spm_percent`` of the moved ones start with the suffix.
    Sizes count code points and are null for plain texts.  A text is handled whole; a task
    holds some 2 MB of texts, or one longer text, and about 40 bytes for each character.
    Further columns are not read.
    """
    ident = docs.schema[id_col].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *draws)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            columns = _rearrange(part, plain_percent, spm_percent, marks)
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(run, f"id {ident}, {SCHEMA}").withColumnRenamed("id", id_col)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that was rearranged into ``output``."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    order = F.when(form == "spm", F.array(F.lit(2), F.lit(3), F.lit(1))).otherwise(F.array(F.lit(1), F.lit(3), F.lit(2)))
    return F.when(form == "plain", output).otherwise(F.concat(*[F.get(parts, order[i]) for i in range(3)]))
