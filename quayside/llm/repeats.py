"""Remove long byte strings that occur earlier in the corpus, by sorting suffixes.

Every string of ``length`` bytes holds an anchor: the place whose run of 32 bytes has the
smallest hash among those in the string.  Equal strings have equal anchors, so only
suffixes at anchors that occur again are sorted, and of anchors with equal surroundings
only the first: all strings around the others occur earlier.  Sampled splitters deal them into
ranges of their leading bytes, such that suffixes that could share a string never meet a
range boundary; each range is sorted by multikey quicksort on words of eight bytes.
Neighbours then tell which strings are equal, and all but the first are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import slices
from quayside.llm.words import _power, mix
from quayside.operators.reshape import line_numbers
from quayside.sources.storage import checkpoint_root

_RUN = 32
_STEP = np.uint64(0xD1342543DE82EF95)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _sums(mixed: np.ndarray, up: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * up[: len(mixed)], dtype=np.uint64)])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of one text, and the hashes of their 32 bytes."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    up, down = _power(len(data) + 1)
    total = _sums(mix((data.astype(np.uint64) + np.uint64(1)) * _STEP), up)
    hashes = mix((total[_RUN:] - total[:-_RUN]) * down[: len(data) - _RUN + 1])
    width = length - _RUN + 1
    least = _sliding(hashes, width, np.minimum)
    # A place is an anchor if it has the least hash of some window that covers it.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(_sliding(padded, width, np.maximum) == hashes)
    return at, hashes[at].view(np.int64)


def surroundings(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all bytes of the strings that hold each anchor, and of where the text ends among them."""
    up, down = _power(len(data) + 1)
    # Other byte values than those of the anchors, so that the two hashes are independent.
    total = _sums(mix((data.astype(np.uint64) + np.uint64(257)) * _STEP), up)
    low, high = np.maximum(at - (length - _RUN), 0), np.minimum(at + length, len(data))
    clipped = (at - low) * (length + 1) + high - at
    return mix((total[high] - total[low]) * down[low] + mix(clipped.astype(np.uint64))).view(np.int64)


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """Order of byte rows by multikey quicksort: word by word, only ties going on to the next word."""
    n, size = rows.shape
    wide = np.zeros((n, -(-size // 8) * 8), np.uint8)
    wide[:, :size] = rows
    keys = wide.view(">u8").astype(np.uint64)
    order, group = np.arange(n), np.zeros(n, np.int64)
    tied = np.arange(n)
    for column in range(keys.shape[1]):
        if not len(tied):
            break
        word = keys[order[tied], column]
        inner = np.lexsort((word, group[tied]))
        order[tied], word = order[tied][inner], word[inner]
        new = np.append(True, (word[1:] != word[:-1]) | (group[tied][1:] != group[tied][:-1]))
        group[tied] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
    return order


def _shared(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each row in sorted order, and the bytes each sorted row shares with the one before."""
    order = multikey_order(rows)
    differ = rows[order[1:]] != rows[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    rank = np.empty(len(rows), np.int64)
    rank[order] = np.arange(len(rows))
    return rank, np.append(-1, common)


def later_strings(after: np.ndarray, before: np.ndarray, least: np.ndarray, most: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, offset) of strings that an earlier row also holds, rows being in corpus order.

    A string with ``offset`` bytes before the anchor equals another one if the suffixes
    share the other bytes and the reversed texts before the anchors share ``offset``.
    """
    rank, right = _shared(after)
    back, left = _shared(before)
    found = []
    for offset in range(before.shape[1] + 1):
        rows = np.flatnonzero((least <= offset) & (most >= offset))
        if len(rows) < 2:
            continue
        same = np.cumsum(right < length - offset)[rank[rows]] * (len(after) + 1) + np.cumsum(left < offset)[back[rows]]
        _, first, inverse = np.unique(same, return_index=True, return_inverse=True)
        again = rows[first[inverse] != np.arange(len(rows))]
        found.append((again, np.full(len(again), offset)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _bytes(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts earlier.

    Returns (id, n_bytes, n_removed, n_spans, kept_sha256, kept).  Earlier means a smaller
    id, or the same text and a smaller place; strings are judged on the input.  Texts
    count as UTF-8 bytes, null as none, and strings never cross texts.  ``kept`` is
    binary, as a removal may cut a character.  A null id comes before all others, and rows
    that share an id come in the order of a hash of their texts, so that the first of several
    equal rows keeps its text.
    """
    checkpoint_root(docs.sparkSession)
    if not docs.groupBy(id_col).count().filter(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
        rows = docs.select(id_col, text_col, F.xxhash64(text_col).alias("_hash"))
        rows = line_numbers(rows, [id_col, "_hash"], "_number").checkpoint()
        found = remove_repeats(rows, length, "_number", text_col)
        return found.join(rows.select("_number", id_col), "_number").select(id_col, *found.columns[1:])
    reach = length - _RUN
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            runs = [anchors(np.frombuffer(t, np.uint8), length)[1] for t in rows.column("text").to_pylist()]
            run, times = np.unique(np.concatenate(runs), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(times)], names=["run", "times"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found: list[list[np.ndarray]] = [[], [], [], []]
            for id_, text in zip(rows.column("id").to_pylist(), rows.column("text").to_pylist(), strict=True):
                data = np.frombuffer(text, np.uint8)
                at, run = anchors(data, length)
                if len(at):
                    for column, value in zip(found, (np.full(len(at), id_), at.astype(np.int32), run, surroundings(data, at, length)), strict=True):
                        column.append(value)
            if not found[0]:
                continue
            ids, place, run, around = (np.concatenate(column) for column in found)
            order = np.lexsort((place, ids, around, run))
            ids, place, run, around = ids[order], place[order], run[order], around[order]
            # Equal surroundings within a slice travel as one row: the first place and a list of the others.
            new = np.append(True, (run[1:] != run[:-1]) | (around[1:] != around[:-1]))
            ends = np.append(0, np.cumsum(np.diff(np.append(np.flatnonzero(new), len(new))) - 1)).astype(np.int32)
            others = pa.StructArray.from_arrays([pa.array(ids[~new]), pa.array(place[~new])], names=["id", "place"])
            columns = [*(pa.array(c[new]) for c in (ids, place, run, around)), pa.ListArray.from_arrays(pa.array(ends), others)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "place", "run", "around", "others"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", 500_000):
            out: list[list] = [[], [], [], [], [], []]
            for id_, text, places in zip(*(rows.column(c).to_pylist() for c in ("id", "text", "places")), strict=True):
                padded = bytes(reach) + text + bytes(length)
                for p in places or []:
                    after, before = padded[p + reach : p + reach + length], padded[p : p + reach][::-1]
                    for column, value in zip(out, (id_, p, after, before, max(0, p + length - len(text)), min(reach, p)), strict=True):
                        column.append(value)
            types = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], names=["id", "place", "after", "before", "least", "most"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = [b for b in batches if b.num_rows]
        if not part:
            return
        rows = pa.Table.from_batches(part).sort_by([("id", "ascending"), ("place", "ascending")]).combine_chunks()
        ids, place, least, most = (rows.column(c).to_numpy() for c in ("id", "place", "least", "most"))
        row, offset = later_strings(_bytes(rows.column("after"), length), _bytes(rows.column("before"), reach), least, most, length)
        start = place[row].astype(np.int64) - offset
        order = np.lexsort((start, ids[row]))
        id_, start = ids[row][order], start[order]
        new = np.append(True, (id_[1:] != id_[:-1]) | (start[1:] > start[:-1] + 1)) if len(id_) else np.zeros(0, bool)
        ends = start[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)] if len(id_) else start
        yield pa.RecordBatch.from_arrays([pa.array(id_[new]), pa.array(start[new]), pa.array(ends + length)], names=["id", "low", "high"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            out: list[list] = [[], [], [], [], []]
            for text, spans, copied in zip(*(rows.column(c).to_pylist() for c in ("text", "spans", "copied")), strict=True):
                kept, end, removed, runs = [], 0, 0, 0
                around = [(max(p - reach, 0), min(p + length, len(text))) for p in copied or []]
                for low, high in sorted(around + [(s["low"], s["high"]) for s in spans or []]):
                    if low > end or not runs:
                        kept.append(text[end:low])
                        runs += 1
                        end = low
                    removed += max(high - end, 0)
                    end = max(end, high)
                rest = b"".join([*kept, text[end:]])
                for column, value in zip(out, (len(text), removed, runs, hashlib.sha256(rest).hexdigest(), rest), strict=True):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("id"), *(pa.array(c, t) for c, t in zip(out, types, strict=True))], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    runs = texts.mapInArrow(count, "run long, times long")
    again = runs.groupBy("run").agg(F.sum("times").alias("times")).filter("times > 1").select("run")
    marks = texts.mapInArrow(mark, "id long, place int, run long, around long, others array<struct<id: long, place: int>>")
    same_run = Window.partitionBy("run")
    copied = F.coalesce(F.lag("around").over(same_run.orderBy("around", "id", "place")) == F.col("around"), F.lit(False))
    several = F.min("around").over(same_run) < F.max("around").over(same_run)
    first = marks.join(again, "run", "left_semi").select("id", "place", "others", copied.alias("copied"), several.alias("several"))
    rest = F.transform("others", lambda o: F.struct(o["id"].alias("id"), o["place"].alias("place"), F.lit(True).alias("copied"), F.lit(True).alias("several")))
    found = first.select(F.inline(F.concat(F.array(F.struct("id", "place", "copied", "several")), rest)))
    places = found.groupBy("id").agg(
        F.collect_list(F.when(F.col("copied"), F.col("place"))).alias("copied"),
        F.collect_list(F.when(~F.col("copied") & F.col("several"), F.col("place"))).alias("places"),
    )
    places = places.checkpoint()
    # An outer join, like the one below, so that both read the same shuffled texts.
    suffixes = texts.join(places.select("id", "places"), "id", "left")
    suffixes = suffixes.mapInArrow(cut, "id long, place int, after binary, before binary, least int, most int")
    ranges = suffixes.repartitionByRange(F.substring("after", 1, _RUN))
    spans = ranges.mapInArrow(compare, "id long, low long, high long")
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    out = texts.join(places.select("id", "copied"), "id", "left").join(spans, "id", "left").mapInArrow(keep, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out.withColumnRenamed("id", id_col)
