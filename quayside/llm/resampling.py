"""Documents drawn so that their mix of words comes closer to a target text collection.

A document's weight is the mean logarithmic gain of its hashed word runs: how much more
often their buckets occur in the target than in the corpus.  Adding Gumbel noise to the
weights and taking the highest scores draws without replacement in proportion to the
importance.  The last score that is drawn is found by a distributed quickselect, so only the
drawn documents are ever sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.llm.batches import over_texts, slices
from quayside.llm.words import PUNCTUATION
from quayside.operators.reshape import line_numbers
from quayside.sources.storage import checkpoint_root

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
#: Longer words are hashed one by one.
_SHORT = 48
_ONES = np.uint32(0xFFFFFFFF)


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _byte_table()


def _step(state: np.ndarray, byte: np.ndarray | int = 0) -> np.ndarray:
    """The CRC-32 register after one more byte."""
    return _TABLE[(state ^ byte) & 255] ^ (state >> 8)


def _shift_tables() -> np.ndarray:
    """For 0 to ``_SHORT`` further zero bytes and each byte of a register: what becomes of it."""
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(_SHORT):
        tables.append(_step(tables[-1]))
    return np.stack(tables)


_SHIFT = _shift_tables()


def word_runs(texts: list[str], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of 1 to ``longest`` words: (bucket, text number); and the words of each text.

    A word is a run of a-z, 0-9 and characters beyond ASCII, A-Z counting as a-z.  The bucket
    is the CRC-32 of the words joined by blanks.  All runs grow by one word at a time: the CRC of two
    strings follows from those of both and the length of the second.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    whole = _FOLD[np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(PUNCTUATION[whole])) + 1
    starts, sizes = edges[0::2], edges[1::2] - edges[0::2]
    firsts = 1 + np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    n_words = np.diff(np.searchsorted(starts, firsts))
    text = np.repeat(np.arange(len(texts)), n_words)

    order = np.argsort(-sizes, kind="stable")
    ordered, left = starts[order], -sizes[order]
    state = np.full(len(starts), _ONES)
    for j in range(min(_SHORT, int(sizes.max(initial=0)))):
        reach = np.searchsorted(left, -j)
        state[:reach] = _step(state[:reach], whole[ordered[:reach] + j])
    word = np.empty_like(state)
    word[order] = state ^ _ONES
    long = np.flatnonzero(sizes > _SHORT)
    for i in long:
        word[i] = zlib.crc32(whole[starts[i] : starts[i] + sizes[i]])

    run, found, owner = word, [word], [text]
    for n in range(1, longest):
        head = _step(run[:-1] ^ _ONES, 32) ^ _ONES  # a blank follows
        tail = np.minimum(sizes[n:], _SHORT)
        grown = word[n:].copy()
        for k in range(4):
            grown ^= _SHIFT[tail, k, (head >> np.uint32(8 * k)) & 255]
        for i in long[long >= n]:
            grown[i - n] = zlib.crc32(whole[starts[i] : starts[i] + sizes[i]], int(head[i - n]))
        run = grown
        inside = text[n:] == text[: len(text) - n]
        found.append(run[inside])
        owner.append(text[n:][inside])
    return np.concatenate(found) % np.uint32(buckets), np.concatenate(owner), n_words


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket; one number a bucket reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for rows in slices(batches, "text"):
            total += np.bincount(word_runs([t or "" for t in rows.column("text").to_pylist()], longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, each count plus one."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's number of words and word runs and the floored mean gain of the runs (none: 0)."""

    def start():
        def work(ids: pa.Array, texts: list[str]) -> list[pa.Array]:
            bucket, text, n_words = word_runs(texts, longest, len(gains))
            n = np.bincount(text, minlength=len(texts))
            total = np.bincount(text, gains[bucket], len(texts)).astype(np.int64)
            return [ids, pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))]

        return work

    return over_texts(docs, id_col, text_col, f"{id_col} long, n_words long, n_features long, weight long", start)


def kth_key(rows: DataFrame, order: list[str], k: int, pivots: int = 15) -> Row:
    """The ``k``-th row (from 1) of ``rows`` in ascending ``order``, found without sorting them.

    Each turn picks some random rows, counts exactly how many rows precede and equal each of
    them, and goes on with the rows between the nearest two.  Nulls come first.
    """
    key, left, turn = F.struct(*order), rows.select(*order), 0
    types = {f.name: f.dataType for f in left.schema}

    def point(row: Row) -> Column:
        return F.struct(*[F.lit(row[c]).cast(types[c]).alias(c) for c in order])

    while True:
        drawn = list(dict.fromkeys(left.orderBy(F.xxhash64(F.lit(turn), *order)).limit(pivots).collect()))
        counts = left.agg(*[f(on) for row in drawn for f, on in ((F.count_if, key < point(row)), (F.count_if, key == point(row)))]).first()
        placed = [(counts[2 * i], counts[2 * i] + counts[2 * i + 1], row) for i, row in enumerate(drawn)]
        for before, upto, row in placed:
            if before < k <= upto:
                return row
        below = max((p for p in placed if p[1] < k), key=lambda p: p[0], default=None)
        above = min((p for p in placed if p[0] >= k), key=lambda p: p[0], default=None)
        if below:
            left, k = left.filter(key > point(below[2])), k - below[1]
        if above:
            left = left.filter(key < point(above[2]))
        left, turn = left.checkpoint(), turn + 1


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: str = "7",
    longest: int = 2, buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document's weight, score and, if it is drawn, rank: (id, n_features, weight, score, rank).

    ``percent`` of the documents with ``min_words`` words or more are drawn, rounded down; the
    highest score has rank 1, and ties go to the smaller id (null first).  Null texts have no
    words.  Repeated rows are documents of their own with equal scores.  An empty ``target`` or
    corpus is allowed.  Texts of any length are read whole; further columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text_col), bucket_counts(target, longest, buckets, text_col))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = weigh_texts(docs, gains, longest, id_col, text_col).withColumn("score", F.col("weight") + noise)
    scored = scored.withColumn("_down", -F.col("score")).checkpoint()

    able = scored.filter(F.col("n_words") >= min_words)
    size = able.count() * percent // 100
    columns = [id_col, "n_features", "weight", "score"]
    if not size:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    order = ["_down", id_col, "n_features"]
    last = kth_key(able, order, size)
    reached = (F.col("n_words") >= min_words) & (F.struct(*order) <= F.struct(*[F.lit(last[c]).cast("long").alias(c) for c in order]))
    drawn = line_numbers(scored.filter(reached), order, "rank")
    # Rows equal to the last one may be more than there is room for.
    drawn = drawn.select(*columns, F.when(F.col("rank") <= size, F.col("rank")).cast("long").alias("rank"))
    return drawn.union(scored.filter(~reached).select(*columns, F.lit(None).cast("long").alias("rank")))
