"""Exact top-k inner products from a bit-sliced index.

Blocks of vectors are stored once as bitmaps: one per component and binary digit.  A query
adds the slices, weighted by its own digits, with carry-save bitmap arithmetic, which
gives the scores of a whole block as slices too.  The best rows are then chosen from
the most significant slice downward; rows that tie at the boundary are ordered by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.sources.storage import checkpoint_root

ROWS_PER_BLOCK = 16_384
QUERIES_PER_GROUP = 16_384


def quantise(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(id, values, dim) with floor(scale * x) per component; vectors that are null or hold null or non-finite values are left out."""
    x = F.col("v")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    whole = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & whole)
    return rows.select("id", F.transform(x, lambda e: F.floor(e * scale).cast("long")).alias("values"), F.size(x).alias("dim"))


def _dealt(rows: DataFrame, size: int, number: str) -> tuple[DataFrame, int]:
    """Distinct rows dealt by hash into parts of about ``size``, numbered in column ``number``, and the number of parts."""
    parts = -(-max(rows.count(), 1) // size)
    # Copies would take the places of other rows among the best of a block.
    rows = rows.dropDuplicates(["id", "values"])
    return rows.withColumn(number, F.pmod(F.xxhash64("id", "values"), F.lit(parts)).cast("int")), parts


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their values, one row each."""
    ids = rows.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], rows.column("values").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]


def _one_row(rows: pa.Table, keys: list[str], **values: int | bytes) -> pa.Table:
    """The group's keys and ``values`` as a table of one row."""
    return pa.table({k: rows.column(k)[:1] for k in keys} | {k: [v] for k, v in values.items()})


def build_index(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Blocks of quantised vectors as bitmaps, one row each, sliced once and stored; and the number of blocks."""
    rows, blocks = _dealt(vectors, ROWS_PER_BLOCK, "block")

    def pack(part: pa.Table) -> pa.Table:
        ids, values = _arrays(part)
        low, slices = sliced(values)
        return _one_row(part, ["block", "dim"], low=low, ids=ids.tobytes(), slices=slices.tobytes())

    index = rows.groupBy("block", "dim").applyInArrow(pack, "block int, dim int, low long, ids binary, slices binary")
    checkpoint_root(vectors.sparkSession)
    return index.checkpoint(), blocks


def sliced(values: np.ndarray) -> tuple[int, np.ndarray]:
    """The smallest value, and what exceeds it as bitmaps over the rows: (component, binary digit, word of 64 rows)."""
    low = int(values.min())
    digits = max(int(values.max() - low).bit_length(), 1)
    padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.uint64)
    padded[:, : len(values)] = (values - low).T
    bits = [np.packbits((padded >> np.uint64(d)).astype(np.uint8) & 1, axis=1, bitorder="little").view(np.uint64) for d in range(digits)]
    return low, np.stack(bits, axis=1)


class SlicedBlock:
    """The bitmaps of one block of vectors and their ids in ascending order."""

    def __init__(self, ids: np.ndarray, low: int, slices: np.ndarray):
        self.ids, self.low, self.slices, self.digits = ids, low, slices, slices.shape[1]
        self.valid = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Score slices from the least significant one up, and the constant to add.

        A negative weight counts the complemented component, so every term is positive.
        """
        size, top = np.abs(query), (1 << self.digits) - 1
        constant = int(query.sum()) * self.low - int(size[query < 0].sum()) * top
        length = self.digits + max(int(size.sum()).bit_length(), 1) + 1
        words = self.slices.shape[2]
        total, carry = np.zeros((length, words), np.uint64), np.zeros((length, words), np.uint64)
        extra = len(query).bit_length() + 1
        for digit in range(int(size.max()).bit_length()):
            chosen = np.flatnonzero((size >> digit) & 1)
            if not len(chosen):
                continue
            part = np.zeros((2, self.digits + extra + 1, words), np.uint64)
            s, c = part
            x = np.zeros_like(s)
            for j in chosen:
                x[: self.digits] = self.slices[j] if query[j] > 0 else ~self.slices[j]
                half = s ^ x
                c[1:], s[:] = ((s & x) | (c & half))[:-1], half ^ c
            for addend in (s, c):
                wide = np.zeros_like(total)
                n = min(len(addend), length - digit)
                wide[digit : digit + n] = addend[:n]
                half = total ^ wide
                carry[1:], total = ((total & wide) | (carry & half))[:-1], half ^ carry
        over = np.zeros(words, np.uint64)
        for i in range(length):
            half = total[i] ^ carry[i]
            over, total[i] = (total[i] & carry[i]) | (over & half), half ^ over
        return total, constant

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's own."""
        slices, constant = self.scores(query)
        tied = self.valid.copy()
        for at in np.arange(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            tied[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        sure = np.zeros_like(tied)
        for piece in slices[::-1]:
            more = sure | (tied & piece)
            n = int(np.bitwise_count(more).sum())
            if n > k:
                tied &= piece
            else:
                sure, tied = more, tied & ~piece
                if n == k:
                    tied[:] = 0
                    break
        rows = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
        ties = np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))[: k - len(rows)]
        rows = np.concatenate([rows, ties])
        bits = (slices[:, rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
        return self.ids[rows], (bits.astype(np.int64) << np.arange(len(slices))[:, None]).sum(axis=0) + constant


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each query.

    Returns (query_id, rank, id, score); ties go to the smaller id, and rows with the
    query's own id take no part.  Repeated rows count once.  Only vectors of the query's length are compared.
    Components times 256 are floored; they should stay below a million.
    """
    index, blocks = build_index(quantise(vectors, id_col, vector_col))
    asked, groups = _dealt(quantise(queries, id_col, vector_col), QUERIES_PER_GROUP, "group")

    def pack(part: pa.Table) -> pa.Table:
        ids, values = _arrays(part)
        return _one_row(part, ["group", "dim"], ids=ids.tobytes(), data=values.tobytes())

    asked = asked.groupBy("group", "dim").applyInArrow(pack, "group int, dim int, ids binary, data binary")
    # Every block of vectors meets every group of queries, as the task is to search all rows.
    keys, tasks = ["block", "group", "dim"], min(2 * blocks * groups, 20_000)
    spread = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(tasks, *keys)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(tasks, *keys)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            (row,), (asks,) = left.to_pylist(), right.to_pylist()
            ids, dim = np.frombuffer(row["ids"], np.int64), row["dim"]
            block = SlicedBlock(ids, row["low"], np.frombuffer(row["slices"], np.uint64).reshape(dim, -1, -(-len(ids) // 64)))
            numbers = np.frombuffer(asks["ids"], np.int64)
            found = [block.best(int(i), q, k) for i, q in zip(numbers, np.frombuffer(asks["data"], np.int64).reshape(-1, dim), strict=True)]
            columns = [np.repeat(numbers, [len(f[0]) for f in found]), *(np.concatenate(part) for part in zip(*found, strict=True))]
        return pa.table(dict(zip(["query_id", "id", "score"], columns, strict=True)))

    found = spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
