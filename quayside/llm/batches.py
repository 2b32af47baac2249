"""Arrow batches of texts in slices of bounded size, for operators that run on whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` text bytes each; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(low, high - low)


def over_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    schema: str,
    start: Callable[[], Callable[[pa.Array, list[str]], list[pa.Array]]],
    carry: list[str] | None = None,
) -> DataFrame:
    """Apply a per-slice function to every whole text.

    ``start()`` runs once per task and returns ``work(ids, texts)``, which gets the id
    column and the texts (null as the empty text) and returns the output columns.
    Columns named in ``carry`` are passed through.
    """
    carry = carry or []
    names = [field.split()[0] for field in schema.split(", ")] + carry
    schema = ", ".join([schema, *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for rows in slices(batches, "text"):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*work(rows.column("id"), texts), *(rows.column(c) for c in carry)], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *carry)
    return rows.mapInArrow(run, schema)


def first_per_group(rows: DataFrame, group: str, order: list[str], size: int, parts: int = 256) -> DataFrame:
    """The ``size`` first rows of each group with their rank ``n``.

    Parts of a group are ranked before the whole group, so the last task of a group
    reads at most ``size * parts`` rows, however large the group is.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(parts))
    for by in ([F.col(group), part], [F.col(group)]):
        rows = rows.withColumn("n", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("n") <= size)
    return rows
