"""Removal of lines that many documents share, such as menus, notices and licence headers.

Lines are compared without surrounding white space and regardless of the case of A-Z.
Texts are exploded into lines and their hashes counted; the places of the common ones are
gathered per document, which is then put together from the runs of lines between them.
Only built-in column functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.sources.storage import checkpoint_root

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["_h1", "_h2"]
_ROW = ["_r1", "_r2"]


def line_key(line: Column) -> Column:
    """What equal lines share: the line without surrounding ASCII white space, A-Z as a-z."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # Lower-casing a line of ASCII touches A-Z alone and is much faster than translating it.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def _hashes(a: Column | str, b: Column | str, names: list[str]) -> list[Column]:
    """Two independent 64-bit hashes; together they are as good as unique in any corpus."""
    return [F.xxhash64(a, b).alias(names[0]), F.xxhash64(b, a).alias(names[1])]


def common_lines(lines: DataFrame, min_docs: int, min_length: int) -> DataFrame:
    """Hashes of the line keys of at least ``min_length`` characters in ``min_docs`` rows or more, with that count."""
    keys = lines.select(F.explode(F.array_distinct(F.transform("_lines", line_key))).alias("_key"))
    keys = keys.filter(F.length("_key") >= min_length).select(*_hashes("_key", F.lit(1), _HASH))
    return keys.groupBy(*_HASH).agg(F.count("*").alias("n_docs")).filter(F.col("n_docs") >= min_docs)


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text", broadcast_keys: int = 200_000
) -> DataFrame:
    """Every document without the lines that ``min_docs`` documents or more hold: (id, n_lines, n_dropped, kept).

    A null or empty text is one empty line, and lines shorter than ``min_length`` always
    stay.  Every row counts as a document, so repeated rows add to the count of their lines
    and all keep the same text; ids may be null.  Texts of any length are handled whole.
    An empty table gives an empty result, and further columns of ``docs`` are not used.

    A line's documents may be a large share of all.  Lines found in more than one in
    ``broadcast_keys`` of all common places are therefore looked up in a broadcast table,
    which holds fewer than ``broadcast_keys`` rows by that rule; only the others are shuffled.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col), *_hashes(F.col(id_col), text, _ROW), F.split(text, "\n").alias("_lines"))

    common = common_lines(lines, min_docs, min_length).checkpoint()
    total = common.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    frequent = F.col("n_docs") * broadcast_keys > total
    placed = lines.select(*_ROW, F.posexplode("_lines").alias("_place", "_line"))
    placed = placed.select(*_ROW, "_place", *_hashes(line_key(F.col("_line")), F.lit(1), _HASH))
    found = placed.join(F.broadcast(common.filter(frequent).select(*_HASH)), _HASH, "left_semi")
    others = common.filter(~frequent).select(*_HASH)
    if not others.isEmpty():
        found = found.union(placed.join(others, _HASH, "left_semi"))

    # Repeated rows find each place several times.
    places = found.groupBy(*_ROW).agg(F.sort_array(F.collect_set("_place")).alias("_dropped"))
    joined = lines.join(places, _ROW, "left").withColumn("_dropped", F.coalesce("_dropped", F.array().cast("array<int>")))

    def run(dropped: Column, i: Column) -> Column:
        """The lines between the dropped place before this one and this one."""
        start = F.coalesce(F.get(F.col("_dropped"), i - 1), F.lit(-1)) + 2
        return F.slice(F.col("_lines"), start, dropped - start + 1)

    last = F.array(F.size("_lines"))
    runs = F.transform(F.concat("_dropped", last), run)
    return joined.select(
        F.col(id_col),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size("_dropped").cast("long").alias("n_dropped"),
        F.array_join(F.flatten(runs), "\n").alias("kept"),
    )
