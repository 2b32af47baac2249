"""Similarity join of documents on their word shingles, and the groups that it links.

Equal shingle sets are one node.  Two sets can only be similar enough if they share
tokens near the front of any common order, so a first pass over a hashed order keeps the
few nodes that might have a partner.  For those, tokens are ordered from rare to
frequent: rare tokens of the prefix are index keys by themselves, frequent ones in pairs
from a prefix that is one longer.  Each key first links its members to one centre; only
members of different groups that could still be similar are then paired.  Every
candidate is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import over_texts, slices
from quayside.llm.components import connected_components
from quayside.llm.words import distinct, mix, ragged, shingles, words
from quayside.sources.storage import checkpoint_root

#: A token of more nodes than this is frequent.
FREQUENT = 16
#: Sets up to this size index pairs of frequent tokens, larger ones single tokens.
PAIRED_SIZE = 64
_SLOTS = 1 << 24


def _sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingles: (hashes, count per text, node per text)."""
    hashes, text, counts = words(texts)
    hashes, text, _ = shingles(hashes, text, counts, size)
    hashes, text, counts = distinct(hashes, text, len(texts))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return hashes, counts, mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values.view(np.int64)))


def _needed(n: Column, percent: int) -> Column:
    """Tokens that a set of ``n`` must share with any similar set."""
    return F.ceil(n * percent / 100)


def _similar(both: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * both >= percent * (a + b - both)


def _leading(texts: list[str], size: int, percent: int) -> list[np.ndarray]:
    """Leading tokens of a slice of texts, one row per token: (token, node, many, seen).

    A token that several nodes of the slice hold is sent once, marked ``many``, however
    common it is; the nodes are credited with it here.  A last row per node carries
    these credits, filed under the node itself.
    """
    hashes, counts, node = _sets(texts, size)
    nodes, first = np.unique(node, return_index=True)
    nodes, first = nodes[counts[first] > 0], first[counts[first] > 0]
    # Enough leading tokens for a tenth of the set to be shared, should there be a similar one.
    n = counts[first]
    lead = np.minimum(n, n - (percent * n + 99) // 100 + np.maximum(-(-n // 10), 1))
    token = hashes[ragged((np.cumsum(counts) - counts)[first], lead)].view(np.int64)
    owner = np.repeat(np.arange(len(first)), lead)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    new = np.append(True, token[1:] != token[:-1]) if len(token) else np.zeros(0, bool)
    many = np.diff(np.append(np.flatnonzero(new), len(token))) > 1
    local = np.repeat(many, np.diff(np.append(np.flatnonzero(new), len(token))))
    seen = np.bincount(owner[local], minlength=len(first))
    none = np.zeros(len(first), bool)
    return [
        np.concatenate([token[new], nodes]), np.concatenate([nodes[owner[new]], nodes]),
        np.concatenate([many, none]), np.concatenate([np.full(len(many), -1), seen]).astype(np.int32),
    ]


def _with_partners(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Nodes that share enough of their leading tokens with others to have a similar one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            columns = _leading([t or "" for t in rows.column("text").to_pylist()], size, percent)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "node", "many", "seen"])

    tokens = docs.select("text").mapInArrow(run, "token long, node long, many boolean, seen int")
    alike = Window.partitionBy("token")
    shared = F.max("many").over(alike) | (F.min("node").over(alike) != F.max("node").over(alike))
    credit = F.when(F.col("seen") >= 0, F.col("seen")).when(F.col("many") | ~F.col("shared"), 0).otherwise(1)
    seen = tokens.withColumn("shared", shared).select("node", "seen", credit.alias("credit"))
    # Copies of a node in several slices are each credited alike.
    return seen.groupBy("node").agg((F.sum("credit") / F.count_if(F.col("seen") >= 0)).alias("seen"))


def _whole_sets(texts: DataFrame, some: DataFrame, size: int) -> DataFrame:
    """Shingle sets (node, n, tokens) of the texts whose ids may be in ``some``, without moving texts.

    A bitmap of two megabytes, whatever the number of ids, tells each task which texts
    to skip.  The few that pass it by chance, or most of them when the bitmap is full,
    are left to the caller's exact join.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(_SLOTS)) + 1
    parts = some.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
    wanted = np.zeros(_SLOTS, bool)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect():
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        wanted[(row.part - 1) * len(bits) : row.part * len(bits)] = bits
    packed = texts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed.value).astype(bool)
        for rows in batches:
            for part in slices(iter([rows.filter(pa.array(wanted[rows.column("slot").to_numpy() - 1]))]), "text"):
                hashes, counts, node = _sets([t or "" for t in part.column("text").to_pylist()], size)
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(counts), _lists(hashes, counts)], names=["node", "n", "tokens"])

    return texts.filter("id is not null").select("text", slot.alias("slot")).mapInArrow(run, "node long, n long, tokens array<long>")


def _ranked(sets: DataFrame, percent: int) -> DataFrame:
    """Nodes with enough shared tokens: (node, n, s, tokens, order).

    ``tokens`` are the ``s`` tokens that occur in other sets too, all that a pair can
    have in common, and ``order`` their rarest ones with counts.
    """
    tokens = sets.select("node", "n", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("c")).filter("c > 1")
    ranked = tokens.join(counts, "token").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("c", "token"))).alias("order"))
    ranked = ranked.withColumn("s", F.size("order")).filter(F.col("s") >= _needed(F.col("n"), percent))
    prefix = F.slice("order", F.lit(1), (_unshared_prefix(percent) + 1).cast("int"))
    return ranked.select("node", "n", "s", F.transform("order", lambda t: t["token"]).alias("tokens"), prefix.alias("order"))


def _unshared_prefix(percent: int) -> Column:
    """Length of the prefix without its unshared tokens, which head the order."""
    return F.greatest(F.col("s") - _needed(F.col("n"), percent) + 1, F.lit(0))


def _keys(ranked: DataFrame, percent: int) -> DataFrame:
    """Index keys of each node: (key, node, n, room).

    ``room`` is the most that two sets can share if this key holds their first common
    token: pairs without enough room here meet at an earlier key or are not similar.
    Similar sets differ little in size, so sets near the limit between both ways use both.
    """
    placed = F.transform("order", lambda t, i: F.struct(t["token"].alias("token"), t["c"].alias("c"), (F.col("s") - i).alias("room")))
    rows = ranked.select("node", "n", placed.alias("long"), _unshared_prefix(percent).cast("int").alias("p"))
    rare = F.filter(F.slice("long", F.lit(1), F.col("p")), lambda t: (t["c"] <= FREQUENT) | (F.col("n") * 100 > PAIRED_SIZE * percent))
    frequent = F.filter("long", lambda t: (t["c"] > FREQUENT) & (F.col("n") * percent <= PAIRED_SIZE * 100))
    pairs = F.flatten(
        F.transform(
            frequent,
            lambda x, i: F.transform(
                F.slice(frequent, i + 2, F.size(frequent)), lambda y: F.struct(F.xxhash64(x["token"], y["token"]).alias("key"), x["room"].alias("room"))
            ),
        )
    )
    single = F.transform(rare, lambda t: F.struct(t["token"].alias("key"), t["room"].alias("room")))
    return rows.select("node", "n", F.explode(F.concat(single, pairs)).alias("k")).select("k.key", "node", "n", "k.room")


def _verified(pairs: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    a = ranked.select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("tokens").alias("ta"))
    b = ranked.select(F.col("node").alias("b"), F.col("n").alias("nb"), F.col("tokens").alias("tb"))
    both = F.size(F.array_intersect("ta", "tb"))
    return pairs.join(a, "a").join(b, "b").filter(_similar(both, F.col("na"), F.col("nb"), percent)).select("a", "b")


def _possible(room: Column, n: Column, room2: Column, n2: Column, percent: int) -> Column:
    return _similar(F.least(room, room2), n, n2, percent)


def similar_sets(ranked: DataFrame, percent: int) -> DataFrame:
    """(node, root) of every node linked to another, from verified links."""
    keys = _keys(ranked, percent).checkpoint()
    centre = F.max_by(F.struct("node", "n", "room"), F.struct(F.col("room") / F.col("n"), "n", "node")).alias("centre")
    centres = keys.groupBy("key").agg(centre, F.count("*").alias("c")).filter("c > 1")
    near = keys.join(centres, "key").filter("node != centre.node")
    near = near.filter(_possible(F.col("room"), F.col("n"), F.col("centre.room"), F.col("centre.n"), percent))
    links = _verified(near.select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct(), ranked, percent).checkpoint()
    groups = connected_components(links).checkpoint()

    # What is left: members of one key in different groups, if there is room for a link.
    rows = keys.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rows.groupBy("key").agg(F.min("n").alias("least"), F.count("*").alias("c")).filter("c > 1")
    rows = rows.join(least, "key").filter(_similar(F.col("room"), F.col("n"), F.greatest("least", F.col("room")), percent)).drop("least", "c")
    mixed = rows.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("key")
    rows = rows.join(mixed, "key", "left_semi").checkpoint()
    other = rows.select("key", *(F.col(c).alias(f"{c}2") for c in ("node", "n", "room", "root")))
    pairs = rows.join(other, "key").filter("node < node2 and root != root2")
    pairs = pairs.filter(_possible(F.col("room"), F.col("n"), F.col("room2"), F.col("n2"), percent))
    more = _verified(pairs.select(F.col("node").alias("a"), F.col("node2").alias("b")).distinct(), ranked, percent).checkpoint()
    if not more.head(1):
        return groups
    return connected_components(links.union(more))


def link_similar(docs: DataFrame, size: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents by Jaccard similarity of their ``size``-word shingles: (id, n_shingles, component_id).

    Two documents link when the similarity is at least ``percent``; ``component_id`` is
    the smallest id that links lead to.  A text with fewer words is one shingle; null and
    empty texts have none and stay alone.  Rows without an id can join a group but do
    not name it.  Repeated rows fall into one group; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)

    def slim():
        def work(ids: pa.Array, texts: list[str]) -> list[pa.Array]:
            _, counts, node = _sets(texts, size)
            return [ids, pa.array(counts), pa.array(node)]

        return work

    rows = over_texts(docs, id_col, text_col, "id long, n long, node long", slim).checkpoint()
    named = rows.filter("n > 0").groupBy("node", "n").agg(F.min("id").alias("first"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    some = named.join(_with_partners(texts, size, percent), "node")
    some = some.filter(F.col("seen") >= F.greatest(F.ceil(F.col("n") * percent / 1000), F.lit(1))).select("node", F.col("first").alias("id")).checkpoint()
    sets = _whole_sets(texts, some, size)
    sets = sets.groupBy("node").agg(F.first("n").alias("n"), F.first("tokens").alias("tokens")).join(some.select("node"), "node", "left_semi").checkpoint()
    groups = similar_sets(_ranked(sets, percent).checkpoint(), percent)

    member = named.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = member.groupBy("root").agg(F.min("first").alias("component"))
    member = member.join(least, "root").select("node", "component")
    out = rows.select("id", "n", "node").join(member, "node", "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
