"""Passages of evaluation items inside documents.

Wherever a text shares a run of five words with an item, a window of that item's size is
laid over it.  The window's SimHash is compared with those of the items through blocks
of bits: a fingerprint within the radius differs by at most two bits in some block of
eight, so none is missed.  The weighted similarity of five-word shingles then decides.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import over_texts
from quayside.llm.words import PUNCTUATION, ragged, shingles, words

SHINGLE = 5
RADIUS = 20
_BLOCKS = 8
_ITEMS_PER_PASS = 50_000
_FOUND = "id long, item_id long, similarity double, start_word long, n_words long"


def simhash(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """64-bit fingerprints, as rows of 8 bytes, of consecutive runs of word hashes."""
    out = np.zeros((len(counts), _BLOCKS), np.uint8)
    ends = np.cumsum(counts)
    low = 0
    while low < len(counts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + 200_000)))
        part = hashes[ends[low] - counts[low] : ends[high - 1]]
        signs = np.unpackbits(part.view(np.uint8).reshape(-1, _BLOCKS), axis=1).astype(np.int32) * 2 - 1
        out[low:high] = np.packbits(np.add.reduceat(signs, ends[low:high] - counts[low:high] - (ends[low] - counts[low])) > 0, axis=1)
        low = high
    return out


class Items:
    """Evaluation items with their shingles and fingerprints."""

    def __init__(self, ids: list[int], texts: list[str]):
        hashes, text, counts = words(texts, PUNCTUATION)
        keep = counts[text] >= SHINGLE
        used = np.flatnonzero(counts >= SHINGLE)
        self.ids = np.array(ids, np.int64)[used]
        self.sizes = counts[used]
        self.prints = simhash(hashes[keep], self.sizes) if len(used) else np.zeros((0, _BLOCKS), np.uint8)
        runs, owner, place = shingles(hashes[keep], np.searchsorted(used, text[keep]), self.sizes, SHINGLE)
        order = np.argsort(runs, kind="stable")
        self.runs, self.owner, self.place = runs[order], owner[order], place[order]
        self.bags = [Counter() for _ in used]
        for run, item in zip(runs.tolist(), owner.tolist(), strict=True):
            self.bags[item][run] += 1
        # Equal items count as one, so an item that the benchmark repeats keeps its weight.
        spread = Counter(run for bag in {tuple(sorted(bag.items())): bag for bag in self.bags}.values() for run in bag)
        self.weight = {run: 1.0 / n for run, n in spread.items()}
        self.probable = np.zeros(1 << 22, bool)
        self.probable[self.runs >> np.uint64(42)] = True

    def windows(self, runs: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct windows (start, size) in word positions that align a shared shingle with its place in an item."""
        hit = np.flatnonzero(self.probable[runs >> np.uint64(42)])
        low, high = np.searchsorted(self.runs, runs[hit], "left"), np.searchsorted(self.runs, runs[hit], "right")
        source = np.repeat(hit, high - low)
        entry = ragged(low, high - low)
        size = self.sizes[self.owner[entry]]
        start = np.maximum(at[source] - self.place[entry], first[source])
        start = np.maximum(np.minimum(start, last[source] - size), first[source])
        size = np.minimum(size, last[source] - start)
        pairs = np.unique(np.stack([start, size], axis=1), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs whose fingerprints differ in at most RADIUS bits, found through the blocks."""
        differ = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ self.prints.T.reshape(_BLOCKS, 1, -1))
        close = differ <= RADIUS // _BLOCKS
        found = []
        step = max(1, 4_000_000 // max(len(self.ids), 1))
        for low in range(0, len(prints), step):
            part = prints[low : low + step]
            window, item = np.nonzero(np.logical_or.reduce([close[b][part[:, b]] for b in range(_BLOCKS)]))
            within = np.bitwise_count(part[window] ^ self.prints[item]).sum(axis=1, dtype=np.int64) <= RADIUS
            found.append((window[within] + low, item[within]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2

    def similarity(self, item: int, runs: list[int]) -> float:
        """Weighted Jaccard similarity of shingle bags; a shingle of several items counts less."""
        bag, window = self.bags[item], Counter(runs)
        both = sum(min(n, window[run]) * self.weight[run] for run, n in bag.items())
        either = sum(max(n, bag[run]) * self.weight.get(run, 1.0) for run, n in window.items())
        return both / (either + sum(n * self.weight[run] for run, n in bag.items() if run not in window))

    def search(self, texts: list[str], threshold: float) -> list[tuple[int, int, float, int, int]]:
        """(text, item, similarity, first word, words) of the best window of each text and item."""
        hashes, text, counts = words(texts, PUNCTUATION)
        runs, owner, place = shingles(hashes, text, counts, SHINGLE)
        if not len(runs) or not len(self.ids):
            return []
        ends = np.cumsum(counts)
        first, last = (ends - counts)[owner], ends[owner]
        start, size = self.windows(runs, first + place, first, last)
        window, item = self.near(simhash(hashes[ragged(start, size)], size))
        run_of = np.searchsorted(first + place, start)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for w, i in zip(window.tolist(), item.tolist(), strict=True):
            number = int(text[start[w]])
            alike = self.similarity(i, runs[run_of[w] : run_of[w] + max(int(size[w]) - SHINGLE + 1, 1)].tolist())
            if alike >= threshold:
                place_in = int(start[w] - (ends - counts)[number])
                best[number, i] = max(best.get((number, i), (0.0, 0, 0)), (alike, -place_in, int(size[w])))
        return [(n, i, s, -p, w) for (n, i), (s, p, w) in sorted(best.items())]


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents that hold an evaluation item: (id, item_id, similarity, start_word, n_words).

    ``items`` has item_id and text; it is read in passes of a bounded number of items,
    each against all documents.  Items of fewer than five words, null texts and null item
    texts match nothing.  Letter case and ASCII punctuation are ignored.  Repeated
    documents each give their rows; an item that occurs twice gives its best place.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("item_id is not null and text is not null").distinct()
    passes = max(1, -(-items.count() // _ITEMS_PER_PASS))
    found = None
    for number in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id").collect()
        part = _one_pass(docs, [r.item_id for r in rows], [r.text for r in rows], threshold, id_col, text_col)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_col)


def _one_pass(docs: DataFrame, item_ids: list[int], texts: list[str], threshold: float, id_col: str, text_col: str) -> DataFrame:
    def start():
        index = Items(item_ids, texts)

        def work(ids: pa.Array, rows: list[str]) -> list[pa.Array]:
            found = index.search(rows, threshold)
            text, item, alike, place, size = zip(*found, strict=True) if found else ((),) * 5
            return [
                ids.take(pa.array(text, pa.int64())), pa.array(index.ids[list(item)] if item else [], pa.int64()),
                pa.array(alike, pa.float64()), pa.array(place, pa.int64()), pa.array(size, pa.int64()),
            ]

        return work

    return over_texts(docs, id_col, text_col, _FOUND, start)
