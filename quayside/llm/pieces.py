"""SentencePiece encoding and decoding in numpy, for models of merges and of probabilities.

Words of equal length advance together: the hashes of all their substrings are looked
up among the sorted hashes of the pieces.  A model of merges then joins neighbours in
the order of their ranks; one of log probabilities takes the best segmentation of every
prefix.  Pieces never cross a blank, so the pieces of a text are those of its words, and
each distinct word of a task is searched once.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.batches import over_texts
from quayside.llm.words import mix, ragged

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r" +[^ \n]*|\n[^ \n]*")
_CACHED_WORDS = 400_000
_CELLS = 400_000
#: Longer words are merged one by one, as few have the same length.
_BATCHED = 48


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: text, score and id per piece (blank for the word mark), and the ids of the 256 byte pieces.

    With ``merges`` the scores are ranks (the highest is merged first), else log probabilities.
    """

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    ids: tuple[int, ...]
    byte_ids: tuple[int, ...]
    merges: bool = False


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file on the driver; tasks get its few hundred kilobytes of pieces.

    A model of merges stores whole numbers, the ranks, instead of log probabilities.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in normal])
    merges = np.array_equal(scores, np.round(scores))
    texts = tuple(model.id_to_piece(i).replace("▁", " ") for i in normal)
    if any(re.search(r"[^ ] |.\n", t) for t in texts):
        raise ValueError("pieces that cross a blank or a line end are not supported")
    return Pieces(texts, tuple(scores.tolist()), tuple(normal), tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)), merges)


class Codec:
    """Encodes and decodes many texts at once."""

    def __init__(self, pieces: Pieces):
        points = [np.array([ord(c) for c in t], np.uint64) for t in pieces.texts]
        keys = np.zeros(len(points), np.uint64)
        for i, p in enumerate(points):
            for c in p:
                keys[i : i + 1] = keys[i : i + 1] * _BASE + (c + np.uint64(1))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_scores = np.array(pieces.scores, np.float64)[order]
        self.key_ids = np.array(pieces.ids, np.int32)[order]
        self.longest = max((len(p) for p in points), default=1)
        self.probable = np.zeros(1 << 20, bool)
        self.probable[mix(self.keys) >> np.uint64(44)] = True
        self.byte_ids = np.array(pieces.byte_ids, np.int32)
        self.merges = pieces.merges
        self.by_text = {t: (s, i) for t, s, i in zip(pieces.texts, pieces.scores, pieces.ids, strict=True)} if pieces.merges else {}
        self.fallback = min(pieces.scores, default=0.0) - 10.0
        raw = {i: t.encode() for i, t in zip(pieces.ids, pieces.texts, strict=True)} | {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
        size = max(raw, default=0) + 1
        self.spelled_length = np.array([len(raw.get(i, b"")) for i in range(size)], np.int64)
        self.spelled_start = np.cumsum(self.spelled_length) - self.spelled_length
        self.spelled = np.frombuffer(b"".join(raw.get(i, b"") for i in range(size)), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.found, self.lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]

    def _match(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece of each length at each position; ``points`` is words x letters."""
        n, size = points.shape
        longest = min(self.longest, size)
        scores = np.full((longest, n, size), -np.inf)
        ids = np.full((longest, n, size), -1, np.int32)
        scores[0] = self.fallback
        rolled = np.zeros((n, size), np.uint64)
        for k in range(longest):
            width = size - k
            rolled = rolled[:, :width] * _BASE + (points[:, k:] + np.uint64(1))
            row, col = np.nonzero(self.probable[mix(rolled) >> np.uint64(44)])
            key = rolled[row, col]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            row, col, at = row[hit], col[hit], at[hit]
            scores[k, row, col] = self.key_scores[at]
            ids[k, row, col] = self.key_ids[at]
        return scores, ids

    def _merge(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of words by merges: (word, first letter, id or -1) of each.

        Each step joins, in every word, the two neighbours that form the piece with the
        highest score, the first such pair if there are several.
        """
        n, size = points.shape
        scores, ids = self._match(points)
        longest = len(scores)
        # Letters are joined to the next one; places 0 and size + 1 stand for the ends of a word.
        after = np.tile(np.arange(1, size + 3), (n, 1))
        before = np.tile(np.arange(-1, size + 1), (n, 1))
        pair = np.full((n, size + 2), -np.inf)
        if longest > 1:
            pair[:, 1 : size + 1] = scores[1]

        def joined(row: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
            length = end - first
            fits = (first > 0) & (end <= size + 1) & (length <= longest)
            return np.where(fits, scores[np.where(fits, length - 1, 0), row, np.where(fits, first - 1, 0)], -np.inf)

        row = np.arange(n)
        while True:
            at = pair[row].argmax(axis=1)
            live = pair[row, at] > -np.inf
            row, at = row[live], at[live]
            if not len(row):
                break
            gone = after[row, at]
            end = after[row, gone]
            after[row, at], before[row, end] = end, at
            after[row, gone], pair[row, gone] = 0, -np.inf
            pair[row, at] = joined(row, at, np.where(end <= size, after[row, end], size + 2))
            left = before[row, at]
            pair[row, left] = joined(row, left, end)
        word, begin = np.nonzero(after[:, 1 : size + 1])
        return word, begin, ids[after[word, begin + 1] - begin - 2, word, begin]

    def _merge_long(self, word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for one word of any length, with the possible merges in a heap."""
        size, pieces = len(word), self.by_text
        after, before = list(range(1, size + 1)), list(range(-1, size))
        heap: list[tuple[float, int, int, int]] = []

        def offer(first: int, second: int) -> None:
            if first >= 0 and second < size:
                end = after[second]
                if end - first <= self.longest and (found := pieces.get(word[first:end])):
                    heapq.heappush(heap, (-found[0], first, second, end))

        for i in range(size - 1):
            offer(i, i + 1)
        while heap:
            _, first, second, end = heapq.heappop(heap)
            if after[first] != second or after[second] != end:
                continue
            after[first], after[second] = end, -1
            if end < size:
                before[end] = first
            offer(before[first], first)
            offer(first, end)
        begin = [i for i in range(size) if after[i] > 0]
        ids = [pieces.get(word[i : after[i]], (0, -1))[1] for i in begin]
        return np.zeros(len(begin), np.int64), np.array(begin), np.array(ids, np.int32)

    def _viterbi(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Most probable pieces of words: (word, first letter, id or -1) of each."""
        n, size = points.shape
        scores, ids = self._match(points)
        best = np.full((n, size + 1), -np.inf)
        best[:, 0] = 0
        taken = np.zeros((n, size + 1), np.int64)
        every = np.arange(n)
        for end in range(1, size + 1):
            k = np.arange(min(scores.shape[0], end))
            options = best[:, end - 1 - k] + scores[k, :, end - 1 - k].T
            taken[:, end] = options.argmax(axis=1)
            best[:, end] = options[every, taken[:, end]]
        word, begin, piece = [], [], []
        at, live = np.full(n, size), every
        while len(live):
            k = taken[live, at[live]]
            at[live] -= k + 1
            word.append(live)
            begin.append(at[live])
            piece.append(ids[k, live, at[live]])
            live = live[at[live] > 0]
        word, begin, piece = map(np.concatenate, (word, begin, piece))
        order = np.lexsort((begin, word))
        return word[order], begin[order], piece[order]

    def _pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length: (ids word by word, number of ids per word)."""
        n, size = len(words), len(words[0])
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, size).astype(np.uint64)
        if not self.merges:
            word, begin, piece = self._viterbi(points)
        elif size <= _BATCHED:
            word, begin, piece = self._merge(points)
        else:
            found = [self._merge_long(w) for w in words]
            word = np.repeat(np.arange(n), [len(f[0]) for f in found])
            begin, piece = np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])
        unknown = np.flatnonzero(piece < 0)
        if len(unknown):
            raw = [chr(points[w, b]).encode("utf-8", "surrogatepass") for w, b in zip(word[unknown], begin[unknown], strict=True)]
            sizes = np.ones(len(piece), np.int64)
            sizes[unknown] = [len(r) for r in raw]
            spread = np.repeat(piece, sizes)
            spread[spread < 0] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
            piece, word = spread, np.repeat(word, sizes)
        return piece, np.bincount(word, minlength=n)

    def _learn(self, words: set[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for size, group in by_length.items():
            step = max(1, _CELLS // size)
            for low in range(0, len(group), step):
                part = group[low : low + step]
                ids, counts = self._pieces(part)
                self.place.update(zip(part, range(len(self.place), len(self.place) + len(part)), strict=True))
                self.found.append(ids)
                self.lengths.append(counts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and their number per text."""
        split = [_WORD.findall(" " + t) if t else [] for t in texts]
        if len(self.place) > _CACHED_WORDS:
            self._forget()
        new = set().union(*split) - self.place.keys()
        if new:
            self._learn(new)
            self.found, self.lengths = [np.concatenate(self.found)], [np.concatenate(self.lengths)]
        lengths = self.lengths[0]
        starts = np.cumsum(lengths) - lengths
        used = np.fromiter((self.place[w] for words in split for w in words), np.int64)
        per_word = lengths[used]
        running = np.concatenate([[0], np.cumsum(per_word)])
        ends = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(np.int64)
        return self.found[0][ragged(starts[used], per_word)], np.diff(running[ends])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts spelled by the ids: pieces in a row without the leading blank."""
        size = self.spelled_length[ids]
        data = self.spelled[ragged(self.spelled_start[ids], size)].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)].tolist()
        return [data[a:b].decode("utf-8", "replace")[1:] for a, b in zip(ends, ends[1:], strict=False)]


def encode_pieces(
    docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Piece ids of every whole text: (id, pieces, n_pieces, round_trip, carried columns).

    ``round_trip`` tells that decoding the ids gives back the text exactly.  A null or
    empty text has no pieces.  Characters without a piece become their bytes, so every
    text can be decoded.  Repeated rows are each encoded; other columns are not read.
    """

    def start():
        codec = Codec(pieces)

        def work(ids: pa.Array, texts: list[str]) -> list[pa.Array]:
            found, counts = codec.encode(texts)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            same = [a == b for a, b in zip(codec.decode(found, counts), texts, strict=True)]
            return [ids, pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int32))), pa.array(counts.astype(np.int64)), pa.array(same)]

        return work

    return over_texts(docs, id_col, text_col, "id long, pieces array<int>, n_pieces long, round_trip boolean", start, carry).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, pieces: Pieces, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """Texts of piece ids: (id, text); null ids give the empty text."""
    from pyspark.sql import functions as F

    def run(batches):
        codec = Codec(pieces)
        for batch in batches:
            lists = batch.column("pieces")
            counts = np.array([len(x) if x is not None else 0 for x in lists.to_pylist()], np.int64)
            texts = codec.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    rows = encoded.select(F.col(id_col).cast("long").alias("id"), F.col(pieces_col).cast("array<int>").alias("pieces"))
    return rows.mapInArrow(run, "id long, text string").withColumnRenamed("id", id_col)


def count_pieces(
    docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Number of pieces of every whole text: (id, n_tokens, carried columns); null and empty texts have 0."""

    def start():
        codec = Codec(pieces)
        return lambda ids, texts: [ids, pa.array(codec.encode(texts)[1].astype(np.int64))]

    return over_texts(docs, id_col, text_col, "id long, n_tokens long", start, carry).withColumnRenamed("id", id_col)
