"""Language identification by cross-parsing.

For every language a suffix automaton holds labelled text.  A document is cut greedily
into the longest phrases that occur in that text; the fewer phrases it needs, the closer
it is to the language.  Phrases times the bits that name a place in the labelled text,
over the number of symbols, estimate the cross entropy, and the lowest one wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import first_per_group, over_texts

UNDETERMINED = "und"
_CODES = 64
_GAP, _OTHER, _PAD = 0, 62, 63
_SEGMENT = 512
#: If the labelled texts hold more letters than there are symbols, only so many have a symbol of their own.
_SINGLE = 24
#: A longer training text gives an excerpt from each of so many equal parts.
_EXCERPTS = 4


def _excerpts(text: Column, place: Column, symbols: int) -> Column:
    """``text`` if it has up to ``symbols`` letters, else excerpts from places across all of it that ``place`` picks."""
    size = symbols // _EXCERPTS
    part = F.floor(F.length(text) / _EXCERPTS).cast("int")
    starts = [part * i + F.pmod(F.xxhash64(place, F.lit(i)), part - size + 1).cast("int") + 1 for i in range(_EXCERPTS)]
    return F.when(F.length(text) <= symbols, text).otherwise(F.concat_ws("\n", *[F.substring(text, s, F.lit(size)) for s in starts]))


def labelled_sample(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    rows_per_language: int = 40, symbols_per_row: int = 600,
) -> tuple[tuple[str, str], ...]:
    """Bounded training text per language: the rows with the smallest hashes, ``symbols_per_row`` of each.

    Longer texts give excerpts from their whole length, as many may open with the same heading.

    Null texts or languages take no part.  At most ``rows_per_language`` rows of a
    language reach the driver, whatever the size of ``labelled``.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("place"))
    rows = (
        rows.filter("lang is not null and text is not null")
        .select("lang", "place", _excerpts(F.col("text"), F.col("place"), symbols_per_row).alias("text"))
    )
    rows = first_per_group(rows, "lang", ["place", "text"], rows_per_language, parts=16)
    texts: dict[str, list[str]] = {}
    for row in sorted(rows.collect(), key=lambda r: (r.lang, r.n)):
        texts.setdefault(row.lang, []).append(row.text)
    return tuple((lang, "\n".join(parts)) for lang, parts in texts.items())


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``symbols``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        state = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] > length[p] + 1:
                twin = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = twin
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                q = twin
            link[state] = q
        last = state
    return moves


class Parser:
    """Cross-parses many texts at once against the labelled text of each language."""

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in sample]
        letters: dict[str, int] = {}
        for _, text in sample:
            for c in text.lower():
                if c.isalpha():
                    letters[c] = letters.get(c, 0) + 1
        known = sorted(letters, key=lambda c: (-letters[c], c))
        single = len(known) if len(known) < _OTHER else _SINGLE
        self.code = np.full((0x110000, 2), _GAP, np.uint8)
        self.code[[i for i in range(0x110000) if chr(i).isalpha()], 0] = _OTHER
        for i, c in enumerate(known):
            rare = i - single
            symbols = (i + 1, _GAP) if rare < 0 else (single + 1 + rare % (_OTHER - 1 - single), 1 + rare // (_OTHER - 1 - single) % (_OTHER - 1))
            self.code[ord(c)] = symbols
            if len(c.upper()) == 1:
                self.code[ord(c.upper())] = symbols
        tables, self.bits, self.roots, base = [], [], [], 0
        for _, text in sample:
            symbols = self.symbols([text])[0].tolist()
            moves = suffix_automaton(symbols)
            table = np.full((len(moves), _CODES), -1, np.int64)
            for state, out in enumerate(moves):
                if out:
                    table[state, list(out)] = list(out.values())
            # A symbol without a transition ends the phrase and starts the next one; bit 0 counts it.
            ended = table < 0
            restart = np.where(table[0] < 0, 0, table[0])
            table = (np.where(ended, restart, table) + base) * _CODES + ended
            table[:, _PAD] = base * _CODES
            tables.append(table)
            self.bits.append(np.log2(len(symbols) + 2))
            self.roots.append(base * _CODES)
            base += len(moves)
        self.table = np.concatenate(tables).astype(np.int32).ravel() if tables else np.zeros(0, np.int32)

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letter codes with one gap for each run of other characters, and their number per text.

        A common letter is one symbol and a rare one two, so that texts of many scripts stay apart.
        """
        joined = "\n".join(["", *texts, ""])
        codes = self.code[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        keep = codes != _GAP
        keep[1:, 0] |= codes[:-1, 0] != _GAP
        ends = np.cumsum([len(t) + 1 for t in texts])
        kept = np.concatenate([[0], np.cumsum(keep.sum(axis=1))])
        return codes[keep], np.diff(kept[np.concatenate([[0], ends]) + 1])

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per symbol for each language and text, and the symbols of each text.

        Texts advance together in segments of equal length; a phrase also ends with
        its segment, for every language alike.
        """
        codes, sizes = self.symbols(texts)
        parts = -(-sizes // _SEGMENT)
        owner = np.repeat(np.arange(len(texts)), parts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = (np.cumsum(sizes) - sizes)[owner] + within * _SEGMENT
        length = np.minimum(_SEGMENT, sizes[owner] - within * _SEGMENT)
        order = np.argsort(-length, kind="stable")
        start, length, owner = start[order], length[order], owner[order]
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(start), 1)
        phrases = np.ones(state.shape, np.int32)
        alive = np.searchsorted(-length, -np.arange(_SEGMENT), "left")
        for step, n in enumerate(alive.tolist()):
            if not n:
                break
            moved = self.table[state[:, :n] + codes[start[:n] + step]]
            phrases[:, :n] += moved & 1
            state[:, :n] = moved & -_CODES
        total = np.stack([np.bincount(owner, p, minlength=len(texts)) for p in phrases])
        return total * np.array(self.bits)[:, None] / np.maximum(sizes, 1), sizes

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and bits per symbol of each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        bits, sizes = self.entropies(texts)
        best = bits.argmin(axis=0)
        low = bits[best, np.arange(len(texts))]
        next_best = np.partition(bits, 1, axis=0)[1] if len(bits) > 1 else np.full(len(texts), np.inf)
        score = np.where(sizes > 0, 1 - low / np.maximum(next_best, 1e-12), 0.0)
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, sizes, strict=True)]
        return names, np.clip(score, 0, 1), np.where(sizes > 0, low, 0.0)


@lru_cache(maxsize=2)
def _parser(sample: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(sample)


def identify_language(
    docs: DataFrame, sample: tuple[tuple[str, str], ...], id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Language of every whole text: (id, lang_pred, score, bits_per_symbol, carried columns).

    ``score`` is the share by which the winner undercuts the runner-up, so a tie gives 0
    (and the alphabetically first language); a single known language gives 1.  Null
    texts and texts without a letter are ``und`` with score 0, as is every text when
    ``sample`` is empty.  Repeated rows are each scored; other columns are not read.
    """

    def start():
        parser = _parser(sample)

        def work(ids: pa.Array, texts: list[str]) -> list[pa.Array]:
            names, score, bits = parser.predict(texts)
            return [ids, pa.array(names, pa.string()), pa.array(score), pa.array(bits)]

        return work

    return over_texts(docs, id_col, text_col, "id long, lang_pred string, score double, bits_per_symbol double", start, carry).withColumnRenamed("id", id_col)
