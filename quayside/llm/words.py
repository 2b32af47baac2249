"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are maximal runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  A word's hash is a polynomial over its
bytes, read from running sums, so the cost does not depend on the number of words.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEP = np.uint64(0xD1342543DE82EF95)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.arange(256)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    folded = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    letters = (codes >= 128) | ((folded >= 97) & (folded <= 122)) | ((codes >= 48) & (codes <= 57))
    return blank, ~letters, mix((folded + 1).astype(np.uint64) * _STEP)


BLANK, PUNCTUATION, _BYTE = _tables()


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            _powers[name] = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base))])
    return _powers["up"], _powers["down"]


def words(texts: list[str], between: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word of every text: (hashes, text numbers, words per text).

    ``between`` marks the bytes that part words: white space, or also ASCII punctuation.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(between[data])) + 1
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power(len(data))
    running = np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)
    hashes = mix((running[ends - 1] - running[starts - 1]) * down[starts])
    firsts = 1 + np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    per_text = np.diff(np.searchsorted(starts, firsts))
    return hashes, np.repeat(np.arange(len(texts)), per_text), per_text


def shingles(hashes: np.ndarray, text: np.ndarray, per_text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words: (hashes, text numbers, position of the first word in the text).

    A text with fewer words gives its whole sequence as one shingle; one without words
    gives none.
    """
    n = len(hashes)
    first = np.repeat(np.cumsum(per_text) - per_text, per_text)
    place = np.arange(n) - first
    left = np.repeat(per_text, per_text) - place
    out = mix(hashes + _STEP)
    for j in range(1, size):
        inside = left[: n - j] > j
        out[: n - j] = np.where(inside, mix(out[: n - j] * _STEP + hashes[j:]), out[: n - j])
    keep = (left >= size) | ((place == 0) & (left < size))
    return out[keep], text[keep], place[keep]


def distinct(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each text in ascending order: (hashes, text numbers, count per text)."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, text, np.bincount(text, minlength=n_texts)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the concatenated runs ``starts[i] .. starts[i] + lengths[i]``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
