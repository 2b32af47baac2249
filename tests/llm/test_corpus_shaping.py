"""Moved middles, resampling and common lines against plain versions of the same rules.

All texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.fill_in_middle import move_middles
from quayside.llm.repeated_lines import drop_common_lines
from quayside.llm.resampling import kth_key, resample, word_runs

SCHEMA = "doc_id long, text string, output string, _place int, rank string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["Alpha", "beta", "Ödön", "слово", "x" * 60, "漢字" * 40, "7", "re-do", "É"]
    lines = [" ".join(rng.choices(words, k=rng.randrange(1, 9))) for _ in range(60)] + ["", "  ", "\t<P> odd", "\x85next", "ÄA", "äa"]
    rows = ["\n".join(rng.choices(lines, k=rng.randrange(1, 14))) for _ in range(150)]
    return [*rows, None, "", "\n", "one", "a\n", "tail <M>", "\U0001f600", "é" * 3000, *[rows[0]] * 12]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "clash", 1, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, "beta Alpha beta 7"), (2, None), (3, "слово")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_moved_middles_match_a_plain_version(spark, folder, texts):
    expected = {}
    for i, text in enumerate(t or "" for t in texts):
        h = [int(sha(f"1:{i}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        p, m, s = text[:a], text[a:b], text[b:]
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected[i] = (len(text), "plain", None, None, sha(text), sha(text))
        elif h[3] % 100 < 20:
            expected[i] = (len(text), "spm", a, b - a, sha(f"<S>{s}<P>{p}<M>{m}"), sha(text))
        else:
            expected[i] = (len(text), "psm", a, b - a, sha(f"<P>{p}<S>{s}<M>{m}"), sha(text))
    found = queries.documents_with_moved_middles(spark, folder).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(texts)
    assert {form for _, form, *_ in expected.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("broadcast_keys", [200_000, 3])
def test_common_lines_match_a_plain_version(spark, folder, texts, broadcast_keys):
    split = [(t or "").split("\n") for t in texts]
    keys = [[fold(line.strip(" \t\n\x0b\x0c\r")) for line in lines] for lines in split]
    docs = Counter(k for row in keys for k in set(row) if k)
    kept = {i: [line for line, k in zip(lines, row) if docs[k] < 10] for i, (lines, row) in enumerate(zip(split, keys))}
    found = drop_common_lines(spark.read.parquet(f"{folder}/documents.parquet"), broadcast_keys=broadcast_keys).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in found} == {i: (len(split[i]), len(split[i]) - len(k), "\n".join(k)) for i, k in kept.items()}
    assert sum(r.n_dropped for r in found) > 100 and len(found) == len(texts)


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text or ""))
    return words, [*words, *map(" ".join, zip(words, words[1:]))]


def test_word_runs_are_the_checksums_of_their_text(texts):
    for longest in (1, 2, 3):
        buckets, owner, n_words = word_runs([t or "" for t in texts], longest, 2**31)
        for i, text in enumerate(texts):
            words = features(text)[0]
            runs = [" ".join(words[a : a + n]) for n in range(1, longest + 1) for a in range(len(words) - n + 1)]
            assert n_words[i] == len(words)
            assert sorted(buckets[owner == i].tolist()) == sorted(zlib.crc32(r.encode()) % 2**31 for r in runs)


def test_resampling_matches_a_plain_version(spark, folder, texts):
    def counted(rows):
        return Counter(zlib.crc32(f.encode()) % 10_000 for text in rows for f in features(text)[1])

    corpus, target = counted(texts), counted(["beta Alpha beta 7", None, "слово"])
    s, t = sum(corpus.values()), sum(target.values())
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((n + 1) * (t + 10_000)))) for b, n in corpus.items()}
    expected, able = {}, []
    for i, text in enumerate(texts):
        words, runs = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in runs) // len(runs) if runs else 0
        score = weight + math.floor(-1000 * math.log(-math.log((int(sha(f"7:{i}")[:8], 16) + 0.5) / 2**32)))
        expected[i] = [len(runs), weight, score, None]
        able += [(-score, i)] if len(words) >= 20 else []
    for rank, (_, i) in enumerate(sorted(able)[: 25 * len(able) // 100], 1):
        expected[i][3] = rank
    found = queries.documents_like_benchmark(spark, folder).collect()
    assert {r.doc_id: list(r[1:]) for r in found} == expected and len(found) == len(texts)


def test_selection_finds_every_place_among_ties_and_nulls(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(4), rng.choice([None, 1, 2, 3])) for _ in range(90)]
    frame = spark.createDataFrame(rows, "a long, b long")
    ordered = sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    for k in (1, 2, 45, 90):
        assert tuple(kth_key(frame, ["a", "b"], k, pivots=2)) == ordered[k - 1]


def test_rows_without_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, text), (None, text), (None, None), (4, text), (4, text), (4, "short")], "doc_id long, text string")
    none = rows.limit(0)
    drawn = resample(rows, none, percent=60).collect()
    assert len(drawn) == 6 and sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2]
    assert move_middles(rows).count() == 6
    kept = drop_common_lines(rows, min_docs=4).collect()
    assert sorted(r.kept for r in kept) == ["", "", "", "", "", "short"]
    assert [f(none).count() for f in (move_middles, drop_common_lines)] == [0, 0] and resample(none, rows).count() == 0


def test_drawn_documents_are_closer_to_the_target(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 50, 40))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(f"a{w}" for w in range(50)),)] * 40, "text string")
    drawn = resample(spark.createDataFrame(rows, "doc_id long, text string"), target).filter("rank is not null").collect()
    assert len(drawn) == 100 and sum(r.doc_id % 2 == 0 for r in drawn) > 70
