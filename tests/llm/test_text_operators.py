"""Each text operator against a brute-force version, an exact round trip or held-out rows.

All texts, names, addresses and secrets here are made up for the tests.
"""

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import bitslices, token_totals
from quayside.llm.batches import first_per_group
from quayside.llm.bitslices import top_matches
from quayside.llm.components import connected_components
from quayside.llm.contamination import find_contamination
from quayside.llm.language import identify_language, labelled_sample
from quayside.llm.pieces import decode_pieces, encode_pieces, load_pieces
from quayside.llm.quality import document_evidence, fit_evidence, site_quality
from quayside.llm.repeats import multikey_order, remove_repeats
from quayside.llm.shingle_join import link_similar
from quayside.llm.surrogates import ANY, replace_personal_data
from quayside.llm.toxicity import fit_toxicity, labelled_rows, score_toxicity

SCHEMA = "doc_id long, text string, score string"


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def copies(spark):
    """Near copies, exact copies, a shared passage, short, empty and null texts, with a column that clashes."""
    rng = random.Random(5)
    rows, passage = [], prose(rng, 40)
    for base in range(6):
        words = prose(rng, rng.choice([12, 60, 150])).split()
        for _ in range(8):
            changed = [w if rng.random() > 0.02 else f"x{rng.randrange(99)}" for w in words]
            rows.append(" ".join(changed))
    rows += [f"{prose(rng, 60)} {passage} {prose(rng, 60)}" for _ in range(20)]
    rows += [rows[0]] * 5 + ["one two", "One  two", "one", "", None, "  \n", "é ü ß a b c d"]
    rng.shuffle(rows)
    return [(i, t, "clash") for i, t in enumerate(rows)]


def shingle_groups(rows, size, percent):
    sets, root = {}, {}
    for i, text, _ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        last = max(len(words) - size + 1, 1) if words else 0
        sets[i], root[i] = {tuple(words[k : k + size]) for k in range(last)}, i

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_similar_documents_match_brute_force(spark, copies):
    found = link_similar(spark.createDataFrame(copies, SCHEMA), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == shingle_groups(copies, 4, 85)


def test_corpus_drops_near_copies_from_four_fifths(spark):
    # One changed word of 50 leaves 80.4 % of the five-word and 84.3 % of the four-word shingles; of 40, 75.6 % and 80.5 %.
    rows = []
    for base, size in ((0, 50), (10, 40)):
        words = [f"w{base}x{i}" for i in range(size)]
        rows += [(base, " ".join(words), "s"), (base + 1, " ".join([*words[:20], "other", *words[21:]]), "s")]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 10, 11]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 41), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(21)} | {40: 40, 41: 40}


def test_repeats_match_brute_force(spark, copies):
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(copies, SCHEMA), 100).collect()}
    seen = set()
    for i, text, _ in copies:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\x01" * 100
            seen.add(data[p : p + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\x01+", bytes(gone)))
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    assert sum(r.n_removed for r in found.values()) > 0


def test_multikey_order_sorts_rows():
    rows = np.random.default_rng(3).integers(0, 3, (500, 21)).astype(np.uint8)
    assert [r.tobytes() for r in rows[multikey_order(rows)]] == sorted(r.tobytes() for r in rows)


def test_pieces_round_trip(spark):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello  world", " lead", "trail ", "a▁b\n\n c\t", "日本語 😀", "", None, "x" * 3000, "Hello  world"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    encoded = encode_pieces(docs, pieces).cache()
    assert all(r.round_trip and r.n_pieces == len(r.pieces) for r in encoded.collect())
    assert {r.doc_id: r.text for r in decode_pieces(encoded, pieces).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_pieces_are_the_best_segmentation():
    from quayside.llm.pieces import Codec, Pieces

    codec = Codec(Pieces((" a", " ab", "b", "c", "bc", " "), (-1.0, -2.5, -1.2, -3.0, -1.0, -4.0), (300, 301, 302, 303, 304, 305), tuple(range(256))))
    ids, counts = codec.encode(["abc", "ab", "b"])
    assert ids.tolist() == [300, 304, 300, 302, 305, 302] and counts.tolist() == [2, 2, 2]


def test_pieces_of_merges_equal_sentencepiece():
    import sentencepiece

    from quayside.llm.pieces import Codec

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(6)
    texts = ["Tokenization of unbelievable counterexamples", " lead   and trail  ", "a\n\n  b\tc", "日本語 😀 naïve Übergrößenträger", "", "=" * 75, " " * 90 + "x"]
    texts += ["".join(rng.choice("etaoinshrdlu") for _ in range(size)) for size in (2, 5, 9, 20, 47, 48, 300, 3000) for _ in range(20)]
    ids, counts = Codec(load_pieces(path)).encode(texts)
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    stems = {"aa": "the and with thing over", "bb": "der und mit ungen schlich", "cc": "que los con mente cion"}
    rows = [(i, " ".join(rng.choice(stems[lang].split()) for _ in range(40)), lang) for i, lang in enumerate(list(stems) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = labelled_sample(docs.filter("doc_id < 30"))
    found = identify_language(docs.filter("doc_id >= 30"), model).join(docs, "doc_id")
    assert found.filter("lang != lang_pred or score <= 0 or score > 1").count() == 0
    odd = spark.createDataFrame([(1, None, "s"), (2, "12 !!", "s"), (3, "", "s")], SCHEMA)
    assert {(r.lang_pred, r.score) for r in identify_language(odd, model).collect()} == {("und", 0.0)}
    assert identify_language(odd, ()).count() == 3


def test_training_texts_are_read_beyond_their_start(spark):
    rows = [(i, "same heading " * 2000 + "own words " * 6000, "aa", i % 2) for i in range(4)] + [(9, "short text", "bb", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    sample = dict(labelled_sample(docs))
    assert sample["bb"] == "short text" and len(sample["aa"]) <= 4 * 604
    assert sample["aa"].count("own words") > sample["aa"].count("same heading") > 0
    assert {r.text for r in labelled_rows(docs, docs.select("doc_id", "toxic"), "toxic").collect()} == {rows[0][1]}


def test_corpus_without_languages_keeps_texts_with_letters(spark):
    rows = [(1, "plain words", None), (2, None, None), (3, "12 !!", None), (4, "", None), (5, "日本語", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[4]]


def test_contamination_finds_passages_only(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randrange(14, 60), 5000)) for i in range(20)]
    rows = [(i, f"{prose(rng, 80, 5000)} {items[i][1].upper() if i < 20 else ''}, {prose(rng, 9, 5000)}", "s") for i in range(40)]
    rows += [(40, None, "s"), (41, "", "s"), (42, items[3][1][: len(items[3][1]) // 3], "s")]
    found = find_contamination(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*items, (99, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(20)}


def test_surrogates_keep_identity_and_format(spark):
    rows = [
        (1, "Write to ann.b@site.example.com or +1 (207) 555-2084.", "s"),
        (2, "ann.b@site.example.com, 207-555-2084, 4204820712216867", "s"),
        (3, "Frau Anna Schmidt, Mr. John Smith, password=45ac953709720d07", "s"),
        (4, "nothing here", "s"), (5, None, "s"), (6, "", "s"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    assert (out[4], out[5], out[6]) == ("nothing here", None, "")
    entities = {i: re.findall(r"\S+@\S+\w|[\d(][\d() -]{8,}\d", out[i]) for i in (1, 2)}
    assert entities[1][0] == entities[2][0] != "ann.b@site.example.com"
    assert re.sub(r"\D", "", entities[1][1])[-10:] == re.sub(r"\D", "", entities[2][1]) != "2075552084"
    assert re.fullmatch(r"Frau \w+ \w+, Mr\. \w+ \w+, password=[0-9a-f]{16}", out[3]) and "Schmidt" not in out[3]
    assert docs.filter(F.col("text").rlike(ANY)).count() == 3


def test_surrogates_replace_long_secrets_whole(spark):
    # Made-up secrets of 300 characters; none of their last 150 may stay.
    secret = "".join(random.Random(7).choice("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789") for _ in range(300))
    before = [f"password={secret} end", *(f'{name} = "{secret}" end' for name in ("token", "secret", "api_key"))]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(before)], SCHEMA)
    for row in replace_personal_data(docs, "key").collect():
        start, end = before[row.doc_id].split(secret)
        new = row.text[len(start) : len(row.text) - len(end)]
        assert (row.text[: len(start)], row.text[len(row.text) - len(end) :], len(new)) == (start, end, 300)
        assert not any(secret[i : i + 8] in new for i in range(293))


def test_surrogates_of_many_entities_are_distinct(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Mr. "), F.initcap(F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")), F.lit("son")).alias("text"))
    assert replace_personal_data(docs, "key").select("text").distinct().count() == 3000


def test_top_matches_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.3, (300, 8))
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.1] * 7 + [None]), (902, [float("nan")] * 8)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 300, 25):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    found = top_matches(docs, docs.filter("vec_id % 25 = 0"), 5)
    assert sorted(map(tuple, found.collect())) == expected


def test_top_matches_count_repeated_rows_once(spark):
    rows = [(i, [1.0 - i / 100, 0.5]) for i in range(10)]
    docs = spark.createDataFrame(rows + [rows[1]] * 8 + [rows[0]] * 2, "vec_id long, embedding array<double>")
    found = top_matches(docs, docs.filter("vec_id = 0"), 5).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(i, i) for i in range(1, 6)]


def test_top_matches_over_several_blocks_and_groups(spark, monkeypatch):
    monkeypatch.setattr(bitslices, "ROWS_PER_BLOCK", 70)
    monkeypatch.setattr(bitslices, "QUERIES_PER_GROUP", 5)
    vectors = np.random.default_rng(5).integers(-900, 900, (200, 6)) / 256
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, [1.0, 2.0])], "vec_id long, embedding array<double>")
    whole, expected = np.rint(vectors * 256).astype(int), []
    for q in range(0, 200, 20):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:3]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_matches(docs, docs.filter("vec_id % 20 = 0"), 3).collect())) == expected
    assert top_matches(docs.limit(0), docs, 3).count() == top_matches(docs, docs.limit(0), 3).count() == 0


def test_token_totals_follow_changes_once(spark, tmp_path):
    folder, schema = str(tmp_path / "totals"), "doc_id long, source string, lang string, version string, n_tokens long"
    token_totals.create_totals(spark, folder)

    def apply(batch, *rows):
        return token_totals.apply_batch(spark, folder, batch, spark.createDataFrame(rows, schema))

    assert apply("a", (1, "s", "en", "v1", 10), (2, "s", "en", "v1", 5), (3, None, None, "v1", 7), (3, None, None, "v1", 7))
    assert apply("b", (1, "t", "en", "v1", 12), (2, "s", "en", "v1", None), (4, "s", "en", "v2", 1))
    assert not apply("a", (1, "s", "en", "v1", 10))
    totals = {tuple(r) for r in token_totals.read_totals(spark, folder).collect()}
    assert totals == {("t", "en", "v1", 1, 12), (None, None, "v1", 1, 7), ("s", "en", "v2", 1, 1)}


def test_token_totals_count_every_row_without_id(spark, tmp_path):
    folder, schema = str(tmp_path / "totals"), "doc_id long, source string, lang string, version string, n_tokens long"
    token_totals.create_totals(spark, folder)
    for batch, rows in (("a", [(None, "s", "en", "v1", 10), (None, "s", "en", "v1", 10), (None, "t", "en", "v1", 5), (1, "s", "en", "v1", 1)]), ("b", [(None, "s", "en", "v1", 4)])):
        token_totals.apply_batch(spark, folder, batch, spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in token_totals.read_totals(spark, folder).collect()} == {("s", "en", "v1", 4, 25), ("t", "en", "v1", 1, 5)}


def test_site_quality_shrinks_small_sites(spark):
    rows = [(i, "good", "p", 0.9) for i in range(60)] + [(100 + i, "bad", "p", 0.1) for i in range(60)] + [(300, "new", "p", 0.1), (301, None, None, 0.9)]
    found = {r.doc_id: r for r in site_quality(spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double")).collect()}
    assert len(found) == 122 and found[0].keep and not found[100].keep
    assert found[100].host_posterior < found[300].host_posterior < found[0].host_posterior
    assert site_quality(spark.createDataFrame([], "doc_id long, host string, path string, evidence double")).count() == 0


def test_text_evidence_separates_labels(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 50) if i % 2 else prose(rng, 50).upper().replace(" ", "!! "), i % 2) for i in range(200)] + [(200, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = fit_evidence(docs.filter("doc_id < 100"))
    found = document_evidence(docs, weights).join(docs, "doc_id").filter("doc_id between 100 and 199")
    assert found.filter("(evidence > 0.5) = (quality = 1)").count() == 100


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 60) + (" nasty, " if i % 2 else " ") + prose(rng, 30), i % 2) for i in range(600)] + [(600, None, 0), (601, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.filter("doc_id < 400"), ())
    found = score_toxicity(docs, model, ()).join(docs, "doc_id")
    assert found.filter("score < 0 or score > 1 or score is null").count() == 0
    assert found.filter("doc_id between 400 and 599 and predicted = toxic").count() >= 190


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    items = spark.createDataFrame([], "item_id long, text string")
    results = [link_similar(docs), remove_repeats(docs), replace_personal_data(docs, "k"), find_contamination(docs, items), encode_pieces(docs, pieces)]
    assert [r.count() for r in results] == [0] * 5


def test_first_rows_of_each_group_with_repeats_and_nulls(spark):
    rows = [(g, v % 70) for g in ("a", "b", None) for v in range(100)]
    found = first_per_group(spark.createDataFrame(rows, "g string, v int"), "g", ["v"], 5, parts=7).collect()
    for g in ("a", "b", None):
        assert sorted((r.n, r.v) for r in found if r.g == g) == [(1, 0), (2, 0), (3, 1), (4, 1), (5, 2)]
