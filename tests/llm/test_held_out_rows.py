"""Models and searches against rows they have not seen.  All texts are made up for the tests."""

import random
from zlib import crc32

from quayside.llm import queries
from quayside.llm.contamination import find_contamination
from quayside.llm.language import identify_language, labelled_sample
from quayside.llm.quality import site_quality

#: First letter and number of letters of nine alphabets: six small ones and three sets of ideographs.
ALPHABETS = {"la": (97, 26), "el": (945, 25), "ru": (1072, 32), "he": (1488, 27), "hi": (2325, 37), "ka": (4304, 33), "x1": (0x4E00, 500), "x2": (0x5E00, 500), "x3": (0x6E00, 500)}


def vocabulary(rng, first, letters, size=300):
    return ["".join(chr(first + rng.randrange(letters)) for _ in range(rng.randrange(2, 8))) for _ in range(size)]


def test_languages_of_many_scripts(spark):
    rng, rows = random.Random(3), []
    for lang, alphabet in ALPHABETS.items():
        known = vocabulary(rng, *alphabet)
        rows += [(len(rows) + i, " ".join(rng.choices(known, k=40 if i < 40 else 4)), lang, i < 40) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, training boolean")
    found = identify_language(docs.filter("not training"), labelled_sample(docs.filter("training")), carry=["lang"])
    right = found.filter("lang = lang_pred").count()
    assert right >= 0.98 * 60 * len(ALPHABETS)


def test_altered_passages_match_brute_force(spark):
    rng = random.Random(4)
    items = [(i, [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(30, 90))]) for i in range(40)]
    docs, expected = [], set()
    for number in range(120):
        passage = list(items[number % 40][1])
        for place in rng.sample(range(len(passage)), number // 40):
            passage[place] = "other"
        words = [f"w{rng.randrange(3000)}" for _ in range(30)] + passage + [f"w{rng.randrange(3000)}" for _ in range(30)]
        docs.append((number, " ".join(words)))
        for item, content in items:
            whole = {tuple(content[i : i + 5]) for i in range(len(content) - 4)}
            for start in range(len(words) - len(content) + 1):
                window = {tuple(words[i : i + 5]) for i in range(start, start + len(content) - 4)}
                if len(whole & window) >= 0.8 * len(whole | window):
                    expected.add((number, item))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found <= expected and len(found) >= 0.9 * len(expected) and len(expected) > 60


def test_labels_of_held_out_rows_are_never_learned(spark, tmp_path):
    rng, docs, labels = random.Random(5), [], []
    stems = {"aa": ["the", "and", "with", "thing"], "bb": ["der", "und", "mit", "ungen"]}
    for i in range(800):
        lang, toxic, code = ("aa", "bb")[i % 2], rng.randrange(2), crc32(str(i).encode())
        text = " ".join([*rng.choices(stems[lang], k=30), "nasty" if toxic else "kind", *rng.choices(stems[lang], k=9)])
        docs.append((i, text, "wrong" if code % 4 == 2 else lang))
        labels.append((i, 1 - toxic if code % 5 == 0 else toxic))
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.document_languages(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.held_out, r.lang_pred) for r in found} == {(i, crc32(str(i).encode()) % 4 == 2, ("aa", "bb")[i % 2]) for i in range(800)}
    scored = queries.document_toxicity(spark, str(tmp_path)).collect()
    assert len(scored) == 800 and all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    assert sum(r.predicted == int("nasty" in docs[r.doc_id][1]) for r in scored if r.held_out) >= 0.95 * sum(r.held_out for r in scored)


def test_toxicity_learns_from_every_labelled_text(spark, tmp_path):
    # Each of a thousand rude words is in a dozen texts only.
    rows = spark.range(24000).selectExpr(
        "id as doc_id", "concat('the thing ', if(id % 2 = 0, 'rude', 'kind'), id div 2 % 1000, ' and with ', id) as text", "'aa' as lang", "int(id % 2 = 0) as toxic"
    )
    rows.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    rows.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.document_toxicity(spark, str(tmp_path)).filter("held_out")
    assert found.filter("predicted = int(doc_id % 2 = 0)").count() >= 0.95 * found.count() > 4000


def test_site_is_judged_by_its_other_documents(spark):
    rows = [(1, "a", "p", 0.9), (2, "b", "p", 0.2), (3, "b", "p", 0.2), (4, "b", "p", 0.2), (5, None, None, 0.5)]
    found = {r.doc_id: r for r in site_quality(spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double")).collect()}
    assert abs(found[1].path_posterior - 0.4) < 1e-9 and abs(found[5].host_posterior - 0.4) < 1e-9
    assert found[2].path_posterior == found[3].path_posterior < 0.4
