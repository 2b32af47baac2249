"""Repeated rows, rows without an id and repeated benchmark items.  All texts are made up for the tests."""

import random

import corpus_pipeline
from quayside.llm.contamination import find_contamination
from quayside.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def rows(spark, *pairs):
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in pairs], SCHEMA)


def test_first_of_several_equal_rows_keeps_its_text(spark):
    a, b = prose(1, 60), prose(2, 60)
    found = remove_repeats(rows(spark, (5, a), (5, a), (None, b), (None, b), (7, b)), 100).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == [(0, ""), (0, b), (5, ""), (5, a), (7, "")]


def test_one_of_several_equal_rows_stays_in_the_corpus(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    kept = corpus_pipeline.keep_one_of_similar(spark, rows(spark, (5, a), (5, a), (None, b), (None, b), (7, c), (8, c)), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, b), (5, a), (7, c)] and kept.columns[0] == "doc_id"


def test_repeated_items_find_altered_passages(spark):
    item = prose(4, 60)
    changed = " ".join([*item.split()[:30], "other", *item.split()[31:]])
    docs = rows(spark, (1, f"{prose(5, 50)} {changed} {prose(6, 50)}"), (2, prose(7, 160)))
    for copies in (1, 3):
        items = spark.createDataFrame([(i, item) for i in range(copies)], "item_id long, text string")
        assert {r.doc_id for r in find_contamination(docs, items).collect()} == {1}


def test_whole_pipeline_keeps_each_clean_text_once(spark, tmp_path):
    texts = {i: prose(100 + i, 80) for i in range(30)}
    item = prose(99, 40)
    extra = [(40, texts[3]), (41, f"{prose(98, 30)} {item}"), (42, "password=******** and mail to jo.doe@firm.test " + prose(97, 40)), (43, "1 2 3"), (43, "1 2 3")]
    rows(spark, *texts.items(), *extra).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    hidden = next(r.text for r in docs.collect() if r.doc_id == 42)
    assert "password=********" in hidden and "jo.doe" not in hidden
    assert sorted(r[0] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [*range(30), 42]
