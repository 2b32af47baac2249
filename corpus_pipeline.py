"""Prepares a document table for training: from raw documents to token ids in five stages.

Every stage takes (spark, docs, root), where ``root`` holds the shared tables, and works
on all rows that the stage before it kept.  All but the last return the columns of
``docs``.  Rows with null texts go with the first stage; an empty table passes through.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.contamination import find_contamination
from quayside.llm.language import UNDETERMINED, identify_language, labelled_sample
from quayside.llm.pieces import encode_pieces, load_pieces
from quayside.llm.queries import table, tokenizer_file
from quayside.llm.shingle_join import link_similar
from quayside.llm.surrogates import replace_personal_data
from quayside.sources.storage import checkpoint_root, shared_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a recognisable language and set ``lang`` to the recognised one.

    If no document names its language, there is nothing to learn from: every text with a
    letter stays, and ``lang`` as it is.
    """
    sample = labelled_sample(docs)
    if not sample:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # The columns travel as one struct, so that none can clash with a result column.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    found = identify_language(rows, sample, carry=["row"]).filter(F.col("lang_pred") != UNDETERMINED)
    return found.select(*(F.col("lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text of an id that several rows share, or that is null."""
    shared = docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("shared_id")).checkpoint()
    if shared.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(shared["shared_id"])
    once = docs.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(shared, same, "left_anti").union(once)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies share 80 % of their five-word shingles or more.  Of equal rows, which share
    their id, one stays.
    """
    checkpoint_root(spark)
    docs = _without_repeated_rows(docs)
    copies = link_similar(docs, 5, 80).filter("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_contamination(docs, table(spark, root, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by surrogates and update the text length."""
    safe = replace_personal_data(docs, "quayside")
    return safe.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else safe


def encode_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every remaining document, with its language and source."""
    return encode_pieces(docs, load_pieces(tokenizer_file()), carry=["lang", "source"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("personal data", hide_personal_data),
    ("tokens", encode_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents, each result being written and read again."""
    docs = table(spark, root, "documents")
    folder = shared_folder(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
