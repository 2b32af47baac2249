"""The text jobs over the shared tables; each takes (spark, root) and returns its result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bitslices import top_matches
from quayside.llm.contamination import find_contamination
from quayside.llm.fill_in_middle import move_middles, restored
from quayside.llm.language import identify_language, labelled_sample
from quayside.llm.pieces import count_pieces, encode_pieces, load_pieces
from quayside.llm.quality import document_evidence, fit_evidence, site_quality
from quayside.llm.repeated_lines import drop_common_lines
from quayside.llm.repeats import remove_repeats
from quayside.llm.resampling import resample
from quayside.llm.shingle_join import link_similar
from quayside.llm.surrogates import replace_personal_data
from quayside.llm.token_totals import apply_batch, create_totals, read_totals
from quayside.llm.toxicity import fit_toxicity, labelled_rows, score_toxicity
from quayside.sources.storage import checkpoint_root, shared_folder

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the input folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = PIECE_MODEL, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept from training: crc32 of its id modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    sample = labelled_sample(docs.filter(~held_out(4, 2)))
    found = identify_language(docs, sample)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "bits_per_symbol")


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, with the check that they decode to its text."""
    return encode_pieces(table(spark, root, "documents"), load_pieces(model or tokenizer_file()))


def document_token_totals(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token totals by source, language and tokenizer version after loading every document as one batch."""
    path = model or tokenizer_file()
    docs = table(spark, root, "documents")
    counts = count_pieces(docs, load_pieces(path), carry=["source", "lang"])
    folder = shared_folder(spark, "token-totals", uuid.uuid4().hex)
    create_totals(spark, folder)
    apply_batch(spark, folder, "load", counts.withColumn("version", F.lit(os.path.basename(path))).checkpoint())
    return read_totals(spark, folder)


def document_quality(spark: SparkSession, root: str, rows_per_label: int = 1500) -> DataFrame:
    """Quality of every document from its text, its source and its language section of that source."""
    docs = table(spark, root, "documents")
    weights = fit_evidence(labelled_rows(docs, table(spark, root, "labels"), "quality", rows_per_label))
    evidence = document_evidence(docs, weights, carry=["source", "lang"])
    checkpoint_root(spark)
    evidence = evidence.select("doc_id", "evidence", F.col("source").alias("host"), F.col("lang").alias("path")).checkpoint()
    return site_quality(evidence)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from every label outside the held-out fifth."""
    docs = table(spark, root, "documents")
    train = docs.filter(~held_out(5, 0))
    languages = labelled_sample(train)
    model = fit_toxicity(train, languages, table(spark, root, "labels").filter(~held_out(5, 0)))
    return score_toxicity(docs, model, languages).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def embedding_neighbours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The best matches of every fiftieth embedding among all others, by integer inner product."""
    vectors = table(spark, root, "embeddings")
    return top_matches(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the place."""
    return find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def documents_with_surrogates(spark: SparkSession, root: str, key: str = "quayside") -> DataFrame:
    """Every document with its personal data and secrets replaced by keyed surrogates."""
    return replace_personal_data(table(spark, root, "documents"), key)


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return link_similar(table(spark, root, "documents"), 4, 85)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats 100 bytes of an earlier place, and the hash of what is left."""
    return remove_repeats(table(spark, root, "documents"), 100).drop("kept")


def documents_with_moved_middles(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, with the hashes of it and of the text rebuilt from it."""
    moved = move_middles(table(spark, root, "documents"))
    hashes = {"output_sha256": F.col("output"), "restored_sha256": restored(F.col("output"), F.col("form"))}
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *[F.sha2(c, 256).alias(n) for n, c in hashes.items()])


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words come closer to those of the benchmark."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document ten documents share, and the hash of the text without them."""
    return drop_common_lines(table(spark, root, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
