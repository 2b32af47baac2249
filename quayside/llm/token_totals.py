"""Token totals by source, language and tokenizer version, kept current by signed changes.

The folder holds signed entries per document, their sums per group for each batch, and
a list of committed batches.  A batch becomes visible with its record in that list,
written last: a stopped batch leaves nothing visible and is simply applied again, and a
committed one is skipped.  One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "version"]
_ENTRY = "doc_id long, source string, lang string, version string, documents long, n_tokens long, batch string"
_DELTA = "source string, lang string, version string, documents long, n_tokens long, batch string"


def _committed(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """Rows of the batches whose commit record exists."""
    commits = spark.read.schema("batch string").parquet(f"{folder}/commits").distinct()
    return spark.read.schema(schema).parquet(f"{folder}/{table}").join(commits, "batch", "left_semi")


def create_totals(spark: SparkSession, folder: str) -> None:
    """Write the empty tables where there are none yet."""
    for path, schema in ((f"{folder}/entries/batch=", _ENTRY), (f"{folder}/deltas/batch=", _DELTA), (f"{folder}/commits", "batch string")):
        rows = spark.createDataFrame([], schema)
        rows = rows.drop("batch") if path.endswith("=") else rows
        rows.write.mode("ignore").parquet(path + "0" * path.endswith("="))


def apply_batch(spark: SparkSession, folder: str, batch: str, changes: DataFrame) -> bool:
    """Apply inserted, revised and deleted documents once; False if ``batch`` was applied before.

    ``changes`` has doc_id, source, lang, version and n_tokens; a null ``n_tokens``
    deletes the document.  A known document first loses its old count, so a revision
    may also move it to another group.  Of several rows for one document and version
    the one with the most tokens counts.  Each row without an id is a document of its
    own, which later changes cannot name.  Null sources and languages are values like
    any other.  ``batch`` names the change set, "0" being reserved.
    """
    if spark.read.schema("batch string").parquet(f"{folder}/commits").filter(F.col("batch") == batch).head(1):
        return False
    row = F.struct("n_tokens", "source", "lang")
    changes = changes.withColumn("doc_id", F.col("doc_id").cast("long"))
    named, unnamed = changes.filter("doc_id is not null"), changes.filter("doc_id is null")
    new = named.groupBy("doc_id", "version").agg(F.max(row).alias("row")).unionByName(unnamed.select("doc_id", "version", row.alias("row")))
    new = new.select("doc_id", "row.source", "row.lang", "version", F.lit(1).cast("long").alias("documents"), "row.n_tokens")
    old = (
        _committed(spark, folder, "entries", _ENTRY)
        .filter("doc_id is not null")
        .groupBy("doc_id", *GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("n_tokens").alias("n_tokens"))
        .filter("documents > 0")
    )
    touched = named.select(F.col("doc_id").alias("id"), F.col("version").alias("of")).distinct()
    old = old.join(touched, (F.col("doc_id") == F.col("id")) & F.col("version").eqNullSafe(F.col("of")), "left_semi")
    lost = old.select("doc_id", *GROUP, (-F.col("documents")).alias("documents"), (-F.col("n_tokens")).alias("n_tokens"))
    entries = f"{folder}/entries/batch={batch}"
    new.filter("n_tokens is not null").unionByName(lost).write.mode("overwrite").parquet(entries)
    sums = spark.read.parquet(entries).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("n_tokens").alias("n_tokens"))
    sums.write.mode("overwrite").parquet(f"{folder}/deltas/batch={batch}")
    spark.range(1).select(F.lit(batch).alias("batch")).write.mode("append").parquet(f"{folder}/commits")
    return True


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals: (source, lang, version, documents, n_tokens), groups without documents left out."""
    deltas = _committed(spark, folder, "deltas", _DELTA)
    sums = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("n_tokens").alias("n_tokens"))
    return sums.filter("documents > 0")
