"""Provenance: a content hash per source file, computed by Spark executors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files up to this size fit into one value of a Spark row.
WHOLE_FILE_BYTES = 2_000_000_000
PIECE_BYTES = 8 * 1024 * 1024


def _hash_in_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each file of a (path, length) batch, holding one piece of it at a time."""
    for batch in batches:
        hashes = []
        for path in batch["path"]:
            if path.startswith("file:"):
                system, name = fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
            else:
                system, name = fs.FileSystem.from_uri(path)
            digest = hashlib.sha256()
            with system.open_input_stream(name) as stream:
                while piece := stream.read(PIECE_BYTES):
                    digest.update(piece)
            hashes.append(digest.hexdigest())
        yield batch.assign(sha256=hashes)


def file_manifest(
    spark: SparkSession,
    path: str,
    source: str | None = None,
    license: str | None = None,
    version: str | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """One row per file under ``path``: relative name, size and SHA-256 of its bytes.

    Hashing runs on the executors.  Files of up to ``whole_file_bytes`` are read with the
    ``binaryFile`` source; larger ones, which no row could hold, are read piece by piece
    through Arrow's file systems, one task per file.  Empty files have no row, as Spark's
    readers pass over them.
    """
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    small = stored.filter(F.col("length") <= whole_file_bytes).select("path", "length", F.sha2("content", 256).alias("sha256"))
    large = stored.filter(F.col("length") > whole_file_bytes).select("path", "length").repartition("path")
    files = small.unionByName(large.mapInPandas(_hash_in_pieces, "path string, length long, sha256 string"))
    base = path.rstrip("/")
    uri = F.col("path")
    # The file path relative to the table root; a single-file table gives its own name.
    relative = F.when(
        F.locate(base + "/", uri) > 0, F.substring_index(uri, base + "/", -1)
    ).otherwise(F.substring_index(uri, "/", -1))
    return files.select(
        relative.alias("file"),
        F.col("length").cast("bigint").alias("bytes"),
        "sha256",
        F.lit(source).cast("string").alias("source"),
        F.lit(license).cast("string").alias("license"),
        F.lit(version).cast("string").alias("version"),
    )
