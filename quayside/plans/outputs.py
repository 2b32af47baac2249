"""Writing named tables and reading them back."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.sources.storage import shared_folder

# CSV options: a header, quotes doubled inside quoted values, text kept as is, null empty.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """Default output folder of a job over the tables in ``root`` (one per input root)."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return shared_folder(spark, job, tag)


TableSource = DataFrame | Callable[[], DataFrame]

# Independent tables are written as concurrent Spark jobs: small jobs then overlap
# instead of leaving executor slots idle between them.
DEFAULT_PARALLEL_WRITES = 4


def _run_all(tasks: list[Callable[[], None]], parallel: int) -> None:
    if parallel <= 1 or len(tasks) <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def _resolve(source: TableSource) -> DataFrame:
    return source() if callable(source) else source


def write_tables(
    tables: dict[str, TableSource],
    folder: str,
    parallel: int = DEFAULT_PARALLEL_WRITES,
    partition_by: dict[str, list[str]] | None = None,
    measure: dict[str, dict[str, Column]] | None = None,
) -> dict[str, dict[str, object]]:
    """Write each table as Parquet under ``folder/<name>``, replacing earlier versions.

    A table may be given as a callable that builds it (for tables whose construction
    runs a Spark action); it is called inside its writer thread.

    ``measure`` names aggregates to take of a table.  They are observed while its rows are
    written, so they need no further scan, and returned per table.  Each task that writes
    counts once, however often it is retried.
    """
    partition_by, measure = partition_by or {}, measure or {}
    figures: dict[str, dict[str, object]] = {}

    def task(name: str, source: TableSource) -> Callable[[], None]:
        def run() -> None:
            table, seen = _resolve(source), Observation()
            if name in measure:
                table = table.observe(seen, *[c.alias(n) for n, c in measure[name].items()])
            writer = table.write.mode("overwrite")
            if name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(f"{folder}/{name}")
            if name in measure:
                figures[name] = seen.get

        return run

    _run_all([task(n, s) for n, s in tables.items()], parallel)
    return figures


def write_csv_tables(tables: dict[str, TableSource], folder: str, parallel: int = DEFAULT_PARALLEL_WRITES) -> None:
    """Write each table as a headed CSV folder under ``folder/<name>``, replacing it."""

    def task(name: str, source: TableSource) -> Callable[[], None]:
        return lambda: _resolve(source).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder}/{name}")

    _run_all([task(n, s) for n, s in tables.items()], parallel)


def read_back_counts(spark: SparkSession, folder: str, names: list[str], fmt: str = "parquet") -> DataFrame:
    """One row per written table: its name and the rows read back from storage."""
    frames = []
    for name in names:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.options(**CSV_OPTIONS).option("multiLine", "true")
        df = reader.load(f"{folder}/{name}")
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
