"""Keep a curated order table current by merging batches of raw orders on order id.

Each batch is reduced to distinct rows.  A batch that holds two different rows for one
order id is rejected: it is written aside for review and changes nothing.  Otherwise its
rows replace those with the same ids and add the new ones.

Written data never changes.  A merge writes the batch's rows to a new folder and then
adds one line to the table's log, which makes them visible.  A merge that stops
before that line leaves the table as it was, and the next attempt starts afresh.  The log
also names the batches by content, so one that arrives again is skipped.  Readers take the
newest row of each order; ``compact`` stores that state as the new start of the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.quality import key_conflicts
from quayside.plans.outputs import job_folder
from quayside.sources.curated import require_exists
from quayside.sources.tables import WEB_ORDERS
from quayside.streaming.sources import stream_table

ORDER_COLUMNS = tuple(WEB_ORDERS.fieldNames())
LOG_SCHEMA = "version long, content string, folder string, whole boolean"


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """The merges of a table: version, content of the batch, its folder, and whether it holds the whole table."""
    try:
        require_exists(spark, f"{table}/log")
    except FileNotFoundError:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{table}/log")


def _add_to_log(spark: SparkSession, table: str, version: int, content: str | None, folder: str, whole: bool) -> None:
    """Publish a written folder; one line is one file, which appears as a whole or not at all."""
    line = spark.createDataFrame([(version, content, folder, whole)], LOG_SCHEMA)
    line.coalesce(1).write.mode("append").parquet(f"{table}/log")


def _next_version(log: DataFrame) -> int:
    return (log.agg(F.max("version")).first()[0] or 0) + 1


def batch_content(rows: DataFrame) -> str:
    """A fingerprint of distinct rows that does not depend on their order."""
    hashes = [F.xxhash64(F.lit(seed), *rows.columns, *(F.col(c).isNull() for c in rows.columns)) for seed in (1, 2)]
    sums = [F.sum(h.cast("decimal(38,0)")).cast("string") for h in hashes]
    return rows.agg(F.concat_ws("/", F.count(F.lit(1)).cast("string"), *sums)).first()[0]


def merge_batch(batch: DataFrame, epoch_id: int, table: str, rejected: str) -> bool:
    """Merge one batch into the curated table; returns False when it was rejected.

    A table has one writer at a time.
    """
    spark = batch.sparkSession
    rows = batch.select(*ORDER_COLUMNS).distinct().checkpoint(eager=True)
    if rows.isEmpty():
        return True
    conflicts = key_conflicts(rows, "order_id")
    if not conflicts.isEmpty():
        conflicts.write.mode("overwrite").parquet(f"{rejected}/epoch={epoch_id}")
        return False
    log, content = read_log(spark, table), batch_content(rows)
    if not log.filter(F.col("content") == content).isEmpty():
        return True
    version, folder = _next_version(log), f"rows/{uuid.uuid4().hex}"
    rows.withColumn("version", F.lit(version).cast("long")).write.parquet(f"{table}/{folder}")
    _add_to_log(spark, table, version, content, folder, whole=False)
    return True


def _live_folders(spark: SparkSession, table: str) -> list[str]:
    """The folders that hold the table: one per merge since it was last compacted."""
    log = read_log(spark, table)
    start = log.filter("whole").agg(F.max("version")).first()[0] or 0
    return [f"{table}/{r.folder}" for r in log.filter(F.col("version") >= start).collect()]


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    """The newest row of every order."""
    live = _live_folders(spark, table)
    if not live:
        return spark.createDataFrame([], WEB_ORDERS)
    rows = spark.read.parquet(*live)
    if len(live) == 1:
        return rows.select(*ORDER_COLUMNS)
    newest = rows.groupBy("order_id").agg(F.max_by(F.struct(*ORDER_COLUMNS), "version").alias("row"))
    return newest.select("row.*")


def compact(spark: SparkSession, table: str) -> None:
    """Store the newest rows as one folder, which readers start from."""
    if len(_live_folders(spark, table)) < 2:
        return
    version, folder = _next_version(read_log(spark, table)), f"rows/{uuid.uuid4().hex}"
    state = read_curated(spark, table).withColumn("version", F.lit(version).cast("long"))
    state.write.parquet(f"{table}/{folder}")
    _add_to_log(spark, table, version, None, folder, whole=True)


def start_upsert(
    spark: SparkSession,
    root: str,
    table: str,
    rejected: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream ``web_orders`` files into the curated table, one merge per micro-batch."""
    source = stream_table(spark, root, "web_orders", max_files_per_trigger)
    writer = (
        source.writeStream.foreachBatch(lambda df, epoch: merge_batch(df, epoch, table, rejected))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def web_orders_upsert(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Merge every available batch of ``web_orders`` and return the curated table."""
    folder = output or f"{job_folder(spark, 'streams', root)}/web_orders_upsert"
    query = start_upsert(spark, root, f"{folder}/curated", f"{folder}/rejected", f"{folder}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    compact(spark, f"{folder}/curated")
    return read_curated(spark, f"{folder}/curated")
