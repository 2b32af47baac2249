"""Whole jobs and streams: gates, reruns, restarts and batch boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.plans import shipping
from quayside.sources.tables import SchemaChangedError
from quayside.streaming import upsert
from quayside.streaming.upsert import compact, merge_batch, read_curated, start_upsert


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_shipping_run_gates_write_nothing(spark, data_dir, tmp_path):
    root = tmp_path / "in"
    lines = spark.read.parquet(f"{data_dir}/sf0.001/shipment_lines.parquet")
    first = lines.select("order_id").orderBy("order_id").first().order_id
    # Made-up defect for the test: one item of an order gets a different market.
    one_item = lines.filter(F.col("order_id") == first).limit(1).withColumn("market", F.lit("Elsewhere"))
    one_item = one_item.withColumn("order_item_id", F.lit(-1).cast("long"))
    lines.unionByName(one_item).write.parquet(str(root / "shipment_lines.parquet"))
    with pytest.raises(shipping.ExtractGateError):
        shipping.shipping_reliability_run(spark, str(root), output=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_shipping_run_writes_and_reruns(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "out")
    first = sorted(shipping.shipping_reliability_run(spark, root, output=out).collect())
    again = shipping.shipping_reliability_run(spark, root, output=out)
    assert sorted(again.collect()) == first
    assert _same(again, shipping.load_orders(spark, root))
    assert spark.read.parquet(f"{out}/late_rate_by_market").count() == 5
    reloaded = shipping.read_curated_orders(spark, f"{out}/orders_clean")
    assert [f.dataType.typeName() for f in reloaded.schema.fields][9:12] == ["timestamp_ntz", "timestamp_ntz", "date"]
    with pytest.raises(FileNotFoundError):
        shipping.read_curated_orders(spark, str(tmp_path / "missing"))


def test_csv_export_reads_back_whole(spark, data_dir, tmp_path):
    counts = {r.table_name: r.rows for r in shipping.shipping_tables_export(spark, f"{data_dir}/sf0.001", output=str(tmp_path)).collect()}
    orders = shipping.load_orders(spark, f"{data_dir}/sf0.001").count()
    assert counts["orders_clean"] == orders
    assert counts["items_clean"] == spark.read.parquet(f"{data_dir}/sf0.001/shipment_lines.parquet").count()


def _split(spark, source, folder, parts, duplicate_last=False):
    """Write a table as several files (made-up arrival batches for the test)."""
    df = spark.read.parquet(source).withColumn("_part", F.pmod(F.xxhash64(*spark.read.parquet(source).columns), F.lit(parts)))
    for i in range(parts):
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch{i}")
    if duplicate_last:
        df.filter(F.col("_part") == parts - 1).drop("_part").coalesce(1).write.parquet(f"{folder}/redelivered")


def test_upsert_merges_batches_and_rejects_conflicts(spark, tmp_path):
    base = tmp_path / "in" / "web_orders.parquet"
    schema = "order_id long, customer_id long, order_date timestamp_ntz, status string"
    d = dt.datetime(2025, 1, 1)
    batches = [
        [(1, 10, d, "pending"), (2, 11, d, "completed"), (2, 11, d, "completed")],
        [(1, 10, d, "completed"), (3, 12, d, None)],
        [(4, 13, d, "completed"), (4, 13, d, "cancelled")],  # conflicting: rejected
    ]
    table, rejected, ck = str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "ck")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/b{i}")
        start_upsert(spark, str(tmp_path / "in"), table, rejected, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in read_curated(spark, table).collect())
    assert got == [(1, 10, d, "completed"), (2, 11, d, "completed"), (3, 12, d, None)]
    assert spark.read.parquet(rejected).select("order_id").distinct().collect()[0].order_id == 4
    # The first batch arrives again after the second one replaced its order 1.
    spark.createDataFrame(batches[0], schema).coalesce(1).write.parquet(f"{base}/b0_again")
    start_upsert(spark, str(tmp_path / "in"), table, rejected, ck, max_files_per_trigger=1).awaitTermination()
    assert sorted(tuple(r) for r in read_curated(spark, table).collect()) == got
    compact(spark, table)
    assert sorted(tuple(r) for r in read_curated(spark, table).collect()) == got
    assert merge_batch(spark.createDataFrame(batches[0], schema), 9, table, rejected)  # still known after compaction
    assert sorted(tuple(r) for r in read_curated(spark, table).collect()) == got
    assert merge_batch(spark.createDataFrame([(1, 10, d, "returned")], schema), 10, table, rejected)
    assert sorted(r.status or "" for r in read_curated(spark, table).collect()) == ["", "completed", "returned"]


def test_upsert_stopped_during_a_merge_loses_nothing(spark, tmp_path, monkeypatch):
    schema = "order_id long, customer_id long, order_date timestamp_ntz, status string"
    d = dt.datetime(2025, 1, 1)
    first = spark.createDataFrame([(i, 10, d, "pending") for i in range(50)], schema)
    second = spark.createDataFrame([(i, 10, d, "completed") for i in range(40, 60)], schema)
    table, rejected = str(tmp_path / "t"), str(tmp_path / "r")
    assert read_curated(spark, table).count() == 0
    merge_batch(first, 0, table, rejected)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(upsert, "_add_to_log", stop)
        merge_batch(second, 1, table, rejected)
    assert _same(read_curated(spark, table), first)
    merge_batch(second, 1, table, rejected)
    got = {r.order_id: r.status for r in read_curated(spark, table).collect()}
    assert got == {i: "pending" if i < 40 else "completed" for i in range(60)}


@pytest.mark.parametrize("change", ["missing", "added", "retyped"])
def test_changed_extract_stops_the_shipping_run(spark, data_dir, tmp_path, change):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/shipment_lines.parquet")
    changed = {
        "missing": lines.drop("market"),
        "added": lines.withColumn("market_group", F.lit("x")),
        "retyped": lines.withColumn("order_item_quantity", F.col("order_item_quantity").cast("string")),
    }[change]
    changed.write.parquet(str(tmp_path / "shipment_lines.parquet"))
    root, out = str(tmp_path), tmp_path / "out"
    with pytest.raises(shipping.ExtractGateError, match="market|order_item_quantity"):
        shipping.shipping_reliability_run(spark, root, output=str(out))
    assert not out.exists()
    contract = shipping.shipping_source_contract(spark, root).first()
    assert (contract.columns, contract.passed) == {"missing": (52, False), "added": (54, False), "retyped": (53, True)}[change]
    assert {r.source_field for r in shipping.field_disposition(spark, root).collect()} == set(changed.columns)
    if change == "added":
        assert shipping.late_rate_by_market(spark, root).count() == 5
    else:
        with pytest.raises(SchemaChangedError):
            shipping.late_rate_by_market(spark, root)


def test_interactive_queries_on_reloaded_orders(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "out")
    shipping.shipping_reliability_run(spark, root, output=out)
    cached = shipping.read_curated_orders(spark, f"{out}/orders_clean")
    args = dict(markets=["Europe", "Africa"], month_range=("2023-01-01", "2023-12-01"))
    from_raw = shipping.filtered_late_rates(spark, root, **args)
    from_cache = shipping.filtered_late_rates(spark, root, orders=cached, **args)
    assert _same(from_raw, from_cache)
    plan = from_cache._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryTableScan" in plan
    cached.unpersist()


def test_written_orders_prune_month_partitions(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    shipping.shipping_reliability_run(spark, f"{data_dir}/sf0.001", output=out)
    orders = shipping.read_curated_orders(spark, f"{out}/orders_clean", cache=False)
    selected = orders.filter((F.col("order_month") >= "2023-01-01") & (F.col("order_month") <= "2023-03-01"))
    plan = selected._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert {r.order_month.month for r in selected.select("order_month").distinct().collect()} <= {1, 2, 3}
