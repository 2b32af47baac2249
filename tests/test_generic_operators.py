import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from quayside.functions.formats import currency_label, month_label, percent_label, points_label, round_money
from quayside.operators.joins import CardinalityError, checked_join, keep_existing, lookup, mark_exists
from quayside.operators.quality import check_rules, convention_checks, reconcile
from quayside.operators.shipping import coerce_types
from quayside.sources.csv import read_csv_tables, read_export_csv, snake_case
from tests.helpers import orders_from_cells


def test_read_export_csv_latin1(spark, tmp_path):
    # Made-up export for the test: Latin-1 text, a quoted comma, an NA token.
    text = 'Order Id,Customer City,Days for shipping (real)\n1,"Bogotá, DC",3\n2,NA,x\n'
    (tmp_path / "export.csv").write_bytes(text.encode("latin-1"))
    df = read_export_csv(spark, str(tmp_path / "export.csv"))
    assert df.columns == ["order_id", "customer_city", "days_for_shipping_real"]
    rows = df.orderBy("order_id").collect()
    assert rows[0].customer_city == "Bogotá, DC" and rows[1].customer_city is None
    schema = StructType(
        [StructField("order_id", IntegerType()), StructField("customer_city", StringType()), StructField("days_for_shipping_real", IntegerType())]
    )
    typed = read_export_csv(spark, str(tmp_path / "export.csv"), schema).orderBy("order_id").collect()
    assert typed[0].days_for_shipping_real == 3 and typed[1].days_for_shipping_real is None
    assert snake_case(" Order Item Profit Ratio ") == "order_item_profit_ratio"


def test_read_csv_tables_recursive(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b" / "c").mkdir(parents=True)
    (tmp_path / "a" / "orders.csv").write_text("order_id,status\n1,completed\n")
    (tmp_path / "b" / "c" / "orders.csv").write_text("order_id,status\n2,cancelled\n")
    (tmp_path / "b" / "products.csv").write_text("product_id,category\n7,toys\n")
    schemas = {
        "orders": StructType([StructField("order_id", IntegerType()), StructField("status", StringType())]),
        "products": StructType([StructField("product_id", IntegerType()), StructField("category", StringType())]),
    }
    tables = read_csv_tables(spark, str(tmp_path), schemas)
    assert sorted(r.order_id for r in tables["orders"].collect()) == [1, 2]
    assert tables["products"].count() == 1


def test_checked_join_and_membership(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k int, v string")
    right = spark.createDataFrame([(1, 10.0), (3, 30.0)], "k int, w double")
    assert checked_join(left, right, ["k"], "left", "m:1").count() == 3
    with pytest.raises(CardinalityError):
        checked_join(left, right, ["k"], "left", "1:1")
    flags = {r.k: r.seen for r in mark_exists(left, right, "k", "seen").collect()}
    assert flags == {1: True, 2: False}
    assert keep_existing(left, right, "k").count() == 1
    assert lookup(left, right, "k").filter("w is null").count() == 2


def test_rules_and_reconcile(spark):
    df = spark.createDataFrame([(1, 2.0), (0, 1.0), (3, None)], "q int, d double")
    got = {r.rule: (r.rows, r.failing_rows, r.passed) for r in check_rules(df, {"positive quantity": F.col("q") > 0, "discount >= 0": F.col("d") >= 0}).collect()}
    assert got == {"positive quantity": (3, 1, False), "discount >= 0": (3, 1, False)}
    detail = spark.createDataFrame([("x", 1.0), ("y", 2.0)], "g string, v double")
    summary = detail.groupBy("g").agg(F.sum("v").alias("total"))
    r = reconcile(detail, summary, {"v": "total"}).first()
    assert r.passed and r.detail_total == 3.0
    bad = reconcile(detail, summary.withColumn("total", F.col("total") + 1), {"v": "total"}).first()
    assert not bad.passed


def test_convention_checks(spark):
    jan = dt.date(2024, 1, 1)
    orders = orders_from_cells(spark, [("A", "First Class", jan, 10, 10), ("A", "Standard Class", jan, 5, 0)])
    got = {r.convention: (r.matching_orders, r.orders) for r in convention_checks(orders).collect()}
    assert got["late_with_positive_gap"] == (10, 10)
    assert got["first_class_2_actual_1_scheduled"] == (0, 10)  # the builder records 4 actual, 2 scheduled
    assert got["same_day_12_hours"] == (0, 0)


def test_formats(spark):
    row = spark.range(1).select(
        percent_label(F.lit(0.358)).alias("p"),
        points_label(F.lit(2.7987)).alias("pp"),
        points_label(F.lit(-0.41)).alias("pn"),
        currency_label(F.lit(152330.7)).alias("c"),
        month_label(F.lit(dt.date(2016, 8, 1))).alias("m"),
        round_money(F.lit(2.675)).alias("r"),
    ).first()
    assert (row.p, row.pp, row.pn, row.c, row.m) == ("35.8%", "+2.8 pp", "-0.4 pp", "$152,330.70", "2016-08")
    assert row.r == decimal.Decimal("2.68")


def test_coerce_types(spark):
    df = spark.createDataFrame([("2024-01-02 03:04", "1.5"), ("bad", "x")], "t string, n string")
    lenient = coerce_types(df, {"t": "yyyy-MM-dd HH:mm"}, {"n": "double"}).collect()
    assert lenient[0].t == dt.datetime(2024, 1, 2, 3, 4) and lenient[0].n == 1.5
    assert lenient[1].t is None and lenient[1].n is None
    assert isinstance(coerce_types(df, {}, {"n": "double"}).schema["n"].dataType, DoubleType)
    with pytest.raises(Exception):
        coerce_types(df, {}, {"n": "double"}, strict=True).collect()


def test_cluster_settings():
    from quayside.session import cluster_settings

    conf = cluster_settings(4000, "s3a://shared/checkpoints")
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "12000"
    assert conf["spark.checkpoint.dir"] == "s3a://shared/checkpoints"


def test_line_numbers_across_partitions(spark):
    from quayside.operators.reshape import line_numbers

    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("key"), F.lit("x").alias("v")).repartition(16)
    rows = line_numbers(df, ["key"], start=2).collect()
    by_line = sorted((r.line_no, r.key) for r in rows)
    assert [n for n, _ in by_line] == list(range(2, 5002))
    assert [k for _, k in by_line] == list(range(5000))
