import itertools

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from quayside.functions.text import strip
from quayside.operators.quality import FIRST_ROWS, column_profile, equal_column_pairs
from quayside.plans import shipping


def _clean(raw):
    out = raw.copy()
    for c in raw.columns:
        if raw[c].dtype == object:
            out[c] = raw[c].map(lambda v: v.strip() if isinstance(v, str) else v)
    for c in ("order_date", "shipping_date"):
        out[c] = pd.to_datetime(out[c], format="%m/%d/%Y %H:%M", errors="coerce")
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_profile_matches_pandas(spark, request, folder):
    root = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{root}/shipment_lines.parquet")
    clean = _clean(raw)
    got = {r.field: r for r in shipping.shipping_quality_profile(spark, root).collect()}
    assert len(got) == len(raw.columns) + 2
    for c in raw.columns:
        r = got[c]
        assert r.rows == len(raw)
        assert r.missing_count == clean[c].isna().sum(), c
        assert r.distinct_nonmissing == clean[c].nunique(dropna=True), c
        padded = raw[c].dropna().map(lambda v: isinstance(v, str) and v != v.strip()).sum() if raw[c].dtype == object else 0
        assert r.surrounding_whitespace_rows == padded, c
        assert r.constant_nonmissing == (r.distinct_nonmissing <= 1)
    assert got["order_id (order grain)"].distinct_nonmissing == raw.order_id.nunique()
    assert got["order-level rows"].rows == raw.order_id.nunique()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equal_columns_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    clean = _clean(pd.read_parquet(f"{root}/shipment_lines.parquet"))
    expected = set()
    for a, b in itertools.combinations(clean.columns, 2):
        if clean[a].dtype != clean[b].dtype:
            continue
        x, y = clean[a], clean[b]
        if ((x == y) | (x.isna() & y.isna())).all():
            expected.add((a, b))
    got = {(r.field_a, r.field_b) for r in shipping.duplicate_source_columns(spark, root).collect()}
    assert got == expected


def test_label_collisions_and_identities(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/shipment_lines.parquet")
    clean = _clean(raw)
    ids = clean.groupby("category_name").category_id.agg(lambda s: sorted(s.dropna().unique()))
    expected = {k: ", ".join(map(str, v)) for k, v in ids.items() if len(v) > 1}
    got = {r.category_name: r.category_ids for r in shipping.category_label_collisions(spark, sf001).collect()}
    assert got == expected
    resid = (raw.sales - raw.order_item_quantity * raw.order_item_product_price).abs()
    row = {r.identity_test: r for r in shipping.financial_identity_checks(spark, sf001).collect()}["sales_minus_quantity_times_price"]
    assert row.within_tolerance == (resid <= 0.01).sum()
    assert row.median_absolute_residual == pytest.approx(float(np.median(resid)), abs=1e-12)
    assert row.max_absolute_residual == pytest.approx(resid.max())


def test_grain_audit_and_checks(spark, sf001):
    assert {r.varying_orders for r in shipping.order_grain_consistency(spark, sf001).collect()} == {0}
    checks = dict(shipping.shipping_validation_checks(spark, sf001).collect())
    assert checks["order_item_id_unique"] == "True" and checks["exact_duplicate_rows"] == "0"
    contract = shipping.shipping_source_contract(spark, sf001).first()
    assert contract.passed and contract.columns == 53


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_column_profile_reads_each_column_once_in_small_groups(spark):
    df = spark.range(3).select("id", *[F.lit(" a").alias(f"c{i}") for i in range(19)])
    profile = column_profile(df, {c: F.col(c) for c in df.columns}, "id")
    assert optimized(profile).count("Expand [") == 3
    assert {(r.field, r.rows) for r in profile.filter("field like '%order%'").collect()} == {("id (order grain)", 3), ("order-level rows", 3)}
    assert profile.count() == 22


def test_column_profile_scans_once_per_group(spark, tmp_path):
    columns = {"id": [1, 2, 2, None], "padded": [" a", "a", "\tb ", None], "day": [" x", "2", None, "3"]}
    folder = str(tmp_path / "rows")
    spark.createDataFrame(list(zip(*columns.values(), strict=True)), "id long, padded string, day string").coalesce(1).write.parquet(folder)
    df = spark.read.parquet(folder)
    clean = {"id": F.col("id"), "padded": strip(F.col("padded")), "day": strip(F.col("day")).try_cast("int")}
    profile = column_profile(df, clean, "id")
    assert optimized(profile).count("Relation [") == 1
    figures = {r.field: (r.rows, r.missing_count, r.missing_pct, r.distinct_nonmissing, r.surrounding_whitespace_rows) for r in profile.collect()}
    assert figures["id"] == (4, 1, 0.25, 2, 0)
    assert figures["padded"] == (4, 1, 0.25, 2, 2)
    assert figures["day"] == (4, 2, 0.5, 2, 1)  # a padded text that is no number is missing as well
    assert [tuple(r) for r in column_profile(df.limit(0), clean, "id").filter("field = 'day'").collect()] == [("day", 0, 0, None, 0, 0, True)]


def test_equal_columns_read_in_full_only_columns_that_start_alike(spark, monkeypatch):
    late = F.col("id") == FIRST_ROWS + 200
    numbers = {f"n{i}": F.col("id") * (i + 2) for i in range(20)}
    few = spark.range(2 * FIRST_ROWS).select("id", F.col("id").alias("same"), F.when(~late, F.col("id")).alias("later"), *[c.alias(n) for n, c in numbers.items()])
    aggregates, agg = [], type(few).agg
    monkeypatch.setattr(type(few), "agg", lambda self, *columns: aggregates.append(len(columns)) or agg(self, *columns))
    assert equal_column_pairs(few) == [("id", "same")]
    assert aggregates == [3]


def test_equal_columns_with_many_alike_first_rows(spark):
    late = F.col("id") >= FIRST_ROWS + 200
    sparse = [F.when(late, F.col("id") % (i + 2)).alias(f"s{i}") for i in range(9)]
    zeros = [F.lit(0.0).alias("zero"), F.when(F.col("id") % 2 == 0, F.lit(-0.0)).otherwise(0.0).alias("minus_zero")]
    df = spark.range(2 * FIRST_ROWS).select(*sparse, F.when(late, F.col("id") % 2).alias("again"), *zeros, F.lit(0).alias("whole_zero"))
    assert equal_column_pairs(df) == [("s0", "again"), ("zero", "minus_zero")]
    empty = df.select("s0", "s1", "zero").limit(0)
    assert equal_column_pairs(empty) == [("s0", "s1")]
