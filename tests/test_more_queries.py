"""Further queries checked against independent recomputation."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.operators import rfm
from quayside.plans import customers, retail, shipping
from tests.test_shipping_audits import _clean


def _orders(root):
    clean = _clean(pd.read_parquet(f"{root}/shipment_lines.parquet"))
    o = clean.drop_duplicates("order_id").copy()
    o["eligible"] = o.delivery_status.isin(["Advance shipping", "Shipping on time", "Late delivery"])
    o["is_late"] = o.delivery_status.eq("Late delivery")
    o["month"] = o.order_date.dt.to_period("M").dt.to_timestamp().dt.date
    o["cc"] = o.order_status.isin(["COMPLETE", "CLOSED"])
    o["gap"] = o.days_for_shipping_real - o.days_for_shipment_scheduled
    return o


def test_monthly_coverage_matches_pandas(spark, sf001):
    o = _orders(sf001)
    g = o.groupby("month").agg(
        total=("order_id", "size"), eligible=("eligible", "sum"), canceled=("delivery_status", lambda s: s.eq("Shipping canceled").sum()),
        cc=("cc", "sum"), first=("order_date", "min"), last_ship=("shipping_date", "max"),
    )
    got = {r.order_month: r for r in shipping.monthly_coverage(spark, sf001).collect()}
    assert set(got) == set(g.index)
    for m, r in got.items():
        assert (r.total_orders, r.eligible_orders, r.canceled_orders, r.complete_closed_orders) == tuple(g.loc[m, ["total", "eligible", "canceled", "cc"]])
        assert r.first_order == g.loc[m, "first"].to_pydatetime() and r.last_shipment == g.loc[m, "last_ship"].to_pydatetime()
        assert r.other_status_share == pytest.approx((r.total_orders - r.complete_closed_orders) / r.total_orders)


def test_gap_statistics_match_pandas(spark, sf001):
    o = _orders(sf001)
    e = o[o.eligible]
    got = {r.shipping_mode: r for r in shipping.mode_gap_statistics(spark, sf001).collect()}
    for mode, rows in e.groupby("shipping_mode"):
        r = got[mode]
        assert r.median_gap_days == pytest.approx(rows.gap.median())
        assert r.gap_p25_days == pytest.approx(rows.gap.quantile(0.25))
        assert r.gap_p75_days == pytest.approx(rows.gap.quantile(0.75))
        assert r.mean_gap_days == pytest.approx(rows.gap.mean())
        late = rows[rows.is_late]
        assert r.late_orders_positive_gap == (late.gap > 0).sum()


def test_sensitivity_rates_match_pandas(spark, sf001):
    o = _orders(sf001)
    s = o[o.eligible & o.cc]
    got = {r.market: r for r in shipping.sensitivity_late_rates(spark, sf001).filter("grouping = 'market'").collect()}
    for m, rows in s.groupby("market"):
        assert (got[m].eligible_orders, got[m].late_orders) == (len(rows), rows.is_late.sum())
        assert got[m].late_order_share == pytest.approx(rows.is_late.sum() / s.is_late.sum())


def test_patterns_and_domains(spark, sf001):
    o = _orders(sf001)
    fc = o[o.eligible & o.shipping_mode.eq("First Class")].groupby(["days_for_shipping_real", "days_for_shipment_scheduled", "delivery_status"]).size()
    got = {(r.actual_days, r.scheduled_days, r.delivery_status): r.eligible_orders for r in shipping.first_class_pattern(spark, sf001).collect()}
    assert got == {k: v for k, v in fc.items()}
    sd = shipping.same_day_conventions(spark, sf001).agg(F.sum("orders")).first()[0]
    assert sd == o.shipping_mode.eq("Same Day").sum()
    dims = {(r.dimension, r.value) for r in shipping.shipping_dimension_values(spark, sf001).collect()}
    assert {("market", m) for m in o.market.unique()} <= dims
    assert ("order_year", "2023") in dims
    q = {r.order_quarter for r in shipping.quarterly_late_rates(spark, sf001).collect()}
    assert "2023Q4" in q and all(len(x) == 6 for x in q)


def test_entity_counts_and_disposition(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/shipment_lines.parquet")
    r = shipping.shipping_entity_counts(spark, sf001).first()
    assert (r.raw_rows, r.columns, r.exact_duplicates) == (len(raw), 53, 0)
    assert (r.unique_orders, r.unique_customers, r.unique_products) == (raw.order_id.nunique(), raw.customer_id.nunique(), raw.product_card_id.nunique())
    disp = shipping.field_disposition(spark, sf001).groupBy("disposition").count().collect()
    assert {x.disposition: x["count"] for x in disp} == {"retained": 22, "omitted": 31}


def test_entity_counts_are_taken_once(spark, sf001, tmp_path):
    raw = shipping.raw_lines(spark, sf001)
    some = spark.createDataFrame(raw.limit(5).collect(), raw.schema)
    without_id = some.withColumn("order_item_id", F.lit(None).cast("long"))
    some.unionByName(some).unionByName(without_id).write.parquet(f"{tmp_path}/shipment_lines.parquet")
    counts = shipping.shipping_entity_counts(spark, str(tmp_path))
    assert "Relation [" not in counts._jdf.queryExecution().optimizedPlan().toString()
    r = counts.first()
    assert (r.raw_rows, r.columns, r.exact_duplicates, r.unique_items) == (15, 53, 5, 5)
    assert r.unique_orders == some.select("order_id").distinct().count()


def test_source_manifest_hash(spark, sf001, tmp_path):
    row = shipping.source_manifest(spark, sf001, source="shop export", output=str(tmp_path)).first()
    path = os.path.join(sf001, "shipment_lines.parquet")
    assert row.sha256 == hashlib.sha256(open(path, "rb").read()).hexdigest()
    assert row.bytes == os.path.getsize(path) and row.source == "shop export" and row.license is None
    assert spark.read.json(str(tmp_path / "source_manifest")).count() == 1


def test_trend_endpoints(spark, sf001):
    trend = shipping.calendar_late_trend(spark, sf001).orderBy("order_month").collect()
    e = shipping.trend_endpoints(spark, sf001).first()
    assert e.first_month == trend[0].order_month and e.last_month == trend[-1].order_month
    assert e.first_full_window_month == trend[2].order_month and e.first_full_window_rate == trend[2].rolling_3m_rate
    assert e.prior_rolling_rate == trend[-2].rolling_3m_rate
    nonempty = [t for t in trend if t.eligible_orders > 0][-1]
    assert e.latest_nonempty_month == nonempty.order_month


def test_order_audit_and_estimates_match_pandas(spark, sf001):
    lines = pd.read_parquet(f"{sf001}/web_order_lines.parquet")
    lines["unit_price"] = lines.unit_price.astype(float)
    med = lines.groupby("product_id").unit_price.median()
    missing = lines[lines.unit_price.isna()].copy()
    missing["est"] = missing.product_id.map(med)
    got = customers.estimated_price_lines(spark, sf001).toPandas()
    assert len(got) == len(missing)
    assert np.allclose(np.sort(got.estimated_unit_price.fillna(-1)), np.sort(missing.est.fillna(-1).round(3)))
    audit = customers.order_level_audit(spark, sf001).toPandas()
    assert len(audit) == len(pd.read_parquet(f"{sf001}/web_orders.parquet").drop_duplicates())
    assert (audit.complete_price <= audit.line_count.notna()).all()


def test_category_mapping(spark, sf001):
    import re

    got = customers.category_mapping(spark, sf001).toPandas()
    expected = got.category.map(lambda s: re.sub(r"\s+", " ", s.strip()).lower().title())
    assert (got.category_normalized == expected).all()
    assert got.category_normalized.nunique() == 8


def test_boundaries_exact_and_approximate(spark, sf001):
    f = customers.features(spark, sf001).filter("primary_eligible").toPandas()
    exact = {r.percentile: r for r in customers.scoring_boundaries(spark, sf001).collect()}
    for label, q in zip(rfm.PERCENTILE_LABELS, rfm.SCORE_PROBS):
        assert exact[label].M == pytest.approx(np.quantile(f.monetary, q))
        assert exact[label].R == pytest.approx(np.quantile(f.recency, q))
    approx = {r.percentile: r for r in customers.approx_scoring_boundaries(spark, sf001).collect()}
    n = len(f)
    values = np.sort(f.monetary.to_numpy())
    for label, q in zip(rfm.PERCENTILE_LABELS, rfm.SCORE_PROBS):
        v = approx[label].M
        ranks = np.nonzero(values == v)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - q * n)) <= max(0.001 * n, 1)


def test_scenarios_and_channels(spark, sf001):
    f = customers.features(spark, sf001).toPandas()
    sizes = {r.definition: r["count"] for r in customers.scoring_scenarios(spark, sf001).groupBy("definition").count().collect()}
    prim, buyers = int(f.primary_eligible.sum()), int(f.has_qualifying_purchase.sum())
    assert sizes == {"Primary": prim, "Fixed frequency": prim, "Estimated historical prices": buyers, "2025 only value": prim}
    summary = customers.scenario_segment_summary(spark, sf001).groupBy("definition").agg(F.sum("customers").alias("n")).collect()
    assert {r.definition: r.n for r in summary} == sizes
    act = {r.acquisition_channel: r for r in customers.channel_activation(spark, sf001).collect()}
    named = f[f.acquisition_channel.notna()]
    for ch, rows in named.groupby("acquisition_channel"):
        assert (act[ch].accounts, act[ch].completed_buyers, act[ch].scored_buyers) == (len(rows), rows.has_qualifying_purchase.sum(), rows.primary_eligible.sum())
    shares = customers.channel_segment_shares(spark, sf001).groupBy("acquisition_channel").agg(F.sum("segment_share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in shares.collect())
    cov = customers.channel_cohort_price_coverage(spark, sf001).agg(F.sum("accounts")).first()[0]
    assert cov == len(named)


def test_conflicts_and_before_signup(spark, sf001, tmp_path):
    # Made-up defect for the test: one order row repeated with another status.
    orders = spark.read.parquet(f"{sf001}/web_orders.parquet")
    first = orders.orderBy("order_id").limit(1)
    bad = orders.unionByName(first.withColumn("status", F.lit("refunded")))
    root = tmp_path / "in"
    bad.write.parquet(str(root / "web_orders.parquet"))
    got = customers.conflicting_orders(spark, str(root)).collect()
    assert len(got) == 2 and len({r.order_id for r in got}) == 1
    f = customers.features(spark, sf001)
    pbs = customers.purchase_before_signup(spark, sf001)
    assert pbs.count() == f.filter("has_qualifying_purchase and latest_purchase < signup_date").count()


def test_inventory_matches_pandas(spark, sf001, tmp_path):
    got = {(r.table_name, r.column_name): r for r in customers.source_inventory(spark, sf001, output=str(tmp_path)).collect()}
    for t in customers.SHOP_TABLES:
        df = pd.read_parquet(f"{sf001}/{t}.parquet")
        for c in df.columns:
            r = got[(t, c)]
            assert r.missing == df[c].isna().sum() and r.table_rows == len(df)
            assert r.table_null_cells == int(df.isna().sum().sum())
    assert spark.read.json(str(tmp_path / "source_hashes")).count() == 4


def test_metadata_and_audit_tables(spark, sf001, tmp_path):
    meta = customers.run_metadata(spark, sf001, output=str(tmp_path)).first()
    b = {r.percentile: r for r in customers.scoring_boundaries(spark, sf001).collect()}
    assert meta.m_boundaries == [b[p].M for p in rfm.PERCENTILE_LABELS]
    assert meta.checks_total >= meta.checks_passed > 0
    assert meta.supported_annual_channels == sorted(meta.supported_annual_channels)
    counts = {r.table_name: r.rows for r in customers.audit_tables_write(spark, sf001, output=str(tmp_path / "audit")).collect()}
    again = {r.table_name: r.rows for r in customers.audit_tables_write(spark, sf001, output=str(tmp_path / "audit")).collect()}
    assert counts == again and len(counts) == 6
    assert spark.sql("select count(*) from customers_rfm").first()[0] == counts["customers_rfm"]


def test_preview_and_category_totals(spark, sf001):
    prev = customers.customer_preview(spark, sf001).collect()
    assert [r.position for r in prev] == list(range(1, len(prev) + 1)) and len(prev) <= 100
    assert [r.customer_id for r in prev] == sorted(r.customer_id for r in prev)
    all_segments = customers.category_totals(spark, sf001).agg(F.sum("merchandise")).first()[0]
    per = sum(customers.category_totals(spark, sf001, segment=s).agg(F.sum("merchandise")).first()[0] or 0 for s in rfm.SEGMENTS)
    assert all_segments == pytest.approx(per)
    assert customers.category_totals(spark, sf001, segment="No such").count() == 0


def test_retail_run_writes_tables(spark, sf001, tmp_path):
    out = str(tmp_path)
    table = retail.retail_profitability_run(spark, sf001, output=out)
    assert table.count() == retail.retail_kpis(spark, sf001).first().orders
    for name in ("retail_data_quality", "suspicious_prices", "retail_kpis", "monthly_profitability", "top_products"):
        assert spark.read.parquet(f"{out}/{name}").count() >= 1


def test_added_queries(spark, sf001):
    runs = shipping.comparable_region_runs(spark, sf001, floor=5, min_months=3).collect()
    assert runs and all(r.months >= 3 and r.run_id.startswith(r.region + " | ") for r in runs)
    o = _orders(sf001)
    e = o[o.eligible]
    for r in runs[:5]:
        sel = e[(e.order_region == r.region) & (e.month >= r.start_month) & (e.month <= r.end_month)]
        assert r.eligible_orders == len(sel)
    labels = customers.category_original_labels(spark, sf001)
    assert labels.agg(F.sum("products")).first()[0] == 480
    assert labels.select("category_normalized").distinct().count() == 8
    sp = retail.retail_salesperson_performance(spark, sf001).toPandas()
    assert sp.net_sales.sum() == pytest.approx(retail.retail_kpis(spark, sf001).first().net_sales)
    unknown = sp[sp.salesperson == "Unknown"]
    assert len(unknown) == 1 and bool(unknown.filled_label.iloc[0])


def test_exact_duplicates_are_null_safe(spark):
    from quayside.operators.quality import exact_duplicates, surplus_copies

    df = spark.createDataFrame(
        [(1, None), (1, None), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c"), (None, None)], "k long, s string"
    )
    got = sorted(exact_duplicates(df).collect(), key=lambda r: (r.k or 0, r.s or ""))
    assert [tuple(r) for r in got] == [(1, None), (1, None), (3, "c"), (3, "c"), (3, "c")]
    assert surplus_copies(df).first().surplus == 3
