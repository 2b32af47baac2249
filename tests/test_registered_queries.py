"""Registered queries checked end to end against pandas recomputation on real tables."""

import numpy as np
import pandas as pd
import pytest

from quayside.plans import customers, shipping
from tests.test_more_queries import _orders


def test_items_clean_matches_pandas(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/shipment_lines.parquet")
    got = shipping.shipment_items_clean(spark, sf001)
    assert got.count() == len(raw)
    assert not {"customer_street", "customer_email", "customer_fname", "latitude", "customer_zipcode"} & set(got.columns)
    pdf = got.toPandas().set_index("order_item_id").sort_index()
    src = raw.set_index("order_item_id").sort_index()
    assert (pdf.region == src.order_region.str.strip()).all()
    assert (pdf.product_category == src.category_name.str.strip()).all()
    assert np.allclose(pdf.recorded_order_profit, src.order_profit_per_order)


def _runs(o, floor, min_months, months=None):
    e = o[o.eligible & o.market.notna()]
    monthly = e.groupby(["market", "month"]).agg(n=("order_id", "size"), k=("is_late", "sum")).reset_index()
    runs = []
    for market, rows in monthly.groupby("market"):
        good = rows[rows.n >= floor].sort_values("month")
        idx = [(m.year * 12 + m.month) for m in good.month]
        start = 0
        for i in range(1, len(idx) + 1):
            if i == len(idx) or idx[i] != idx[i - 1] + 1:
                if i - start >= min_months:
                    runs.append((market, good.iloc[start:i]))
                start = i
    return runs


@pytest.mark.parametrize("floor,min_months", [(30, 6), (45, 3)])
def test_comparable_runs_match_pandas(spark, sf001, floor, min_months):
    o = _orders(sf001)
    expected = _runs(o, floor, min_months)
    rows = shipping.comparable_market_runs(spark, sf001, floor=floor, min_months=min_months).collect()
    assert len(rows) == sum(len(r) for _, r in expected)
    changes = {r.run_id: r for r in shipping.comparable_run_changes(spark, sf001, floor=floor, min_months=min_months).collect()}
    assert len(changes) == len(expected)
    for market, run in expected:
        first, last = run.month.iloc[0], run.month.iloc[-1]
        rid = f"{market} | {first:%Y-%m} to {last:%Y-%m}"
        c = changes[rid]
        assert (c.months, c.eligible_orders, c.late_orders) == (len(run), run.n.sum(), run.k.sum())
        head, tail = run.iloc[:3], run.iloc[-3:]
        expected_change = (tail.k.sum() / tail.n.sum() - head.k.sum() / head.n.sum()) * 100
        assert c.change_pp == pytest.approx(expected_change, abs=1e-9)


def test_filtered_comparable_runs(spark, sf001):
    all_markets = shipping.comparable_run_changes(spark, sf001, floor=30, min_months=6).filter("market = 'Europe'")
    europe = shipping.filtered_comparable_runs(spark, sf001, markets=["Europe"], floor=30, min_months=6)
    assert europe.exceptAll(all_markets).count() == 0 and all_markets.exceptAll(europe).count() == 0
    assert shipping.filtered_comparable_runs(spark, sf001, markets=[]).count() == 0


def test_monthly_trend_matches_pandas(spark, sf001):
    o = _orders(sf001)
    m = o[o.eligible].groupby("month").agg(n=("order_id", "size"), k=("is_late", "sum")).sort_index()
    rate = m.k / m.n
    got = shipping.monthly_late_trend(spark, sf001).orderBy("order_month").toPandas()
    assert list(got.order_month) == list(m.index)
    assert np.allclose(got.change_vs_prior_month_pp.to_numpy(dtype=float), ((rate - rate.shift(1)) * 100).to_numpy(), equal_nan=True)
    assert np.allclose(got.change_vs_prior_year_pp.to_numpy(dtype=float), ((rate - rate.shift(12)) * 100).to_numpy(), equal_nan=True)
    roll = m.k.rolling(3, min_periods=1).sum() / m.n.rolling(3, min_periods=1).sum()
    assert np.allclose(got.rolling_3m_rate, roll)


def test_standardized_rates_match_pandas(spark, sf001):
    o = _orders(sf001)
    e = o[o.eligible]
    weights = e.shipping_mode.value_counts(normalize=True)
    got = {(r.grouping, r.group_value): r for r in shipping.mode_standardized_rates(spark, sf001).collect()}
    for g, col in (("market", "market"), ("region", "order_region")):
        for value, rows in e.groupby(col):
            cells = rows.groupby("shipping_mode").agg(n=("order_id", "size"), k=("is_late", "sum"))
            r = got[(g, value)]
            assert r.modes_present == len(cells) and r.smallest_mode_orders == cells.n.min()
            if len(cells) < len(weights):
                assert r.mode_standardized_rate is None
            else:
                assert r.mode_standardized_rate == pytest.approx(((cells.k / cells.n) * weights).sum())


def test_recent_value_inactivity_matches_pandas(spark, sf001):
    f = customers.features(spark, sf001).filter("primary_eligible").toPandas()
    cut = np.quantile(f.value_2025, 0.8)
    hit = f[(f.value_2025 >= cut) & (f.recency >= 180)]
    r = customers.recent_value_inactivity(spark, sf001).first()
    assert r.monetary_80th == pytest.approx(cut)
    assert r.customers == len(hit) and r.historical_value == pytest.approx(hit.value_2025.sum())


def test_cohort_adjusted_metrics_match_pandas(spark, sf001):
    table = customers.scored_customers(spark, sf001).toPandas()
    p = table[table.primary_eligible & table.acquisition_channel.notna()].copy()
    p["repeat"] = (p.frequency >= 2).astype(float)
    got = {(r.period_type, r.acquisition_channel): r for r in customers.cohort_adjusted_metrics(spark, sf001).collect()}
    listed = {"annual": ("signup_cohort", ["2024", "2025"]), "half_year": ("signup_half", ["2024 H1", "2024 H2", "2025 H1", "2025 H2"])}
    for period, (col, cohorts) in listed.items():
        counts = p[p[col].isin(cohorts)].groupby(["acquisition_channel", col]).size().unstack(fill_value=0).reindex(columns=cohorts, fill_value=0)
        supported = counts[(counts >= 50).all(axis=1)].index
        pooled = counts.loc[supported].sum()
        weights = pooled / pooled.sum() if pooled.sum() else pooled * 0
        assert {k[1] for k in got if k[0] == period} == set(supported)
        for ch in supported:
            rows = p[(p.acquisition_channel == ch)]
            means = rows.groupby(col)[["repeat", "monetary", "recency"]].mean()
            for metric in ("repeat", "monetary", "recency"):
                expected = sum(means.loc[c, metric] * weights[c] for c in cohorts)
                assert getattr(got[(period, ch)], metric) == pytest.approx(expected)


def test_channel_monthly_activation_matches_pandas(spark, sf001):
    orders = pd.read_parquet(f"{sf001}/web_orders.parquet").drop_duplicates()
    accounts = pd.read_parquet(f"{sf001}/web_accounts.parquet")
    q = orders[(orders.order_date >= "2024-01-01") & (orders.order_date < "2026-01-01") & orders.status.eq("completed")]
    first = q.groupby("customer_id").order_date.min().dt.to_period("M").dt.to_timestamp().dt.date.rename("month")
    named = accounts[accounts.acquisition_channel.notna()]
    m = named.merge(first, left_on="customer_id", right_index=True)
    expected = m.groupby(["acquisition_channel", "month"]).size()
    got = customers.channel_monthly_activation(spark, sf001).toPandas()
    assert {(r.acquisition_channel, r.activation_month): r.activated for r in got.itertuples()} == expected.to_dict()
    last = got.sort_values("activation_month").groupby("acquisition_channel").tail(1).set_index("acquisition_channel")
    sizes = named.groupby("acquisition_channel").size()
    for ch, r in last.iterrows():
        assert r.cumulative_activated == m[m.acquisition_channel == ch].shape[0]
        assert r.activation_share == pytest.approx(r.cumulative_activated / sizes[ch])
