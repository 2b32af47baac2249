"""Purchase cohorts, segments over time, the retention experiment and profit changes."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.plans import customers, retail, retention


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return customers.scored_customers(spark, sf001)


def test_retention_matches_pandas(spark, sf001):
    o = customers.order_level_audit(spark, sf001).filter("qualifying").toPandas()
    o = o[o.customer_id.isin(pd.read_parquet(f"{sf001}/web_accounts.parquet").customer_id)]
    o["month"] = o.order_date.dt.year * 12 + o.order_date.dt.month - 1
    o["cohort"] = o.groupby("customer_id").month.transform("min")
    expected = o.groupby(["cohort", o.month - o.cohort]).agg(buyers=("customer_id", "nunique"), orders=("order_id", "size"), value=("observed_merchandise", "sum"))
    got = retention.purchase_retention(spark, sf001).toPandas()
    assert got.groupby("cohort_month").months_since.max().to_dict() == {m: (2025 - m.year) * 12 + 12 - m.month for m in got.cohort_month.unique()}
    assert got.orders.sum() == len(o) and (got[got.months_since == 0].retention_rate == 1).all()
    for r in got[got.active_buyers > 0].itertuples():
        e = expected.loc[(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_since)]
        assert (r.active_buyers, r.orders) == (e.buyers, e.orders) and r.value == pytest.approx(e.value)


def test_last_reference_date_equals_the_customer_run(spark, sf001, scored, tmp_path):
    history = retention.segment_history(spark, sf001, output=str(tmp_path))
    columns = ["customer_id", "recency", "frequency", "R", "F", "M", "segment"]
    last, primary = history.filter("reference_date = '2026-01-01'").select(*columns), scored.filter("primary_eligible").select(*columns)
    assert last.exceptAll(primary).isEmpty() and primary.exceptAll(last).isEmpty()
    rows = {(r.reference_date, r.customer_id): r for r in history.collect()}
    dates = sorted(retention.REFERENCE_DATES)
    for (date, customer), r in rows.items():
        before = rows.get((dates[dates.index(date) - 1], customer)) if date != dates[0] else None
        assert r.previous_segment == (before.segment if before else None)
    assert spark.read.parquet(f"{tmp_path}/segment_moves").agg(F.sum("buyers")).first()[0] == len(rows)


def test_experiment_holds_out_the_same_share_of_every_segment(spark, sf001, scored, tmp_path):
    got = retention.retention_experiment_run(spark, sf001, output=str(tmp_path)).toPandas()
    assert len(got) == scored.filter("primary_eligible").count()
    for _, rows in got.groupby("segment"):
        assert (rows.arm == "holdout").sum() == len(rows) // 5
    o = customers.order_level_audit(spark, sf001).filter("status = 'completed'").toPandas().merge(got[["customer_id", "horizon_days"]], on="customer_id")
    age = (o.order_date - pd.Timestamp("2026-01-01")).dt.total_seconds() / 86400
    o = o[(age >= 0) & (age < o.horizon_days)]
    assert got.followup_orders.sum() == len(o) > 0 and got.followup_value.sum() == pytest.approx(o.observed_merchandise.sum())
    primary = scored.filter("primary_eligible")
    again = retention.draw_arms(primary.repartition(7), 0.2, 2026).toPandas().set_index("customer_id").arm
    assert (again.loc[got.customer_id].values == got.arm.values).all()
    assert spark.read.parquet(f"{tmp_path}/arm_differences").count() == got.segment.nunique()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profit_effects_add_up(spark, request, folder):
    root = request.getfixturevalue(folder)
    clean = retail.clean(spark, root).filter("unit_price is not null").toPandas()
    profit = clean.groupby("order_month").profit.sum().sort_index()
    got = retail.profit_change_effects(spark, root).toPandas().set_index("order_month").sort_index()
    assert list(got.index) == list(profit.index[1:])
    assert got.profit.values == pytest.approx(profit.values[1:], abs=0.01) and got.previous_profit.values == pytest.approx(profit.values[:-1], abs=0.01)
    effects = got[[c for c in got.columns if c.endswith("_effect")]].sum(axis=1)
    assert effects.values == pytest.approx((got.profit - got.previous_profit).values, abs=0.05)
