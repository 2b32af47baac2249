"""Rate tables from the cube of orders equal those from the orders, and add up to them."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.operators import rates, trends
from quayside.plans import shipping


def _rows(df):
    return sorted(tuple("" if v is None else round(v, 9) if isinstance(v, float) else str(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def orders(spark, sf001):
    return shipping.load_orders(spark, sf001).checkpoint()


@pytest.fixture(scope="module")
def cube(orders):
    return rates.order_cube(orders).checkpoint()


@pytest.mark.parametrize("table", [
    rates.rate_breakdowns, rates.sensitivity_rates, rates.gap_statistics, rates.gap_distribution, rates.quarterly_rates, rates.status_mix,
    rates.mode_mix, rates.mode_mix_wide, rates.period_coverage, rates.shipping_kpis, rates.selection_kpis, rates.standardized_rates,
    rates.population_robustness, rates.rate_extremes, rates.change_effects, trends.observed_trend, trends.calendar_trend,
])
def test_cube_gives_the_tables_of_the_orders(orders, cube, table):
    assert _rows(table(cube)) == _rows(table(orders))


def test_selections_can_read_the_cube(spark, sf001, orders, cube):
    chosen = dict(markets=["Europe", "Africa"], month_range=("2022-06-01", "2023-12-01"))
    for query in (shipping.filtered_gap_statistics, shipping.filtered_shipping_kpis, shipping.filtered_calendar_trend):
        assert _rows(query(spark, sf001, orders=cube, **chosen)) == _rows(query(spark, sf001, orders=orders, **chosen))


def test_change_effects_add_up_to_the_change(orders):
    e = orders.filter("eligible").groupBy("order_year").agg(F.avg(F.col("is_late").cast("int")).alias("r")).toPandas().set_index("order_year").r
    effects = rates.change_effects(orders).toPandas()
    total = effects.groupby("order_year")[["rate_effect_pp", "mix_effect_pp", "coverage_effect_pp"]].sum().sum(axis=1)
    assert set(total.index) == {y for y in e.index if y - 1 in e.index}
    for year, change in total.items():
        assert change == pytest.approx(100 * (e[year] - e[year - 1]))


def test_category_rates_match_pandas(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/shipment_lines.parquet")
    raw = raw[raw.delivery_status.str.strip().isin(["Advance shipping", "Shipping on time", "Late delivery"])]
    raw["late"] = raw.delivery_status.str.strip() == "Late delivery"
    pairs = raw.assign(name=raw.category_name.str.strip())[["order_id", "product_category_id", "name", "late"]].drop_duplicates()
    pairs["shared"] = pairs.groupby("order_id").order_id.transform("size") > 1
    expected = pairs.groupby(["product_category_id", "name"]).agg(n=("late", "size"), shared=("shared", "sum"), late=("late", "sum"))
    all_late = raw[raw.late].order_id.nunique()
    got = shipping.late_rate_by_product_category(spark, sf001).collect()
    assert {(r[0], r[1]): (r.eligible_orders, r.shared_orders, r.late_orders) for r in got} == {k: tuple(v) for k, v in expected.iterrows()}
    assert all(r.late_order_share == pytest.approx(r.late_orders / all_late) for r in got)


def test_changed_rate_table_fails_its_totals(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path)
    assert all(r.passed for r in shipping.shipping_totals_reconciliation(spark, root, output=out).collect())
    # Made-up defect for the test: one market's row is written twice.
    table = spark.createDataFrame(spark.read.parquet(f"{out}/late_rate_by_market").collect())
    table.union(table.limit(1)).write.mode("overwrite").parquet(f"{out}/late_rate_by_market")
    again = shipping.reconcile_rate_tables(spark, out, shipping.load_orders(spark, root)).collect()
    assert [r.table_name for r in again if not r.passed] == ["market"]
