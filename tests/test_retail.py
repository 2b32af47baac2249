import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.operators.retail import parse_price
from quayside.plans import retail


def test_price_text_forms(spark):
    texts = {"-5.00": -5.0, ".99": 0.99, "129.": 129.0, "+3": 3.0, "1e3": 1000.0, " $1,200.50 ": 1200.5, "NaN": None, "n/a": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_price(F.col("t")).alias("p")).collect()
    assert {r.t: r.p for r in rows} == texts


def _title(s):
    return None if s is None else re.sub(r"\s+", " ", s.strip()).lower().title()


def _pandas_clean(root):
    raw = pd.read_parquet(f"{root}/store_transactions.parquet").drop_duplicates()
    out = raw.copy()
    for c in ("region", "customer_type", "category"):
        out[c] = raw[c].map(_title)
    price = raw.unit_price.map(lambda v: None if v is None else re.sub(r"\s+", "", v).removeprefix("$").replace(",", ""))
    out["unit_price"] = pd.to_numeric(price, errors="coerce")
    out["discount_rate"] = raw.discount_rate.fillna(0.0)
    out["gross"] = out.quantity * out.unit_price
    out["net"] = out.gross - out.gross * out.discount_rate
    out["profit"] = out.net - out.quantity * out.unit_cost
    return raw, out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retail_kpis_match_pandas(spark, request, folder):
    root = request.getfixturevalue(folder)
    raw, clean = _pandas_clean(root)
    k = retail.retail_kpis(spark, root).first()
    assert k.orders == clean.transaction_id.nunique()
    assert k.net_sales == pytest.approx(clean.net.sum())
    assert k.total_profit == pytest.approx(clean.profit.sum())
    assert k.profit_margin == pytest.approx(clean.profit.sum() / clean.net.sum())
    assert k.units == clean.quantity.sum()
    dq = retail.retail_data_quality(spark, root).first()
    assert dq.raw_rows == len(pd.read_parquet(f"{root}/store_transactions.parquet"))
    assert dq.clean_rows == len(clean) and dq.duplicate_rows_removed == dq.raw_rows - len(clean)
    assert dq.prices_missing == clean.unit_price.isna().sum()
    assert dq.salesperson_filled == raw.salesperson.isna().sum()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dimension_totals_reconcile(spark, request, folder):
    root = request.getfixturevalue(folder)
    k = retail.retail_kpis(spark, root).first()
    by = retail.retail_profitability_by_dimension(spark, root).toPandas()
    for dim, rows in by.groupby("dimension"):
        assert rows.net_sales.sum() == pytest.approx(k.net_sales)
        assert rows.orders.sum() == k.orders
        top = rows.sort_values("net_sales", ascending=False).iloc[0]
        assert top.sales_rank == 1
    monthly = retail.monthly_profitability(spark, root).toPandas()
    assert monthly.net_sales.sum() == pytest.approx(k.net_sales)


def test_suspicious_prices_against_product_median(spark, sf001):
    _, clean = _pandas_clean(sf001)
    clean["product"] = clean["product"].map(lambda s: re.sub(r"\s+", " ", s.strip()))
    med = clean.groupby("product").unit_price.median()
    clean["med"] = clean["product"].map(med)
    flagged = clean[(clean.unit_price > 3 * clean.med) | (clean.unit_price < clean.med / 3)]
    got = retail.suspicious_prices(spark, sf001).toPandas()
    assert set(got.transaction_id) == set(flagged.transaction_id)


def test_filtered_retail_kpis(spark, sf001):
    empty = retail.filtered_retail_kpis(spark, sf001, regions=[]).first()
    assert empty.orders == 0 and empty.net_sales is None
    all_rows = retail.filtered_retail_kpis(spark, sf001).first()
    assert all_rows == retail.retail_kpis(spark, sf001).first()
    east = retail.filtered_retail_kpis(spark, sf001, regions=["East"], months=["2025-03-01"]).first()
    assert 0 < east.orders < all_rows.orders


def test_top_products_ranked(spark, sf001):
    rows = retail.top_products(spark, sf001).collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    assert [r.net_sales for r in rows] == sorted((r.net_sales for r in rows), reverse=True)
    assert np.isfinite([r.profit_margin for r in rows]).all()
