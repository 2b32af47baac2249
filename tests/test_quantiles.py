"""Exact quantiles against NumPy, with groups spread over many ranges and without values."""

import numpy as np
import pytest

from quayside.operators.quantiles import exact_percentiles


def _numpy(values, q):
    return float(np.quantile(np.asarray(values, dtype=float), q, method="linear"))


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    big = rng.gamma(2.0, 50.0, 5000).round(2)  # many ties after rounding
    rows = [("big", float(v)) for v in big]
    rows += [("small", v) for v in (1.0, 1.0, 1.0, 2.0, 4.0, 9.0)]
    rows += [("one", 3.5), ("nulls", None), ("nulls", 2.0), ("empty", None), (None, 1.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.2, 0.4, 0.5, 0.6, 0.8, 1.0]
    expected = {"big": big, "small": [1, 1, 1, 2, 4, 9], "one": [3.5], "nulls": [2.0], None: [1, 4]}
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for merged in ("true", "false"):  # one range for all, then many ranges per group
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
        result = exact_percentiles(df, "v", probs, ["g"]).collect()
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        got = {(r.g, r.prob_index): r.percentile for r in result}
        assert all(r.prob == probs[r.prob_index] for r in result)
        assert len(result) == len(got) == len(expected) * len(probs)
        for g, vals in expected.items():
            for i, q in enumerate(probs):
                assert got[(g, i)] == pytest.approx(_numpy(vals, q), abs=1e-9), (g, q)


def test_exact_percentiles_global(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 2, 4, 9]], "v double")
    rows = exact_percentiles(df, "v", [0.2, 0.4, 0.6, 0.8]).orderBy("prob_index")
    assert [r.percentile for r in rows.collect()] == [1.0, 1.0, 2.0, 4.0]


def test_exact_percentiles_empty(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_percentiles(df, "v", [0.5]).count() == 0
