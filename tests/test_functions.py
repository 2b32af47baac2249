import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.functions import parse_export_timestamp, rate_interval, strip, title_label


def test_strip_removes_unicode_padding(spark):
    df = spark.createDataFrame([(" a ",), ("\tb ",), (" c d　",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(strip("s")).collect()]
    assert got == ["a", "b", "c d", None, ""]


def test_title_label_starts_words_after_any_non_letter(spark):
    rows = [("home-office",), ("toys &  games",), ("\tSPORTS and  outdoors ",), ("3d printers",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(title_label("s")).collect()]
    assert got == ["Home-Office", "Toys & Games", "Sports And Outdoors", "3D Printers", None]


def test_parse_export_timestamp(spark):
    df = spark.createDataFrame([("2/7/2024 4:05",), ("12/31/2023 23:59",), ("13/1/2024 1:00",), ("junk",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_export_timestamp("s")).collect()]
    assert got == [dt.datetime(2024, 2, 7, 4, 5), dt.datetime(2023, 12, 31, 23, 59), None, None, None]
    assert df.select(parse_export_timestamp("s")).schema[0].dataType.typeName() == "timestamp_ntz"


@pytest.mark.parametrize(
    "k,n,method,low,high",
    [
        (3, 11, "wide", 0.059640441157706, 0.603465452918672),
        (53, 53, "wide", 0.931214840016236, 1.0),
        (3, 11, "wilson", 0.09746059290024889, 0.5656453011761291),
    ],
)
def test_rate_interval_published_values(spark, k, n, method, low, high):
    lo, hi = rate_interval(F.lit(k), F.lit(n), method)
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert row.lo == pytest.approx(low, abs=1e-12)
    assert row.hi == pytest.approx(high, abs=1e-12)


def test_rate_interval_empty_is_null(spark):
    lo, hi = rate_interval(F.lit(0), F.lit(0))
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert row.lo is None and row.hi is None


def test_rate_interval_counts_beyond_int_range(spark):
    lo, hi = rate_interval(F.lit(36048).cast("int"), F.lit(62897).cast("int"))
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert 0.56 < row.lo < row.hi < 0.58


def test_padded_timestamp_is_stripped_once(spark):
    df = spark.createDataFrame([("\t2/7/2024 4:05 ",), ("2/7/2024 4:05",), ("2024-02-07 04:05",), ("1/1/2024 24:00",)], "s string")
    parsed = df.select(parse_export_timestamp(strip("s")).alias("t"))
    assert [r.t for r in parsed.collect()] == [dt.datetime(2024, 2, 7, 4, 5)] * 2 + [None, None]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("trim(") <= 1


def test_strip_passes_visible_ends_on(spark):
    df = spark.createDataFrame([("a\tb",), ("é ",), ("a\x85",), ("　",), ("~",)], "s string").select(strip("s").alias("s"))
    assert [r.s for r in df.collect()] == ["a\tb", "é", "a", "", "~"]
    assert "CASE WHEN" in df._jdf.queryExecution().optimizedPlan().toString()
