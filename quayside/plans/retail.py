"""Retail profitability jobs over a store's transaction sheet (``store_transactions``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import retail
from quayside.plans.outputs import job_folder, write_tables
from quayside.sources.tables import read_table

TABLE = "store_transactions"


def clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean transactions with measures and the audit columns of the cleaning."""
    return retail.clean_transactions(read_table(spark, root, TABLE))


def retail_tables(spark: SparkSession, root: str, cleaned: DataFrame, ratio_limit: float = 3.0) -> dict[str, DataFrame]:
    """Every retail output computed from a clean transaction table."""
    flagged = retail.suspicious_prices(cleaned, ratio_limit)
    return {
        "retail_data_quality": retail.data_quality(read_table(spark, root, TABLE), cleaned, flagged),
        "suspicious_prices": flagged,
        "retail_kpis": retail.retail_kpis(cleaned),
        "monthly_profitability": retail.monthly_profitability(cleaned),
        "retail_profitability_by_dimension": retail.profitability_by(cleaned),
        "top_products": retail.top_products(cleaned),
        "profit_change_effects": retail.profit_change_effects(cleaned),
    }


def retail_profitability_run(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Whole retail job: write the clean table and every summary; return the clean table.

    The clean table (with its audit columns) is written once and every summary reads
    the written copy.
    """
    folder = output or job_folder(spark, "retail", root)
    write_tables({"transactions_clean_audit": clean(spark, root)}, folder)
    cleaned = spark.read.parquet(f"{folder}/transactions_clean_audit")
    tables = {"transactions_clean": retail.profit_table(cleaned), **retail_tables(spark, root, cleaned)}
    write_tables(tables, folder)
    return spark.read.parquet(f"{folder}/transactions_clean")


def retail_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """One-row account of the cleaning."""
    c = clean(spark, root)
    return retail.data_quality(read_table(spark, root, TABLE), c, retail.suspicious_prices(c))


def suspicious_prices(spark: SparkSession, root: str, ratio_limit: float = 3.0) -> DataFrame:
    """Transactions priced far from their product's median, flagged for review."""
    return retail.suspicious_prices(clean(spark, root), ratio_limit)


def retail_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline retail figures."""
    return retail.retail_kpis(clean(spark, root))


def monthly_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Retail figures per month with the effective discount rate."""
    return retail.monthly_profitability(clean(spark, root))


def retail_profitability_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Retail figures per category and region with sales and margin ranks."""
    return retail.profitability_by(clean(spark, root))


def top_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Best-selling products by net sales."""
    return retail.top_products(clean(spark, root), n)


def filtered_retail_kpis(
    spark: SparkSession,
    root: str,
    months: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    customer_types: Sequence[str] | None = None,
) -> DataFrame:
    """Headline retail figures for a selection."""
    selected = retail.filter_retail(clean(spark, root), months, regions, categories, customer_types)
    return retail.retail_kpis(selected)


def retail_salesperson_performance(spark: SparkSession, root: str) -> DataFrame:
    """Net sales, profit, margin and discount rate per salesperson, ranked by net sales."""
    return retail.salesperson_performance(clean(spark, root))


def profit_change_effects(spark: SparkSession, root: str) -> DataFrame:
    """Why profit changed from month to month: volume, price, discount, unit cost or assortment."""
    return retail.profit_change_effects(clean(spark, root))
