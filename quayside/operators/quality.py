"""Data-quality audits: contracts, keys, duplicates, profiles and identities.

Audits are aggregates too.  Wide audits (one figure per column) unpivot the columns
into (field, value) rows so that every distinct count shares one shuffle with
map-side de-duplication, instead of expanding each row once per distinct count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from quayside.functions.stats import is_close, ratio
from quayside.functions.text import strip
from quayside.operators.quantiles import exact_percentiles


def _zero_signless(c: Column, dtype) -> Column:
    """Fold -0.0 into 0.0 so floating values compare as numbers, not as bit patterns."""
    return F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c) if isinstance(dtype, (DoubleType, FloatType)) else c


#: Audits of all columns take so many at a time.  Parquet reads each column on its own, and an
#: aggregate over many columns becomes a method too large for the Java machine to compile.
COLUMNS_AT_ONCE = 8


def _in_groups(columns: Sequence, size: int = COLUMNS_AT_ONCE) -> list[Sequence]:
    return [columns[i : i + size] for i in range(0, len(columns), size)]


def _unpivot_rows(values: dict[str, Column], name: str, value: str) -> Column:
    """An ``inline`` generator of (name, value) structs for a one-row frame."""
    return F.inline(F.array(*[F.struct(F.lit(k).alias(name), v.alias(value)) for k, v in values.items()]))


def source_contract(
    raw: DataFrame,
    parsed: DataFrame,
    expected_columns: int,
    required: Sequence[str] = ("order_id", "order_date", "shipping_date", "delivery_status"),
) -> DataFrame:
    """Shape and presence check; ``parsed`` holds the columns after date parsing."""
    agg = parsed.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in required]
    )
    passed = F.lit(len(raw.columns) == expected_columns)
    for c in required:
        passed = passed & (F.col(f"missing_{c}") == 0)
    return agg.select(
        "rows",
        F.lit(len(raw.columns)).cast("bigint").alias("columns"),
        *[f"missing_{c}" for c in required],
        passed.alias("passed"),
    )


def key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Every row whose key occurs more than once (run on de-duplicated rows)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    return df.withColumn("_n", n).filter(F.col("_n") > 1).drop("_n")


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Every copy of rows whose full value set occurs more than once (nulls equal).

    Repeated rows are found by a grouped count over all columns (copies collapse
    map-side), then the original rows are semi-joined back with null-safe keys, so
    each copy is emitted where it was read: a row repeated very many times is never
    regenerated by one task, and adaptive execution can split a skewed join key.
    """
    cols = df.columns
    repeated = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1).drop("_copies")
    keyed = repeated.select(*[F.col(c).alias(f"_k_{i}") for i, c in enumerate(cols)])
    cond = [df[c].eqNullSafe(keyed[f"_k_{i}"]) for i, c in enumerate(cols)]
    return df.join(keyed, cond, "left_semi")


def surplus_copies(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows and the surplus copies de-duplication drops."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    agg = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return agg.withColumn("surplus", F.col("rows") - F.col("distinct_rows"))


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is absent from the parent (left anti join)."""
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return child.join(keys, key, "left_anti")


def column_profile(raw: DataFrame, clean: dict[str, Column], order_key: str = "order_id") -> DataFrame:
    """Per column: rows, missing values, distinct values after cleaning, padded values.

    ``clean`` maps each column of ``raw`` to its cleaning expression (trimming,
    parsing).  Every column is read once: its cleaned values become rows, null where one is
    missing, and a value that was padded before adds a mark.  Counting equal rows then
    gives all figures.  Two order-grain rows close the profile; they are made from the
    order key's own row.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    places = {f: i for i, f in enumerate(raw.columns)}

    def cells(fields: Sequence[str]) -> DataFrame:
        # Column i has the number 2 * i and its marks the next one, as names would take more memory.
        values = {2 * places[f]: _zero_signless(clean[f], types[f]).cast("string") for f in fields}
        marks = {2 * places[f] + 1: F.when(F.col(f) != strip(F.col(f)), "") for f in fields if isinstance(types[f], StringType)}
        each = raw.select(*[c.alias(str(number)) for number, c in (values | marks).items()])
        rows = each.unpivot([], each.columns, "number", "value").select(F.col("number").cast("int"), "value")
        return rows.filter(F.col("value").isNotNull() | (F.col("number") % 2 == 0))

    counted = (
        reduce(DataFrame.unionByName, map(cells, _in_groups(raw.columns)))
        .groupBy("number", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    is_mark, missing = F.col("number") % 2 == 1, F.col("value").isNull()
    counts = counted.groupBy(F.floor(F.col("number") / 2).alias("place")).agg(
        F.sum(F.when(~is_mark, F.col("n"))).alias("rows"),
        F.sum(F.when(missing, F.col("n"))).alias("missing_count"),
        F.count_if(~is_mark & ~missing).alias("distinct_nonmissing"),
        F.sum(F.when(is_mark, F.col("n"))).alias("surrounding_whitespace_rows"),
    )
    # A table without rows still has a row for each of its columns.
    fields = raw.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, raw.columns))).alias("place", "field"))
    profile = (
        fields.join(counts, "place", "left")
        .fillna(0)
        .select(
            "field",
            "rows",
            "missing_count",
            ratio("missing_count", "rows").alias("missing_pct"),
            "distinct_nonmissing",
            "surrounding_whitespace_rows",
        )
        .withColumn("constant_nonmissing", F.col("distinct_nonmissing") <= 1)
    )

    def grain_row(name: str, rows: str) -> Column:
        none = F.lit(0).cast("bigint")
        parts = [F.lit(name), F.col(rows), none, F.lit(0.0), F.col("distinct_nonmissing"), none, F.lit(False)]
        return F.struct(*[c.alias(n) for n, c in zip(profile.columns, parts, strict=True)])

    own = F.struct(*profile.columns)
    with_grain = F.array(own, grain_row(f"{order_key} (order grain)", "rows"), grain_row("order-level rows", "distinct_nonmissing"))
    return profile.select(F.inline(F.when(F.col("field") == order_key, with_grain).otherwise(F.array(own))))


#: Rows that are compared on the driver before any whole column is.
FIRST_ROWS = 1000


def equal_column_pairs(df: DataFrame) -> list[tuple[str, str]]:
    """Pairs of same-typed columns equal on every row (two nulls equal), in column order.

    Columns that differ in the first rows are no pair, so only the others are read in
    full, and the pairs left are checked on every row with null-safe equality.  If these
    are too many for one aggregate, an order-free sum of hashes per column comes first,
    which leaves only columns holding the same multiset of values.  Hashes of the first
    rows and one number per column are all that reaches the driver.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    # Hashes of 28 bits, as their sum is a plain number for up to 2**35 rows.
    hashes = {c: F.xxhash64(_zero_signless(F.col(c), t)).bitwiseAND((1 << 28) - 1).alias(c) for c, t in types.items()}

    def alike(pairs: Iterable[tuple[str, str]], prints: dict[str, object]) -> list[tuple[str, str]]:
        return [(a, b) for a, b in pairs if types[a] == types[b] and prints[a] == prints[b]]

    first = df.limit(FIRST_ROWS).select(*hashes.values()).collect()
    candidates = alike(combinations(types, 2), {c: [row[i] for row in first] for i, c in enumerate(types)})
    if len(candidates) > COLUMNS_AT_ONCE:
        sums = {}
        for group in _in_groups([c for c in types if any(c in pair for pair in candidates)]):
            sums |= df.agg(*[F.sum(hashes[c]).alias(c) for c in group]).first().asDict()
        candidates = alike(candidates, sums)
    if not candidates:
        return []
    checks = df.agg(
        *[F.bool_and(F.col(a).eqNullSafe(F.col(b))).alias(f"c{k}") for k, (a, b) in enumerate(candidates)]
    ).first()
    return [pair for k, pair in enumerate(candidates) if checks[f"c{k}"] is not False]


def label_collisions(df: DataFrame, label: str, ident: str) -> DataFrame:
    """Labels that carry more than one distinct id, with the ids sorted and listed."""
    pairs = df.select(label, ident).filter(F.col(ident).isNotNull()).distinct()
    counted = pairs.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(label))).filter(F.col("_n") > 1)
    return counted.groupBy(label).agg(
        F.array_join(F.sort_array(F.collect_list(ident)).cast("array<string>"), ", ").alias(f"{ident}s"),
        F.count(F.lit(1)).alias(f"{ident}_count"),
    )


def identity_residuals(df: DataFrame, identities: dict[str, Column], tolerance: float = 0.01) -> DataFrame:
    """How well money identities hold: rows within tolerance, median and max |residual|.

    The median is exact but distributed (see ``exact_percentiles``), since residuals
    of floating-point money take very many distinct values.
    """
    long = df.select(_unpivot_rows(identities, "identity_test", "residual")).withColumn("_abs", F.abs("residual"))
    agg = long.groupBy("identity_test").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_if(F.coalesce(F.col("_abs") <= tolerance, F.lit(False))).alias("within_tolerance"),
        F.max("_abs").alias("max_absolute_residual"),
    )
    medians = exact_percentiles(long, "_abs", [0.5], ["identity_test"]).select(
        "identity_test", F.col("percentile").alias("median_absolute_residual")
    )
    return agg.join(medians, "identity_test", "left").select(
        "identity_test",
        "item_rows",
        "within_tolerance",
        F.lit(float(tolerance)).alias("tolerance"),
        "median_absolute_residual",
        "max_absolute_residual",
    )


def shipping_identities() -> dict[str, Column]:
    """The four money identities of the shipping extract, as residual expressions."""
    return {
        "sales_minus_quantity_times_price": F.col("sales") - F.col("order_item_quantity") * F.col("order_item_product_price"),
        "total_minus_sales_minus_discount": F.col("order_item_total") - (F.col("sales") - F.col("order_item_discount")),
        "discount_minus_sales_times_discount_rate": F.col("order_item_discount")
        - F.col("sales") * F.col("order_item_discount_rate"),
        "profit_minus_total_times_profit_ratio": F.col("order_profit_per_order")
        - F.col("order_item_total") * F.col("order_item_profit_ratio"),
    }


def grain_consistency(grain: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per order-level field, the orders whose items hold more than one value."""
    agg = grain.agg(*[F.count_if(F.col(f"{f}__varies")).alias(f) for f in fields])
    return agg.select(_unpivot_rows({f: F.col(f) for f in fields}, "field", "varying_orders"))


def negative_profit(items: DataFrame, by: str = "delivery_status", profit: str = "order_profit_per_order") -> DataFrame:
    """Item rows and rows with negative profit per group (null is not negative)."""
    agg = items.groupBy(by).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_if(F.coalesce(F.col(profit) < 0, F.lit(False))).alias("negative_profit_items"),
    )
    return agg.withColumn("negative_profit_share", ratio("negative_profit_items", "item_rows"))


def recording_patterns(orders: DataFrame, where: Column, columns: Sequence[str], count_name: str) -> DataFrame:
    """Frequency of how a set of orders is recorded."""
    return orders.filter(where).groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))


def dimension_values(orders: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Distinct non-null values of each dimension as text, for filter domains."""
    text = orders.select(*[F.col(d).cast("string").alias(d) for d in dimensions])
    return text.unpivot([], list(dimensions), "dimension", "value").filter(F.col("value").isNotNull()).distinct()


def same_day_twelve_hours(hours: Column) -> Column:
    """Same Day convention: the shipment is recorded 12 hours after the order."""
    return is_close(hours, F.lit(12.0))


def check_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Per named row rule: rows checked and rows failing it (a null result fails).

    All rules are evaluated in one aggregate.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(f"r{i}") for i, rule in enumerate(rules.values())],
    )
    long = agg.select(
        "_rows",
        F.inline(
            F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("failing_rows")) for i, name in enumerate(rules)])
        ),
    )
    return long.select("rule", F.col("_rows").alias("rows"), "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


def reconcile(
    detail: DataFrame, summary: DataFrame, measures: dict[str, str], rtol: float = 1e-5, atol: float = 1e-8
) -> DataFrame:
    """Whether summary totals equal detail totals: one row per (detail, summary) pair.

    ``measures`` maps a detail column to the summary column that should add up to
    the same total.  The detail side is one aggregate row; summary totals are scalar
    subqueries.
    """
    d = detail.agg(*[F.sum(c).cast("double").alias(f"d{i}") for i, c in enumerate(measures)])
    totals = [summary.agg(F.sum(c).cast("double")).scalar() for c in measures.values()]
    joined = d.select("*", *[t.alias(f"s{i}") for i, t in enumerate(totals)])
    rows = [
        F.struct(
            F.lit(f"{a} = {b}").alias("measure"),
            F.col(f"d{i}").alias("detail_total"),
            F.col(f"s{i}").alias("summary_total"),
            F.coalesce(is_close(F.col(f"s{i}"), F.col(f"d{i}"), rtol, atol), F.col(f"d{i}").isNull() & F.col(f"s{i}").isNull()).alias(
                "passed"
            ),
        )
        for i, (a, b) in enumerate(measures.items())
    ]
    return joined.select(F.inline(F.array(*rows)))


def convention_checks(orders: DataFrame) -> DataFrame:
    """How often the shipping recording conventions hold, with matching and total orders.

    Same Day orders are recorded 12 hours after the order; First Class eligible
    orders as 2 actual and 1 scheduled day; late orders have a positive day gap.
    """
    same_day = F.coalesce(F.col("shipping_mode") == "Same Day", F.lit(False))
    first = F.coalesce(F.col("shipping_mode") == "First Class", F.lit(False)) & F.col("eligible")
    late = F.col("eligible") & F.col("is_late")
    agg = orders.agg(
        F.count_if(same_day).alias("sd"),
        F.count_if(same_day & F.coalesce(same_day_twelve_hours(F.col("shipment_elapsed_hours")), F.lit(False))).alias("sd_ok"),
        F.count_if(first).alias("fc"),
        F.count_if(first & (F.col("actual_days") == 2) & (F.col("scheduled_days") == 1)).alias("fc_ok"),
        F.count_if(late).alias("lt"),
        F.count_if(late & (F.col("duration_gap_days") > 0)).alias("lt_ok"),
    )
    rows = [
        ("same_day_12_hours", "sd_ok", "sd"),
        ("first_class_2_actual_1_scheduled", "fc_ok", "fc"),
        ("late_with_positive_gap", "lt_ok", "lt"),
    ]
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("convention"), F.col(ok).alias("matching_orders"), F.col(tot).alias("orders"))
                    for n, ok, tot in rows
                ]
            )
        )
    ).withColumn("share", ratio("matching_orders", "orders"))
