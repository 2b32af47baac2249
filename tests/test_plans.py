"""Plan checks: pruning and pushdown reach the scan, and no Python runs per row."""

import inspect

from quayside.plans import customers, retail, shipping

PYTHON_EXEC = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
CROSS_PRODUCTS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(shipping.late_rate_by_market(spark, sf001))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas
    for line in read_schemas:
        assert "customer_street" not in line and "customer_password" not in line and "product_image" not in line


def test_selection_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(customers.exact_duplicate_orders(spark, sf001).filter("order_id > 5"))
    assert "PushedFilters: [IsNotNull(order_id), GreaterThan(order_id,5)]" in plan


def _simple_queries(module):
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ != module.__name__ or name.startswith("_"):
            continue
        if inspect.signature(fn).return_annotation not in ("DataFrame",):
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] != ["spark", "root"]:
            continue
        if any(p.default is inspect.Parameter.empty for p in params[2:] if p.kind is not p.VAR_KEYWORD):
            continue
        if "output" in [p.name for p in params] or name.endswith("_run") or name in {"source_inventory"}:
            continue
        yield name, fn


def test_no_python_or_cross_products_in_query_plans(spark, sf001):
    checked = 0
    for module in (shipping, customers, retail):
        for name, fn in _simple_queries(module):
            if name in {"duplicate_source_columns", "field_disposition", "shipping_validation_checks",
                        "shipping_entity_counts", "curated_orders_reload", "rfm_validation_checks"}:
                continue  # their results are built from collected scalars
            plan = _plan(fn(spark, sf001))
            assert not any(p in plan for p in PYTHON_EXEC), name
            assert not any(p in plan for p in CROSS_PRODUCTS), name
            checked += 1
    assert checked > 60
