"""Quayside: Spark DataFrame operators for order, shipment and customer analytics.

Three families of jobs share one set of column expressions and sources:

* shipping reliability (late rates with intervals, trends, comparable runs, audits),
* customer value (RFM scoring, segments, cohorts, dashboard selections),
* retail profitability (cleaning a transaction sheet, KPIs by period and dimension).

Every operator takes and returns a lazy ``DataFrame``; only validation gates and
sinks run Spark actions.
"""

__version__ = "0.1.0"
