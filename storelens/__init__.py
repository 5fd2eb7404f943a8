"""storelens: retail and e-commerce analytics as Spark DataFrame jobs.

The library reads five raw shop tables (shoppers, catalogue products, orders,
order lines and web sessions) and computes revenue and product KPIs, customer
scores, a web funnel, data-quality checks, customer features and the churn,
segmentation and forecast models that feed a dashboard.

Every operator takes and returns lazy DataFrames, so Catalyst can push filters
and projections into the Parquet scans and plan joins and aggregations for the
cluster it runs on.
"""

from storelens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
