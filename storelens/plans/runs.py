"""End-to-end runs that produce and store many reports at once.

Each run writes every dataset it builds as its own Parquet table under an
output folder (`<out>/<dataset>`) and returns a small manifest (dataset,
rows) read back from what was written.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import (
    accounts,
    churn,
    customers,
    features,
    forecast,
    funnel,
    inventory,
    products,
    quality,
    revenue,
    segmentation,
)
from storelens.session import materialize, stored, work_dir
from storelens.sources.curate import curate_raw_tables, load_curated
from storelens.sources.tables import ShopTables, load_tables

MANIFEST_SCHEMA = "dataset string, rows bigint"


def _store(spark: SparkSession, out: str, datasets: dict[str, DataFrame]) -> DataFrame:
    """Write each dataset to `out/<name>` (replacing earlier output) and return
    the manifest of what was written."""
    rows = []
    for name, df in datasets.items():
        target = os.path.join(out, name)
        df.write.mode("overwrite").parquet(target)
        rows.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def kpi_datasets(t: ShopTables) -> dict[str, DataFrame]:
    """The twelve standing KPI queries over one set of tables."""
    orders, shoppers = t.unique_orders(), t.unique_shoppers()
    sessions = t.unique_sessions()
    sold = products.sold_lines(t.lines, orders, t.products, distinct=not t.curated)
    any_status = products.sold_lines(t.lines, orders, t.products, status=None, distinct=not t.curated)
    return {
        "monthly_revenue_trend": revenue.monthly_revenue_trend(orders),
        "category_revenue": products.category_revenue(sold),
        "cohort_retention": customers.cohort_retention(orders),
        "rfm_ntile": customers.rfm_ntile(customers.delivered_rfm(orders)),
        "exit_page_analysis": funnel.exit_page_analysis(sessions),
        "top_products": products.top_products(sold, t.products),
        "channel_order_value": revenue.channel_order_value(orders, shoppers),
        "customer_ltv": customers.customer_ltv(orders, shoppers),
        "payment_share_by_city": revenue.payment_share_by_city(orders, shoppers),
        "weekly_rolling_revenue": revenue.weekly_rolling_revenue(orders),
        "category_cancellations": products.category_cancellations(any_status),
        "device_conversion": funnel.device_conversion(sessions),
    }


def kpi_query_batch(spark: SparkSession, raw_path: str, out: str | None = None) -> DataFrame:
    """Curate the raw tables, run the twelve KPI queries over the curated copy
    and store each result as its own table."""
    out = out or work_dir(spark, "kpi_query_batch")
    curate_raw_tables(spark, raw_path, out).collect()
    curated = load_curated(spark, out)
    return _store(spark, os.path.join(out, "kpi"), kpi_datasets(curated))


def dashboard_datasets(
    t: ShopTables, start: dt.date, end: dt.date, cities: Sequence[str]
) -> dict[str, DataFrame]:
    """KPI cards for the chosen window and cities, and the data behind the
    dashboard's five tabs (revenue, products, customers, funnel, forecast).

    What several datasets read is stored once."""
    orders, shoppers = stored(t.unique_orders()), t.unique_shoppers()
    selected = materialize(revenue.filter_orders(orders, shoppers, start, end, cities))
    sold = materialize(products.sold_lines(t.lines, orders, t.products, distinct=not t.curated))
    base = materialize(customers.rfm_base(orders, shoppers))
    rfm = materialize(customers.rfm_quantile(base))
    sessions = stored(t.unique_sessions("device", "channel", "pages_viewed", "duration_seconds", "converted"))
    series = forecast.dashboard_series(orders)
    fc = forecast.forecast(series, train_periods=None, ddof=1, month_start=True)
    return {
        "kpi_summary": revenue.kpi_summary(selected),
        "period_over_period": revenue.period_over_period(orders, shoppers, start, end, cities),
        "payment_mix": revenue.payment_mix(selected),
        "top_cities": revenue.top_cities(selected, shoppers),
        "monthly_revenue_scaled": revenue.monthly_revenue_scaled(orders),
        "category_revenue": products.category_revenue(sold),
        "product_leaderboard": products.product_leaderboard(sold, t.products),
        "category_discounts": products.category_discounts(sold),
        "active_catalog": products.active_catalog(t.products),
        "rfm_segment_counts": customers.rfm_segment_counts(rfm),
        "buyers_by_channel": customers.buyers_by_channel(base),
        "buyer_age_histogram": customers.buyer_age_histogram(base),
        "rfm_heatmap": customers.rfm_heatmap(rfm),
        "city_segment_counts": customers.city_segment_counts(rfm),
        "segment_spend_distribution": customers.segment_spend_distribution(rfm),
        "session_funnel": funnel.session_funnel(sessions),
        "device_conversion": funnel.device_conversion(sessions),
        "channel_conversion": funnel.channel_conversion(sessions),
        "dashboard_forecast": fc.select("step", "ds", "forecast", "lower", "upper"),
        "forecast_summary": forecast.forecast_summary(fc),
    }


def dashboard_refresh(
    spark: SparkSession,
    path: str,
    start: dt.date = revenue.FILTER_START,
    end: dt.date = revenue.FILTER_END,
    cities: Sequence[str] = revenue.FILTER_CITIES,
    out: str | None = None,
) -> DataFrame:
    """Recompute and store everything the dashboard shows for one filter choice."""
    out = out or work_dir(spark, "dashboard_refresh")
    return _store(spark, out, dashboard_datasets(load_tables(spark, path), start, end, cities))


def within(t: ShopTables, start: dt.date, end: dt.date, cities: Sequence[str]) -> ShopTables:
    """The tables as they look through the dashboard's filter: orders and
    sessions dated in [start, end] of shoppers in `cities`. With no cities, all
    orders and sessions in the range stay, anonymous sessions too.

    Both are stored once, since every filtered report reads them.
    """
    orders = materialize(revenue.filter_orders(t.unique_orders(), t.shoppers, start, end, cities))
    sessions = t.unique_sessions().where(F.to_date("session_start").between(F.lit(start), F.lit(end)))
    if cities:
        sessions = sessions.join(revenue.shoppers_in_cities(t.shoppers, cities), "customer_id", "left_semi").select(*t.sessions.columns)
    lines = t.lines if t.curated else products.lines_by_order(t.lines.drop("unit_price"))
    return ShopTables(t.unique_shoppers(), t.products, orders, lines, materialize(sessions), curated=True)


def filtered_datasets(t: ShopTables) -> dict[str, tuple[str, DataFrame]]:
    """The dashboard's reports over the tables `t`, each with its key column."""
    sold = materialize(products.sold_lines(t.lines, t.orders, t.products, distinct=False))
    buyers = materialize(customers.rfm_base(t.orders, t.shoppers))
    return {
        "monthly_revenue_trend": ("month", revenue.monthly_revenue_trend(t.orders)),
        "category_revenue": ("category", products.category_revenue(sold)),
        "category_discounts": ("category", products.category_discounts(sold)),
        "product_leaderboard": ("product_id", products.product_leaderboard(sold, t.products)),
        "payment_mix": ("payment_method", revenue.payment_mix(t.orders)),
        "rfm_segment_counts": ("rfm_segment", customers.rfm_segment_counts(materialize(customers.rfm_quantile(buyers)))),
        "buyers_by_channel": ("acquisition_channel", customers.buyers_by_channel(buyers)),
        "session_funnel": ("depth", funnel.session_funnel(t.sessions)),
        "device_conversion": ("device", funnel.device_conversion(t.sessions)),
        "channel_conversion": ("channel", funnel.channel_conversion(t.sessions)),
    }


def as_metrics(report: str, key: str, df: DataFrame) -> DataFrame:
    """A report as one row per report row and number: report, item (the key as
    text), metric (the column) and value."""
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != key]
    values = df.select(F.col(key).cast("string").alias("item"), *[F.col(c).cast("double").alias(c) for c in numbers])
    return values.unpivot("item", numbers, "metric", "value").select(F.lit(report).alias("report"), "item", "metric", "value")


def filtered_reports(spark: SparkSession, path: str, start: dt.date, end: dt.date, cities: Sequence[str]) -> DataFrame:
    """Every report of the dashboard for one choice of dates and cities, so that
    all tabs show the same period and shoppers."""
    datasets = filtered_datasets(within(load_tables(spark, path), start, end, cities))
    return reduce(DataFrame.unionByName, [as_metrics(name, key, df) for name, (key, df) in datasets.items()])


def eda_datasets(t: ShopTables) -> dict[str, DataFrame]:
    """The twelve exploratory chart datasets and the data-quality report. Orders
    and sessions are stored once, since most of them read those."""
    orders, shoppers = stored(t.unique_orders()), t.unique_shoppers()
    sold = products.sold_lines(t.lines, orders, t.products, distinct=not t.curated)
    sessions = stored(t.unique_sessions("device", "pages_viewed", "duration_seconds", "converted"))
    series = revenue.resample_revenue(orders)
    return {
        "revenue_series": series,
        "peak_period": revenue.peak_period(series),
        "category_revenue": products.category_revenue(sold),
        "order_status_mix": revenue.order_status_mix(orders),
        "age_histogram_by_gender": customers.age_histogram_by_gender(shoppers),
        "customer_segment_mix": customers.customer_segment_mix(shoppers),
        "channel_order_value": revenue.channel_order_value(orders, shoppers),
        "session_funnel": funnel.session_funnel(sessions),
        "device_conversion": funnel.device_conversion(sessions),
        "payment_mix": revenue.payment_mix(orders),
        "top_cities": revenue.top_cities(orders, shoppers),
        "price_distribution": products.price_distribution(t.products),
        "discount_sample": products.discount_sample(t.lines, orders, t.products),
        "data_quality_report": quality.data_quality_report(t.raw(), orders, shoppers),
    }


def eda_chart_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Store the exploratory chart datasets and the data-quality report."""
    out = out or work_dir(spark, "eda_chart_report")
    return _store(spark, out, eda_datasets(load_tables(spark, path)))


def customer_model_run(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Build the customer feature table once, then train and score the churn
    forest, segment customers with k-means and forecast monthly revenue."""
    out = out or work_dir(spark, "customer_model_run")
    t = load_tables(spark, path)
    orders = t.unique_orders()
    lines = products.sold_lines(t.lines, orders, t.products, status=None, order_cols=("order_id", "customer_id"))
    feats = materialize(
        features.customer_features(
            features.customer_tenure(t.unique_shoppers()),
            features.order_features(orders),
            features.category_diversity(lines),
            features.session_features(t.unique_sessions()),
        )
    )
    labelled = feats.withColumn("churned", (F.col("recency_days") > features.CHURN_AFTER_DAYS).cast("int"))
    split = materialize(churn.stratified_split(labelled))
    model = churn.train_churn(split.where(F.col("split") == "train"))
    scored = churn.score_churn(model, split, keep=["churned", "monetary", "recency_days", "split"])
    test_scored = scored.where(F.col("split") == "test")
    z = materialize(segmentation.standardize(feats))
    clusters = segmentation.segment_customers(z, feats.select("customer_id", "monetary"))
    profiles = segmentation.cluster_profiles(feats, clusters)
    banded = scored.withColumnRenamed("churn_probability", "score")
    monthly = forecast.monthly_series(orders)
    return _store(
        spark,
        out,
        {
            "customer_features": feats,
            "churn_scores": scored,
            "churn_test_auc": churn.roc_auc(test_scored, score="churn_probability"),
            "churn_confusion": churn.confusion_matrix(test_scored),
            "churn_risk_bands": churn.churn_risk_bands(banded),
            "revenue_at_risk": churn.revenue_at_risk(banded),
            "feature_importance": spark.createDataFrame(
                churn.feature_importance(model), "rank int, feature string, importance double"
            ),
            "segments": segmentation.name_clusters(profiles, clusters),
            "cluster_profiles": profiles,
            "revenue_backtest": forecast.backtest(monthly),
            "revenue_forecast": forecast.forecast(monthly),
        },
    )


def model_run_report(spark: SparkSession, feats: DataFrame, orders: DataFrame, out: str) -> DataFrame:
    """One run of the churn, segmentation and forecast models over the feature
    table `feats`: the stored results go to `out`, and the figures of the same
    fitted models come back as one row."""
    labelled = feats.withColumn("churned", (F.col("recency_days") > features.CHURN_AFTER_DAYS).cast("int"))
    split = materialize(churn.stratified_split(labelled))
    model = churn.train_churn(split.where(F.col("split") == "train"))
    scored = materialize(churn.score_churn(model, split, keep=["churned", "monetary", "recency_days", "split"]))
    tested = scored.where(F.col("split") == "test")
    folds = materialize(churn.cross_validate(materialize(churn.fold_of(labelled))))

    z = materialize(segmentation.standardize(feats))
    clusters = materialize(segmentation.segment_customers(z, feats.select("customer_id", "monetary")))
    plane = materialize(segmentation.pca_projection(z))
    profiles = segmentation.named_profiles(segmentation.cluster_profiles(feats, clusters))
    monthly = forecast.monthly_series(orders)
    _store(
        spark,
        out,
        {
            "churn_scores": scored.withColumn("band", churn.risk_band(F.col("churn_probability"))),
            "churn_report": churn.classification_report(churn.confusion_matrix(tested)),
            "cluster_profiles": profiles,
            "segments": clusters.join(plane.select("customer_id", "pc1", "pc2"), "customer_id"),
            "revenue_forecast": forecast.forecast(monthly),
        },
    )
    # One row from each model.
    parts = [
        labelled.agg(F.count(F.lit(1)).alias("shoppers"), F.avg("churned").alias("churn_rate")),
        churn.roc_auc(tested, score="churn_probability").select(F.col("auc").alias("test_auc")),
        folds.agg(F.avg("auc").alias("cv_auc_mean"), F.stddev_pop("auc").alias("cv_auc_std")),
        churn.revenue_at_risk(scored, score="churn_probability").select("revenue_at_risk"),
        segmentation.silhouette_estimate(segmentation.cluster_points(z, clusters, segmentation.Z_COLUMNS)).select("silhouette"),
        plane.agg(F.max("explained_pct_1").alias("explained_pct_1"), F.max("explained_pct_2").alias("explained_pct_2")),
        forecast.backtest(monthly).select(F.col("mae").alias("forecast_mae"), F.col("mape_pct").alias("forecast_mape_pct")),
    ]
    report = parts[0].withColumn("_k", F.lit(1))
    for part in parts[1:]:
        report = report.join(part.withColumn("_k", F.lit(1)), "_k")
    report.drop("_k").write.parquet(os.path.join(out, "figures"))
    return spark.read.parquet(os.path.join(out, "figures"))


def _with_summary(spark: SparkSession, out: str, rows: DataFrame, name: str, summary) -> DataFrame:
    """Store `rows`, then `summary(rows)` as `out/<name>`, and return the stored rows."""
    rows.write.mode("overwrite").parquet(os.path.join(out, "rows"))
    rows = spark.read.parquet(os.path.join(out, "rows"))
    summary(rows).write.mode("overwrite").parquet(os.path.join(out, name))
    return rows


def attribute_orders(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Credit delivered orders to visits, and store the totals per channel."""
    t = load_tables(spark, path)
    orders = t.unique_orders("customer_id", "order_date", "status", "total_amount")
    rows = accounts.attribute_orders(orders, t.unique_sessions("customer_id", "session_start", "channel"))
    return _with_summary(spark, out or work_dir(spark, "attribute_orders"), rows, "channels", accounts.credited_channels)


def segment_history(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Monthly segments of every buyer, and the moves between them as a table."""
    orders = load_tables(spark, path).unique_orders("customer_id", "order_date", "status", "total_amount")
    return _with_summary(spark, out or work_dir(spark, "segment_history"), customers.segment_history(orders), "moves", customers.segment_moves)


def unified_customers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Totals per person; the person of every account is stored beside them."""
    out = out or work_dir(spark, "unified_customers")
    t = load_tables(spark, path)
    accounts.account_persons(t.shoppers).write.mode("overwrite").parquet(os.path.join(out, "persons"))
    persons = spark.read.parquet(os.path.join(out, "persons"))
    orders = t.unique_orders("customer_id", "order_date", "status", "total_amount")
    return accounts.unified_customers(persons, orders, t.unique_sessions("customer_id"))


def inventory_forecast(spark: SparkSession, path: str, out: str) -> DataFrame:
    """When each listed product runs out of stock. The monthly forecasts behind
    it are stored as `out/monthly`."""
    t = load_tables(spark, path)
    cols = {"line_cols": ("item_id", "order_id", "product_id", "quantity"), "product_cols": ("product_id",), "order_cols": ("order_id", "order_date", "status")}
    demand = inventory.product_demand(products.sold_lines(t.lines, t.unique_orders("order_date", "status"), t.products, **cols), t.products)
    inventory.monthly_demand(demand).write.parquet(os.path.join(out, "monthly"))
    return inventory.stock_outlook(spark.read.parquet(os.path.join(out, "monthly")), t.products)


def segment_profiles(spark: SparkSession, feats: DataFrame, out: str) -> DataFrame:
    """Profile, name and radar values of the k-means segments of the feature table
    `feats`. The segment of every shopper is stored as `out/segments`."""
    z = materialize(segmentation.standardize(feats))
    clusters = materialize(segmentation.segment_customers(z, feats.select("customer_id", "monetary")))
    report = materialize(segmentation.segment_report(segmentation.cluster_profiles(feats, clusters)))
    names = F.broadcast(report.select("cluster", "segment_name"))
    clusters.join(names, "cluster").select("customer_id", "cluster", "segment_name").write.parquet(os.path.join(out, "segments"))
    return report
