"""Report jobs: each reads the shop tables under `path` and returns one result
DataFrame, lazily. They are the entry points a scheduler or notebook calls;
the operators they compose live in `storelens.operators`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import (
    accounts,
    baskets,
    churn,
    customers,
    features,
    forecast,
    funnel,
    pricing,
    products,
    quality,
    revenue,
    segmentation,
)
from storelens.plans import runs
from storelens.session import materialize
from storelens.sources import curate
from storelens.sources.tables import TABLES, ShopTables, load_tables
from storelens.sources.versions import home_of, new_version, stored_once
from storelens.streaming import live

# Order columns that reports read besides the key. Each report names the columns
# it needs: a column that takes part in a distinct cannot be pruned any more.
SALES = ("order_date", "status", "total_amount")
BUYER_SALES = ("customer_id", *SALES)
TENURE_INPUTS = ("age", "gender", "city", "segment", "acquisition_channel", "is_active", "signup_date")

# ---------------------------------------------------------------- revenue and orders


def monthly_revenue_trend(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_revenue_trend(load_tables(spark, path).unique_orders(*SALES))


def monthly_revenue_scaled(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_revenue_scaled(load_tables(spark, path).unique_orders(*SALES))


def resample_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.resample_revenue(load_tables(spark, path).unique_orders(*SALES))


def peak_period(spark: SparkSession, path: str) -> DataFrame:
    return revenue.peak_period(revenue.resample_revenue(load_tables(spark, path).unique_orders(*SALES)))


def weekly_rolling_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.weekly_rolling_revenue(load_tables(spark, path).unique_orders(*SALES))


def centered_rolling_mean(spark: SparkSession, path: str) -> DataFrame:
    weekly = revenue.delivered_series(load_tables(spark, path).unique_orders(*SALES), "week")
    return revenue.centered_rolling_mean(weekly)


def filter_orders(
    spark: SparkSession, path: str, start: dt.date = revenue.FILTER_START, end: dt.date = revenue.FILTER_END, cities: Sequence[str] = revenue.FILTER_CITIES
) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.filter_orders(t.unique_orders(), t.shoppers, start, end, cities)


def filter_domain(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.filter_domain(t.orders, t.shoppers)


def kpi_summary(
    spark: SparkSession, path: str, start: dt.date = revenue.FILTER_START, end: dt.date = revenue.FILTER_END, cities: Sequence[str] = revenue.FILTER_CITIES
) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.kpi_summary(revenue.filter_orders(t.unique_orders(*BUYER_SALES), t.shoppers, start, end, cities))


def period_over_period(
    spark: SparkSession, path: str, start: dt.date = revenue.FILTER_START, end: dt.date = revenue.FILTER_END, cities: Sequence[str] = revenue.FILTER_CITIES
) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.period_over_period(t.unique_orders(*BUYER_SALES), t.shoppers, start, end, cities)


def order_status_mix(spark: SparkSession, path: str) -> DataFrame:
    return revenue.order_status_mix(load_tables(spark, path).unique_orders("status"))


def payment_mix(spark: SparkSession, path: str) -> DataFrame:
    return revenue.payment_mix(load_tables(spark, path).unique_orders("status", "payment_method", "total_amount"))


def top_cities(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.top_cities(t.unique_orders("customer_id", "status", "total_amount"), t.unique_shoppers("city"))


def channel_order_value(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.channel_order_value(t.unique_orders("customer_id", "status", "total_amount"), t.unique_shoppers("acquisition_channel"))


def payment_share_by_city(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.payment_share_by_city(t.unique_orders("customer_id", "payment_method"), t.unique_shoppers("city"))


# ---------------------------------------------------------------- products and categories


def _sold(
    spark: SparkSession, path: str, *line_cols: str, status: str | None = "Delivered", product_cols: tuple[str, ...] = ("category",)
) -> tuple[DataFrame, DataFrame]:
    """Sold lines with the named line and product columns, and the catalogue."""
    t = load_tables(spark, path)
    cols = {"line_cols": ("item_id", "order_id", "product_id", *line_cols), "product_cols": ("product_id", *product_cols)}
    return products.sold_lines(t.lines, t.unique_orders("status"), t.products, status=status, **cols), t.products


def category_revenue(spark: SparkSession, path: str) -> DataFrame:
    sold, _ = _sold(spark, path, "line_total", product_cols=("category", "price"))
    return products.category_revenue(sold)


def top_products(spark: SparkSession, path: str) -> DataFrame:
    sold, catalog = _sold(spark, path, "quantity", "discount_pct", "line_total", product_cols=())
    return products.top_products(sold, catalog)


def product_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    sold, catalog = _sold(spark, path, "quantity", "discount_pct", "line_total", product_cols=())
    return products.product_leaderboard(sold, catalog)


def category_discounts(spark: SparkSession, path: str) -> DataFrame:
    sold, _ = _sold(spark, path, "discount_pct", "line_total")
    return products.category_discounts(sold)


def category_cancellations(spark: SparkSession, path: str) -> DataFrame:
    lines, _ = _sold(spark, path, status=None)
    return products.category_cancellations(lines)


def price_distribution(spark: SparkSession, path: str) -> DataFrame:
    return products.price_distribution(load_tables(spark, path).products)


def discount_sample(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return products.discount_sample(t.lines, t.unique_orders("status"), t.products)


def active_catalog(spark: SparkSession, path: str) -> DataFrame:
    return products.active_catalog(load_tables(spark, path).products)


# ---------------------------------------------------------------- pricing rules


def price_lines(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return pricing.price_lines(t.unique_lines("order_id", "product_id", "quantity", "discount_pct"), t.products)


def order_totals(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return pricing.order_totals(products.lines_by_order(t.lines.select("item_id", "order_id", "line_total")))


def label_sessions(spark: SparkSession, path: str) -> DataFrame:
    return pricing.label_sessions(load_tables(spark, path).unique_sessions("pages_viewed"))


# ---------------------------------------------------------------- web funnel


def exit_page_analysis(spark: SparkSession, path: str) -> DataFrame:
    return funnel.exit_page_analysis(load_tables(spark, path).unique_sessions("exit_page", "converted"))


def session_funnel(spark: SparkSession, path: str) -> DataFrame:
    return funnel.session_funnel(load_tables(spark, path).unique_sessions("pages_viewed"))


def device_conversion(spark: SparkSession, path: str) -> DataFrame:
    return funnel.device_conversion(load_tables(spark, path).unique_sessions("device", "converted", "duration_seconds"))


def channel_conversion(spark: SparkSession, path: str) -> DataFrame:
    return funnel.channel_conversion(load_tables(spark, path).unique_sessions("channel", "converted"))


# ---------------------------------------------------------------- customers


def _rfm_base(spark: SparkSession, path: str, as_of: dt.datetime = customers.AS_OF) -> DataFrame:
    t = load_tables(spark, path)
    return customers.rfm_base(t.unique_orders(*BUYER_SALES), t.unique_shoppers("segment", "city", "acquisition_channel", "age", "gender"), as_of)


def _rfm_quantile(spark: SparkSession, path: str) -> DataFrame:
    """Quantile RFM scores, written once: several charts read them."""
    return materialize(customers.rfm_quantile(_rfm_base(spark, path)))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return customers.cohort_retention(load_tables(spark, path).orders)


def rfm_base(spark: SparkSession, path: str, as_of: dt.datetime = customers.AS_OF) -> DataFrame:
    return _rfm_base(spark, path, as_of)


def rfm_ntile(spark: SparkSession, path: str, as_of: dt.datetime = customers.AS_OF) -> DataFrame:
    return customers.rfm_ntile(customers.delivered_rfm(load_tables(spark, path).unique_orders(*BUYER_SALES), as_of))


def rfm_quantile(spark: SparkSession, path: str) -> DataFrame:
    return _rfm_quantile(spark, path)


def rfm_quantile_approx(spark: SparkSession, path: str) -> DataFrame:
    return customers.rfm_quantile_approx(_rfm_base(spark, path))


def customer_ltv(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return customers.customer_ltv(t.unique_orders(*BUYER_SALES), t.unique_shoppers("segment", "city", "acquisition_channel"))


def customer_segment_mix(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_segment_mix(load_tables(spark, path).unique_shoppers("segment"))


def age_histogram_by_gender(spark: SparkSession, path: str) -> DataFrame:
    return customers.age_histogram_by_gender(load_tables(spark, path).unique_shoppers("age", "gender"))


def rfm_segment_counts(spark: SparkSession, path: str) -> DataFrame:
    return customers.rfm_segment_counts(_rfm_quantile(spark, path))


def buyers_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return customers.buyers_by_channel(_rfm_base(spark, path))


def buyer_age_histogram(spark: SparkSession, path: str) -> DataFrame:
    return customers.buyer_age_histogram(_rfm_base(spark, path))


def rfm_heatmap(spark: SparkSession, path: str) -> DataFrame:
    return customers.rfm_heatmap(_rfm_quantile(spark, path))


def city_segment_counts(spark: SparkSession, path: str) -> DataFrame:
    return customers.city_segment_counts(_rfm_quantile(spark, path))


def segment_spend_distribution(spark: SparkSession, path: str) -> DataFrame:
    return customers.segment_spend_distribution(_rfm_quantile(spark, path))


# ---------------------------------------------------------------- data quality


def table_profile(spark: SparkSession, path: str) -> DataFrame:
    return quality.table_profile(load_tables(spark, path).raw())


def orders_before_signup(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return quality.orders_before_signup(t.unique_orders("customer_id", "order_date"), t.unique_shoppers("signup_date"))


def invalid_prices(spark: SparkSession, path: str) -> DataFrame:
    return quality.invalid_prices(load_tables(spark, path).products)


def gross_margin(spark: SparkSession, path: str) -> DataFrame:
    return quality.gross_margin(load_tables(spark, path).products)


def constraint_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.constraint_violations(load_tables(spark, path).raw())


def load_summary(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    lines, _ = _sold(spark, path, "line_total", status=None)
    return quality.load_summary(t.unique_orders("status", "total_amount"), lines, t.unique_sessions("converted"))


def data_quality_report(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return quality.data_quality_report(t.raw(), t.unique_orders("customer_id", "order_date"), t.unique_shoppers("signup_date"))


# ---------------------------------------------------------------- customer features


def _category_lines(t: ShopTables, orders: DataFrame) -> DataFrame:
    """The customer and category of every line of `orders`."""
    cols = {"line_cols": ("item_id", "order_id", "product_id"), "product_cols": ("product_id", "category"), "order_cols": ("order_id", "customer_id")}
    return products.sold_lines(t.lines, orders.select("order_id", "customer_id"), t.products, status=None, **cols)


def _features(t: ShopTables, as_of: dt.datetime = customers.AS_OF, before: dt.datetime | None = None) -> DataFrame:
    """The customer feature table as of `as_of`; with `before`, from orders and
    sessions dated before that time only."""
    orders = t.unique_orders(*BUYER_SALES, "shipping_fee")
    sessions = t.unique_sessions("customer_id", "duration_seconds", "pages_viewed", "converted", "device", *(["session_start"] if before else []))
    placed = t.unique_orders("customer_id", *(["order_date"] if before else []))
    if before:
        orders, placed, sessions = orders.where(F.col("order_date") < F.lit(before)), placed.where(F.col("order_date") < F.lit(before)), sessions.where(F.col("session_start") < F.lit(before))
    return features.customer_features(
        features.customer_tenure(t.unique_shoppers(*TENURE_INPUTS), as_of),
        features.order_features(orders, as_of),
        features.category_diversity(_category_lines(t, placed)),
        features.session_features(sessions),
    )


def build_customer_features(spark: SparkSession, path: str) -> DataFrame:
    """The customer feature table computed anew, whatever is stored."""
    return _features(load_tables(spark, path))


def customer_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The customer feature table. It is stored and serves all model jobs until
    one of the shop tables changes."""
    return stored_once(spark, "customer_features", path, list(TABLES), lambda: build_customer_features(spark, path))


def order_features(spark: SparkSession, path: str) -> DataFrame:
    return features.order_features(load_tables(spark, path).unique_orders(*BUYER_SALES, "shipping_fee"))


def category_diversity(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return features.category_diversity(_category_lines(t, t.unique_orders("customer_id")))


def session_features(spark: SparkSession, path: str) -> DataFrame:
    return features.session_features(
        load_tables(spark, path).unique_sessions("customer_id", "duration_seconds", "pages_viewed", "converted", "device")
    )


def customer_tenure(spark: SparkSession, path: str) -> DataFrame:
    return features.customer_tenure(load_tables(spark, path).unique_shoppers(*TENURE_INPUTS))


def customer_features(spark: SparkSession, path: str) -> DataFrame:
    return customer_feature_table(spark, path)


def churn_label(spark: SparkSession, path: str) -> DataFrame:
    return features.churn_label(customer_feature_table(spark, path))


# ---------------------------------------------------------------- churn evaluation on the cancel-return score


def _scored(spark: SparkSession, path: str) -> DataFrame:
    """Feature rows with the churn label, the cancel-return score and its
    predicted class (score >= 0.5)."""
    f = customer_feature_table(spark, path)
    labelled = f.withColumn("churned", (F.col("recency_days") > features.CHURN_AFTER_DAYS).cast("int"))
    scored = churn.cancel_return_score(labelled)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def roc_curve(spark: SparkSession, path: str) -> DataFrame:
    return churn.roc_curve(_scored(spark, path))


def roc_auc(spark: SparkSession, path: str) -> DataFrame:
    return churn.roc_auc(_scored(spark, path))


def confusion_matrix(spark: SparkSession, path: str) -> DataFrame:
    return churn.confusion_matrix(_scored(spark, path))


def classification_report(spark: SparkSession, path: str) -> DataFrame:
    return churn.classification_report(churn.confusion_matrix(_scored(spark, path)))


def score_histogram(spark: SparkSession, path: str) -> DataFrame:
    return churn.score_histogram(_scored(spark, path))


def churn_risk_bands(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_risk_bands(_scored(spark, path))


def revenue_at_risk(spark: SparkSession, path: str) -> DataFrame:
    return churn.revenue_at_risk(_scored(spark, path))


# ---------------------------------------------------------------- churn model


def _labelled(spark: SparkSession, path: str) -> DataFrame:
    f = customer_feature_table(spark, path)
    return f.withColumn("churned", (F.col("recency_days") > features.CHURN_AFTER_DAYS).cast("int"))


def _split(spark: SparkSession, path: str) -> DataFrame:
    return materialize(churn.stratified_split(_labelled(spark, path)))


def stratified_split(spark: SparkSession, path: str) -> DataFrame:
    return _split(spark, path).select("customer_id", "churned", "split")


def _fit(spark: SparkSession, path: str):
    split = _split(spark, path)
    return split, churn.train_churn(split.where(F.col("split") == "train"))


def train_churn(spark: SparkSession, path: str) -> DataFrame:
    split, model = _fit(spark, path)
    return churn.score_churn(model, split.where(F.col("split") == "test"), keep=["churned"])


def score_churn(spark: SparkSession, path: str) -> DataFrame:
    split, model = _fit(spark, path)
    return churn.score_churn(model, split, keep=["churned", "monetary", "recency_days"])


def feature_importance(spark: SparkSession, path: str) -> DataFrame:
    _, model = _fit(spark, path)
    rows = churn.feature_importance(model)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def cross_validate_churn(spark: SparkSession, path: str, folds: int = 5) -> DataFrame:
    labelled = _labelled(spark, path).select("customer_id", "churned", *churn.CHURN_INPUTS)
    return churn.cross_validate(materialize(churn.fold_of(labelled, folds=folds)), folds)


def next_month_churn(spark: SparkSession, path: str, as_of: dt.datetime = churn.FORECAST_FROM) -> DataFrame:
    """Who will not order in the 30 days from `as_of`, judged by what was known
    then. Unlike the churn label, this one is no threshold on an input."""
    t = load_tables(spark, path)
    known = _features(t, as_of, before=as_of).where(F.col("frequency") > 0)
    labelled = churn.label_next_orders(known, t.unique_orders("customer_id", "order_date"), as_of)
    split = materialize(churn.stratified_split(materialize(labelled)))
    model = churn.train_churn(split.where(F.col("split") == "train"))
    return churn.score_churn(model, split, keep=["recency_days", "churned", "split"]).select(
        "customer_id", "recency_days", "churned", "split", "churn_probability", "predicted"
    )


# ---------------------------------------------------------------- segmentation


def _z(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    f = customer_feature_table(spark, path)
    return f, materialize(segmentation.standardize(f))


def standardize_features(spark: SparkSession, path: str) -> DataFrame:
    return _z(spark, path)[1]


def _tier_profiles(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    f = customer_feature_table(spark, path)
    tiers = materialize(segmentation.spend_tiers(f))
    return tiers, segmentation.cluster_profiles(f, tiers)


def cluster_profiles(spark: SparkSession, path: str) -> DataFrame:
    return _tier_profiles(spark, path)[1]


def name_clusters(spark: SparkSession, path: str) -> DataFrame:
    tiers, profiles = _tier_profiles(spark, path)
    return segmentation.name_clusters(profiles, tiers)


def normalize_profiles(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.normalize_profiles(_tier_profiles(spark, path)[1])


def _tier_points(spark: SparkSession, path: str) -> DataFrame:
    f, z = _z(spark, path)
    tiers = segmentation.spend_tiers(f)
    return materialize(segmentation.cluster_points(z, tiers, segmentation.Z_COLUMNS))


def silhouette_score(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.silhouette_score(_tier_points(spark, path))


def silhouette_approx(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.silhouette_estimate(_tier_points(spark, path))


def segment_customers(spark: SparkSession, path: str) -> DataFrame:
    f, z = _z(spark, path)
    return segmentation.segment_customers(z, f.select("customer_id", "monetary"))


def kmeans_sweep(spark: SparkSession, path: str) -> DataFrame:
    _, z = _z(spark, path)
    rows = segmentation.kmeans_sweep(z)
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


def pca_projection(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.pca_projection(_z(spark, path)[1])


# ---------------------------------------------------------------- forecasts


def _monthly(spark: SparkSession, path: str) -> DataFrame:
    return forecast.monthly_series(load_tables(spark, path).unique_orders(*SALES))


def seasonal_features(spark: SparkSession, path: str) -> DataFrame:
    return _monthly(spark, path)


def fit_trend(spark: SparkSession, path: str) -> DataFrame:
    return forecast.fit_trend(_monthly(spark, path)).select("ds", "y", "fitted")


def backtest_forecast(spark: SparkSession, path: str) -> DataFrame:
    return forecast.backtest(_monthly(spark, path))


def revenue_forecast(spark: SparkSession, path: str) -> DataFrame:
    return forecast.forecast(_monthly(spark, path))


def forecast_residuals(spark: SparkSession, path: str) -> DataFrame:
    fitted = forecast.fit_trend(_monthly(spark, path), train_periods=forecast.TRAIN_PERIODS)
    return fitted.select("ds", "y", "fitted", "residual", "in_training")


def _dashboard_forecast(spark: SparkSession, path: str) -> DataFrame:
    series = forecast.dashboard_series(load_tables(spark, path).unique_orders(*SALES))
    return forecast.forecast(series, train_periods=None, ddof=1, month_start=True)


def dashboard_forecast(spark: SparkSession, path: str) -> DataFrame:
    return _dashboard_forecast(spark, path).select("step", "ds", "forecast", "lower", "upper")


def forecast_summary(spark: SparkSession, path: str) -> DataFrame:
    return forecast.forecast_summary(_dashboard_forecast(spark, path))


def city_revenue_forecast(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    per_city = forecast.city_month_revenue(t.unique_orders(*BUYER_SALES), t.unique_shoppers("city"))
    return forecast.keyed_forecast(per_city, "city")


def payment_revenue_forecast(spark: SparkSession, path: str) -> DataFrame:
    orders = load_tables(spark, path).unique_orders("payment_method", *SALES)
    return forecast.keyed_forecast(revenue.period_revenue(orders, "month", ["payment_method"]), "payment_method")


# ---------------------------------------------------------------- live tables


def live_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return live.live_monthly_revenue(spark, path)


def live_funnel(spark: SparkSession, path: str) -> DataFrame:
    return live.live_funnel(spark, path)


# ---------------------------------------------------------------- stored runs


def curate_raw_tables(spark: SparkSession, path: str) -> DataFrame:
    """Replace the curated tables of `path`; `versions.latest` finds them."""
    with new_version(spark, home_of(spark, "curated", path)) as out:
        return curate.curate_raw_tables(spark, path, out)


def kpi_query_batch(spark: SparkSession, path: str) -> DataFrame:
    return runs.kpi_query_batch(spark, path)


def dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    return runs.dashboard_refresh(spark, path)


def eda_chart_report(spark: SparkSession, path: str) -> DataFrame:
    return runs.eda_chart_report(spark, path)


def filtered_reports(
    spark: SparkSession, path: str, start: dt.date = revenue.FILTER_START, end: dt.date = revenue.FILTER_END, cities: Sequence[str] = revenue.FILTER_CITIES
) -> DataFrame:
    return runs.filtered_reports(spark, path, start, end, cities)


def customer_model_run(spark: SparkSession, path: str) -> DataFrame:
    return runs.customer_model_run(spark, path)


def model_run_report(spark: SparkSession, path: str) -> DataFrame:
    with new_version(spark, home_of(spark, "model_run", path)) as out:
        orders = load_tables(spark, path).unique_orders(*SALES)
        return runs.model_run_report(spark, customer_feature_table(spark, path), orders, out)


# ---------------------------------------------------------------- corrected rules


def period_over_period_like_for_like(
    spark: SparkSession, path: str, start: dt.date = revenue.FILTER_START, end: dt.date = revenue.FILTER_END, cities: Sequence[str] = revenue.FILTER_CITIES
) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.period_over_period(t.unique_orders(*BUYER_SALES), t.shoppers, start, end, cities, like_for_like=True)


def category_diversity_per_order(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return features.category_diversity(_category_lines(t, t.unique_orders("customer_id")), per_order=True)


def churn_risk_bands_including_zero(spark: SparkSession, path: str) -> DataFrame:
    lost = F.col("cancellations") + F.col("returns")
    # One division, so that 3 of 10 orders is exactly 0.3.
    share = lost.cast("double") / F.greatest(F.col("frequency"), F.lit(1))
    return churn.churn_risk_bands(customer_feature_table(spark, path).withColumn("score", share), include_lowest=True)


# ---------------------------------------------------------------- linked tables


def profit_cube(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    cols = {
        "line_cols": ("item_id", "order_id", "product_id", "quantity", "line_total"),
        "product_cols": ("product_id", "category", "cost"),
        "order_cols": ("order_id", "customer_id", "order_date", "status"),
    }
    sold = products.sold_lines(t.lines, t.unique_orders("customer_id", "order_date", "status"), t.products, **cols)
    return baskets.profit_cube(sold, t.unique_shoppers("city"))


def product_recommendations(spark: SparkSession, path: str) -> DataFrame:
    sold, catalog = _sold(spark, path, product_cols=())
    return baskets.product_recommendations(sold, catalog)


def shopper_recommendations(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    cols = {"line_cols": ("item_id", "order_id", "product_id"), "product_cols": ("product_id",), "order_cols": ("order_id", "customer_id", "status")}
    sold = materialize(products.sold_lines(t.lines, t.unique_orders("customer_id", "status"), t.products, **cols))
    bought = sold.join(t.unique_shoppers("customer_id"), "customer_id", "left_semi")
    return baskets.shopper_recommendations(bought, baskets.product_recommendations(sold, t.products))


def inventory_forecast(spark: SparkSession, path: str) -> DataFrame:
    with new_version(spark, home_of(spark, "inventory_forecast", path)) as out:
        return runs.inventory_forecast(spark, path, out)


def reconcile_orders(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    orders = t.unique_orders("subtotal", "shipping_fee", "tax", "total_amount")
    return accounts.reconcile_orders(orders, products.lines_by_order(t.lines.select("item_id", "order_id", "line_total")))


def attribute_orders(spark: SparkSession, path: str) -> DataFrame:
    return runs.attribute_orders(spark, path)


def unified_customers(spark: SparkSession, path: str) -> DataFrame:
    return runs.unified_customers(spark, path)


def segment_history(spark: SparkSession, path: str) -> DataFrame:
    return runs.segment_history(spark, path)


# ---------------------------------------------------------------- learned-model reports


def learned_cluster_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profiles and names of the k-means segments (rather than spend tiers)."""
    f, z = _z(spark, path)
    clusters = materialize(segmentation.segment_customers(z, f.select("customer_id", "monetary")))
    return segmentation.named_profiles(segmentation.cluster_profiles(f, clusters))


def segment_profiles_learned(spark: SparkSession, path: str) -> DataFrame:
    with new_version(spark, home_of(spark, "segment_profiles", path)) as out:
        return runs.segment_profiles(spark, customer_feature_table(spark, path), out)


def churn_model_report(spark: SparkSession, path: str) -> DataFrame:
    """Classification report of the churn forest on its held-out test split."""
    split, model = _fit(spark, path)
    test_scored = churn.score_churn(model, split.where(F.col("split") == "test"), keep=["churned"])
    return churn.classification_report(churn.confusion_matrix(test_scored))


def churn_leak_check(spark: SparkSession, path: str) -> DataFrame:
    """Held-out AUC and accuracy of the churn forest with all twenty inputs and
    without recency_days, the input the churn label is a threshold on."""
    split = _split(spark, path)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    variants = {
        "all inputs": churn.CHURN_INPUTS,
        "without recency_days": tuple(c for c in churn.CHURN_INPUTS if c != "recency_days"),
    }
    parts = []
    for label, inputs in variants.items():
        scored = churn.score_churn(churn.train_churn(train, inputs=inputs), test, keep=["churned"])
        auc = churn.roc_auc(scored, score="churn_probability").select("auc")
        acc = scored.agg(F.avg((F.col("predicted") == F.col("churned")).cast("double")).alias("test_accuracy"))
        parts.append(
            auc.withColumn("_k", F.lit(1))
            .join(acc.withColumn("_k", F.lit(1)), "_k")
            .select(F.lit(label).alias("inputs"), F.col("auc").alias("test_auc"), "test_accuracy")
        )
    return parts[0].unionByName(parts[1])
