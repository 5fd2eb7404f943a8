"""Demand forecasts per product, to plan purchases."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.forecast import FESTIVE_MONTHS, HORIZON, SUMMER_MONTHS

FIRST_MONTH = dt.date(2023, 1, 1)
MONTHS = 18
# Sums of doubles in another order may differ by this much.
ROUNDING = 1e-6


def trend_weights(first: dt.date = FIRST_MONTH, months: int = MONTHS, horizon: int = HORIZON, alpha: float = 1.0) -> np.ndarray:
    """What each past month adds to each forecast: shape (horizon, months).

    A ridge forecast of trend and season is linear in the observed values, and
    its inputs depend on the calendar alone. So all products share these weights,
    and no product needs a fit of its own.
    """
    t = np.arange(months + horizon)
    month = (first.month - 1 + t) % 12 + 1
    angle = 2.0 * np.pi * t / 12.0
    x = np.column_stack([t, np.sin(angle), np.cos(angle), np.isin(month, FESTIVE_MONTHS), np.isin(month, SUMMER_MONTHS)]).astype(float)
    centred = x - x[:months].mean(axis=0)
    past = centred[:months]
    return 1.0 / months + centred[months:] @ np.linalg.solve(past.T @ past + alpha * np.eye(x.shape[1]), past.T)


def product_demand(sold: DataFrame, products: DataFrame, first: dt.date = FIRST_MONTH, months: int = MONTHS, horizon: int = HORIZON) -> DataFrame:
    """Forecast units of every listed product for the `horizon` months after the
    `months` months from `first`: product_id, stock and demand (an array, never
    negative). `sold` has the product_id, quantity and order_date of delivered
    lines; months without sales count as 0."""
    t = (F.year("order_date") - first.year) * 12 + F.month("order_date") - first.month
    # Whole units per month are added up first: their sums are exact in any order.
    units = sold.groupBy("product_id").agg(*[F.sum(F.when(t == i, F.col("quantity"))).alias(f"m{i}") for i in range(months)])
    listed = products.where("is_active = 1").select("product_id", "stock").distinct()
    past = F.array(*[F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("double") for i in range(months)])

    def forecast(weights: np.ndarray) -> F.Column:
        each = F.zip_with("past", F.array(*[F.lit(float(w)) for w in weights]), lambda y, w: y * w)
        return F.greatest(F.aggregate(each, F.lit(0.0), lambda total, y: total + y), F.lit(0.0))

    demand = F.array(*[forecast(w) for w in trend_weights(first, months, horizon)])
    return listed.join(units, "product_id", "left").select("product_id", "stock", past.alias("past")).select("product_id", "stock", demand.alias("demand"))


def monthly_demand(demand: DataFrame, first: dt.date = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """The forecasts of `product_demand` with one row per product and month."""
    return demand.select("product_id", F.posexplode("demand").alias("step", "units")).select(
        "product_id", F.add_months(F.lit(first), F.col("step") + months).alias("month"), "units"
    )


def stock_outlook(monthly: DataFrame, products: DataFrame) -> DataFrame:
    """Per product of `monthly`: units needed, the month its stock runs out and
    the units then missing. Both are NULL where the stock is unknown."""
    per_product = monthly.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("month", "units"))).alias("steps"))
    stock = products.select("product_id", "stock").distinct()
    total = F.aggregate("steps", F.lit(0.0), lambda have, step: have + step["units"])
    # The state is the units needed so far and the month they exceed the stock.
    start = F.struct(F.lit(0.0).alias("need"), F.lit(None).cast("date").alias("month"))

    def add(state: F.Column, step: F.Column) -> F.Column:
        need = state["need"] + step["units"]
        out = F.when(need > F.col("stock") + F.lit(ROUNDING), step["month"])
        return F.struct(need.alias("need"), F.coalesce(state["month"], out).alias("month"))

    runs_out = F.aggregate("steps", start, add)["month"]
    return per_product.join(stock, "product_id").select(
        "product_id",
        "stock",
        total.alias("forecast_units"),
        F.date_format(runs_out, "yyyy-MM").alias("stockout_month"),
        F.when(F.col("stock").isNotNull(), F.greatest(total - F.col("stock"), F.lit(0.0))).alias("shortfall_units"),
    )
