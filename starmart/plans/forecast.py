"""Monthly revenue forecast per store type.

A least-squares trend over the month index is fitted per store type from
five running sums (closed form, so the fit is one aggregation), then scaled
by a month-of-year seasonal factor: the mean ratio of actual to trend revenue
in that calendar month.  History is one row per store type and month, so it
is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.measures import measures_by_dimension, priced_lines
from starmart.plans.star import Star

c = F.col


def monthly_history(star: Star) -> DataFrame:
    """Revenue per store type, year and month, with a month index ``t``."""
    lines = priced_lines(star.orders, star.products).join(star.stores.select("store_code", "store_type"), "store_code")
    per = measures_by_dimension(lines, "date_uuid", star.sale_times, ["store_type", "year", "month"], carry=["store_type"])
    return per.select(
        "store_type",
        c("year").cast("int").alias("year"),
        c("month").cast("int").alias("month"),
        (c("year").cast("int") * 12 + c("month").cast("int") - 1).alias("t"),
        c("sales").cast("double").alias("y"),
    )


def monthly_revenue_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Forecast revenue for the ``horizon`` months after each store type's last month.

    Columns ``store_type, year, month, forecast_sales, trend_sales, seasonal_factor``.
    """
    hist = monthly_history(star)
    fit = hist.groupBy("store_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(c("t") * c("t")).alias("stt"),
        F.sum(c("t") * c("y")).alias("sty"),
        F.max("t").alias("last_t"),
    )
    denom = c("n") * c("stt") - c("st") * c("st")
    slope = F.when(denom != 0, (c("n") * c("sty") - c("st") * c("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (c("sy") - c("slope") * c("st")) / c("n"))
    trend = c("intercept") + c("slope") * c("t")
    seasonal = (
        hist.join(fit.select("store_type", "slope", "intercept"), "store_type")
        .withColumn("ratio", F.when(trend > 0, c("y") / trend))
        .groupBy("store_type", "month")
        .agg(F.avg("ratio").alias("seasonal_factor"))
    )
    future = fit.select(
        "store_type", "slope", "intercept", F.explode(F.sequence(c("last_t") + 1, c("last_t") + horizon)).alias("t")
    ).withColumns({"year": (c("t") / 12).cast("int"), "month": (c("t") % 12 + 1).cast("int")})
    out = future.join(seasonal, ["store_type", "month"], "left").withColumn("trend_sales", trend)
    factor = F.coalesce(c("seasonal_factor"), F.lit(1.0))
    return out.select(
        "store_type",
        c("year").cast("string").alias("year"),
        c("month").cast("string").alias("month"),
        F.greatest(c("trend_sales") * factor, F.lit(0.0)).alias("forecast_sales"),
        "trend_sales",
        factor.alias("seasonal_factor"),
    )
