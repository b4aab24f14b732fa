"""Forecast each product's monthly unit sales from the preceding months.

The model learns a product's share of the shop's volume. Total volume is estimated separately using medians,
so that one outlier month does not distort the following year's forecasts.
"""

from statistics import median

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    lag,
    lit,
    when,
)

from tillbook.functions.money import coalesce_zero
from tillbook.functions.months import month_label
from tillbook.plans.facts import aggregate_monthly_units
from tillbook.plans.models.lifecycle import ModelStore, QualityCheck, ScoringResult
from tillbook.plans.reports.sales import fill_missing_months
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop

# Windows for averaging a product's share, as inclusive (start, end) offsets from the forecast month.
_PAST_YEAR = (-12, -1)
_LOOKBACK_WINDOWS = (_PAST_YEAR, (-3, -1), (-1, -1), (-12, -12), (-13, -11), (-24, -24))


def estimate_total_lines(volumes: DataFrame, month: int) -> float:
    """Estimate total order lines for `month` as the median of the growth-adjusted 1, 12 and 24-month lags."""
    recent_volumes = volumes.where(col("month_number").between(month - 24, month - 1))
    lines_by_lag = {
        month - past_month: n_lines for past_month, n_lines in recent_volumes.collect()
    }
    yoy_growth = median(
        [
            lines_by_lag[n] / lines_by_lag[n + 12]
            for n in lines_by_lag
            if n + 12 in lines_by_lag
        ]
        or [1]
    )
    return median(
        [
            lines_by_lag[n] * yoy_growth ** (n // 12)
            for n in (1, 12, 24)
            if n in lines_by_lag
        ]
        or [0]
    )


def build_forecast_features(monthly_sales: DataFrame, target_month: int) -> DataFrame:
    """Build features per product and month up to `target_month`: past shares scaled by total order lines.

    Features count order lines instead of units, so one bulk order does not look like sustained demand.
    """
    volumes = monthly_sales.groupBy("month_number").agg(
        F.sum("n_lines").alias("shop_lines")
    )
    is_past = col("month_number") < target_month
    volume = when(is_past, coalesce_zero("shop_lines")).otherwise(
        estimate_total_lines(volumes, target_month)
    )
    # Window partitions stay small because each product has one row per month.
    product_window = Window.partitionBy("product_id").orderBy("month_number")

    def estimate_lines(lookback: tuple[int, int]) -> Column:
        return avg("share").over(product_window.rowsBetween(*lookback)) * volume

    demand_level = estimate_lines(_PAST_YEAR)
    return (
        fill_missing_months(monthly_sales, until=target_month)
        .join(volumes, "month_number", "left")
        .withColumn("share", coalesce_zero(col("n_lines") / col("shop_lines")))
        .select(
            "product_id",
            "month_number",
            "units",
            lag("units").over(product_window).alias("previous_units"),
            array(
                *(
                    coalesce(estimate_lines(lookback), demand_level)
                    for lookback in _LOOKBACK_WINDOWS
                )
            ).alias("features"),
            # Down-weight high-demand rows because the variance of demand grows with its level.
            (1 / (1 + demand_level)).alias("weight"),
        )
        .where(isnotnull("previous_units"))
    )


def forecast_latest_month(shop: Shop, folder: ModelStore) -> ScoringResult:
    """Train on all but the latest month, forecast it, and evaluate against a previous-month baseline."""
    monthly_sales = materialize(aggregate_monthly_units(shop))
    latest_month = _get_latest_month(monthly_sales)
    features_df = materialize(build_forecast_features(monthly_sales, latest_month))
    features_df = features_df.withColumn("features", array_to_vector("features"))

    train_df = features_df.where(col("month_number") < latest_month)
    prior_rows = [
        {
            "features": array_to_vector(lit([units] * len(_LOOKBACK_WINDOWS))),
            "units": units,
            "weight": 1.0,
        }
        for units in (1.0, 2.0)
    ]
    regression = LinearRegression(
        labelCol="units",
        weightCol="weight",
        fitIntercept=False,
        regParam=1e-3,
        solver="normal",
    )
    model = folder.keep(regression.fit(folder.or_prior(train_df, "units", prior_rows)))
    forecasts = _predict_month(model, features_df, latest_month)
    errors = (
        F.abs(col(name) - col("actual_units"))
        for name in ("forecast_units", "previous_units")
    )
    model_error, baseline_error = forecasts.agg(*map(F.sum, errors)).first()
    return folder.report(
        forecasts,
        QualityCheck("absolute error in units", model_error, "<", baseline_error),
    )


def forecast_coming_month(shop: Shop, folder: ModelStore) -> DataFrame:
    """Use a saved model to forecast the month after the latest sale."""
    monthly_sales = materialize(aggregate_monthly_units(shop))
    next_month = _get_latest_month(monthly_sales) + 1
    features_df = build_forecast_features(monthly_sales, next_month).withColumn(
        "features", array_to_vector("features")
    )
    return _predict_month(
        LinearRegressionModel.load(folder.model_path), features_df, next_month
    ).drop("actual_units")


def _get_latest_month(monthly_sales: DataFrame) -> int:
    return monthly_sales.agg(coalesce_zero(F.max("month_number"))).first()[0]


def _predict_month(
    model: LinearRegressionModel, features_df: DataFrame, month: int
) -> DataFrame:
    return model.transform(features_df.where(col("month_number") == month)).select(
        "product_id",
        month_label(),
        col("units").alias("actual_units"),
        "previous_units",
        greatest("prediction", lit(0.0)).alias("forecast_units"),
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each product's forecast for the latest month, with actual and previous-month units.

    One row per product with sales before that month. No data from the month itself leaks into a forecast.
    """
    return forecast_latest_month(
        Shop.from_folder(spark, data_dir), ModelStore(spark, model_dir)
    ).rows
