"""Forecast next month's issued quantity and stockout risk per material and location.

Both models are backtested on the latest month in the history, the *target*. To prevent leakage, it
is held out before any feature is computed and joined back only to report the actual outcome.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expm1,
    lead,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from stockflow.functions.calendar import month_number
from stockflow.functions.values import clip_at_zero, default_if_null
from stockflow.operators.filters import filter_in_stock, latest_months
from stockflow.operators.ordered import WindowFrame, monthly_series_window
from stockflow.schema import STOCK_KEY
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

# L2 regularisation keeps the fits stable despite nearly collinear features.
_RIDGE = 0.001
# Further decimal places depend on the order in which Spark sums the training rows.
_DIGITS = 6
# Cap on log predictions, safely below the point where exp() overflows a double.
_MAX_LOG = 700.0


@dataclass(frozen=True)
class _BacktestSplit:
    """Training and prediction feature rows, each labelled with the following month's outcome."""

    training: DataFrame
    base: DataFrame


def _build_features() -> Column:
    """Build the month-end feature array of a series, using only that month and earlier ones."""
    series_window = monthly_series_window("month_of_stock")
    expanding_window = series_window.rowsBetween(*WindowFrame.THROUGH.value)
    issued = clip_at_zero("issued_quantity")
    stock = clip_at_zero("stock_quantity")
    mean_log_issued = avg(log1p(issued)).over(expanding_window)
    inverse_month_count = 1 / count("*").over(expanding_window)

    def share_of_months(condition: Column) -> Column:
        return count_if(condition).over(expanding_window) * inverse_month_count

    def demand_ratio(demand: Column) -> Column:
        return default_if_null(try_divide(demand, demand + stock), 0.0)

    return array(
        log1p(issued),
        avg(log1p(issued)).over(series_window.rowsBetween(-3, 0)),
        mean_log_issued,
        inverse_month_count,
        mean_log_issued * inverse_month_count,
        log1p(avg(issued).over(expanding_window)),
        log1p(stock),
        log1p(clip_at_zero("received_quantity")),
        share_of_months(issued > 0),
        share_of_months(col("stock_quantity") <= 0),
        demand_ratio(avg(issued).over(expanding_window)),
        demand_ratio(F.max(issued).over(expanding_window)),
    )


def _build_backtest_split(mcba: DataFrame, outcome_col: str) -> _BacktestSplit:
    target_month, base_month, *_ = [*latest_months(mcba, 2), None, None]
    month = col("month_of_stock")
    window = monthly_series_window("month_of_stock")
    month_index = month_number("month_of_stock")
    next_outcome = when(
        lead(month_index).over(window) == month_index + 1,
        lead(outcome_col).over(window),
    )
    features = materialize(
        mcba.filter(month < target_month).select(
            *STOCK_KEY,
            month,
            "stock_quantity",
            "issued_quantity",
            _build_features().alias("features"),
            next_outcome.alias("outcome"),
        )
    )
    actuals = mcba.filter(month == target_month).select(
        *STOCK_KEY, col(outcome_col).alias("outcome")
    )
    to_predict = (
        features.filter(month == base_month)
        .drop("outcome")
        .join(actuals, STOCK_KEY, "left")
    )
    return _BacktestSplit(
        features.dropna(subset="outcome"),
        to_predict.withColumn("target_month", lit(target_month).cast("string")),
    )


def _fit_linear_expression(
    estimator: LinearRegression | LogisticRegression, examples: DataFrame
) -> Column:
    """Fit a linear model and return it as a native column expression that Spark can compile."""
    model = estimator.fit(
        examples.select(array_to_vector("features").alias("features"), "label")
    )
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def forecast_monthly_issues(tables: Tables) -> DataFrame:
    """Forecast each series' issues in the latest month by ridge regression on log quantities.

    Falls back to the previous month's quantity if the training labels are missing or constant.
    """
    split = _build_backtest_split(tables["mcba"], "issued_quantity")
    examples = split.training.filter(col("outcome") >= 0).withColumn(
        "label", log1p("outcome")
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predicted = clip_at_zero("issued_quantity")
    else:
        log_prediction = _fit_linear_expression(
            LinearRegression(regParam=_RIDGE, solver="normal"), examples
        )
        predicted = expm1(least(clip_at_zero(log_prediction), lit(_MAX_LOG)))
    return split.base.select(
        *STOCK_KEY,
        "target_month",
        F.round(predicted, _DIGITS).alias("predicted_quantity"),
        col("outcome").alias("actual_quantity"),
    )


def predict_stockout(tables: Tables) -> DataFrame:
    """Predict each in-stock material's stockout risk one month ahead by logistic regression.

    Falls back to a smoothed base rate for every row unless the training data has both classes.
    """
    split = _build_backtest_split(tables["mcba"], "stock_quantity")
    is_stockout = col("outcome") <= 0
    examples = filter_in_stock(split.training).withColumn(
        "label", is_stockout.cast("double")
    )
    total, stockouts = examples.agg(count("*"), count_if(is_stockout)).first()
    if 0 < stockouts < total:
        log_odds = _fit_linear_expression(
            LogisticRegression(regParam=_RIDGE, maxIter=30), examples
        )
        risk = 1 / (1 + exp(-log_odds))
    else:
        risk = lit((stockouts + 1) / (total + 2))
    return filter_in_stock(split.base).select(
        *STOCK_KEY,
        "target_month",
        F.round(risk, _DIGITS).alias("risk"),
        is_stockout.alias("ran_out"),
    )


def run_forecast_monthly_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`forecast_monthly_issues` on the tables in ``data_dir``."""
    return forecast_monthly_issues(open_tables(spark, data_dir))


def run_predict_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`predict_stockout` on the tables in ``data_dir``."""
    return predict_stockout(open_tables(spark, data_dir))
