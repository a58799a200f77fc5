"""Predict the lead time in days from requisition to goods receipt.

Lead time effects are multiplicative: a remote plant is slower for every kind of material. Log lead
time is therefore modelled as a sum of effects, fitted from coarse to fine, each on the residuals of
the previous ones. Effects are shrunk towards zero where data is sparse and are zero for unseen
values. The model is stored as DataFrames, so it scales to any number of materials.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, lit, log1p, struct

from stockflow.functions.values import clip_at_zero, zero_if_null
from stockflow.operators.filters import receipts_with_lead_time
from stockflow.operators.keys import distinct_keys
from stockflow.operators.lookups import lookup
from stockflow.operators.skew import join_summary
from stockflow.schema import LOCATION_KEY, STOCK_KEY
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

CUT_OFF = datetime.date(2020, 10, 1)

_FACTORS = ["material_group", "country_code", "plant_id", "material_id"]
# Weight of the zero-effect prior, measured in material-location pairs.
_PRIOR_WEIGHT = 0.25


@dataclass(frozen=True)
class LeadTimeModel:
    """The mean log lead time and, per factor, a lookup table of each value's ``effect``."""

    baseline: float
    effects: dict[str, DataFrame]

    def with_estimate(self, df: DataFrame) -> DataFrame:
        """Add ``log_days``, the expected ``ln(1 + days)``. Requires the factor columns."""
        df = df.withColumn("log_days", lit(self.baseline))
        for factor, effects in self.effects.items():
            adjusted = col("log_days") + zero_if_null("effect")
            joined = df.join(effects, factor, "left")
            df = joined.withColumn("log_days", adjusted).drop("effect")
        return df


def _with_factors(df: DataFrame, tables: Tables) -> DataFrame:
    with_country = lookup(df, tables["locations"], LOCATION_KEY, "country_code")
    return lookup(with_country, tables["zmm001"], ["material_id"], "material_group")


def fit_lead_times(receipts: DataFrame, tables: Tables) -> LeadTimeModel:
    """Fit the model on receipts that have a ``lead_days`` column.

    Each material-location pair has a weight of at most 1 regardless of its receipt count, so one
    high-volume material cannot dominate the effect of its plant or group.
    """
    cells = receipts.groupBy(*STOCK_KEY).agg(
        avg(log1p("lead_days")).alias("observed"),
        (count("*") / (count("*") + 1)).alias("weight"),
    )
    cells = materialize(_with_factors(cells, tables))
    weight = col("weight")
    baseline = cells.agg(F.sum(weight * col("observed")) / F.sum(weight)).first()[0]
    model = LeadTimeModel(baseline or 0.0, {})
    residual_sum = F.sum(weight * (col("observed") - col("log_days")))
    effect = (residual_sum / (F.sum(weight) + _PRIOR_WEIGHT)).alias("effect")
    for factor in _FACTORS:
        model.effects[factor] = materialize(
            model.with_estimate(cells).groupBy(factor).agg(effect)
        )
    return model


def predict_lead_time(tables: Tables, cut_off: datetime.date = CUT_OFF) -> DataFrame:
    """Train on receipts before ``cut_off``; return predicted and actual lead times for the rest."""
    receipts = receipts_with_lead_time(tables["mb51"])
    model = fit_lead_times(receipts.filter(col("entry_date") < cut_off), tables)
    holdout = receipts.filter(col("entry_date") >= cut_off)
    # A struct join key also matches rows where the warehouse is null.
    cell_key = struct(*STOCK_KEY).alias("cell")
    cells = _with_factors(distinct_keys(holdout, STOCK_KEY), tables)
    estimates = model.with_estimate(cells).select(cell_key, "log_days")
    actuals = holdout.select(
        "movement_id", "plant_id", "material_id", "lead_days", cell_key
    )
    return join_summary(actuals, estimates, ["cell"]).select(
        "movement_id",
        "plant_id",
        "material_id",
        F.round(expm1(clip_at_zero("log_days")), 6).alias("predicted_days"),
        col("lead_days").alias("actual_days"),
    )


def run_predict_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`predict_lead_time` on the tables in ``data_dir``."""
    return predict_lead_time(open_tables(spark, data_dir))
