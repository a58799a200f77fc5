"""Test that the models beat simple baselines on held-out data and have no target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, translate, when, year

from stockflow.models.anomalies import score_movement_anomalies
from stockflow.models.lead_time import CUT_OFF, predict_lead_time
from stockflow.models.material_groups import suggest_material_group
from stockflow.models.next_month import forecast_monthly_issues, predict_stockout
from stockflow.models.segments import segment_materials
from stockflow.operators.filters import latest_months, receipts_with_lead_time
from stockflow.schema import STOCK_KEY
from stockflow.sources.warehouse import open_tables
from tests.building import day, tables
from tests.comparing import assert_rows_equal


@pytest.fixture
def large(spark, large_dir):
    return open_tables(spark, large_dir)


@pytest.fixture
def awkward(spark, awkward_dir):
    return open_tables(spark, awkward_dir)


def test_forecast_beats_last_month_baseline(large):
    previous_month_df = large["mcba"].where(
        col("month_of_stock") == latest_months(large["mcba"], 2)[1]
    )
    pdf = forecast_monthly_issues(large).join(previous_month_df, STOCK_KEY).toPandas()
    assert len(pdf) == previous_month_df.count()
    pdf = pdf[pdf.actual_quantity >= 0]

    def rmsle(predicted):
        return np.sqrt(
            np.mean((np.log1p(predicted) - np.log1p(pdf.actual_quantity)) ** 2)
        )

    assert rmsle(pdf.predicted_quantity) <= 0.92 * rmsle(
        pdf.issued_quantity.fillna(0).clip(0)
    )


def test_stockout_risk_meets_auc_threshold(large):
    pdf = predict_stockout(large).dropna().toPandas()
    margins = np.subtract.outer(
        pdf.risk[pdf.ran_out].values, pdf.risk[~pdf.ran_out].values
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.68


@pytest.mark.parametrize(
    "model, prediction",
    [(forecast_monthly_issues, "predicted_quantity"), (predict_stockout, "risk")],
)
def test_target_month_does_not_leak(awkward, model, prediction):
    mcba = awkward["mcba"]
    is_target = col("month_of_stock") == latest_months(mcba, 1)[0]
    quantity_cols = ["issued_quantity", "received_quantity", "stock_quantity"]
    perturbed_df = mcba.withColumns(
        {c: when(is_target, 777.0).otherwise(col(c)) for c in quantity_cols}
    )
    before_df, after_df = (
        model({"mcba": df}).select(*STOCK_KEY, prediction)
        for df in (mcba, perturbed_df)
    )
    predictions = before_df.collect()
    assert predictions and all(
        0 <= row[prediction] < float("inf") for row in predictions
    )
    assert_rows_equal(after_df, predictions)


def test_models_predict_with_only_two_months_of_history(spark):
    columns = "material_id month_of_stock issued_quantity stock_quantity"
    inputs = tables(
        spark, mcba=(columns, ("A", "2020-11", 3.0, 5.0), ("A", "2020-12", 5.0, 0.0))
    )
    assert_rows_equal(
        forecast_monthly_issues(inputs).drop(*STOCK_KEY), [("2020-12", 3.0, 5.0)]
    )
    assert_rows_equal(
        predict_stockout(inputs).drop(*STOCK_KEY), [("2020-12", 0.5, True)]
    )
    assert segment_materials(inputs).first().segment == 0


def test_lead_time_model_beats_median_baseline(large):
    train_df = receipts_with_lead_time(large["mb51"]).where(col("entry_date") < CUT_OFF)
    median = train_df.agg(F.median("lead_days")).first()[0]
    pdf = predict_lead_time(large).toPandas()
    mean_abs_errors = [
        (pdf.actual_days - predicted).abs().mean()
        for predicted in (pdf.predicted_days, median)
    ]
    assert mean_abs_errors[0] <= 0.7 * mean_abs_errors[1]


def test_unseen_material_and_plant_fall_back_to_global_lead_time(spark):
    columns = (
        "movement_id plant_id material_id movement_type requisition_date entry_date"
    )
    receipts = [
        (1, "P001", "A", "101", day("2020-01-01"), day("2020-01-11")),
        (2, "P999", "B", "101", day("2020-09-01"), day("2020-10-01")),
    ]
    predictions_df = predict_lead_time(tables(spark, mb51=(columns, *receipts)))
    assert_rows_equal(predictions_df, [(2, "P999", "B", 10.0, 30)])


def test_group_suggestions_are_accurate_and_depend_only_on_description_tokens(large):
    pdf = suggest_material_group(large).toPandas()
    assert (pdf.suggested_group == pdf.material_group).mean() >= 0.8
    assert pdf.confidence.between(0, 1).all()

    is_new = year("created_date") >= 2020
    reformatted = regexp_replace(
        translate("material_description", "aeiou", "AEIOU"), " ", "  "
    )
    overrides = {"material_description": reformatted, "material_group": lit("misfiled")}
    master_df = large["zmm001"].where(col("material_group") != "0000000")
    perturbed_df = master_df.withColumns(
        {
            name: when(is_new, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    assert_rows_equal(
        suggest_material_group({"zmm001": perturbed_df}).select(
            "material_id", "suggested_group"
        ),
        zip(pdf.material_id, pdf.suggested_group, strict=True),
    )


def test_group_suggestions_are_accurate_on_small_material_master(spark, sample_dir):
    pdf = suggest_material_group(open_tables(spark, sample_dir)).toPandas()
    assert (pdf.suggested_group == pdf.material_group).mean() >= 0.8


def test_description_without_known_tokens_falls_back_to_most_frequent_group(spark):
    train_date = day("2019-01-01")
    holdout_date = day("2020-01-01")
    material_master = (
        "material_id material_description material_group created_date",
        ("1", "bolt", "fasteners", train_date),
        ("2", "pump", "hydraulics", train_date),
        ("3", "valve", "hydraulics", train_date),
        ("4", "", "fasteners", holdout_date),
    )
    suggestions_df = suggest_material_group(tables(spark, zmm001=material_master))
    assert_rows_equal(suggestions_df, [("4", "fasteners", "hydraulics", 2 / 3)])


def test_segments_have_low_within_cluster_variance(large):
    pdf = segment_materials(large).toPandas()
    features = pdf[["demand_level", "stock_level", "active_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.segment).mean()
    squared_distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= 0.25 * (scaled.values**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95


def test_each_anomaly_type_ranks_at_top_with_correct_reason(spark):
    requisition_date = day("2020-03-01")
    entry_date = day("2020-03-03")
    normal_rows = [
        (n, "A", "201", -4.0 - n % 3, -10.0 * (4 + n % 3), requisition_date, entry_date)
        for n in range(200)
    ]
    # Synthetic anomalies, one of each type.
    anomalies = {
        "size": (900, "A", "201", -5000.0, -50000.0, requisition_date, entry_date),
        "price": (901, "A", "201", -5.0, -5000.0, requisition_date, entry_date),
        "timing": (902, "A", "201", -5.0, -50.0, day("2020-09-01"), entry_date),
        "type": (903, "A", "551", -5.0, -50.0, requisition_date, entry_date),
    }
    columns = "movement_id material_id movement_type quantity movement_value requisition_date entry_date"
    inputs = tables(
        spark,
        mb51=(columns, *normal_rows, *anomalies.values()),
        locations=("currency", ("EUR",)),
        zfi=("from_currency exchange_rate", ("EUR", 1.0)),
    )
    top_df = (
        score_movement_anomalies(inputs)
        .where("audit_rank <= 4")
        .select("reason", "movement_id")
    )
    assert_rows_equal(
        top_df, [(reason, movement[0]) for reason, movement in anomalies.items()]
    )


def test_every_movement_is_scored_and_ranked_once(awkward):
    pdf = score_movement_anomalies(awkward).toPandas().sort_values("audit_rank")
    assert list(pdf.audit_rank) == list(range(1, awkward["mb51"].count() + 1))
    assert np.isfinite(pdf.score).all() and pdf.score.is_monotonic_decreasing


def test_null_and_empty_codes_have_distinct_profile_keys(spark):
    columns = "movement_id material_id warehouse_id movement_type"
    movements = (
        columns,
        (1, "A", None, "101"),
        (2, "A", "", "101"),
        (3, "A", "101", None),
    )
    assert_rows_equal(
        score_movement_anomalies(tables(spark, mb51=movements)).select("movement_id"),
        zip([1, 2, 3]),
    )
