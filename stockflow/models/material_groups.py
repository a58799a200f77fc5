"""Suggest a material's group from its description with a naive Bayes classifier.

The model is a word-by-group table that is applied with a join and never collected to the driver,
so neither the vocabulary size nor the number of groups is limited.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from stockflow.functions.values import clip_at_zero
from stockflow.operators.frames import union_all
from stockflow.operators.skew import join_summary
from stockflow.schema import UNKNOWN_GROUP
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

CUT_OFF = datetime.date(2020, 1, 1)

# Pseudo-count added to each word, distributed across groups in proportion to their priors.
_SMOOTHING = 10.0
# Minimum group agreement for a word to be used as a feature, from chance (0) to perfect (1).
_MIN_AGREEMENT = 0.1


@dataclass(frozen=True)
class GroupModel:
    """Class priors and word weights of the naive Bayes model.

    ``priors`` holds each ``group`` and its ``prior``. ``votes`` holds the positive ``evidence``, in
    log odds, that an informative ``word`` gives for a ``group``, along with that group's ``prior``.
    """

    priors: DataFrame
    votes: DataFrame


def _explode_words() -> Column:
    words = regexp_extract_all(lower("material_description"), lit(r"[\p{L}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")


def _select_informative_words(
    word_counts: DataFrame, group_sizes: DataFrame
) -> DataFrame:
    """Select words whose descriptions share a group more often than expected by chance.

    Other words, such as sizes and colours, occur in all groups. They would only add noise and make
    nearly every description join to every group.
    """
    count = col("count").cast("double")
    total = F.sum("count").cast("double")
    same_group_prob = (F.sum(count * (count - 1)) + 1) / (total * (total - 1) + 1)
    chance_prob = group_sizes.agg(same_group_prob).scalar()
    agreements = word_counts.groupBy("word").agg(same_group_prob.alias("same_group"))
    is_informative = (
        col("same_group") >= _MIN_AGREEMENT + (1 - _MIN_AGREEMENT) * chance_prob
    )
    return agreements.filter(is_informative).select("word")


def fit_group_model(materials: DataFrame) -> GroupModel:
    """Fit the model from material counts per group and per (group, word) pair."""
    group = col("material_group").alias("group")
    group_sizes = materialize(materials.groupBy(group).count())
    word_counts = materialize(
        materials.select(group, _explode_words()).groupBy("group", "word").count()
    )
    share = col("count") / group_sizes.agg(F.sum("count")).scalar()
    priors = group_sizes.select("group", share.alias("prior"))
    evidence = log1p(col("count") / (_SMOOTHING * col("prior"))).alias("evidence")
    informative = word_counts.join(
        _select_informative_words(word_counts, group_sizes), "word", "left_semi"
    ).join(priors, "group")
    return GroupModel(priors, informative.select("word", "group", "prior", evidence))


def classify_materials(materials: DataFrame, model: GroupModel) -> DataFrame:
    """Return each material's most likely group, with its probability as ``confidence``.

    Among groups with no votes, only the most frequent can win, so it is added as a candidate for
    every material. The others contribute to the normalisation as the remaining prior mass.
    """
    votes = join_summary(
        materials.select("material_id", _explode_words()), model.votes, ["word"]
    )
    for group, prior in model.priors.orderBy(desc("prior"), "group").take(1):
        default_vote = {"group": lit(group), "prior": lit(prior), "evidence": lit(0.0)}
        votes = union_all(
            [votes, materials.select("material_id").withColumns(default_vote)]
        )
    # Sum as decimals so that scores do not depend on row order and ties break deterministically.
    evidence = F.sum(col("evidence").cast("decimal(18, 9)")).cast("double")
    best_score = col("best")
    score_gap = col("best") - col("score")
    remaining_mass = clip_at_zero(1 - F.sum("prior")) * exp(-F.max(best_score))
    return (
        votes.groupBy("material_id", "group", "prior")
        .agg((evidence + log("prior")).alias("score"))
        .withColumn("best", F.max("score").over(Window.partitionBy("material_id")))
        .groupBy("material_id")
        .agg(
            F.min(struct(score_gap, "group"))["group"].alias("suggested_group"),
            (1 / (F.sum(exp(-score_gap)) + remaining_mass)).alias("confidence"),
        )
    )


def suggest_material_group(
    tables: Tables, cut_off: datetime.date = CUT_OFF
) -> DataFrame:
    """Suggest groups for materials created on or after ``cut_off`` to detect misclassification."""
    with_description = tables["zmm001"].dropna(subset="material_description")
    labelled = with_description.filter(col("material_group") != UNKNOWN_GROUP)
    new_materials = labelled.filter(col("created_date") >= cut_off)
    suggestions = classify_materials(
        new_materials, fit_group_model(labelled.filter(col("created_date") < cut_off))
    )
    return new_materials.select("material_id", "material_group").join(
        suggestions, "material_id", "left"
    )


def run_suggest_material_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`suggest_material_group` on the tables in ``data_dir``."""
    return suggest_material_group(open_tables(spark, data_dir))
