"""Data quality reports on the material master: missing and duplicate records."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from stockflow.functions.rules import is_open_line, is_placeholder
from stockflow.functions.values import default_if_null, sum_or_zero, words
from stockflow.operators.components import with_component
from stockflow.operators.frames import union_all
from stockflow.operators.keys import union_keys
from stockflow.operators.lookups import with_exchange_rate
from stockflow.operators.pairs import find_similar_sets
from stockflow.operators.skew import join_summary
from stockflow.schema import TABLES
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

# Shorter descriptions are too generic to identify two records as duplicates.
MIN_WORDS = 5


def missing_material_impact(tables: Tables) -> DataFrame:
    """Summarize activity and stock for materials whose master record is missing or a placeholder.

    All tables are unioned and aggregated by material together, so each is scanned once.
    """
    movements_df = with_exchange_rate(
        tables["mb51"], tables["locations"], tables["zfi"]
    ).select(
        "material_id",
        lit(True).alias("moved"),
        "entry_date",
        (F.abs("movement_value") * col("exchange_rate")).alias("euros"),
    )
    placeholder_flag = is_placeholder(TABLES["zmm001"]).alias("placeholder")
    source_dfs = [
        movements_df,
        tables["mb52"].select(
            "material_id", (col("unrestricted") > 0).alias("stocked")
        ),
        tables["zmb25"].select("material_id", is_open_line().alias("open")),
        tables["mcba"].select("material_id"),
        tables["zmrp"].select("material_id"),
        tables["zmm001"].select("material_id", placeholder_flag),
    ]
    has_placeholder = bool_or("placeholder")
    return (
        union_all(source_dfs)
        .groupBy("material_id")
        .agg(
            when(has_placeholder.isNull(), "missing")
            .when(has_placeholder, "placeholder")
            .alias("status"),
            count("moved").alias("movements"),
            F.max("entry_date").alias("last_entry_date"),
            sum_or_zero("euros").alias("moved_value_euro"),
            count_if("stocked").alias("stocked_locations"),
            count_if("open").alias("open_lines"),
        )
        .dropna(subset=["material_id", "status"])
    )


def mismatched_group_units(tables: Tables) -> DataFrame:
    """Find materials whose unit differs from the most common unit in their similarity group.

    Pooled stock sums a group's quantities, so a mismatched unit makes its coverage misleading.
    Ties for the most common unit are broken lexicographically.
    """
    units_df = tables["zmm001"].select("material_id", "unit").dropna()
    members_df = tables["picps"].join(units_df, "material_id")
    most_common_unit = F.min(struct(-col("count"), "unit"))["unit"]
    mixed_groups_df = (
        members_df.groupBy("pic_number", "unit")
        .count()
        .groupBy("pic_number")
        .agg(most_common_unit.alias("group_unit"), count("*").alias("group_units"))
        .filter(col("group_units") > 1)
    )
    return join_summary(
        members_df,
        mixed_groups_df,
        ["pic_number"],
        where=col("unit") != col("group_unit"),
    )


def material_families(tables: Tables) -> DataFrame:
    """Cluster materials connected by a similarity group or description, and pool their stock."""
    master_df = tables["zmm001"]
    picps_df = tables["picps"]
    normalized_description = array_join(
        words("material_description", separators=" "), " "
    )
    has_min_words = col("material_description").rlike(
        rf"\A(?: *+[^ ]++){{{MIN_WORDS}}}"
    )

    def build_links(df: DataFrame, link_type: str, value: Column) -> DataFrame:
        return df.select(
            "material_id", concat_ws(":", value, lit(link_type)).alias("link")
        )

    group_links_df = build_links(picps_df, "group", col("pic_number"))
    links_df = materialize(
        group_links_df.union(
            build_links(
                master_df.filter(has_min_words), "wording", normalized_description
            )
        )
    )
    materials_df = union_keys([master_df, picps_df], ["material_id"])
    members_df = with_component(materials_df, links_df, "material_id", "family_id")
    stock_df = (
        tables["mb52"].groupBy("material_id").agg(F.sum("unrestricted").alias("stock"))
    )
    families_df = (
        members_df.join(stock_df, "material_id", "left")
        .groupBy("family_id")
        .agg(
            count("*").alias("family_size"), sum_or_zero("stock").alias("family_stock")
        )
    )
    return join_summary(members_df, families_df, ["family_id"])


def near_duplicate_materials(
    tables: Tables, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find pairs of master records whose descriptions have similar word sets.

    Records with identical word sets are each paired with their canonical record, the one with the
    lowest id. Only canonical records enter the similarity join, so the number of pairs grows
    linearly with the duplicates of a description.
    """
    word_set = sort_array(
        array_distinct(words("material_description", separators=" ,"))
    )
    tokenized_df = tables["zmm001"].select("material_id", word_set.alias("words"))
    eligible_df = materialize(tokenized_df).filter(size("words") >= MIN_WORDS)
    canonical_df = materialize(
        eligible_df.groupBy("words").agg(F.min("material_id").alias("id"))
    )
    exact_pairs_df = (
        join_summary(eligible_df, canonical_df, ["words"])
        .filter(col("material_id") != col("id"))
        .select("id", "material_id", lit(1.0))
    )
    similar_pairs_df = find_similar_sets(canonical_df, threshold, MIN_WORDS)
    pairs_df = similar_pairs_df.union(exact_pairs_df).toDF(
        "material_a", "material_b", "similarity"
    )

    groups_df = tables["picps"].select("material_id", "pic_number")
    same_group = default_if_null(col("group_a") == col("group_b"), False)
    return (
        pairs_df.join(groups_df.toDF("material_a", "group_a"), "material_a", "left")
        .join(groups_df.toDF("material_b", "group_b"), "material_b", "left")
        .select(*pairs_df.columns, same_group.alias("same_group"))
    )


def run_missing_material_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`missing_material_impact` on the tables in ``data_dir``."""
    return missing_material_impact(open_tables(spark, data_dir))


def run_material_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`material_families` on the tables in ``data_dir``."""
    return material_families(open_tables(spark, data_dir))


def run_near_duplicate_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`near_duplicate_materials` on the tables in ``data_dir``."""
    return near_duplicate_materials(open_tables(spark, data_dir))


def run_mismatched_group_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`mismatched_group_units` on the tables in ``data_dir``."""
    return mismatched_group_units(open_tables(spark, data_dir))
