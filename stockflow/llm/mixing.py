"""Mix data sources into a single training order according to a curriculum.

Each source has a weight schedule over the course of training. The schedule's integral determines
the source's share of the token budget, and its running integral is the cumulative token demand.
Inverting that demand at a document's offset within its source gives its training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    element_at,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_concat,
    map_contains_key,
    nullif,
    raise_error,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from stockflow.functions.values import bind_once
from stockflow.llm.columns import word_count
from stockflow.llm.lottery import RandomizedRows, assign_random_keys
from stockflow.operators.ordered import top_n_per_group
from stockflow.operators.skew import join_null_safe
from stockflow.sources.scratch import materialize

MAX_EPOCHS = 3
# Maximum number of documents considered to fill the gap once a source's next document would exceed
# its target.
MAX_TOP_UP_CANDIDATES = 256
_PLAN_COLUMNS = ["size", "source_size", "target", "copies", "positions"]


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    position: str | None = None,
) -> DataFrame:
    """Return one row per document copy selected by :func:`plan_mix`, sorted by training position.

    Rows are unchanged unless ``position`` is set, in which case that column is added or replaced
    with the training position.
    """
    input_df = docs.drop(position) if position else docs
    plan_df = _build_mix_plan(input_df, schedules, size, budget_share, max_epochs, seed)
    copies_df = plan_df.select("record", "draw", explode("positions").alias("position"))
    extra_cols = [col("position").alias(position)] if position else []
    return copies_df.orderBy("position", "draw").select("record.*", *extra_cols)


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's number of ``copies`` in the mix and their ``positions`` from 0 to 1.

    ``schedules`` has one row per ``source``. Its ``schedule`` is an array of non-negative weights,
    evenly spaced from the start to the end of training and linearly interpolated. The budget is
    ``budget_share`` of the total corpus ``size`` (word count by default), allocated to sources by
    mean weight. Each ``target`` is capped at ``max_epochs`` times the ``source_size``, and the
    excess is redistributed to the other sources.

    Each source is read in a seeded random order that repeats every epoch. Documents are never
    split: one that would exceed the target is skipped in favor of shorter ones after it. The total
    differs from the target by at most half the size of the shortest document that did not fit.

    A null source is treated as a regular source, and a source without a schedule contributes
    nothing. Null and empty texts have size 0 and no copies. Duplicate rows count as separate
    documents. The result also includes ``doc_id`` and ``source``; other columns only affect the
    random order. Empty input returns an empty DataFrame.
    """
    plan_df = _build_mix_plan(docs, schedules, size, budget_share, max_epochs, seed)
    return plan_df.select("doc_id", "source", *_PLAN_COLUMNS)


def _build_mix_plan(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column | None,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    size_col = greatest(word_count() if size is None else size, lit(0)).cast("long")
    randomized = assign_random_keys(
        docs, seed, doc_id=col("doc_id"), source=col("source"), size=size_col
    )
    lookahead = F.max("size") + MAX_TOP_UP_CANDIDATES * avg(nullif("size", lit(0)))
    agg_exprs = F.sum("size").alias("source_size"), lookahead.alias("reach")
    sizes_df = randomized.ledger.groupBy("source").agg(*agg_exprs)
    targets_df = _with_targets(
        _with_demand(sizes_df, schedules), budget_share, max_epochs
    )
    sources_df = materialize(_with_top_up_docs(targets_df, randomized.ledger))

    def get_midpoint(epoch: Column) -> Column:
        """Return the source offset of this epoch's copy at its midpoint, or null if not selected."""
        start = epoch * col("source_size") + col("before")
        doc_size = col("size")
        top_up_start = when(
            epoch == col("last_epoch"), try_element_at("closing", "before")
        )
        return (
            when(start + doc_size <= col("target"), start).otherwise(top_up_start)
            + doc_size / 2
        )

    midpoints = transform(sequence(lit(0), lit(max_epochs - 1)), get_midpoint)
    selected = F.filter(
        midpoints, lambda midpoint: midpoint.isNotNull() & (col("size") > 0)
    )
    positions = transform(
        selected, lambda midpoint: _invert_cumulative_demand(midpoint / col("target"))
    )
    plan_df = randomized.with_total_before("source", "size", sources_df).withColumn(
        "positions", positions
    )
    return plan_df.withColumn("copies", F.size("positions"))


def _with_demand(sizes_df: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add ``schedule``, its running integral ``demand`` at each knot, and its mean ``weight``."""
    weights = col("schedule").cast("array<double>")
    knots = (
        when(
            exists(weights, lambda w: w.isNull() | (w < 0)),
            raise_error("invalid weight"),
        )
        .when(F.size(weights) > 1, weights)
        .otherwise(array_repeat(coalesce(get(weights, 0), lit(0.0)), 2))
    )
    schedule = col("schedule")
    num_segments = F.size(schedule) - 1

    def accumulate_area(areas: Column, knot: Column) -> Column:
        trapezoid = (schedule[knot - 1] + schedule[knot]) / 2 / num_segments
        return array_append(areas, element_at(areas, -1) + trapezoid)

    return (
        join_null_safe(
            sizes_df, schedules.select("source", "schedule"), ["source"], "left"
        )
        .withColumn("schedule", knots)
        .withColumn(
            "demand",
            aggregate(sequence(lit(1), num_segments), lit([0.0]), accumulate_area),
        )
        .withColumn("weight", element_at("demand", -1))
    )


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per weight until no more sources hit their cap."""
    sources_df = materialize(sources_df)
    total_size, num_rows, num_sources = sources_df.agg(
        F.sum("source_size"), count("*"), count_distinct(struct("source"))
    ).first()
    if num_rows != num_sources:
        raise ValueError("a source has more than one schedule")
    cap = col("source_size") * max_epochs
    weight = col("weight")
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * tokens_per_weight
        num_capped, capped_size, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(cap.cast("double"), weight * tokens_per_weight)
            )
        tokens_per_weight = (
            budget_share * total_size - (capped_size or 0)
        ) / uncapped_weight
        prev_num_capped = num_capped


def _with_top_up_docs(sources_df: DataFrame, measures_df: DataFrame) -> DataFrame:
    """Add ``last_epoch``, in which a source reaches its target, and the ``closing`` top-up map.

    ``closing`` maps each top-up document's ``before`` value to its start offset in the source's
    output. Only the sizes of documents within ``reach`` of the target are collected, regardless of
    the size of the source.
    """
    sources_df = sources_df.withColumn(
        "last_epoch", floor(try_divide("target", "source_size"))
    )
    epoch_offset = (col("last_epoch") * col("source_size")).alias("earlier_epochs")
    non_empty_df = measures_df.select("source", "size", "draw").filter("size > 0")
    lookup_df = sources_df.select("source", "target", "reach", epoch_offset)
    overflow_df = (
        RandomizedRows(non_empty_df, non_empty_df)
        .with_total_before("source", "size", lookup_df)
        .withColumn("start", col("earlier_epochs") + col("before"))
        .filter("start + size > target AND start < target + reach")
    )
    candidates_df = top_n_per_group(
        overflow_df, ["source"], ["before"], MAX_TOP_UP_CANDIDATES, "place"
    )
    candidates = sort_array(collect_list(struct("before", "size", "start"))).alias(
        "line"
    )
    grouped_df = candidates_df.groupBy("source", "target").agg(candidates)
    top_up_df = grouped_df.select(
        "source", _select_top_up_docs(col("line"), col("target")).alias("closing")
    )
    return join_null_safe(sources_df, top_up_df, ["source"], "left")


def _select_top_up_docs(candidates: Column, target: Column) -> Column:
    """Greedily select candidates that fit, then the shortest skipped one if it reduces the error."""

    def select_if(condition: Column, state: Column, document: Column) -> Column:
        offsets = map_concat(
            state["turns"], create_map(document["before"], state["given"])
        )
        next_state = struct(
            (state["given"] + document["size"]).alias("given"), offsets.alias("turns")
        )
        return when(condition, next_state).otherwise(state)

    def select_if_fits(state: Column, document: Column) -> Column:
        return select_if(state["given"] + document["size"] <= target, state, document)

    def finalize(state: Column) -> Column:
        skipped = F.filter(
            candidates, lambda doc: ~map_contains_key(state["turns"], doc["before"])
        )
        shortest = get(
            skipped, array_position(skipped["size"], array_min(skipped["size"])) - 1
        )
        return select_if(
            state["given"] + shortest["size"] / 2 < target, state, shortest
        )["turns"]

    empty_offsets = create_map().cast("map<long, long>").alias("turns")
    return aggregate(
        candidates,
        struct(candidates[0]["start"].alias("given"), empty_offsets),
        select_if_fits,
        finalize,
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the position, from 0 to 1, at which demand reaches this fraction of a source's target."""
    schedule = col("schedule")
    demand = col("demand")
    num_segments = F.size(schedule) - 1
    area = fraction * col("weight")

    def solve_in_segment(segment: Column) -> Column:
        start = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        remainder = (area - demand[segment]) * num_segments
        # Solve start * x + slope * x ** 2 / 2 = remainder, in a form that also holds for slope 0.
        sqrt_discriminant = sqrt(
            greatest(start * start + 2 * slope * remainder, lit(0.0))
        )
        return (segment + 2 * remainder / (start + sqrt_discriminant)) / num_segments

    return bind_once(
        F.size(F.filter(demand, lambda cumulative: cumulative < area)) - 1,
        solve_in_segment,
    )
