"""All-or-nothing allocation of stock to kits in priority order.

Most kits are decided with running sums, because their outcome does not depend on other decisions.
The rest are split into conflict groups (``rivals``) that have no scarce item in common. A group
that competes for a single item is allocated as a simple queue. The other groups are replayed in
parallel, one bounded segment (``stretch``) at a time, and each item's remaining stock is carried
over to the next segment that requires it. Each requirement is therefore written a fixed number of
times, regardless of the length of its dependency chain.

An exhausted item no longer creates dependencies between kits. The replay then stops, and the
remaining kits are pruned and regrouped. The minimum number of passes doubles with each replay, so
the number of restarts is logarithmic in the number of segments.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, lit, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from stockflow.functions import exact
from stockflow.operators.allocation import allocate_lines
from stockflow.operators.components import with_component
from stockflow.operators.frames import union_all
from stockflow.operators.ordered import (
    WindowFrame,
    with_running_aggregates,
    running_max,
    running_sum,
    running_total,
)
from stockflow.operators.skew import join_summary, repartition_by_key
from stockflow.session import get_max_task_rows
from stockflow.sources.files import Folder
from stockflow.sources.scratch import RollingCheckpoint, materialize, scratch_path

_PRIORITY_ORDER = ["due", "kit"]
_REQUIREMENT_COLUMNS = [*_PRIORITY_ORDER, "item", "quantity", "stock"]
# Replay output: decisions (written to the _DECISIONS_MARKER partition) and stock for later segments.
_OUTCOME_SCHEMA = f"rivals string, kit string, released boolean, item string, stock {exact.QUANTITY_TYPE}"
_DECISIONS_MARKER = -1
# Partition value for items that are exhausted while several later kits still require them.
_EXHAUSTED_MARKER = -2


def release_kits(needs: DataFrame) -> DataFrame:
    """Return each ``kit`` with a ``released`` flag, allocating by due date (nulls first), then name.

    ``needs`` has one row per ``kit`` and ``item`` (both strings), with the kit's ``due`` date, a
    positive ``quantity`` and the item's opening ``stock``. The last two are exact quantities.
    """
    checkpoint, decisions = RollingCheckpoint(), []
    for attempt in count():
        pending = checkpoint.advance(needs.select(*_REQUIREMENT_COLUMNS))
        pending_count = pending.count()
        # The first pass consumes scarce stock, so the second can often reject most remaining kits.
        for pruning_pass in count():
            decisions.append(materialize(_decide_kits_by_bounds(pending)))
            pending = checkpoint.advance(_pending_requirements(pending, decisions[-1]))
            pending_count, previous_count = pending.count(), pending_count
            if not pending_count or pruning_pass and 2 * pending_count > previous_count:
                break
        if not pending_count:
            break
        contested = materialize(_group_competing_kits(pending))
        single_item_allocations = allocate_lines(
            contested.where("one_item"), ["item"], _PRIORITY_ORDER
        )
        decisions.append(
            single_item_allocations.select("kit", col("allocated").alias("released"))
        )
        multi_item_needs = contested.where("NOT one_item")
        replay_decisions, finished = _replay_in_segments(
            multi_item_needs, least_passes=2**attempt
        )
        decisions += replay_decisions
        if finished:
            break
        needs = _pending_requirements(multi_item_needs, decisions[-1])
    checkpoint.release()
    return union_all(decisions)


def _decide_kits_by_bounds(pending: DataFrame) -> DataFrame:
    """Reject kits that exceed the full stock; release those that fit after all earlier feasible kits."""
    rejected = (
        pending.where(~exact.less_or_equal("quantity", "stock"))
        .select("kit")
        .distinct()
    )
    feasible = join_summary(pending, rejected, ["kit"], "left_anti")
    cumulative_demand = with_running_aggregates(
        feasible, ["item"], _PRIORITY_ORDER, {"queued": running_total("quantity")}
    )
    all_in_stock = bool_and(exact.less_or_equal("queued", "stock")).alias("released")
    released = cumulative_demand.groupBy("kit").agg(all_in_stock).where("released")
    return released.unionByName(rejected.withColumn("released", lit(False)))


def _pending_requirements(pending: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the requirements of undecided kits, with released quantities deducted from stock.

    A kit is only released out of order if it fits after all earlier kits, so deducting its
    quantities cannot change their outcome.
    """
    fulfilled = pending.join(decisions.where("released"), "kit", "left_semi")
    consumed = fulfilled.groupBy("item").agg(exact.total("quantity").alias("taken"))
    undecided = join_summary(
        pending.join(decisions, "kit", "left_anti"), consumed, ["item"], "left"
    )
    remaining_stock = exact.minus("stock", exact.zero_if_null("taken"))
    return undecided.withColumn("stock", remaining_stock).select(*_REQUIREMENT_COLUMNS)


def _group_competing_kits(pending: DataFrame) -> DataFrame:
    """Return the requirements for scarce items, labelled with their conflict group (``rivals``).

    Every pending kit requires at least one scarce item. ``one_item`` flags groups that compete for
    a single item. ``stretch`` splits each group, in priority order, into segments of whole kits
    with roughly one task's worth of requirements.
    """
    demand = pending.groupBy("item", "stock").agg(
        exact.total("quantity").alias("demand")
    )
    scarce_items = demand.where(~exact.less_or_equal("demand", "stock")).select("item")
    contested = materialize(join_summary(pending, scarce_items, ["item"], "left_semi"))
    links = contested.select("kit", col("item").alias("link"))
    kits = materialize(
        with_component(
            contested.groupBy(*_PRIORITY_ORDER).count(), links, "kit", "rivals"
        )
    )
    aggregates = {
        "needs": running_sum("count"),
        "widest": running_max("count", WindowFrame.WHOLE),
    }
    kit_segments = with_running_aggregates(
        kits, ["rivals"], _PRIORITY_ORDER, aggregates
    ).selectExpr(
        "kit",
        "rivals",
        "widest = 1 AS one_item",
        f"(needs - count) div {get_max_task_rows(pending.sparkSession)} AS stretch",
    )
    return join_summary(contested, kit_segments, ["kit"])


def _build_item_segments(needs: DataFrame) -> DataFrame:
    """Return one row per item and segment, with the next segment that requires it (``onward``).

    ``usual`` is the mean quantity of the item's later requirements, or null if fewer than two.
    """
    quantity = col("quantity.digits").cast("double") + col("quantity.rest")
    aggregates = F.count("*").alias("needs"), F.sum(quantity).alias("asked")
    descending_window = Window.partitionBy("item").orderBy(desc("stretch"))
    later_segments = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    later_count, later_demand = (
        F.sum(name).over(later_segments) for name in ("needs", "asked")
    )
    lookahead_cols = {
        "onward": F.min("stretch").over(later_segments),
        "usual": when(later_count > 1, later_demand / later_count),
    }
    item_segments = needs.groupBy("rivals", "item", "stretch").agg(*aggregates)
    return item_segments.withColumns(lookahead_cols).drop("needs", "asked")


def _replay_in_segments(
    needs: DataFrame, least_passes: int
) -> tuple[list[DataFrame], bool]:
    """Replay segments in order. Return the decisions, if any, and whether all kits were decided.

    Each pass reads only its own segment and the stock carried over to it. After ``least_passes``,
    the replay stops early if an item is exhausted and more than one pass remains.
    """
    spark = needs.sparkSession
    item_segments = _build_item_segments(needs)
    # Rows with a null kit are metadata: an item's next segment, or the stock carried over for it.
    replay_input = union_all(
        [needs.drop("one_item"), item_segments.dropna(subset="onward")]
    )
    input_dir, output_dir = (
        Folder(spark, scratch_path(spark, name)) for name in ("needs", "replay")
    )
    replay_input.hint("rebalance", "stretch").write.partitionBy("stretch").parquet(
        input_dir.path
    )

    def read_output(segment_id: int) -> list[DataFrame]:
        name = f"stretch={segment_id}"
        reader = spark.read.schema(_OUTCOME_SCHEMA)
        return (
            [reader.parquet(f"{output_dir.path}/{name}")]
            if output_dir.exists(name)
            else []
        )

    segment_ids = sorted(
        int(name.split("=")[1]) for name in input_dir.names() if "=" in name
    )
    finished = True
    for pass_count, segment_id in enumerate(segment_ids, 1):
        input_reader = spark.read.schema(replay_input.drop("stretch").schema)
        segment_df = union_all(
            [
                input_reader.parquet(f"{input_dir.path}/stretch={segment_id}"),
                *read_output(segment_id),
            ]
        )
        _replay(segment_df).write.partitionBy("stretch").parquet(
            output_dir.path, mode="append"
        )
        if least_passes <= pass_count < len(segment_ids) - 1 and output_dir.exists(
            f"stretch={_EXHAUSTED_MARKER}"
        ):
            finished = False
            break
    return [
        decisions.select("kit", "released")
        for decisions in read_output(_DECISIONS_MARKER)
    ], finished


def _replay(stretch: DataFrame) -> DataFrame:
    def allocate_group(rows: Iterator[dict]) -> Iterator[dict]:
        subtract, stock, next_segment, mean_quantity = (
            decimal.Context(prec=38).subtract,
            {},
            {},
            {},
        )

        def stock_after(need: dict) -> tuple[decimal.Decimal, float]:
            digits, rest = stock.setdefault(need["item"], [*need["stock"].values()])
            return (
                subtract(digits, need["quantity"]["digits"]),
                rest - need["quantity"]["rest"],
            )

        for kit, kit_rows in groupby(rows, itemgetter("kit")):
            if kit is None:
                metadata = list(kit_rows)
                next_segment = {
                    row["item"]: row["onward"] for row in metadata if row["onward"]
                }
                mean_quantity = {
                    row["item"]: row["usual"] for row in metadata if row["usual"]
                }
                stock = {
                    row["item"]: [*row["stock"].values()]
                    for row in metadata
                    if row["stock"]
                }
                continue
            remaining = {need["item"]: stock_after(need) for need in kit_rows}
            released = all(
                float(digits) + rest >= 0 for digits, rest in remaining.values()
            )
            if released:
                stock.update(remaining)
            yield {"kit": kit, "released": released, "stretch": _DECISIONS_MARKER}
        for item in next_segment.keys() & stock.keys():
            digits, rest = stock[item]
            yield {"item": item, "stock": (digits, rest), "stretch": next_segment[item]}
            if item in mean_quantity and float(digits) + rest < mean_quantity[item]:
                yield {"item": item, "stretch": _EXHAUSTED_MARKER}

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needs = (row for batch in batches for row in batch.to_pylist())
        conflict_groups = groupby(needs, itemgetter("rivals"))
        results = (
            row | {"rivals": group_id}
            for group_id, rows in conflict_groups
            for row in allocate_group(rows)
        )
        while chunk := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    schema = StructType.fromDDL(f"{_OUTCOME_SCHEMA}, stretch long")
    arrow_schema = to_arrow_schema(schema)
    sorted_df = repartition_by_key(stretch, "rivals").sortWithinPartitions(
        "rivals", *_PRIORITY_ORDER
    )
    return sorted_df.mapInArrow(replay_partition, schema)
