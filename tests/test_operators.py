"""Test the skew-aware operators against pure-Python references, with and without group splitting."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from stockflow.functions import exact
from stockflow.operators.allocation import allocate_lines
from stockflow.operators.components import connected_components
from stockflow.operators.frames import create_local_df
from stockflow.operators.keys import find_orphan_keys
from stockflow.operators.kits import release_kits
from stockflow.operators.numbering import assign_ids, with_global_rank
from stockflow.operators.ordered import (
    SLICE,
    WindowFrame,
    with_running_aggregates,
    running_count,
    running_max,
    running_sum,
)
from stockflow.operators.pairs import find_frequent_pairs, find_similar_sets
from stockflow.operators.quantiles import exact_quantiles
from stockflow.operators.skew import find_hot_keys, join_summary
from stockflow.session import DEFAULT_TASK_ROWS
from tests.comparing import assert_rows_equal


@pytest.fixture(params=[DEFAULT_TASK_ROWS, 25], ids=["whole", "split"])
def limit(request, limit_task_rows):
    limit_task_rows(request.param)
    return request.param


@pytest.fixture
def rng():
    return random.Random(11)


def skewed_key(rng):
    return rng.choice(["hot"] * 6 + [None] * 3 + [f"cold{rng.randrange(9)}"])


def test_running_aggregates(spark, limit, rng):
    values = [None] * 90 + [rng.choice([None, rng.randint(-9, 9)]) for _ in range(310)]
    rows = [
        (skewed_key(rng), rng.choice(["a", None]), *indexed)
        for indexed in enumerate(values)
    ]
    aggregates = {
        "total": running_sum("value"),
        "part_total": running_sum("value", per=["part"]),
        "earlier_max": running_max("value", WindowFrame.BEFORE),
        "size": running_count(WindowFrame.WHOLE),
    }
    df = create_local_df(
        spark, rng.sample(rows, 400), "key string, part string, at int, value long"
    )
    result = with_running_aggregates(df, ["key"], ["at"], aggregates)

    def aggregate(func, window_rows):
        non_null = [row[3] for row in window_rows if row[3] is not None]
        return func(non_null) if non_null else None

    expected = []
    for key, part, position, _ in rows:
        group = [row for row in rows if row[0] == key]
        running_rows = [row for row in group if row[2] <= position]
        part_rows = [row for row in running_rows if row[1] == part]
        totals = aggregate(sum, running_rows), aggregate(sum, part_rows)
        expected.append(
            (position, *totals, aggregate(max, running_rows[:-1]), len(group))
        )
    assert_rows_equal(result.select("at", *aggregates), expected)
    assert (
        max(row["count"] for row in result.groupBy("key", SLICE).count().collect())
        <= limit
    )


def test_hot_key_slices_are_not_coalesced_into_one_partition(spark, limit_task_rows):
    limit_task_rows(100)
    df = spark.range(6000).withColumn("key", lit("hot"))
    result = with_running_aggregates(df, ["key"], ["id"], {"place": running_count()})
    partition_sizes = Counter(
        pid for pid, _ in result.select(spark_partition_id(), "place").collect()
    )
    assert max(partition_sizes.values()) < 2000


def test_exact_quantiles(spark, limit, rng):
    rows = [
        (skewed_key(rng), float(rng.choice([5, rng.randrange(200)])))
        for _ in range(400)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = create_local_df(spark, [*rows, ("hot", None)], "key string, value double")
    assert_rows_equal(
        exact_quantiles(df, ["key"], "value", {"least": 0, "median": 0.5, "high": 0.9}),
        [
            (
                key,
                len(group),
                statistics.fmean(group),
                *np.quantile(group, [0, 0.5, 0.9]).tolist(),
            )
            for key, group in groups.items()
        ],
    )


def test_ids_are_consecutive_and_follow_sort_order(spark, limit, rng):
    positions = sorted(rng.sample(range(2000), 300))
    df = create_local_df(
        spark, [(position,) for position in positions], "place long"
    ).repartition(5)
    assert_rows_equal(
        assign_ids(df, "id", 40, "place").select("id", "place"),
        enumerate(positions, 41),
    )


def test_global_rank_is_consecutive_across_partitions(spark, setting, rng):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = rng.sample(range(5000), 300)
    ranked = with_global_rank(
        create_local_df(spark, zip(values), "value long"), [desc("value")], "rank"
    )
    assert_rows_equal(
        ranked.select("rank", "value"), enumerate(sorted(values, reverse=True), 1)
    )


def test_task_retries_do_not_change_ids_or_running_totals(spark, limit_task_rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    limit_task_rows(50)
    df = spark.range(400, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    numbered = assign_ids(df, "number", 10, "id")
    assert_rows_equal(numbered, [(n, n + 11) for n in range(400)])
    summed = with_running_aggregates(df, [], ["id"], {"total": running_sum("id")})
    assert_rows_equal(
        summed.select("id", "total"), enumerate(itertools.accumulate(range(400)))
    )


def test_hot_key_is_salted_when_summary_cannot_be_broadcast(
    spark, setting, limit_task_rows
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    limit_task_rows(20)
    df = spark.range(900).selectExpr("id", "IF(id < 600, 0, nullif(id % 50, 7)) AS key")
    key_counts = df.groupBy("key").count()
    joined = join_summary(df, key_counts, ["key"], "left")
    assert_rows_equal(
        joined, df.join(key_counts, "key", "left").select(joined.columns).collect()
    )
    partition_sizes = joined.groupBy(spark_partition_id()).agg(
        F.count("*").alias("rows")
    )
    assert max(row.rows for row in partition_sizes.collect()) < 300


def test_finds_all_hot_keys_at_high_cardinality(spark, limit_task_rows):
    limit_task_rows(2)
    df = spark.range(4502).selectExpr("id div 3 AS key")
    assert_rows_equal(find_hot_keys(df, ["key"]).select("key"), zip(range(1500)))


def test_null_key_is_orphan_even_if_parent_has_null_key(spark):
    child = create_local_df(
        spark, [("a",), ("b",), ("b",), (None,), (None,)], "key string"
    )
    parent = create_local_df(spark, [("a",), (None,)], "key string")
    assert_rows_equal(find_orphan_keys(child, parent, ["key"]), [("b",), (None,)])


def test_connected_components_of_long_chain_star_and_pairs(spark, limit, rng):
    nodes = [str(number) for number in rng.sample(range(10_000), 420)]
    chain, star = nodes[:300], nodes[300:400]
    pairs = list(zip(nodes[400::2], nodes[401::2], strict=True))
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "a string, b string")),
        [
            (node, min(component))
            for component in [chain, star, *pairs]
            for node in component
        ],
    )


def test_frequent_pairs_with_large_baskets(spark, limit, rng):
    sizes = [38, 35, 30, 12, *(rng.randint(1, 5) for _ in range(120))]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows_equal(
        find_frequent_pairs(
            create_local_df(spark, basket_items, "basket int, item int"), minimum=3
        ),
        [(*pair, count) for pair, count in counts.items() if count >= 3],
    )


@pytest.mark.parametrize(
    "threshold, min_size", [(Fraction(4, 5), 5), (Fraction(2, 3), 1)]
)
def test_similar_sets_across_set_sizes(spark, limit, rng, threshold, min_size):
    sets = []
    for size in [*range(min_size, 26), 60, 90]:
        base = [f"w{number}" for number in rng.sample(range(150), size + size // 4 + 1)]
        sets += [set(rng.sample(base, rng.randint(size, len(base)))) for _ in range(7)]
    expected = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in itertools.combinations(enumerate(sets), 2)
        if Fraction(len(left & right), len(left | right)) >= threshold
    ]
    df = create_local_df(
        spark, enumerate(map(sorted, sets)), "id int, words array<string>"
    )
    assert len(expected) > 100
    assert_rows_equal(find_similar_sets(df, threshold, min_size), expected)


def with_exact_quantities(df):
    return df.withColumns({name: exact.of(name) for name in ("quantity", "stock")})


def test_allocate_lines_matches_sequential_allocation(spark, limit, rng):
    opening_stock = defaultdict(lambda: 6.0, {"hot": 700.0, None: 0.0})
    remaining, rows, expected = {}, [], []
    for position in range(400):
        key = skewed_key(rng)
        quantity = rng.choice([0.25, 3.0, 7.5, 40.0, 360.0, 900.0])
        is_allocated = quantity <= remaining.setdefault(key, opening_stock[key])
        remaining[key] -= quantity * is_allocated
        rows.append((key, position, quantity, opening_stock[key]))
        expected.append((position, is_allocated, remaining[key]))
    schema = "key string, turn int, quantity double, stock double"
    lines = with_exact_quantities(create_local_df(spark, reversed(rows), schema))
    allocated = allocate_lines(lines, ["key"], ["turn"])
    assert_rows_equal(allocated.select("turn", "allocated", "stock_after"), expected)


def test_release_kits_matches_sequential_release(spark, limit, rng):
    # Each kit in the chain shares an item with the previous kit, so it depends on that kit's outcome.
    kits = {
        f"chain{n:02d}": (5, {f"link{n}": 1.0, f"link{n + 1}": 1.0}) for n in range(24)
    }
    for number in range(60):
        items = {skewed_key(rng) or "plenty" for _ in range(3)} | {f"part{number // 3}"}
        kits[f"kit{number}"] = (
            rng.choice([None, 1, 2]),
            {item: 1.0 for item in sorted(items)},
        )
    opening_stock = defaultdict(
        lambda: 1.0, {"hot": 12.0, "plenty": 999.0, "part0": 0.0}
    )

    remaining, expected = opening_stock.copy(), []
    for kit, (_, demand) in sorted(
        kits.items(), key=lambda entry: (entry[1][0] or 0, entry[0])
    ):
        released = all(quantity <= remaining[item] for item, quantity in demand.items())
        remaining.update(
            {
                item: remaining[item] - quantity * released
                for item, quantity in demand.items()
            }
        )
        expected.append((kit, released))
    rows = [
        (kit, due, item, quantity, opening_stock[item])
        for kit, (due, demand) in kits.items()
        for item, quantity in demand.items()
    ]
    schema = "kit string, due int, item string, quantity double, stock double"
    assert_rows_equal(
        release_kits(with_exact_quantities(create_local_df(spark, rows, schema))),
        expected,
    )
