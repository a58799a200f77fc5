"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from stockflow.operators.frames import union_all
from stockflow.operators.skew import join_summary
from stockflow.session import get_max_task_rows
from stockflow.sources.scratch import RollingCheckpoint


def with_component(
    members: DataFrame, links: DataFrame, member: str, name: str
) -> DataFrame:
    """Add the column ``name``, holding the smallest member of each member's connected component.

    ``links`` has distinct rows of the string column ``member`` and a ``link`` of any type. Members
    that share a link are connected. Each member gets an edge only to its link's smallest member, so
    the edge count stays linear even when many members share a link.
    """
    hubs = links.groupBy("link").agg(F.min(member).alias("b"))
    star_edges = join_summary(links, hubs, ["link"]).select(col(member).alias("a"), "b")
    labels = connected_components(star_edges).toDF(member, name)
    return members.join(labels, member, "left").withColumn(name, coalesce(name, member))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node of its component as ``label``.

    ``edges`` has string columns ``a`` and ``b``. While the graph is too large for one task, every
    node is contracted into the node with the lowest hash among itself and its neighbours. This
    removes a constant fraction of the nodes in expectation, so even a long chain needs only a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Nodes with no edges other than self-loops are omitted.
    """
    max_task_rows = get_max_task_rows(edges.sparkSession)
    edge_checkpoint = RollingCheckpoint()
    label_checkpoint = RollingCheckpoint()
    edges = edge_checkpoint.advance(_deduplicate_edges(edges))
    contractions: list[tuple[DataFrame, RollingCheckpoint]] = []
    while edges.count() > max_task_rows:
        checkpoint = RollingCheckpoint()
        mapping = checkpoint.advance(_contract_nodes(edges, seed=len(contractions)))
        edges = edge_checkpoint.advance(
            _deduplicate_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        contractions.append((mapping, checkpoint))

    labels = label_checkpoint.advance(_label_small_graph(edges))
    edge_checkpoint.release()
    if not contractions:
        return labels
    for mapping, checkpoint in reversed(contractions):
        labels = label_checkpoint.advance(_relabel(mapping, "label", labels))
        checkpoint.release()
    min_nodes = labels.groupBy("label").agg(F.min("node").alias("lowest"))
    return join_summary(labels, min_nodes, ["label"]).select(
        "node", col("lowest").alias("label")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_loops = edges.filter(col("a") != col("b"))
    normalized = without_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalized.distinct()


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("label")
        )
        for endpoint in ("a", "b")
    ]
    candidates = union_all(
        edges.select(
            col(endpoint).alias("node"), least(*hashed_endpoints).alias("offer")
        )
        for endpoint in ("a", "b")
    )
    return candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("_label"))
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Label components with union-find in a single task. The caller must check that the graph fits."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[str, str] = {}

        def find_root(node: str) -> str:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "label": [find_root(n) for n in parent]}
            )

    return edges.coalesce(1).mapInArrow(label_partition, "node string, label string")
