"""Iterative graph algorithms over an edge table with the numeric columns ``source`` and ``target``.

State is written to the shared checkpoint directory every few iterations. This keeps query plans
short and limits recomputation after an executor failure to the iterations since the last checkpoint.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    try_divide,
    xxhash64,
    zeroifnull,
)

from wardline.operators.frames import cached, union_by_name, sum_by
from wardline.operators.joins import skew_join
from wardline.operators.sizes import (
    estimate_size_bytes,
    is_broadcastable,
    get_shuffle_partitions,
)
from wardline.operators.skew import SALT_COLUMN, find_hot_keys
from wardline.storage import materialize, materialize_with_aggregate

# Task startup overhead recurs on every iteration, so avoid splitting a small graph finer than this.
EDGE_BYTES_PER_TASK = 1024 * 1024
CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another node with a ``component``, the ID of one of its members.

    Each node maps to the lowest-ranked node among itself and its neighbours, and the graph is
    contracted to those representatives until no edges remain (Boegeholz, Brand and Todor, 2020).
    Ranking alternates between ID, which collapses a star around a small ID in one step, and a
    reseeded hash, which shortens any chain by a constant factor, so the step count is logarithmic.
    """
    contractions = []
    edges, edge_count = _materialize_edges(edges)
    while edge_count:
        representatives = materialize(
            _find_representatives(edges, step=len(contractions))
        )
        contractions.append(representatives)
        contracted_edges = edges
        for endpoint in ("source", "target"):
            contracted_edges = _map_to_representatives(
                contracted_edges, endpoint, representatives, sample_from=edges
            )
        edges, edge_count = _materialize_edges(contracted_edges)
    if not contractions:
        return edges.toDF("node", "component")
    # Propagate labels from the smallest graph back to the original, so the full node set is joined only once.
    labels = contractions.pop()
    while contractions:
        previous_mapping = contractions.pop()
        labels = _map_to_representatives(
            previous_mapping, "leader", labels, sample_from=previous_mapping
        )
    return materialize(labels.toDF("node", "component"))


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank, returning ``weight_in``, ``weight_out`` and ``score`` for each ``node``.

    Edges must have a ``weight`` column. Rank lost to damping or dangling nodes is redistributed
    uniformly. Edges are partitioned once, after which only scores are exchanged: by broadcast
    if they fit within the threshold, and otherwise by a shuffle with the hot source nodes salted.
    """
    edges = materialize(edges)
    in_weights = edges.select(
        col("target").alias("node"), col("weight").alias("weight_in")
    )
    out_weights = edges.select(
        col("source").alias("node"), col("weight").alias("weight_out")
    )
    nodes, node_count = materialize_with_aggregate(
        sum_by(["node"], in_weights, out_weights), count("*")
    )
    scores = nodes.withColumn("score", lit(1 / max(node_count, 1)))
    if not node_count:
        return scores

    # Zero-weight self-loops carry each node and its weights through every iteration, avoiding a second join.
    self_loops = nodes.withColumns(
        {"source": col("node"), "target": col("node"), "weight": lit(0)}
    ).drop("node")
    links = union_by_name([edges, self_loops], pad=True)
    if is_broadcastable(nodes):
        join_keys, distribute = ["source"], broadcast
        num_partitions = min(
            get_shuffle_partitions(links),
            1 + estimate_size_bytes(edges) // EDGE_BYTES_PER_TASK,
        )
        links = links.repartition(num_partitions, "target")
    else:
        hot_keys = find_hot_keys(edges, ["source"])
        join_keys = ["source", SALT_COLUMN]
        distribute = hot_keys.replicate
        links = (
            hot_keys.scatter(links)
            .repartition(get_shuffle_partitions(links), *join_keys)
            .sortWithinPartitions(join_keys)
        )

    weight_aggs = [F.max(name).alias(name) for name in ("weight_in", "weight_out")]
    score_agg = F.sum(col("weight") * col("offer")).alias("score")
    contribution = zeroifnull(try_divide(damping * col("score"), "weight_out"))
    with cached(links), ExitStack() as cache_stack:
        for remaining_iterations in reversed(range(iterations)):
            contributions = distribute(
                scores.select("node", contribution).toDF("source", "offer")
            )
            raw_scores = (
                links.join(contributions, join_keys)
                .groupBy(col("target").alias("node"))
                .agg(*weight_aggs, score_agg)
            )
            if remaining_iterations % CHECKPOINT_INTERVAL:
                [(total_score,)] = (
                    cache_stack.enter_context(cached(raw_scores))
                    .agg(F.sum("score"))
                    .collect()
                )
            else:
                raw_scores, total_score = materialize_with_aggregate(
                    raw_scores, F.sum("score")
                )
                cache_stack.close()
            scores = raw_scores.withColumn(
                "score", col("score") + (1 - total_score) / node_count
            )
    return scores


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    canonical_edges = edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return materialize_with_aggregate(
        canonical_edges.filter(col("source") < col("target")).distinct(), count("*")
    )


def _find_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: the lowest-ranked of itself and its neighbours for this step."""
    endpoints = array("source", "target")
    candidates = edges.withColumn("node", explode(endpoints)).select(
        "node", explode(endpoints).alias("candidate")
    )
    rank = xxhash64(lit(step), "candidate") if step % 2 else col("candidate")
    return candidates.groupBy("node").agg(min_by("candidate", rank).alias("leader"))


def _map_to_representatives(
    df: DataFrame, node_col: str, representatives: DataFrame, sample_from: DataFrame
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their representatives, leaving unmapped nodes unchanged."""
    joined_df = skew_join(
        df,
        representatives.toDF(node_col, "_next"),
        node_col,
        "left",
        sample_from=sample_from,
    )
    return joined_df.withColumn(node_col, coalesce("_next", node_col)).drop("_next")
