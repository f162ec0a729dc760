"""Connected components of a document graph, each labelled with its minimum document id."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardline.llm.texts import Batches, map_batches
from wardline.operators.graph import connected_components
from wardline.operators.joins import skew_join
from wardline.storage import materialize, materialize_with_aggregate

EDGES_PER_TASK = 1_000_000


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``doc_id`` that appears as a ``source`` or ``target``, ignoring self-loops.

    Each task contracts a bounded partition of edges into star graphs. With multiple partitions, the
    stars are then merged by distributed contraction, so no component is collected into a single task.
    """
    edges, num_edges = materialize_with_aggregate(
        edges.select("source", "target").filter("source != target"), count("*")
    )
    num_partitions = max(1, math.ceil(num_edges / edges_per_task))
    star_edges = materialize(
        map_batches(
            edges.repartition(num_partitions),
            _contract_to_stars,
            "source long, target long",
        )
    )
    if num_partitions == 1:
        return star_edges.toDF("doc_id", "component")
    labels = connected_components(star_edges)
    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    relabelled_df = skew_join(labels, min_ids, "component").select("node", "smallest")
    return materialize(relabelled_df.toDF("doc_id", "component"))


def _contract_to_stars(batches: Batches) -> Batches:
    """Map each node to the minimum id in its local component, using union-find with path compression."""
    edge_arrays = [
        np.stack((batch["source"].to_numpy(), batch["target"].to_numpy()))
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"source": nodes, "target": nodes[parents]})
