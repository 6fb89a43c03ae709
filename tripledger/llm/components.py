"""Connected components over edges found across many tasks, without materializing the full edge list.

Each task reduces its edges to one label per node, and only those labels are merged across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.tables import stage_to_storage
from tripledger.operators.graph import connected_components

LABELS = "node long, label long, links long"
MAX_BRIDGES_PER_TASK = 1_000_000


def label_local_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, given edge endpoint indices ``left`` and ``right``."""
    order = np.argsort(nodes)
    rank = np.argsort(order)
    parent = np.arange(len(nodes))
    left = rank[left]
    right = rank[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return nodes[order[parent[rank]]]


def merge_labels(labels: DataFrame, folder: str) -> DataFrame:
    """Return each ``node`` with its global ``component`` and the sum of its ``links``.

    Each input row records that a task connected ``node`` to the node ``label``, which also has a row from that task.
    Tasks mostly agree, so few cross-task edges remain between labels. These are counted and merged in a single
    task if they fit, or with distributed joins otherwise.
    """
    labels = stage_to_storage(labels, folder)
    nodes = labels.groupBy("node").agg(
        F.min("label").alias("least"), F.sum("links").alias("links")
    )
    edges = labels.withColumn(
        "least", F.min("label").over(Window.partitionBy("node"))
    ).filter("label != least")
    edges = stage_to_storage(
        edges.selectExpr(
            "stack(2, label, least, least, label) AS (source, target)"
        ).distinct(),
        folder,
    )
    if edges.count() > MAX_BRIDGES_PER_TASK:
        components = connected_components(edges).withColumnRenamed("node", "least")
    else:
        components = stage_to_storage(
            edges.repartition(1).mapInArrow(
                _merge_cross_task_edges, "least long, component long"
            ),
            folder,
        )
    return nodes.join(components, "least", "left").selectExpr(
        "node", "coalesce(component, least) AS component", "links"
    )


def _merge_cross_task_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {
                "least": nodes,
                "component": label_local_components(
                    nodes, *indices.reshape(endpoints.shape)
                ),
            }
        )
