"""De Bruijn graph compaction for a set of passages, using a fixed number of joins.

Each k-word window is an edge from its first k - 1 words to its last k - 1, and each passage is a walk in the
graph. Passages have ``text`` and ``origin`` columns. Word i of a passage has the globally unique coordinate
origin + i.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, when

from tripledger.llm import arrays, words


def build_walk_steps(passages: DataFrame, k: int, fingerprint_bits: int) -> DataFrame:
    """Return one row per k-word window, with its ``edge``, ``next`` edge, ``coordinate`` and passage ``origin``.

    Edges are identified by fingerprints, which may collide. For the last edge of a walk, ``next`` is the edge itself.
    """

    def generate_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.split_batches(batches):
            tokens = words.split_words(chunk["text"])
            starts, counts = tokens.windows(k)
            edges = (
                words.ngram_hashes(tokens.hashes(), k)[starts]
                >> (64 - fingerprint_bits)
            ).view(np.int64)
            next_edges = np.roll(edges, -1)
            last_indices = np.cumsum(counts[counts > 0]) - 1
            next_edges[last_indices] = edges[last_indices]
            origins = chunk["origin"].to_numpy()
            coordinates = arrays.concat_ranges(origins, counts)
            yield pa.record_batch(
                {
                    "edge": edges,
                    "next": next_edges,
                    "coordinate": coordinates,
                    "origin": np.repeat(origins, counts),
                }
            )

    return passages.select("origin", "text").mapInArrow(
        generate_steps, "edge long, next long, coordinate long, origin long"
    )


def find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return each repeated ``edge`` with its count (``times``), first coordinate (``source``) and first ``origin``.

    ``next`` is the successor shared by all walks through the edge, or the edge itself if they diverge or any ends there.
    """
    unique_successor = when(F.min("next") == F.max("next"), F.min("next")).otherwise(
        col("edge")
    )
    return (
        steps.groupBy("edge")
        .agg(
            count("*").alias("times"),
            F.min("coordinate").alias("source"),
            F.min("origin").alias("origin"),
            unique_successor.alias("next"),
        )
        .filter("times > 1")
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``edge``, its ``source`` and ``n_edges`` for each maximal nonbranching path of repeated edges.

    A path extends through a node if all walks entering by one edge leave by the same edge, and no other walk
    uses it. A walk thus covers a path fully or not at all, and a path's edges have consecutive sources. A single
    join can therefore find both endpoints of every path, and sorting pairs them up regardless of path length.
    """
    incoming = edges.selectExpr(
        "next AS edge", "IF(next = edge, 0, times) AS times", "origin", "source AS last"
    )
    outgoing = edges.select("edge", "times", "origin", "source")
    endpoints = outgoing.join(incoming, ["edge", "times", "origin"], "full").filter(
        "source IS NULL OR last IS NULL"
    )
    passage_window = Window.partitionBy("origin").orderBy(
        coalesce("source", "last"), col("source").isNull()
    )
    n_edges = lead("last").over(passage_window) - col("source") + 1
    return endpoints.select("edge", "source", n_edges.alias("n_edges")).filter(
        "source IS NOT NULL"
    )
