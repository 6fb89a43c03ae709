"""Detect near-duplicate documents with a Chosen Path similarity self-join on word n-gram sets."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    unhex,
    zeroifnull,
)

from tripledger.llm import shingles, words
from tripledger.llm.chosen_path import ChosenPathSearch
from tripledger.llm.components import merge_labels
from tripledger.llm.exact_links import verify_links
from tripledger.llm.tables import (
    DOCUMENT_KEY,
    PassthroughColumns,
    aggregate_by_key,
    repartition_small_input,
    stage_to_storage,
)
from tripledger.sources.scratch import temp_dir


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_bucket: int = 400,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``n_links``, ``class_size`` and ``is_duplicate``.

    Two documents are linked if their sets of ``shingle_size``-word shingles have a Jaccard similarity of at
    least ``threshold``. Words are split on ASCII whitespace and not normalised. Each connected component forms
    a cluster whose ``class_id`` is its smallest ``doc_id``; all its other rows are marked as duplicates. Every
    link is verified against the full shingle sets. A pair at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability.

    Identical sets are deduplicated before the join. Buckets of up to ``max_bucket`` sets are compared by brute
    force. Links are counted without being materialised, in tiles of bounded size regardless of cluster size.

    A text shorter than ``shingle_size`` words forms a single shingle. Null and blank texts have no links, and
    long texts are not truncated. Repeated rows are duplicates of each other. Null ids sort last, and rows that
    share an id are ordered by text hash; a ``class_id`` taken from such an id may not be unique. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    return _cluster_documents(
        docs, shingle_size, threshold, recall, max_bucket, count_links=True
    ).drop(*DOCUMENT_KEY)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_bucket: int = 400,
) -> DataFrame:
    """Return the first document of each ``jaccard_join`` cluster, with all its columns.

    Link counting is skipped, so the runtime is linear in the number of near-duplicates of a text.

    If several rows have the same id and text, even a null or blank text, an arbitrary one is kept.
    """
    representatives = _cluster_documents(
        docs, shingle_size, threshold, recall, max_bucket, count_links=False
    ).filter("NOT is_duplicate")
    passthrough = PassthroughColumns(docs)
    unique_docs = (
        passthrough.documents().drop("doc_id", "text").dropDuplicates(DOCUMENT_KEY)
    )
    return passthrough.restore(
        unique_docs.join(representatives, DOCUMENT_KEY, "left_semi")
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_size: int,
    threshold: float,
    recall: float,
    max_bucket: int,
    count_links: bool,
) -> DataFrame:
    if (
        shingle_size < 1
        or max_bucket < 2
        or not 0 < threshold <= 1
        or not 0 < recall < 1
    ):
        raise ValueError(
            "Needed: shingle_size >= 1, max_bucket >= 2, 0 < threshold <= 1 and 0 < recall < 1."
        )
    texts = (
        PassthroughColumns(repartition_small_input(docs))
        .documents()
        .select(*DOCUMENT_KEY, "doc_id", "text")
    )
    with temp_dir(docs.sparkSession) as staging_dir:
        sketches = stage_to_storage(_compute_sketches(texts, shingle_size), staging_dir)
        unique_sets = stage_to_storage(_deduplicate_sets(sketches), staging_dir)

        candidate_components = merge_labels(
            ChosenPathSearch(threshold, recall, max_bucket, staging_dir).candidates(
                unique_sets
            ),
            staging_dir,
        )
        candidates = (
            candidate_components.selectExpr(
                "node", "component AS neighbourhood", "links AS centrality"
            )
            .join(unique_sets.select("node", "copies", *DOCUMENT_KEY), "node")
            .join(texts.drop("doc_id"), DOCUMENT_KEY)
            .dropDuplicates(["node"])
        )
        labels = verify_links(
            stage_to_storage(candidates, staging_dir),
            shingle_size,
            threshold,
            count_links,
            staging_dir,
        )
        components = merge_labels(labels, staging_dir)
        return stage_to_storage(
            _join_components_to_documents(
                sketches, unique_sets.drop("sketch").join(components, "node", "left")
            )
        )


def _compute_sketches(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Replace each row's text with its ``digest`` and ``sketch``, and assign a unique ``node`` id."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                shingles.sketch_texts(batch[row_slice], shingle_size)
                for row_slice in words.iter_text_slices(batch)
            ]
        )

    sketches = texts.withColumn(
        "set", arrow_udf(sketch_batch, shingles.SKETCH_SCHEMA)("text")
    )
    return sketches.select(
        *DOCUMENT_KEY, "doc_id", "set.*", monotonically_increasing_id().alias("node")
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return the first row for each distinct non-empty shingle set, with its row count in ``copies``."""
    first_row = F.min(struct(*DOCUMENT_KEY, "node", "doc_id", "sketch"))
    unique_sets = (
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(first_row.alias("first"), count("*").alias("copies"))
    )
    return unique_sets.select("digest", "copies", "first.*")


def _join_components_to_documents(
    sketches: DataFrame, unique_sets: DataFrame
) -> DataFrame:
    """Join each set's ``component`` and ``links`` (null for unlinked sets) back to its documents."""
    unique_sets = unique_sets.withColumn("component", coalesce("component", "node"))
    first_row = F.min(struct(*DOCUMENT_KEY, "node", "doc_id"))
    clusters = aggregate_by_key(
        unique_sets,
        "component",
        first_row.alias("first"),
        F.sum("copies").alias("class_size"),
    )
    assignments = unique_sets.join(clusters, "component").select(
        "digest", "first", "class_size", "links", "copies"
    )
    representative = col("first")
    # Rows without a shingle set have no assignment. Use their node id as the join key to avoid skew on nulls.
    sketches = sketches.withColumn("digest", coalesce("digest", unhex(F.hex("node"))))
    return sketches.join(assignments, "digest", "left").select(
        *DOCUMENT_KEY,
        "doc_id",
        coalesce(representative.doc_id, "doc_id").alias("class_id"),
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce(representative.node != col("node"), lit(False)).alias("is_duplicate"),
    )
