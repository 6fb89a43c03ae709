"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, regardless of name, and update ``n_chars`` when the text changes. The first stage
drops null and blank texts and the second drops duplicate rows; null ids sort last. Texts are never truncated,
and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tripledger.llm.decontamination import as_continuations, drop_contaminated
from tripledger.llm.jaccard_join import drop_near_duplicates
from tripledger.llm.packing import pack_documents
from tripledger.llm.quality_rules import clean_documents
from tripledger.llm.substring_dedup import remove_repeated_spans
from tripledger.llm.tables import PassthroughColumns, read_table, stage_to_storage
from tripledger.sources.scratch import temp_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and blank ones, and failing lines from the rest."""
    return _apply_text_operator(docs, clean_documents, col("kept"), col("clean_text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen spans of 20 or more words, and drop documents whose words are all removed."""
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return _apply_text_operator(
        docs, remove_repeated_spans, ~all_words_removed, col("kept_text")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, leaving all other rows unchanged."""
    return drop_contaminated(
        docs, as_continuations(read_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and pack the pieces into 2,048-token sequences."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, staging intermediate results as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temp_dir(spark) as staging_dir:
        for _, stage in filter_stages:
            docs = stage_to_storage(stage(spark, docs, sf_dir), staging_dir)
        # Packing writes its output to a separate table, so the intermediate results are safe to delete.
        return final_stage(spark, docs, sf_dir)


def _apply_text_operator(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    keep_condition: Column,
    new_text: Column,
) -> DataFrame:
    """Apply an operator, filter on ``keep_condition`` and update the text, returning only the input columns."""
    passthrough = PassthroughColumns(docs)
    updates = {"text": new_text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = length(new_text).cast("long")
    return passthrough.restore(
        operator(passthrough.documents()).filter(keep_condition), **updates
    )
