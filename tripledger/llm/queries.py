"""Queries that run the operators with default settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality,
toxic), ``files`` (repo, path, text) and ``warc_records`` (see ``resolve_revisits``); each query reads only the
tables it needs. Document results contain checksums instead of text and token ids, which keeps them small and
easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from tripledger.llm.decontamination import as_continuations, flag_contaminated
from tripledger.llm.jaccard_join import jaccard_join
from tripledger.llm.licenses import scan_licenses
from tripledger.llm.packing import pack_documents
from tripledger.llm.quality_classifier import fit_quality_model, grade_documents
from tripledger.llm.quality_rules import clean_documents
from tripledger.llm.revisits import resolve_revisits
from tripledger.llm.sharding import assign_shards
from tripledger.llm.substring_dedup import remove_repeated_spans
from tripledger.llm.tables import read_table
from tripledger.llm.token_counts import length_histogram

JUNK, TOXIC, GOOD = range(3)


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, using contiguous shards of roughly equal byte size."""
    return assign_shards(_read_documents(spark, data_dir), num_shards).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the scores of each document's best match."""
    benchmark_df = as_continuations(read_table(spark, data_dir, "benchmark"))
    best_match = get("matches", 0)
    return flag_contaminated(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "contaminated",
        size(F.filter("matches", lambda match: match.is_leak)).alias("n_leaked_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "score", "question_overlap", "answer_overlap")
        ),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks_df = pack_documents(
        _read_documents(spark, data_dir), capacity, tokenizer_file=tokenizer_file
    )
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(_read_documents(spark, data_dir), threshold=threshold)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 = junk, 1 = high quality but toxic, 2 = good) and whether it is good."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, labels_to_grades(read_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, min_grade=GOOD).drop("text")


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count documents by token length, with the cumulative share and the tokens retained by truncating there."""
    return length_histogram(_read_documents(spark, data_dir), tokenizer_file)


def repeated_span_removal(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Return the number of duplicate words removed per document and a hash of the rest, joined by single spaces."""
    normalized_text = trim(
        regexp_replace(
            "kept_text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return remove_repeated_spans(_read_documents(spark, data_dir), window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line count per rule and ``kept`` flag."""
    return clean_documents(_read_documents(spark, data_dir)).drop("text", "clean_text")


def repository_licenses(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.8
) -> DataFrame:
    """Return the declared or inherited licence of each row in ``files`` and the file that declares it."""
    return scan_licenses(read_table(spark, data_dir, "files"), min_cosine=min_cosine)


def revisit_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-modified revisits in ``warc_records`` with their resolved payloads and headers."""
    return resolve_revisits(read_table(spark, data_dir, "warc_records"))


def labels_to_grades(labels_df: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a single ``grade``, or null if it cannot be determined."""
    is_high_quality = col("quality") == 1
    toxic = col("toxic")
    grade = (
        when(~is_high_quality, JUNK)
        .when(is_high_quality & (toxic == 1), TOXIC)
        .when(is_high_quality & (toxic == 0), GOOD)
    )
    return labels_df.select("doc_id", grade.alias("grade"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
