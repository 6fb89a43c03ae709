"""Exact histogram of document lengths in tokens, used to compute token totals and the effect of context limits.

The corpus is tokenized once and only per-length counts are shuffled. A corpus of n tokens has fewer than
sqrt(2n) + 1 distinct lengths, so the histogram is small enough to store and query repeatedly.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tripledger.llm import words
from tripledger.llm.tables import (
    PassthroughColumns,
    repartition_small_input,
    stage_to_storage,
)
from tripledger.llm.tokens import CHUNK_BYTES, Encoder, read_tokenizer
from tripledger.operators.skew import with_running_totals


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return one row per distinct ``length`` in tokens, with its ``n_docs`` and suffix sums.

    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of this length or longer.
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length.
    - ``share_at_most``: fraction of documents of this length or shorter.
    - ``total_docs``, ``total_tokens``: corpus totals.
    - ``previous_length``: the next shorter length in the corpus, or -1.

    No special tokens are added. Null and empty texts have length 0, texts are never truncated, and rows are
    not deduplicated. Only the ``text`` column is read. Empty input gives an empty result.
    """
    tokenizer_json = read_tokenizer(docs.sparkSession, tokenizer_file)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in words.split_batches(batches, CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            yield pa.record_batch({"length": encoder.lengths(chunk["text"])})

    passthrough = PassthroughColumns(docs)
    texts = repartition_small_input(
        passthrough.rows.select(passthrough["text"].cast("string").alias("text"))
    )
    return with_suffix_sums(
        texts.mapInArrow(count_tokens, "length long").withColumn("n_docs", lit(1))
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Build a histogram from ``length`` and ``n_docs`` rows, such as a union of other histograms."""
    length = col("length")
    counts = stage_to_storage(
        counts.groupBy(length).agg(F.sum("n_docs").alias("n_docs"))
    )
    counts = counts.withColumns(
        {"n_tokens": length * col("n_docs"), "longest_first": -length, "one": lit(1)}
    )
    total_docs, total_tokens = counts.agg(F.sum("n_docs"), F.sum("n_tokens")).first()
    sum_cols = {"docs_at_least": "n_docs", "tokens_at_least": "n_tokens", "rank": "one"}
    running_totals = with_running_totals(
        counts, [], ["longest_first"], sum_cols
    ).withColumns(
        {
            "total_docs": lit(total_docs).cast("long"),
            "total_tokens": lit(total_tokens).cast("long"),
        }
    )
    previous_lengths = running_totals.select(
        (col("rank") - 1).alias("rank"), length.alias("previous_length")
    )
    return running_totals.join(previous_lengths, "rank", "left").select(
        "length",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        _tokens_after_truncation(length).alias("truncated_tokens"),
        (_cumulative_doc_count() / col("total_docs")).alias("share_at_most"),
        "total_docs",
        "total_tokens",
        coalesce("previous_length", lit(-1)).alias("previous_length"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` per context ``limit``; no rows for an empty corpus."""
    if any(limit < 0 for limit in limits):
        raise ValueError("A context limit cannot be negative.")
    length, limit = col("length"), col("limit")
    is_longest = col("docs_at_least") == col("n_docs")
    limits_in_bucket = F.filter(
        lit(sorted(set(limits))).cast("array<long>"),
        lambda value: (value > col("previous_length"))
        & ((value <= length) | is_longest),
    )
    tokens_kept = _tokens_after_truncation(least(limit, length))
    return histogram.withColumn("limit", explode(limits_in_bucket)).select(
        limit,
        (col("docs_at_least") - when(limit < length, 0).otherwise(col("n_docs"))).alias(
            "docs_cut"
        ),
        tokens_kept.alias("tokens_kept"),
        (col("total_tokens") - tokens_kept).alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the nearest-rank ``length`` for each quantile (column ``share``); no rows for an empty corpus."""
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("A share must lie between 0 and 1.")

    def is_in_bucket(quantile: Column) -> Column:
        # Use decimal arithmetic: in floating point, 7% of 100 is slightly above 7 and would round up to 8.
        rank = greatest(
            ceil(quantile.cast("decimal(16, 15)") * col("total_docs")), lit(1)
        )
        return (rank > _cumulative_doc_count() - col("n_docs")) & (
            rank <= _cumulative_doc_count()
        )

    quantile_array = lit(sorted({float(quantile) for quantile in quantiles})).cast(
        "array<double>"
    )
    return histogram.select(
        explode(F.filter(quantile_array, is_in_bucket)).alias("share"), "length"
    )


def _tokens_after_truncation(limit: Column) -> Column:
    return col("total_tokens") - col("tokens_at_least") + limit * col("docs_at_least")


def _cumulative_doc_count() -> Column:
    return col("total_docs") - col("docs_at_least") + col("n_docs")
