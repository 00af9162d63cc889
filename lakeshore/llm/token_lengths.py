"""Exact token counts of a corpus at every context limit, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.storage import saved
from lakeshore.llm.token_encoding import tokenizer_definition, word_encoder
from lakeshore.llm.words import text_slices
from lakeshore.operators.windows import prior_sums

# Lengths summed by one task when the histogram is turned into running totals.
LENGTHS_PER_TASK = 4096


def length_histogram(documents: DataFrame, definition) -> DataFrame:
    """Documents per encoded length: n_tokens, n_documents. Null and blank texts have length 0.

    Every task sends one row per batch and distinct length, never a row per document.
    """

    def count(batches):
        encoder = word_encoder(definition.value)
        for batch in text_slices(batches):
            lengths, documents = np.unique(encoder.text_lengths(batch.column("text")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(documents)], names=["n_tokens", "n"])

    counts = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "n_tokens long, n long")
    return counts.groupBy("n_tokens").agg(F.sum("n").alias("n_documents"))


def length_curve(histogram: DataFrame) -> DataFrame:
    """Totals at every context limit at which they change, one row per distinct length.

    - context_limit, n_documents: a length and the documents of exactly that length
    - documents_within, share_within: documents of at most that length, also as a share
      (the smallest limit with a share of at least q is the q-quantile of the lengths)
    - documents_over: longer documents, which the limit truncates
    - total_tokens: tokens of the whole corpus
    - truncated_tokens: tokens left when every document is cut at the limit

    Between two rows truncated_tokens grows by documents_over per token of the
    limit and all else stays, so the rows answer for every limit. An empty
    histogram gives no row.
    """
    summed = prior_sums(
        histogram.withColumn("tokens", F.col("n_tokens") * F.col("n_documents")),
        [],
        ["n_tokens"],
        {"documents_before": "n_documents", "tokens_before": "tokens"},
        F.floor(F.col("n_tokens") / LENGTHS_PER_TASK),
    )
    all_documents = histogram.agg(F.sum("n_documents")).scalar()
    total_tokens = histogram.agg(F.sum(F.col("n_tokens") * F.col("n_documents"))).scalar()
    within = F.col("documents_before") + F.col("n_documents")
    over = F.col("all_documents") - within
    return summed.withColumns({"all_documents": all_documents, "total_tokens": total_tokens}).select(
        F.col("n_tokens").alias("context_limit"),
        "n_documents",
        within.cast("long").alias("documents_within"),
        (within / F.col("all_documents")).alias("share_within"),
        over.cast("long").alias("documents_over"),
        "total_tokens",
        (F.col("tokens_before") + F.col("tokens") + over * F.col("n_tokens")).cast("long").alias("truncated_tokens"),
    )


def totals_at_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each stated context limit: documents_over and truncated_tokens. Works for limits no document has."""
    return (
        histogram.select(F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])).alias("context_limit"), "*")
        .groupBy("context_limit")
        .agg(
            F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("n_documents")).otherwise(0)).alias("documents_over"),
            F.sum(F.least("n_tokens", "context_limit") * F.col("n_documents")).alias("truncated_tokens"),
        )
    )


def token_length_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents for every context limit."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    histogram = saved(length_histogram(documents, tokenizer_definition(spark)), "token-lengths")
    return length_curve(histogram)
