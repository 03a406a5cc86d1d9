"""Exact token totals for any context length, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import share_encoder, slices


def token_lengths(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The number of tokens (``length``) of each whole text; a null text has none."""
    encoder = share_encoder(docs.sparkSession, tokenizer_path)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder().encode
        for batch in batches:
            for texts in slices(batch["text"]):
                yield pa.record_batch([pa.array(np.diff(encode(texts)[1]), pa.int64())], names=["length"])

    return docs.select("text").mapInArrow(measure, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents and running totals for every distinct ``length``.

    Columns: ``length``, ``documents`` of exactly that length, ``documents_up_to`` and
    ``tokens_up_to`` it, ``documents_over`` it, ``share_up_to`` (the quantile that the length is),
    and ``truncated_tokens``: the tokens left when every document is cut to ``length``. The
    histogram has at most as many rows as the longest document has tokens, so its running sums fit
    one task however many documents there are. An empty table gives no rows.
    """
    counts = lengths.groupBy("length").agg(F.count("*").alias("documents"))
    up_to = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    over = Window.orderBy("length").rowsBetween(1, Window.unboundedFollowing)
    tokens = F.sum(F.col("length") * F.col("documents"))
    return (
        counts.withColumn("documents_up_to", F.sum("documents").over(up_to))
        .withColumn("tokens_up_to", tokens.over(up_to))
        .withColumn("documents_over", F.coalesce(F.sum("documents").over(over), F.lit(0).cast("long")))
        .withColumn("share_up_to", F.col("documents_up_to") / (F.col("documents_up_to") + F.col("documents_over")))
        .withColumn("truncated_tokens", F.col("tokens_up_to") + F.col("length") * F.col("documents_over"))
    )


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """The tokens left when every document is cut to each of ``limits``: (``limit``, ``tokens``)."""
    asked = histogram.sparkSession.createDataFrame([(int(x),) for x in limits], "limit long")
    cut = F.least("length", "limit") * F.col("documents")
    return (
        asked.join(F.broadcast(histogram.select("length", "documents")), F.lit(True), "left")
        .groupBy("limit")
        .agg(F.coalesce(F.sum(cut), F.lit(0).cast("long")).alias("tokens"))
    )


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length that covers each share of the documents: (``share``, ``length``)."""
    picks = [
        F.struct(F.lit(float(q)).alias("share"), F.min(F.when(F.col("share_up_to") >= q, F.col("length"))).alias("length"))
        for q in shares
    ]
    return histogram.agg(F.array(*picks).alias("picks")).select(F.inline("picks"))


def document_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents by length, with totals for every context limit."""
    return length_histogram(token_lengths(spark.read.parquet(f"{sf_dir}/documents.parquet")))
