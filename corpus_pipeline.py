"""From raw documents to packed training sequences, in stages that can be run and resumed one by one.

Every stage takes the documents that the one before it kept, as a DataFrame read from Parquet, and
returns the documents it keeps. The last stage returns where each piece of text lies in the packed
sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language import identify, train_languages
from tidemark.llm.packing import pack_documents
from tidemark.llm.repeated_text import remove_repeated_text
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.toxicity import score_toxicity, train_toxicity
from tidemark.session import finished_write, new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter (null and empty texts too) and those unlike every language of
    the corpus. Without a known language, every document with a letter stays."""
    judged = identify(docs, train_languages(docs), F.struct("*").alias("document"))
    return judged.where("not rejected").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a classifier of the labelled ones.
    Without labels of both kinds, every document stays."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_toxicity(docs, model, F.struct("*").alias("document"))
    return scored.where("toxicity <= 0.5").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; null and blank texts are one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; every document stays, if only by name."""
    return remove_repeated_text(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; null and empty texts are just an end of text."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents of ``sf_dir``, each written as Parquet and read again.

    A run that was stopped goes on where it was when it is given the same ``folder`` again: stages
    that have finished there are read, not repeated. By default the folder is a new one.
    """
    folder = folder or new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = finished_write(spark, f"{folder}/{number}-*")
        if not path:
            path = f"{folder}/{number}-{uuid.uuid4().hex[:12]}"  # what a stopped run left is not touched
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
